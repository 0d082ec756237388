"""URL handling: hosts, absolute links, canonical form and request fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from webfold.functions.text import let, strip_ws


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


_URL = r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"


def host(url) -> Column:
    """Lower-cased host of an absolute url, without port ('' when there is none)."""
    return F.lower(F.regexp_extract(_c(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/?#]*@)?([^/?#:]*)", 1))


def origin(url) -> Column:
    """Lower-cased scheme and host, for example 'https://talkhub.example.com'."""
    return F.lower(F.regexp_extract(_c(url), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1))


def absolute(href, base_host) -> Column:
    """``href`` when it starts with 'http' (case-sensitive), else ``base_host || href``."""
    h = _c(href)
    base = F.lit(base_host) if isinstance(base_host, str) else base_host
    return F.when(h.startswith("http"), h).otherwise(F.concat(base, h))


def path_segment(path, index: int) -> Column:
    """Segment of a '/'-separated path by position (negative counts from the end);
    NULL when the path has too few segments."""
    parts = F.split(_c(path), "/")
    return F.when(F.size(parts) >= abs(index), F.element_at(parts, index))


def without_fragment(url) -> Column:
    return F.regexp_replace(_c(url), r"#.*$", "")


def canonical(url) -> Column:
    """Canonical form used to compare requests.

    Surrounding white space is removed, scheme and host are lower-cased, the
    fragment is dropped, an empty path becomes '/', and the query is split on
    '&' into key=value pairs sorted by key and then value (as separate
    strings), blank values kept, then re-joined with '&'.  Path case is kept.
    Percent-encoding is left as it is.  The url is parsed once: one
    ``regexp_replace`` lays out the four parts, and the parts are bound to a
    lambda variable instead of being re-extracted for every use.
    """
    def parsed(g):
        query = F.substring(g[3], 2, 1 << 30)
        pieces = F.filter(F.split(query, "&"), lambda p: p != "")
        pairs = F.transform(pieces, lambda p: F.named_struct(
            F.lit("k"), F.substring_index(p, "=", 1),
            F.lit("v"), F.when(p.contains("="), F.substring(p, F.instr(p, "=") + 1, 1 << 30))
            .otherwise(F.lit(""))))
        joined = F.array_join(F.transform(F.array_sort(pairs), lambda kv: F.concat(kv["k"], F.lit("="), kv["v"])),
                              "&")
        return F.concat(F.lower(g[0]), F.lit("://"), F.lower(g[1]),
                        F.when(g[2] == "", F.lit("/")).otherwise(g[2]),
                        F.when(F.size(pieces) > 0, F.concat(F.lit("?"), joined)).otherwise(F.lit("")))

    def stripped(s):
        # No part of the match can hold '#', so it separates the four parts safely.
        parts = F.split(F.regexp_replace(s, _URL, "$1#$2#$3#$4"), "#")
        return F.when(s.rlike(_URL), let(parts, parsed)).otherwise(without_fragment(s))

    return let(strip_ws(_c(url)), stripped)


def unified_escapes(url) -> Column:
    """The url with one spelling for every character, so that equal addresses compare equal.

    Escaped letters, digits and ``-._~`` are decoded, other escapes get upper-case digits,
    blanks and characters beyond ASCII are escaped as UTF-8, and a '%' that
    escapes nothing becomes '%25'.  Applying it twice changes nothing.
    """
    def unified(part):
        char = F.char(F.conv(F.substring(part, 2, 2), 16, 10).cast("int"))
        escape = F.when(char.rlike(r"^[A-Za-z0-9._~-]$"), char).otherwise(F.upper(part))
        return F.when(part.rlike(r"^%[0-9A-Fa-f]{2}$"), escape).when(part == "%", F.lit("%25")) \
            .when(part.rlike(r"^[!-~]"), part) \
            .otherwise(F.regexp_replace(F.hex(F.encode(part, "UTF-8")), "(..)", "%$1"))

    parts = F.regexp_extract_all(_c(url), F.lit(r"%[0-9A-Fa-f]{2}|%|[!-$&-~]+|[^!-~]+"), F.lit(0))
    return F.array_join(F.transform(parts, unified), "")


def resolved(href, base) -> Column:
    """Address of a link on the page ``base``: '?page=2' replaces the query, other relative links the last path segment."""
    def without_dots(path):
        steps = F.split(path, "/")
        kept = F.aggregate(steps, F.array().cast("array<string>"), lambda done, s: F.when(s == ".", done)
                           .when(s == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1))))
                           .otherwise(F.concat(done, F.array(s))))
        end = F.when(F.element_at(steps, -1).isin(".", ".."), "/").otherwise("")
        return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(F.array_join(kept, "/"), end)).otherwise(path)

    link, page = strip_ws(without_fragment(href)), without_fragment(base)
    site, file = origin(page), F.regexp_replace(page, r"\?.*$", "")
    path = F.regexp_replace(file, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", "")
    folder = F.when(path == "", F.lit("/")).otherwise(F.regexp_replace(path, r"[^/]*$", ""))
    whole = F.when(link.startswith("/"), link).otherwise(F.concat(folder, link))
    query = F.regexp_extract(whole, r"(\?.*)$", 1)
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link).when(link == "", page)
            .when(link.startswith("//"), F.concat(F.substring_index(site, "//", 1), link))
            .when(link.startswith("?"), F.concat(file, link))
            .otherwise(F.concat(site, let(F.regexp_replace(whole, r"\?.*$", ""), without_dots), query)))


def request_fingerprint(method, url) -> Column:
    """sha1 of '{"body": "", "method": "M", "url": "C"}' with C the canonical url."""
    return F.sha1(F.concat(F.lit('{"body": "", "method": "'), _c(method),
                           F.lit('", "url": "'), canonical(url), F.lit('"}')))


def get_fingerprint(url) -> Column:
    return request_fingerprint(F.lit("GET"), url)
