"""Regular-expression helpers for reading captured markup at table scale.

Captured pages follow fixed site templates, so elements are found by their
literal class markers.  Blocks are cut with ``split`` on a unique start
marker, and fields are read inside each block, which keeps nested elements of
the same name from confusing a non-greedy match.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from webfold.functions.text import let

_BIG = 1 << 30


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def find(col, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match of ``pattern``; NULL when there is no match.

    The input is referenced once.  A ``when(rlike, regexp_extract)`` form
    would copy the input expression into both branches, and helpers nest
    (a field inside a block inside a fragment), so the copies would grow
    exponentially with the nesting depth; conditional branches are also not
    shared by common-subexpression elimination.
    """
    return F.get(F.regexp_extract_all(_c(col), F.lit(pattern), group), 0)


def find_all(col, pattern: str, group: int = 1) -> Column:
    """All matches of ``pattern`` (group ``group``), in order."""
    return F.regexp_extract_all(_c(col), F.lit(pattern), group)


def attr(tag, name: str) -> Column:
    """Value of attribute ``name`` in a start tag; NULL when the tag has no such attribute."""
    return find(tag, r'\s' + name + r'\s*=\s*"([^"]*)"')


def blocks(col, start_pattern: str) -> Column:
    """Pieces of the text that follow each match of ``start_pattern`` (the part
    before the first match is dropped).  Each piece runs to the next match."""
    return F.slice(F.split(_c(col), start_pattern), 2, _BIG)


def element_inner(col, tag: str, class_token: str | None = None, greedy: bool = False) -> Column:
    """Inner markup of the first ``tag`` element (optionally with ``class_token``
    among its classes), up to the first (or, greedy, last) closing tag."""
    cls = "" if class_token is None else r'[^>]*\bclass="(?:[^"]* )?' + class_token + r'(?: [^"]*)?"'
    body = "(.*)" if greedy else "(.*?)"
    return find(col, r"(?s)<" + tag + cls + r"[^>]*>" + body + r"</" + tag + r">")


def after(col, marker: str) -> Column:
    """Text after the first occurrence of ``marker``; NULL when the marker is absent."""
    return find(col, r"(?s)" + re.escape(marker) + r"(.*)")


def before(col, marker: str) -> Column:
    """Text before the first occurrence of ``marker`` (all of it when absent)."""
    return F.substring_index(_c(col), marker, 1)


def ends_with_html_close(col) -> Column:
    """True for a complete capture (ends with '</html>', trailing white space ignored)."""
    return F.rtrim(_c(col)).endswith("</html>")


def last_wins(entries: Column, key: str, order: str) -> Column:
    """Keep, for every ``key`` value in an array of structs, the entry with the
    largest ``order``.  Works inside the row (sort, then compare neighbours), so
    no shuffle is needed; the result is sorted by key."""
    srt = F.array_sort(entries, lambda a, b: F.when(a[key] < b[key], -1).when(a[key] > b[key], 1)
                       .when(a[order] > b[order], -1).when(a[order] < b[order], 1).otherwise(0))
    return _first_of_each_key(srt, key)


def _first_of_each_key(sorted_entries: Column, key: str) -> Column:
    """The first entry of every run of equal ``key`` in a key-sorted array.  The
    sorted array is bound once, so each element looks at its neighbour without
    sorting again."""
    return let(sorted_entries, lambda s: F.filter(s, lambda x, i: (i == 0) | (F.get(s, i - 1)[key] != x[key])))


def first_wins(entries: Column, key: str, order: str) -> Column:
    """Keep, for every ``key`` value, the entry with the smallest ``order`` (in-row)."""
    srt = F.array_sort(entries, lambda a, b: F.when(a[key] < b[key], -1).when(a[key] > b[key], 1)
                       .when(a[order] < b[order], -1).when(a[order] > b[order], 1).otherwise(0))
    return _first_of_each_key(srt, key)
