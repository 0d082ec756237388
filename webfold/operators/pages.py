"""Page-level jobs: ingest with quarantine, typed dispatch, provenance, the
page archive record, meta-tag maps, link maps and failure reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webfold.functions import html as H
from webfold.functions import ids, text, urls
from webfold.sites import DEFAULT_SITES, Site, host_for, is_forum


def failed(raw_cols=None) -> F.Column:
    """A capture failed when it has an error class, a status other than 200
    (or none), or no markup."""
    return (F.col("error_class").isNotNull() | F.col("http_status").isNull()
            | (F.col("http_status") != 200) | F.col("html").isNull())


def failure_reason() -> F.Column:
    """Why a capture failed: its error class, else 'status', else 'empty'."""
    return (F.when(F.col("error_class").isNotNull(), F.col("error_class"))
            .when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("status"))
            .when(F.col("html").isNull(), F.lit("empty")))


def with_outcome(captures: DataFrame) -> DataFrame:
    """Captures with ``failed`` and ``reason``.  A crawl log has both stored, so its markup is not read again."""
    if "html" not in captures.columns:
        return captures
    return captures.withColumns({"failed": failed(), "reason": failure_reason()})


def _known_pairs(sites: dict[str, Site]) -> F.Column:
    cond = F.lit(False)
    for s in sites.values():
        cond = cond | ((F.col("platform") == s.platform) & F.col("page_kind").isin(list(s.page_kinds)))
    return cond


def _acceptance(sites: dict[str, Site] | None = None) -> tuple[F.Column, F.Column, F.Column]:
    sites = sites or DEFAULT_SITES
    kinds = sorted({k for s in sites.values() for k in s.page_kinds})
    platforms = sorted(sites)
    html_ok = F.col("html").isNotNull() & (F.length("html") > 0)
    status_ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    kind_ok = F.coalesce(F.col("platform").isin(platforms) & F.col("page_kind").isin(kinds), F.lit(False))
    return status_ok & html_ok & F.col("error_class").isNull() & kind_ok, status_ok, html_ok


def accepted_captures(raw: DataFrame, sites: dict[str, Site] | None = None) -> DataFrame:
    """The captures ``split_ingest`` accepts, with all their columns (a filter, no shuffle)."""
    return raw.where(_acceptance(sites)[0])


def split_ingest(raw: DataFrame, sites: dict[str, Site] | None = None) -> tuple[DataFrame, DataFrame]:
    """Accepted captures and rejected ones with a reason.

    Accepted: status 200, non-empty markup, no error class, a known platform
    and one of the known page kinds.  Rejected rows carry ``reason``: the
    error class, else 'status', else 'empty', else 'kind'.  Every capture lands
    on exactly one side.
    """
    ok, status_ok, html_ok = _acceptance(sites)
    reason = (F.when(F.col("error_class").isNotNull(), F.col("error_class"))
              .when(~status_ok, F.lit("status"))
              .when(~html_ok, F.lit("empty"))
              .otherwise(F.lit("kind")))
    tagged = raw.withColumn("_ok", ok)
    accepted = tagged.where("_ok").select("capture_seq", "platform", "url", "page_kind", "crawl_time", "html")
    rejected = tagged.where(~F.col("_ok")).select("capture_seq", "platform", "url", "page_kind",
                                                  reason.alias("reason"))
    return accepted, rejected


def typed_dispatch(raw: DataFrame, sites: dict[str, Site] | None = None) -> DataFrame:
    """Handler per capture: the page kind for a known (platform, kind) pair,
    else NULL and rejected with reason 'unknown kind'."""
    sites = sites or DEFAULT_SITES
    known = F.coalesce(_known_pairs(sites), F.lit(False))
    handler = F.when(known, F.col("page_kind"))
    return raw.select("capture_seq", handler.alias("handler"), (~known).alias("rejected"),
                      F.when(~known, F.lit("unknown kind")).alias("reason"))


def provenance_defaults(raw: DataFrame, sites: dict[str, Site] | None = None) -> DataFrame:
    """Platform, domain (scheme and host), language, network type and the
    capture's own crawl time, so replays stamp the same values."""
    sites = sites or DEFAULT_SITES
    lang = F.lit(next(iter(sites.values())).lang)
    net = F.lit(next(iter(sites.values())).net_type)
    for s in sites.values():
        lang = F.when(F.col("platform") == s.platform, F.lit(s.lang)).otherwise(lang)
        net = F.when(F.col("platform") == s.platform, F.lit(s.net_type)).otherwise(net)
    return raw.select("capture_seq", "platform", urls.origin("url").alias("domain"),
                      lang.alias("lang"), net.alias("net_type"), "crawl_time")


def page_title(html_col) -> F.Column:
    """Raw text of the first <title> element, trimmed; NULL without one."""
    return text.strip_ws(H.element_inner(html_col, "title"))


def page_archive(raw: DataFrame) -> DataFrame:
    """Archive record of each successful capture: url hash, title, visible
    text and the object path of the stored text."""
    pages = raw.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    h = ids.url_md5("url")
    return pages.select(
        "capture_seq", "platform", "url", h.alias("url_hash"),
        page_title("html").alias("title"),
        text.visible_text("html", full_entities=False).alias("text"),
        F.col("encoding").alias("content_encode"),
        F.concat(F.col("platform"), F.lit("/text/"), h, F.lit(".txt")).alias("object_path"))


def page_text_store(archive: DataFrame) -> DataFrame:
    """One text row per (platform, url_hash): the latest capture's text and path."""
    best = archive.groupBy("platform", "url_hash").agg(
        F.max_by(F.struct("object_path", "text"), "capture_seq").alias("t"))
    return best.select("platform", "url_hash", "t.object_path", "t.text")


def meta_map(html_col, platform_col, sites: dict[str, Site] | None = None) -> F.Column:
    """Meta-tag map of one capture; NULL when the page has no meta element.

    Forum pages map 'charset' to a charset attribute; otherwise the key is the
    name, else property, else http-equiv attribute, and the value the content
    attribute.  Elements without key or content are skipped; a repeated key
    keeps the later value.  Built inside the row.
    """
    sites = sites or DEFAULT_SITES
    forum = is_forum(platform_col, sites)

    def entry(tag, i):
        charset = H.attr(tag, "charset")
        key = F.coalesce(H.attr(tag, "name"), H.attr(tag, "property"), H.attr(tag, "http-equiv"))
        use_charset = forum & charset.isNotNull()
        return F.struct(F.when(use_charset, F.lit("charset")).otherwise(key).alias("k"),
                        F.when(use_charset, charset).otherwise(H.attr(tag, "content")).alias("v"),
                        i.alias("i"))

    def build(tags):
        entries = F.filter(F.transform(tags, entry), lambda e: e["k"].isNotNull() & e["v"].isNotNull())
        kept = H.last_wins(entries, "k", "i")
        return F.when(F.size(tags) > 0, F.map_from_entries(F.transform(kept, lambda e: F.struct(e["k"], e["v"]))))

    return text.let(H.find_all(html_col, r"(?is)(<meta\b[^>]*>)", 1), build)


def page_meta_map(raw: DataFrame, sites: dict[str, Site] | None = None) -> DataFrame:
    """Meta-tag map per capture with at least one meta element (see
    :func:`meta_map`).  Row-local: no shuffle."""
    pages = raw.where(F.col("html").isNotNull()).select("capture_seq", "platform", "html")
    return pages.select("capture_seq", meta_map(F.col("html"), F.col("platform"), sites).alias("meta")) \
        .where(F.col("meta").isNotNull())


def link_pairs(raw: DataFrame) -> DataFrame:
    """(capture_seq, position, key, value) for every <a> element: visible text and href."""
    pages = raw.where(F.col("html").isNotNull()).select("capture_seq", "html")
    anchors = H.find_all("html", r"(?is)(<a\b[^>]*>.*?</a>)", 1)
    df = pages.select("capture_seq", F.posexplode(anchors).alias("position", "a"))
    return df.select("capture_seq", (F.col("position") + 1).alias("position"),
                     text.inner_text(F.regexp_extract("a", r"(?is)^<a\b[^>]*>(.*)</a>$", 1)).alias("key"),
                     H.attr(F.regexp_extract("a", r"(?is)^(<a\b[^>]*>)", 1), "href").alias("value"))


def last_wins_map(pairs: DataFrame, group: str = "capture_seq") -> DataFrame:
    """Map per group from ordered (key, value) pairs, a later pair replacing an
    earlier one with the same key.  One shuffle on (group, key) with partial
    aggregation, then one on group."""
    latest = pairs.groupBy(group, "key").agg(F.max_by("value", "position").alias("value"))
    return latest.groupBy(group).agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("links"))


def link_maps(raw: DataFrame) -> DataFrame:
    """Per capture with links, the map from each link's visible text to its href, a later
    link replacing an earlier one; built inside the row, without a shuffle."""
    anchors = F.transform(H.find_all("html", r"(?is)(<a\b[^>]*>.*?</a>)", 1), lambda a, i: F.struct(
        text.inner_text(F.regexp_extract(a, r"(?is)^<a\b[^>]*>(.*)</a>$", 1)).alias("key"),
        H.attr(F.regexp_extract(a, r"(?is)^(<a\b[^>]*>)", 1), "href").alias("value"), i.alias("i")))
    pages = raw.where(F.col("html").isNotNull()).select("capture_seq", H.last_wins(anchors, "key", "i").alias("kept"))
    return pages.where(F.size("kept") > 0).select("capture_seq", F.map_from_entries(
        F.transform("kept", lambda x: F.struct(x["key"], x["value"]))).alias("links"))


def link_targets(raw: DataFrame) -> DataFrame:
    """Every a href and img src of each capture with markup, in page order."""
    pages = raw.where(F.col("html").isNotNull()).select("capture_seq", "platform", "url", "html")
    tags = H.find_all("html", r"(?is)(<(?:a|img)\b[^>]*>)", 1)
    refs = F.transform(tags, lambda t: F.when(t.rlike(r"(?i)^<a\b"), H.attr(t, "href"))
                       .otherwise(H.attr(t, "src")))
    return pages.select("capture_seq", "platform", "url", F.explode(refs).alias("href")) \
        .where(F.col("href").isNotNull())


def absolute_urls(raw: DataFrame, sites: dict[str, Site] | None = None) -> DataFrame:
    """Distinct (platform, href) of links and image sources, made absolute with
    the platform host unless they start with 'http'; data: sources excluded."""
    refs = link_targets(raw).where(~F.col("href").startswith("data:")).select("platform", "href").distinct()
    return refs.select("platform", "href", urls.absolute("href", host_for(F.col("platform"), sites)).alias("value"))


def failed_pages(raw: DataFrame) -> DataFrame:
    """Captures with a status other than 200 or no response at all."""
    return raw.where(F.col("http_status").isNull() | (F.col("http_status") != 200)).select(
        "capture_seq", "platform", "url", "page_kind", "http_status", "error_class")


def failure_summary(failed_df: DataFrame) -> DataFrame:
    """Failed captures and distinct failed urls per (platform, error class);
    a missing class with a bad status counts as 'http'."""
    cls = F.coalesce(F.col("error_class"), F.when(F.col("http_status").isNotNull(), F.lit("http")))
    return failed_df.groupBy("platform", cls.alias("error_class")).agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("url").alias("failed_urls"))


def daily_capture_counts(captures: DataFrame) -> DataFrame:
    """Captures, failures and distinct urls per (platform, page kind, day), of raw captures or a crawl log."""
    return with_outcome(captures).groupBy("platform", "page_kind", F.to_date("crawl_time").alias("day")).agg(
        F.count(F.lit(1)).alias("captures"),
        F.count(F.when(F.col("failed"), F.lit(1))).alias("failed"),
        F.countDistinct("url").alias("urls"))


def retry_eligible(captures: DataFrame) -> DataFrame:
    """Pages (by canonical url) whose latest capture failed, with the attempt count; from raw captures or a crawl log."""
    tagged = with_outcome(captures).select(urls.canonical("url").alias("curl"), "capture_seq",
                                           F.col("reason").alias("err"), F.col("failed").alias("bad"))
    g = tagged.groupBy("curl").agg(
        F.max_by(F.struct("capture_seq", "bad", "err"), "capture_seq").alias("last"),
        F.count(F.lit(1)).alias("attempts"))
    return g.where("last.bad").select(F.col("curl").alias("url"), F.col("last.capture_seq").alias("last_capture_seq"),
                                      F.col("last.err").alias("last_error"), "attempts")
