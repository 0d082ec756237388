"""Page-level jobs: ingest, dispatch, archive, text store, meta and link maps, failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webfold.functions import text
from webfold.operators import history as HI
from webfold.operators import fold as FO
from webfold.operators import links as LK
from webfold.operators import pages as P
from webfold.operators import tables as TB
from webfold.session import scratch_path
from webfold.sources import files as SF
from webfold.sources import tables as S


def raw_page_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Read capture files with the declared schema, write accepted captures
    partitioned by platform (and page kind, so every extraction job over the
    accepted table reads only its own kind's files), write rejects with their reason and a count of
    rejects per reason; returns the accepted captures."""
    accepted, rejected = P.split_ingest(S.raw_pages(spark, base))
    out = scratch_path(spark, "ingest")
    acc = TB.write_table(accepted, f"{out}/accepted", partition_by=["platform", "page_kind"])
    rej = TB.write_table(rejected, f"{out}/rejected")
    TB.write_table(rej.groupBy("reason").count(), f"{out}/reject_counts")
    return acc.select("capture_seq", "platform", "url", "page_kind", "crawl_time", "html")


def typed_dispatch(spark: SparkSession, base: str) -> DataFrame:
    """Handler per capture; unknown (platform, kind) pairs are written to the reject table."""
    raw = S.raw_pages(spark, base)
    routed = TB.write_table(P.typed_dispatch(raw), scratch_path(spark, "dispatch"))
    rej = routed.where("rejected").join(raw.select("capture_seq", "platform", "page_kind", "url"), "capture_seq")
    TB.write_table(rej, scratch_path(spark, "dispatch_rejects"))
    return routed


def provenance_defaults(spark: SparkSession, base: str) -> DataFrame:
    return P.provenance_defaults(S.raw_pages(spark, base))


def page_archive(spark: SparkSession, base: str) -> DataFrame:
    """Archive records of accepted captures; writes the page text table (keyed by
    url hash) and the page records table (keyed by url, first capture kept)."""
    out = scratch_path(spark, "archive")
    arch = TB.write_table(P.page_archive(S.raw_pages(spark, base)), f"{out}/records_by_capture")
    TB.write_table(P.page_text_store(arch), f"{out}/page_text")
    TB.write_table(FO.insert_if_absent(arch.drop("text"), "url", "capture_seq"), f"{out}/page_records")
    return arch


def page_text_store(spark: SparkSession, base: str) -> DataFrame:
    """The page text table: one row per (platform, url hash), written as one table."""
    store = P.page_text_store(P.page_archive(S.raw_pages(spark, base)))
    return TB.write_table(store, scratch_path(spark, "page_text"))


def insert_if_absent(spark: SparkSession, base: str) -> DataFrame:
    """Page records stored once per url: the first capture wins, later ones never update it."""
    arch = P.page_archive(S.raw_pages(spark, base)).select("url", "capture_seq", "url_hash", "title")
    return TB.write_table(FO.insert_if_absent(arch, "url", "capture_seq"), scratch_path(spark, "page_records"))


def page_meta_map(spark: SparkSession, base: str) -> DataFrame:
    return P.page_meta_map(S.raw_pages(spark, base))


def last_wins_map(spark: SparkSession, base: str) -> DataFrame:
    return P.link_maps(S.raw_pages(spark, base))


def absolute_urls(spark: SparkSession, base: str) -> DataFrame:
    return P.absolute_urls(S.raw_pages(spark, base))


def failed_pages(spark: SparkSession, base: str) -> DataFrame:
    return P.failed_pages(S.raw_pages(spark, base))


def failure_summary(spark: SparkSession, base: str) -> DataFrame:
    return P.failure_summary(P.failed_pages(S.raw_pages(spark, base)))


def daily_capture_counts(spark: SparkSession, base: str) -> DataFrame:
    return P.daily_capture_counts(S.raw_pages(spark, base))


def retry_eligible(spark: SparkSession, base: str) -> DataFrame:
    return P.retry_eligible(S.raw_pages(spark, base))


def entity_decode(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw page titles with their character references decoded."""
    titles = S.raw_pages(spark, base).where(F.col("html").isNotNull()) \
        .select(P.page_title("html").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return titles.select("raw", text.decode_entities("raw", full=True).alias("value"))


def page_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every page's visible text, with when it was first and last seen."""
    return HI.page_versions(S.raw_pages(spark, base))


def site_records(spark: SparkSession, base: str) -> DataFrame:
    """One complete record per crawled site, written as the current site table."""
    return TB.write_table(HI.site_records(S.raw_pages(spark, base)), scratch_path(spark, "site_records"))


def link_index(spark: SparkSession, base: str) -> DataFrame:
    """Who links to each address of the crawl, and whether it was captured."""
    return LK.link_index(S.raw_pages(spark, base))


def page_dump_ingest(spark: SparkSession, folder: str, listed: DataFrame) -> DataFrame:
    """Page records of raw HTML files, each in its own character set, written as a table."""
    pages = SF.page_files(spark, folder, listed)
    return TB.write_table(pages.select("*", P.page_title("html").alias("title"),
                                       text.visible_text("html", full_entities=False).alias("text")),
                          scratch_path(spark, "page-dump"))
