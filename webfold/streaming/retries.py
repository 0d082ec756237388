"""Retries while a crawl is running: outages of pages from a stream of captures.

Every micro-batch stores its captures without markup and writes two tables: all
outages so far, and the list of pages that must be asked for again.  Captures
of a page are ordered by number, so late files change nothing but the outages they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webfold.functions import urls
from webfold.operators import pages as P
from webfold.operators import tables as TB
from webfold.sources import tables as S
from webfold.streaming import upsert as SU


def attempts(raw: DataFrame) -> DataFrame:
    """``(url, capture_seq, crawl_time, error)`` of every capture by canonical url; no error means success."""
    return raw.select(urls.canonical("url").alias("url"), "capture_seq", "crawl_time",
                      F.when(P.failed(), P.failure_reason()).alias("error"))


def outages(tried: DataFrame) -> DataFrame:
    """One row for each longest run of consecutive failures of a page, with the capture that ended it.

    Captures between two successes belong together, and so does the success
    that follows them: numbering captures by the successes before them groups both.
    """
    before = Window.partitionBy("url").orderBy("capture_seq").rowsBetween(Window.unboundedPreceding, -1)
    bad, seq = F.col("error").isNotNull(), F.col("capture_seq")
    runs = tried.withColumn("run", F.coalesce(F.count(F.when(~bad, 1)).over(before), F.lit(0))).groupBy("url", "run").agg(
        F.min(F.when(bad, seq)).alias("first_failed_seq"), F.max(F.when(bad, seq)).alias("last_failed_seq"),
        F.count("error").alias("failures"), F.max_by("error", F.when(bad, seq)).alias("last_error"),
        F.max(F.when(~bad, seq)).alias("recovered_seq"), F.max(F.when(~bad, F.col("crawl_time"))).alias("recovered_time"))
    return runs.where("failures > 0").drop("run")


def run_retry_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int = 32) -> DataFrame:
    """Process every available capture file, then return the outages; the pages to retry are in ``table_dir``/retry."""
    def apply(batch: DataFrame, n: int) -> None:
        found = outages(TB.add_rows(attempts(batch), f"{table_dir}/attempts", n, ["capture_seq"]))
        found.write.mode("overwrite").parquet(f"{table_dir}/outages/version={n}")
        spark.read.parquet(f"{table_dir}/outages/version={n}").where("recovered_seq is null") \
            .select("url", "last_error", "failures").write.mode("overwrite").parquet(f"{table_dir}/retry/version={n}")

    outages(attempts(spark.createDataFrame([], S.RAW_PAGES))).write.mode("ignore").parquet(f"{table_dir}/outages/version=0")
    SU.finish(SU.start_batches(SU.file_stream(spark, source_dir, S.RAW_PAGES, max_files_per_trigger), apply, checkpoint_dir))
    return TB.newest_version(spark, f"{table_dir}/outages")
