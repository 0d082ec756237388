"""Streaming once-per-day dedup with state bounded by event time.

Observations arrive as files; the job keeps, per (platform, id, day), the
smallest sequence number, the day being the date of the crawl time as the batch job has it.
A watermark ten days behind the newest crawl time lets Spark drop the state of
closed days, so files must arrive in delivery order: rows of one micro-batch may stand in any
order, but a row that comes in a later one may be at most ten days old.  Each micro-batch's updated groups
are merged into the next version of the result table by the smallest sequence per
key, which is idempotent, so a restart or a re-delivered file leaves the same rows.

Closed days leave the state with the next micro-batch that has rows.  Spark's extra micro-batches without
rows, which only do that sooner, are off: each would write the whole table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webfold.operators import tables as TB
from webfold.streaming import upsert as SU


def run_daily_dedup_stream(spark: SparkSession, source_dir: str, schema: T.StructType, id_col: str,
                           table: str, checkpoint_dir: str, lateness: str = "10 days",
                           max_files_per_trigger: int = 1000, seq: str = "obs_seq") -> DataFrame:
    """Process every available file and return ``(platform, <id_col>, day, <seq>)``."""
    def daily(obs: DataFrame) -> DataFrame:
        # the window only bounds the state; a day that spans two windows is merged in the result table
        return obs.withColumn("_ts", F.col("crawl_time").cast("timestamp")).withWatermark("_ts", lateness) \
            .groupBy("platform", id_col, F.to_date("crawl_time").alias("day"), F.window("_ts", "1 day").alias("w")) \
            .agg(F.min(seq).alias(seq)).select("platform", id_col, "day", seq)

    def smallest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("platform", id_col, "day").agg(F.min(seq).alias(seq))

    daily(spark.createDataFrame([], schema)).write.mode("ignore").parquet(f"{table}/version=0")
    stream = daily(SU.file_stream(spark, source_dir, schema, max_files_per_trigger))
    setting = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        SU.finish(SU.start_batches(stream, lambda batch, n: TB.write_version(batch, table, n, smallest), checkpoint_dir,
                                   output_mode="update"))
    finally:
        spark.conf.set(setting, before)
    return TB.newest_version(spark, table)
