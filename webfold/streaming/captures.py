"""Continuous ingest of captured pages into the current tables.

Raw captures arrive as files and are read with ``readStream`` and the
declared capture schema.  Members (profile pages), site records (home pages)
and page records (any page) are each read from a single capture, so every
micro-batch extracts its own accepted captures without looking at other pages and
merges the observations into the next version of each table.

A post or an item needs pages of several kinds, which may arrive in different
micro-batches, any time apart.  Messages wait in streaming state for their
thread's list facts (see :mod:`webfold.streaming.waiting`); listing, item and
feedback rows are stored until an item has all three.  Either way the current table is
written after every micro-batch.

The accepted captures of a micro-batch are cached while several tables
read them and released afterwards; a lost cache block is recomputed from the
batch's files.  After a stop, the micro-batch under way runs again and writes the same versions
again; every merge is idempotent, so a file delivered twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webfold.operators import fold as FO
from webfold.operators import forum as FR
from webfold.operators import market as M
from webfold.operators import observations as OB
from webfold.operators import pages as P
from webfold.operators import tables as TB
from webfold.sites import FORUM, MARKET
from webfold.sources import tables as S
from webfold.streaming import upsert as SU
from webfold.streaming import waiting as W

# Entity table name -> (fold rules, observation builder over accepted captures).
ENTITIES = {
    "user": (FO.USER, OB.member_observations),
    "site": (FO.SITE, OB.site_observations),
    "original_page": (FO.PAGE, OB.page_observations),
}

# Rows that goods are made of: name -> (builder over accepted captures, key).
GOODS_ROWS = {
    "listing_rows": (M.market_listing_rows, ["capture_seq", "position"]),
    "item_rows": (lambda raw: M.goods_detail(raw, carry=("url", "crawl_time")), ["capture_seq"]),
    "feedback": (M.feedback_summary, ["capture_seq"]),
}

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _no_captures(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], S.RAW_PAGES)


def run_capture_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int = 32) -> dict[str, DataFrame]:
    """Process every available capture file, then return the current member, site and page tables."""
    for name, (spec, build) in ENTITIES.items():
        nothing = FO.observations_as_state(build(_no_captures(spark)), spec)
        FO.merge_states(nothing, spec).write.mode("ignore").parquet(f"{table_dir}/{name}/version=0")

    def apply(batch: DataFrame, n: int) -> None:
        accepted = P.accepted_captures(batch).persist()
        try:
            for name, (spec, build) in ENTITIES.items():
                SU.upsert_batch(build(accepted), f"{table_dir}/{name}", n, spec)
        finally:
            accepted.unpersist()

    SU.finish(SU.start_batches(SU.file_stream(spark, source_dir, S.RAW_PAGES, max_files_per_trigger), apply, checkpoint_dir))
    return {name: SU.read_current(spark, f"{table_dir}/{name}", spec) for name, (spec, _) in ENTITIES.items()}


def run_post_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int = 32) -> DataFrame:
    """Process every available capture file, then return the current posts.

    A micro-batch writes the messages that it made ready or changed, and the post table
    as the next version under ``table_dir``/post.
    """
    def extracted(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
        accepted = P.accepted_captures(raw).where(F.col("platform") == FORUM.platform)
        return FR.list_facts(FR.topic_list_rows(accepted), "capture_seq", "position"), FR.run_messages(accepted)

    listed, messages = extracted(_no_captures(spark))
    shapes = {"body": messages.schema, "facts": listed.schema["t"].dataType}
    exact = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    place = ["capture_seq", "position"]

    def latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*place).agg(F.max_by(F.struct("body", "facts"), "batch").alias("r"), F.max("batch").alias("batch")) \
            .select(*place, "r.*", "batch")

    def parsed(ready: DataFrame) -> DataFrame:
        return ready.select(*place, *[F.from_json(c, shape, exact).alias(c) for c, shape in shapes.items()])

    def posts(rows: DataFrame) -> DataFrame:
        return FR.posts_with_facts(rows.select("body.*", F.col("facts").alias("t")))

    def apply(batch: DataFrame, n: int) -> None:
        rows = parsed(batch).withColumn("batch", F.lit(n))  # stored parsed: each later version reads them again
        posts(TB.write_version(rows, f"{table_dir}/messages", n, latest)).write.mode("overwrite") \
            .parquet(f"{table_dir}/post/version={n}")

    posts(parsed(spark.createDataFrame([], W.READY))).write.mode("ignore").parquet(f"{table_dir}/post/version=0")
    source = extracted(SU.file_stream(spark, source_dir, S.RAW_PAGES, max_files_per_trigger))
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, ROCKSDB)
    try:
        SU.finish(SU.start_batches(W.ready_messages(*source), apply, checkpoint_dir, output_mode="update"))
    finally:
        spark.conf.set(setting, before)
    return TB.newest_version(spark, f"{table_dir}/post")


def run_goods_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int = 32) -> DataFrame:
    """Process every available capture file, then return the current goods.

    A micro-batch stores the rows it extracted and writes the goods table as the next version under ``table_dir``/goods.
    """
    def apply(batch: DataFrame, n: int) -> None:
        accepted = P.accepted_captures(batch).where(F.col("platform") == MARKET.platform)
        stored = [TB.add_rows(build(accepted), f"{table_dir}/{name}", n, key) for name, (build, key) in GOODS_ROWS.items()]
        M.goods_table(*stored).write.mode("overwrite").parquet(f"{table_dir}/goods/version={n}")

    nothing = M.goods_table(*[build(_no_captures(spark)) for build, _ in GOODS_ROWS.values()])
    nothing.write.mode("ignore").parquet(f"{table_dir}/goods/version=0")
    SU.finish(SU.start_batches(SU.file_stream(spark, source_dir, S.RAW_PAGES, max_files_per_trigger), apply, checkpoint_dir))
    return TB.newest_version(spark, f"{table_dir}/goods")
