"""Declared schemas and readers for the input tables.

Files are read with a declared schema (no inference), so a job sees the same
column types whatever the writer of the files chose, and streaming readers can
use the same schema.  Timestamps are zone-less wall-clock values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _TS, _B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_PAGES = _schema(("capture_seq", _L), ("platform", _S), ("url", _S), ("page_kind", _S),
                    ("http_status", _I), ("encoding", _S), ("html", _S), ("crawl_time", _TS),
                    ("error_class", _S))

POST_OBS = _schema(("obs_seq", _L), ("platform", _S), ("post_id", _S), ("topic_type", _S),
                   ("topic_id", _S), ("user_id", _S), ("user_name", _S), ("url", _S), ("title", _S),
                   ("content", _S), ("label", _S), ("commented_count", _L), ("clicks_times", _L),
                   ("thumbs_up", _L), ("thumbs_down", _L), ("publish_time", _TS),
                   ("update_time", _TS), ("crawl_time", _TS), ("ingest_batch", _I))

USER_OBS = _schema(("obs_seq", _L), ("platform", _S), ("user_id", _S), ("user_name", _S),
                   ("user_description", _S), ("url", _S), ("register_time", _TS),
                   ("last_active_time", _TS), ("post_counts", _L), ("user_img", _S),
                   ("crawl_time", _TS), ("ingest_batch", _I))

GOODS_OBS = _schema(("obs_seq", _L), ("platform", _S), ("goods_id", _S), ("goods_name", _S),
                    ("user_name", _S), ("crawl_category", _S), ("goods_ship_to", _S), ("price", _S),
                    ("sku_quantify", _L), ("goods_browse_count", _L), ("goods_feedback_count", _L),
                    ("goods_buyer", _S), ("crawl_time", _TS), ("ingest_batch", _I))

SEED_URLS = _schema(("url", _S), ("platform", _S), ("added_time", _TS))

CRAWL_CHECKPOINTS = _schema(("spider_name", _S), ("plate_name", _S), ("page_count", _I),
                            ("page_crawled_count", _I), ("page_limit", _I))

PROGRESS_UPDATES = _schema(("update_seq", _L), ("spider_name", _S), ("plate_name", _S),
                           ("page_count", _I), ("page_crawled_count", _I), ("update_time", _TS))

SEEN_REQUESTS = _schema(("url", _S), ("platform", _S), ("method", _S), ("first_seen", _TS))

IMAGE_FETCHES = _schema(("url", _S), ("ok", _B), ("path", _S), ("platform", _S), ("fetch_time", _TS))

SCHEMAS = {
    "raw_pages": RAW_PAGES, "post_obs": POST_OBS, "user_obs": USER_OBS, "goods_obs": GOODS_OBS,
    "seed_urls": SEED_URLS, "crawl_checkpoints": CRAWL_CHECKPOINTS,
    "progress_updates": PROGRESS_UPDATES, "seen_requests": SEEN_REQUESTS,
    "image_fetches": IMAGE_FETCHES,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def raw_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_pages")


def post_obs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "post_obs")


def user_obs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_obs")


def goods_obs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "goods_obs")


def seed_urls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "seed_urls")


def crawl_checkpoints(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "crawl_checkpoints")


def progress_updates(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "progress_updates")


def seen_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "seen_requests")


def image_fetches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "image_fetches")
