"""Entity jobs over observation logs: folds, batch merge, reports on current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webfold.operators import dedup as D
from webfold.operators import fold as FO
from webfold.operators import history as HI
from webfold.operators import influence as IN
from webfold.operators import reports as R
from webfold.operators import tables as TB
from webfold.session import scratch_path
from webfold.sources import tables as S
from webfold.streaming import upsert as U


def current_posts(spark: SparkSession, base: str) -> DataFrame:
    return FO.fold(S.post_obs(spark, base), FO.POST)


def current_users(spark: SparkSession, base: str) -> DataFrame:
    return FO.fold(S.user_obs(spark, base), FO.USER)


def current_goods(spark: SparkSession, base: str) -> DataFrame:
    return FO.fold(S.goods_obs(spark, base), FO.GOODS)


def post_state_fold(spark: SparkSession, base: str) -> DataFrame:
    """Fold post observations and write the current post table."""
    return TB.write_table(current_posts(spark, base), scratch_path(spark, "cur_post"))


def user_state_fold(spark: SparkSession, base: str) -> DataFrame:
    """Fold member observations and write the current user table."""
    return TB.write_table(current_users(spark, base), scratch_path(spark, "cur_user"))


def goods_state_fold(spark: SparkSession, base: str) -> DataFrame:
    """Fold item observations and write the current goods table."""
    return TB.write_table(current_goods(spark, base), scratch_path(spark, "cur_goods"))


def post_batch_merge(spark: SparkSession, base: str) -> DataFrame:
    """Apply post observations batch by batch to a versioned current table."""
    return U.batch_merge(spark, S.post_obs(spark, base), FO.POST, scratch_path(spark, "post_batches"))


def hot_topics(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return R.hot_topics(current_posts(spark, base), k)


def member_activity(spark: SparkSession, base: str) -> DataFrame:
    return R.member_activity(current_posts(spark, base))


def post_user_key(spark: SparkSession, base: str) -> DataFrame:
    return R.post_user_key(current_posts(spark, base), current_users(spark, base))


def vendor_keys(spark: SparkSession, base: str) -> DataFrame:
    return R.vendor_keys(current_goods(spark, base))


def vendor_profiles(spark: SparkSession, base: str) -> DataFrame:
    return R.vendor_profiles(current_goods(spark, base))


def indicator_extraction(spark: SparkSession, base: str) -> DataFrame:
    return R.indicators(current_posts(spark, base), "content")


def entity_uuid(spark: SparkSession, base: str) -> DataFrame:
    return R.entity_uuids(S.post_obs(spark, base), S.user_obs(spark, base), S.goods_obs(spark, base))


def column_whitelist(spark: SparkSession, base: str) -> DataFrame:
    return FO.whitelist(S.user_obs(spark, base), FO.USER_COLUMNS)


def price_parse(spark: SparkSession, base: str) -> DataFrame:
    return R.price_parse(S.goods_obs(spark, base))


def daily_dedup(spark: SparkSession, base: str) -> DataFrame:
    g = D.daily_dedup(S.goods_obs(spark, base), "goods_id", "goods")
    u = D.daily_dedup(S.user_obs(spark, base), "user_id", "user")
    return g.unionByName(u)


def versioned_post_dedup(spark: SparkSession, base: str) -> DataFrame:
    return D.versioned_dedup(S.post_obs(spark, base))


def post_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Keywords of current posts (title and content) and items (name and category)."""
    posts = current_posts(spark, base).select(
        F.lit("post").alias("kind"), "platform", F.col("post_id").alias("id"),
        F.concat_ws(" ", "title", "content").alias("text"))
    goods = current_goods(spark, base).select(
        F.lit("goods").alias("kind"), "platform", F.col("goods_id").alias("id"),
        F.concat_ws(" ", "goods_name", "crawl_category").alias("text"))
    return R.keywords(posts.unionByName(goods), ["kind", "platform", "id"], "text")


def entity_tagging(spark: SparkSession, base: str) -> DataFrame:
    """Named entities of current post content and of captured page text."""
    from webfold.operators import pages as P
    posts = current_posts(spark, base).select(
        F.lit("post").alias("source"), F.col("post_id").alias("id"), F.col("content").alias("text"))
    pages = P.page_archive(S.raw_pages(spark, base)).select(
        F.lit("page").alias("source"), F.col("capture_seq").cast("string").alias("id"), "text")
    return R.entity_tags(posts.unionByName(pages), ["source", "id"], "text")


def threat_level(spark: SparkSession, base: str) -> DataFrame:
    return R.threat_levels(current_goods(spark, base), current_users(spark, base))


def category_trends(spark: SparkSession, base: str) -> DataFrame:
    """Items, new items, vendors and median price of each market category, month by month."""
    return HI.category_trends(S.goods_obs(spark, base), current_goods(spark, base))


def member_influence(spark: SparkSession, base: str) -> DataFrame:
    """Members scored by who replies to whose topics across all current posts."""
    return IN.member_influence(current_posts(spark, base))
