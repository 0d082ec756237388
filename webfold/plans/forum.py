"""Forum jobs over captured pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webfold.operators import forum as FR
from webfold.operators import members as MB
from webfold.operators import reports as R
from webfold.operators import tables as TB
from webfold.session import scratch_path
from webfold.sources import tables as S


def board_directory(spark: SparkSession, base: str, exclude=("Trash",)) -> DataFrame:
    return FR.board_directory(S.raw_pages(spark, base), exclude)


def forum_pagination(spark: SparkSession, base: str) -> DataFrame:
    return FR.forum_pagination(S.raw_pages(spark, base))


def topic_list_rows(spark: SparkSession, base: str) -> DataFrame:
    return FR.topic_list_rows(S.raw_pages(spark, base))


def thread_messages(spark: SparkSession, base: str) -> DataFrame:
    return FR.thread_messages(S.raw_pages(spark, base))


def quote_edges(spark: SparkSession, base: str) -> DataFrame:
    return FR.quote_edges(FR.thread_messages_full(S.raw_pages(spark, base)))


def reaction_counts(spark: SparkSession, base: str) -> DataFrame:
    return FR.reaction_counts(FR.thread_messages_full(S.raw_pages(spark, base)))


def user_links(spark: SparkSession, base: str) -> DataFrame:
    return FR.user_links(FR.thread_messages_full(S.raw_pages(spark, base)))


def user_profiles(spark: SparkSession, base: str) -> DataFrame:
    return FR.user_profiles(S.raw_pages(spark, base))


def image_manifest(spark: SparkSession, base: str) -> DataFrame:
    return FR.image_entries(FR.thread_messages_full(S.raw_pages(spark, base)))


def forum_site_stats(spark: SparkSession, base: str) -> DataFrame:
    return FR.forum_site_stats(S.raw_pages(spark, base))


def content_gate_flags(spark: SparkSession, base: str) -> DataFrame:
    return FR.content_gate_flags(FR.thread_messages_full(S.raw_pages(spark, base)))


def topic_thread_join(spark: SparkSession, base: str) -> DataFrame:
    raw = S.raw_pages(spark, base)
    return FR.topic_thread_join(FR.topic_list_rows(raw), FR.thread_messages(raw))


def profile_join(spark: SparkSession, base: str) -> DataFrame:
    raw = S.raw_pages(spark, base)
    links = FR.user_links(FR.thread_messages_full(raw))
    return FR.profile_join(links, FR.user_profiles(raw, carry=("url",)))


def record_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Validity of every topic-list record; writes the quarantined records with
    their reasons and queues the pages holding them for retry."""
    raw = S.raw_pages(spark, base)
    rows = TB.write_table(FR.topic_list_rows(raw), scratch_path(spark, "topic_list_rows"))
    checked = FR.record_quarantine(rows)
    out = TB.write_table(checked, scratch_path(spark, "record_checks"))
    bad = out.where(~F.col("valid"))
    TB.write_table(bad, scratch_path(spark, "quarantine"))
    retry = bad.select("capture_seq").distinct().join(raw.select("capture_seq", "url"), "capture_seq")
    TB.write_table(retry, scratch_path(spark, "retry_queue"))
    return out


def thread_sizes(spark: SparkSession, base: str) -> DataFrame:
    msgs = FR.thread_messages_full(S.raw_pages(spark, base))
    return R.thread_sizes(msgs)


def reply_graph(spark: SparkSession, base: str) -> DataFrame:
    msgs = FR.thread_messages_full(S.raw_pages(spark, base))
    return R.reply_graph(FR.quote_edges(msgs, carry=("user_id",)))


def member_directory(spark: SparkSession, base: str) -> DataFrame:
    """Every forum member seen anywhere in the captures."""
    return MB.member_directory(S.raw_pages(spark, base))


def posting_hours(spark: SparkSession, base: str) -> DataFrame:
    """Hours of the week in which the forum is busy."""
    return MB.posting_hours(S.raw_pages(spark, base))
