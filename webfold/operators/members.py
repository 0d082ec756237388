"""Who takes part in the forum, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webfold.functions import html as H
from webfold.functions import ids, text
from webfold.operators import forum as FR
from webfold.sites import FORUM, Site


def member_directory(raw: DataFrame, site: Site = FORUM) -> DataFrame:
    """Every member seen on topic lists, thread pages or profiles, one row each; guests are left out.

    The name comes from the member's first profile capture that shows one, else from the
    first place that names the member as author, so a restricted profile hides nothing that was seen elsewhere.
    ``profile`` is 'open' if any profile capture was, 'restricted' if all were restricted, 'none' without one.
    """
    topics = FR.topic_list_rows(raw, carry=("crawl_time",)).select(
        "user_id", "user_name", "capture_seq", "position", "crawl_time", F.lit("topic").alias("seen"), "post_id")
    messages = FR.thread_messages_full(raw, carry=("crawl_time",)).select(
        "user_id", "user_name", "capture_seq", "position", "crawl_time",
        F.when(F.col("topic_type") == "comment", "comment").otherwise("opening").alias("seen"), "post_id")
    closed = F.coalesce(H.element_inner("html", "title").contains("problems"), F.lit(False))
    profiles = FR.user_profiles(raw, carry=("crawl_time", "html")).select(
        "user_id", "user_name", "capture_seq", F.lit(0).alias("position"), "crawl_time",
        F.when(closed, "restricted").otherwise("open").alias("seen"), F.lit(None).cast("string").alias("post_id"),
        "register_time")
    seen, seq = F.col("seen"), F.struct("capture_seq", "position")
    own = seen.isin("open", "restricted")
    first = lambda c, rows: F.min_by(c, F.when(rows & F.col(c).isNotNull(), seq))
    all_ = topics.unionByName(messages).unionByName(profiles, allowMissingColumns=True)
    return all_.where(F.col("user_id").isNotNull() & ~F.col("user_id").startswith("None:")).groupBy("user_id").agg(
        F.coalesce(first("user_name", own), first("user_name", ~own)).alias("user_name"),
        first("register_time", own).alias("register_time"),
        F.coalesce(F.min(F.when(own, seen)), F.lit("none")).alias("profile"),
        F.countDistinct(F.when(seen == "topic", F.col("post_id"))).alias("topics"),
        F.countDistinct(F.when(seen == "comment", F.col("post_id"))).alias("comments"),
        F.min("crawl_time").alias("first_seen"), F.max("crawl_time").alias("last_seen")) \
        .select("user_id", ids.entity_uuid(F.lit(site.platform), F.col("user_id")).alias("uuid"), "user_name",
                "register_time", "profile", "topics", "comments", "first_seen", "last_seen")


def posting_hours(raw: DataFrame) -> DataFrame:
    """Messages and authors per weekday (1 is Monday) and hour in true UTC time.

    Page times carry their offset, which is applied here whatever the session's time zone.
    A message counts once, as its latest capture shows it; times of another form are left out.
    """
    shown = H.attr(H.find("m", r"(<time [^>]*>)"), "datetime")
    offset = F.regexp_extract(shown, r"T[0-9:]{8}([+-][0-9]{4})$", 1)
    minutes = F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 4, 2).try_cast("int")
    signed = F.when(offset.startswith("-"), -minutes).otherwise(minutes)
    utc = text.iso_wallclock(shown) - F.make_dt_interval(mins=signed)
    latest = FR.thread_messages_full(raw).select("post_id", "user_id", "capture_seq", "position", utc.alias("utc")) \
        .where("post_id is not null and utc is not null").groupBy("post_id") \
        .agg(F.max_by(F.struct("utc", "user_id"), F.struct("capture_seq", "position")).alias("m"))
    return latest.groupBy((F.weekday("m.utc") + 1).alias("weekday"), F.hour("m.utc").alias("hour")) \
        .agg(F.count("*").alias("messages"), F.countDistinct("m.user_id").alias("authors"))
