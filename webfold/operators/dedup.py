"""Observation dedup: once per item or member per day, and once per post version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_dedup(obs: DataFrame, id_col: str, kind: str, seq: str = "obs_seq") -> DataFrame:
    """At most one observation per (platform, id, calendar day of crawl_time):
    the one with the smallest sequence number.  Replays collapse."""
    g = obs.groupBy("platform", F.col(id_col).alias("id"), F.to_date("crawl_time").alias("day")) \
        .agg(F.min(seq).alias(seq))
    return g.select(F.lit(kind).alias("kind"), "platform", "id", "day", seq)


def versioned_dedup(obs: DataFrame, seq: str = "obs_seq") -> DataFrame:
    """One row per (platform, url, update_time) version; a NULL update time is one version."""
    return obs.groupBy("platform", "url", "update_time").agg(F.min(seq).alias(seq))
