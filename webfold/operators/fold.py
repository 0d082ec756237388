"""Field-scoped upsert as a mergeable aggregate.

An entity table keeps, per key, the values of its *first* observation for the
first-write columns (even when NULL) and, for every update column, the value
of the *latest* observation where that column is not NULL.

The state of one key is a row of structs:
  ``_first``   = struct(seq, <first-write columns>)  -- smallest seq wins
  ``<col>``    = struct(seq, v)                       -- largest seq with v not NULL
Merging two states takes min/max per struct by ``seq``.  That merge is
associative, commutative and idempotent, so batches may arrive in any order,
be split anyhow, or be replayed, and the folded result stays the same.  It
runs as one hash shuffle on the key with partial (map-side) aggregation, so a
hot key is pre-reduced in every task before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webfold.functions import ids


@dataclass(frozen=True)
class EntitySpec:
    name: str
    key: tuple[str, ...]
    first_cols: tuple[str, ...]
    update_cols: tuple[str, ...]
    id_col: str                      # source id used for the content-addressed uuid
    seq: str = "obs_seq"

    @property
    def columns(self) -> list[str]:
        return ["uuid", *self.key, *self.first_cols, *self.update_cols]


POST = EntitySpec(
    "post", ("platform", "post_id"),
    ("topic_type", "topic_id", "user_id", "user_name", "url", "title", "content", "label"),
    ("commented_count", "clicks_times", "thumbs_up", "thumbs_down", "publish_time", "update_time", "crawl_time"),
    "post_id")

USER = EntitySpec(
    "user", ("platform", "user_id"),
    ("user_name", "user_description", "url", "register_time"),
    ("last_active_time", "user_img", "post_counts", "crawl_time"),
    "user_id")

GOODS = EntitySpec(
    "goods", ("platform", "goods_id"),
    ("goods_name", "user_name", "crawl_category", "goods_ship_to"),
    ("price", "sku_quantify", "goods_browse_count", "goods_feedback_count", "goods_buyer", "crawl_time"),
    "goods_id")

# Site records: key (platform, domain).  First-write: service type, the label
# list and snapshot name of the first capture; update list: image hash, status,
# the sidebar counters (forum) or category total (market), and crawl time.
SITE = EntitySpec("site", ("platform", "domain"), ("service_type", "goods_label", "snapshot_name"),
                     ("image_hash", "last_status", "scale", "goods_count", "crawl_time"), "domain")
# Page records: key (platform, url).  First-write: url hash, encoding, meta map
# and title; update list: the snapshot name and path, the stored-text path
# (``content``) and crawl time.
PAGE = EntitySpec("original_page", ("platform", "url"), ("url_hash", "content_encode", "meta", "title"),
                     ("snapshot_name", "snapshot_oss_path", "content", "crawl_time"), "url")


SPECS = {s.name: s for s in (POST, USER, GOODS, SITE, PAGE)}


def observations_as_state(obs: DataFrame, spec: EntitySpec) -> DataFrame:
    """Turn observation rows into single-row states (no aggregation yet)."""
    seq = F.col(spec.seq)
    first = F.struct(seq.alias("seq"), *[F.col(c) for c in spec.first_cols]).alias("_first")
    upd = [F.when(F.col(c).isNotNull(), F.struct(seq.alias("seq"), F.col(c).alias("v"))).alias(c)
           for c in spec.update_cols]
    return obs.select(*spec.key, first, *upd)


def merge_states(state: DataFrame, spec: EntitySpec) -> DataFrame:
    """Combine any number of state rows per key into one."""
    aggs = [F.min_by("_first", F.col("_first.seq")).alias("_first")]
    aggs += [F.max_by(c, F.col(c + ".seq")).alias(c) for c in spec.update_cols]
    return state.groupBy(*spec.key).agg(*aggs)


def state_to_current(state: DataFrame, spec: EntitySpec) -> DataFrame:
    """Plain current rows from merged state."""
    return state.select(
        ids.entity_uuid(F.col("platform"), F.col(spec.id_col)).alias("uuid"), *spec.key,
        *[F.col("_first." + c).alias(c) for c in spec.first_cols],
        *[F.col(c + ".v").alias(c) for c in spec.update_cols])


def fold(obs: DataFrame, spec: EntitySpec) -> DataFrame:
    """One current row per key from all observations (one shuffle)."""
    return state_to_current(merge_states(observations_as_state(obs, spec), spec), spec)


def upsert(state: DataFrame | None, batch_obs: DataFrame, spec: EntitySpec) -> DataFrame:
    """New state after applying one batch of observations to stored state."""
    new = observations_as_state(batch_obs, spec)
    return merge_states(new if state is None else state.unionByName(new), spec)


def insert_if_absent(records: DataFrame, key: str, seq: str) -> DataFrame:
    """Keep the record of the smallest ``seq`` per key: later records never change it."""
    cols = [c for c in records.columns if c != key]
    best = records.groupBy(key).agg(F.min_by(F.struct(*cols), F.col(seq)).alias("_r"))
    return best.select(key, "_r.*")


def insert_if_absent_into(stored: DataFrame, batch: DataFrame, key: str, seq: str) -> DataFrame:
    """Rows of ``batch`` whose key is not yet stored (first per key), for appending."""
    fresh = insert_if_absent(batch, key, seq)
    return fresh.join(stored.select(key), key, "left_anti")


def whitelist(df: DataFrame, columns) -> DataFrame:
    """Project rows onto a declared column list; other columns are dropped, values untouched."""
    return df.select(*columns)


USER_COLUMNS = ["user_id", "platform", "user_name", "user_description", "url", "register_time",
                "last_active_time", "post_counts", "user_img", "crawl_time"]
