"""Streaming upsert and daily dedup: restart and duplicate delivery give the batch result."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from webfold.operators import dedup as D
from webfold.operators import tables as TB
from webfold.sources import tables as S
from webfold.streaming import dedup as SD


def _files(spark, obs, batches, path):
    obs.where(F.col("ingest_batch").isin(batches)).repartition("ingest_batch") \
        .write.mode("append").partitionBy("ingest_batch").parquet(path)


@pytest.mark.parametrize("zone,coalesce", [("UTC", "false"), ("America/New_York", "true")])
def test_stream_daily_dedup(spark, zone, coalesce):
    """Batches delivered in order give the batch result, however many files each delivery has and whatever the clock."""
    from tests.conftest import data_dir
    settings = {"spark.sql.session.timeZone": zone, "spark.sql.adaptive.coalescePartitions.enabled": coalesce}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        obs = S.user_obs(spark, f"{data_dir()}/sf0.1")
        last = obs.agg(F.max("ingest_batch")).first()[0]
        run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for low in range(0, last + 1, last // 4 + 1):
            _files(spark, obs, list(range(low, low + last // 4 + 1)), f"{run}/files")
            got = SD.run_daily_dedup_stream(spark, f"{run}/files", S.USER_OBS, "user_id", f"{run}/t", f"{run}/c")
        want = D.daily_dedup(obs, "user_id", "user").select("platform", F.col("id").alias("user_id"), "day", "obs_seq")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_daily_dedup_writes_one_version_a_delivery(spark):
    """No version is written without new rows; days closed by a later delivery leave the state and keep their result."""
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "platform string, user_id string, crawl_time timestamp_ntz, obs_seq long"
    day = lambda n: datetime(2024, 1, 1) + timedelta(days=n)
    deliveries = [[("p", "a", day(0), 2), ("p", None, day(0), 3)], [("p", "a", day(0), 1), ("p", "a", day(30), 4)],
                  [("p", "b", day(31), 5), ("p", "b", day(31), 5)]]
    for n, rows in enumerate(deliveries, 1):
        new = spark.createDataFrame(rows, schema)
        new.coalesce(1).write.mode("append").parquet(f"{run}/files")
        got = SD.run_daily_dedup_stream(spark, f"{run}/files", new.schema, "user_id", f"{run}/table", f"{run}/checkpoint")
        assert sorted(os.listdir(f"{run}/table")) == [f"version={v}" for v in range(n + 1)]
    assert {tuple(r) for r in got.collect()} == {("p", "a", day(0).date(), 1), ("p", None, day(0).date(), 3),
                                                 ("p", "a", day(30).date(), 4), ("p", "b", day(31).date(), 5)}
    states = spark.read.format("statestore").load(f"{run}/checkpoint")
    assert {r[0] for r in states.select(F.to_date("key.window.start")).collect()} == {day(30).date(), day(31).date()}


def _comparable(df, cols):
    """Map columns as JSON of their sorted entries, since set operations reject maps."""
    kinds = dict(df.dtypes)
    return df.select(*[F.to_json(F.array_sort(F.map_entries(c))).alias(c) if kinds[c].startswith("map") else c
                       for c in cols])


def _capture_files(raw, days, path):
    raw.where(F.to_date("crawl_time").isin(days)).withColumn("day", F.to_date("crawl_time")) \
        .repartition("day").write.mode("append").partitionBy("day").parquet(path)


def _as_json(df):
    """Rows as text, since set operations reject maps."""
    return sorted(r[0] for r in df.select(F.to_json(F.struct("*"))).collect())


@pytest.mark.parametrize("lists_first,name", [(True, "post"), (False, "post"), (False, "goods")])
def test_table_is_current_after_every_delivery(spark, sf001, lists_first, name):
    """The table equals a batch run over what has arrived, whichever kind of page comes first."""
    from webfold.plans import runs
    from webfold.streaming import captures as SC
    stream, batch = {"post": (SC.run_post_stream, runs.forum_ingest), "goods": (SC.run_goods_stream, runs.market_ingest)}[name]
    raw = S.raw_pages(spark, sf001)
    lists = F.col("page_kind").isin("topic_list", "market_list")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw.where(lists if lists_first else ~lists).write.parquet(f"{run}/files")
    assert stream(spark, f"{run}/files", f"{run}/table", f"{run}/checkpoint").count() == 0  # all wait for the other pages
    raw.write.mode("append").parquet(f"{run}/files")                                      # the first ones come again
    now = _as_json(stream(spark, f"{run}/files", f"{run}/table", f"{run}/checkpoint"))
    assert now and now == _as_json(batch(spark, sf001))


def test_only_changed_messages_are_passed_on(spark):
    """A comment is written again only when its topic's id changes; counts reach the opening post alone."""
    from webfold.streaming.waiting import WaitForFacts
    import pandas as pd

    class Value:  # state of one key, in memory
        now = None
        exists = lambda self: self.now is not None
        get = lambda self: self.now
        def update(self, v): self.now = v

    class Map(dict):
        containsKey, getValue, updateValue = dict.__contains__, dict.__getitem__, dict.__setitem__
        iterator = lambda self: iter(list(self.items()))

    wait = WaitForFacts()
    wait.facts, wait.held = Value(), {True: Map(), False: Map()}
    columns = ["thread_key", "capture_seq", "position", "listed", "opening", "topic_id", "body"]
    send = lambda *rows: [tuple(r[1:]) for part in wait.handleInputRows((7,), iter([pd.DataFrame(rows, columns=columns)]), None)
                          for r in part.itertuples(index=False)]
    message = lambda seq, body, opening=False: (7, seq, 1, False, opening, None, body)
    facts = lambda seq, topic, body: (7, seq, 1, True, False, topic, body)
    assert send(message(1, "a", True), message(2, "b")) == []
    assert send(facts(5, "t", "1 view")) == [(1, 1, "a", "1 view"), (2, 1, "b", "1 view")]
    assert send(message(2, "b")) == []                                      # delivered twice
    assert send(facts(4, "old", "0 views")) == []                           # older list row
    assert send(facts(6, "t", "2 views")) == [(1, 1, "a", "2 views")]       # new count
    assert send(message(8, "c")) == [(8, 1, "c", "2 views")]
    assert len(send(facts(9, "u", "2 views"))) == 3                         # new id


def test_newest_version_leaves_older_ones_alone(spark):
    """The newest version is found by number, also an empty one, without a look into older files."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{root}/version=1")
    with open(f"{root}/version=1/part-0.parquet", "w") as f:
        f.write("no parquet file, made up for the test")
    for n, rows in ((2, 5), (10, 3)):
        spark.range(rows).write.parquet(f"{root}/version={n}")
        assert TB.newest_version(spark, root).count() == rows
    spark.range(0).write.parquet(f"{root}/version=11")
    assert TB.newest_version(spark, root).columns == ["id"] and TB.newest_version(spark, root).count() == 0


def test_waiting_messages_are_parsed_once(spark, sf001):
    """Stored messages have their fields as columns, so a later version does not parse them again."""
    from webfold.streaming import captures as SC
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    S.raw_pages(spark, sf001).limit(40).write.parquet(f"{run}/files")
    SC.run_post_stream(spark, f"{run}/files", f"{run}/table", f"{run}/checkpoint")
    kinds = dict(spark.read.parquet(f"{run}/table/messages").dtypes)
    assert kinds["body"].startswith("struct<") and kinds["facts"].startswith("struct<")
