"""Incremental forum and market runs over split captures equal one batch run over all of them."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from webfold.plans import runs
from webfold.sources import tables as S


def _split(raw, cond, root):
    """Two capture folders: the rows where ``cond`` holds, then the others."""
    parts = []
    for i, c in enumerate([cond, ~cond]):
        base = f"{root}/part{i}"
        raw.where(c).write.parquet(f"{base}/raw_pages.parquet")
        parts.append(base)
    return parts


def _same(a, b):
    """Equal rows; as JSON, since set operations reject maps."""
    assert a.columns == b.columns
    a, b = (df.select(F.to_json(F.struct("*"))) for df in (a, b))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


SPLITS = {
    # earlier crawl days first
    "by_day": lambda raw, days: F.to_date("crawl_time").isin(days[: len(days) // 2]),
    # thread, item and feedback pages first; the list pages that carry their facts later
    "details_first": lambda raw, days: F.col("page_kind").isin("thread", "goods", "feedback", "profile"),
}


@pytest.mark.parametrize("split", sorted(SPLITS))
def test_incremental_runs_equal_batch(spark, sf001, split):
    raw = S.raw_pages(spark, sf001)
    days = sorted(r[0] for r in raw.select(F.to_date("crawl_time")).distinct().collect())
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cond = F.coalesce(SPLITS[split](raw, days), F.lit(False))
    parts = _split(raw, cond, root)
    state = f"{root}/state"
    for run, base in [(1, parts[0]), (2, parts[1]), (2, parts[1])]:  # the second one twice
        posts = runs.forum_ingest(spark, base, state_dir=state, run=run)
        goods = runs.market_ingest(spark, base, state_dir=state, run=run)
    _same(posts, runs.forum_ingest(spark, sf001))
    _same(goods, runs.market_ingest(spark, sf001))
    assert posts.count() > 0 and goods.count() > 0
