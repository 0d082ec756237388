"""Versioned tables: any batch order and repeated batches give the one-shot fold."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from webfold.operators import tables as TB


def _same(a, b, cols):
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_added_rows_replace_those_of_the_same_batch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/rows"
    rows = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    for n, ids in [(1, (1, 2)), (2, (2, 3)), (2, (2, 3))]:
        got = TB.add_rows(rows(*ids), root, n, ["id"])
    assert sorted(r["id"] for r in got.collect()) == [1, 2, 3]


def test_parts_hold_every_batch_once_and_are_seldom_rewritten(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/rows"
    total = lambda df: df.groupBy("id").agg(F.max("n").alias("n"))
    sizes = []
    for n in [*range(1, 19), 16, 17, 18]:  # the last three again
        rows = spark.createDataFrame([(n, n), (0, n)], "id long, n long")
        table = TB.write_part(rows, root, n, total)
        sizes.append(spark.read.parquet(f"{root}/part={n}").count())
    assert sorted(map(tuple, table.collect())) == [(0, 18)] + [(k, k) for k in range(1, 19)]
    assert sizes == [2] * 15 + [17, 2, 2] + [17, 2, 2]
    earlier = total(spark.read.parquet(*[f"{root}/part={k}" for k in TB.parts_of(15)]))
    assert sorted(map(tuple, earlier.collect())) == [(0, 15)] + [(k, k) for k in range(1, 16)]
    held = [b for k in TB.parts_of(5000) for b in range(k - TB._span(k) + 1, k + 1)]
    assert sorted(held) == list(range(1, 5001)) and len(TB.parts_of(5000)) < 64
