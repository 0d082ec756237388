"""Linked and nearest vectors against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from webfold.llm import neighbours, vector_dedup
from webfold.llm.neighbours import nearest_vectors
from webfold.llm.vector_dedup import near_duplicate_vectors

TABLE = "vec_id long, embedding array<float>, label int"
NAN, INF = float("nan"), float("inf")
ODD = [None, [], [0.0] * 16, [1.0] * 15 + [NAN], [INF] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]


def vectors(spark, seed=1, n=500, copies=120):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 16))
    x[:copies] = x[0] + rng.normal(size=(copies, 16)) * 0.15
    x[copies:copies + 30:2] = x[copies + 1:copies + 31:2] * 3
    x[copies + 40:copies + 60] = x[copies + 40]
    x = x.astype(np.float32)
    rows = [(i, [float(v) for v in r], 0) for i, r in enumerate(x)]
    rows += [(n + i, v, 0) for i, v in enumerate(ODD)]
    df = spark.createDataFrame(rows, TABLE)
    return x.astype(float), df.withColumn("node", F.lit(1)).withColumn("score", F.lit("x"))


@pytest.mark.parametrize("tile", [2048, 32])
def test_links_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_dedup, "TILE", tile)  # small tiles cut the large group into chunks
    x, table = vectors(spark)
    rows = {r["vec_id"]: r for r in near_duplicate_vectors(table, window=64).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(x))
    while not (group == (new := np.where(near, group, len(x)).min(1))).all():
        group = new
    assert [rows[i]["n_links"] for i in range(len(x))] == (near.sum(1) - 1).tolist()
    assert [rows[i]["component_id"] for i in range(len(x))] == group.tolist()
    assert all(r["kept"] == (i == r["component_id"]) for i, r in rows.items())
    assert all((rows[i]["n_links"], rows[i]["component_id"]) == (0, i) for i in range(len(x), len(x) + len(ODD)))


def test_neighbours_equal_brute_force(spark, monkeypatch):
    for name, size in (("QUERIES", 16), ("CANDIDATES", 100), ("ROWS", 5), ("COLUMNS", 30)):
        monkeypatch.setattr(neighbours, name, size)
    x, table = vectors(spark)
    got = {}
    for r in nearest_vectors(table.union(table.where("vec_id < 40")), F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert sorted(got) == list(range(0, len(x), 20))
    for q, found in got.items():
        score = np.einsum("j,ij->i", x[q], x)
        want = sorted((-s, i) for i, s in enumerate(score.tolist()) if i != q)[:20]
        assert [found[k][0] for k in range(1, 21)] == [i for _, i in want]
        assert np.allclose([found[k][1] for k in range(1, 21)], [-s for s, _ in want], rtol=0, atol=1e-12)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (1, [1.0, 0.0], 1)], TABLE)
    assert [(r["vec_id"], r["rank"]) for r in nearest_vectors(few, F.col("vec_id") == 0).collect()] == [(1, 1)]
    assert {(r["vec_id"], r["n_links"], r["component_id"]) for r in near_duplicate_vectors(few).collect()} \
        == {(0, 3, 0), (1, 3, 0), (None, 3, 0)}
    assert near_duplicate_vectors(few.where("false")).count() == 0
    assert nearest_vectors(few.where("false"), F.col("vec_id") == 0).count() == 0


def test_isolated_pairs_are_found_when_the_window_is_small_against_the_table(spark):
    rng, pairs = np.random.default_rng(5), 2000
    x, y = rng.normal(size=(2, pairs, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(1, keepdims=True) * x
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    both = np.concatenate([x, 0.901 * x + (1 - 0.901 ** 2) ** 0.5 * y])
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(both.tolist())], TABLE)
    linked = near_duplicate_vectors(table, window=8).where("n_links > 0").count()
    assert linked >= 0.995 * len(both)
