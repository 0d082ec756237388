"""Hard negatives against a search of all rows; the vectors are made up."""

import numpy as np
from pyspark.sql import functions as F

from webfold.llm import negatives
from webfold.llm.negatives import Tree, hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, score string"


def expected(rows, is_anchor, k, n, low, high):
    rows = list({(i, tuple(np.floor(256 * np.array(v, np.float64)).astype(int)), y) for i, v, y in rows})
    out = []
    for i, v, y in rows:
        if not is_anchor(i):
            continue
        ranked = sorted((-int(np.dot(v, w)), j, z) for j, w, z in rows if j != i and len(w) == len(v))
        for p, j, _ in [r for r in ranked if r[2] == y][:k]:
            near = [r for r in ranked if r[2] != y and low * -p <= 100 * -r[0] <= high * -p][:n]
            out += [(i, j, at + 1, m, -p, -s) for at, (s, m, _) in enumerate(near)]
    return sorted(out)


def test_equal_to_a_search_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS", 200)  # several blocks
    monkeypatch.setattr(negatives, "ANCHORS", 10)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + rng.normal(size=6) * 0.8).round(2).astype("f4").tolist(), int(rng.integers(0, 3)))
            for i in range(400)]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(120)]  # one vector many times: ties
    rows += [(2000, [0.0] * 6, 1), (2001, [1.0, 2.0], 1), (2002, [1.5, 2.0], 1), (2003, [1.4, 2.0], 2), rows[5]]
    bad = [(3000, None, 1), (3001, [1.0, None], 1), (3002, [float("nan")] * 6, 1),
           (3003, [float("inf")] * 6, 1), (3004, rows[1][1], None), (None, rows[1][1], 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows + bad], ROWS)
    found = hard_negatives(df, F.col("vec_id") % 20 == 0, positives=4, negatives=3, low=70, high=95)
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda i: i % 20 == 0, 4, 3, 70, 95)


def test_boxes_hold_their_vectors():
    rng = np.random.default_rng(0)
    x, labels = rng.integers(-50, 50, (700, 5)), rng.integers(0, 4, 700)
    tree = Tree(np.arange(700), labels, x)
    assert sorted(tree.ids.tolist()) == list(range(700)) and len(tree.levels[-1][0]) == 1
    least, most = tree.bounds(x[:9])[0]
    scores = x[:9] @ tree.vectors.T
    at = np.arange(0, 700, negatives.LEAF)
    assert (np.minimum.reduceat(scores, at, 1) >= least).all() and (np.maximum.reduceat(scores, at, 1) <= most).all()


def test_deep_tree_finds_the_best(monkeypatch):
    monkeypatch.setattr(negatives, "LEAF", 4)
    monkeypatch.setattr(negatives, "FAN", 2)
    rng = np.random.default_rng(8)
    x, labels = rng.integers(-9, 9, (500, 3)), rng.integers(0, 3, 500)
    tree, low, high = Tree(np.arange(500), labels, x), np.array([-np.inf, 20, 50]), np.array([np.inf, 60, 51])
    assert len(tree.levels) == 8
    for same in (True, False):
        for a in range(40):
            best = tree.nearest(x[a], a, labels[a], same, [(l[a], m[a]) for l, m in tree.bounds(x)], low, high, 5)
            scores = x @ x[a]
            for w in range(3):
                fits = [(-s, i) for i, s in enumerate(scores.tolist()) if i != a and (labels[i] == labels[a]) == same
                        and low[w] <= s <= high[w]]
                assert best[w] == sorted(fits)[:5]


def test_neighbouring_leaves_are_scored_together():
    """A search that has to read every leaf takes one product for each box of leaves."""
    rng = np.random.default_rng(5)
    x = rng.integers(-9, 9, (3 * negatives.FAN * negatives.LEAF - 7, 4))
    tree, read = Tree(np.arange(len(x)), np.zeros(len(x), int), x), []
    vectors = tree.vectors

    class Rows:
        def __getitem__(self, at):
            read.append(at)
            return vectors[at]

    tree.vectors = Rows()
    everything = np.array([-np.inf]), np.array([np.inf])
    best, = tree.nearest(x[0], 0, 0, True, [(l[0], m[0]) for l, m in tree.bounds(x[:1])], *everything, len(x))
    assert best == sorted((-s, i) for i, s in enumerate((x @ x[0]).tolist()) if i)
    assert len(read) == 3


def test_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], ROWS), F.lit(True)).count() == 0
