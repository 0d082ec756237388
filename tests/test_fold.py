"""The field-scoped fold: any split, order or replay of the observations
folds to the same rows, and the rules hold on odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from webfold.operators import fold as FO
from webfold.sources.tables import GOODS_OBS

# Made-up item observations: NULL first values, replays, a single-row key.
ROWS = [
    (1, "bazaar", "g1", None, "v1", "A >> B", None, "USD1", 5, None, None, "b1,", None, 1),
    (3, "bazaar", "g1", "late name", "v2", None, "X", None, 6, 10, None, None, None, 2),
    (2, "bazaar", "g1", "n2", "v3", None, None, "USD2", None, None, 3, "b2,", None, 3),
    (2, "bazaar", "g1", "n2", "v3", None, None, "USD2", None, None, 3, "b2,", None, 3),
    (9, "bazaar", "g2", "only", "v9", None, None, None, None, None, None, None, None, 1),
    (5, "bazaar", "G1", "case differs", "v5", None, None, "BTC1", -1, 1, 1, "x,", None, 4),
]


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*FO.GOODS.columns).collect())


def test_fold_rules(spark):
    obs = spark.createDataFrame(ROWS, GOODS_OBS)
    cur = {r.goods_id: r for r in FO.fold(obs, FO.GOODS).collect()}
    g1 = cur["g1"]
    assert g1.goods_name is None and g1.user_name == "v1" and g1.crawl_category == "A >> B"
    assert g1.goods_ship_to is None
    assert g1.price == "USD2" and g1.sku_quantify == 6 and g1.goods_browse_count == 10
    assert g1.goods_feedback_count == 3 and g1.goods_buyer == "b2,"
    assert cur["G1"].price == "BTC1" and cur["g2"].goods_name == "only"
    assert len(cur) == 3


def test_merge_order_split_and_replay(spark):
    obs = spark.createDataFrame(ROWS, GOODS_OBS)
    want = rows_of(FO.fold(obs, FO.GOODS))
    rnd = random.Random(7)
    for _ in range(3):
        data = ROWS[:] + rnd.sample(ROWS, 2)         # replays
        rnd.shuffle(data)
        cut = rnd.randint(1, len(data) - 1)
        parts = [data[:cut], data[cut:], data[: cut // 2 + 1]]   # last part replays a batch
        state = None
        for p in parts:
            state = FO.upsert(state, spark.createDataFrame(p, GOODS_OBS), FO.GOODS)
        assert rows_of(FO.state_to_current(state, FO.GOODS)) == want


def test_insert_if_absent(spark):
    df = spark.createDataFrame([("u", 3, "c"), ("u", 1, "a"), ("v", 2, "b")], "url string, seq long, t string")
    got = sorted(tuple(r) for r in FO.insert_if_absent(df, "url", "seq").collect())
    assert got == [("u", 1, "a"), ("v", 2, "b")]
    stored = spark.createDataFrame([("u",)], "url string")
    new = FO.insert_if_absent_into(stored, df, "url", "seq").collect()
    assert [r.url for r in new] == ["v"]


def test_fold_plan_is_one_shuffle(spark):
    obs = spark.createDataFrame(ROWS, GOODS_OBS)
    plan = FO.fold(obs, FO.GOODS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
