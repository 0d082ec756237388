"""Page versions, site records, hazard ratings and member scores on hand-written rows."""

from __future__ import annotations

import numpy as np
import pytest

from tests.pages_fixture import  raw_pages
from webfold.operators import influence, reports


def test_hazard_levels(spark):
    goods = spark.createDataFrame([
        ("m", "1", "Fraud guide", "Guides >> Lists", "v1"), ("m", "2", "old accounts", None, "v1"), ("m", "3", "Catalogs", None, "v2"),
        ("m", "4", "my scripts", "Software", "v2"), ("m", "5", None, None, None), ("m", "6", "plain", "Other", "v2")],
        "platform string, goods_id string, goods_name string, crawl_category string, user_name string")
    users = spark.createDataFrame([
        ("m", "a", "v1", "hello"), ("f", "b", "v1", "selling malware"), ("f", "c", "x", None), ("f", "d", None, "likes tea")],
        "platform string, user_id string, user_name string, user_description string")
    got = {(r.kind, r.platform, r.id): r.threat_level for r in reports.threat_levels(goods, users).collect()}
    assert got == {
        ("goods", "m", "1"): 3, ("goods", "m", "2"): 2, ("goods", "m", "3"): 0, ("goods", "m", "4"): 1, ("goods", "m", "5"): 0,
        ("goods", "m", "6"): 0, ("vendor", "m", "v1"): 3, ("vendor", "m", "v2"): 0, ("user", "m", "a"): 3, ("user", "f", "b"): 3,
        ("user", "f", "c"): 0, ("user", "f", "d"): 0, ("site", "m", "m"): 3, ("site", "f", "f"): 3}


def test_member_scores_solve_the_walk(spark):
    posts = [("f", "topic", "t1", "a"), ("f", "topic", "t2", "b"), ("f", "topic", "t3", "c")]
    posts += [("f", "comment", "t1", u) for u in "bbcda"] + [("f", "comment", "t2", u) for u in "ac"] + [("f", "comment", "gone", "e")]
    posts += [("g", "topic", "t1", "a")]
    df = spark.createDataFrame(posts, "platform string, topic_type string, topic_id string, user_id string")
    got = {(r.platform, r.user_id): r for r in influence.member_influence(df).collect()}
    names, w = "abcde", np.zeros((5, 5))
    for a, b, n in (("b", "a", 2), ("c", "a", 1), ("d", "a", 1), ("a", "b", 1), ("c", "b", 1)):
        w[names.index(a), names.index(b)] = n
    walk = np.array([row / row.sum() if row.sum() else np.full(5, 0.2) for row in w])
    want = np.linalg.solve(np.eye(5) - 0.85 * walk.T, np.full(5, 0.15 / 5))
    assert [got["f", n].score for n in names] == pytest.approx(want, rel=1e-4)
    assert [got["f", n].replies for n in names] == [4, 2, 0, 0, 0]
    assert got["g", "a"].score == pytest.approx(1)
