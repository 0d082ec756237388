"""Vendor profiles against a brute-force computation over the current goods rows."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest

from webfold.plans import entities

_LEAD = re.compile(r"([A-Za-z]+)([0-9]+(?:\.[0-9]+)?)")
_TRAIL = re.compile(r"([0-9]+(?:\.[0-9]+)?)([A-Za-z]+)")


def _price(text):
    if text is None:
        return None, None
    if m := _LEAD.fullmatch(text):
        return Decimal(m.group(2)), m.group(1).upper()
    if m := _TRAIL.fullmatch(text):
        return Decimal(m.group(1)), m.group(2).upper()
    return None, None


def _sum(vals):
    vals = [v for v in vals if v is not None]
    return sum(vals) if vals else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vendor_profiles(spark, scale):
    from tests.conftest import data_dir
    base = f"{data_dir()}/{scale}"
    goods = [r.asDict() for r in entities.current_goods(spark, base).collect()]
    want = {}
    for g in goods:
        if g["user_name"] is None:
            continue
        want.setdefault((g["platform"], g["user_name"]), []).append(g)
    got = {(r.platform, r.user_name): r for r in entities.vendor_profiles(spark, base).collect()}
    assert set(got) == set(want)
    for k, items in want.items():
        r = got[k]
        assert r.items == len(items)
        assert r.feedback_count == _sum([g["goods_feedback_count"] for g in items])
        assert r.browse_count == _sum([g["goods_browse_count"] for g in items])
        assert list(r.ship_to) == sorted({g["goods_ship_to"] for g in items if g["goods_ship_to"] is not None})
        by_cur = {}
        for g in items:
            amount, cur = _price(g["price"])
            by_cur.setdefault(cur, []).append(amount)
        prices = {p.currency: p for p in r.prices}
        assert set(prices) == set(by_cur)
        for cur, amounts in by_cur.items():
            a = [x for x in amounts if x is not None]
            p = prices[cur]
            assert p.items == len(amounts)
            assert (p.min_amount, p.max_amount) == ((min(a), max(a)) if a else (None, None))
