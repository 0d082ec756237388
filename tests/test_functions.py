"""Column functions on hand-picked values, including odd ones."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib

from pyspark.sql import functions as F

from webfold.functions import ids, text, urls


def one(spark, col, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(col(F.col("x")).alias("y")).first().y


def test_canonical_url(spark):
    c = lambda v: one(spark, urls.canonical, v)
    assert c("HTTPS://TalkHub.Example.com") == "https://talkhub.example.com/"
    assert c(" https://h.example.com/A/b?b=2&a=1#frag ") == "https://h.example.com/A/b?a=1&b=2"
    assert c("https://h.example.com/?a-b=1&a=2") == "https://h.example.com/?a=2&a-b=1"
    assert c("https://h.example.com/p?x=&a=1&&z") == "https://h.example.com/p?a=1&x=&z="
    assert c("https://h.example.com/p?a=2&a=1") == "https://h.example.com/p?a=1&a=2"


def test_request_fingerprint(spark):
    got = one(spark, lambda u: urls.request_fingerprint(F.lit("GET"), u), "https://H.example.com?b=1&a=2#x")
    want = hashlib.sha1(b'{"body": "", "method": "GET", "url": "https://h.example.com/?a=2&b=1"}').hexdigest()
    assert got == want


def test_hosts_and_absolute(spark):
    assert one(spark, urls.host, "HTTPS://A.Example.com:8080/x") == "a.example.com"
    assert one(spark, urls.origin, "HTTPS://A.Example.com/x?y") == "https://a.example.com"
    assert one(spark, lambda c: urls.absolute(c, "https://h"), "/p") == "https://h/p"
    assert one(spark, lambda c: urls.absolute(c, "https://h"), "http://o/p") == "http://o/p"
    assert one(spark, lambda c: urls.absolute(c, "https://h"), "HTTP://o/p") == "https://hHTTP://o/p"


def test_count_text(spark):
    cases = {"1,234": 1234, " 12K ": 12000, "1.2K": 1200, "1.25K": 1250, "3M": 3000000, "1.5": None,
             "abc": None, "": None, "12k": None, "7": 7}
    for raw, want in cases.items():
        assert one(spark, text.count_text, raw) == want, raw


def test_first_integer(spark):
    assert one(spark, text.first_integer, "abc 12 and 34") == 12
    assert one(spark, text.first_integer, "none\n99") == 0
    assert one(spark, text.first_integer, "٣ arabic digit then 5") == 5


def test_stock_and_parens(spark):
    assert one(spark, text.stock_quantity, " Unlimited ") == -1
    assert one(spark, text.stock_quantity, " 42 ") == 42
    assert one(spark, text.stock_quantity, "many") is None
    assert one(spark, text.paren_count, " ( 12 ) ") == 12


def test_iso_wallclock(spark):
    assert one(spark, text.iso_wallclock, "2026-03-01T10:00:00+0800") == dt.datetime(2026, 3, 1, 10, 0)
    assert one(spark, text.iso_wallclock, "2026-03-01T10:00:00-0500") == dt.datetime(2026, 3, 1, 10, 0)
    assert one(spark, text.iso_wallclock, "junk") is None
    assert one(spark, text.iso_wallclock, "2026-13-01T10:00:00+0000") is None


def test_decode_entities(spark):
    d = lambda v: one(spark, lambda c: text.decode_entities(c, full=True), v)
    assert d("&amp;lt;") == "&lt;"
    assert d("a &lt;b&gt; &quot;c&quot; &#39;d&#39; e&nbsp;f") == "a <b> \"c\" 'd' e f"
    assert d("&copy; &middot; &#233; &#xE9; &#x1F600;") == "© · é é 😀"
    assert d("&unknown; &#0; &#xD800;") == "&unknown; &#0; &#xD800;"
    basic = one(spark, lambda c: text.decode_entities(c, full=False), "&copy; &lt;")
    assert basic == "&copy; <"


def test_visible_text(spark):
    html = "<p>A<script type='x'>no</script><STYLE>s</STYLE><!-- c -->&lt;b&gt;</p> <i>z</i>"
    assert one(spark, text.visible_text, html) == "A<b> z"


def test_price_parts(spark):
    df = spark.createDataFrame([("USD12.34",), ("0.00123btc",), ("12",), ("USD",), (None,)], "p string")
    amount, currency = text.price_parts(F.col("p"))
    rows = df.select(amount.alias("a"), currency.alias("c")).collect()
    assert (rows[0].a, rows[0].c) == (decimal.Decimal("12.34000000"), "USD")
    assert (rows[1].a, rows[1].c) == (decimal.Decimal("0.00123000"), "BTC")
    assert all(r.a is None and r.c is None for r in rows[2:])


def test_ids(spark):
    df = spark.createDataFrame([("talkhub", "Ab 1")], "p string, i string")
    r = df.select(ids.entity_uuid("p", "i").alias("u"), ids.dedup_digest("p", "i", F.lit("")).alias("d"),
                  ids.text_object_path("p", "i").alias("t")).first()
    assert r.u == hashlib.sha1(b"talkhub_Ab 1").hexdigest()
    assert r.d == hashlib.sha256(b"talkhubAb 1").hexdigest()
    assert r.t == "dw-bucket/talkhub/text/" + hashlib.md5(b"Ab 1").hexdigest() + ".txt"
    nul = spark.createDataFrame([("talkhub", None)], "p string, i string")
    assert nul.select(ids.entity_uuid("p", "i").alias("u")).first().u is None
