"""Addresses, outages, raw files, the image store and the bucketed seen set, on hand-written rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from webfold.functions import urls
from webfold.operators import crawl as C
from webfold.sources import files as SF
from webfold.sources import tables as S
from webfold.streaming import retries as SR

ESCAPES = [
    ("https://h/%7Euser/%41b", "https://h/~user/Ab"), ("https://h/a%2fb", "https://h/a%2Fb"), ("https://h/50%", "https://h/50%25"),
    ("https://h/%zz%4", "https://h/%25zz%254"), ("https://h/a b", "https://h/a%20b"), ("https://h/é/漢🙂", "https://h/%C3%A9/%E6%BC%A2%F0%9F%99%82"),
    ("https://h/%2541", "https://h/%2541"), ("https://h/?q=%3d&r=x", "https://h/?q=%3D&r=x"), ("", ""), (None, None),
]
PAGE = "https://h.example.com/a/b/c?x=1#top"
LINKS = [
    ("?page=2", "https://h.example.com/a/b/c?page=2"), ("/d/e", "https://h.example.com/d/e"), ("d?y", "https://h.example.com/a/b/d?y"),
    ("../d/", "https://h.example.com/a/d/"), ("./..", "https://h.example.com/a/"), ("../../../d", "https://h.example.com/d"),
    ("//o.example.com/x", "https://o.example.com/x"), ("HTTP://O/x#f", "HTTP://O/x"), ("#f", "https://h.example.com/a/b/c?x=1"),
    (" mailto:a@b ", "mailto:a@b"),
]


def test_one_spelling_for_every_address(spark):
    rows = spark.createDataFrame(ESCAPES, "url string, want string").select("url", "want", urls.unified_escapes("url").alias("got"))
    for r in rows.withColumn("again", urls.unified_escapes("got")).collect():
        assert r["got"] == r["again"] == r["want"], r


def test_links_resolve_against_their_page(spark):
    rows = spark.createDataFrame(LINKS, "href string, want string")
    for r in rows.select("href", "want", urls.resolved("href", F.lit(PAGE)).alias("got")).collect():
        assert r["got"] == r["want"], r


def _captures(spark, rows):
    """Captures from (number, url, status, markup); the pages are made up."""
    return spark.createDataFrame([(n, "talkhub", url, "thread", status, "utf-8", html, None, None)
                                  for n, url, status, html in rows], S.RAW_PAGES)


def test_outages(spark):
    ok = "<html></html>"
    raw = _captures(spark, [(1, "https://h/a", 500, None), (2, "https://h/a", 404, ok), (4, "https://h/a", 200, ok),
                            (5, "https://h/a", 200, ok), (9, "https://h/a#x", None, None), (3, "https://h/b", 200, ok),
                            (6, "https://h/c", 200, None), (8, "https://H/c", 200, ok)])
    columns = ["url", "first_failed_seq", "last_failed_seq", "failures", "last_error", "recovered_seq"]
    got = SR.outages(SR.attempts(raw)).select(columns).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("https://h/a", 1, 2, 2, "status", 4), ("https://h/a", 9, 9, 1, "status", None), ("https://h/c", 6, 6, 1, "empty", 8)], key=str)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_retry_list_follows_every_delivery(spark, order):
    ok, run = "<html></html>", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = [[(1, "https://h/a", 500, None), (2, "https://h/b", 500, None)], [(3, "https://h/a", 200, ok)], [(4, "https://h/a", 500, None)]]
    waiting = []
    for n, k in enumerate(order, start=1):
        _captures(spark, parts[k]).write.mode("append").parquet(f"{run}/files")
        found = SR.run_retry_stream(spark, f"{run}/files", f"{run}/tables", f"{run}/checkpoint")
        waiting.append(sorted(r["url"][-1] for r in spark.read.parquet(f"{run}/tables/retry/version={n}").collect()))
    assert waiting == ([["a", "b"], ["b"], ["a", "b"]] if order[0] == 0 else [["a"], ["a"], ["a", "b"]])
    assert sorted(r["first_failed_seq"] for r in found.collect()) == [1, 2, 4]


def test_pages_in_their_own_character_set(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {1: "é € “x”\r\n".encode("cp1252"), 2: "é 漢".encode(), 3: b"a\xffb", 4: b"", 5: b"\x81|\x9f"}
    for n, data in files.items():
        with open(f"{root}/{n}.html", "wb") as out:
            out.write(data)
    listed = spark.createDataFrame([(1, "u", "Windows-1252"), (2, "u", None), (3, "u", "latin1"), (4, "u", "UTF-8"),
                                    (5, "u", "windows-1252")], "capture_seq long, url string, encoding string")
    got = {r["capture_seq"]: (r["charset"], r["size"], r["html"]) for r in SF.page_files(spark, root, listed).collect()}
    assert got == {1: ("windows-1252", 9, "é € “x”\r\n"), 2: ("utf-8", 6, "é 漢"), 3: ("utf-8", 3, "a�b"), 4: ("utf-8", 0, ""),
                   5: ("windows-1252", 3, "�|Ÿ")}


def test_members_hours_and_vendors(spark):
    """Expected rows read off the hand-written pages by eye."""
    from tests.pages_fixture import F_HOST, LISTING, M_HOST, THREAD, raw_df, raw_pages
    from webfold.operators import market as M
    from webfold.operators import members as MB
    directory = {r["user_id"]: r for r in MB.member_directory(raw_df(spark)).collect()}
    assert {k: (r["user_name"], r["profile"], r["topics"], r["comments"]) for k, r in directory.items()} == {
        "ann.7": ("ann", "open", 1, 1), "cid.8": ("cid", "none", 0, 2), "bob.9": (None, "restricted", 0, 0)}
    # five messages at 08:00 -0500 on a Wednesday; a copy captured later moves one of them past midnight
    later = THREAD.replace("2026-04-01T08:00:00-0500", "2026-04-01T23:30:00-0100", 1)
    hours = MB.posting_hours(raw_pages(spark, [("thread", F_HOST + "/threads/a.1/", THREAD), ("thread", F_HOST + "/threads/a.1/", later)]))
    assert sorted(map(tuple, hours.collect())) == [(3, 13, 4, 3), (4, 0, 1, 1)]
    url = M_HOST + "/listings?page=1"
    days = raw_pages(spark, [("market_list", url, LISTING)]).union(
        raw_pages(spark, [("market_list", url, LISTING.replace("99.5%", "97 %"))], day=3))
    found = sorted((r["user_name"], r["day"].day, r["items"], r["level"], r["feedback_score"] and float(r["feedback_score"]),
                    r["score_change"] and float(r["score_change"])) for r in M.vendor_standing(days).collect())
    assert found == [("vend_one", 1, 1, 7, 99.5, None), ("vend_one", 4, 1, 7, 97.0, -2.5),
                     ("vend_two", 1, 1, None, None, None), ("vend_two", 4, 1, None, None, None)]


def test_stored_files_are_listed_without_their_content(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{root}/x.jpg", "wb") as out:
        out.write(b"12345")
    files = SF.stored_files(spark, root)
    assert [tuple(r) for r in files.collect()] == [("x.jpg", 5)]
    scan = files._jdf.queryExecution().executedPlan().toString()
    assert "content" not in scan


def test_growing_seen_set_is_not_shuffled_again(spark):
    """Only the frontier moves; the result is that of the unbucketed join."""
    name = "seen_" + tempfile.mkdtemp(prefix="run-", dir="/tmp")[-8:].lower().replace("-", "_")
    fingerprints = lambda a, b: spark.range(a, b).select(F.sha1(F.col("id").cast("string")).alias("fingerprint"))
    frontier = fingerprints(0, 3000).withColumn("bypass_seen", F.lit(False))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        C.store_seen(fingerprints(1000, 2000), name, buckets=8)
        seen = C.store_seen(fingerprints(1500, 2500), name, buckets=8)
        left = C.unseen_requests(frontier, seen)
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert left.count() == 1500 and plan.count("Exchange hashpartitioning") == 1, plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        spark.sql(f"drop table if exists {name}")
