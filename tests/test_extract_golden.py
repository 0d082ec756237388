"""Extraction jobs on hand-written captures, checked field by field."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from tests.pages_fixture import F_HOST, M_HOST, raw_df
from webfold.operators import forum, market, pages


def sha1(s):
    return hashlib.sha1(s.encode()).hexdigest()


def md5(s):
    return hashlib.md5(s.encode()).hexdigest()


@pytest.fixture(scope="module")
def raw(spark):
    return raw_df(spark).cache()


@pytest.fixture(scope="module")
def msgs(raw):
    return forum.thread_messages_full(raw).cache()


def test_board_directory(raw):
    rows = {(r.capture_seq, r.board_name, r.board_url) for r in forum.board_directory(raw).collect()}
    assert rows == {(1, "General", F_HOST + "/forums/general.1/"),
                    (1, "Other", "https://other.example.com/x/")}


def test_forum_site_stats(raw):
    (r,) = forum.forum_site_stats(raw).collect()
    assert r.scale["threads"] == 1234 and r.scale["items"] is None and r.scale["reviews"] == 10
    assert len(r.scale) == 10
    assert r.domain == "talkhub.example.com" and r.image_hash == md5(F_HOST + "/")
    assert r.snapshot_name == md5(F_HOST + "/") + ".jpg"


def test_topic_list_rows(raw):
    rows = sorted(forum.topic_list_rows(raw).collect(), key=lambda r: r.position)
    a, b = rows
    assert (a.post_id, a.thread_key, a.topic_id) == ("alpha-beta.101", 101, "/threads/alpha-beta.101/")
    assert a.title == "Alpha &amp; Beta"
    assert a.url == F_HOST + "/threads/alpha-beta.101/"
    assert (a.user_id, a.user_name) == ("ann.7", "ann")
    assert a.publish_time == dt.datetime(2026, 3, 1, 10, 0, 0)
    assert a.update_time == dt.datetime(2026, 3, 2, 11, 30, 0)
    assert (a.commented_count, a.clicks_times) == (1234, 1200)
    assert a.tags == ["t1", "t2"] and a.board == "general.1"
    assert (b.user_id, b.user_name) == ("None:Guest bob", "Guest bob")
    assert b.publish_time is None and b.commented_count == 12000 and b.clicks_times is None
    assert b.tags == []


def test_record_quarantine(raw):
    rows = {r.position: r for r in forum.record_quarantine(forum.topic_list_rows(raw)).collect()}
    assert rows[1].valid and rows[1].missing is None
    assert not rows[2].valid and rows[2].missing == "publish_time"


def test_forum_pagination(raw):
    rows = forum.forum_pagination(raw).where("capture_seq = 3").orderBy("order_no").collect()
    assert [(r.page_no, r.order_no, r.bypass_seen) for r in rows] == [(4, 1, True), (3, 2, True), (2, 3, True), (1, 4, True)]
    assert rows[0].url == F_HOST + "/threads/alpha-beta.101/page-4"
    assert rows[-1].url == F_HOST + "/threads/alpha-beta.101/"


def test_thread_messages(raw):
    rows = {r.position: r for r in forum.thread_messages(raw).collect()}
    assert len(rows) == 5            # the cut-off capture is skipped
    m1 = rows[1]
    assert (m1.thread_key, m1.message_no, m1.topic_type, m1.post_id) == (101, "#1", "topic", "post-11")
    assert m1.publish_time == dt.datetime(2026, 4, 1, 8, 0, 0)
    assert m1.content == "Hello <b> Download here"
    assert rows[2].topic_type == "comment" and rows[2].user_id == "None:Guest bob"
    assert rows[2].content == "ann said:quoted wordsreply text"
    assert rows[4].content == ""
    assert rows[3].user_id == "cid.8" and rows[3].user_name == "cid"


def test_quote_edges(msgs):
    rows = {r.post_id: r for r in forum.quote_edges(msgs).collect()}
    assert set(rows) == {"post-12", "post-13"}     # post-15 has a hidden div, not a quote
    assert (rows["post-12"].quoted_post_id, rows["post-12"].quoted_user_name) == ("post-11", "ann")
    assert (rows["post-13"].quoted_post_id, rows["post-13"].quoted_user_name) == (None, "Some One")


def test_reaction_counts(msgs):
    rows = {r.post_id: r.thumbs_up for r in forum.reaction_counts(msgs).collect()}
    assert rows == {"post-11": 268, "post-12": 1, "post-13": 1, "post-14": None, "post-15": None}


def test_user_links(msgs):
    rows = {r.user_id: r.profile_url for r in forum.user_links(msgs).collect()}
    assert rows == {"ann.7": F_HOST + "/members/ann.7/", "cid.8": F_HOST + "/members/cid.8/"}


def test_image_manifest(msgs):
    rows = {(r.post_id, r.image_name): r.image_url for r in forum.image_entries(msgs).collect()}
    assert rows == {("post-11", "one.png"): F_HOST + "/a/4.png",
                    ("post-11", "two.png"): "https://cdn.example.com/2.png"}


def test_content_gate_flags(msgs):
    rows = {r.post_id: (r.is_download, r.needs_reply) for r in forum.content_gate_flags(msgs).collect()}
    assert rows["post-11"] == (True, False)
    assert rows["post-15"] == (False, True)
    assert rows["post-12"] == (False, False)


def test_user_profiles(raw):
    rows = {r.capture_seq: r for r in forum.user_profiles(raw).collect()}
    a = rows[4]
    assert (a.user_id, a.user_name, a.user_description) == ("ann.7", "ann", "about & me")
    assert a.uuid == sha1("talkhub_ann.7")
    assert a.register_time == dt.datetime(2023, 9, 4, 7, 32, 54) and a.last_active_time is None
    assert a.post_counts == 1234
    assert a.avatar_url == F_HOST + "/data/avatars/7.jpg?123" and a.avatar_name == "123"
    b = rows[5]
    assert b.user_id == "bob.9" and b.user_description == "private page"
    assert b.user_name is None and b.post_counts is None and b.avatar_url is None


def test_profile_join(raw, msgs):
    links = forum.user_links(msgs)
    rows = forum.profile_join(links, forum.user_profiles(raw, carry=("url",))).collect()
    assert [(r.capture_seq, r.link_user_id, r.agrees) for r in rows] == [(4, "ann.7", True)]


def test_topic_thread_join(raw):
    rows = {r.post_id: r for r in forum.topic_thread_join(forum.topic_list_rows(raw), forum.thread_messages(raw)).collect()}
    t = rows["alpha-beta.101"]
    assert t.topic_type == "topic" and t.topic_id == "/threads/alpha-beta.101/"
    assert t.title == "Alpha &amp; Beta" and t.clicks_times == 1200
    assert t.publish_time == dt.datetime(2026, 3, 1, 10, 0, 0)
    assert t.uuid == sha1("talkhub_alpha-beta.101") and t.user_id == sha1("talkhub_ann.7")
    c = rows["post-12"]
    assert c.topic_id == "alpha-beta.101" and c.title is None and c.commented_count is None
    assert c.publish_time == dt.datetime(2026, 4, 1, 8, 0, 0)


def test_market_categories_and_total(raw):
    rows = sorted(market.market_categories(raw).collect(), key=lambda r: r.position)
    assert [(r.label, r.goods_count) for r in rows] == [("Digital Goods", None), ("Guides & Tutorials", 12), ("Empty", None)]
    (t,) = market.site_goods_total(raw).collect()
    assert t.goods_count == 12 and t.goods_label == ["Digital Goods", "Guides & Tutorials", "Empty"]
    assert t.domain == "bazaar.example.com"


def test_market_pagination(raw):
    rows = market.market_pagination(raw).orderBy(F.desc("page_no")).collect()
    assert [r.page_no for r in rows] == [7, 6, 5, 4, 3, 2, 1]
    assert rows[0].url == M_HOST + "/listings?page=7" and rows[-1].bypass_seen and not rows[0].bypass_seen


def test_market_listing_rows(raw):
    rows = sorted(market.market_listing_rows(raw).collect(), key=lambda r: r.position)
    a, b = rows
    assert a.goods_url == M_HOST + "/items/1" and a.goods_id == md5(M_HOST + "/items/1")
    assert a.uuid == sha1("bazaar_" + md5(M_HOST + "/items/1"))
    assert a.image_url == M_HOST + "/img/1.jpg" and a.goods_name == "Item One"
    assert a.crawl_category == "A >> B >> C"
    assert (a.ship_from, a.ship_to) == ("Netherlands", "Canada")
    assert a.price == "USD27.09\t"
    assert (a.user_name, a.vendor_rank) == ("vend_one", "(Level 7) 99.5%")
    assert (b.ship_from, b.ship_to, b.price, b.vendor_rank) == ("Unknown", None, "0.01BTC", "")


def test_goods_detail(raw):
    rows = {r.capture_seq: r for r in market.goods_detail(raw).collect()}
    g = rows[8]
    assert g.goods_id == md5(M_HOST + "/items/1") and g.goods_name == "Item One"
    assert g.goods_info == "Desc & more" and g.user_name == "vend_one"
    assert (g.sku_quantify, g.goods_browse_count, g.product_type) == (-1, 38, None)
    assert g.policy == "Refund policy: none"
    assert rows[14].sku_quantify == 5


def test_feedback(raw):
    rows = sorted(market.feedback_rows(raw).collect(), key=lambda r: r.pos)
    assert [(r.pos, r.name, r.manner, r.consumption, r.comment) for r in rows] == [
        (1, "b***1", "Positive", "USD 1.00", "ok & good"), (2, "b***1", "Negative", "USD 2.00", "bad")]
    s = {r.capture_seq: r for r in market.feedback_summary(raw).collect()}
    assert (s[9].goods_feedback_count, s[9].goods_buyer) == (2, "b***1,b***1,")
    assert (s[10].goods_feedback_count, s[10].goods_buyer, s[10].reviews) == (0, "", [])


def test_goods_assemble_and_vendor_feedback(raw):
    asm = market.goods_assemble(market.market_listing_rows(raw), market.goods_detail(raw),
                                market.feedback_summary(raw))
    rows = {r.goods_id: r for r in asm.collect()}
    g1 = rows[md5(M_HOST + "/items/1")]
    # the newest detail capture (15) wins over the older one (8)
    assert g1.user_name == "vend_nine" and g1.sku_quantify == 5 and g1.price == "USD27.09\t"
    g2 = rows[md5(M_HOST + "/items/2")]
    assert g2.goods_feedback_count == 0 and g2.goods_buyer == ""
    vf = {r.user_name: r for r in market.vendor_feedback(asm).collect()}
    assert (vf["vend_nine"].items, vf["vend_nine"].reviews, vf["vend_nine"].buyers) == (2, 2, 1)
    assert vf["vend_nine"].negative_share == 0.5


def test_page_archive_and_meta(raw):
    arch = {r.capture_seq: r for r in pages.page_archive(raw).collect()}
    a = arch[1]
    assert a.title == "Page &amp; Co" and a.url_hash == md5(F_HOST + "/")
    assert a.text.startswith(" Page & Co GeneralGeneral") and "var a" not in a.text and "note" not in a.text
    assert a.object_path == "talkhub/text/" + md5(F_HOST + "/") + ".txt"
    assert 11 not in arch and 13 not in arch
    meta = {r.capture_seq: r.meta for r in pages.page_meta_map(raw).collect()}
    assert meta[1] == {"charset": "utf-8", "description": "second", "og:title": "OG", "X-UA": "IE"}


def test_ingest_split_and_dispatch(raw):
    acc, rej = pages.split_ingest(raw)
    reasons = {r.capture_seq: r.reason for r in rej.collect()}
    assert reasons == {11: "timeout", 13: "status"}
    assert acc.count() + rej.count() == raw.count()
    d = {r.capture_seq: (r.handler, r.rejected) for r in pages.typed_dispatch(raw).collect()}
    assert d[13] == (None, True) and d[3] == ("thread", False)


def test_retry_eligible(raw):
    rows = {r.url: r for r in pages.retry_eligible(raw).collect()}
    assert F_HOST + "/threads/alpha-beta.101/" in rows
    r = rows[F_HOST + "/threads/alpha-beta.101/"]
    assert (r.last_capture_seq, r.last_error, r.attempts) == (11, "timeout", 2)
