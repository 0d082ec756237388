"""Post and goods tables of the runs, gated messages and hot threads, on hand-written pages."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.pages_fixture import F_HOST, raw_df, raw_pages
from webfold.functions import ids
from webfold.operators import forum as FR
from webfold.operators import market as M


def message(no, body, post=None, name="ann", likes=""):
    return (f'<article class="message message--post" data-content="{post or f"post-{no}"}">'
            f'<h4 class="message-name"><a href="/members/{name}.7/" class="username">{name}</a></h4>'
            f'<ul class="message-attribution-opposite"><li>a</li><li>b</li><li>#{no}</li></ul>'
            f'<time datetime="2026-03-0{no}T10:00:00+0000"></time>'
            f'<article class="message-body"><div class="bbWrapper">{body}</div></article>'
            f'<div class="reactionsBar">{likes}</div></article>')


def thread(*messages):
    return "<html>" + "".join(messages) + "</html>"


def topic_row(title, views):
    return ('<div class="structItem structItem--thread"><div class="structItem-title">'
            f'<a href="/threads/tea.5/">{title}</a></div><ul class="structItem-parts"><li>'
            '<a href="/members/ann.7/" class="username">ann</a></li><li class="structItem-startDate">'
            '<time datetime="2026-02-01T10:00:00+0000"></time></li></ul>'
            '<ul class="structItem-extraInfo"><li><span>hot</span></li></ul>'
            f"<dl><dt>Replies</dt><dd>1</dd></dl><dl><dt>Views</dt><dd>{views}</dd></dl></div>")


QUOTE = ('<blockquote class="bbCodeBlock"><div class="bbCodeBlock-title"><a data-content-selector="#post-1">ann said:</a></div>'
         '<div class="bbCodeBlock-content">{}</div></blockquote>')
HIDDEN = ('<div class="bbCodeBlock bbCodeBlock--hide bbCodeBlock--hidden"><div class="bbCodeBlock-title">Hidden</div>'
          '<div class="bbCodeBlock-content">{}</div></div>')


def test_only_the_hidden_block_says_whether_a_reply_is_needed(spark):
    page = thread(message(1, QUOTE.format("old words") + HIDDEN.format("You must reply to see this")),
                  message(2, QUOTE.format("please reply") + HIDDEN.format("Like to see this")),
                  message(3, "no block, but reply"))
    raw = raw_pages(spark, [("thread", F_HOST + "/threads/tea.5/", page)])
    got = {r.post_id: r.needs_reply for r in FR.content_gate_flags(FR.thread_messages_full(raw)).collect()}
    assert got == {"post-1": True, "post-2": False, "post-3": False}


def test_post_table_columns(spark):
    url, board = F_HOST + "/threads/tea.5/", F_HOST + "/forums/drinks.3/"
    likes = '<a class="reactionsBar-link"><bdi>bob</bdi></a>'
    raw = raw_pages(spark, [
        ("topic_list", board, topic_row("Old title", 3)),
        ("thread", url, thread(message(1, 'first <img src="/i/cup.png" alt="cup">'), message(2, QUOTE.format("x") + "yes"))),
        ("thread", url, thread(message(1, "edited", likes=likes), message(2, "changed"))),
        ("thread", F_HOST + "/threads/unlisted.6/", thread(message(1, "no list row", post="post-9"))),
        ("topic_list", board, topic_row("Tea", 9))])
    rows = {r.post_id: r.asDict(recursive=True) for r in FR.post_table(FR.topic_list_rows(raw), FR.run_messages(raw)).collect()}
    assert sorted(rows) == ["post-2", "tea.5"]
    topic, comment = rows["tea.5"], rows["post-2"]
    assert {k: topic[k] for k in ("topic_type", "topic_id", "title", "url", "label", "images", "commented_id", "clicks_times",
                                  "thumbs_up", "user_name", "domain", "lang", "net_type")} == {
        "topic_type": "topic", "topic_id": "/threads/tea.5/", "title": "Tea", "url": url,
        "label": {"board": "drinks.3", "tags": ["hot"]}, "images": {"cup": F_HOST + "/i/cup.png"}, "commented_id": None,
        "clicks_times": 9, "thumbs_up": 1, "user_name": "ann", "domain": F_HOST, "lang": "en_us", "net_type": "tor"}
    assert topic["content"].startswith("first") and str(topic["publish_time"]) == "2026-02-01 10:00:00"
    assert str(topic["crawl_time"]) == "2026-05-01 12:02:00"
    assert {k: comment[k] for k in ("topic_type", "topic_id", "title", "url", "label", "images", "commented_id",
                                    "commented_user_names", "clicks_times", "thumbs_up")} == {
        "topic_type": "comment", "topic_id": "tea.5", "title": None, "url": None, "label": None, "images": None,
        "commented_id": "post-1", "commented_user_names": "ann", "clicks_times": None, "thumbs_up": None}
    assert str(comment["publish_time"]) == "2026-03-02 10:00:00"
    uuid = spark.range(1).select(ids.entity_uuid(F.lit("talkhub"), F.lit("tea.5")).alias("u")).first().u
    assert topic["uuid"] == uuid


def test_goods_table_columns(spark):
    raw = raw_df(spark)
    rows = M.goods_table(M.market_listing_rows(raw), M.goods_detail(raw, carry=("url", "crawl_time")),
                         M.feedback_summary(raw)).collect()
    known = {r.goods_id: r for r in M.goods_assemble(M.market_listing_rows(raw), M.goods_detail(raw), M.feedback_summary(raw)).collect()}
    assert rows and {r.goods_id for r in rows} == set(known)
    for r in rows:
        old = known[r.goods_id]
        assert (r.price, r.goods_area, r.goods_ship_to, r.vendor_rank, r.policy) == (
            old.price, old.ship_from, old.ship_to, old.vendor_rank, old.policy)
        assert r.crawl_category == (r.product_type or r.category_path) and r.url.startswith(r.domain)
        assert r.images is None or list(r.images.values()) == [old.image_url]
        assert (r.lang, r.net_type, r.platform) == ("en_us", "tor", "bazaar") and r.crawl_time is not None


def test_a_hot_thread_is_split(spark):
    """One thread with most messages is read by several join tasks."""
    topics = spark.range(200).select(
        F.col("id").alias("thread_key"), F.col("id").alias("capture_seq"), F.lit(1).alias("position"),
        *[F.col("id").cast("string").alias(c) for c in ("post_id", "topic_id", "title")],
        *[F.col("id").alias(c) for c in ("commented_count", "clicks_times", "update_time", "publish_time")])
    msgs = spark.range(60_000).select(
        F.col("id").alias("capture_seq"), F.when(F.col("id") % 10 < 8, 7).otherwise(F.col("id") % 200).alias("thread_key"),
        F.lit("#2").alias("message_no"), F.lit("comment").alias("topic_type"), F.col("id").cast("string").alias("post_id"),
        F.lit("u").alias("user_id"), F.col("id").alias("publish_time"), F.sha2(F.col("id").cast("string"), 512).alias("content"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = FR.topic_thread_join(topics, msgs.repartition(8))
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
