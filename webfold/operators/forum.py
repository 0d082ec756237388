"""Extraction jobs for forum captures: boards, pagers, topic lists, thread
messages (with quotes, reactions, images and author links), member profiles
and the site record.

Each job filters captures by page kind first, prunes to the columns it needs,
then reads fields with regular expressions inside blocks cut by ``split``.  All
work is row-local (no shuffle) unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webfold.functions import html as H
from webfold.functions import ids, text, urls
from webfold.operators.tables import write_table
from webfold.session import scratch_path
from webfold.sites import FORUM, Site

# Ten sidebar counters of the forum home page, in page order.
SITE_COUNTERS = ["threads", "posts", "members", "categories", "items",
                 "views", "clicks", "comments", "ratings", "reviews"]

_ARTICLE = r'<article class="message message--post'
_STRUCT_ITEM = r'<div class="structItem(?=[ "])'


def ok_captures(raw: DataFrame, kinds, complete: bool = False) -> DataFrame:
    """Successful captures of the given page kinds (``complete``: html ends with </html>)."""
    kinds = [kinds] if isinstance(kinds, str) else list(kinds)
    cond = F.col("page_kind").isin(kinds) & (F.col("http_status") == 200) & F.col("html").isNotNull()
    if complete:
        cond = cond & H.ends_with_html_close("html")
    return raw.where(cond)


def _thread_key(path_part) -> F.Column:
    return F.regexp_extract(path_part, r"\.([0-9]+)$", 1).try_cast("bigint")


def _author(fragment) -> tuple[F.Column, F.Column, F.Column]:
    """(user_id, user_name, member href) of the first author mark in a fragment.

    A member link gives the second-last '/' segment of its href and the link
    text; a guest (``span.username``) gives 'None:' || name and the name.
    The fragment is searched once; the three fields are read from that result.
    """
    def read(frag):
        link = H.find(frag, r'(<a [^>]*class="username"[^>]*>.*?</a>)')
        href = H.attr(H.find(link, r"^(<a [^>]*>)"), "href")
        guest_name = H.find(frag, r'<span class="username">(.*?)</span>')
        return F.when(link.isNotNull(), F.struct(
            urls.path_segment(href, -2).alias("user_id"),
            H.find(link, r"^<a [^>]*>(.*?)</a>$").alias("user_name"),
            href.alias("href"))).otherwise(F.struct(
                F.concat(F.lit("None:"), guest_name).alias("user_id"),
                guest_name.alias("user_name"),
                F.lit(None).cast("string").alias("href")))
    a = text.let(fragment, read)
    return a["user_id"], a["user_name"], a["href"]


# -- boards and pagers -------------------------------------------------------

def board_links(html_col, site: Site = FORUM) -> F.Column:
    """Board links of a home page as array<struct<pos, board_name, board_url>>,
    in page order (every h3.node-title link inside a block--category block)."""
    cats = H.blocks(html_col, r'<div class="block block--category')
    links = F.flatten(F.transform(cats, lambda b: H.find_all(
        b, r'(?s)<h3 class="node-title">\s*<a href="([^"]*)"[^>]*>(.*?)</a>', 0)))
    return F.transform(links, lambda a, i: F.named_struct(
        F.lit("pos"), i,
        F.lit("board_name"), F.regexp_extract(a, r"(?s)<a [^>]*>(.*?)</a>", 1),
        F.lit("board_url"), urls.absolute(F.regexp_extract(a, r'href="([^"]*)"', 1), site.host)))


def board_directory_entries(html_col, exclude=("Trash",), site: Site = FORUM) -> F.Column:
    """:func:`board_links` without excluded names, the first link of a repeated url kept."""
    links = board_links(html_col, site)
    kept = F.filter(links, lambda x: ~x["board_name"].isin(list(exclude))) if exclude else links
    return H.first_wins(kept, "board_url", "pos")


def board_directory(raw: DataFrame, exclude=("Trash",), site: Site = FORUM) -> DataFrame:
    """Board links (h3.node-title a inside block--category blocks) of home pages.

    One row per (capture, board url), the first link of a repeated url kept;
    excluded names (exact match) are dropped.  Row-local, no shuffle.
    """
    pages = ok_captures(raw, "home").select("capture_seq", "html")
    rows = pages.select("capture_seq", F.explode(board_directory_entries("html", exclude, site)).alias("b"))
    return rows.select("capture_seq", "b.board_name", "b.board_url")


def strip_page_suffix(url_col) -> F.Column:
    """The url without its fragment and a trailing 'page-N'."""
    return F.regexp_replace(urls.without_fragment(url_col), r"page-[0-9]+$", "")


def last_page(html_col) -> F.Column:
    """Largest page number in the pager of a board or thread capture; 1 without a pager."""
    nav = H.element_inner(html_col, "ul", "pageNav-main")
    nums = F.transform(H.find_all(nav, r'(?s)<li class="pageNav-page[^"]*"[^>]*>(.*?)</li>', 1),
                       lambda x: text.strip_ws(text.strip_tags(x)).try_cast("int"))
    return F.greatest(F.coalesce(F.array_max(nums), F.lit(1)), F.lit(1))


def pager_pages(url_col, kind_col, html_col) -> F.Column:
    """Requests for every page of a board or thread capture, as
    array<struct<page_no, url, bypass_seen, order_no>> from page n down to 1."""
    n, base = last_page(html_col), strip_page_suffix(url_col)
    return F.transform(F.sequence(n, F.lit(1), F.lit(-1)), lambda i: F.named_struct(
        F.lit("page_no"), i.cast("int"),
        F.lit("url"), F.when(i == 1, base).otherwise(F.concat(base, F.lit("page-"), i.cast("string"))),
        F.lit("bypass_seen"), (kind_col == "thread") | (i == 1),
        F.lit("order_no"), (n - i + 1).cast("int")))


def forum_pagination(raw: DataFrame) -> DataFrame:
    """Requests for every page of each board or thread capture, oldest page first.

    n = largest number in the pageNav pager (1 without a pager); pages are
    emitted n..1 with ``order_no`` = n - i + 1.  Page 1 of a board and every
    thread page bypass the seen-request check.
    """
    pages = ok_captures(raw, ["board", "thread"]).select("capture_seq", "url", "page_kind", "html")
    df = pages.select("capture_seq", F.explode(pager_pages(F.col("url"), F.col("page_kind"), F.col("html"))).alias("p"))
    return df.select("capture_seq", "p.page_no", "p.url", "p.bypass_seen", "p.order_no")


def topic_urls(html_col, site: Site = FORUM) -> F.Column:
    """Thread urls (host || title href) of a topic-list page, in page order."""
    return F.transform(H.blocks(html_col, _STRUCT_ITEM), lambda b: F.concat(
        F.lit(site.host), H.attr(H.find(H.find(b, r'(?s)<div class="structItem-title">(.*?)</div>'),
                                        r"(<a [^>]*>)"), "href")))


# -- topic lists -------------------------------------------------------------

def topic_list_rows(raw: DataFrame, site: Site = FORUM, carry=()) -> DataFrame:
    """One partial topic record per ``div.structItem`` on topic-list pages
    (capture columns named in ``carry`` are passed through)."""
    pages = ok_captures(raw, "topic_list").select("capture_seq", "url", *carry, "html")
    df = pages.select("capture_seq", "url", *carry, F.posexplode(H.blocks("html", _STRUCT_ITEM)).alias("pos", "b"))
    title_div = H.find("b", r'(?s)<div class="structItem-title">(.*?)</div>')
    title_a = H.find(title_div, r'(?s)(<a [^>]*>.*?</a>)')
    href = H.attr(H.find(title_a, r"^(<a [^>]*>)"), "href")
    parts = H.element_inner("b", "ul", "structItem-parts")
    user_id, user_name, _ = _author(parts)
    start = H.attr(H.find(H.find("b", r'(?s)<li class="structItem-startDate">(.*?)</li>'), r"(<time [^>]*>)"),
                   "datetime")
    latest = H.attr(H.find("b", r'(<time class="structItem-latestDate[^"]*"[^>]*>)'), "datetime")
    replies = H.find("b", r"(?s)<dt>Replies</dt>\s*<dd>(.*?)</dd>")
    views = H.find("b", r"(?s)<dt>Views</dt>\s*<dd>(.*?)</dd>")
    extra = H.element_inner("b", "ul", "structItem-extraInfo")
    tags = F.coalesce(H.find_all(extra, r"(?s)<span[^>]*>(.*?)</span>", 1), F.array().cast("array<string>"))
    post_id = urls.path_segment(href, -2)
    return df.select(
        "capture_seq", (F.col("pos") + 1).cast("int").alias("position"),
        post_id.alias("post_id"),
        _thread_key(post_id).alias("thread_key"),
        href.alias("topic_id"),
        H.find(title_a, r"(?s)^<a [^>]*>(.*?)</a>$").alias("title"),
        F.concat(F.lit(site.host), href).alias("url"),
        user_id.alias("user_id"), user_name.alias("user_name"),
        text.iso_wallclock(start).alias("publish_time"),
        text.iso_wallclock(latest).alias("update_time"),
        text.count_text(replies).alias("commented_count"),
        text.count_text(views).alias("clicks_times"),
        tags.alias("tags"),
        F.regexp_extract("url", r"/forums/([^/?#]*)", 1).alias("board"), *carry)


REQUIRED_TOPIC_FIELDS = ["post_id", "title", "user_id", "publish_time"]


def record_quarantine(records: DataFrame, required=REQUIRED_TOPIC_FIELDS) -> DataFrame:
    """Validity of each extracted record: valid when all required fields are
    present, else ``missing`` names the NULL ones in order.  Bad records never
    drop the good ones of the same page."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    valid = F.lit(True)
    for c in required:
        valid = valid & F.col(c).isNotNull()
    return records.select("capture_seq", "position", valid.alias("valid"),
                          F.when(~valid, missing).alias("missing"))


# -- thread pages ------------------------------------------------------------

def _message_fragments(raw: DataFrame, carry=()) -> DataFrame:
    pages = ok_captures(raw, "thread", complete=True).select("capture_seq", "url", *carry, "html")
    return pages.select("capture_seq", "url", *carry, F.posexplode(H.blocks("html", _ARTICLE)).alias("pos", "m"))


def _message_columns(df: DataFrame, carry=()) -> DataFrame:
    """Per-message fields shared by the thread jobs (body kept as markup)."""
    m = F.col("m")
    opposite = H.element_inner(m, "ul", "message-attribution-opposite")
    lis = H.find_all(opposite, r"(?s)<li[^>]*>(.*?)</li>", 1)
    message_no = text.remove_all_whitespace(text.strip_tags(F.get(lis, 2)))
    name_block = H.find(m, r'(?s)<h4 class="message-name">(.*?)</h4>')
    user_id, user_name, member_href = _author(name_block)
    pre_reactions = H.before(m, '<div class="reactionsBar"')
    has_body = F.instr(pre_reactions, '<article class="message-body') > 0
    body = F.when(has_body, H.find(pre_reactions, r'(?s)<div class="bbWrapper">(.*)$'))
    thread_path = F.regexp_extract("url", r"/threads/([^/?#]*)", 1)
    return df.select(
        "capture_seq", "url", (F.col("pos") + 1).cast("int").alias("position"),
        _thread_key(thread_path).alias("thread_key"),
        message_no.alias("message_no"),
        F.when(message_no == "#1", F.lit("topic")).otherwise(F.lit("comment")).alias("topic_type"),
        H.find(m, r'^[^>]*data-content="([^"]*)"').alias("post_id"),
        user_id.alias("user_id"), user_name.alias("user_name"), member_href.alias("member_href"),
        text.iso_wallclock(H.attr(H.find(m, r"(<time [^>]*>)"), "datetime")).alias("publish_time"),
        body.alias("body"),
        H.find(m, r'(?s)(<a class="reactionsBar-link"[^>]*>.*?</a>)').alias("reactions"),
        m.alias("m"), *carry)


def thread_messages_full(raw: DataFrame, carry=()) -> DataFrame:
    """Messages with the working columns (body markup, reactions markup, member
    href), plus the capture columns named in ``carry`` (for example crawl_time)."""
    return _message_columns(_message_fragments(raw, carry), carry)


def thread_messages(raw: DataFrame) -> DataFrame:
    """One row per ``article.message--post`` on complete thread pages."""
    msgs = thread_messages_full(raw)
    return msgs.select(
        "capture_seq", "position", "thread_key", "message_no", "topic_type", "post_id",
        "user_id", "user_name", "publish_time",
        F.coalesce(text.inner_text("body"), F.lit("")).alias("content"))


def quoted_message(body) -> F.Column:
    """struct<quoted_post_id, quoted_user_name> of the first quote block of a body; NULL if it has no title."""
    quote = H.find(body, r'(?s)<blockquote class="bbCodeBlock[^"]*"[^>]*>(.*?)</blockquote>')

    def read(title):
        selector = H.attr(H.find(title, r"(<a [^>]*>)"), "data-content-selector")
        return F.when(title.isNotNull(), F.struct(
            F.when(selector.isNotNull(), F.substring_index(selector, "#", -1)).alias("quoted_post_id"),
            F.replace(text.inner_text(title), F.lit(" said:"), F.lit("")).alias("quoted_user_name")))
    return text.let(H.find(quote, r'(?s)<div class="bbCodeBlock-title">(.*?)</div>'), read)


def quote_edges(msgs: DataFrame, carry=()) -> DataFrame:
    """Quoted message id and quoted user of each comment whose first quote block has a title;
    message columns named in ``carry`` are passed through."""
    return msgs.where((F.col("message_no") != "#1") | F.col("message_no").isNull()) \
        .select("capture_seq", "post_id", quoted_message("body").alias("q"), *carry).where(F.col("q").isNotNull()) \
        .select("capture_seq", "post_id", "q.*", *carry)


def reaction_count(reactions) -> F.Column:
    """Reactions shown under a message, from its reactions-bar link markup: NULL
    without a link; with 'others' in the text, the number before it plus the
    visible names; else the visible names, at least 1."""
    r = F.col(reactions) if isinstance(reactions, str) else reactions

    def count(link):
        t = text.inner_text(link)
        b = F.size(H.find_all(link, r"(<bdi)", 1))
        others = F.try_element_at(F.split(t, " "), F.lit(-2)).try_cast("bigint")
        return (F.when(link.isNull(), F.lit(None).cast("bigint"))
                .when(t.contains("others"), others + b)
                .otherwise(F.when(b == 0, F.lit(1)).otherwise(b).cast("bigint")))
    return text.let(r, count)


def reaction_counts(msgs: DataFrame) -> DataFrame:
    """Reactions shown under each message (see :func:`reaction_count`)."""
    return msgs.select("capture_seq", "post_id", reaction_count("reactions").alias("thumbs_up"))


def page_authors() -> F.Column:
    """Members who wrote the messages of a complete thread page: array<struct<user_id, href>> in page order, no guests."""
    page = (F.col("page_kind") == "thread") & (F.col("http_status") == 200) & H.ends_with_html_close("html")

    def author(message):
        user_id, _, href = _author(H.find(message, r'(?s)<h4 class="message-name">(.*?)</h4>'))
        return F.struct(user_id.alias("user_id"), href.alias("href"))
    return F.when(page, F.filter(F.transform(H.blocks("html", _ARTICLE), author), lambda a: a["href"].isNotNull()))


def user_links(msgs: DataFrame, site: Site = FORUM) -> DataFrame:
    """One profile link per member seen as a message author, for the profile crawl.

    The href of the latest capture wins, and inside a capture the last
    message; guests yield nothing.  One shuffle on user_id with partial
    aggregation, so a member present on every page stays cheap.
    """
    links = msgs.where(F.col("member_href").isNotNull())
    latest = links.groupBy("user_id").agg(
        F.max_by("member_href", F.struct("capture_seq", "position")).alias("href"))
    return latest.select("user_id", urls.absolute("href", site.host).alias("profile_url"))


def content_gate_flags(msgs: DataFrame) -> DataFrame:
    """Classify messages that offer a download or hide content until someone replies.

    ``is_download``: the text of the message's first ``<b>`` element contains
    'Download'.  ``needs_reply``: the title or content of a
    hidden block (``bbCodeBlock--hide``) in the message mentions 'reply'; quotes and other blocks don't count.  Classification only: nothing is posted.
    """
    m = F.coalesce(F.col("m"), F.lit(""))
    bold = text.inner_text(H.find(m, r"(?s)<b(?:\s[^>]*)?>(.*?)</b>"))
    is_download = F.coalesce(bold.contains("Download"), F.lit(False))

    def gated(block):
        parts = [text.inner_text(H.find(block, rf'(?s)<div class="bbCodeBlock-{part}">(.*?)</div>'))
                 for part in ("title", "content")]
        return F.contains(F.concat_ws(" ", *parts), F.lit("reply"))

    needs_reply = F.exists(H.blocks(m, r'class="bbCodeBlock bbCodeBlock--hide bbCodeBlock--hidden"'),
                           lambda b: gated(H.before(b, 'class="bbCodeBlock ')))
    return msgs.select("capture_seq", "position", "post_id", "topic_type",
                       is_download.alias("is_download"), needs_reply.alias("needs_reply"))


def message_images(body, site: Site = FORUM) -> F.Column:
    """Images of a message body as array<struct<image_name, image_url>>.

    Images need a non-empty alt; sources starting with 'data:image/gif' are
    dropped, 'http' sources kept, other sources prefixed with the site host.
    Within a message, a repeated alt keeps the later source (in-row, no shuffle).
    """
    imgs = F.transform(H.find_all(F.coalesce(F.col(body), F.lit("")), r"(<img\b[^>]*>)", 1),
                       lambda tag, i: F.struct(H.attr(tag, "alt").alias("alt"),
                                               H.attr(tag, "src").alias("src"), i.alias("i")))
    imgs = F.filter(imgs, lambda x: (F.coalesce(x["alt"], F.lit("")) != "") & x["src"].isNotNull()
                    & ~x["src"].startswith("data:image/gif"))
    return F.transform(H.last_wins(imgs, "alt", "i"), lambda x: F.struct(
        x["alt"].alias("image_name"), urls.absolute(x["src"], site.host).alias("image_url")))


def image_entries(msgs: DataFrame, site: Site = FORUM) -> DataFrame:
    """Message body images as (capture_seq, post_id, image_name, image_url)."""
    return msgs.select("capture_seq", "post_id", F.explode(message_images("body", site)).alias("x")) \
        .select("capture_seq", "post_id", "x.*")


# -- joins of list facts and messages ---------------------------------------

def latest_topic_facts(topics: DataFrame) -> DataFrame:
    """Per thread_key, the topic-list row with the largest (capture_seq, position)."""
    facts = topics.where(F.col("thread_key").isNotNull())
    cols = [c for c in facts.columns if c != "thread_key"]
    best = facts.groupBy("thread_key").agg(
        F.max_by(F.struct(*cols), F.struct("capture_seq", "position")).alias("t"))
    return best.select("thread_key", "t.*")


def stored_topic_facts(topics: DataFrame) -> DataFrame:
    """:func:`latest_topic_facts`, written to the shared folder and read back."""
    return write_table(latest_topic_facts(topics), scratch_path(topics.sparkSession, "topic_facts"))


def topic_thread_join(topics: DataFrame, msgs: DataFrame, platform: str = FORUM.platform,
                      carry=()) -> DataFrame:
    """Post rows: each thread message joined to its topic's latest list facts.

    The opening message ('#1') takes the list's ids, title, counts and times
    and keeps its own content; comments keep their own id, publish time and
    content and point at the topic's post_id.  Messages without list facts
    are dropped.  The facts side, one row per thread, is written first: joined
    straight from its aggregation it would already be partitioned by thread,
    and Spark does not split a hot thread of the messages then.
    """
    facts = stored_topic_facts(topics).select(
        "thread_key", F.col("post_id").alias("l_post_id"), F.col("topic_id").alias("l_topic_id"),
        F.col("title").alias("l_title"), F.col("commented_count").alias("l_commented"),
        F.col("clicks_times").alias("l_clicks"), F.col("update_time").alias("l_update"),
        F.col("publish_time").alias("l_publish"))
    m = msgs.select("capture_seq", "thread_key", "message_no", "topic_type", "post_id", "user_id",
                    "publish_time", "content", *carry)
    j = m.join(facts, "thread_key", "inner")
    is_topic = F.col("message_no") == "#1"
    pid = F.when(is_topic, F.col("l_post_id")).otherwise(F.col("post_id"))
    p = F.lit(platform)
    return j.select(
        "capture_seq", ids.entity_uuid(p, pid).alias("uuid"), pid.alias("post_id"), "topic_type",
        F.when(is_topic, F.col("l_topic_id")).otherwise(F.col("l_post_id")).alias("topic_id"),
        ids.entity_uuid(p, F.col("user_id")).alias("user_id"),
        F.when(is_topic, F.col("l_title")).alias("title"),
        "content",
        F.when(is_topic, F.col("l_commented")).alias("commented_count"),
        F.when(is_topic, F.col("l_clicks")).alias("clicks_times"),
        F.when(is_topic, F.col("l_publish")).otherwise(F.col("publish_time")).alias("publish_time"),
        F.when(is_topic, F.col("l_update")).alias("update_time"), *carry)


def run_messages(raw: DataFrame, site: Site = FORUM) -> DataFrame:
    """What the post table needs of every message, without markup."""
    full = thread_messages_full(raw, carry=("crawl_time",))
    comment = F.coalesce(F.col("message_no") != "#1", F.lit(True))
    quoted = F.when(comment, quoted_message("body"))
    images = F.map_from_entries(message_images("body", site))
    return full.select(
        "capture_seq", "position", "thread_key", "message_no", "topic_type", "post_id", "user_id", "user_name",
        "publish_time", F.coalesce(text.inner_text("body"), F.lit("")).alias("content"),
        F.when(F.size(images) > 0, images).alias("images"), quoted["quoted_post_id"].alias("commented_id"),
        quoted["quoted_user_name"].alias("commented_user_names"), reaction_count("reactions").alias("thumbs_up"),
        urls.origin("url").alias("domain"), "crawl_time")


def post_table(topics: DataFrame, msgs: DataFrame, site: Site = FORUM) -> DataFrame:
    """Current posts from topic-list rows and :func:`run_messages`, one row per post.

    The thread's latest list row gives a topic its title, url, label, counts
    and times, and all posts their topic id.  Thread, content, author, images
    and quote come from the post's first capture, even when NULL; reactions,
    a comment's publish time and the crawl time from the last capture that has them.
    Messages of threads without a list row are left out.  Rows are joined first
    and folded by post afterwards, so a hot thread can be split by the join
    and shrinks in partial aggregation.
    """
    facts = write_table(list_facts(latest_topic_facts(topics)), scratch_path(topics.sparkSession, "topic_facts"))
    return posts_with_facts(msgs.join(facts, "thread_key"), site)


def list_facts(topics: DataFrame, *carry: str) -> DataFrame:
    """``(thread_key, t)``: what posts take from a topic-list row, as one struct; columns named in ``carry`` follow."""
    return topics.select("thread_key", *carry, F.struct(
        "post_id", "topic_id", "title", "url", F.struct("board", "tags").alias("label"), "commented_count",
        "clicks_times", "publish_time", "update_time").alias("t"))


def posts_with_facts(msgs: DataFrame, site: Site = FORUM) -> DataFrame:
    """Fold :func:`run_messages` rows that have their thread's list facts ``t`` into current posts (see :func:`post_table`)."""
    topic = F.col("message_no").eqNullSafe("#1")
    seq = F.struct("capture_seq", "position")
    first = ["t", "topic", "topic_type", "content", "user_id", "user_name", "images", "commented_id",
             "commented_user_names", "domain"]
    last = ["thumbs_up", "publish_time", "crawl_time"]
    posts = msgs.withColumn("topic", topic) \
        .withColumn("post_id", F.when(topic, F.col("t.post_id")).otherwise(F.col("post_id"))) \
        .where("post_id is not null").groupBy("post_id") \
        .agg(F.min_by(F.struct(*first), seq).alias("f"),
             *[F.max_by(c, F.when(F.col(c).isNotNull(), seq)).alias(c) for c in last])
    listed = lambda c: F.when(F.col("f.topic"), F.col(f"f.t.{c}"))
    p = F.lit(site.platform)
    return posts.select(
        ids.entity_uuid(p, F.col("post_id")).alias("uuid"), p.alias("platform"), "post_id", "f.topic_type",
        F.when(F.col("f.topic"), F.col("f.t.topic_id")).otherwise(F.col("f.t.post_id")).alias("topic_id"),
        ids.entity_uuid(p, F.col("f.user_id")).alias("user_id"), "f.user_name", listed("url").alias("url"),
        listed("title").alias("title"), "f.content", listed("label").alias("label"), "f.images", "f.commented_id",
        "f.commented_user_names", listed("commented_count").alias("commented_count"),
        listed("clicks_times").alias("clicks_times"), "thumbs_up",
        F.when(F.col("f.topic"), F.col("f.t.publish_time")).otherwise(F.col("publish_time")).alias("publish_time"),
        listed("update_time").alias("update_time"), "f.domain", F.lit(site.lang).alias("lang"),
        F.lit(site.net_type).alias("net_type"), "crawl_time")


# -- profiles and the site record -------------------------------------------

def user_profiles(raw: DataFrame, site: Site = FORUM, carry=()) -> DataFrame:
    """Member records from profile pages; restricted pages keep only the description.
    Capture columns named in ``carry`` (for example crawl_time) are passed through."""
    extra = [c for c in carry if c not in ("capture_seq", "url")]
    pages = ok_captures(raw, "profile").select("capture_seq", "url", *extra, "html")
    h = F.col("html")
    path = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    user_id = urls.path_segment(path, -2)
    page_title = H.element_inner(h, "title")
    restricted = F.coalesce(page_title.contains("problems"), F.lit(False))
    name = H.find(h, r'(?s)<h1 class="memberHeader-name">.*?<span class="username">(.*?)</span>')
    blurb = H.find(h, r'(?s)<div class="memberHeader-blurbContainer">(.*?)</div>')
    block_msg = H.find(h, r'(?s)<div class="blockMessage">(.*?)</div>')
    joined = H.attr(H.find(h, r"(?s)<dt>Joined</dt>\s*<dd>\s*(<time [^>]*>)"), "datetime")
    seen = H.attr(H.find(h, r"(?s)<dt>Last seen</dt>\s*<dd>\s*(<time [^>]*>)"), "datetime")
    justifier = H.find(h, r'(?s)<div class="pairJustifier">(.*?)</div>')
    messages = H.find(justifier, r"(?s)<dt>Messages</dt>\s*<dd>(.*?)</dd>")
    avatar_src = H.attr(H.find(h, r'(?s)<span class="avatarWrapper">\s*(<img [^>]*>)'), "src")

    def unless_restricted(c):
        return F.when(~restricted, c)

    return pages.select(
        "capture_seq", ids.entity_uuid(F.lit(site.platform), user_id).alias("uuid"),
        user_id.alias("user_id"),
        unless_restricted(text.inner_text(name)).alias("user_name"),
        F.when(restricted, text.visible_text(block_msg, full_entities=True))
         .otherwise(text.strip_ws(text.visible_text(blurb, full_entities=True))).alias("user_description"),
        unless_restricted(text.iso_wallclock(joined)).alias("register_time"),
        unless_restricted(text.iso_wallclock(seen)).alias("last_active_time"),
        unless_restricted(text.comma_int(text.strip_tags(messages))).alias("post_counts"),
        unless_restricted(urls.absolute(avatar_src, site.host)).alias("avatar_url"),
        unless_restricted(text.after_last(avatar_src, "?")).alias("avatar_name"), *carry)


def profile_join(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach the member id found on thread pages to the profile capture (with its ``url``) of that link."""
    prof = profiles.select("capture_seq", "url", "user_id")
    key = F.concat(urls.origin(urls.without_fragment("url")),
                   F.regexp_replace(urls.without_fragment("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", ""))
    prof = prof.withColumn("link_key", key)
    lk = links.select(F.col("user_id").alias("link_user_id"),
                      F.concat(urls.origin(urls.without_fragment("profile_url")),
                               F.regexp_replace(urls.without_fragment("profile_url"),
                                                r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")).alias("link_key"))
    j = prof.join(lk, "link_key", "inner")
    return j.select("capture_seq", "link_user_id",
                    F.coalesce(F.col("link_user_id") == F.col("user_id"), F.lit(False)).alias("agrees"))


def forum_site_stats(raw: DataFrame, carry=()) -> DataFrame:
    """The forum site record with its ten sidebar counters, one row per home capture
    (capture columns named in ``carry`` are passed through)."""
    extra = [c for c in carry if c not in ("capture_seq", "url")]
    pages = ok_captures(raw, "home").select("capture_seq", "url", *extra, "html")
    sidebar = F.coalesce(H.after("html", '<div class="p-body-sidebar"'), F.col("html"))
    dds = H.find_all(sidebar, r'(?s)<dl class="pairs[^"]*"[^>]*>.*?<dd>(.*?)</dd>', 1)
    names = F.array(*[F.lit(n) for n in SITE_COUNTERS])
    values = F.transform(names, lambda n, i: text.comma_int(text.strip_tags(F.get(dds, i))))
    h = ids.url_md5("url")
    return pages.select(
        "capture_seq", urls.host("url").alias("domain"),
        F.map_from_arrays(names, values).alias("scale"),
        F.lit("online").alias("last_status"), F.lit("forum").alias("service_type"),
        h.alias("image_hash"), F.concat(h, F.lit(".jpg")).alias("snapshot_name"), *carry)
