"""Crawl planning as set jobs: seed set, frontier union, seen-request anti
joins, retries, run modes, the next batch, stored crawl positions and page
windows, link reachability and a Bloom-filter seen check."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webfold.functions import urls
from webfold.functions.html import find_all, attr
from webfold.operators import pages as P
from webfold.session import ensure_checkpoint_dir

FRONTIER_COLUMNS = ["fingerprint", "url", "platform", "bypass_seen"]

# Crawl depth by request kind; forum priority = depth (deeper pages first), market priority = 0.
DEPTH = {"seed": 0, "board": 1, "market_list": 1, "topic_list": 2, "goods": 2,
         "thread": 3, "feedback": 3, "profile": 4}


def seed_set(seeds: DataFrame) -> DataFrame:
    """Distinct (platform, url) strings with their first added time; re-adding changes nothing."""
    return seeds.groupBy("platform", "url").agg(F.min("added_time").alias("first_added"))


def canonical_urls(*url_frames: DataFrame) -> DataFrame:
    """Distinct url strings of the inputs with their canonical form."""
    u = None
    for df in url_frames:
        d = df.select("url")
        u = d if u is None else u.unionByName(d)
    return u.where(F.col("url").isNotNull()).distinct().select("url", urls.canonical("url").alias("canonical"))


def request_fingerprints(seen: DataFrame) -> DataFrame:
    """Fingerprint of every distinct (method, url) of the seen-request store."""
    d = seen.select("method", "url").distinct()
    return d.select("method", "url", urls.request_fingerprint(F.col("method"), F.col("url")).alias("fingerprint"))


def requests(url_col_df: DataFrame, kind: str, bypass=False) -> DataFrame:
    """Normalise one source of discovered requests to (url, kind, bypass_seen)."""
    b = bypass if not isinstance(bypass, bool) else F.lit(bypass)
    return url_col_df.select(F.col("url"), F.lit(kind).alias("kind"), b.alias("bypass_seen"))


def frontier_union(sources: list[DataFrame]) -> DataFrame:
    """Union of all discovered requests with set semantics on the GET fingerprint.

    ``sources`` are frames of (url, kind, bypass_seen).  One row per
    fingerprint of the canonical url; bypass_seen is true when any contributor
    had it; ``depth`` is the shallowest kind that reached it.
    """
    allr = None
    for s in sources:
        allr = s if allr is None else allr.unionByName(s)
    depth = F.create_map(*[x for k, v in DEPTH.items() for x in (F.lit(k), F.lit(v))])
    c = allr.where(F.col("url").isNotNull()).select(
        urls.canonical("url").alias("url"), "bypass_seen", depth[F.col("kind")].alias("depth"))
    g = c.groupBy("url").agg(F.max(F.col("bypass_seen").cast("int")).alias("b"), F.min("depth").alias("depth"))
    return g.select(urls.get_fingerprint("url").alias("fingerprint"), "url",
                    F.when(urls.host("url").contains("bazaar"), F.lit("bazaar")).otherwise(F.lit("talkhub"))
                    .alias("platform"), (F.col("b") == 1).alias("bypass_seen"), "depth")


def requests_on_page(exclude=("Trash",)) -> F.Column:
    """Requests found in one capture: array<struct<url, kind, bypass_seen, last>>, NULL where there are none.

    Each successful capture contributes by kind: home pages their board
    links, without boards named in ``exclude``; board and thread pages their list with the largest page number
    of its pager; topic lists their thread links; listing pages their listing in the same way and, when complete,
    each item and its feedback page.  Rows of each kind only evaluate their own branch.
    """
    from webfold.operators import forum, market
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    kind, html, url = F.col("page_kind"), F.col("html"), F.col("url")

    def req(u, k, b, last=None):
        return F.named_struct(F.lit("url"), u, F.lit("kind"), F.lit(k) if isinstance(k, str) else k,
                              F.lit("bypass_seen"), F.lit(b), F.lit("last"), F.lit(last).cast("int"))

    complete = F.rtrim(html).endswith("</html>")
    items = F.when(complete, F.flatten(F.transform(market.listing_goods_urls(html), lambda g: F.array(
        req(g, "goods", False), req(F.concat(g, F.lit("/feedback")), "feedback", False))))) \
        .otherwise(F.array().cast("array<struct<url:string,kind:string,bypass_seen:boolean,last:int>>"))
    boards = F.filter(forum.board_links(html), lambda b: ~b["board_name"].isin(list(exclude)))
    return (F.when(ok & (kind == "home"), F.transform(boards, lambda b: req(b["board_url"], "board", False)))
            .when(ok & kind.isin("board", "thread"), F.array(
                req(forum.strip_page_suffix(url), F.when(kind == "thread", F.lit("thread")).otherwise(F.lit("topic_list")),
                    False, forum.last_page(html))))
            .when(ok & (kind == "topic_list"), F.transform(forum.topic_urls(html), lambda u: req(u, "thread", False)))
            .when(ok & (kind == "market_list"), F.concat(
                F.array(req(market.listing_base(url), "market_list", False, market.last_listing_page(html))),
                items)))


def each_request(pages: DataFrame) -> DataFrame:
    """All requests of captures with their ``requests`` (see :func:`requests_on_page`).

    Pagers are first reduced to the largest page number of each list, so a list captured n times still gives each
    of its pages once.
    """
    found = pages.select(F.explode("requests").alias("r")).groupBy("r.url", "r.kind").agg(F.max("r.last").alias("last"))
    paged = F.col("last").isNotNull()
    each = found.select("url", "kind", "last", F.explode(F.sequence(F.lit(1), F.coalesce("last", F.lit(1)))).alias("page"))
    number = F.col("page").cast("string")
    full = F.when(F.col("kind") == "market_list", F.concat("url", F.lit("?page="), number)) \
        .when(F.col("page") > 1, F.concat("url", F.lit("page-"), number)).otherwise(F.col("url"))
    return each.select(full.alias("url"), "kind", (paged & ((F.col("kind") == "thread") | (F.col("page") == 1)))
                       .alias("bypass_seen"))


def page_requests(raw: DataFrame, exclude=("Trash",)) -> DataFrame:
    """Requests found in captured pages, from one scan of ``raw``."""
    pages = raw.where(F.col("page_kind").isin("home", "board", "thread", "topic_list", "market_list"))
    return each_request(pages.select(requests_on_page(exclude).alias("requests")))


def discovered_sources(raw: DataFrame, seeds: DataFrame) -> list[DataFrame]:
    """Every request source: seeds, links found in pages (one scan) and member
    profile links (the latest link per member)."""
    from webfold.operators import forum
    profiles = forum.user_links(forum.thread_messages_full(raw)).select(F.col("profile_url").alias("url"))
    return [requests(seeds, "seed"), page_requests(raw), requests(profiles, "profile")]


def crawl_log(raw: DataFrame) -> DataFrame:
    """All that crawl planning and failure reports need of each capture, without its markup.

    One row per capture: its columns but ``html``, whether and why it ``failed``, the ``requests`` found on it, the
    ``authors`` of a thread page (user id and profile link, in page order), and the ``categories`` of a market home.
    Written once when captures arrive, it spares later jobs the markup, which is nearly all of a capture's size.
    """
    from webfold.operators import forum, market
    return P.with_outcome(raw).select(
        *[c for c in raw.columns if c != "html"], "failed", "reason", requests_on_page().alias("requests"),
        forum.page_authors().alias("authors"), market.page_categories().alias("categories"))


def logged_sources(log: DataFrame, seeds: DataFrame) -> list[DataFrame]:
    """The request sources of :func:`discovered_sources`, from a :func:`crawl_log`."""
    from webfold.operators import forum
    authors = log.select("capture_seq", F.posexplode("authors").alias("position", "a")) \
        .select("capture_seq", "position", "a.user_id", F.col("a.href").alias("member_href"))
    profiles = forum.user_links(authors).select(F.col("profile_url").alias("url"))
    return [requests(seeds, "seed"), each_request(log), requests(profiles, "profile")]


def seen_fingerprints(seen: DataFrame) -> DataFrame:
    return seen.select(urls.request_fingerprint(F.col("method"), F.col("url")).alias("fingerprint")).distinct()


def failed_fingerprints(captures: DataFrame) -> DataFrame:
    return P.with_outcome(captures).where("failed").select(urls.get_fingerprint("url").alias("fingerprint")).distinct()


def seen_minus_failed(seen: DataFrame, raw: DataFrame) -> DataFrame:
    """Seen fingerprints without those of failed captures, so failures are fetched again."""
    return seen_fingerprints(seen).join(failed_fingerprints(raw), "fingerprint", "left_anti")


def unseen_requests(frontier: DataFrame, seen_fps: DataFrame) -> DataFrame:
    """Frontier rows not yet fetched, plus every bypass row.

    One exact left join against the distinct seen fingerprints (no false
    positives or negatives); the frontier is read once."""
    seen = seen_fps.select("fingerprint").distinct().withColumn("_seen", F.lit(True))
    marked = frontier.join(seen, "fingerprint", "left")
    return marked.where(F.col("bypass_seen") | F.col("_seen").isNull()).drop("_seen")


def store_seen(fingerprints: DataFrame, table: str, buckets: int = 64) -> DataFrame:
    """Add fetched fingerprints to the stored seen set ``table``, bucketed by fingerprint, and return it.

    Each run appends its own.  The table is already dealt by fingerprint, so a join with it
    (see :func:`unseen_requests`) shuffles the frontier only, however many requests were ever made.
    """
    fingerprints.select("fingerprint").write.mode("append").format("parquet") \
        .bucketBy(buckets, "fingerprint").sortBy("fingerprint").saveAsTable(table)
    return fingerprints.sparkSession.table(table)


def run_mode_plan(frontier: DataFrame, seen: DataFrame, raw: DataFrame, full_refresh: bool) -> DataFrame:
    """Full refresh: the whole frontier.  Incremental: what the seen set (minus failures) lacks."""
    if full_refresh:
        return frontier
    return unseen_requests(frontier, seen_minus_failed(seen, raw))


def frontier_topk(plan: DataFrame, k: int = 100, per_host: int | None = None) -> DataFrame:
    """The next ``k`` requests, highest priority first (ties by url), optionally at
    most ``per_host`` per host.  The per-host cap uses a ranking filter that Spark
    pre-applies per partition (window group limit), and the global top-k is a
    take-ordered, so no task ever holds more than the cap."""
    pr = F.when(F.col("platform") == "bazaar", F.lit(0)).otherwise(F.coalesce(F.col("depth"), F.lit(0)))
    df = plan.select("fingerprint", "url", pr.cast("int").alias("priority"), urls.host("url").alias("host"))
    if per_host is not None:
        w = Window.partitionBy("host").orderBy(F.desc("priority"), F.asc("url"))
        df = df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= min(per_host, k)).drop("_r")
    top = df.orderBy(F.desc("priority"), F.asc("url")).limit(k)
    w = Window.orderBy(F.desc("priority"), F.asc("url"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "fingerprint", "url", "priority")


# -- stored crawl positions --------------------------------------------------

DEFAULT_POSITION = (0, 20)


def checkpoint_lookup(cp: DataFrame, default=DEFAULT_POSITION) -> DataFrame:
    """Stored (crawled count, page limit) per (spider, plate); the default pair
    as a whole when either value is missing."""
    both = F.col("page_crawled_count").isNotNull() & F.col("page_limit").isNotNull()
    return cp.select("spider_name", "plate_name",
                     F.when(both, F.col("page_crawled_count")).otherwise(F.lit(default[0])).cast("int")
                     .alias("crawled_count"),
                     F.when(both, F.col("page_limit")).otherwise(F.lit(default[1])).cast("int").alias("page_limit"))


def checkpoint_upsert(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored positions after the writes: the largest update_seq per plate wins both
    counts; page_limit stays the stored one.  Order of arrival does not matter."""
    key = ["spider_name", "plate_name"]
    last = updates.groupBy(*key).agg(
        F.max_by(F.struct("page_count", "page_crawled_count"), "update_seq").alias("u"))
    j = stored.join(last, key, "full_outer")
    has = F.col("u").isNotNull()
    return j.select(*key,
                    F.when(has, F.col("u.page_count")).otherwise(F.col("page_count")).alias("page_count"),
                    F.when(has, F.col("u.page_crawled_count")).otherwise(F.col("page_crawled_count"))
                    .alias("page_crawled_count"),
                    "page_limit")


def crawl_window(cp: DataFrame, default=DEFAULT_POSITION) -> DataFrame:
    """List pages to fetch this run per stored position, newest unfetched first.

    start = count - crawled if positive else 1; end = start - limit if
    positive else 0; pages start down to end + 1; nothing when the limit is
    not positive.
    """
    looked = checkpoint_lookup(cp, default).join(
        cp.select("spider_name", "plate_name", "page_count"), ["spider_name", "plate_name"])
    looked = looked.where(F.col("page_count").isNotNull())
    start = F.when(F.col("page_count") - F.col("crawled_count") > 0,
                   F.col("page_count") - F.col("crawled_count")).otherwise(F.lit(1))
    df = looked.withColumn("start", start)
    end = F.when(F.col("start") - F.col("page_limit") > 0, F.col("start") - F.col("page_limit")).otherwise(F.lit(0))
    df = df.withColumn("end", end).where((F.col("page_limit") > 0) & (F.col("end") < F.col("start")))
    df = df.select("spider_name", "plate_name", "page_count",
                   F.explode(F.sequence(F.col("start"), F.col("end") + 1, F.lit(-1))).alias("page"))
    return df.select("spider_name", "plate_name", F.col("page").cast("int").alias("page"),
                     (F.col("page_count") - F.col("page") + 1).cast("int").alias("crawled"))


def crawl_progress(positions: DataFrame) -> DataFrame:
    """Total versus crawled list pages per spider."""
    both = F.col("page_count").isNotNull() & F.col("page_crawled_count").isNotNull()
    return positions.groupBy("spider_name").agg(
        F.count(F.lit(1)).alias("plates"),
        F.coalesce(F.sum("page_count"), F.lit(0)).cast("bigint").alias("total_pages"),
        F.coalesce(F.sum(F.when(both, F.least("page_crawled_count", "page_count"))), F.lit(0))
        .cast("bigint").alias("crawled_pages"),
    ).withColumn("remaining", F.col("total_pages") - F.col("crawled_pages"))


# -- reachability ------------------------------------------------------------

def link_edges(raw: DataFrame) -> DataFrame:
    """(src, dst) canonical url pairs: successful capture -> each of its a hrefs."""
    ok = raw.where((F.col("http_status") == 200) & F.col("html").isNotNull()).select("url", "html")
    hrefs = F.transform(find_all("html", r"(?is)(<a\b[^>]*>)", 1), lambda t: attr(t, "href"))
    e = ok.select(urls.canonical("url").alias("src"), urls.origin("url").alias("o"), F.explode(hrefs).alias("h"))
    e = e.where(F.col("h").isNotNull() & (F.col("h") != ""))
    return e.select("src", urls.canonical(urls.absolute("h", F.col("o"))).alias("dst")).distinct()


def reachable_pages(raw: DataFrame, seeds: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Captured pages reachable from the seeds by following links, with the
    shortest hop count.  Breadth-first: each round joins the new frontier to
    the edge table and anti-joins the visited set, which is the union of all
    frontiers; each frontier is checkpointed to the shared folder once, so
    lineage stays short and a lost executor only repeats one round."""
    spark = raw.sparkSession
    ensure_checkpoint_dir(spark)
    edges = link_edges(raw).checkpoint()
    visited = seeds.select(urls.canonical("url").alias("url")).distinct() \
        .select("url", F.lit(0).alias("hops")).checkpoint()
    frontier = visited
    hops = 0
    while True:
        hops += 1
        if max_hops is not None and hops > max_hops:
            break
        nxt = (frontier.join(edges, frontier.url == edges.src).select(F.col("dst").alias("url")).distinct()
               .join(visited.select("url"), "url", "left_anti")
               .select("url", F.lit(hops).alias("hops"))).checkpoint()
        if nxt.isEmpty():
            break
        visited = visited.unionByName(nxt)
        frontier = nxt
    captured = raw.select(urls.canonical("url").alias("url")).distinct()
    return visited.join(captured, "url").select("url", F.col("hops").cast("int").alias("hops"))


# -- Bloom-filter seen check -------------------------------------------------

def _bloom_positions(fp_col: F.Column, bits: int, hashes: int) -> F.Column:
    return F.array(*[F.pmod(F.xxhash64(F.lit(i), fp_col), F.lit(bits)) for i in range(hashes)])


def bloom_bits(fingerprints: DataFrame, bits: int, hashes: int = 6) -> DataFrame:
    """The Bloom filter of a fingerprint set as 64-bit words: (word, mask).

    Its size is bounded by ``bits`` / 64 rows whatever the number of keys."""
    pos = fingerprints.select(F.explode(_bloom_positions(F.col("fingerprint"), bits, hashes)).alias("p"))
    return pos.groupBy(F.floor(F.col("p") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("mask"))


def bloom_size(n_keys: int, bits_per_key: int = 16) -> int:
    """Power-of-two filter size giving about 16 bits per key (below 0.1 % false
    positives with 6 hashes); at least 1024 bits."""
    return max(1024, 1 << math.ceil(math.log2(max(1, n_keys) * bits_per_key)))


def bloom_unseen(frontier: DataFrame, seen_fps: DataFrame, bits: int | None = None, hashes: int = 6,
                 broadcast_words: int = 1 << 21) -> DataFrame:
    """Frontier rows that the Bloom filter of the seen set does not contain,
    plus every bypass row.  A seen fingerprint never passes; an unseen one is
    dropped only on a false positive.

    The filter has ``bits`` / 64 words whatever the number of keys.  When that
    is at most ``broadcast_words`` (2^21 words = 16 MB of masks), the filter is
    written once to the shared folder and each frontier row probes it with one
    broadcast join per hash function: the frontier is neither exploded nor
    shuffled.  Larger filters are probed with a shuffle join on the word.
    """
    if bits is None:
        bits = bloom_size(seen_fps.count())
    words = bloom_bits(seen_fps, bits, hashes)
    if bits // 64 <= broadcast_words:
        return _bloom_probe_broadcast(frontier, words, bits, hashes)
    probe = frontier.select("fingerprint", F.posexplode(_bloom_positions(F.col("fingerprint"), bits, hashes))
                            .alias("i", "p"))
    probe = probe.select("fingerprint", F.floor(F.col("p") / 64).alias("word"), (F.col("p") % 64).cast("int").alias("b"))
    hit = probe.join(words, "word", "left").select(
        "fingerprint", F.coalesce(F.expr("shiftright(mask, b) & 1"), F.lit(0)).alias("set"))
    maybe_seen = hit.groupBy("fingerprint").agg(F.min("set").alias("all_set")).where(F.col("all_set") == 1)
    marked = frontier.join(maybe_seen.select("fingerprint", F.lit(True).alias("_seen")), "fingerprint", "left")
    return marked.where(F.col("bypass_seen") | F.col("_seen").isNull()).drop("_seen")


def _bloom_probe_broadcast(frontier: DataFrame, words: DataFrame, bits: int, hashes: int) -> DataFrame:
    from webfold.operators.tables import write_table
    from webfold.session import scratch_path
    stored = write_table(words, scratch_path(frontier.sparkSession, "bloom_words"))
    cols = frontier.columns
    positions = _bloom_positions(F.col("fingerprint"), bits, hashes)
    df = frontier.select(*cols, *[positions[i].alias(f"_p{i}") for i in range(hashes)])
    all_set = F.lit(True)
    for i in range(hashes):
        w = F.broadcast(stored.select(F.col("word").alias(f"_w{i}"), F.col("mask").alias(f"_m{i}")))
        df = df.join(w, F.floor(F.col(f"_p{i}") / 64) == F.col(f"_w{i}"), "left")
        bit = F.expr(f"shiftright(_m{i}, cast(_p{i} % 64 as int)) & 1")
        all_set = all_set & F.coalesce(bit == 1, F.lit(False))
    return df.where(F.col("bypass_seen") | ~all_set).select(*cols)
