"""Whole runs: captured pages to current entity tables (forum and market), and
the plan of the next crawl.

A run turns members, sites and pages into *observations* (one per extracted record)
and folds them with the same mergeable state as the observation-log jobs; posts and
goods are joined from the rows of several page kinds.  With
``state_dir`` set, the run is incremental: it merges its observations into the tables that
the run before left there; without it, the run is a full batch.  Runs are numbered from 1,
and a run that is repeated under its number writes the same tables again.  Captures that
can't be used are written aside with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webfold.functions import urls
from webfold.operators import crawl as C
from webfold.operators import fold as FO
from webfold.operators import forum as FR
from webfold.operators import market as M
from webfold.operators import observations as OB
from webfold.operators import pages as P
from webfold.operators import tables as TB
from webfold.session import scratch_path
from webfold.sites import FORUM, MARKET
from webfold.sources import tables as S
from webfold.streaming import upsert as U


def _apply(obs: DataFrame, spec: FO.EntitySpec, state_dir: str | None, run: int, out: str) -> DataFrame:
    """Fold ``obs`` (batch) or merge it into the state of the run before, and write the current table."""
    current = FO.fold(obs, spec) if state_dir is None else \
        FO.state_to_current(U.upsert_batch(obs, f"{state_dir}/{spec.name}", run, spec), spec)
    return TB.write_table(current, f"{out}/{spec.name}")


def _accepted(raw: DataFrame, platform: str, out: str) -> DataFrame:
    """The run's usable captures of one platform; the others are written to ``out``/rejected with a reason."""
    raw = raw.where(F.col("platform") == platform)
    TB.write_table(P.split_ingest(raw)[1], f"{out}/rejected")
    return P.accepted_captures(raw)


def _page_obs(raw: DataFrame, platform: str) -> DataFrame:
    return OB.page_observations(raw.where(F.col("platform") == platform))


def site_state_fold(spark: SparkSession, base: str) -> DataFrame:
    """Current site table: forum and market site observations of accepted
    captures folded per (platform, domain) with the site update list, written
    under the shared folder.  One shuffle on the key."""
    raw = P.accepted_captures(S.raw_pages(spark, base))
    return TB.write_table(FO.fold(OB.site_observations(raw), FO.SITE), scratch_path(spark, "cur_site"))


def page_state_fold(spark: SparkSession, base: str) -> DataFrame:
    """Current page table: one row per (platform, url) of accepted captures; the
    first capture fixes hash, encoding, meta map and title, later captures
    update the snapshot and text paths and the crawl time."""
    raw = P.accepted_captures(S.raw_pages(spark, base))
    return TB.write_table(FO.fold(OB.page_observations(raw), FO.PAGE), scratch_path(spark, "cur_page"))


def forum_ingest(spark: SparkSession, base: str, state_dir: str | None = None, run: int = 1) -> DataFrame:
    """:func:`forum_run` over the captures under ``base``."""
    return forum_run(S.raw_pages(spark, base), state_dir, run)


def forum_run(captures: DataFrame, state_dir: str | None = None, run: int = 1) -> DataFrame:
    """Forum run: posts (topic-list facts joined to thread messages, with
    reactions), members (profiles), the site record and page records, each
    folded into its current table.  Returns the current post table.

    Incremental runs (``state_dir``) parse only their own captures.  A post joins its
    thread's latest list facts, which a later run may bring (a list page
    captured again, or after its thread pages), so the extracted topic rows
    and messages (no markup) are stored and the posts are joined and folded
    from all of them: after any sequence of runs the post table equals one
    batch run over the same captures.
    """
    out, state_dir = scratch_path(captures.sparkSession, "forum_run"), state_dir and f"{state_dir}/forum"
    raw = _accepted(captures, FORUM.platform, out)

    # one pass over the thread pages
    msgs, topics = FR.run_messages(raw), FR.topic_list_rows(raw)
    if state_dir is not None:
        msgs = TB.add_rows(msgs, f"{state_dir}/messages", run, ["capture_seq", "position"])
        topics = TB.add_rows(topics, f"{state_dir}/topic_rows", run, ["capture_seq", "position"])
    current_posts = TB.write_table(FR.post_table(topics, msgs), f"{out}/post")

    _apply(OB.member_observations(raw), FO.USER, state_dir, run, out)
    _apply(OB.forum_site_observations(raw), FO.SITE, state_dir, run, out)
    _apply(_page_obs(raw, FORUM.platform), FO.PAGE, state_dir, run, out)
    return current_posts


def market_ingest(spark: SparkSession, base: str, state_dir: str | None = None, run: int = 1) -> DataFrame:
    """Market run: goods (listing + detail + feedback), the site record with its
    category totals, and page records.  Returns the current goods table.

    Incremental runs (``state_dir``) parse only their own captures; an item's
    listing, detail and feedback pages may arrive in different runs, so the
    extracted rows of the three kinds are stored and the goods are assembled
    and folded from all of them, which equals one batch run."""
    out, state_dir = scratch_path(spark, "market_run"), state_dir and f"{state_dir}/market"
    raw = _accepted(S.raw_pages(spark, base), MARKET.platform, out)
    listing, detail = M.market_listing_rows(raw), M.goods_detail(raw, carry=("url", "crawl_time"))
    fb = M.feedback_summary(raw)
    if state_dir is not None:
        listing = TB.add_rows(listing, f"{state_dir}/listing_rows", run, ["capture_seq", "position"])
        detail = TB.add_rows(detail, f"{state_dir}/detail_rows", run, ["capture_seq"])
        fb = TB.add_rows(fb, f"{state_dir}/feedback_rows", run, ["capture_seq"])
    current = TB.write_table(M.goods_table(listing, detail, fb), f"{out}/goods")
    _apply(OB.market_site_observations(raw), FO.SITE, state_dir, run, out)
    _apply(_page_obs(raw, MARKET.platform), FO.PAGE, state_dir, run, out)
    return current


def crawl_log(spark: SparkSession, base: str) -> DataFrame:
    """Outcome, requests, authors and categories of every capture, written without markup for planning and reports."""
    return TB.write_table(C.crawl_log(S.raw_pages(spark, base)), scratch_path(spark, "crawl_log"))


def window_requests(spark: SparkSession, base: str, log: DataFrame) -> DataFrame:
    """List-page urls of this run's crawl windows: forum plates are board slugs,
    market plates are category labels (listing urls carry the category index).
    Boards and categories are those of the crawl log."""
    win = C.crawl_window(C.checkpoint_upsert(S.crawl_checkpoints(spark, base), S.progress_updates(spark, base)))
    boards = log.where(F.col("page_kind") == "home").select(F.explode("requests").alias("r")).select(
        F.regexp_extract("r.url", r"/forums/([^/.]*)\.", 1).alias("plate_name"),
        F.col("r.url").alias("list_base")).distinct()
    cats = log.select(F.posexplode("categories").alias("cat", "plate_name")).distinct()
    forum_pages = win.join(boards, "plate_name").select(
        F.when(F.col("page") == 1, F.col("list_base"))
        .otherwise(F.concat("list_base", F.lit("page-"), F.col("page").cast("string"))).alias("url"))
    market_pages = win.join(cats, "plate_name").select(
        F.concat(F.lit(MARKET.host + "/listings?page="), F.col("page").cast("string"), F.lit("&cat="),
                 F.col("cat").cast("string")).alias("url"))
    return forum_pages.unionByName(market_pages)


def crawl_plan_next(spark: SparkSession, base: str) -> DataFrame:
    """Next run's requests: the incremental frontier (seen set minus failures),
    pages whose latest capture failed, and the list pages of each crawl window,
    one row per fingerprint with every reason that put it there.

    The markup is read once, to write the crawl log that all parts are planned from."""
    log = crawl_log(spark, base)
    frontier = C.frontier_union(C.logged_sources(log, S.seed_urls(spark, base)))
    plan = C.run_mode_plan(frontier, S.seen_requests(spark, base), log, full_refresh=False)
    parts = [
        plan.select("url", F.lit("frontier").alias("reason")),
        P.retry_eligible(log).select("url", F.lit("retry").alias("reason")),
        window_requests(spark, base, log).select("url", F.lit("window").alias("reason")),
    ]
    allr = parts[0].unionByName(parts[1]).unionByName(parts[2]).select(urls.canonical("url").alias("url"), "reason")
    g = allr.groupBy("url").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    return g.select(urls.get_fingerprint("url").alias("fingerprint"), "url",
                    F.when(urls.host("url").contains("bazaar"), F.lit("bazaar")).otherwise(F.lit("talkhub"))
                    .alias("platform"), "reasons")
