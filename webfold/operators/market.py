"""Extraction jobs for marketplace captures: home sidebar categories, listing
tables, item detail pages, feedback pages, pagination, and the joined goods
record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webfold.functions import html as H
from webfold.functions import ids, text, urls
from webfold.operators.forum import ok_captures
from webfold.sites import MARKET, Site

_NO_FEEDBACK = "This particular item has no feedback yet"


def market_categories(raw: DataFrame) -> DataFrame:
    """One row per sidebar category (li of ul.sidebar) with its item count."""
    pages = ok_captures(raw, "market_home").select("capture_seq", "html")
    return pages.select("capture_seq", F.posexplode(_category_items("html")).alias("p", "c")).select(
        "capture_seq", (F.col("p") + 1).cast("int").alias("position"),
        F.col("c.label").alias("label"), F.col("c.goods_count").alias("goods_count"))


def _category_items(html_col) -> F.Column:
    sidebar = H.find(html_col, r'(?s)<ul class="sidebar[^"]*"[^>]*>(.*?)</ul>')
    lis = H.find_all(F.coalesce(sidebar, F.lit("")), r"(?s)<li\b[^>]*>(.*?)</li>", 1)
    return F.transform(lis, lambda li: F.struct(
        text.strip_ws(text.inner_text(H.find(li, r"(?s)<a\b[^>]*>(.*?)</a>"))).alias("label"),
        text.paren_count(H.find(li, r"(?s)(?:</a>)?[^(]*\(([^)]*)\)")).alias("goods_count")))


def page_categories() -> F.Column:
    """Category labels of a market home page, in page order."""
    page = (F.col("page_kind") == "market_home") & (F.col("http_status") == 200) & F.col("html").isNotNull()
    return F.when(page, F.transform(_category_items("html"), lambda c: c["label"]))


def site_goods_total(raw: DataFrame, carry=()) -> DataFrame:
    """Per market home capture: total of the category counts and the labels in page order (in-row);
    capture columns named in ``carry`` are passed through."""
    extra = [c for c in carry if c not in ("capture_seq", "url")]
    pages = ok_captures(raw, "market_home").select("capture_seq", "url", *extra, "html")
    cats = _category_items("html")
    total = F.aggregate(cats, F.lit(0).cast("bigint"), lambda acc, c: acc + F.coalesce(c["goods_count"], F.lit(0)))
    return pages.select("capture_seq", urls.host("url").alias("domain"), total.alias("goods_count"),
                        F.transform(cats, lambda c: c["label"]).alias("goods_label"), *carry)


def last_listing_page(html_col) -> F.Column:
    """Number of listing pages: the second-last page-link's number (1 when missing)."""
    links = H.find_all(html_col, r'(?s)<a class="page-link"[^>]*>(.*?)</a>', 1)
    second_last = F.when(F.size(links) >= 2, text.strip_ws(text.strip_tags(F.get(links, F.size(links) - 2))))
    n = F.coalesce(second_last.try_cast("int"), F.lit(1))
    return F.when(n < 1, F.lit(1)).otherwise(n)


def listing_base(url_col) -> F.Column:
    """Listing url without its query; '?page=i' after it names page i."""
    return F.regexp_replace(url_col, r"\?.*$", "")


def market_pages(url_col, html_col) -> F.Column:
    """Requests for every listing page as array<struct<page_no, url, bypass_seen>>."""
    n, base = last_listing_page(html_col), listing_base(url_col)
    return F.transform(F.sequence(n, F.lit(1), F.lit(-1)), lambda i: F.named_struct(
        F.lit("page_no"), i.cast("int"), F.lit("url"), F.concat(base, F.lit("?page="), i.cast("string")),
        F.lit("bypass_seen"), i == 1))


def market_pagination(raw: DataFrame) -> DataFrame:
    """Requests for every listing page: n is the second-last page-link's number."""
    pages = ok_captures(raw, "market_list").select("capture_seq", "url", "html")
    df = pages.select("capture_seq", F.explode(market_pages(F.col("url"), F.col("html"))).alias("p"))
    return df.select("capture_seq", "p.page_no", "p.url", "p.bypass_seen")


def _listing_rows(html_col) -> F.Column:
    tbody2 = F.get(F.split(html_col, r"<tbody\b[^>]*>"), 2)
    body = H.before(F.coalesce(tbody2, F.lit("")), "</tbody>")
    return H.find_all(body, r"(?s)<tr\b[^>]*>(.*?)</tr>", 1)


def listing_goods_urls(html_col, site: Site = MARKET) -> F.Column:
    """Item urls (host || first-cell link href) of a complete listing page."""
    return F.transform(_listing_rows(html_col), lambda tr: F.concat(F.lit(site.host), H.attr(
        H.find(F.get(H.find_all(tr, r"(?s)<td\b[^>]*>(.*?)</td>", 1), 0), r"(<a\b[^>]*>)"), "href")))


def _listing_cells(raw: DataFrame, carry=()) -> DataFrame:
    pages = ok_captures(raw, "market_list", complete=True).select("capture_seq", *carry, "html")
    df = pages.select("capture_seq", *carry, F.posexplode(_listing_rows(F.col("html"))).alias("p", "tr"))
    cells = H.find_all("tr", r"(?s)<td\b[^>]*>(.*?)</td>", 1)
    return df.select("capture_seq", *carry, (F.col("p") + 1).cast("int").alias("position"),
                     *[F.get(cells, i).alias(f"c{i + 1}") for i in range(5)])


def market_listing_rows(raw: DataFrame, site: Site = MARKET, carry=()) -> DataFrame:
    """Partial goods records from the rows of the second tbody of listing pages
    (capture columns named in ``carry`` are passed through)."""
    df = _listing_cells(raw, carry)
    link = H.find("c1", r'(?s)(<a\b[^>]*>.*?</a>)')
    href = H.attr(H.find(link, r"^(<a\b[^>]*>)"), "href")
    img = H.attr(H.find("c1", r"(<img\b[^>]*>)"), "src")
    goods_url = F.concat(F.lit(site.host), href)
    cat_parts = F.transform(F.split(text.inner_text("c2"), ">>"), lambda p: text.strip_ws(p))
    ship = text.inner_text("c3")
    vendor_link = H.find("c5", r'(?s)(<a\b[^>]*>.*?</a>)')
    vendor_rest = F.regexp_replace("c5", r'(?s)<a\b[^>]*>.*?</a>', "")
    gid = ids.url_md5(goods_url)
    return df.select(
        "capture_seq", "position",
        ids.entity_uuid(F.lit(site.platform), gid).alias("uuid"), gid.alias("goods_id"),
        goods_url.alias("goods_url"),
        F.when(img.isNotNull(), F.concat(F.lit(site.host), img)).alias("image_url"),
        text.strip_ws(text.inner_text(H.find(link, r"(?s)^<a\b[^>]*>(.*)</a>$"))).alias("goods_name"),
        F.when(F.col("c2").isNotNull(), F.array_join(cat_parts, " >> ")).alias("crawl_category"),
        text.strip_ws(F.substring_index(ship, " / ", 1)).alias("ship_from"),
        F.when(ship.contains(" / "), text.strip_ws(H.after(ship, " / "))).alias("ship_to"),
        text.squash_spaces(text.inner_text("c4")).alias("price"),
        text.inner_text(H.find(vendor_link, r"(?s)^<a\b[^>]*>(.*)</a>$")).alias("user_name"),
        text.strip_ws(text.inner_text(vendor_rest)).alias("vendor_rank"), *carry)


def listing_price_texts(raw: DataFrame) -> DataFrame:
    """Distinct price cell texts of listing pages (for the white-space rule)."""
    return _listing_cells(raw).select(text.inner_text("c4").alias("raw")).where(F.col("raw").isNotNull()).distinct()


def _detail_rows(html_col) -> F.Column:
    table = H.find(html_col, r'(?s)<div class="[^"]*\bsingleItemDetails\b[^"]*"[^>]*>(.*?)</table>')
    trs = H.find_all(F.coalesce(table, F.lit("")), r"(?s)<tr\b[^>]*>(.*?)</tr>", 1)
    return F.transform(trs, lambda tr: F.struct(
        text.strip_ws(text.inner_text(F.get(H.find_all(tr, r"(?s)<t[hd]\b[^>]*>(.*?)</t[hd]>", 1), 0))).alias("label"),
        text.strip_ws(text.inner_text(F.get(H.find_all(tr, r"(?s)<t[hd]\b[^>]*>(.*?)</t[hd]>", 1), 1))).alias("value")))


def _detail_value(rows: F.Column, label: str) -> F.Column:
    return F.get(F.filter(rows, lambda r: r["label"] == label), 0)["value"]


def goods_detail(raw: DataFrame, site: Site = MARKET, carry=()) -> DataFrame:
    """Item attributes, title, description and refund policy from item pages
    (capture columns named in ``carry`` are passed through)."""
    extra = [c for c in carry if c != "url"]
    pages = ok_captures(raw, "goods").select("capture_seq", "url", *extra, "html")
    # The attribute rows and panes are built once per page in their own
    # projection (Catalyst keeps a projection whose expensive column is used
    # several times instead of inlining it into each use).
    gid = ids.url_md5("url")
    staged = pages.select(
        "capture_seq", *carry, gid.alias("goods_id"), _detail_rows("html").alias("_rows"),
        # a capture cut off inside a pane still yields the pane's text up to the cut
        H.find_all("html", r'(?s)<div class="tab-pane[^"]*"[^>]*>(.*?)(?:</div>|$)', 1).alias("_panes"),
        H.find("html", r'(?s)<div class="titleHeader">\s*<h3\b[^>]*>(.*?)</h3>').alias("_title"))
    rows, panes = F.col("_rows"), F.col("_panes")
    return staged.select(
        "capture_seq", ids.entity_uuid(F.lit(site.platform), F.col("goods_id")).alias("uuid"), "goods_id",
        text.strip_ws(text.inner_text("_title")).alias("goods_name"),
        text.strip_ws(text.visible_text(F.get(panes, 0), full_entities=True)).alias("goods_info"),
        _detail_value(rows, "Sold by").alias("user_name"),
        text.stock_quantity(_detail_value(rows, "Items Available")).alias("sku_quantify"),
        text.comma_int(_detail_value(rows, "Item views")).alias("goods_browse_count"),
        _detail_value(rows, "Product Type").alias("product_type"),
        text.strip_ws(text.visible_text(F.get(panes, 1), full_entities=True)).alias("policy"), *carry)


def stock_texts(raw: DataFrame) -> DataFrame:
    """Distinct 'Items Available' values of item pages."""
    pages = ok_captures(raw, "goods").select("html")
    return pages.select(_detail_value(_detail_rows("html"), "Items Available").alias("raw")) \
        .where(F.col("raw").isNotNull()).distinct()


def _reviews(html_col) -> F.Column:
    blocks = H.blocks(html_col, r'<div class="singleReview">')

    def review(b, i):
        smalls = H.find_all(b, r"(?s)<small\b[^>]*>(.*?)</small>", 1)
        return F.struct((i + 1).cast("int").alias("pos"),
                        text.strip_ws(text.inner_text(H.find(b, r"(?s)<strong\b[^>]*>(.*?)</strong>"))).alias("name"),
                        text.strip_ws(text.inner_text(F.get(smalls, 0))).alias("manner"),
                        text.strip_ws(text.inner_text(F.get(smalls, 1))).alias("consumption"),
                        text.strip_ws(text.inner_text(H.find(b, r"(?s)<p\b[^>]*>(.*?)</p>"))).alias("comment"))

    return F.when(F.col("html").contains(_NO_FEEDBACK), F.array().cast(
        "array<struct<pos:int,name:string,manner:string,consumption:string,comment:string>>")) \
        .otherwise(F.transform(blocks, review))


def _feedback_pages(raw: DataFrame) -> DataFrame:
    pages = ok_captures(raw, "feedback", complete=True).select("capture_seq", "url", "html")
    goods_url = F.regexp_replace("url", r"/feedback$", "")
    return pages.select("capture_seq", ids.url_md5(goods_url).alias("goods_id"), _reviews("html").alias("reviews"))


def feedback_rows(raw: DataFrame) -> DataFrame:
    """One row per buyer review on feedback pages, in page order."""
    df = _feedback_pages(raw).select("capture_seq", "goods_id", F.explode("reviews").alias("r"))
    return df.select("capture_seq", "goods_id", "r.*")


def feedback_summary(raw: DataFrame) -> DataFrame:
    """Per feedback capture: review count, buyer list text ('a,b,') and the ordered reviews."""
    df = _feedback_pages(raw)
    buyers = F.array_join(F.transform("reviews", lambda r: F.concat(r["name"], F.lit(","))), "")
    return df.select("capture_seq", "goods_id", F.size("reviews").cast("bigint").alias("goods_feedback_count"),
                     buyers.alias("goods_buyer"), "reviews")


def _latest(df: DataFrame, key: str, order_cols) -> DataFrame:
    cols = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(*order_cols)).alias("_r"))
    return best.select(key, "_r.*")


def goods_assemble(listing: DataFrame, detail: DataFrame, feedback: DataFrame) -> DataFrame:
    """One goods record per item seen in listing, detail and feedback pages.

    Each side is reduced to its latest capture per goods_id (one shuffle on
    goods_id each, partial aggregation first); the joins then reuse that
    partitioning.  Detail values win over listing values where present.
    """
    lst = _latest(listing.drop("uuid"), "goods_id", ["capture_seq", "position"])
    det = _latest(detail, "goods_id", ["capture_seq"])
    fb = _latest(feedback.select("capture_seq", "goods_id", "goods_feedback_count", "goods_buyer", "reviews"),
                 "goods_id", ["capture_seq"])
    j = lst.alias("l").join(det.alias("d"), "goods_id").join(fb.alias("f"), "goods_id")
    return j.select(
        F.col("d.uuid").alias("uuid"), "goods_id",
        F.coalesce("d.goods_name", "l.goods_name").alias("goods_name"),
        F.coalesce("d.user_name", "l.user_name").alias("user_name"),
        F.coalesce("d.product_type", "l.crawl_category").alias("crawl_category"),
        F.col("l.crawl_category").alias("category_path"), F.col("l.price").alias("price"), F.col("l.ship_from").alias("ship_from"),
        F.col("l.ship_to").alias("ship_to"), F.col("l.vendor_rank").alias("vendor_rank"),
        F.col("l.image_url").alias("image_url"), F.col("d.goods_info").alias("goods_info"),
        F.col("d.sku_quantify").alias("sku_quantify"), F.col("d.goods_browse_count").alias("goods_browse_count"),
        F.col("d.product_type").alias("product_type"), F.col("d.policy").alias("policy"),
        F.col("f.goods_feedback_count").alias("goods_feedback_count"), F.col("f.goods_buyer").alias("goods_buyer"),
        F.col("f.reviews").alias("reviews"))


def goods_table(listing: DataFrame, detail: DataFrame, feedback: DataFrame, site: Site = MARKET) -> DataFrame:
    """Current goods with all declared columns, one row per assembled item.

    ``detail`` carries ``url`` and ``crawl_time`` of its captures.  The category
    is the item page's product type, else the listing's category path.
    """
    assembled = goods_assemble(listing, detail, feedback)
    listed = _latest(listing.select("goods_id", "capture_seq", "position", "goods_url"), "goods_id", ["capture_seq", "position"])
    page = _latest(detail.select("goods_id", "capture_seq", urls.origin("url").alias("domain"), "crawl_time"),
                   "goods_id", ["capture_seq"])
    image = F.concat(F.md5("image_url"), F.lit(".jpg"))
    j = assembled.join(listed, "goods_id").join(page.drop("capture_seq"), "goods_id")
    return j.select(
        "uuid", F.lit(site.platform).alias("platform"), "goods_id", F.col("goods_url").alias("url"), "goods_name",
        "goods_info", "user_name", "vendor_rank", "crawl_category",
        "category_path", "product_type", "price", F.col("ship_from").alias("goods_area"),
        F.col("ship_to").alias("goods_ship_to"),
        F.when(F.col("image_url").isNotNull(), F.create_map(image, F.col("image_url"))).alias("images"),
        "sku_quantify", "goods_browse_count", "policy", "goods_feedback_count", "goods_buyer",
        F.col("reviews").alias("comment_content"), "domain", F.lit(site.lang).alias("lang"),
        F.lit(site.net_type).alias("net_type"), "crawl_time")


def vendor_feedback(assembled: DataFrame) -> DataFrame:
    """Per vendor: items, reviews, distinct buyers and the share of 'Negative' reviews."""
    per_review = assembled.select("user_name", "goods_id", F.explode_outer("reviews").alias("r"))
    g = per_review.groupBy("user_name").agg(
        F.countDistinct("goods_id").alias("items"),
        F.count("r").alias("reviews"),
        F.countDistinct("r.name").alias("buyers"),
        F.count(F.when(F.col("r.manner") == "Negative", F.lit(1))).alias("neg"))
    return g.select("user_name", "items", "reviews", "buyers",
                    F.when(F.col("reviews") > 0, F.col("neg") / F.col("reviews")).alias("negative_share"))


def vendor_standing(raw: DataFrame) -> DataFrame:
    """Level and feedback score of every vendor on each day that listings show them, with the change of the score.

    Both are read from the day's last listing row, such as '(Level 3) 97.3%'; a value that it lacks stays NULL.
    """
    rows = market_listing_rows(raw, carry=("crawl_time",)).where(F.col("user_name").isNotNull())
    days = rows.groupBy("user_name", F.to_date("crawl_time").alias("day")).agg(
        F.countDistinct("goods_id").alias("items"), F.max_by("vendor_rank", F.struct("capture_seq", "position")).alias("rank"))
    score = H.find("rank", r"([0-9]+(?:\.[0-9]+)?)\s*%").try_cast("decimal(7,4)")
    before = F.lag("feedback_score").over(Window.partitionBy("user_name").orderBy("day"))
    return days.select("user_name", "day", "items", H.find("rank", r"(?i)level\s*([0-9]+)").try_cast("int").alias("level"),
                       score.alias("feedback_score")) \
        .withColumn("score_change", (F.col("feedback_score") - before).cast("decimal(8,4)"))


def market_turnover(assembled: DataFrame) -> DataFrame:
    """What each vendor has sold in each top category, from the US dollar amounts in the reviews of their items.

    Every review is one sale; those without a dollar amount are counted as ``unpriced``.
    """
    amount, currency = text.price_parts(F.regexp_replace("r.consumption", r"\s", ""))
    category = F.coalesce(text.strip_ws(F.substring_index("category_path", ">>", 1)), F.lit(""))
    usd = F.when(currency == "USD", amount)
    sold = assembled.where(F.col("user_name").isNotNull()) \
        .select(category.alias("category"), "user_name", "goods_id", F.explode_outer("reviews").alias("r"))
    vendors = sold.groupBy("category", "user_name").agg(
        F.countDistinct("goods_id").alias("items"), F.count("r").alias("sales"),
        F.count(F.when(F.col("r").isNotNull() & usd.isNull(), 1)).alias("unpriced"),
        F.coalesce(F.sum(usd), F.lit(0)).cast("decimal(28,8)").alias("turnover_usd"))
    total = F.sum("turnover_usd").over(Window.partitionBy("category"))
    return vendors.withColumn("category_share", F.when(total > 0, F.col("turnover_usd").cast("double") / total.cast("double")))
