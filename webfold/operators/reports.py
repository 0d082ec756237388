"""Reports over current entity tables and extracted messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webfold.functions import ids, text, urls
from webfold.operators.tables import write_table
from webfold.session import scratch_path


def hot_topics(posts: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` current topics by view count (ties by post_id), ranked from 1."""
    t = posts.where((F.col("topic_type") == "topic") & F.col("clicks_times").isNotNull())
    top = t.select("post_id", "title", "clicks_times").orderBy(F.desc("clicks_times"), F.asc("post_id")).limit(k)
    w = Window.orderBy(F.desc("clicks_times"), F.asc("post_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "post_id", "title", "clicks_times")


def member_activity(posts: DataFrame) -> DataFrame:
    """Per member: current topics and comments, first and last publish time."""
    return posts.groupBy("platform", "user_id").agg(
        F.count(F.when(F.col("topic_type") == "topic", F.lit(1))).alias("topics"),
        F.count(F.when(F.col("topic_type") == "comment", F.lit(1))).alias("comments"),
        F.min("publish_time").alias("first_post"), F.max("publish_time").alias("last_post"))


def reply_graph(edges_with_authors: DataFrame) -> DataFrame:
    """Member-to-member quote counts.

    Input rows: (capture_seq, post_id, quoted_post_id, user_id, quoted_user_name).
    Each (post_id, quoted_post_id) pair counts once, from its latest capture.
    """
    latest = edges_with_authors.groupBy("post_id", "quoted_post_id").agg(
        F.max_by(F.struct("user_id", "quoted_user_name"), "capture_seq").alias("e"))
    return latest.groupBy(F.col("e.user_id").alias("from_user"), F.col("e.quoted_user_name").alias("to_user_name")) \
        .agg(F.countDistinct("post_id").alias("quotes"))


def thread_sizes(msgs: DataFrame) -> DataFrame:
    """Per thread: distinct messages, authors and canonical page urls, and the last capture."""
    return msgs.groupBy("thread_key").agg(
        F.countDistinct("post_id").alias("messages"), F.countDistinct("user_id").alias("authors"),
        F.countDistinct(urls.canonical("url")).alias("pages"), F.max("capture_seq").alias("last_capture"))


def vendor_keys(goods: DataFrame) -> DataFrame:
    """Stable hashed key per (platform, vendor name) with its current item count."""
    g = goods.where(F.col("user_name").isNotNull()).groupBy("platform", "user_name").agg(
        F.count(F.lit(1)).alias("goods_count"))
    return g.select("platform", "user_name", ids.entity_uuid(F.col("platform"), F.col("user_name")).alias("vendor_uuid"),
                    "goods_count")


def vendor_profiles(goods: DataFrame) -> DataFrame:
    """Per vendor (platform, user_name) over current items: hashed vendor key,
    item count, summed feedback and view counts, the sorted distinct ship-to
    places, and per price currency the item count and lowest and highest
    amount (items whose price does not parse count under a NULL currency).

    Two aggregations: per (vendor, currency), then per vendor over those few
    rows.  Both aggregate partially before the shuffle, so a vendor holding a
    large share of all items is reduced in every task; every list is bounded
    by the number of currencies or ship-to places, not by the items.
    """
    amount, currency = text.price_parts(F.col("price"))
    g = goods.where(F.col("user_name").isNotNull()).select(
        "platform", "user_name", "goods_id", "goods_ship_to", "goods_feedback_count", "goods_browse_count",
        amount.alias("amount"), currency.alias("currency"))
    per_cur = g.groupBy("platform", "user_name", "currency").agg(
        F.count(F.lit(1)).alias("items"), F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"),
        F.sum("goods_feedback_count").alias("feedback"), F.sum("goods_browse_count").alias("views"),
        F.collect_set("goods_ship_to").alias("ship"))
    v = per_cur.groupBy("platform", "user_name").agg(
        F.sum("items").alias("items"), F.sum("feedback").alias("feedback_count"),
        F.sum("views").alias("browse_count"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("ship"))))
        .alias("ship_to"),
        F.array_sort(F.collect_list(F.struct("currency", "items", "min_amount", "max_amount"))).alias("prices"))
    return v.select("platform", "user_name",
                    ids.entity_uuid(F.col("platform"), F.col("user_name")).alias("vendor_uuid"),
                    "items", "feedback_count", "browse_count", "ship_to", "prices")


def post_user_key(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Each current post with its author's hashed member key and current user row."""
    p = posts.select("platform", "post_id", ids.entity_uuid(F.col("platform"), F.col("user_id")).alias("user_uuid"))
    u = users.select(F.col("uuid").alias("user_uuid"), F.col("user_name").alias("user_name_current"),
                     F.lit(True).alias("_m"))
    j = p.join(u, "user_uuid", "left")
    return j.select("platform", "post_id", "user_uuid", F.coalesce("_m", F.lit(False)).alias("matched"),
                    "user_name_current")


def entity_uuids(posts: DataFrame, users: DataFrame, goods: DataFrame) -> DataFrame:
    """Content-addressed id of every distinct post, member and item."""
    parts = [posts.select(F.lit("post").alias("kind"), "platform", F.col("post_id").alias("id")),
             users.select(F.lit("user").alias("kind"), "platform", F.col("user_id").alias("id")),
             goods.select(F.lit("goods").alias("kind"), "platform", F.col("goods_id").alias("id"))]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()
    return u.select("kind", "platform", "id", ids.entity_uuid(F.col("platform"), F.col("id")).alias("uuid"))


# Patterns of the indicator columns: e-mail, bitcoin (base58 or bech32), ether address, URL.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
BTC_PATTERN = r"\b(?:[13][a-km-zA-HJ-NP-Z1-9]{25,34}|bc1[a-z0-9]{11,71})\b"
ETH_PATTERN = r"\b0x[0-9a-fA-F]{40}\b"
URL_PATTERN = r"https?://\S+"


def indicators(df: DataFrame, text_col: str, keys=("platform", "post_id")) -> DataFrame:
    """Distinct e-mail, bitcoin, ether and URL strings of a text column, in first-appearance order."""
    t = F.coalesce(F.col(text_col), F.lit(""))

    def grab(p):
        return F.array_distinct(F.regexp_extract_all(t, F.lit(p), 0))

    return df.select(*keys, grab(EMAIL_PATTERN).alias("emails"), grab(BTC_PATTERN).alias("btc"),
                     grab(ETH_PATTERN).alias("eth"), grab(URL_PATTERN).alias("urls"))


def price_parse(goods_obs: DataFrame) -> DataFrame:
    """Amount and currency of each stored price text, one row per observation."""
    d = goods_obs.select("obs_seq", "price").distinct()
    amount, currency = text.price_parts(F.col("price"))
    return d.select("obs_seq", "price", amount.alias("price_amount"), currency.alias("price_currency"))


# -- language-processing columns --------------------------------------------

# Common English function words left out of keyword candidates.
STOPWORDS = ["the", "and", "for", "are", "but", "not", "you", "all", "any", "can", "had", "her", "was", "one",
             "our", "out", "has", "have", "his", "how", "its", "may", "new", "now", "old", "see", "two", "who",
             "did", "get", "got", "let", "put", "say", "she", "too", "use", "with", "this", "that", "from",
             "they", "will", "would", "there", "their", "what", "about", "which", "when", "make", "like",
             "more", "than", "then", "them", "some", "into", "just", "also", "been", "were", "your"]


def keywords(docs: DataFrame, id_cols, text_col: str, top_n: int = 5) -> DataFrame:
    """TF-IDF keywords per document.

    Words are lower-cased letter runs of three or more characters minus stop
    words.  Term frequency is counted per (document, term), document
    frequency per term, and the ``top_n`` highest-scoring terms of each
    document are kept (ties by term).  The ranking filter is applied per
    partition before the final sort, so a long document never gathers more
    than ``top_n`` rows per task.
    """
    id_cols = list(id_cols)
    n_docs = F.lit(docs.select(*id_cols).distinct().count())
    words = docs.select(*id_cols, F.explode(F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))),
                                                                F.lit(r"\p{L}{3,}"), 0)).alias("term"))
    words = words.where(~F.col("term").isin(STOPWORDS))
    # both written first: counted once, and the join can split a term that most documents hold
    spark = docs.sparkSession
    tf = write_table(words.groupBy(*id_cols, "term").agg(F.count(F.lit(1)).alias("tf")), scratch_path(spark, "term_counts"))
    df = write_table(tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")), scratch_path(spark, "term_documents"))
    scored = tf.join(df, "term").withColumn("score", F.col("tf") * F.log((n_docs + 1) / (F.col("df") + 1)) + F.col("tf") * 1e-9)
    w = Window.partitionBy(*id_cols).orderBy(F.desc("score"), F.asc("term"))
    top = scored.withColumn("r", F.row_number().over(w)).where(F.col("r") <= top_n)
    return top.groupBy(*id_cols).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("r", "term"))), lambda x: x["term"]).alias("keywords_by_nlp"))


# Entity patterns of the rule-based tagger: label and regular expression.
ENTITY_PATTERNS = [
    ("EMAIL", EMAIL_PATTERN),
    ("URL", URL_PATTERN),
    ("BTC_ADDRESS", BTC_PATTERN),
    ("ETH_ADDRESS", ETH_PATTERN),
    ("MONEY", r"\b(?:USD|EUR|GBP)\s?[0-9]+(?:[.,][0-9]+)?\b|\b[0-9]+(?:\.[0-9]+)?\s?(?:BTC|XMR|ETH|USD)\b"),
    ("DATE", r"\b[0-9]{4}-[0-9]{2}-[0-9]{2}\b"),
    ("MEMBER", r"(?<![\w@])@[A-Za-z0-9_]{3,}"),
    ("PROPER_NAME", r"\b\p{Lu}\p{Ll}+(?:\s+\p{Lu}\p{Ll}+)+\b"),
]


def entity_tags(docs: DataFrame, id_cols, text_col: str) -> DataFrame:
    """Rule-based named entities per document: one row per (document, label,
    entity) with its mention count."""
    id_cols = list(id_cols)
    t = F.coalesce(F.col(text_col), F.lit(""))
    found = F.array(*[F.struct(F.lit(lbl).alias("label"), F.regexp_extract_all(t, F.lit(p), 0).alias("m"))
                      for lbl, p in ENTITY_PATTERNS])
    rows = docs.select(*id_cols, F.explode(found).alias("f")).select(*id_cols, "f.label", F.explode("f.m").alias("entity"))
    return rows.groupBy(*id_cols, "label", "entity").agg(F.count(F.lit(1)).alias("mentions"))


# Words that raise a hazard rating, by level; matched as whole words.
HAZARD_WORDS = {
    3: ["fraud", "carding", "exploit", "exploits", "malware", "ransomware", "counterfeit"],
    2: ["accounts", "database", "databases", "dump", "dumps", "leak", "leaks", "cracked", "logs"],
    1: ["tutorial", "tutorials", "scripts", "lists", "hosting", "software", "custom"],
}


def hazard_level(*cols) -> F.Column:
    """Level of the worst hazard word in the texts; 0 without one."""
    words = F.split(F.lower(F.concat_ws(" ", *cols)), r"[^\p{L}\p{N}]+")
    level = F.lit(0)
    for n in sorted(HAZARD_WORDS):
        level = F.when(F.arrays_overlap(words, F.lit(HAZARD_WORDS[n])), n).otherwise(level)
    return level


def threat_levels(goods: DataFrame, users: DataFrame) -> DataFrame:
    """Hazard rating (0 none .. 3 high) of items, vendors, members and sites.

    An item has the level of its worst hazard word in name or category.  A
    vendor has the highest level that at least half of its items reach, so one odd item
    does not mark it.  A member has the level of the own description or, if a
    vendor of that site bears the name, of that vendor, whichever is higher.  A site has the
    highest level that at least a tenth of its items and members reach.
    """
    rated = goods.select("platform", F.col("goods_id").alias("id"), "user_name",
                         hazard_level("goods_name", "crawl_category").alias("level"))

    def reached(share):
        reach = lambda n: F.avg((F.col("level") >= n).cast("int")) >= share
        return F.when(reach(3), 3).when(reach(2), 2).when(reach(1), 1).otherwise(0)

    vendors = rated.where(F.col("user_name").isNotNull()).groupBy("platform", "user_name").agg(reached(0.5).alias("sells"))
    members = users.join(vendors, ["platform", "user_name"], "left").select(
        "platform", F.col("user_id").alias("id"),
        F.greatest(hazard_level("user_description"), F.coalesce("sells", F.lit(0))).alias("level"))
    sites = rated.select("platform", "level").unionByName(members.select("platform", "level")) \
        .groupBy("platform").agg(reached(0.1).alias("level"))
    parts = [("goods", rated), ("vendor", vendors.select("platform", F.col("user_name").alias("id"), F.col("sells").alias("level"))),
             ("user", members), ("site", sites.withColumn("id", F.col("platform")))]
    rows = [df.select(F.lit(kind).alias("kind"), "platform", "id", F.col("level").cast("int").alias("threat_level"))
            for kind, df in parts]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])
