"""Near-duplicate texts by SimHash fingerprints and meet-in-the-middle balls.

Two fingerprints that differ in at most ``2 r`` bits have a common variant
within ``r`` bits of both.  Every distinct fingerprint emits its whole ball of
variants, a shuffle on the variant brings neighbours together, and colliding
pairs are verified.  A variant can only be met by fingerprints inside its own
ball, so no group is larger than the ball (65 for a distance of 2), however
many copies a text has.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webfold.llm.components import connected_components
from webfold.llm.words import text_words
from webfold.operators.tables import write_table
from webfold.session import scratch_path

#: Bits of each byte value, lowest bit first.
BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
#: Shingles hashed at a time, which bounds the memory of a very long text.
STEP = 1 << 16


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes set each bit, lowest bit first."""
    octets = hashes.view(np.uint8).reshape(-1, 8)
    return np.concatenate([np.bincount(octets[:, k], minlength=256) @ BITS for k in range(8)])


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint: a bit is 1 if more than half of the shingle hashes set it."""
    words = text_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    first, last = starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, len(first), STEP):
        part = [digest(joined[a:b], 42) for a, b in zip(first[k:k + STEP], last[k:k + STEP])]
        counts += _bit_counts(np.array(part, np.uint64))
    bits = (2 * counts > len(first)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fp)`` for every row; null and blank texts have fingerprint 0."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col)).alias("fp"))


def fingerprint_links(found: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that connect all pairs within ``max_bits`` (even).

    Members of one ball all lie within ``max_bits`` of each other, so linking
    each to the next in order keeps every component whole.
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError("the maximum distance must be an even number of bits")
    masks = [sum(1 << b for b in bits) for r in range(max_bits // 2 + 1) for bits in combinations(range(64), r)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    ball = found.select("fp").distinct() \
        .select("fp", F.explode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("mask")) \
        .select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"))
    before = F.lag("fp").over(Window.partitionBy("variant").orderBy("fp"))
    return ball.select(before.alias("a"), F.col("fp").alias("b")) \
        .where(F.col("a").isNotNull() & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Near-duplicate groups of texts: ``(doc_id, fp, component_id)``, one row per input row.

    ``component_id`` is the smallest id reachable over fingerprints that differ
    in at most ``max_bits`` bits.  Copies share a fingerprint and count once in
    the search.  Rows with a null id get a component like any other (null if
    no row of the component has an id); repeated rows stay repeated; other
    columns of ``docs`` are ignored; an empty table gives an empty table.
    """
    spark = docs.sparkSession
    found = write_table(fingerprints(docs, shingle_words, id_col, text_col), scratch_path(spark, "fingerprints"))
    first = found.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(fingerprint_links(found, max_bits)).withColumnRenamed("node", "fp")
    rooted = first.join(parts, "fp", "left") \
        .select("fp", "first_id", F.coalesce("component", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return found.join(rooted.join(least, "root").select("fp", "component_id"), "fp") \
        .select("doc_id", "fp", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest id (null last); columns stay as they are.

    Rows are numbered in a written table and decided on by that number, so rows that
    share an id or have none count as documents of their own.
    """
    spark = docs.sparkSession
    rows = write_table(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")),
                       scratch_path(spark, "numbered"))
    texts = rows.select("row", F.col("doc.text").alias("text"))
    groups = simhash_groups(texts, shingle_words, max_bits, id_col="row").select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id"), F.col("row"))
    kept = rows.select("row", order.alias("order")).join(groups, "row").groupBy("component_id") \
        .agg(F.min_by("row", "order").alias("row"))
    return rows.join(kept.select("row"), "row", "left_semi").select("doc.*")
