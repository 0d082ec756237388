"""Runnable jobs over the tables ``documents``, ``labels``, ``embeddings`` and ``pages`` of one folder.

Every job has the signature ``(spark, base) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webfold.llm import (language_model, licenses, mixture, neighbours, packing, quality, simhash, tokens, toxicity,
                         vector_dedup, warc)
from webfold.session import scratch_path


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def embedding_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.9 or more, with their number of links and component."""
    return vector_dedup.near_duplicate_vectors(_table(spark, base, "embeddings"), least=0.9)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out."""
    return quality.rate_quality(_table(spark, base, "documents"), _table(spark, base, "labels"), folds=4, held=2)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out."""
    return toxicity.rate_toxicity(_table(spark, base, "documents"), _table(spark, base, "labels"), folds=3, held=1)


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Byte-level BPE ids of every document and their decoding, as counts and checksums."""
    return tokens.round_trip(_table(spark, base, "documents"), tokens.default_rank_file())


def document_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Language-model score of every document beside that of plain word counts; a fifth is held out."""
    return language_model.score_texts(_table(spark, base, "documents"), tokens.default_rank_file(), folds=5, held=1)


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth embedding."""
    return neighbours.nearest_vectors(_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def page_archive_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """All pages written as WARC records into seekable bundles, and what reading them back gives."""
    index = warc.write_archive(_table(spark, base, "pages"), scratch_path(spark, "warc"))
    return warc.read_archive(index).drop("payload")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document (3-word shingles, 2 bits)."""
    found = simhash.simhash_groups(_table(spark, base, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixture.mix_sources(_table(spark, base, "documents"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices found in every document."""
    return licenses.license_scan(_table(spark, base, "documents"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens: where each piece stands, and its ids as a checksum."""
    pieces = packing.token_pieces(_table(spark, base, "documents"), packing.default_rank_file(), capacity=1024, end=2)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024)
