"""Raw files beside tables: pages as HTML files in their own character sets, and stored images."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of the bytes 0x80 to 0x9F in windows-1252; those it leaves open become U+FFFD.
WINDOWS_1252 = bytes(range(0x80, 0xA0)).decode("cp1252", "replace")


def charset(encoding: Column) -> Column:
    """'windows-1252' or 'utf-8', which stands for everything else."""
    return F.when(F.lower(encoding) == "windows-1252", "windows-1252").otherwise("utf-8")


def decoded(content: Column, charset: Column) -> Column:
    """Text of a file's bytes; invalid bytes become U+FFFD."""
    latin = F.translate(F.decode(content, "ISO-8859-1"), "".join(map(chr, range(0x80, 0xA0))), WINDOWS_1252)
    return F.when(charset == "windows-1252", latin).otherwise(F.make_valid_utf8(content.cast("string")))


def page_files(spark: SparkSession, folder: str, listed: DataFrame) -> DataFrame:
    """Pages of the files ``<capture_seq>.html`` below ``folder``, with ``url`` and ``encoding`` from ``listed``.

    Returns ``(capture_seq, url, charset, size, html)``, one row for each file that the list names.  Spark
    passes over files without content, so a listed page that has none is an empty page.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.html").load(folder)
    number = F.regexp_extract("path", r"([0-9]+)\.html$", 1).cast("bigint")
    pages = files.select(number.alias("capture_seq"), F.col("length").alias("size"), "content")
    return listed.select("capture_seq", "url", charset(F.col("encoding")).alias("charset")).join(pages, "capture_seq", "left") \
        .select("capture_seq", "url", "charset", F.coalesce("size", F.lit(0)).alias("size"),
                F.coalesce(decoded(F.col("content"), F.col("charset")), F.lit("")).alias("html"))


def stored_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, size)`` of every file below ``folder``, paths relative to it; contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    below = folder.rstrip("/").rsplit("/", 1)[-1] + "/"
    return files.select(F.substring_index("path", f"/{below}", -1).alias("path"), F.col("length").alias("size"))
