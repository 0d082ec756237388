"""Table writes under the shared folder: single tables, and tables that grow batch by batch.

A table that batches change is kept as whole numbered versions.  Batch n reads
version n-1, merges its rows and writes version n, so readers of the version
before are not disturbed, and a batch that runs again writes the same version
again.  Every batch rewrites the table, which suits few large deliveries.

For many small ones :func:`write_part` stores each batch by itself and merges
every sixteen neighbours into one part, so a row is written again only once per
power of sixteen of the number of batches.  Old versions and parts stay until the owner of the folder deletes them.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` to a fresh path and return it read back (this also cuts lineage)."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_version(rows: DataFrame, root: str, n: int, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Version ``n`` (from 1) of the table under ``root``: version n-1 and ``rows``, merged.

    ``merge`` reduces any number of rows per key to one with the same columns.
    """
    path, read = f"{root}/version={n}", rows.sparkSession.read.schema(rows.schema)
    if n > 1:
        rows = read.parquet(f"{root}/version={n - 1}").unionByName(rows)
    merge(rows).write.mode("overwrite").parquet(path)
    return read.parquet(path)


def _span(n: int, width: int = 16) -> int:
    """How many batches part ``n`` holds, itself the last: the largest power of ``width`` that divides ``n``."""
    size = 1
    while n % (size * width) == 0:
        size *= width
    return size


def parts_of(n: int) -> list[int]:
    """Parts that together hold batches 1 to ``n``, the newest first."""
    parts = []
    while n > 0:
        parts.append(n)
        n -= _span(n)
    return parts


def write_part(rows: DataFrame, root: str, n: int, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Store ``rows`` as batch ``n`` (from 1, one after another) and return the table after it.

    Part n holds the batch merged with the parts before it that it spans.  No part is changed later, so the
    table after any earlier batch can still be read from its :func:`parts_of`; a batch that runs again writes the same part
    again.  ``merge`` is that of :func:`write_version`.
    """
    path, read = lambda k: f"{root}/part={k}", rows.sparkSession.read.schema(rows.schema)
    if before := [path(k) for k in parts_of(n - 1) if k > n - _span(n)]:
        rows = read.parquet(*before).unionByName(rows)
    merge(rows).write.mode("overwrite").parquet(path(n))
    return merge(read.parquet(*map(path, parts_of(n))))


def newest_version(spark: SparkSession, root: str) -> DataFrame:
    """The version with the largest number under ``root``, found by file names: older versions are not read."""
    files = spark.read.format("binaryFile").load(root).inputFiles()
    last = max(int(re.search(r"/version=([0-9]+)/[^/]*$", name)[1]) for name in files)
    return spark.read.parquet(f"{root}/version={last}")


def add_rows(rows: DataFrame, root: str, n: int, key: list[str]) -> DataFrame:
    """Store ``rows`` as batch ``n`` and return the rows of all batches, one per ``key``.

    Nothing stored earlier is rewritten; a batch that runs again replaces its own rows.
    """
    rows.write.mode("overwrite").parquet(f"{root}/batch={n}")
    return rows.sparkSession.read.parquet(root).drop("batch").dropDuplicates(key)
