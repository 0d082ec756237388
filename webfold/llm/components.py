"""Connected components of a link table, as alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webfold.operators.tables import write_table
from webfold.session import scratch_path


def _links(df: DataFrame, a, b) -> DataFrame:
    return df.select(a.alias("u"), b.alias("v"))


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every neighbour above a node to the smallest node around it."""
    both = links.unionByName(_links(links, F.col("v"), F.col("u")))
    low = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
    return _links(both.join(low, "u").where("v > u"), F.col("v"), F.col("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its neighbours below it to the smallest of them (links run from high u to low v)."""
    low = links.groupBy("u").agg(F.min("v").alias("low"))
    down = _links(links.join(low, "u").where("v <> low"), F.col("v"), F.col("low"))
    return down.unionByName(_links(low, F.col("u"), F.col("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (first two columns, integers).

    ``component`` is the smallest node reachable.  Links to itself and links
    with a null end are ignored; an empty table gives an empty table.  Every
    round joins and aggregates on the node, so no component is gathered in one
    place, and writes its links to the shared folder, which cuts the lineage
    and survives lost executors.  The number of rounds grows with the
    logarithm of the longest path.
    """
    spark = links.sparkSession
    a, b = links.columns[:2]
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    now = write_table(_links(ends, F.greatest("a", "b"), F.least("a", "b")).distinct(),
                      scratch_path(spark, "components"))
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")) \
                .unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        seen = state
        now = write_table(_small_star(_large_star(now)), scratch_path(spark, "components"))
