"""Near-duplicate embeddings by sorted projection passes.

In every pass each vector gets a string of random hash bits (on which side of
random planes it lies) and vectors are sorted by it, so that similar ones come
close to each other.  Vectors within a bounded window are compared exactly,
and what links in any pass is united.  The number of passes grows with the table, so that
the chance to find an isolated pair stays the same.  Links are then counted inside
each united component, in tiles of bounded size, so that groups of any size
lose no link although no pass looks beyond its window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webfold.llm.components import connected_components
from webfold.llm.vectors import is_usable, unit_rows
from webfold.operators.tables import write_table
from webfold.session import scratch_path

#: Vectors of a component compared at a time.
TILE = 2048
#: Chance that the passes find a pair at the least cosine that no other vector links, and passes at least.
RECALL, PASSES = 0.999, 12
#: Windows that a partition of a sorted pass holds, about; a pair across its border is left to the other passes.
WINDOWS = 16


def passes_for(rows: int, least: float, window: int) -> int:
    """Passes after which a pair of cosine ``least`` among ``rows`` vectors is found with chance :data:`RECALL`.

    A pass finds it if both vectors share the first bits, as many as cut the table down to one window.
    """
    same = 1 - np.arccos(np.clip(least, -1, 1)) / np.pi
    found = same ** max(0.0, np.log2(max(1, rows) / window)) * (1 - 1 / WINDOWS)
    return max(PASSES, int(np.ceil(np.log(1 - RECALL) / np.log1p(-found))))


def projection_bits(unit: np.ndarray, turn: int, seed: int) -> np.ndarray:
    """64 random hash bits of each vector as one number; the first bit counts most."""
    planes = np.random.default_rng([seed, turn]).normal(size=(unit.shape[1], 64))
    return np.packbits(unit @ planes > 0, axis=1).view(">i8").astype(np.int64).ravel()


def window_roots(unit: np.ndarray, fresh: int, least: float) -> np.ndarray:
    """For each row the first row of its component, comparing the last ``fresh`` rows with all."""
    near = np.argwhere(unit[-fresh:] @ unit.T >= least) + [len(unit) - fresh, 0]
    a, b = near[near[:, 0] != near[:, 1]].T
    roots = np.arange(len(unit))
    while len(a):
        before = roots.copy()
        np.minimum.at(roots, a, before[b])
        np.minimum.at(roots, b, before[a])
        roots = roots[roots]
        if (roots == before).all():
            break
    return roots


def _pass_links(nodes: DataFrame, rows: int, least: float, passes: int, window: int, seed: int) -> DataFrame:
    """Links ``(a, b)`` that connect what the windows of all passes found."""
    @F.pandas_udf("array<long>")
    def bits(column: pd.Series) -> pd.Series:
        unit = unit_rows(column)
        keys = np.stack([projection_bits(unit, t, seed) for t in range(passes)], 1) if len(unit) else []
        return pd.Series(list(keys), dtype=object)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn, ids, unit = None, None, None
        for batch in batches:
            for t, part in batch.groupby("turn", sort=True):
                rows, names = unit_rows(part["embedding"]), part["node"].to_numpy()
                for k in range(0, len(part), window):
                    new, own = rows[k:k + window], names[k:k + window]
                    if t == turn:
                        unit, ids = np.concatenate([unit[-window:], new]), np.concatenate([ids[-window:], own])
                    else:
                        turn, unit, ids = t, new, own
                    roots = window_roots(unit, len(new), least)
                    linked = np.flatnonzero(roots != np.arange(len(roots)))
                    if len(linked):
                        yield pd.DataFrame({"a": ids[linked], "b": ids[roots[linked]]})

    return nodes.select("node", "embedding", F.posexplode(bits("embedding")).alias("turn", "bits")) \
        .repartitionByRange(rows * passes // (WINDOWS * window) + 1, "turn", "bits", "node").sortWithinPartitions("turn", "bits", "node") \
        .select("turn", "node", "embedding").mapInPandas(compare, "a long, b long").distinct()


def _count_links(members: DataFrame, least: float) -> DataFrame:
    """``(node, near)``: vectors of the own component at ``least`` or nearer, itself and copies included.

    Small components share a tile; large ones are cut into chunks and every pair of chunks is one tile.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("long").alias("chunks"))
    buckets = members.count() // (TILE // 2) + 1
    cut = members.join(sizes, "component") \
        .withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks")) \
        .withColumn("part", F.when(F.col("chunks") > 1, F.col("component"))
                    .otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(buckets)))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    left = cut.select("part", F.col("chunk").alias("i"), F.col("other").alias("j"), "node", "component", "embedding")
    right = cut.select(F.col("other").alias("i"), F.col("chunk").alias("j"),
                       *[F.col(c).alias(c) for c in ("part", "copies", "component", "embedding")])

    def near(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        x, y, found = unit_rows(a["embedding"]), unit_rows(b["embedding"]), []
        for k in range(0, len(a), TILE // 4):
            same = a["component"].to_numpy()[k:k + TILE // 4, None] == b["component"].to_numpy()[None]
            found.append(((x[k:k + TILE // 4] @ y.T >= least) & same) @ b["copies"].to_numpy() if len(y)
                         else np.zeros(len(same)))
        return pd.DataFrame({"node": a["node"], "near": np.concatenate(found).astype(np.int64) if found else []})

    keys = ["part", "i", "j"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(near, "node long, near long") \
        .groupBy("node").agg(F.sum("near").alias("near"))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, passes: int | None = None,
                           window: int = 1024, seed: int = 7) -> DataFrame:
    """Link vectors whose cosine is at least ``least``: ``(vec_id, n_links, component_id, kept)``, one row per input row.

    Without ``passes`` their number follows from the number of vectors (see :func:`passes_for`).
    Equal vectors are searched for once and weigh in with their number.  Rows
    without a usable vector (see :func:`webfold.llm.vectors.is_usable`)
    link with nothing.  Repeated rows are vectors of their own and link with
    each other; a row with a null id takes part, and is kept only if its
    component has no id at all.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = is_usable(vectors)
    sound = vectors.where(usable).select("vec_id", "embedding")
    nodes = write_table(
        sound.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .select(F.monotonically_increasing_id().alias("node"), "embedding", "first_id", "copies"),
        scratch_path(spark, "vectors"))
    rows = nodes.count()
    links = _pass_links(nodes, rows, least, passes or passes_for(rows, least, window), window, seed)
    parts = write_table(connected_components(links),
                        scratch_path(spark, "vector-parts"))
    near = _count_links(nodes.join(parts, "node"), least)
    rooted = nodes.join(parts, "node", "left").join(near, "node", "left") \
        .select("embedding", "first_id", F.coalesce("component", "node").alias("root"),
                (F.coalesce("near", "copies") - 1).alias("n_links"))
    least_id = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = sound.join(rooted.join(least_id, "root"), "embedding").select("vec_id", "n_links", "component_id")
    alone = vectors.where(~usable) \
        .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
