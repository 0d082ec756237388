"""Nearest neighbours of a stated query set by a block matrix join.

Queries and candidates are dealt into blocks, and each pair of blocks is one
tile.  A tile multiplies the vectors rounded to 8 bits; the rounding errors'
norms bound how far each product can be off, so only candidates that may
belong to the nearest are computed again in double precision.  Sorted lists of
the tiles are merged by one heap per query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webfold.llm.vectors import is_usable, matrix
from webfold.operators.tables import write_table
from webfold.session import scratch_path

#: Queries and candidates in a block, and those multiplied at a time.
QUERIES, CANDIDATES, ROWS, COLUMNS = 2048, 16_384, 256, 4096


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit components, the step of each vector, and norms of the vector and of its rounding error."""
    step = np.abs(x).max(1, keepdims=True) / 127
    whole = np.rint(x / step).astype(np.int8)
    return whole, step, np.linalg.norm(x, axis=1), np.linalg.norm(x - whole * step, axis=1)


def nearest_in_tile(ids: np.ndarray, x: np.ndarray, names: np.ndarray, y: np.ndarray, k: int) -> Iterator[tuple]:
    """``(query id, candidate ids, products)`` of the k nearest of one tile, nearest first."""
    exact = np.float32 if x.shape[1] < 1000 else np.float64  # sums of products of 8-bit numbers stay exact
    for r in range(0, len(x), ROWS):
        qx, sx, nx, ex = _rounded(x[r:r + ROWS])
        found = [[] for _ in qx]
        floor = np.full(len(qx), -np.inf)
        for c in range(0, len(y), COLUMNS):
            qy, sy, ny, ey = _rounded(y[c:c + COLUMNS])
            near = (qx.astype(exact) @ qy.T.astype(exact)).astype(np.float64) * sx * sy.T
            off = np.outer(ex, ny + ey) + np.outer(nx, ey) + 1e-12 * np.outer(nx, ny)
            near[ids[r:r + ROWS, None] == names[None, c:c + COLUMNS]] = -np.inf
            if near.shape[1] > k:
                floor = np.maximum(floor, np.partition(near - off, -k, axis=1)[:, -k])
            q, i = np.nonzero((near + off >= floor[:, None]) & (near > -np.inf))
            score = np.einsum("ij,ij->i", x[r + q], y[c + i])
            for a, b, s in zip(q.tolist(), names[c + i].tolist(), score.tolist()):
                found[a].append((-s, b))
        for a, list_ in enumerate(found):
            best = heapq.nsmallest(k, list_)
            yield int(ids[r + a]), [b for _, b in best], [-s for s, _ in best]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k largest inner products of each query with all other rows.

    Returns ``(query_id, rank, vec_id, score)``; ties go to the smaller id.
    ``is_query`` is a condition on ``vec_id``.  Rows with a null id or without
    a usable vector take no part, rows repeated exactly count once, and rows
    with the query's own id are no candidates.  Other columns are ignored.
    """
    rows = write_table(vectors.where(is_usable(vectors) & F.col("vec_id").isNotNull())
                       .select("vec_id", "embedding").distinct(),
                       scratch_path(vectors.sparkSession, "candidates"))
    queries = rows.where(is_query)
    across, down = rows.count() // CANDIDATES + 1, queries.count() // QUERIES + 1
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("vec_id", "embedding", dealt(down).cast("int").alias("i"), every(across).alias("j"))
    right = rows.select("vec_id", "embedding", every(down).alias("i"), dealt(across).cast("int").alias("j"))

    def tile(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        out = nearest_in_tile(a["vec_id"].to_numpy(), matrix(a["embedding"]), b["vec_id"].to_numpy(),
                              matrix(b["embedding"]), k) if len(a) and len(b) else []
        return pd.DataFrame(out, columns=["query_id", "ids", "scores"])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query, heap = None, []

        def ranked() -> pd.DataFrame:
            best = sorted(heap, reverse=True)
            return pd.DataFrame({"query_id": query, "rank": range(1, len(best) + 1),
                                 "vec_id": [-v for _, v in best], "score": [s for s, _ in best]})
        for batch in batches:
            done = []
            for q, ids, scores in zip(batch["query_id"], batch["ids"], batch["scores"]):
                if q != query:
                    if heap:
                        done.append(ranked())
                    query, heap = q, []
                for v, s in zip(ids, scores):
                    if len(heap) < k:
                        heapq.heappush(heap, (s, -int(v)))
                    elif (s, -int(v)) <= heap[0]:
                        break
                    else:
                        heapq.heapreplace(heap, (s, -int(v)))
            if done:
                yield pd.concat(done)
        if heap:
            yield ranked()

    return left.groupBy("i", "j").cogroup(right.groupBy("i", "j")) \
        .applyInPandas(tile, "query_id long, ids array<long>, scores array<double>") \
        .repartition("query_id").sortWithinPartitions("query_id") \
        .mapInPandas(merge, "query_id long, rank int, vec_id long, score double")
