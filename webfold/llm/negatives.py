"""Hard negatives for training embeddings, searched in R-trees packed by sort-tile-recursive order.

For every anchor and each of its nearest vectors of the same label (a positive), the hard
negatives are the nearest vectors of other labels whose score lies in a window
below the positive's.  Rows are dealt into blocks, each with a tree of
bounding boxes.  A box bounds each coordinate, so it gives an interval that holds the inner
products of an anchor with everything inside.  Boxes wait in a queue, the
highest possible score first; those outside all score windows or strictly
below the k-th best found so far are never opened.  The leaves to read in one box are scored with
one product, together with those between them.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webfold.llm.vectors import matrix
from webfold.operators.tables import write_table
from webfold.session import scratch_path

#: Vectors in a leaf, boxes in a box above, and coordinates that leaves are cut along after the label.
LEAF, FAN, AXES = 128, 8, 2
#: Anchors and rows in a block.
ANCHORS, ROWS = 2048, 16_384


def _packed_order(points: np.ndarray, rows: np.ndarray, axes: list[int]) -> np.ndarray:
    """Sort along the first axis, cut into slabs of whole leaves, and go on inside each slab with the next axis."""
    rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
    if len(axes) == 1:
        return rows
    leaves = -(-len(rows) // LEAF)
    size = -(-leaves // int(np.ceil(leaves ** (1 / len(axes))))) * LEAF if leaves else 1
    return np.concatenate([rows[:0]] + [_packed_order(points, rows[k:k + size], axes[1:]) for k in range(0, len(rows), size)])


class Tree:
    """Vectors with ids and labels under boxes; the label is a box's first coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        points = np.column_stack([labels, vectors]).astype(np.float64)
        widest = 1 + np.argsort(-vectors.std(0), kind="stable")[:AXES]
        order = _packed_order(points, np.arange(len(ids)), [0, *widest.tolist()])
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        low = high = points[order]
        self.levels = []  # leaves first
        step = LEAF
        while not self.levels or len(low) > 1:
            at = np.arange(0, len(low), step)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            self.levels.append((low, high))
            step = FAN

    def bounds(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Least and greatest possible product of each anchor with each box, level by level."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return [(up @ low[:, 1:].T + down @ high[:, 1:].T, up @ high[:, 1:].T + down @ low[:, 1:].T)
                for low, high in self.levels]

    def nearest(self, anchor: np.ndarray, own: int, label: int, same: bool, bounds: list, low: np.ndarray,
                high: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
        """For each score window, the k best ``(-score, id)`` with the same label or with another one.

        ``bounds`` are this anchor's rows of :meth:`bounds`; the anchor's own id is left out.
        """
        floor, best = low.astype(np.float64), [[] for _ in low]
        top = len(self.levels) - 1
        queue = [(-bounds[top][1][0], top, 0)]
        while queue:
            reach, level, box = heapq.heappop(queue)
            if -reach < floor.min():
                break
            first_leaf = last_leaf = box
            if level:
                inside = slice(box * FAN, (box + 1) * FAN)
                least, most = bounds[level - 1][0][inside], bounds[level - 1][1][inside]
                first, last = (edge[inside, 0] for edge in self.levels[level - 1])
                fits = (first <= label) & (label <= last) if same else (first != label) | (last != label)
                fits &= ((most[:, None] >= floor) & (least[:, None] <= high)).any(1)
                opened = np.flatnonzero(fits).tolist()
                if level > 1 or not opened:
                    for i in opened:
                        heapq.heappush(queue, (-most[i], level - 1, box * FAN + i))
                    continue
                first_leaf, last_leaf = box * FAN + opened[0], box * FAN + opened[-1]
            inside = slice(first_leaf * LEAF, (last_leaf + 1) * LEAF)
            scores, ids = self.vectors[inside] @ anchor, self.ids[inside]
            fits = ((self.labels[inside] == label) == same) & (ids != own)
            for w, found in enumerate(best):
                at = np.flatnonzero(fits & (scores >= floor[w]) & (scores <= high[w]))
                if len(at):
                    found += zip((-scores[at]).tolist(), ids[at].tolist())
                    best[w] = found = heapq.nsmallest(k, found)
                    if len(found) == k:
                        floor[w] = max(floor[w], -found[-1][0])
        return best


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, label, embedding)`` with components scaled and rounded down to whole numbers, so that scores are exact.

    Rows with a null id or label, a null vector, or null or non-finite components are
    left out; rows repeated exactly count once; other columns are ignored.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))) \
        .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("embedding")) \
        .distinct()


def _search(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], same: bool, k: int) -> DataFrame:
    """``(anchor_id, nth, vec_id, score)``: the k best rows in each of an anchor's ``windows`` (low, high), ranked.

    Every block of anchors meets every block of rows; only vectors of the same length meet.
    """
    across, down = blocks
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("embedding").alias("size")
    left = anchors.select("vec_id", "label", "embedding", "windows", size, dealt(down).alias("i"), every(across).alias("j"))
    right = rows.select("vec_id", "label", "embedding", size, every(down).alias("i"), dealt(across).alias("j"))

    def tile(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(a) and len(b):
            tree, x = Tree(b["vec_id"].to_numpy(), b["label"].to_numpy(), matrix(b["embedding"])), matrix(a["embedding"])
            bounds = tree.bounds(x)
            for n, (own, label, windows) in enumerate(zip(a["vec_id"], a["label"], a["windows"])):
                low, high = np.array([(w["low"], w["high"]) for w in windows]).T
                mine = [(least[n], most[n]) for least, most in bounds]
                for w, best in enumerate(tree.nearest(x[n], own, label, same, mine, low, high, k)):
                    found += [(own, w, vec, int(-score)) for score, vec in best]
        return pd.DataFrame(found, columns=["anchor_id", "nth", "vec_id", "score"])

    order = Window.partitionBy("anchor_id", "nth").orderBy(F.desc("score"), "vec_id")
    return left.groupBy("size", "i", "j").cogroup(right.groupBy("size", "i", "j")) \
        .applyInPandas(tile, "anchor_id long, nth int, vec_id long, score long") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80,
                   high: int = 100, scale: int = 256) -> DataFrame:
    """The hard negatives of every anchor and positive.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)``.  Scores are inner products of :func:`whole_vectors`,
    higher first, ties by the smaller id.  An anchor's positives are its best
    ``positives`` other rows of the same label; a negative has another label and
    a score between ``low`` and ``high`` percent of the positive's.  Fewer are
    returned where there are not enough; an anchor without positives gives no
    row.  ``is_anchor`` is a condition on ``vec_id``.  Scores below 2^53 are exact.
    """
    spark = vectors.sparkSession
    rows = write_table(whole_vectors(vectors, scale), scratch_path(spark, "whole-vectors"))
    anchors = rows.where(is_anchor)
    blocks = rows.count() // ROWS + 1, anchors.count() // ANCHORS + 1
    window = lambda a, b: F.struct(a.cast("double").alias("low"), b.cast("double").alias("high"))
    everything = F.array(window(F.lit("-Infinity"), F.lit("Infinity")))
    near = write_table(_search(anchors.withColumn("windows", everything), rows, blocks, True, positives)
                       .select("anchor_id", F.col("rank").alias("nth"), F.col("vec_id").alias("positive_id"),
                               F.col("score").alias("positive_score")), scratch_path(spark, "positives"))
    score = F.col("positive_score")
    windows = near.groupBy("anchor_id").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("nth", window(F.ceil(score * low / 100), F.floor(score * high / 100)).alias("w")))),
        lambda x: x["w"]).alias("windows"))
    bounded = write_table(anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"),
                          scratch_path(spark, "anchors"))
    found = _search(bounded, rows, blocks, False, negatives)
    return found.withColumn("nth", F.col("nth") + 1).join(near, ["anchor_id", "nth"]) \
        .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score"))
