"""Packing tokenised documents into sequences of fixed length.

Lengths are whole numbers up to the capacity, so a table of how many pieces have
each length describes the whole corpus in at most ``capacity`` rows.  The
packing is planned on that table: pieces above a third of the capacity are
matched in pairs, the largest with the largest that fits beside it, and smaller
ones go into the tightest gaps that are left.  The plan says where the n-th
piece of each length goes, and every task places its own pieces by it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webfold.llm.tokens import codec
from webfold.operators.tables import write_table
from webfold.session import scratch_path

#: Tokens of documents cut at a time, which bounds a task's memory.
STEP = 1 << 20


def default_rank_file() -> str:
    """The 50,257-id byte-level vocabulary in the folder that TOKENIZER_DIR names, as ranks."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Plan:
    """Where the pieces of each length go.

    A run ``(length, first, bin, per_bin, offset)`` places the pieces of one length from number
    ``first`` on: ``per_bin`` of them, side by side from ``offset``, into each bin from ``bin`` on.
    """

    def __init__(self, counts: np.ndarray):
        """``counts[n]`` pieces have length n; the last length is the capacity."""
        self.capacity, self.bins = len(counts) - 1, 0
        self.left, self.used = counts.astype(np.int64), np.zeros(len(counts), np.int64)
        self.runs: list[tuple] = []
        self.gaps: list[list[tuple[int, int]]] = [[] for _ in counts]  # by size of the gap: first bin, bins
        self._match_large()
        self._fill_gaps()
        self.runs.sort()
        self.table = np.array(self.runs, np.int64).reshape(-1, 5)
        # numbers of pieces stay below 2^44 and lengths below 2^19
        self.keys = (self.table[:, 0] << 44) + self.table[:, 1]

    def _place(self, length: int, pieces: int, first_bin: int, per_bin: int, offset: int) -> None:
        self.runs.append((length, int(self.used[length]), first_bin, per_bin, offset))
        self.used[length] += pieces
        self.left[length] -= pieces

    def _match_large(self) -> None:
        """Every piece above a third of the capacity, in descending order, with the largest that fits beside it."""
        third = self.capacity // 3
        for a in range(self.capacity, third, -1):
            b = min(a, self.capacity - a)
            while self.left[a]:
                while b > third and self.left[b] < 1 + (a == b):
                    b -= 1
                if b <= third:
                    n, filled = int(self.left[a]), a
                    self._place(a, n, self.bins, 1, 0)
                elif a == b:
                    n, filled = int(self.left[a]) // 2, 2 * a
                    self._place(a, 2 * n, self.bins, 2, 0)
                else:
                    n, filled = int(min(self.left[a], self.left[b])), a + b
                    self._place(a, n, self.bins, 1, 0)
                    self._place(b, n, self.bins, 1, a)
                self.gaps[self.capacity - filled].append((self.bins, n))
                self.bins += n

    def _fill_gaps(self) -> None:
        """Smaller pieces, in descending order, each into the tightest gap; new bins where none is left."""
        for size in range(self.capacity // 3, 0, -1):
            gap = size
            while self.left[size]:
                while gap < self.capacity and not self.gaps[gap]:
                    gap += 1
                per_bin, left = gap // size, int(self.left[size])
                if not self.gaps[gap]:
                    bins = -(-left // per_bin)
                    self.gaps[gap].append((self.bins, bins))
                    self.bins += bins
                first, bins = self.gaps[gap].pop()
                # a bin's gap stays the tightest until no further piece fits
                full = min(bins, left // per_bin)
                rest = left - full * per_bin if full < bins else 0
                self._place(size, full * per_bin + rest, first, per_bin, self.capacity - gap)
                for at, n, gone in ((first, full, per_bin), (first + full, int(rest > 0), rest),
                                    (first + full + (rest > 0), bins - full - (rest > 0), 0)):
                    if n:
                        self.gaps[gap - gone * size].append((at, n))

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bin and offset of pieces, given by length and number among those of that length."""
        run = self.table[np.searchsorted(self.keys, (lengths.astype(np.int64) << 44) + numbers, "right") - 1]
        turn, beside = np.divmod(numbers - run[:, 1], run[:, 3])
        return run[:, 2] + turn, run[:, 4] + beside * lengths


def token_pieces(docs: DataFrame, rank_file: str, capacity: int = 1024, end: int = 2) -> DataFrame:
    """Token ids of every document, ``end`` after them, cut into pieces of at most ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``; ``ids`` are little-endian
    unsigned 32-bit integers.  Only documents beyond the capacity are cut, so
    that all pieces but the first are full.  Null and empty texts consist of the
    end alone; the names of special tokens in a text are ordinary text; repeated
    rows are separate documents; other columns are ignored.
    """
    schema = pa.schema([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, held = [], [], 0

            def packed() -> pa.RecordBatch:
                own = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
                names = batch.column(0).take(pa.array(rows, pa.int64()))
                return pa.RecordBatch.from_arrays([names, *own.columns], ["doc_id", *schema.names])

            for row, text in enumerate(batch.column(1)):
                ids = np.append(codec(rank_file).encode(text.as_py()), np.array([end], "<u4"))
                first = (len(ids) - 1) % capacity + 1
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append(row)
                    found.append((piece, a, b - a, ids[a:b].tobytes()))
                held += len(ids)
                if held > STEP:
                    yield packed()
                    rows, found, held = [], [], 0
            if found:
                yield packed()

    name = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text") \
        .mapInArrow(cut, f"doc_id {name}, piece int, start long, length int, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``capacity``; other columns stay as they are.

    Sequences are filled from 0 without gaps, and an empty table stays empty.
    The pieces are written to the shared folder first, so that counting and
    placing see the same order.  Only the counts by length, at most ``capacity``
    rows, reach the driver.
    """
    spark = pieces.sparkSession

    @F.pandas_udf("task int, number long")
    def numbered(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for lengths in batches:
            order = np.argsort(lengths.to_numpy(), kind="stable")
            own = lengths.to_numpy()[order]
            new = np.bincount(own, minlength=capacity + 1)
            numbers = np.empty(len(own), np.int64)
            numbers[order] = seen[own] + np.arange(len(own)) - (np.cumsum(new) - new)[own]
            seen += new
            yield pd.DataFrame({"task": task, "number": numbers})

    kept = write_table(pieces.select(F.struct("*").alias("p"), F.col("length").alias("length"))
                       .withColumn("at", numbered("length")), scratch_path(spark, "pieces"))
    runs = kept.groupBy("length", "at.task").count()
    counts = np.zeros(capacity + 1, np.int64)
    for row in runs.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = Plan(counts)

    @F.pandas_udf("sequence_id long, offset int")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        bins, offsets = plan.places(lengths.to_numpy(), numbers.to_numpy())
        return pd.DataFrame({"sequence_id": bins, "offset": offsets})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = runs.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    return kept.withColumn("task", F.col("at.task")).join(first, ["length", "task"]) \
        .select("p", place("length", F.col("first") + F.col("at.number")).alias("place")).select("p.*", "place.*")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, length, ids)``: the sequences that the pieces of :func:`pack_pieces` make, with their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")) \
        .select("sequence_id", "length", joined.alias("ids"))
