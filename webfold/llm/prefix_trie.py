"""Trie of conversation prefixes, with counts of what sharing them saves.

A node is a distinct sequence of first turns, named by a 128-bit digest that is
chained turn by turn.  Conversations are worked on in shards.  A shard gives each distinct
digest on its conversations' paths a slot by a minimal perfect hash, checks the digest
stored there, scatters counts into flat arrays, and adds them up from the deepest nodes to the
root by an array of parent slots.  Shards may share nodes: each gives partial
sums, which one aggregation by digest joins.  Every node's own values enter in one
shard only, that of its smallest conversation.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webfold.llm.words import WORD
from webfold.operators.tables import write_table
from webfold.session import scratch_path

#: Nodes on the paths of one shard, about; bounds a task's memory.
SHARD = 1 << 19
#: Digest of the root.
ROOT = bytes(16)
NODE = ["high", "low"]


class SlotTable:
    """Minimal perfect hash of digests (rows of two unsigned 64-bit numbers; repeats allowed).

    Each level hashes the digests that are left into a bit table; those alone at their
    place get the next slots, the others go on to the next level.
    """

    def __init__(self, digests: np.ndarray):
        order = np.lexsort(digests.T)
        new = np.ones(len(digests), bool)
        new[1:] = (digests[order[1:]] != digests[order[:-1]]).any(1)
        left = distinct = digests[order[new]]
        self.levels, taken = [], 0
        while len(left):
            size = 2 * len(left) + 1
            at = self._hash(left, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            self.levels.append((alone, np.cumsum(alone) + taken - 1))
            taken += int(alone.sum())
            left = left[~alone[at]]
        self.digests = np.empty_like(distinct)
        self.digests[self._find(distinct)] = distinct

    @staticmethod
    def _hash(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] ^ np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15) + digests[:, 1] * np.uint64(2 * level + 1)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def _find(self, digests: np.ndarray) -> np.ndarray:
        found, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, (alone, slots) in enumerate(self.levels):
            at = self._hash(digests[left], level, len(alone))
            found[left[alone[at]]] = slots[at[alone[at]]]
            left = left[~alone[at]]
        return found

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Slot of each digest; raises KeyError for one that is not in the table."""
        found = self._find(digests)
        if (found < 0).any() or (self.digests[found] != digests).any():
            raise KeyError("unknown digest")
        return found


class Shard:
    """Flat arrays of the nodes on the paths of some conversations."""

    def __init__(self, paths: pd.Series):
        sizes = np.fromiter((len(p) // 16 for p in paths), np.int64, len(paths))
        digests = np.frombuffer(b"".join(paths), "<u8").reshape(-1, 2)
        table = SlotTable(digests)
        self.digests, self.at = table.digests, table.slots(digests)
        self.last = np.cumsum(sizes) - 1
        depth = np.arange(len(digests)) - np.repeat(self.last - sizes + 1, sizes)
        below = np.flatnonzero(depth)
        self.depth, self.parent = np.zeros(len(self.digests), np.int64), np.full(len(self.digests), -1)
        self.depth[self.at] = depth
        self.parent[self.at[below]] = self.at[below - 1]
        self.of = np.repeat(np.arange(len(paths)), sizes)

    def add_up(self, values: np.ndarray) -> np.ndarray:
        """Add the values of every node to all nodes above it, in depth order."""
        order = np.argsort(-self.depth, kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(self.depth[order])) + 1):
            if self.depth[level[0]]:
                np.add.at(values, self.parent[level], values[level])
        return values

    def names(self, slots=slice(None)) -> dict[str, np.ndarray]:
        return {name: self.digests[slots, k].astype(np.int64) for k, name in enumerate(NODE)}


def _shards(batches: Iterator[pd.DataFrame], nodes: int) -> Iterator[pd.DataFrame]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += int(batch["path"].map(len).sum()) // 16
        if size > nodes:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if size:
        yield pd.concat(held, ignore_index=True)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path, high, low, words)``: the digests of each conversation's nodes, root first, that of the last
    node as two numbers, and the words of each turn.

    ``turns`` holds ``conv_id, turn, role, text``; turns are taken in order, null first, ties by content.  A null role or
    text is empty.  ``conversations`` may name (``conv_id``) conversations that have no turns.  Rows with a null ``conv_id``
    are left out.  A conversation's path is one row of 24 bytes a turn; texts stay where they are.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long")
                                            .alias("words")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)

    @F.pandas_udf("path binary, high long, low long")
    def chained(turns: pd.Series) -> pd.DataFrame:
        found = []
        for digests in turns:
            nodes = [ROOT]
            for d in digests:
                nodes.append(hashlib.blake2b(nodes[-1] + d, digest_size=16).digest())
            found.append((b"".join(nodes), *struct.unpack("<qq", nodes[-1])))
        return pd.DataFrame(found, columns=["path", *NODE])

    grouped = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return write_table(grouped.select("conv_id", chained("t.digest").alias("p"), F.col("t.words").alias("words"))
                       .select("conv_id", "p.*", "words"),
                       scratch_path(turns.sparkSession, "conversation-paths"))


def trie_nodes(paths: DataFrame, shard_nodes: int = SHARD) -> DataFrame:
    """One row for every distinct prefix of the conversations of :func:`conversation_paths`.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``
    (null for the root), ``n_convs`` (members), ``n_ends`` (members without a further
    turn), ``n_children``, ``n_leaves`` and ``saved_tokens`` of the subtree: the words that need not be
    read again when members share their prefixes; and the digest as ``high`` and ``low``.
    No conversations give no nodes.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _shards(batches, shard_nodes):
            shard = Shard(part["path"])
            n = len(shard.digests)
            words, first = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
            starts = np.append(0, shard.last[:-1] + 1)
            words[np.delete(shard.at, starts)] = np.concatenate([*part["words"], np.array([], np.int64)])
            np.minimum.at(first, shard.at, part["conv_id"].to_numpy()[shard.of])
            above = {f"parent_{k}": v for k, v in shard.names(np.maximum(shard.parent, 0)).items()}
            yield pd.DataFrame({**shard.names(), **above, "depth": shard.depth, "words": words, "conv_id": first,
                                "n_convs": np.bincount(shard.at, minlength=n),
                                "n_ends": np.bincount(shard.at[shard.last], minlength=n)})

    total = lambda *names: [F.sum(c).alias(c) for c in names]
    counted = paths.mapInPandas(count, "high long, low long, parent_high long, parent_low long, depth long, words long, "
                                       "conv_id long, n_convs long, n_ends long")
    nodes = write_table(counted.groupBy(*NODE).agg(
        *[F.max(c).alias(c) for c in ("depth", "words")], F.min("conv_id").alias("conv_id"), *total("n_convs", "n_ends"),
        F.max(F.struct("parent_high", "parent_low")).alias("parent")), scratch_path(paths.sparkSession, "trie-nodes"))

    def accumulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _shards(batches, shard_nodes):
            shard = Shard(part["path"])
            # a conversation is the smallest member of the last nodes of its path
            sizes = part["saved"].map(len).to_numpy()
            ends = np.cumsum(sizes)
            own = shard.at[np.repeat(shard.last + 1 - ends, sizes) + np.arange(ends[-1])]
            values = np.zeros((len(shard.digests), 2), np.int64)
            values[own, 0], values[own, 1] = np.concatenate(list(part["saved"])), np.concatenate(list(part["leaf"]))
            above = shard.parent[own]
            children = np.bincount(above[above >= 0], minlength=len(values))
            values = shard.add_up(values)
            yield pd.DataFrame({**shard.names(), "saved_tokens": values[:, 0], "n_leaves": values[:, 1],
                                "n_children": children})

    own = F.struct("depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
                   (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaf"))
    owned = nodes.groupBy("conv_id").agg(F.sort_array(F.collect_list(own)).alias("own"))
    sums = paths.join(owned, "conv_id").select("path", F.col("own.saved").alias("saved"), F.col("own.leaf").alias("leaf")) \
        .mapInPandas(accumulate, "high long, low long, saved_tokens long, n_leaves long, n_children long") \
        .groupBy(*NODE).agg(*total("saved_tokens", "n_leaves", "n_children"))
    above = nodes.select(F.struct(F.col("high").alias("parent_high"), F.col("low").alias("parent_low")).alias("parent"),
                         F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, "parent").join(sums, NODE).select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_ends",
        "n_children", "n_leaves", "saved_tokens", *NODE)


def end_checksums(paths: DataFrame) -> DataFrame:
    """``(high, low, ends_sha256)`` of each node where conversations end: SHA-256 of their ids, ascending, comma-joined.

    Ids are sorted by Spark and hashed as they pass, so a node where very many end needs no memory.
    """
    def checksum(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for (high, low), ids in batch.groupby(NODE, sort=False)["conv_id"]:
                text = ",".join(map(str, ids)).encode()
                if (high, low) == node:
                    state.update(b"," + text)
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (high, low), hashlib.sha256(text)
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])

    return paths.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id") \
        .mapInPandas(checksum, "high long, low long, ends_sha256 string")
