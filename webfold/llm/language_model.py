"""Scores of whole texts by a language model.

A causal self-attention model over subword ids (:mod:`webfold.llm.attention`)
reads the words before a word and predicts its class.  It learns from all training
documents, in all tasks.  A known word then has
its share of all words of its class in the whole training corpus; a new word is spelled
out in subword ids.  How much chance new words get follows from the share of
words seen once.  Words are counted over all training documents by one aggregation.  Frequent words are then looked up in
the tasks; the others meet their counts in a join, where no word can be frequent
enough to overload a partition.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webfold.llm import attention
from webfold.llm.attention import OVERLAP, WINDOW, Adam, Attention
from webfold.llm.tokens import codec
from webfold.llm.words import fold
from webfold.operators.tables import write_table
from webfold.session import scratch_path

#: A word with at least one in so many of all tokens is looked up in the tasks, which bounds that table's rows.
FREQUENT = 1 << 20
#: Subword ids that one task learns from, about; ids that are shuffled together; and windows of a training step.
SHARE, SHUFFLED, STEP_WINDOWS = 16_000_000, 2_000_000, 96
#: The weights learn from at least so many ids: a smaller corpus is read several times.
LEAST = 4_600_000
#: Times that tasks average their weights, and the largest step of a weight.
ROUNDS, RATE = 5, 0.01
#: The token that ends a text; no word holds a line feed.
END = "\n"
NO_ID = -(1 << 63)
#: Subword ids scored together, and windows.
STEP, BATCH = 1 << 18, 128
#: Texts encoded together, which share a table of their distinct words, and about how many bytes they have at most.
TEXTS, BYTES = 2000, 1 << 24
#: Words whose neighbours are counted together, and rows of weights that are averaged together.
NEIGHBOURS, ROWS = 1 << 18, 1024


def split_words(texts) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """How many words each text has, the place of every word among the distinct ones, and these."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(pa.array(texts, pa.large_string()), "")))
    words = pc.list_flatten(split)
    real = pc.greater(pc.binary_length(words), 0)  # white space at the ends of a text leaves empty words
    sizes = np.bincount(pc.list_parent_indices(split).filter(real).to_numpy(), minlength=len(split))
    words = words.filter(real).dictionary_encode()
    return sizes, words.indices.to_numpy().astype(np.int64), words.dictionary.to_pylist()


class Batch:
    """Some texts, split and encoded once: keys and subword ids of the distinct words, and per text the numbers of
    its words and the end.  The ids of word w are ``ids[starts[w]:starts[w + 1]]``."""

    def __init__(self, texts, rank_file: str):
        sizes, numbers, distinct = split_words(texts)
        pa.default_memory_pool().release_unused()  # split texts take several times their size
        self.texts = [np.append(t, 0) for t in np.split(numbers + 1, np.cumsum(sizes)[:-1])]
        self.keys = np.fromiter(map(xxhash.xxh64_intdigest, [END, *distinct]), np.uint64, len(distinct) + 1).view(np.int64)
        own = codec(rank_file)
        ids, sizes = own.encode_words(distinct)
        self.ids = np.concatenate([[own.size], ids]).astype(np.int64)
        self.starts = np.concatenate([[0, 1], 1 + np.cumsum(sizes)]).astype(np.int64)

    def packed(self) -> bytes:
        sizes, words = np.array([len(t) for t in self.texts]), np.concatenate(self.texts)
        small = [x.astype(np.min_scalar_type(x.max())) for x in (self.ids, np.diff(self.starts), sizes, words)]
        return zstandard.compress(pickle.dumps((self.keys, *small)))

    @classmethod
    def unpacked(cls, packed: bytes) -> Batch:
        own = cls.__new__(cls)
        own.keys, ids, lengths, sizes, words = pickle.loads(zstandard.decompress(packed))
        own.ids, own.starts = ids.astype(np.int64), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        own.texts = np.split(words.astype(np.int64), np.cumsum(sizes, dtype=np.int64)[:-1])
        return own


def expand(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the piece list of all ids of a text, and where each word begins among them."""
    lengths = starts[words + 1] - starts[words]
    ends = np.cumsum(lengths)
    first = ends - lengths
    return np.repeat(starts[words] - first, lengths) + np.arange(ends[-1]), first


@dataclass
class Model:
    """What the tasks need: attention weights, classes and shares of ids, sizes of classes, counts of frequent
    words, and the chance of a new word."""

    rank_file: str
    net: Attention
    classes: np.ndarray
    shares: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int
    new: float

    def piece_scores(self, stream: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural log chance of each id of several texts (one after another), and of a word ending before it.

        Windows overlap; each id is scored once, in the first window that has it with enough before it.
        """
        before = np.concatenate([[0], stream[:-1]])
        offsets = np.cumsum(lengths) - lengths
        before[offsets] = len(self.classes) - 1
        firsts = [o + attention.windows(n) for o, n in zip(offsets.tolist(), lengths.tolist())]
        of = np.repeat(offsets + lengths, [len(f) for f in firsts])
        first = np.concatenate(firsts)
        begins = np.isin(first, offsets)
        chance, ends = np.zeros(len(stream), np.float32), np.zeros(len(stream), np.float32)
        for skip, own in ((0, np.flatnonzero(begins)), (OVERLAP, np.flatnonzero(~begins))):
            for part in np.split(own, range(BATCH, len(own), BATCH)):
                at = first[part, None] + np.arange(WINDOW)
                inside = at[:, skip:] < of[part, None]
                h, _ = self.net.read(before[np.minimum(at, len(stream) - 1)], skip)
                mine = at[:, skip:][inside]
                chance[mine], ends[mine] = self.net.chances(h[inside], self.classes[stream[mine]])
        return np.log(chance + 1e-12) + self.shares[stream], np.log(ends + 1e-12)

    def word_scores(self, batch: Batch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each word of each text the log10 chance of its spelling, and that of its class for each of the class's tokens."""
        ids, starts = batch.ids, batch.starts
        held, size = [], 0

        def scored() -> Iterator[np.ndarray]:
            stream = np.concatenate([ids[x] for x, _ in held])
            piece, end = self.piece_scores(stream, np.array([len(x) for x, _ in held]))
            at = 0
            for x, first in held:
                own, stops = piece[at:at + len(x)].copy(), end[at:at + len(x)][first]
                # the chance that a word ends belongs to that word, not to the next one's first piece
                own[first] -= stops
                word = np.add.reduceat(own, first)
                word[:-1] += stops[1:]
                head = ids[x[first]]
                kind = piece[at:at + len(x)][first] - self.shares[head] - stops - np.log(self.sizes[self.classes[head]])
                yield word / np.log(10), kind / np.log(10)
                at += len(x)

        for words in batch.texts:
            held.append(expand(words, starts))
            size += len(held[-1][0])
            if size > STEP:
                yield from scored()
                held, size = [], 0
        if held:
            yield from scored()


@lru_cache(maxsize=2)
def _loaded(packed: bytes) -> Model:
    return pickle.loads(packed)


def text_batches(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of ``rows`` with at most :data:`TEXTS` texts, cut sooner where these have many bytes."""
    sizes = pc.fill_null(pc.binary_length(rows["text"]), 0).to_numpy(zero_copy_only=False)
    for at in range(0, len(sizes), TEXTS):
        long = np.flatnonzero(np.diff(np.cumsum(sizes[at:at + TEXTS], dtype=np.int64) // BYTES)) + 1
        ends = [at, *(at + long).tolist(), min(at + TEXTS, len(sizes))]
        for first, end in zip(ends, ends[1:]):
            yield rows.slice(first, end - first)


def encode_texts(docs: DataFrame, keep, rank_file: str) -> DataFrame:
    """Split and encode every text, once, and count what the training texts (those that meet ``keep``) hold.

    Written to the shared folder, by ``kind``: counts ``n`` of words by key (0) and of subword ids (1) from each
    batch, the summed vectors ``near`` of an id's neighbours in each task (2), and the encoded batches
    with their documents (3).
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, longs = codec(rank_file).size, pa.list_(pa.int64())
        vectors, sums = attention.projections(end + 2), np.zeros((end + 2, attention.NEAR), np.int64)
        schema = pa.schema({"kind": pa.int32(), "key": pa.int64(), "n": pa.int64(), "near": longs, "packed": pa.binary(),
                            "row": longs, "name": longs, "keep": pa.list_(pa.bool_())})

        def filled(size: int, **columns) -> pa.RecordBatch:
            return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type)
                                    for f in schema], schema=schema)

        for part in (part for whole in batches for part in text_batches(whole)):
            batch = Batch(part["text"].to_pylist(), rank_file)
            row, name, kept = (part[c].to_numpy(zero_copy_only=False) for c in ("row", "name", "keep"))
            trained = [t for t, k in zip(batch.texts, kept) if k]
            if trained:
                text = np.concatenate([[0], *trained])  # the end stands before a text
                n = np.bincount(text[1:], minlength=len(batch.keys))
                times = np.repeat(n, np.diff(batch.starts))
                pieces = np.bincount(batch.ids, times).astype(np.int64)
                words, used = np.flatnonzero(n), np.flatnonzero(pieces)
                # neighbours inside words, from the distinct words, and across words
                inside = np.delete(np.arange(len(batch.ids)), batch.starts[1:] - 1)
                attention.add_neighbours(sums, batch.ids[inside], batch.ids[inside + 1], times[inside], vectors)
                last, first = batch.ids[batch.starts[1:] - 1], batch.ids[batch.starts[:-1]]
                for k in range(0, len(text) - 1, NEIGHBOURS):
                    near = text[k:k + NEIGHBOURS + 1]
                    attention.add_neighbours(sums, last[near[:-1]], first[near[1:]], np.ones(len(near) - 1, np.int64), vectors)
                yield filled(len(words) + len(used), kind=np.repeat([0, 1], [len(words), len(used)]),
                             key=np.concatenate([batch.keys[words], used]), n=np.concatenate([n[words], pieces[used]]))
            yield filled(1, kind=[3], packed=[batch.packed()], row=[row], name=[name], keep=[kept])
        used = np.flatnonzero(sums.any(1))
        for k in range(0, len(used), 10_000):
            part = used[k:k + 10_000]
            yield filled(len(part), kind=np.repeat(2, len(part)), key=part, near=list(sums[part]))

    # the smallest number stands for a null id
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce("doc_id", F.lit(NO_ID)).alias("name"),
                           keep.alias("keep"), "text")
    found = numbered.mapInArrow(encode, "kind int, key long, n long, near array<long>, packed binary, row array<long>, "
                                        "name array<long>, keep array<boolean>")
    return write_table(found, scratch_path(docs.sparkSession, "encoded-texts"))


def training_windows(batch: Batch, keep, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows over all ids of the training texts of a batch: the id before each one, and the id itself.

    ``start`` stands before the first id of a text.  The last window repeats ids of the one before, so that none is short.
    """
    texts = [batch.ids[expand(words, batch.starts)[0]] for words, kept in zip(batch.texts, keep) if kept]
    if not texts:
        return np.zeros((2, 0, WINDOW), np.int32)
    ids = np.concatenate(texts).astype(np.int32)
    before = np.concatenate([[start], ids[:-1]]).astype(np.int32)
    before[np.cumsum([0] + [len(t) for t in texts[:-1]])] = start
    at = np.minimum(np.arange(0, len(ids), WINDOW), max(0, len(ids) - WINDOW))[:, None] + np.arange(WINDOW)
    at %= len(ids)  # fewer ids than a window holds repeat
    return before[at], ids[at]


def fit_weights(encoded: DataFrame, classes: np.ndarray, size: int) -> tuple[Attention, np.ndarray]:
    """Train the attention weights on all ``size`` subword ids of the training texts, in all tasks.

    Each task trains on its own texts.  After each round the tasks' weights are averaged, an id's vector by how often each task
    met the id, and the next round goes on from there with other texts; each round is twice as long as the one before.  How the
    table is split into files changes the weights a little.  Also returns how many windows' places each id was learned from.
    """
    net, learned = Attention(len(classes)), np.zeros(len(classes), np.int64)
    texts = encoded.where("kind = 3").select("packed", "keep").coalesce(1 + size // SHARE)
    tasks, goal = max(1, texts.rdd.getNumPartitions()), max(LEAST, size)
    columns = "name string, first int, task int, weights binary, times binary"
    sent = pa.schema({"name": pa.string(), "first": pa.int32(), "task": pa.int32(), "weights": pa.binary(), "times": pa.binary()})
    ends = [0.0] + [0.5 ** k for k in reversed(range(ROUNDS if tasks > 1 else 1))]
    for begin, end in zip(ends, ends[1:]):
        shared = encoded.sparkSession.sparkContext.broadcast(pickle.dumps((net, classes)))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, kinds = pickle.loads(shared.value)
            adam, rng, met = Adam(own), np.random.default_rng(7), np.zeros(len(kinds), np.int64)
            held, done = [], begin * goal / tasks

            def train() -> None:
                nonlocal done
                before, ids = (np.concatenate(part) for part in zip(*held))
                met[:] += np.bincount(ids.ravel(), minlength=len(met))
                order = rng.permutation(np.tile(np.arange(len(ids)), -(-LEAST // max(1, size, ids.size))))
                for k in range(0, len(order), STEP_WINDOWS):
                    part = order[k:k + STEP_WINDOWS]
                    left = 1 - done * tasks / goal
                    adam.step(before[part], kinds[ids[part]], RATE * min(1, max(0.02, 2 * left)))
                    done += part.size * WINDOW

            for packed, keep in (row for rows in batches for row in zip(rows["packed"], rows["keep"])):
                keep = keep.values.to_numpy(zero_copy_only=False)
                place = np.random.default_rng(7).permutation(len(keep))
                mine = keep & (place >= int(begin * len(keep))) & (place < int(end * len(keep)))
                held.append(training_windows(Batch.unpacked(packed.as_py()), mine, len(kinds) - 1))
                if sum(x.size for x, _ in held) >= SHUFFLED:
                    train()
                    held.clear()
            if held:
                train()
            for name, w in own.w.items():
                times = met if name == "ids" else np.full(len(w), met.sum())
                for k in range(0, len(w), ROWS):
                    if (n := times[k:k + ROWS]).any():
                        yield pa.RecordBatch.from_pylist([{
                            "name": name, "first": k, "task": TaskContext.get().partitionId(),
                            "weights": w[k:k + ROWS][n > 0].tobytes(), "times": n.tobytes()}], sent)

        def average(parts: pd.DataFrame) -> pd.DataFrame:
            mean, total = 0.0, 0
            for w, times in parts.sort_values("task")[["weights", "times"]].itertuples(index=False):
                times = np.frombuffer(times, np.int64)
                w = np.frombuffer(w, np.float32).reshape(np.count_nonzero(times), -1)  # of the ids that the task met
                every = np.zeros((len(times), w.shape[1]))
                every[times > 0] = w * times[times > 0, None]
                mean, total = mean + every, total + times
            mean = (mean / np.maximum(total, 1)[:, None]).astype(np.float32)
            return parts[:1].assign(weights=mean.tobytes(), times=total.tobytes())

        # all steps are Arrow functions, which share Python workers; those of an RDD would stand beside them, each with its memory
        for row in texts.mapInArrow(learn, columns).groupBy("name", "first").applyInPandas(average, columns).collect():
            w, times = net.w[row["name"]], np.frombuffer(row["times"], np.int64)
            at, mean = np.flatnonzero(times), np.frombuffer(row["weights"], np.float32).reshape(len(times), *w.shape[1:])
            w[row["first"] + at] = mean[at]
            if row["name"] == "ids":
                learned[row["first"] + at] += times[at]
        shared.unpersist()
    return net, learned


def train_model(encoded: DataFrame, counts: DataFrame, rank_file: str) -> Model:
    """Fit the attention weights, and take counts and id classes, all from the whole text of the training documents."""
    total, distinct = counts.where("kind = 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = counts.where((F.col("kind") == 0) & (F.col("n") >= max(1, total // FREQUENT))).toPandas().sort_values("key")
    own = codec(rank_file)
    # ids of the vocabulary, the end of a text, and the start of one
    begins = np.zeros(own.size + 2, bool)
    begins[own.begins()] = begins[own.size:] = True
    seen = np.zeros(own.size + 2)
    for row in counts.where("kind = 1").collect():
        seen[row["key"]] = row["n"]
    near = np.zeros((own.size + 2, attention.NEAR), np.float32)
    summed = encoded.where("kind = 2").groupBy("key") \
        .agg(*[F.sum(F.col("near")[i]).cast("float").alias(f"n{i}") for i in range(attention.NEAR)]).toPandas()
    near[summed["key"].to_numpy(np.int64)] = summed.drop(columns="key").to_numpy(np.float32)
    classes = attention.group_ids(near, seen, begins)
    net, _ = fit_weights(encoded, classes, int(seen.sum()))
    seen += 0.1
    sums = np.bincount(classes, seen, minlength=attention.CLASSES)
    once = counts.where("kind = 0 and n = 1").count()
    return Model(rank_file, net, classes, np.log(seen / sums[classes]).astype(np.float32), sums,
                 often["key"].to_numpy(), often["n"].to_numpy(), int(total), int(distinct), (once + 1) / (total + 2))


def score_texts(docs: DataFrame, rank_file: str, folds: int = 5, held: int = 1) -> DataFrame:
    """Score every whole text: one row per input row.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  Documents in fold ``held`` are not learned from.  Tokens are the
    words and one end.  ``base_score`` is the log10 chance by smoothed word
    counts alone and ``score`` that of the model.  Null and empty texts consist of
    the end alone; repeated rows each get their score; without training
    documents all words are unknown.  Only ``doc_id`` and ``text`` are read.
    """
    keep = fold("doc_id", folds) != held
    encoded = encode_texts(docs, keep, rank_file)
    counts = write_table(encoded.where("kind < 2").groupBy("kind", "key").agg(F.sum("n").alias("n")),
                         scratch_path(docs.sparkSession, "token-counts"))
    model = train_model(encoded, counts, rank_file)
    total, spread = model.total, model.total + 0.5 * (model.distinct + 1)
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = _loaded(shared.value)
        for packed, ids, names in (row for part in batches for row in part.itertuples(index=False)):
            batch = Batch.unpacked(packed)
            keys = batch.keys
            at = np.minimum(np.searchsorted(own.keys, keys), max(0, len(own.keys) - 1))
            often = own.keys[at] == keys if len(own.keys) else np.zeros(len(keys), bool)
            count = np.where(often, own.counts[at], 0) if len(own.keys) else np.zeros(len(keys))
            base, rows = np.log10((count + 0.5) / spread), []
            for row, doc, words, (spelled, kind) in zip(ids, names, batch.texts, own.word_scores(batch)):
                known, rare = often[words], words[~often[words]]
                mixed = np.log10((1 - own.new) * count[words][known] * 10.0 ** kind[known] + own.new * 10.0 ** spelled[known])
                sums = [len(words), known.sum(), base[words][known].sum(), mixed.sum()]
                rows.append((np.repeat(row, len(rare) + 5), np.concatenate([keys[rare], np.repeat(row, 4), [doc]]),
                             np.repeat([0, 1, 2, 3, 4, 5], [len(rare), 1, 1, 1, 1, 1]),
                             np.concatenate([spelled[~known], sums, [0]]), np.concatenate([kind[~known], np.zeros(5)])))
            for k in range(0, len(rows), 500):
                yield pd.DataFrame(dict(zip(("row", "key", "kind", "value", "share"), map(np.concatenate, zip(*rows[k:k + 500])))))

    # ids travel as keys of rows of kind 5
    parts = encoded.where("kind = 3").select("packed", "row", "name") \
        .mapInPandas(score, "row long, key long, kind byte, value double, share double")
    words = counts.where("kind = 0").select("key", "n")
    n = F.coalesce("n", F.lit(0))
    rare = lambda value: F.when(F.col("kind") == 0, value)
    told = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("value")))
    ten = lambda c: F.pow(F.lit(10.0), F.col(c))
    mixed = F.log10((1 - model.new) * n * ten("share") + model.new * ten("value"))
    none = lambda c: F.coalesce(c, F.lit(0.0))
    return parts.join(words.hint("shuffle_hash"), "key", "left").groupBy("row").agg(
        F.nullif(F.max(F.when(F.col("kind") == 5, F.col("key"))), F.lit(NO_ID)).alias("doc_id"),
        told(1).cast("long").alias("n_tokens"),
        (told(2) + none(F.sum(rare((n > 0).cast("double"))))).cast("long").alias("n_known"),
        (told(3) + none(F.sum(rare(F.log10((n + 0.5) / spread))))).alias("base_score"),
        (told(4) + none(F.sum(rare(mixed)))).alias("score")) \
        .select("doc_id", (fold("doc_id", folds) == held).alias("held_out"), "n_tokens", "n_known",
                F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
