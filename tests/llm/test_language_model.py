"""Counts of the language model against plain Python, its gradients, and held-out scores."""

import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_texts
from webfold.llm import attention, language_model
from webfold.llm.tokens import default_rank_file

VOICES = [["alpha", "beta", "gamma", "delta", "beton"], ["uno", "dos", "tres", "cuatro", "unido"]]


def tokens_of(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()) + [b"\n"]


def test_scores(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(VOICES[i % 2], k=rng.randint(5, 60))) for i in range(300)]
    texts += [t for t in odd_texts(rng) if len(t or "") < 10_000]
    docs = documents(spark, texts, extra=True)
    docs = docs.unionByName(docs.where("doc_id = 0").withColumn("doc_id", docs["doc_id"] - docs["doc_id"] + None))
    rows = language_model.score_texts(docs, default_rank_file()).collect()
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    count = Counter(w for i, t in enumerate(texts) if not held(i) for w in tokens_of(t)) + Counter(tokens_of(texts[0]))
    total, distinct = sum(count.values()), len(count)
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = tokens_of(texts[r["doc_id"] or 0])
        base = sum(log10((count[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(count[w] > 0 for w in words), total)
        assert abs(r["base_score"] - base) < 1e-6 * (1 - base) and r["score"] < 0
    # words of one voice make that voice's words likelier, which counts alone can't tell
    unseen = [r for r in rows if r["held_out"] and (r["doc_id"] or 0) < 300]
    assert sum(r["score"] for r in unseen) > 0.9 * sum(r["base_score"] for r in unseen)


def test_no_documents(spark):
    assert language_model.score_texts(documents(spark, [""]).where("false"), default_rank_file()).count() == 0


def test_windows_score_every_id_once_whatever_stands_after_it():
    rng, size = np.random.default_rng(3), 50
    net = attention.Attention(size + 2)
    classes = np.arange(size + 2) % attention.CLASSES
    own = language_model.Model("", net, classes, np.zeros(size + 2, np.float32), np.ones(attention.CLASSES), None, None, 1, 1, .1)
    text = rng.integers(0, size, 200)
    both, _ = own.piece_scores(np.concatenate([text, text[:90]]), np.array([200, 90]))
    assert np.allclose(both[200:], both[:90], atol=1e-4) and (both < 0).all() and (both > -27).all()


def test_chances_of_all_classes_sum_to_one_and_agree_with_the_loss():
    net, rng = attention.Attention(50), np.random.default_rng(4)
    h = net.read(rng.integers(0, 50, (2, attention.WINDOW)))[0].reshape(-1, attention.HIDDEN)
    every = np.stack([net.chances(h, np.full(len(h), k))[0] for k in range(attention.CLASSES)], 1)
    assert np.allclose(every.sum(1), 1, atol=1e-4)
    assert np.allclose(every[:, :attention.BEGIN].sum(1), net.chances(h, np.zeros(len(h), int))[1], atol=1e-4)
    target = rng.integers(0, attention.CLASSES, len(h))
    assert abs(net.loss(h, target)[0] + np.log(net.chances(h, target)[0]).mean()) < 1e-4


def test_gradients_match_differences():
    net, rng = attention.Attention(50), np.random.default_rng(1)
    ids, target = rng.integers(0, 50, (3, attention.WINDOW)), rng.integers(0, attention.CLASSES, (3, attention.WINDOW))
    net.w = {k: v.astype(float) for k, v in net.w.items()}

    def loss():
        h, kept = net.read(ids)
        return *net.loss(h, target), kept

    _, p, kept = loss()
    grads = net.backward(ids, p, kept)
    rows = grads.pop("rows")
    for name, grad in grads.items():
        at = tuple(n // 2 for n in grad.shape)
        place = (rows[at[0]], *at[1:]) if name == "ids" else at
        keep, ends = net.w[name][place], []
        for step in (1e-4, -1e-4):
            net.w[name][place] = keep + step
            ends.append(loss()[0])
        net.w[name][place] = keep
        assert abs((ends[0] - ends[1]) / 2e-4 - grad[at]) < 1e-6


def test_the_model_learns_from_all_parts_of_an_ordered_table(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARE", 20_000)  # several tasks
    fits, fit = [], language_model.fit_weights
    monkeypatch.setattr(language_model, "fit_weights", lambda *a: fits.append(fit(*a)) or fits[-1])
    rng = random.Random(2)
    texts = [" ".join(rng.choices(VOICES[i >= 100], k=300)) for i in range(200)]
    docs = documents(spark, texts)
    everything, rank_file = docs["doc_id"].isNotNull(), default_rank_file()
    encoded = language_model.encode_texts(docs, everything, rank_file)
    counts = encoded.where("kind < 2").groupBy("kind", "key").agg(F.sum("n").alias("n"))
    net = language_model.train_model(encoded, counts, rank_file).net
    own = language_model.codec(rank_file)
    ids = np.concatenate([np.append(own.encode(" " + t), own.size) for t in texts])
    seen, learned = np.bincount(ids, minlength=own.size + 2), fits[0][1]
    # every id of every text, and at most one window's ids again for each batch and round
    assert (learned >= seen).all() and learned.sum() < seen.sum() + attention.WINDOW * 8 * language_model.ROUNDS
    late = np.unique(np.concatenate([own.encode(" " + w) for w in VOICES[1]]))
    assert 0.25 < learned[late].sum() / learned.sum() < 0.75
    assert fits[0][0] is net and all(np.isfinite(w).all() for w in net.w.values())


def test_training_windows_hold_every_id_of_the_training_texts():
    texts = [None, "one two", "left out", "", "three " * 50]
    batch, start = language_model.Batch(texts, default_rank_file()), 60_000
    before, ids = language_model.training_windows(batch, [True, True, False, True, True], start)
    own = language_model.codec(default_rank_file())
    stream = [i for t in ("", " one two", "", " three" * 50) for i in [start, *own.encode(t), own.size]]
    pairs = Counter((a, b) for a, b in zip(stream, stream[1:]) if b != start)
    found = Counter(zip(before.ravel().tolist(), ids.ravel().tolist()))
    assert set(found) == set(pairs) and all(found[p] >= n for p, n in pairs.items()) and found.total() < pairs.total() + attention.WINDOW


def test_encoding_and_training_share_python_workers(spark, tmp_path, monkeypatch):
    def noted(step, call):
        def run(*args):
            (tmp_path / step).mkdir(exist_ok=True)
            (tmp_path / step / str(os.getppid())).touch()
            return call(*args)
        return run

    for step, name in (("encode", "codec"), ("train", "training_windows")):
        monkeypatch.setattr(language_model, name, noted(step, getattr(language_model, name)))
    monkeypatch.setattr(language_model, "LEAST", 1)
    docs, rank_file = documents(spark, ["one two three"] * 50), default_rank_file()
    encoded = language_model.encode_texts(docs, docs["doc_id"].isNotNull(), rank_file)
    encoded_by = os.listdir(tmp_path / "encode")
    language_model.fit_weights(encoded, np.arange(60_000) % attention.CLASSES, 200)
    # workers of another kind would keep their memory beside those that encoded
    assert encoded_by == os.listdir(tmp_path / "train")


def test_long_texts_are_encoded_in_several_batches(spark):
    docs = documents(spark, ["one two " * 500_000] * 12).coalesce(1)
    encoded = language_model.encode_texts(docs, docs["doc_id"].isNotNull(), default_rank_file()).where("kind = 3")
    sizes = [len(r["row"]) for r in encoded.select("row").collect()]
    assert sum(sizes) == 12 and max(sizes) <= 5
