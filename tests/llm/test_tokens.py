"""Byte-level BPE against the library's own result, and the exact round trip."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from tests.llm.rows import documents, odd_texts
from webfold.llm import tokens


def test_long_texts_give_the_ids_of_the_whole_text():
    codec = tokens.codec(tokens.default_rank_file())
    rng = random.Random(1)
    parts = ["word", " ", "  ", "\n\n", "it's", "12", "\t", "é", " ", "　", "!?", " " * 5000, "\n" * 6000, "漢字"]
    for _ in range(6):
        text = "".join(rng.choices(parts, k=30_000))[:400_000]
        assert len(text) > tokens.LONG
        assert codec.encode(text).tolist() == codec._by_pattern.encode_ordinary(text)


def test_runs_that_the_library_cannot_match_at_once():
    codec = tokens.codec(tokens.default_rank_file())
    for text in (" " * 1_000_000 + "x", "x" + "\n" * 1_000_000, "ab" * 500_000):
        assert codec.decode(codec.encode(text)) == text.encode()


def test_round_trip_of_odd_rows(spark):
    texts = odd_texts(random.Random(2)) + ["<|endoftext|> is text", "\x00\x01"]
    docs = documents(spark, texts, extra=True)
    file = tokens.default_rank_file()
    sums = {r["doc_id"]: r for r in tokens.round_trip(docs, file).collect()}
    back = {r["doc_id"]: r["bytes"] for r in tokens.decode(tokens.encode(docs, file), file).collect()}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        ids = np.array(tokens.codec(file).encode(text), "<u4")
        assert bytes(back[i]) == raw and sums[i]["n_tokens"] == len(ids)
        assert sums[i]["decoded_sha256"] == hashlib.sha256(raw).hexdigest()
        assert sums[i]["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
    assert tokens.round_trip(docs.where("false"), file).count() == 0


def test_ids_of_a_large_batch_are_never_held_together():
    file, texts = tokens.default_rank_file(), [None, "", *(f"text number {i}" for i in range(1000))]
    batch = pa.record_batch({"doc_id": [f"d{i}" for i in range(len(texts))], "text": texts})
    parts = list(tokens.encoded_batches([batch], file))
    assert max(p.num_rows for p in parts) <= tokens.ROWS
    got = [r for p in parts for r in p.to_pylist()]
    assert got == [{"doc_id": f"d{i}", "ids": tokens.codec(file).encode(t).tolist()} for i, t in enumerate(texts)]


def test_words_encoded_together_have_the_ids_they_have_alone():
    # made-up words with every kind of white space that is no word boundary, signs, digits and long runs
    rng = random.Random(5)
    parts = ["ab", "Zug", "\u00a0", "\u2003", "\x85", "'s", "'", "12", "\u00e9\u00e8", "\u4e2d\u6587", "\x1c", "--", "\u0301", "\x00"]
    words = ["".join(rng.choices(parts, k=rng.randint(1, 5))) for _ in range(3000)] + ["long" * 30_000, "x"]
    own = tokens.codec(tokens.default_rank_file())
    ids, sizes = own.encode_words(words)
    alone = [own.encode(" " + w).tolist() for w in words]
    assert sizes.tolist() == [len(a) for a in alone] and ids.tolist() == [i for a in alone for i in a]
    assert [len(x) for x in own.encode_words([])] == [0, 0]
