"""Packing against the tokenizer library and the least possible number of sequences."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_texts, sentence
from webfold.llm.packing import Plan, default_rank_file, pack_pieces, packed_sequences, token_pieces


def numbers(lengths):
    seen, out = {}, []
    for n in lengths.tolist():
        out.append(seen.get(n, 0))
        seen[n] = out[-1] + 1
    return np.array(out, np.int64)


@pytest.mark.parametrize("capacity,low,high,n", [(1024, 1, 1024, 3000), (1024, 300, 300, 50), (9, 1, 9, 400), (7, 3, 7, 99),
                                                 (64, 1, 12, 1), (1024, 400, 700, 500)])
def test_plan_fills_bins_without_gaps(capacity, low, high, n):
    lengths = np.random.default_rng(n).integers(low, high + 1, n)
    plan = Plan(np.bincount(lengths, minlength=capacity + 1))
    bins, offsets = plan.places(lengths, numbers(lengths))
    assert sorted(set(bins.tolist())) == list(range(plan.bins))
    for b in range(plan.bins):
        at = 0
        for offset, length in sorted(zip(offsets[bins == b].tolist(), lengths[bins == b].tolist())):
            assert offset == at
            at += length
        assert at <= capacity


def test_large_pieces_are_paired_as_well_as_possible():
    # made-up lengths above a third of 12: the best packing is 11 alone, 7 + 5, 6 + 6, 8 alone
    assert Plan(np.bincount([11, 8, 7, 6, 6, 5], minlength=13)).bins == 4


def test_documents_keep_their_tokens(spark):
    texts = odd_texts(random.Random(5)) + ["a <|endoftext|> b", "  two  \n\n lines\t", "it's 12.5% — naïve 漢字 🙂"] \
        + [sentence(random.Random(i), 30 + 11 * i) for i in range(60)]
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own.encode_special_tokens = True
    docs = documents(spark, texts, extra=True).repartition(5)
    packed = pack_pieces(token_pieces(docs, default_rank_file(), capacity=256), capacity=256)
    found = {}
    for r in sorted(packed.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == len(found.setdefault(r["doc_id"], [])) and r["length"] == len(ids) <= 256
        assert r["piece"] == 0 or len(ids) == 256
        found[r["doc_id"]] += ids
    assert found == {i: own.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    whole = packed_sequences(packed).collect()
    total = sum(map(len, found.values()))
    assert sum(r["length"] for r in whole) == total and len(whole) <= -(-total // 256) + 1
    assert all(len(r["ids"]) == 4 * r["length"] for r in whole)


def test_no_documents_and_null_ids(spark):
    cut = lambda docs: pack_pieces(token_pieces(docs, default_rank_file()))
    assert cut(documents(spark, [])).count() == 0
    big = 2 ** 60 + 1
    docs = spark.createDataFrame([(big, "a"), (None, "b"), (None, None)], "doc_id long, text string")
    rows = cut(docs).collect()
    assert {r["doc_id"] for r in rows} == {big, None} and len(rows) == 3 and {r["sequence_id"] for r in rows} == {0}
