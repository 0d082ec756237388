"""Targets, permutation and mix of sources against plain Python."""

import random
import re

from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_texts, sentence
from webfold.llm.mixture import MOST, WEIGHTS, mix_sources, mixed_documents, permuted


def count(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def targets_by_hand(sizes):
    """Share by weight; whoever exceeds the limit stops there and the rest is shared again."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(order)}
    full, total = {}, sum(sizes.values())
    while True:
        rest = {s: (total - sum(full.values())) * weight[s] / sum(weight[o] for o in order if o not in full)
                for s in order if s not in full}
        over = {s: MOST * sizes[s] for s, t in rest.items() if t > MOST * sizes[s]}
        if not over:
            return full | rest
        full |= over


def corpus(spark, extra=False):
    rng = random.Random(4)
    sources = ["tiny"] * 3 + ["b"] * 60 + [None] * 30 + ["é"] * 40 + ["Z"] * 50
    texts = [sentence(rng, rng.randint(1, 400)) for _ in sources]
    texts[3:3 + 10] = odd_texts(rng)
    return texts, sources, documents(spark, texts, sources, extra)


def test_mix_comes_near_its_targets(spark):
    texts, sources, docs = corpus(spark, extra=True)
    rows = {r["doc_id"]: r for r in mix_sources(docs).collect()}
    assert len(rows) == len(texts)
    sizes = {s: sum(count(t) for t, o in zip(texts, sources) if o == s) for s in set(sources)}
    want = targets_by_hand(sizes)
    for s in sizes:
        own = [rows[i] for i, o in enumerate(sources) if o == s]
        assert all(r["source_size"] == sizes[s] and abs(r["target"] - want[s]) < 1e-6 * (1 + want[s]) for r in own)
        assert abs(sum(r["taken"] for r in own) - want[s]) <= 128
    assert all(r["size"] == count(texts[i]) and r["taken"] <= MOST * r["size"] for i, r in rows.items())
    assert {i: r["taken"] for i, r in rows.items()} == {r["doc_id"]: r["taken"] for r in mix_sources(docs).collect()}


def test_mixed_documents_hold_the_taken_words(spark):
    texts, _, docs = corpus(spark)
    taken = {r["doc_id"]: r["taken"] for r in mix_sources(docs).collect()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = dict.fromkeys(taken, 0)
    for r in mixed.collect():
        words[r["doc_id"]] += count(r["text"])
        rest = iter(texts[r["doc_id"]].split())
        assert r["n_chars"] == len(r["text"]) and all(word in rest for word in r["text"].split())
    assert sum(words.values()) == sum(taken.values())


def test_the_mix_does_not_depend_on_storage(spark):
    _, _, docs = corpus(spark)
    taken = [sorted((r["doc_id"], r["taken"]) for r in mix_sources(docs.repartition(n)).collect()) for n in (2, 7)]
    assert taken[0] == taken[1]


def test_very_many_small_sources_reach_their_targets(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.format_string("s%04d", "id").alias("source"),
                                    F.repeat(F.lit("word "), 50).alias("text"))
    rows = mix_sources(docs).collect()
    assert len(rows) == 3000 and all(abs(r["taken"] - r["target"]) <= 1 for r in rows)
    assert {round(r["target"], 2) for r in rows} == {93.75, 37.5, 18.75}


def test_permutation_is_one_for_any_length(spark):
    for n in (1, 2, 7, 128, 1000):
        got = spark.range(n).select(permuted(F.col("id"), F.lit(n).cast("long"), F.lit(1)).alias("x")).collect()
        assert sorted(r["x"] for r in got) == list(range(n))


def test_empty_tables(spark):
    none = documents(spark, [""]).where("false")
    assert mix_sources(none).count() == 0 and mixed_documents(none).count() == 0
    assert [r["taken"] for r in mix_sources(documents(spark, ["", None])).collect()] == [0, 0]
