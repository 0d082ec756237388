"""SimHash groups against a brute-force version, and the components under them."""

import random
import re

import pytest
from pyspark.sql import functions as F
import xxhash

from tests.llm.rows import documents, odd_texts, sentence
from webfold.llm.components import connected_components
from webfold.llm.simhash import drop_near_copies, simhash, simhash_groups


def plain_simhash(text, k=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_by_hand(prints):
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    return group


@pytest.mark.parametrize("extra", [False, True])
def test_groups_equal_brute_force(spark, extra):
    rng = random.Random(3)
    long = [sentence(rng, 300) for _ in range(12)]
    near = [t + " " + sentence(rng, 1) for t in long for _ in range(4)]
    texts = odd_texts(rng) + long + near
    got = {r["doc_id"]: r for r in simhash_groups(documents(spark, texts, extra=extra)).collect()}
    prints = {i: plain_simhash(t) for i, t in enumerate(texts)}
    assert {i: r["fp"] & (1 << 64) - 1 for i, r in got.items()} == prints
    want = groups_by_hand(prints)
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert len(set(want.values())) < len(texts) - 10


def test_one_row_of_each_group_stays(spark):
    """Repeated ids and missing ones are rows like any other: only copies go, whatever their id."""
    docs = documents(spark, ["a b c d", "a b c d", "something else here", None, ""])
    row = lambda where, doc_id, text: docs.where(where).selectExpr(f"{doc_id} doc_id", f"{text} text", "lang", "source", "n_chars")
    docs = docs.unionByName(docs.where("doc_id = 0")).unionByName(row("doc_id = 1", "cast(null as long)", "text")) \
        .unionByName(row("doc_id = 2", "doc_id", "'words of a text of its own'")) \
        .unionByName(row("doc_id = 2", "cast(null as long)", "'no id and no copy anywhere'")) \
        .withColumns({"_kept": F.lit(1), "row": F.lit("x"), "component_id": F.lit(2)})
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [0, 2, 2, 3, None]


def test_empty_table_and_odd_distance(spark):
    none = documents(spark, [""]).where("false")
    assert simhash_groups(none).count() == 0
    with pytest.raises(ValueError):
        simhash_groups(documents(spark, ["a"]), max_bits=3)
    assert simhash("", 3) == 0


def test_components_of_long_chains_stars_and_loops(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (None, 4), (500, 7)]
    rng.shuffle(links)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, 500, *range(200, 260)]}
    assert got == want
