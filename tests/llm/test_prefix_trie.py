"""The prefix trie against plain Python; all chat turns are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from webfold.llm.prefix_trie import NODE, SlotTable, conversation_paths, end_checksums, trie_nodes

TURNS = "conv_id long, turn long, role string, text string, depth string, path string"


def expected(chats: dict) -> list:
    members, ends, kids = defaultdict(list), defaultdict(list), Counter()
    for c in sorted(chats):
        for d in range(len(chats[c]) + 1):
            members[tuple(chats[c][:d])].append(c)
        ends[tuple(chats[c])].append(c)
    saved, leaves = Counter(), Counter()
    for node in members:
        kids[node[:-1]] += bool(node)
    for node, own in members.items():
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(own) - 1) * (len(node[-1][1].split()) if node else 0)
            leaves[node[:d]] += not kids[node]
    return sorted((own[0], len(node), members[node[:-1]][0] if node else -1, len(own), len(ends[node]), kids[node],
                   leaves[node], saved[node], hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
                  for node, own in members.items())


def found(paths, **options) -> list:
    none = hashlib.sha256(b"").hexdigest()
    rows = trie_nodes(paths, **options).join(end_checksums(paths), NODE, "left").collect()
    return sorted((r["conv_id"], r["depth"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"], r["n_convs"],
                   r["n_ends"], r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends_sha256"] or none) for r in rows)


@pytest.mark.parametrize("shard_nodes", [1 << 19, 20])
def test_equal_to_plain_python(spark, shard_nodes):
    rng = random.Random(2)
    says = lambda: (rng.choice(["user", "assistant"]), rng.choice(["hello there", "yes", "", "no no no"]))
    chats = {i: [says() for _ in range(rng.randint(1, 6))] for i in range(150)}
    chats |= {1000 + i: [("user", "the same start"), ("assistant", "the same answer")] for i in range(300)}  # many copies
    chats[2 ** 60] = [says() for _ in range(200)]  # a long one
    chats |= {5000 + i: [("user", "step")] * i for i in range(1, 40)}  # each goes on where the one before ends
    rows = [(c, t, *turn, "x", "x") for c, turns in chats.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    rows += [(7000, None, None, None, "x", "x"), (7000, 1, "user", None, "x", "x"), (None, 1, "user", "lost", "x", "x")]
    chats[7000] = [("", ""), ("user", "")]
    chats[7001] = []
    named = spark.createDataFrame([(7001,), (3,), (3,), (None,)], "conv_id long")
    paths = conversation_paths(spark.createDataFrame(rows, TURNS).repartition(7), named).repartition(5)
    assert found(paths, shard_nodes=shard_nodes) == expected(chats)


def test_no_conversations(spark):
    assert found(conversation_paths(spark.createDataFrame([], TURNS))) == []


def test_slots_are_minimal_and_checked():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    keys[:50, 0] = keys[0, 0]  # equal in one half only
    table = SlotTable(np.concatenate([keys, keys[:1000]]))
    assert sorted(table.slots(keys).tolist()) == list(range(5000))
    with pytest.raises(KeyError):
        table.slots(keys + np.uint64(1))
