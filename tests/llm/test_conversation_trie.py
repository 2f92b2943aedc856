"""The tree of conversation beginnings against one built with dictionaries (all turns are made up)."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from haulcast.llm import conversation_trie, texts


def expected(conversations):
    """The nodes of ``conversations``, lists of (role, text) by id."""
    members = defaultdict(list)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].split()) if node else 0
    found = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else -1
        found.append((min(ids), len(node), parent, len(ids), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found)


def nodes(found):
    return sorted(tuple(-1 if v is None else v for v in row) for row in found.collect())


@pytest.mark.parametrize("shard_turns", [1, 7, 60, 100_000])
def test_nodes_in_shards_of_any_size(spark, shard_turns):
    texts.prepare(spark)
    rng = random.Random(5)
    said = [("user", "hello there you"), ("bot", "yes"), ("user", ""), ("", "one two"), ("user", "yes")]
    conversations = {key: [rng.choice(said) for _ in range(rng.choice([0, 1, 2, 3, 6]))] for key in range(-5, 150)}
    conversations |= {key: [said[0]] * 2 for key in range(200, 300)}  # a third of all are equal
    conversations[400] = [said[1]] * 500
    rows = [(key, turn, role or None, text or None, 1.5) for key, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth double")
    ids = spark.createDataFrame([(k,) for k in conversations], "conv_id long")
    assert nodes(conversation_trie.prefix_nodes(turns, ids, shard_turns)) == expected(conversations)


def test_turns_without_numbers_or_conversations(spark):
    texts.prepare(spark)
    rows = [(1, 2, "a", "last"), (1, None, "a", "first"), (1, 1, "b", "middle"), (None, 1, "a", "lost"), (2, 5, "a", "first"), (2, 6, "b", "middle"), (2, 6, "b", "middle")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    first, middle, last = ("a", "first"), ("b", "middle"), ("a", "last")
    assert nodes(conversation_trie.prefix_nodes(turns)) == expected({1: [first, middle, last], 2: [first, middle, middle]})
    assert conversation_trie.prefix_nodes(turns.where("conv_id > 9")).count() == 0


def test_arrays_hold_every_sequence_and_no_other():
    rng = np.random.default_rng(2)
    rows = [rng.integers(0, 40, rng.integers(0, 6)).tolist() for _ in range(3000)]
    base, check = conversation_trie.pack(np.array([t for r in rows for t in r], np.int64), np.cumsum([0, *map(len, rows)]))
    found = set()
    for row in rows:
        node = 0
        for turn in row:
            child = base[node] + turn
            assert check[child] == node
            node = child
            found.add(node)
    prefixes = {tuple(r[:d]) for r in rows for d in range(1, len(r) + 1)}
    assert len(found) == len(prefixes) == (check[1:] >= 0).sum()
