"""The conversation trie against one that holds every beginning in a dictionary."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from armscope.llm import conversations
from armscope.llm.conversations import end_digests, prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, node int"


def plain_trie(paths):
    members, below = defaultdict(list), defaultdict(list)
    for conversation, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conversation)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, result = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in below[node]) or 1
        saved[node] = sum(saved[c] for c in below[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(paths[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest() if ends else None
        result.append((min(members[node]), len(node), parent, len(members[node]), len(below[node]), leaves[node], saved[node], digest))
    return sorted(result, key=str)


@pytest.mark.parametrize("shard", [3, 1024])
def test_against_all_beginnings(spark, monkeypatch, shard):
    monkeypatch.setattr(conversations, "SHARD", shard)
    pick = random.Random(shard)
    # Made-up turns; a few of them, so that many conversations begin alike.
    said = [("user", "hi"), ("user", "é"), ("assistant", "hi"), (None, None), ("", "long " * 3000)]
    paths = {c: [pick.choice(said) for _ in range(pick.randrange(6))] for c in range(-20, 60)}
    paths |= {c: [said[0]] * 4 for c in range(100, 140)} | {10**12: [said[1]] * 300}
    rows = [(c, None if k == 0 else k, *turn, 0) for c, path in paths.items() for k, turn in enumerate(path)]
    pick.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id bigint")
    trie = prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "no id", 0)], TURNS), ids)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]
    got = trie.nodes.join(end_digests(trie.ends), "node", "left").select(columns).collect()
    expected = plain_trie({c: [(r or "", t or "") for r, t in path] for c, path in paths.items()})
    assert sorted(map(tuple, got), key=str) == expected


def test_no_conversations(spark):
    trie = prefix_trie(spark.createDataFrame([], TURNS))
    assert trie.nodes.count() == trie.ends.count() == 0
