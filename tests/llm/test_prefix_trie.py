"""The prefix trie of conversations against one built from whole texts."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from parcelkit.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = sum(saved[child] for child in children[node]) + (len(members[node]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        counts = len(members[node]), len(children[node]), leaves[node], saved[node]
        rows.add((min(members[node]), len(node), parent, *counts, sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("partitions", [1, 23])
def test_shared_openings(spark, partitions):
    """Made-up chats: a third of them equal, many with a common opening, some without a turn."""
    chance = random.Random(3)
    chats = {c: [(chance.choice("ua"), f"turn {chance.randrange(3)} x") for _ in range(chance.randrange(6))] for c in range(400)}
    chats |= {c: [("u", "hello  there"), ("a", "")] for c in range(400, 600)}
    rows = [(c, n, *turn, "extra") for c, turns in chats.items() for n, turn in enumerate(turns)]
    chance.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == expected(chats)


def test_odd_turns(spark):
    long_text = "word " * 50_000
    rows = [(1, 2, "u", "b", ""), (1, None, None, None, ""), (2, None, "", "", ""), (2, 7, "u", "b", ""), (2, 7, "u", "b", ""), (None, 1, "u", "b", ""), (-3, 0, "u", long_text, None)]
    turns = spark.createDataFrame(rows, TURNS)
    chats = {1: [("", ""), ("u", "b")], 2: [("", ""), ("u", "b"), ("u", "b")], -3: [("u", long_text)]}
    assert set(map(tuple, prefix_trie(turns).collect())) == expected(chats)
    assert prefix_trie(turns.limit(0)).count() == 0


def test_role_and_text_are_told_apart(spark):
    turns = spark.createDataFrame([(1, 0, "ab", "c", ""), (2, 0, "a", "bc", "")], TURNS)
    assert prefix_trie(turns).where("depth = 1").count() == 2
