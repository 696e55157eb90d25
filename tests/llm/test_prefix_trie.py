"""The prefix trie of made-up conversations against one built turn by turn."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from quire.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes = collections.defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv)
    rows = set()
    for node, members in nodes.items():
        below = [other for other in nodes if other[:len(node)] == node]
        leaves = [x for x in below if not any(len(y) > len(x) and y[:len(x)] == x for y in below)]
        saved = sum((len(nodes[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(conv) for conv in members if len(conversations[conv]) == len(node))
        rows.add((members[0], len(node), nodes[node[:-1]][0] if node else None, len(members),
                  sum(len(x) == len(node) + 1 for x in below), len(leaves), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("seed, partitions", [(1, 1), (2, 4), (3, 13)])
def test_trie_equals_plain_one(spark, seed, partitions):
    rng = random.Random(seed)
    said = [("user", "a"), ("user", ""), ("assistant", "éé"), ("a", "b"), ("ab", "")]
    talks = {conv: [rng.choice(said[:2 + conv % 4]) for _ in range(rng.choice((0, 1, 2, 3, 5)))]
             for conv in range(-3, 90)}
    talks |= {conv: [("user", "hello"), ("assistant", "hi")] for conv in range(200, 260)}  # copies
    talks |= {300: [said[i % 3] for i in range(50)], 301: [said[i % 3] for i in range(50)],
              302: [said[i % 3] for i in range(33)], 303: [said[i % 3] for i in range(48)] + [said[4]]}
    rows = [(conv, None if place == 0 else place, role or None, text or None)
            for conv, turns in talks.items() for place, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "belongs to nobody"))
    turns = spark.createDataFrame(rows, TURNS)
    every = spark.createDataFrame([(conv,) for conv in talks], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = prefix_trie.trie_digests(turns, every).select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            "ends_sha256").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    wanted = plain_trie(talks)
    assert len(found) == len(wanted) and set(map(tuple, found)) == wanted


def test_conversations_without_turns_and_empty_table(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.trie_digests(none).collect() == []
    nodes, ends = prefix_trie.prefix_trie(none, spark.createDataFrame([(4,), (2,)], "conv_id long"))
    assert [tuple(row) for row in nodes.collect()] == [(2, 0, None, 2, 0, 1, 0)]
    assert [i for row in ends.orderBy("part").collect() for i in row.members] == [2, 4]
