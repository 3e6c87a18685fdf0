"""The prefix trie against a dictionary of all openings, and its radix tree against Python's own sets."""

import hashlib
import random

import pytest

from chargelake.llm.prefix_trie import TreeNode, place_for, prefix_trie, subtree_order

TURNS = "conv_id long, turn long, role string, text string, place int, n int, key string"
SHOWN = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]


def openings(conversations):
    """The expected rows; ``conversations`` maps ids to lists of (role, text)."""
    members = {}
    for conv_id, told in conversations.items():
        for depth in range(len(told) + 1):
            members.setdefault(tuple(told[:depth]), []).append(conv_id)
    rows = []
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        rows.append((min(own), len(path), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("partitions", [1, 7])
def test_trie_of_made_up_conversations(spark, partitions):
    draw = random.Random(partitions)
    # Turns made up for the test: few different ones, so that many conversations begin alike.
    texts = [None, "", "a", "b c", "日本", "x" * 300, *map(str, range(60))]
    told, rows = {}, []
    for conv_id in [*range(-3, 150), 5000, 6000]:
        kinds = texts if draw.random() < 0.5 else texts[:5]
        turns = [(draw.choice(["user", "user", None]), draw.choice(kinds)) for _ in range(draw.choice([1, 2, 3, 3, 9]))]
        if conv_id % 3 == 0:
            turns = [("user", "hello"), ("assistant", "hi")]
        told[conv_id] = [(role or "", text or "") for role, text in turns]
        rows += [(conv_id, i or None, role, text, 1, 2, "k") for i, (role, text) in enumerate(turns)]
    told[7777] = []
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in told], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else small tables are sorted in one task
    try:
        got = prefix_trie(spark.createDataFrame(rows, TURNS), ids)
        assert got.columns == SHOWN
        assert sorted((tuple(r) for r in got.collect()), key=str) == openings(told)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])


def test_trie_of_no_and_of_repeated_rows(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
    rows = [(1, 0, "user", "a", 0, 0, "")] * 2 + [(None, 0, "user", "a", 0, 0, ""), (2, 0, "user", "a", 0, 0, "")]
    got = sorted((tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect()), key=str)
    assert got == openings({1: [("user", "a")] * 2, 2: [("user", "a")]})


def test_copies_of_one_conversation_are_joined_in_order(spark):
    rows = spark.range(-50, 5000).selectExpr("id as conv_id", "0L as turn", "'user' as role", "'same' as text")
    leaf = prefix_trie(rows).where("depth = 1").collect()
    expected = hashlib.sha256(",".join(map(str, range(-50, 5000))).encode()).hexdigest()
    assert [(r.conv_id, r.n_convs, r.ends_sha256) for r in leaf] == [(-50, 5050, expected)]


@pytest.mark.parametrize("width", [3, 20, 60, 256])
def test_tree_nodes_grow(width):
    draw, root = random.Random(width), TreeNode(b"")
    keys = {bytes(draw.randrange(width) for _ in range(draw.randint(0, 3))) for _ in range(2000)}
    for key in keys:
        place_for(root, key).n = 1
    assert all(place_for(root, key).n == 1 for key in keys)
    assert sum(node.n for node, _ in subtree_order(root)) == len(keys)
