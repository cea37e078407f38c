"""The tree of common beginnings against one built from plain dictionaries."""

import hashlib
import random

import pytest

from ontime.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def _expected(conversations):
    members, ends = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
        ends.setdefault(turns, []).append(conv)
    out = []
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        parents = {m[:-1] for m in members if m}
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        ids = ",".join(map(str, sorted(ends.get(node, []))))
        children = [m for m in members if m and m[:-1] == node]
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(m not in parents for m in below)
        digest = hashlib.sha256(ids.encode()).hexdigest()
        out.append((min(convs), len(node), parent, len(convs), len(children), leaves, saved, digest))
    return sorted(out, key=repr)


def _nodes(spark, rows, members=(), **options):
    turns = prefix_trie.identified_turns(spark.createDataFrame(rows, SCHEMA))
    ids = spark.createDataFrame([(m,) for m in members], "conv_id long") if members else None
    return sorted(map(tuple, prefix_trie.prefix_nodes(turns, ids, **options).collect()), key=repr)


@pytest.mark.parametrize("block_bytes", [1, 600, 4 << 20])
def test_equals_a_plain_tree(spark, block_bytes):
    # Made-up conversations over few different turns, so that they share many beginnings; some are very long.
    rng = random.Random(1)
    turns = [("user", "hi"), ("assistant", "é🙂"), ("", ""), ("user", "x" * 50), ("user h", "i")]
    conversations = {c: tuple(rng.choices(turns, k=rng.choice([0, 1, 2, 3, 4, 6]))) for c in range(150)}
    conversations |= {c: conversations[7] for c in range(200, 240)}
    conversations |= {300: (turns[0],) * 90, 301: (turns[0],) * 70 + (turns[1],)}
    rows = [(c, k, r or None, t or None, "") for c, said in conversations.items() for k, (r, t) in enumerate(said)]
    assert _nodes(spark, rows, list(conversations), block_bytes=block_bytes) == _expected(conversations)


def test_null_turns_come_first_and_nameless_conversations_are_left_out(spark):
    rows = [(1, 1, "u", "b", ""), (1, None, "u", "a", ""), (2, 0, "u", "a", ""), (None, 0, "u", "z", "")]
    a, b = ("u", "a"), ("u", "b")
    assert _nodes(spark, rows) == _expected({1: (a, b), 2: (a,)})


def test_no_conversations(spark):
    assert _nodes(spark, []) == []


def test_nodes_grow_through_all_layouts():
    root = prefix_trie.Node(b"")
    keys = [bytes([b, 7, b]) for b in random.Random(2).sample(range(256), 256)]
    for row, key in enumerate(keys):
        prefix_trie.insert(root, key, row)
        assert all(root.child(k[0]).row == at for at, k in enumerate(keys[: row + 1]))
        assert all(root.child(k[0]) is None for k in keys[row + 1 :])
