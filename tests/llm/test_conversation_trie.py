"""The trie against one built turn by turn; all conversations are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from pricebars.llm import conversation_trie as ct

SCHEMA = "conv_id long, turn int, role string, text string, shard int"


def plain(conversations):
    """Nodes of a trie in which every prefix has its own entry."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children.get(node, [])),
                   leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, sorted(c for c in m if len(conversations[c]) == len(node)))).encode()).hexdigest())
                  for node, m in members.items())


def table(spark, conversations):
    rows = [(c, i, role, text, 5) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def random_conversations(n, seed=1, words="ab"):
    rng = random.Random(seed)
    return {7 * i % n: [(rng.choice("ux"), rng.choice(words) * rng.randint(1, 2)) for _ in range(rng.choice([1, 2, 3, 8]))]
            for i in range(n)}


@pytest.mark.parametrize("ranges", [1, 2, 13, 60])
@pytest.mark.parametrize("panel", [2, 64])
def test_against_plain_trie(spark, monkeypatch, ranges, panel):
    conversations = random_conversations(301)
    conversations |= {1000 + i: [("u", "a"), ("x", "bb")] for i in range(200)}  # copies, more than a range holds
    lists = ct.turn_lists(table(spark, conversations))
    split = type(lists).repartitionByRange
    monkeypatch.setattr(type(lists), "repartitionByRange", lambda df, *keys: split(df, ranges, *keys))
    monkeypatch.setattr(ct, "PANEL", panel)
    got = ct.prefix_trie(lists)
    assert sorted(map(tuple, got.collect()), key=lambda r: (*r[:2], r[2] or -1)) == plain(conversations)


def test_turnless_and_odd_rows(spark):
    rows = [(1, 2, "u", "x", 0), (1, None, None, None, 0), (1, 2, "u", "x", 0), (None, 1, "u", "x", 0)]
    lists = ct.turn_lists(spark.createDataFrame(rows, SCHEMA))
    more = lists.unionByName(spark.createDataFrame([(9, None), (8, [])], "conv_id long, turns array<struct<id:long,chars:long>>"))
    want = plain({1: [("", ""), ("u", "x"), ("u", "x")], 8: [], 9: []})
    assert sorted(map(tuple, ct.prefix_trie(more).collect()), key=str) == sorted(want, key=str)
    only = ct.prefix_trie(more.where("conv_id > 1")).collect()
    assert [tuple(r) for r in only] == plain({8: [], 9: []})
    assert ct.prefix_trie(lists.limit(0)).collect() == []


def test_very_long_conversation(spark):
    long = [("u", str(i % 7)) for i in range(3000)]
    conversations = {1: long, 2: long[:2900], 3: [("u", "0")], 4: long[:70] + [("u", "other")]}
    assert sorted(map(tuple, ct.prefix_trie(ct.turn_lists(table(spark, conversations))).collect()),
                  key=lambda r: (*r[:2], r[2] or -1)) == plain(conversations)


def test_rows_sort_like_lists():
    rng = np.random.default_rng(2)
    rows = [rng.integers(-2, 2, rng.integers(0, 9)).tolist() for _ in range(300)]
    size = np.array([len(r) for r in rows])
    order = ct.sort_rows(np.concatenate(rows).astype(np.int64), np.cumsum(size) - size, size, np.arange(300))
    assert order.tolist() == sorted(range(300), key=lambda i: (rows[i], i))
