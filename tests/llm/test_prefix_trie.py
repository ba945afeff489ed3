"""Shared beginnings against a plain version that lists every beginning, in one shard and in
many small ones."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelab.llm import prefix_trie
from quotelab.llm.prefix_trie import Minima, mark_turns, shared_beginnings


def every_beginning(conversations: dict[int, list[str]]):
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    ways = defaultdict(int)
    for node in members:
        ways[node[:-1]] += bool(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += ways[node] == 0
            saved[node[:d]] += (len(ids) - 1) * len(node[-1].encode()) if node else 0
    return {
        (ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), ways[node], leaves[node], saved[node],
         sha256(",".join(str(c) for c in ids if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, ids in members.items()
    }


@pytest.mark.parametrize("shard_turns", [5, 1_000_000])
def test_every_beginning(spark, monkeypatch, shard_turns):
    """Made-up turns with many repeats; a third of all conversations are equal."""
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    chance = random.Random(2)
    turns = {c: chance.choices(["a", "bé", "ccc", ""], k=chance.choice([1, 2, 3, 7])) for c in range(200)}
    turns |= {c: ["a", "bé"] for c in range(10_000, 10_100)}
    rows = [(c, i, "user", t) for c, said in turns.items() for i, t in enumerate(said)]
    marked = mark_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    turns[7] = []
    marked = marked.withColumn("turns", F.when(F.col("conv_id") != 7, F.col("turns")))
    assert {tuple(r) for r in shared_beginnings(marked).collect()} == every_beginning(turns)


def test_odd_rows(spark):
    """Null turns come first, null texts and roles are empty, rows without an id are left out."""
    schema = "conv_id long, turn int, role string, text string, name string, turns int"
    rows = [(1, 0, "u", "b"), (1, None, None, None), (2, 5, "u", "b"), (2, 1, "", ""), (None, 0, "u", "x")]
    marked = mark_turns(spark.createDataFrame([(*r, "", 0) for r in rows], schema))
    found = sorted((r.depth, r.conv_id, r.n_convs) for r in shared_beginnings(marked).collect())
    assert found == [(0, 1, 2), (1, 1, 2), (2, 1, 2)]
    assert shared_beginnings(marked.limit(0)).collect() == []


def test_searches_in_ranges():
    chance = np.random.default_rng(1)
    for size in (1, 2, 7, 64, 100):
        values = chance.integers(0, 20, size)
        start, end = chance.integers(0, size, 50), chance.integers(1, size + 1, 50)
        start, end = np.minimum(start, end - 1), end
        minima = Minima(values)
        assert minima.smallest(start, end).tolist() == [values[i:j].min() for i, j in zip(start, end)]
        bound = np.array([values[i:].min() + 1 for i in start])
        first = [i + int(np.flatnonzero(values[i:] < b)[0]) for i, b in zip(start, bound)]
        assert minima.first_below(start, bound).tolist() == first
