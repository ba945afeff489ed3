"""Runs are found whole, with their smallest period, and collapsed to one period."""

from __future__ import annotations

import random

import numpy as np

from quotelab.llm import jobs
from quotelab.llm.periodic_runs import find_runs, periodic_runs


def every_run(words):
    """All runs, by trying every period at every place."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            run = words[i : j + q]
            shorter = any(run[p:] == run[:-p] for p in range(1, q))
            if j > i and len(run) >= max(6, 4 * q) and not shorter:
                found.append((i, len(run), q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_against_every_period():
    """Made-up words with phrases that repeat, cut short and follow each other."""
    chance = random.Random(8)
    for _ in range(6_000):
        kinds = chance.choice([1, 2, 2, 3, 5])
        words = chance.choices(range(kinds), k=chance.randrange(40))
        phrase = chance.choices(range(kinds), k=chance.randrange(1, 14))
        words += phrase * chance.randrange(9) + phrase[: chance.randrange(len(phrase))] + words[:5]
        assert find_runs(np.array(words, np.int64)) == every_run(words), words


def test_long_run_is_found_once():
    words = np.tile(np.arange(50), 20_000)
    assert find_runs(words) == [(0, 1_000_000, 50)]


def test_documents(spark):
    """Runs don't cross documents; null, empty and repeated rows have their results."""
    rows = [(1, "a a a"), (2, "a\ta a\na  a a b"), (3, None), (4, ""), (2, "a\ta a\na  a a b"), (5, "x " + "p q " * 4 + "p")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "0 runs", "1 collapsed")
    found = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect())
    twice = (2, [(0, 6, 1)], "a b")
    assert found == [(1, [], "a a a"), twice, twice, (3, [], ""), (4, [], ""), (5, [(1, 9, 2)], "x p q")]
    assert periodic_runs(docs.limit(0)).collect() == []
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in jobs.run_digests(periodic_runs(docs)).collect()}
    assert best[5] == (1, 1, 9, 2, 4500) and best[3] == (0, None, None, None, None)
