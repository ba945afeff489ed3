"""Repeated passages against a plain count of all windows. Texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from quotelab.llm import repeated_passages
from quotelab.llm.repeated_passages import WINDOW, FmIndex, remove_repeated


def plain(texts):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + WINDOW]) for w in split for i in range(len(w) - WINDOW + 1))
    out = []
    for words in split:
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            if seen[tuple(words[i : i + WINDOW])] > 1:
                gone.update(range(i, i + WINDOW))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((len(words), len(gone), kept))
    return out


def made_texts():
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "a\xa0b", "İx"]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared = [some(n) for n in (34, 35, 36, 60, 200)]
    texts = [None, "", " \t\n", "a b", "same " * 9000, "x y " * 90, " ".join(some(3000))]
    for _ in range(120):
        parts = [some(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            passage = list(rng.choice(shared))
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = "edited"
            parts += [passage, some(rng.randint(0, 40))]
        texts.append(rng.choice([" ", "\n"]).join(w for p in parts for w in p))
    return texts + texts[20:30] + [texts[40]] * 30


def test_index_counts_patterns():
    rng = np.random.default_rng(2)
    symbols = np.append(rng.integers(1, 6, 399), 0)
    index = FmIndex(symbols, np.ones(400, np.int64))
    start, length = rng.integers(0, 380, 300), rng.integers(1, 12, 300)
    whole = symbols.tolist()
    count = lambda p: sum(whole[i : i + len(p)] == p for i in range(400 - len(p) + 1))
    expected = [count(whole[s : s + n]) > 1 for s, n in zip(start, length)]
    assert index.repeated(symbols, start, length).tolist() == expected


def test_matches_a_count_of_all_windows(spark):
    texts = made_texts()
    rows = [(i if i % 9 else 7, t, "old", 3) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, size int")
    found = Counter(tuple(r) for r in remove_repeated(docs).collect())
    assert found == Counter((r[0], *p) for r, p in zip(rows, plain(texts)))
    assert remove_repeated(docs.limit(0)).count() == 0


def test_short_periodic_runs_repeat_within_one_document(spark):
    texts = []
    for length in range(34, 60):
        for period in (1, 2, 5, 12, 23):
            run = [f"p{length}x{period}y{i % period}" for i in range(length)]
            texts.append(" ".join(["ahead", *run, f"end{length}x{period}"]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in remove_repeated(docs).collect()}
    assert found == dict(enumerate(plain(texts)))


def test_crowded_anchors_split_into_windows():
    texts = made_texts()
    spans = repeated_passages.find_spans(texts)
    assert spans["size"].max() <= repeated_passages.SPAN
    assert spans["size"].sum() == sum(max(0, len((t or "").encode().split()) - WINDOW + 1) for t in texts)


def notices(count):
    """One made-up notice of 35 words, each time among other words."""
    notice = " ".join(f"notice{i}" for i in range(35))
    return [f"before{i} {notice} after{i} " + " ".join(f"rest{i}x{j}" for j in range(i % 40)) for i in range(count)]


def test_one_notice_in_many_documents(spark):
    texts = notices(900) + made_texts()[:40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for hot in (1, 100, 10_000):
        found = {r.doc_id: tuple(r)[1:] for r in remove_repeated(docs, hot=hot).collect()}
        assert found == dict(enumerate(plain(texts)))


def test_equal_windows_are_dealt_into_groups():
    """No group of windows that one index receives holds many more than ``hot`` rows."""
    texts = notices(5_000)
    spans = repeated_passages.find_spans(texts)
    crowd = Counter(spans["anchor"].tolist())
    asked = [[] for _ in texts]
    for text, start, size, anchor, content in zip(*(spans[n].tolist() for n in ("text", "start", "size", "anchor", "content"))):
        if crowd[anchor] > 1:
            asked[text].append({"start": start, "size": size, "anchor": anchor, "content": content, "copies": 1, "crowd": crowd[anchor]})
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts, "asked": asked})
    rows = Counter(k for b in repeated_passages._cut_out([batch], hot=200) for k in b.column("shard").to_pylist())
    assert max(rows.values()) < 400


def test_lone_window_finds_its_equals_in_other_groups():
    """Three equal windows: two in one group, one by itself, which the second search must match."""
    words = np.arange(35, dtype=np.uint32).tobytes()
    rows = {
        "shard": [1, 1, 2, 3], "later": [9, 9, 9, 8], "anchor": [5, 5, 5, 5], "content": [11, 12, 13, 14],
        "place": pa.array([0, 3, 0, 0], pa.int32()), "copies": [1, 1, 1, 1],
        "words": [words, words, words, words[::-1]], "mask": pa.nulls(4, pa.int64()),
    }
    batch = pa.RecordBatch.from_pydict(rows)
    for _ in range(2):
        found = pa.Table.from_batches(list(repeated_passages._search([batch]))).sort_by("shard")
        batch = found.combine_chunks().to_batches()[0]
    assert {(r["content"], r["mask"]) for r in found.to_pylist()} == {(11, 1), (12, 8), (13, 1)}
