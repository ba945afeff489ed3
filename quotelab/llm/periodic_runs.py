"""Stretches of text that repeat one phrase over and over.

A run is a stretch of consecutive words in which words ``period`` apart are identical,
at least ``REPEATS`` periods and ``LEAST`` words long. Runs are found by seed and extend.
Lags from 2**j up to 2**(j + 1) - 1 are searched together: a run with such a period
agrees with itself, shifted by the period, on at least 3 * 2**j words. All stretches of
that many words are indexed, and each pair of neighbouring occurrences in one document is
a seed on the diagonal of its lag. A table of how far each lag's diagonal has been covered
keeps a stretch from being extended twice.

As an indexed stretch is no shorter than the period, its next occurrence inside a run is
exactly one period away. So neighbouring occurrences suffice, however often a phrase
repeats, and the lag found is the smallest period.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

LEAST = 6
REPEATS = 4
#: Texts handled at once.
ROWS = 500

Run = tuple[int, int, int]


def seeds(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Places and lags of neighbouring equal stretches, by rising place within each lag.

    ``words`` are numbers from 0 that are equal for equal words of one document and
    differ between documents.
    """
    place = np.arange(len(words) - 2)
    pairs = _numbered(words[:-1], words[1:])
    grams = _numbered(pairs[:-1], words[2:])  # three words each
    size = 3
    while len(place):
        order = np.argsort(grams, kind="stable")
        same = grams[order[1:]] == grams[order[:-1]]
        earlier, later = order[:-1][same], order[1:][same]
        lag = place[later] - place[earlier]
        fits = (lag >= size // 3) & (lag < 2 * (size // 3))
        found = place[earlier[fits]]
        by_place = np.argsort(found)
        yield from zip(found[by_place].tolist(), lag[fits][by_place].tolist())
        # longer stretches can only be equal where both of their halves have equals
        twice = np.zeros(len(place), bool)
        twice[earlier] = twice[later] = True
        place, grams = place[twice], grams[twice]
        second = np.searchsorted(place, place + size)
        whole = second < len(place)
        whole[whole] = place[second[whole]] == place[whole] + size
        grams = _numbered(grams[whole], grams[second[whole]])
        place = place[whole]
        size *= 2


def _numbered(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A number for each pair, the same for equal pairs only."""
    if not len(a):
        return np.zeros(0, np.int64)
    if (int(a.max()) + 1) * (int(b.max()) + 1) >= 1 << 62:
        a, b = (np.unique(x, return_inverse=True)[1] for x in (a, b))
    return a * (int(b.max()) + 1) + b


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs as (first word, length, period), by first word, then period."""
    runs = []
    covered: dict[int, int] = {}
    for place, lag in seeds(words) if len(words) >= LEAST else ():
        if place < covered.get(lag, 0):
            continue
        start = place
        while start and words[start - 1] == words[start - 1 + lag]:
            start -= 1
        end = place + lag
        for step in range(6, 62):  # compare ever longer blocks
            block = words[end : end + (1 << step)]
            differs = np.flatnonzero(block != words[end - lag : end - lag + len(block)])
            if len(differs) or not len(block):
                end += int(differs[0]) if len(differs) else 0
                break
            end += len(block)
        covered[lag] = end - lag
        if end - start >= max(LEAST, REPEATS * lag):
            runs.append((start, end - start, lag))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS):
            batch = whole.slice(at, ROWS)
            split = [(t or "").encode().split() for t in batch.column(1).to_pylist()]
            codes: list[int] = []
            for words in split:
                numbers: dict[bytes, int] = {}
                base = len(codes)
                codes += [base + numbers.setdefault(w, len(numbers)) for w in words]
            runs = find_runs(np.array(codes, np.int64))
            bounds = np.cumsum([0, *map(len, split)])
            owner = np.searchsorted(bounds, [r[0] for r in runs], side="right") - 1
            per_text: list[list[dict[str, int]]] = [[] for _ in split]
            rest = np.zeros(len(codes) + 1, np.int64)
            for text, (start, length, period) in zip(owner.tolist(), runs):
                first = start - int(bounds[text])
                per_text[text].append({"start": first, "length": length, "period": period})
                rest[start + period] += 1
                rest[start + length] -= 1
            keep = np.cumsum(rest) == 0
            kept = [
                b" ".join(compress(words, keep[i:j].tolist())).decode() if found else b" ".join(words).decode()
                for words, found, i, j in zip(split, per_text, bounds.tolist(), bounds[1:].tolist())
            ]
            kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(per_text, kind), pa.array(kept, pa.string())],
                names=["doc_id", "runs", "collapsed"],
            )


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every document.

    ``runs`` is an array of (``start``, ``length``, ``period``) in words from 0, by start,
    then period; each is as long as it can be and has the smallest period.
    ``collapsed`` is the text with one period of each run, its words joined by single
    spaces. Words are separated by ASCII white space. Null and empty texts have no runs
    and collapse to an empty text. Repeated rows each give a row.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        _find,
        f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )
