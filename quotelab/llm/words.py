"""Words of many texts at once, as 64-bit hashes, and bounded training samples."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An odd factor and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def byte_table(separators: bytes, lower: bool = False) -> np.ndarray:
    """What each byte counts as in a word; 0 for bytes that separate words."""
    table = np.arange(1, 257, dtype=np.uint64)
    if lower:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.cumprod(np.full(size, f, np.uint64), dtype=np.uint64) for f in (FACTOR, INVERSE)
    )


def word_hashes(
    texts: list[str | None], table: np.ndarray, prefixes: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and the place where each text's words begin
    (with the total as the last entry). A null text has no words.

    With ``prefixes``, each word has a row: its hash, then those of its first so many
    bytes, or 0 where it isn't longer.
    """
    raw = [(t or "").encode() for t in texts]
    values = table[np.frombuffer(b"\0".join([*raw, b""]), np.uint8)]
    # the byte after each text always separates
    after = np.cumsum([len(r) + 1 for r in raw]) - 1
    values[after] = 0
    up, down = _powers(1 << max(20, len(values).bit_length()))
    inside = values != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum(values * up[: len(values)], dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    columns = []
    for size in (0, *prefixes):
        last = np.minimum(starts + size, ends) if size else ends
        part = (sums[last - 1] - before) * down[starts] + np.uint64(size)
        part ^= part >> np.uint64(31)
        part *= np.uint64(0xBF58476D1CE4E5B9)
        part ^= part >> np.uint64(29)
        columns.append(np.where(last < ends, part, np.uint64(0)) if size else part)
    hashes = np.stack(columns, 1) if prefixes else columns[0]
    return hashes, np.concatenate(([0], np.searchsorted(starts, after)))


def bounded_sample(rows: DataFrame, per_value: int, value: str) -> DataFrame:
    """About ``per_value`` rows for each non-null value of a column with few values, and
    never more than twice as many in all. Which rows are chosen follows from a hash of
    their content."""
    counts = rows.where(F.col(value).isNotNull()).groupBy(value).count().collect()
    if not counts:
        return rows.limit(0)
    share = F.coalesce(
        *[F.when(F.col(value) == c[value], F.lit(min(1.0, per_value / c["count"]))) for c in counts]
    )
    place = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 30)) / F.lit(1 << 30)
    return rows.where(place < share).limit(2 * per_value * len(counts))


def run_hashes(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """A hash of each run of words, given by its first word and its length."""
    up, down = _powers(1 << max(20, len(hashes).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64)))
    out = (sums[starts + lengths] - sums[starts]) * down[starts]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))
