"""Reproducible shuffling of a table into shards of equal row counts.

Rows are numbered 0 to N-1 by their content, a Feistel network with cycle walking
permutes the numbers, and the permuted number alone gives the row's shard and its
slot in the shard. The result depends on the rows, the seed and the shard count
only, never on files, partitions or task order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
#: Rows are numbered in this many hash buckets; the offsets table has one row for each.
BUCKETS = 8192
#: Repeated rows are written out from ranges of at most this many numbers.
RANGE = 65536


def _mix(values: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit integer hash of each value (the splitmix64 finaliser)."""
    x = values + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _round_keys(seed: int) -> list[int]:
    return [int(k) for k in _mix(np.arange(1, ROUNDS + 1, dtype=np.uint64), seed % 2**64)]


def _half_bits(total: int) -> int:
    """Half the width of the smallest even-width domain that holds ``total`` numbers."""
    return max(1, (max(total - 1, 1).bit_length() + 1) // 2)


def _walk(numbers: np.ndarray, total: int, step) -> np.ndarray:
    """Apply ``step`` to each number until it lands below ``total`` (cycle walking)."""
    out = numbers.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        out[outside] = step(out[outside])
        outside = outside[out[outside] >= total]
    return out.astype(np.int64)


def permute(numbers: np.ndarray, total: int, seed: int) -> np.ndarray:
    """Where each row number goes in the shuffled order of ``total`` rows."""
    half = np.uint64(_half_bits(total))
    mask = np.uint64((1 << int(half)) - 1)

    def step(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for key in _round_keys(seed):
            left, right = right, left ^ (_mix(right, key) & mask)
        return (left << half) | right

    return _walk(numbers, total, step)


def restore(positions: np.ndarray, total: int, seed: int) -> np.ndarray:
    """The row number that stands at each shuffled position (inverse of :func:`permute`)."""
    half = np.uint64(_half_bits(total))
    mask = np.uint64((1 << int(half)) - 1)

    def step(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for key in reversed(_round_keys(seed)):
            left, right = right ^ (_mix(left, key) & mask), left
        return (left << half) | right

    return _walk(positions, total, step)


def _column_names(df: DataFrame) -> list[str]:
    return [f"column_{i}" for i in range(len(df.columns))]


def number_rows(df: DataFrame) -> DataFrame:
    """The columns of ``df`` as ``column_0``, ``column_1`` and so on, so that no name
    clashes, with ``number`` (0 to N-1) and ``total`` (N).

    The order is that of a hash of the row, then the row itself. Equal rows are
    counted before the shuffle and take consecutive numbers, so a row that occurs
    very often doesn't gather in one task. Columns must be of types that can be
    grouped (no maps).
    """
    names = _column_names(df)
    rows = (
        df.toDF(*names)
        .groupBy(*names)
        .agg(F.count("*").alias("copies"))
        .withColumn("order", F.xxhash64(*names))
        .withColumn("bucket", F.pmod("order", F.lit(BUCKETS)))
    )
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        rows.groupBy("bucket")
        .agg(F.sum("copies").alias("rows"))
        .select(
            "bucket",
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"),
            F.sum("rows").over(everything).alias("total"),
        )
    )
    earlier = (
        Window.partitionBy("bucket")
        .orderBy("order", *names)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = rows.withColumn("first", F.coalesce(F.sum("copies").over(earlier), F.lit(0))).join(
        F.broadcast(offsets), "bucket"  # BUCKETS rows at most
    )
    first = F.col("offset") + F.col("first")
    return (
        placed.select(*names, "total", first.alias("first"), (first + F.col("copies") - 1).alias("last"))
        .withColumn("start", F.explode(F.sequence("first", "last", F.lit(RANGE))))
        .select(
            *names,
            "total",
            F.explode(
                F.sequence("start", F.least("last", F.col("start") + F.lit(RANGE - 1)))
            ).alias("number"),
        )
    )


def shard_rows(df: DataFrame, shards: int, seed: int = 20) -> DataFrame:
    """The rows of ``df`` with ``shard`` (0 to ``shards``-1) and ``slot`` (gapless from 0).

    Shards differ by one row at most. A column already named ``shard`` or ``slot``
    is replaced. Rows equal in every column are interchangeable. An empty table
    gives an empty result. Pass the columns needed to find a row again rather
    than long texts: all columns given are shuffled.
    """

    @F.pandas_udf("long")
    def position(number: pd.Series, total: pd.Series) -> pd.Series:
        if not len(number):
            return number
        return pd.Series(permute(number.to_numpy(), int(total.iloc[0]), seed))

    placed = number_rows(df).withColumn("position", position("number", "total"))
    kept = [
        F.col(place).alias(name)
        for place, name in zip(_column_names(df), df.columns)
        if name not in ("shard", "slot")
    ]
    return placed.select(
        *kept,
        F.pmod("position", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("position") / F.lit(shards)).cast("long").alias("slot"),
    )
