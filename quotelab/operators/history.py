"""The clean quote history: one quote per instrument and exchange minute.

Several collectors poll every instrument about twice a minute while exchange
times are whole minutes, so most minutes are stored more than once, often with
different prices. The history keeps the *first* quote of each
(isin, exchange_ts); all quotes without an exchange time collapse into one row
per instrument.

Plan: ``row_number() = 1`` over (isin, exchange_ts) is planned by Spark with a
partial window-group limit before the shuffle, so each map task forwards at
most one row per minute; a minute repeated by every collector, or the single
untimed group of a hot instrument, never gathers its copies in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelab.operators.joins import tracked_only
from quotelab.schemas import HISTORY_COLUMNS
from quotelab.sources.archive import typed_lines

ARCHIVE_ORDER = ("file_path", "line_no")
CAPTURE_ORDER = ("observed_ts", "seq")


def first_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """Keep the first row of each ``keys`` group in ``order`` (NULL keys form
    one group). Ties in ``order`` must not exist or not matter."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_per_minute(df: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """One row per (isin, exchange_ts), the first in ``order``."""
    return first_per_key(df, ["isin", "exchange_ts"], [F.col(c).asc() for c in order])


def tracked_lines(archive: DataFrame, instruments: DataFrame) -> DataFrame:
    """Typed archive lines of tracked instruments, copies kept."""
    return tracked_only(typed_lines(archive), instruments)


def archive_history(archive: DataFrame, instruments: DataFrame) -> DataFrame:
    """The clean history from the archive: tracked instruments only, the first
    line in (file_path, line_no) order per (isin, exchange_ts)."""
    return first_per_minute(tracked_lines(archive, instruments), ARCHIVE_ORDER).select(
        *HISTORY_COLUMNS
    )


def timed(history: DataFrame) -> DataFrame:
    """History rows that carry an exchange time."""
    return history.where(F.col("exchange_ts").isNotNull())


def chronological_order(history: DataFrame) -> DataFrame:
    """Number each instrument's history from 0 in exchange-time order, the
    untimed row last.

    A single window over an instrument would put its whole history in one
    task. Instead rows are numbered within (isin, UTC day), and each day's
    offset is the running total of earlier days' counts, computed on the small
    per-day count table.
    """
    base = history.withColumn(
        "_day", F.coalesce(F.to_date("exchange_ts"), F.lit("9999-12-31").cast("date"))
    )
    counts = base.groupBy("isin", "_day").agg(F.count(F.lit(1)).alias("_n"))
    w_days = Window.partitionBy("isin").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w_days), F.lit(0))).drop("_n")
    w_rows = Window.partitionBy("isin", "_day").orderBy(F.col("exchange_ts").asc_nulls_last())
    numbered = base.withColumn("_i", F.row_number().over(w_rows) - 1)
    return (
        numbered.join(offsets, ["isin", "_day"])
        .withColumn("position", (F.col("_offset") + F.col("_i")).cast("long"))
        .drop("_day", "_i", "_offset")
    )
