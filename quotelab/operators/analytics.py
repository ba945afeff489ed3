"""Time-ordered analytics over the clean history: trailing means, jumps
between consecutive quotes, extreme minutes and price consistency.

Ordered computations never use a window over a whole instrument, which would
put a hot instrument's entire history in one task. They run per
(isin, UTC day) and carry what crosses the day boundary explicitly:

- the trailing mean copies the last ``window`` of each day into the next day
  as context rows;
- "previous quote" looks up the last quote of the nearest earlier day from a
  small per-day table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelab.functions.timefmt import seconds_between
from quotelab.operators.history import timed

_MINUTE_MICROS = 60_000_000
_DAY_MICROS = 86_400_000_000


def rolling_spread_mean(history: DataFrame, minutes: int = 30) -> DataFrame:
    """Mean and count of the non-null spreads over the same instrument's rows
    with exchange_ts in (t - minutes, t], beside every timed row."""
    span = minutes * _MINUTE_MICROS
    if span > _DAY_MICROS:
        raise ValueError("trailing windows longer than a day are not supported")
    rows = timed(history).select("isin", "exchange_ts", "spread_pct")
    micros = F.unix_micros("exchange_ts")
    day = F.floor(micros / F.lit(_DAY_MICROS))
    into_next = micros >= (day + 1) * F.lit(_DAY_MICROS) - F.lit(span)
    # Each row is its own day's point and, near midnight, context for the next day.
    tagged = rows.withColumn("_t", micros).withColumn(
        "_b",
        F.explode(
            F.when(
                into_next,
                F.array(
                    F.struct(day.alias("day"), F.lit(False).alias("ctx")),
                    F.struct((day + 1).alias("day"), F.lit(True).alias("ctx")),
                ),
            ).otherwise(F.array(F.struct(day.alias("day"), F.lit(False).alias("ctx"))))
        ),
    )
    w = Window.partitionBy("isin", F.col("_b.day")).orderBy("_t").rangeBetween(-(span - 1), 0)
    return (
        tagged.withColumn("window_mean", F.avg(F.col("spread_pct")).over(w))
        .withColumn("window_n", F.count(F.col("spread_pct")).over(w))
        .where(~F.col("_b.ctx"))
        .select("isin", "exchange_ts", "spread_pct", "window_mean", "window_n")
    )


def _with_previous(rows: DataFrame, value: str) -> DataFrame:
    """Add prev_ts and prev_<value> from the preceding row of the same isin in
    exchange_ts order (exchange_ts is unique within an isin)."""
    day_col = F.to_date("exchange_ts")
    rows = rows.withColumn("_day", day_col)
    w = Window.partitionBy("isin", "_day").orderBy("exchange_ts")
    prev_in_day = F.lag(F.struct(F.col("exchange_ts").alias("ts"), F.col(value).alias("v"))).over(w)
    rows = rows.withColumn("_prev", prev_in_day)
    last_of_day = rows.groupBy("isin", "_day").agg(
        F.max(F.struct(F.col("exchange_ts").alias("ts"), F.col(value).alias("v"))).alias("_last")
    )
    w_days = Window.partitionBy("isin").orderBy("_day")
    carry = (
        last_of_day.select("isin", "_day", F.lag("_last").over(w_days).alias("_carry"))
    )
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return (
        rows.join(carry, ["isin", "_day"], "left")
        .withColumn("prev_ts", prev["ts"])
        .withColumn(f"prev_{value}", prev["v"])
        .drop("_day", "_prev", "_carry")
    )


def price_jumps(history: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Quotes whose unrounded midpoint moved by more than ``threshold`` from
    the instrument's previous two-sided timed quote."""
    rows = timed(history).where(F.col("bid").isNotNull() & F.col("ask").isNotNull())
    rows = rows.select("isin", "exchange_ts", ((F.col("bid") + F.col("ask")) / 2).alias("mid"))
    with_prev = _with_previous(rows, "mid")
    change = F.col("mid") / F.col("prev_mid") - 1
    return (
        with_prev.where(F.col("prev_mid").isNotNull() & (F.col("prev_mid") != 0))
        .where(F.abs(change) > threshold)
        .select(
            "isin",
            "exchange_ts",
            "prev_ts",
            "prev_mid",
            "mid",
            change.alias("change"),
            seconds_between(F.col("prev_ts"), F.col("exchange_ts")).alias("gap_s"),
        )
    )


def widest_spread_minutes(history: DataFrame, top: int = 20) -> DataFrame:
    """Each instrument's ``top`` widest-spread minutes, ties by earlier time.

    ``row_number() <= top`` is planned with a partial limit before the shuffle,
    so each task forwards at most ``top`` rows per instrument."""
    rows = timed(history).where(F.col("spread_pct").isNotNull())
    w = Window.partitionBy("isin").orderBy(F.col("spread_pct").desc(), F.col("exchange_ts").asc())
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select(
            "isin",
            F.col("rank").cast("int").alias("rank"),
            "exchange_ts",
            "spread_pct",
            "bid",
            "ask",
            "observed_ts",
        )
    )


def last_outside_quote(history: DataFrame) -> DataFrame:
    """Quotes whose last price lies outside [bid, ask]; crossed quotes have no
    range and are skipped."""
    rows = history.where(
        F.col("bid").isNotNull()
        & F.col("ask").isNotNull()
        & F.col("last").isNotNull()
        & (F.col("bid") <= F.col("ask"))
    )
    side = F.when(F.col("last") < F.col("bid"), F.lit("below")).when(
        F.col("last") > F.col("ask"), F.lit("above")
    )
    return rows.withColumn("side", side).where(F.col("side").isNotNull()).select(
        "isin", "exchange_ts", "bid", "ask", "last", "side"
    )
