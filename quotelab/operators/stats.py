"""Spread statistics over a clean history.

Every aggregate here is a plain ``groupBy().agg()``: Spark computes partial
aggregates before the shuffle, so a hot instrument costs one partial row per
task and group, whatever its volume. Statistics are left unrounded unless the
report defines a rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.functions.timefmt import iso_weekday, local_wall, seconds_between, utc_summary_text
from quotelab.operators.history import timed


def _spread_aggs(with_std: bool = True) -> list[Column]:
    aggs = [
        F.avg(F.col("spread_pct")).alias("spread_pct_mean"),
        F.min(F.col("spread_pct")).alias("spread_pct_min"),
        F.max(F.col("spread_pct")).alias("spread_pct_max"),
    ]
    if with_std:
        aggs.append(F.stddev_samp(F.col("spread_pct")).alias("spread_pct_std"))
    aggs.append(F.count(F.col("spread_pct")).alias("n_observations"))
    return aggs


def hourly_stats(history: DataFrame) -> DataFrame:
    """Per isin and UTC hour of day, pooled over all days: mean, min, max,
    sample deviation and count of the non-null relative spreads."""
    return (
        timed(history)
        .groupBy("isin", F.hour("exchange_ts").cast("int").alias("hour"))
        .agg(*_spread_aggs())
    )


def daily_stats(history: DataFrame) -> DataFrame:
    """Per isin and UTC date: mean, min, max and count (no deviation)."""
    return (
        timed(history)
        .groupBy("isin", F.to_date("exchange_ts").alias("date"))
        .agg(*_spread_aggs(with_std=False))
    )


def summary_stats(history: DataFrame) -> DataFrame:
    """Per isin over its whole history, the untimed row included: rounded
    spread statistics, the number of history rows and the first and last
    exchange time as text."""
    return history.groupBy("isin").agg(
        F.round(F.avg(F.col("spread_pct")), 4).alias("spread_pct_mean"),
        F.round(F.min(F.col("spread_pct")), 4).alias("spread_pct_min"),
        F.round(F.max(F.col("spread_pct")), 4).alias("spread_pct_max"),
        F.round(F.stddev_samp(F.col("spread_pct")), 4).alias("spread_pct_std"),
        F.round(F.avg("spread_abs"), 6).alias("spread_abs_mean"),
        F.count(F.lit(1)).alias("n_observations"),
        utc_summary_text(F.min("exchange_ts")).alias("date_start"),
        utc_summary_text(F.max("exchange_ts")).alias("date_end"),
    )


def with_local_time(history: DataFrame, tz_col: str = "tz") -> DataFrame:
    """Add ``local_ts``: exchange_ts as wall time in the instrument's zone."""
    return history.withColumn("local_ts", local_wall(F.col("exchange_ts"), F.col(tz_col)))


def local_hourly_stats(history_tz: DataFrame) -> DataFrame:
    """As :func:`hourly_stats`, with the hour taken in the venue's zone.
    Input carries ``tz``."""
    return (
        with_local_time(timed(history_tz))
        .groupBy("isin", F.hour("local_ts").cast("int").alias("hour"))
        .agg(*_spread_aggs())
    )


def local_daily_stats(history_tz: DataFrame) -> DataFrame:
    """Per isin and venue-local date, with the first and last exchange time."""
    return (
        with_local_time(timed(history_tz))
        .groupBy("isin", F.to_date("local_ts").alias("date"))
        .agg(
            *_spread_aggs(with_std=False),
            F.min("exchange_ts").alias("first_ts"),
            F.max("exchange_ts").alias("last_ts"),
        )
    )


def weekday_hour_profile(history_tz: DataFrame) -> DataFrame:
    """Mean spread per isin, venue-local weekday (1 = Monday) and hour."""
    rows = with_local_time(timed(history_tz).where(F.col("spread_pct").isNotNull()))
    return rows.groupBy(
        "isin",
        iso_weekday(F.col("local_ts")).alias("weekday"),
        F.hour("local_ts").cast("int").alias("hour"),
    ).agg(F.avg(F.col("spread_pct")).alias("spread_pct_mean"), F.count(F.col("spread_pct")).alias("n_observations"))


def spread_rollup(history_mic: DataFrame) -> DataFrame:
    """Mean spread and counts for every level of (mic, isin, UTC month):
    level 3 is the full key, 2 per instrument, 1 per venue, 0 overall.
    Subtotal means are over rows, not means of means."""
    rows = timed(history_mic).where(F.col("spread_pct").isNotNull())
    rows = rows.withColumn("month", F.trunc(F.to_date("exchange_ts"), "month"))
    out = rows.rollup("mic", "isin", "month").agg(
        F.grouping_id().alias("_gid"),
        F.avg(F.col("spread_pct")).alias("spread_pct_mean"),
        F.count(F.col("spread_pct")).alias("n_observations"),
    )
    level = (
        F.lit(3)
        - F.col("_gid").bitwiseAND(1).cast("int")
        - F.shiftright("_gid", 1).bitwiseAND(1).cast("int")
        - F.shiftright("_gid", 2).bitwiseAND(1).cast("int")
    )
    return out.select(
        level.cast("int").alias("level"), "mic", "isin", "month", "spread_pct_mean", "n_observations"
    )


def venue_hourly_stats(history_tz: DataFrame) -> DataFrame:
    """Spreads by venue and local hour, pooling the venue's instruments, with
    the median of the per-instrument means."""
    rows = with_local_time(timed(history_tz).where(F.col("spread_pct").isNotNull()))
    per_isin = rows.groupBy("mic", F.hour("local_ts").cast("int").alias("local_hour"), "isin").agg(
        F.sum(F.col("spread_pct")).alias("_sum"), F.count(F.col("spread_pct")).alias("_n")
    )
    return per_isin.groupBy("mic", "local_hour").agg(
        F.count("isin").alias("n_instruments"),
        F.sum("_n").alias("n_observations"),
        (F.sum("_sum") / F.sum("_n")).alias("spread_pct_mean"),
        F.median(F.col("_sum") / F.col("_n")).alias("spread_pct_median_of_means"),
    )


def crossed_locked_quotes(history: DataFrame) -> DataFrame:
    """Locked (ask = bid) and crossed (ask < bid) quotes per isin and UTC day."""
    locked = F.col("ask") == F.col("bid")
    crossed = F.col("ask") < F.col("bid")
    out = (
        timed(history)
        .groupBy("isin", F.to_date("exchange_ts").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("n_quotes"),
            F.count(F.when(locked, 1)).alias("n_locked"),
            F.count(F.when(crossed, 1)).alias("n_crossed"),
        )
    )
    return out.withColumn("crossed_share", F.col("n_crossed") / F.col("n_quotes"))


def capture_latency_stats(history: DataFrame) -> DataFrame:
    """How far capture time trails the exchange time, per isin and UTC day."""
    rows = timed(history).where(F.col("observed_ts").isNotNull())
    rows = rows.withColumn("lag_s", seconds_between(F.col("exchange_ts"), F.col("observed_ts")))
    return rows.groupBy("isin", F.to_date("exchange_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lag_s").alias("lag_min"),
        F.avg("lag_s").alias("lag_mean"),
        F.max("lag_s").alias("lag_max"),
        F.count(F.when(F.col("lag_s") > 120, 1)).alias("n_over_120"),
    )


def exact_daily_median(history: DataFrame) -> DataFrame:
    """Exact interpolated quartiles of the spread per isin and UTC day.

    Spark's exact percentile keeps a value -> count map per group, so memory
    follows the distinct spreads of one instrument-day, not its row count.
    """
    rows = timed(history).where(F.col("spread_pct").isNotNull())
    out = rows.groupBy("isin", F.to_date("exchange_ts").alias("date")).agg(
        F.count(F.col("spread_pct")).alias("n"),
        F.percentile(F.col("spread_pct"), [0.25, 0.5, 0.75]).alias("_q"),
    )
    return out.select(
        "isin",
        "date",
        "n",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("p75"),
    )


def approx_spread_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5/25/50/75/95th percentiles per isin and UTC hour.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy), so it scales to any history; with n below ``accuracy`` the
    ranks are exact.
    """
    rows = timed(history).where(F.col("spread_pct").isNotNull())
    out = rows.groupBy("isin", F.hour("exchange_ts").cast("int").alias("hour")).agg(
        F.count(F.col("spread_pct")).alias("n"),
        F.percentile_approx(F.col("spread_pct"), [0.05, 0.25, 0.5, 0.75, 0.95], accuracy).alias("_q"),
    )
    return out.select(
        "isin",
        "hour",
        "n",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p05", "p25", "p50", "p75", "p95"])],
    )


def session_phase_stats(rows_with_session: DataFrame, edge_minutes: int = 30) -> DataFrame:
    """Spread near the open, in the core session and near the close.

    Input: history rows with market_open and market_close of the session the
    capture fell in."""
    edge = F.expr(f"INTERVAL {int(edge_minutes)} MINUTES")
    phase = (
        F.when(F.col("observed_ts") < F.col("market_open") + edge, F.lit("open"))
        .when(F.col("observed_ts") > F.col("market_close") - edge, F.lit("close"))
        .otherwise(F.lit("core"))
    )
    return (
        rows_with_session.withColumn("phase", phase)
        .groupBy("isin", "phase")
        .agg(
            F.count(F.col("spread_pct")).alias("n_observations"),
            F.avg(F.col("spread_pct")).alias("spread_pct_mean"),
            F.max(F.col("spread_pct")).alias("spread_pct_max"),
        )
    )
