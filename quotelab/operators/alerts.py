"""Stretches in which an instrument's spread is unusually wide."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelab.sources.batches import DAY

#: A quote is wide when its spread exceeds this many times the usual one.
WIDE = 2.0


def usual_spreads(daily: DataFrame) -> DataFrame:
    """``usual_spread_pct`` for each instrument and day with quotes: the mean spread of its
    nearest earlier day with quotes, which ``usual_day`` names. Both are null for the first.

    ``daily`` has isin, ex_date and spread_pct_mean."""
    before = Window.partitionBy("isin").orderBy(DAY)
    return daily.where("spread_pct_mean is not null").select(
        "isin",
        DAY,
        F.lag("spread_pct_mean").over(before).alias("usual_spread_pct"),
        F.lag(DAY).over(before).alias("usual_day"),
    )


def wide_runs(history: DataFrame, usual: DataFrame) -> DataFrame:
    """The longest unbroken runs of wide quotes of one instrument within one day.

    ``history`` is clean and has ``ex_date``. A day has at most one quote a minute, so the
    window over it stays small."""
    quotes = history.where("exchange_ts is not null and spread_pct is not null").join(usual, ["isin", DAY])
    wide = F.coalesce(F.col("spread_pct") > WIDE * F.col("usual_spread_pct") + 1e-9, F.lit(False))
    in_order = Window.partitionBy("isin", DAY).orderBy("exchange_ts")
    # quotes of one run have the same number of other quotes before them
    runs = quotes.withColumn("wide", wide).withColumn("others", F.count_if(~F.col("wide")).over(in_order))
    return runs.where("wide").groupBy("isin", DAY, "others").agg(
        F.min("exchange_ts").alias("start_ts"),
        F.max("exchange_ts").alias("end_ts"),
        F.count("*").alias("n_quotes"),
        F.max("spread_pct").alias("peak_spread_pct"),
        F.max("usual_spread_pct").alias("usual_spread_pct"),
    ).drop("others")
