"""What spreads cost an investor: the price of each trade, and cheaper funds that move alike."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelab.functions.timefmt import seconds_between
from quotelab.session import cut_lineage


def trade_costs(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add to each trade (isin, trade_ts, amount) its instrument's latest quote at that time
    and half of its spread as ``cost``; all null if there is no earlier quote.

    ``quotes`` have isin, exchange_ts and spread_pct, one per exchange time. They are
    gathered by hour, beside the latest quote before that hour. A trade then meets one row,
    so many trades in one instrument are split like any skewed join."""
    quote = F.struct(F.col("exchange_ts").alias("ts"), "spread_pct")
    held = quotes.groupBy("isin", F.date_trunc("hour", "exchange_ts").alias("_hour")).agg(F.collect_list(quote).alias("_quotes"))
    timed = trades.withColumn("_hour", F.date_trunc("hour", "trade_ts"))
    earlier = Window.partitionBy("isin").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        timed.select("isin", "_hour").distinct().join(held, ["isin", "_hour"], "full_outer")
        .withColumn("_before", F.max(F.array_max("_quotes")).over(earlier))
    )
    in_hour = F.array_max(F.filter("_quotes", lambda q: q.ts <= F.col("trade_ts")))
    found = timed.join(hours, ["isin", "_hour"], "left").withColumn("_quote", F.coalesce(in_hour, "_before"))
    return found.select(
        *trades.columns,
        F.col("_quote.ts").alias("quote_ts"),
        seconds_between(F.col("_quote.ts"), F.col("trade_ts")).alias("age_s"),
        F.col("_quote.spread_pct").alias("spread_pct"),
        (F.col("amount") * F.col("_quote.spread_pct") / 200).alias("cost"),
    )


def return_series(history: DataFrame) -> DataFrame:
    """Per instrument its mean spread and its returns from one day with quotes to the next, as
    ``values`` with the two days of each in ``spans``.

    A day's price is the middle of its latest quote; ``history`` holds timed quotes with
    positive prices."""
    close = F.max_by((F.col("bid") + F.col("ask")) / 2, "exchange_ts").alias("close")
    days = history.groupBy("isin", F.to_date("exchange_ts").alias("date")).agg(
        close, F.sum("spread_pct").alias("total"), F.count("*").alias("n")
    )
    by_date = Window.partitionBy("isin").orderBy("date")
    number = F.unix_date("date").cast("long")
    steps = days.select(
        "isin", "total", "n",
        (F.lag(number).over(by_date) * 1_000_000 + number).alias("span"),
        F.log(F.col("close") / F.lag("close").over(by_date)).alias("value"),
    )
    step = F.when(F.col("span").isNotNull(), F.struct("span", "value"))
    return steps.groupBy("isin").agg(
        (F.sum("total") / F.sum("n")).alias("spread_mean"), F.sort_array(F.collect_list(step)).alias("steps")
    ).select("isin", "spread_mean", F.col("steps.span").alias("spans"), F.col("steps.value").alias("values"))


def _matrices(funds: pd.DataFrame, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns by fund and span, less the fund's mean, and which of them there are."""
    values, present = np.zeros((len(funds), len(spans))), np.zeros((len(funds), len(spans)))
    for row, (own, returns) in enumerate(zip(funds["spans"], funds["values"])):
        at = np.searchsorted(spans, own)
        values[row, at] = returns - np.mean(returns)
        present[row, at] = 1
    return values, present


def _candidates(*columns: np.ndarray) -> pd.DataFrame:
    names = ("isin", "substitute", "correlation", "n_returns", "spread_mean", "substitute_spread_mean")
    # as objects, since Spark can't take pandas' own string columns when they are empty
    return pd.DataFrame(dict(zip(names, columns or [[]] * len(names)))).astype({"isin": object, "substitute": object})


def _best_of_block(least: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Finds for each fund of one block the most alike cheaper fund of another."""

    def find(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks[blocks["spans"].map(len) > 0].sort_values("isin")
        funds, others = blocks[blocks["asks"]], blocks[~blocks["asks"]]
        if funds.empty or others.empty:
            return _candidates()
        spans = np.unique(np.concatenate(blocks["spans"].to_list()))
        (x, in_x), (y, in_y) = _matrices(funds, spans), _matrices(others, spans)
        n = in_x @ in_y.T
        shared = np.maximum(n, 1)
        sum_x, sum_y, squares_x, squares_y = x @ in_y.T, in_x @ y.T, x**2 @ in_y.T, in_x @ (y**2).T
        var_x, var_y = squares_x - sum_x**2 / shared, squares_y - sum_y**2 / shared
        cheaper = others["spread_mean"].to_numpy() < funds["spread_mean"].to_numpy()[:, None] - 1e-9
        # the variance of equal returns is 0 but for rounding
        fits = (n >= least) & cheaper & (var_x > 1e-12 * squares_x) & (var_y > 1e-12 * squares_y)
        product = np.where(fits, var_x * var_y, 1)
        correlation = np.clip((x @ y.T - sum_x * sum_y / shared) / np.sqrt(product), -1, 1)
        # of equal ones, argmax takes the first, which has the smaller isin
        best = np.argmax(np.where(fits, np.round(correlation, 9), -2), axis=1)
        rows = np.flatnonzero(fits.any(axis=1))
        best = best[rows]
        return _candidates(
            funds["isin"].to_numpy()[rows], others["isin"].to_numpy()[best], correlation[rows, best],
            n[rows, best].astype("int64"), funds["spread_mean"].to_numpy()[rows], others["spread_mean"].to_numpy()[best],
        )

    return find


def cheaper_substitutes(history: DataFrame, least: int = 20, block: int = 500) -> DataFrame:
    """Per instrument the one that moves most like it among those with a narrower mean spread.

    Two are compared by the correlation of the returns that both have over the same days, if
    there are ``least``. Blocks of about ``block`` instruments are compared with each other
    by matrix products; each task gives one candidate per instrument, never all pairs."""
    series = cut_lineage(return_series(history))
    parts = -(-series.count() // block) or 1
    own = F.pmod(F.xxhash64("isin"), F.lit(parts)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asking = series.select("*", F.lit(True).alias("asks"), own.alias("a"), every.alias("b"))
    asked = series.select("*", F.lit(False).alias("asks"), every.alias("a"), own.alias("b"))
    schema = (
        "isin string, substitute string, correlation double, n_returns long, spread_mean double,"
        " substitute_spread_mean double"
    )
    found = asking.unionByName(asked).groupBy("a", "b").applyInPandas(_best_of_block(least), schema)
    rank = F.struct(-F.round("correlation", 9), "substitute")
    return found.groupBy("isin").agg(F.min_by(F.struct(*found.columns[1:]), rank).alias("best")).select("isin", "best.*")
