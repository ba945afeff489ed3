"""Judging quotes and the minutes that lack one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelab.functions.timefmt import seconds_between, whole_minutes
from quotelab.operators.joins import (
    distinct_sessions,
    session_buckets,
    with_instrument,
    with_session_flag,
    within_sessions,
)
from quotelab.operators.pages import usable

FLAGS = ("untimed", "incomplete", "crossed", "last_outside", "off_session", "stale")


def with_quality_flags(history: DataFrame, sessions: DataFrame, stale_seconds: float = 300.0) -> DataFrame:
    """Add the columns ``FLAGS`` and ``usable``, which is true if no flag is.

    ``history`` has ``mic``. Flags are never null: a comparison with a missing value doesn't
    raise one, but a missing capture time counts as off session."""
    bid, ask, last = F.col("bid"), F.col("ask"), F.col("last")
    flags = {
        "untimed": F.col("exchange_ts").isNull(),
        "incomplete": bid.isNull() | ask.isNull() | F.col("spread_pct").isNull(),
        "crossed": ask < bid,
        "last_outside": (bid <= ask) & ((last < bid) | (last > ask)),
        "off_session": ~F.col("_open"),
        "stale": seconds_between(F.col("exchange_ts"), F.col("observed_ts")) > stale_seconds,
    }
    judged = with_session_flag(history, sessions, "observed_ts", "_open").withColumns(
        {name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()}
    )
    return judged.withColumn("usable", ~F.greatest(*FLAGS)).drop("_open")


def misread_sides(quotes: DataFrame, neighbours: int = 5, block: int = 5000) -> DataFrame:
    """Add ``usual_price``, the median of the prices of the instrument's nearest quotes, and
    ``side``: 'bid', 'ask' or 'both' if more than twice or less than half of that, else null.

    The nearest quotes are the ``neighbours`` before and after, by capture time. An
    instrument's quotes are numbered day by day and cut into blocks by number; each block
    also gets the quotes next to it, so that no window holds a whole history."""
    dated = quotes.withColumn("_day", F.to_date("observed_ts"))
    days = Window.partitionBy("isin").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = dated.groupBy("isin", "_day").agg(F.count("*").alias("_n")).select(
        "isin", "_day", F.coalesce(F.sum("_n").over(days), F.lit(0)).alias("_before")
    )
    in_day = F.row_number().over(Window.partitionBy("isin", "_day").orderBy("observed_ts", "seq"))
    numbered = dated.withColumn("_i", in_day).join(before, ["isin", "_day"]).withColumn("_i", F.col("_i") + F.col("_before"))

    def block_of(number: Column) -> Column:
        return F.floor(number / F.lit(block))

    blocks = F.sequence(block_of(F.col("_i") - neighbours), block_of(F.col("_i") + neighbours))
    in_block = Window.partitionBy("isin", "_block").orderBy("_i")
    prices = [
        F.flatten(F.collect_list(F.array("bid", "ask")).over(in_block.rowsBetween(*rows)))
        for rows in ((-neighbours, -1), (1, neighbours))
    ]
    judged = (
        numbered.withColumn("_block", F.explode(blocks))
        .withColumn("_prices", F.array_sort(F.concat(*prices)))
        .where(F.col("_block") == block_of(F.col("_i")))
    )
    # every neighbour has two prices, so their number is even
    half = (F.size("_prices") / 2).cast("int")
    usual = (F.get("_prices", half - 1) + F.get("_prices", half)) / 2

    def wrong(price: str) -> Column:
        return (F.col(price) > 2 * F.col("usual_price")) | (F.col(price) < F.col("usual_price") / 2)

    side = F.when(wrong("bid") & wrong("ask"), "both").when(wrong("bid"), "bid").when(wrong("ask"), "ask")
    return judged.withColumn("usual_price", usual).withColumn("side", side).select(*quotes.columns, "usual_price", "side")


def minute_causes(pages: DataFrame, quotes: DataFrame, instruments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per instrument, session date and cause: how many of the session's whole minutes have a
    quote ('covered') or lack one because of that cause.

    ``quotes`` are the two-sided quotes of tracked instruments around their sessions, with
    ``mic``. Only minutes with a page or a quote are listed; the minutes of a silent
    collector and those in which the instrument wasn't asked for follow by subtraction, so
    the work grows with the pages rather than with instruments times minutes."""
    minute = F.date_trunc("minute", "observed_ts").alias("minute")
    no = F.lit(False)
    alive = pages.select(minute).distinct().withColumn("alive", F.lit(True))
    asked = pages.select("isin", minute, usable(F.col("http_status")).alias("answered"), no.alias("quoted"), no.alias("covered"))
    read = quotes.select("isin", minute, no, F.lit(True), no)
    shown = within_sessions(quotes, sessions, "observed_ts").where("exchange_ts is not null")
    facts = (
        asked.union(read)
        .union(shown.select("isin", "exchange_ts", no, no, F.lit(True)))
        .groupBy("isin", "minute")
        .agg(*[F.bool_or(c).alias(c) for c in ("answered", "quoted", "covered")])
    )
    cause = (
        F.when(F.col("covered"), "covered")
        .when(~F.col("answered"), "request_failed")
        .when(~F.col("quoted"), "no_quote")
        .otherwise("other_time")
    )
    listed = ("covered", "request_failed", "no_quote", "other_time")
    known = with_instrument(facts, instruments.withColumnRenamed("mic", "_mic"), "_mic").join(alive, "minute", "left")
    held = session_buckets(sessions)
    in_session = (
        (F.to_date("minute") == F.col("bucket_date"))
        & (F.col("minute") >= F.col("market_open"))
        & (F.col("minute") < F.col("market_close"))
    )
    of_instrument = known.withColumn("cause", cause).join(held, in_session & (F.col("mic") == F.col("_mic"))).groupBy(
        "isin", "session_date"
    ).agg(
        *[F.count_if(F.col("cause") == c).alias(c) for c in listed],
        F.count_if(F.col("alive").isNull()).alias("covered_in_silence"),
    )
    of_venue = alive.join(held, in_session).groupBy("mic", "session_date").agg(F.count("*").alias("n_alive"))
    lengths = distinct_sessions(sessions).groupBy("mic", "session_date").agg(
        F.sum(whole_minutes(F.col("market_open"), F.col("market_close"))).alias("n")
    )
    counts = (
        lengths.join(of_venue, ["mic", "session_date"], "left")
        .join(instruments.select("isin", "mic").distinct(), "mic")
        .join(of_instrument, ["isin", "session_date"], "left")
        .na.fill(0)
    )
    seen = F.col("covered") + F.col("request_failed") + F.col("no_quote") + F.col("other_time")
    causes = {
        **{c: F.col(c) for c in listed},
        "collector_silent": F.col("n") - F.col("n_alive") - F.col("covered_in_silence"),
        "not_polled": F.col("n_alive") - seen + F.col("covered_in_silence"),
    }
    wide = counts.select("isin", "session_date", *[value.alias(c) for c, value in causes.items()])
    return wide.unpivot(["isin", "session_date"], list(causes), "cause", "n_minutes").where("n_minutes > 0")

