"""Studies of how spreads move from day to day and hour to hour.

All take a clean history with ``exchange_ts`` and ``spread_pct`` present. Quotes are
first summed per instrument, day and hour; the windows then run over days, of which an
instrument has a few hundred a year.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from quotelab.functions.timefmt import local_wall, seconds_between
from quotelab.operators.joins import distinct_sessions, session_buckets
from quotelab.session import cut_lineage

DAYS = 20


def _nearest_earlier(days: int) -> WindowSpec:
    """The instrument's ``days`` rows before this one, however far back they reach."""
    return Window.partitionBy("isin").orderBy("date").rowsBetween(-days, -1)


def _in_session(history: DataFrame, sessions: DataFrame, ts: str) -> DataFrame:
    """Rows of ``history`` (with ``mic``) whose time ``ts`` lies in a session of their venue,
    both ends included, with session_date, market_open and market_close."""
    s = session_buckets(sessions).withColumnRenamed("mic", "_mic")
    inside = (
        (F.col("mic") == F.col("_mic"))
        & (F.to_date(ts) == F.col("bucket_date"))
        & F.col(ts).between(F.col("market_open"), F.col("market_close"))
    )
    return history.join(s, inside).drop("_mic", "bucket_date")


def time_weighted_spreads(history: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per isin and session: the mean spread weighted by how long each quote held.

    ``history`` has ``mic``. A quote holds until the next one of its session, the last
    one until the close.
    """
    quotes = _in_session(history.select("isin", "mic", "exchange_ts", "spread_pct"), sessions, "exchange_ts")
    of_session = Window.partitionBy("isin", "session_date", "market_open", "market_close").orderBy("exchange_ts")
    until = F.coalesce(F.lead("exchange_ts").over(of_session), F.col("market_close"))
    held = quotes.withColumn("held", seconds_between(F.col("exchange_ts"), until))
    return held.groupBy("isin", "session_date").agg(
        F.count("*").alias("n_quotes"),
        F.sum("held").alias("covered_s"),
        F.try_divide(F.sum(F.col("held") * F.col("spread_pct")), F.sum("held")).alias("spread_pct_twa"),
        F.avg("spread_pct").alias("spread_pct_mean"),
    )


def _mean_and_count(part: Column, name: str) -> list[Column]:
    """The number and the mean spread of the quotes of one part."""
    return [
        F.count_if(part).alias(f"n_{name}"),
        F.avg(F.when(part, F.col("spread_pct"))).alias(f"{name}_spread_mean"),
    ]


def opening_spreads(history: DataFrame, sessions: DataFrame, minutes: int = 5) -> DataFrame:
    """Per venue: spreads captured in the first ``minutes`` of its sessions and in the rest."""
    quotes = _in_session(history.select("mic", "observed_ts", "spread_pct"), sessions, "observed_ts")
    opening = F.col("observed_ts") < F.col("market_open") + F.make_dt_interval(mins=F.lit(minutes))
    return quotes.groupBy("mic").agg(*_mean_and_count(opening, "open"), *_mean_and_count(~opening, "rest"))


def overlap_spreads(history: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per instrument and other venue: spreads while that venue is open too, and while it is
    closed, on days on which both trade.

    Each quote meets one row for each other venue, of which there are a handful."""
    quotes = _in_session(history.select("isin", "mic", "exchange_ts", "spread_pct"), sessions, "exchange_ts")
    others = distinct_sessions(sessions).select(
        F.col("mic").alias("other_mic"), "session_date", F.col("market_open").alias("opens"), F.col("market_close").alias("closes")
    )
    met = quotes.join(others, "session_date").where("other_mic <> mic")
    shared = F.col("exchange_ts").between(F.col("opens"), F.col("closes"))
    return met.groupBy("isin", "other_mic").agg(*_mean_and_count(shared, "shared"), *_mean_and_count(~shared, "alone"))


def days_outside_band(daily: DataFrame, days: int = DAYS, width: float = 2.0) -> DataFrame:
    """Days on which the mean spread lies over ``width`` standard deviations away from the
    mean of the instrument's nearest earlier days. Instruments with fewer earlier days aren't judged.

    ``daily`` has isin, date, spread_pct_mean and n_observations.
    """
    known = daily.where("spread_pct_mean is not null").withColumnRenamed("spread_pct_mean", "day_mean")
    band = known.select(
        "isin",
        "date",
        "day_mean",
        F.avg("day_mean").over(_nearest_earlier(days)).alias("band_mean"),
        F.stddev_samp("day_mean").over(_nearest_earlier(days)).alias("band_std"),
        "n_observations",
        F.count("*").over(_nearest_earlier(days)).alias("earlier"),
    )
    away = F.col("day_mean") - F.col("band_mean")
    outside = band.where((F.col("earlier") == days) & (F.abs(away) > width * F.col("band_std") + 1e-9))
    return outside.withColumn("side", F.when(away > 0, "above").otherwise("below")).drop("earlier")


def hours_of_days(history: DataFrame) -> DataFrame:
    """Count and sum of the spreads per isin and venue-local date and hour; ``history`` has ``tz``."""
    wall = local_wall(F.col("exchange_ts"), F.col("tz"))
    return history.groupBy("isin", F.to_date(wall).alias("date"), F.hour(wall).alias("hour")).agg(
        F.count("spread_pct").alias("n"), F.sum("spread_pct").alias("total")
    )


def cheapest_hour_backtest(history: DataFrame, days: int = DAYS) -> DataFrame:
    """What trading in the hour that was cheapest over the nearest earlier days would have
    cost, against any time of the day.

    The hour is chosen for each day from earlier days only; a day counts if it has quotes
    in that hour.
    """
    hours = range(24)

    def of_hour(h: int, value: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("hour") == h, F.col(value))), F.lit(0)).alias(f"{value}_{h}")

    by_day = hours_of_days(history).groupBy("isin", "date").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), *[of_hour(h, v) for h in hours for v in ("n", "total")]
    )
    before = _nearest_earlier(days)
    recent = F.array(
        *[
            F.when(
                F.sum(f"n_{h}").over(before) > 0,
                F.struct(
                    F.round(F.sum(f"total_{h}").over(before) / F.sum(f"n_{h}").over(before), 9).alias("mean"),
                    F.lit(h).alias("hour"),
                ),
            )
            for h in hours
        ]
    )
    today = F.array(*[F.try_divide(F.col(f"total_{h}"), F.col(f"n_{h}")) for h in hours])
    tested = (
        by_day.select(
            "isin",
            (F.col("total") / F.col("n")).alias("day"),
            today.alias("today"),
            F.array_min(recent).alias("pick"),
            F.count("*").over(before).alias("earlier"),
        )
        .where(F.col("earlier") == days)
        .withColumn("picked", F.get("today", F.col("pick.hour")))
        .where("picked is not null")
    )
    return tested.groupBy("isin").agg(
        F.count("*").alias("n_days"),
        F.avg("picked").alias("picked_spread"),
        F.avg("day").alias("day_spread"),
        F.count_if(F.col("picked") < F.col("day") - 1e-9).alias("n_cheaper"),
    )


#: How strongly a forecast may follow the instrument's latest level.
WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def _with_profile(target: DataFrame, known: DataFrame, latest: datetime.date) -> DataFrame:
    """Add to ``target`` (isin, hour) the instrument's known mean in that hour, or over all
    hours if it has none, as ``baseline``, and how its mean over the last known days
    compares with that over all, as ``level``. Instruments without known days are left out."""
    mean = F.sum("total") / F.sum("n")
    recent = F.col("date") > F.lit(latest - datetime.timedelta(DAYS))
    lately = F.sum(F.when(recent, F.col("total"))) / F.sum(F.when(recent, F.col("n")))
    by_hour = known.groupBy("isin", "hour").agg(mean.alias("of_hour"))
    by_isin = known.groupBy("isin").agg(mean.alias("of_all"), lately.alias("lately"))
    both = (F.col("of_all") > 0) & (F.col("lately") > 0)
    return target.join(by_isin, "isin").join(by_hour, ["isin", "hour"], "left").select(
        *target.columns,
        F.coalesce("of_hour", "of_all").alias("baseline"),
        F.when(both, F.col("lately") / F.col("of_all")).otherwise(1.0).alias("level"),
    )


def spread_forecast(history: DataFrame, held_out_days: int = DAYS) -> DataFrame:
    """Forecasts of each instrument's mean spread by local hour for its last days.

    The last ``held_out_days`` days of the whole history are held out. A forecast is the
    hour's known mean times a power of the instrument's latest level. The power is the
    one that would have forecast the last known days best from the days before them.
    """
    hourly = cut_lineage(hours_of_days(history)).withColumn("actual", F.col("total") / F.col("n"))
    newest = hourly.agg(F.max("date")).first()[0]
    if newest is None:
        return hourly.select("isin", "date", "hour", "actual", F.lit(0.0).alias("baseline"), F.lit(0.0).alias("forecast"))
    end = newest - datetime.timedelta(held_out_days)
    trial = end - datetime.timedelta(held_out_days)
    known = hourly.where(F.col("date") <= F.lit(end))

    def forecast(weight: float) -> Column:
        return F.col("baseline") * F.pow("level", F.lit(weight))

    tried = _with_profile(known.where(F.col("date") > F.lit(trial)), known.where(F.col("date") <= F.lit(trial)), trial)
    errors = tried.agg(*[F.sum(F.abs(forecast(w) - F.col("actual"))) for w in WEIGHTS]).first()
    best = min(zip(errors, WEIGHTS))[1] if errors[0] is not None else 0.0
    return _with_profile(hourly.where(F.col("date") > F.lit(end)), known, end).select(
        "isin", "date", "hour", "actual", "baseline", forecast(best).alias("forecast")
    )
