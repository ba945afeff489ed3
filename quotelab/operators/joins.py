"""Lookups against the small reference tables (instruments, venue calendar).

Both reference tables grow with the number of instruments and venue days, not
with the quote volume. No join here is hinted: Spark broadcasts a side whose size
it knows to be small, and adaptive execution decides anew once sizes are measured.

Session intervals are matched with an equi-join on (mic, UTC date) followed by
the exact interval condition, so the quote side is hashed, never compared
against every session of its venue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def tracked_only(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Rows whose isin equals a tracked isin exactly (case and spaces count)."""
    keys = (instruments.select("isin").where(F.col("isin").isNotNull()).distinct())
    return df.join(keys, "isin", "left_semi")


def untracked_only(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Rows whose isin is not a tracked isin (NULL isins included)."""
    keys = (instruments.select("isin").where(F.col("isin").isNotNull()).distinct())
    return df.join(keys, df["isin"].eqNullSafe(keys["isin"]), "left_anti")


def with_instrument(df: DataFrame, instruments: DataFrame, *cols: str) -> DataFrame:
    """Keep tracked rows and add the instrument's columns ``cols``."""
    ref = (instruments.select("isin", *cols).dropDuplicates(["isin"]))
    return df.join(ref, "isin", "inner")


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """The calendar with repeated rows collapsed."""
    return sessions.select("mic", "session_date", "market_open", "market_close").distinct()


def session_buckets(sessions: DataFrame) -> DataFrame:
    """One row per distinct session and UTC date its interval touches.

    Used as the build side of interval joins: a quote is matched on
    (mic, UTC date of its time) and then tested against the interval.
    Inverted sessions (close before open) contain no instant and are dropped.
    """
    s = distinct_sessions(sessions).where(F.col("market_close") >= F.col("market_open"))
    return s.withColumn(
        "bucket_date",
        F.explode(F.sequence(F.to_date("market_open"), F.to_date("market_close"))),
    )


def _inside(ts: Column, s: DataFrame) -> Column:
    return (ts >= s["market_open"]) & (ts <= s["market_close"])


def within_sessions(df: DataFrame, sessions: DataFrame, ts_col: str, keep: bool = True) -> DataFrame:
    """Rows of ``df`` (which carries ``mic``) whose ``ts_col`` lies within
    [market_open, market_close] of any session of their mic (``keep=True``),
    or of none (``keep=False``). Never duplicates a row."""
    s = (session_buckets(sessions).select("mic", "bucket_date", "market_open", "market_close"))
    cond = (
        (df["mic"] == s["mic"])
        & (F.to_date(df[ts_col]) == s["bucket_date"])
        & _inside(df[ts_col], s)
    )
    return df.join(s, cond, "left_semi" if keep else "left_anti")


def with_session_flag(df: DataFrame, sessions: DataFrame, ts_col: str, flag: str) -> DataFrame:
    """Add whether ``ts_col`` lies within a session of the row's mic, both ends included;
    false for a missing time. Never duplicates a row."""
    days = session_buckets(sessions).groupBy(F.col("mic").alias("_mic"), "bucket_date").agg(
        F.collect_set(F.struct("market_open", "market_close")).alias("_sessions")
    )
    inside = F.exists("_sessions", lambda s: F.col(ts_col).between(s.market_open, s.market_close))
    return (
        df.join(days, (F.col("mic") == F.col("_mic")) & (F.to_date(ts_col) == F.col("bucket_date")), "left")
        .withColumn(flag, F.coalesce(inside, F.lit(False)))
        .drop("_mic", "bucket_date", "_sessions")
    )


def attach_session(df: DataFrame, sessions: DataFrame, ts_col: str, date_col: str) -> DataFrame:
    """Inner-join rows to the session of their mic held on ``date_col`` when
    ``ts_col`` lies within it, adding market_open and market_close.

    Calendar copies are collapsed first, and the calendar holds one session per
    venue and date, so every row matches at most once.
    """
    s = (
        distinct_sessions(sessions).select(
            F.col("mic").alias("_s_mic"),
            F.col("session_date").alias("_s_date"),
            "market_open",
            "market_close",
        )
    )
    cond = (
        (df["mic"] == s["_s_mic"])
        & (df[date_col] == s["_s_date"])
        & (df[ts_col] >= s["market_open"])
        & (df[ts_col] <= s["market_close"])
    )
    return df.join(s, cond, "inner").drop("_s_mic", "_s_date")
