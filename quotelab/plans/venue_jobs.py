"""Jobs that use each instrument's venue and its exchange calendar.

Quotes are matched to sessions with equi-joins on (mic, date) and an exact
interval test. Row filters that only need the page's isin and capture
time run *before* the HTML pass, so pages outside trading hours are never
parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelab.functions.text import collapse_ws
from quotelab.functions.timefmt import iso_weekday, local_date, seconds_between, whole_minutes
from quotelab.operators import stats
from quotelab.operators.history import archive_history, timed, tracked_lines
from quotelab.operators.joins import (
    attach_session,
    distinct_sessions,
    session_buckets,
    with_instrument,
    with_session_flag,
    within_sessions,
)
from quotelab.operators.pages import ingest_quotes, page_fields, usable
from quotelab.session import use_utc
from quotelab.sources.tables import read_archive, read_instruments, read_pages, read_sessions

_MINUTE_MICROS = 60_000_000


def validated_instruments(instruments: DataFrame) -> DataFrame:
    """The instrument table, after checking that every isin is present and
    unique; raises ValueError otherwise (one pass over a small table)."""
    row = instruments.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("isin").alias("n_isin"),
        F.count_distinct("isin").alias("n_distinct"),
    ).first()
    if row["n_isin"] != row["n"]:
        raise ValueError("instrument table has rows without an isin")
    if row["n_distinct"] != row["n"]:
        raise ValueError("instrument table lists an isin more than once")
    return instruments


def instrument_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated instrument list with its venue's calendar range."""
    use_utc(spark)
    inst = validated_instruments(read_instruments(spark, data_dir))
    ranges = read_sessions(spark, data_dir).groupBy("mic").agg(
        F.min("session_date").alias("first_session"), F.max("session_date").alias("last_session")
    )
    return inst.join(ranges, "mic", "left").select(
        "isin", "name", "ticker", "mic", "currency", "tz", "first_session", "last_session"
    )


def clean_instrument_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names with white space runs collapsed and the ends trimmed."""
    inst = read_instruments(spark, data_dir)
    clean = collapse_ws(F.col("name"))
    return inst.select("isin", "name", clean.alias("name_clean"), (clean != F.col("name")).alias("changed"))


def _tracked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable pages of tracked instruments with their mic and tz."""
    use_utc(spark)
    pages = read_pages(spark, data_dir).where(usable(F.col("http_status")))
    return with_instrument(pages, read_instruments(spark, data_dir), "mic", "tz")


def _two_sided(pages: DataFrame, *keep: str) -> DataFrame:
    """Pages that yield a bid and an ask, parsed; filter them before."""
    parsed = page_fields(pages, keep=keep)
    return parsed.where(F.col("bid").isNotNull() & F.col("ask").isNotNull())


def _dated_pages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Usable pages of tracked instruments with the venue-local date of their capture."""
    date = local_date(F.col("observed_ts"), F.col("tz"))
    return _tracked_pages(spark, data_dir).withColumn(name, date)


def instrument_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted quotes of tracked instruments with their venue and zone."""
    rows = _two_sided(_tracked_pages(spark, data_dir), "mic", "tz")
    return rows.select("seq", "isin", "mic", "tz", "observed_ts")


def trading_day_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes captured on a venue-local date on which the venue trades."""
    days = read_sessions(spark, data_dir).select("mic", "session_date").distinct()
    pages = _dated_pages(spark, data_dir, "session_date").join(days, ["mic", "session_date"], "left_semi")
    return _two_sided(pages, "mic", "session_date").select("seq", "isin", "mic", "session_date", "observed_ts")


def market_hours_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes captured while their venue was open (both ends included), with
    that session's open and close."""
    pages = _dated_pages(spark, data_dir, "session_date")
    matched = attach_session(pages, read_sessions(spark, data_dir), "observed_ts", "session_date")
    rows = _two_sided(matched, "mic", "market_open", "market_close")
    return rows.select("seq", "isin", "mic", "observed_ts", "market_open", "market_close")


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays with quotes but no calendar entry for the venue, and whether
    they lie beyond the venue's last calendar day."""
    pages = _dated_pages(spark, data_dir, "local_date").where(iso_weekday(F.col("local_date")) <= 5)
    sessions = read_sessions(spark, data_dir)
    days = sessions.select("mic", F.col("session_date").alias("local_date")).distinct()
    missing = _two_sided(pages.join(days, ["mic", "local_date"], "left_anti"), "mic", "local_date")
    counts = missing.groupBy("mic", "local_date").agg(F.count(F.lit(1)).alias("n_quotes"))
    last = sessions.groupBy("mic").agg(F.max("session_date").alias("_last"))
    return counts.join(last, "mic", "left").select(
        "mic",
        "local_date",
        "n_quotes",
        (F.col("_last").isNull() | (F.col("local_date") > F.col("_last"))).alias("after_calendar_end"),
    )


def session_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days that are repeated, conflicting, inverted or far from the
    date their session opens on."""
    use_utc(spark)
    s = read_sessions(spark, data_dir)
    g = s.groupBy("mic", "session_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("market_open", "market_close")).alias("_variants"),
        F.max(F.when(F.col("market_close") < F.col("market_open"), 1).otherwise(0)).alias("_inverted"),
        F.max(F.abs(F.datediff(F.to_date("market_open"), F.col("session_date")))).alias("_drift"),
    )
    problem = (
        F.when((F.col("n_rows") > 1) & (F.col("_variants") == 1), F.lit("repeated"))
        .when(F.col("n_rows") > 1, F.lit("conflicting"))
        .when(F.col("_inverted") == 1, F.lit("inverted"))
        .when(F.col("_drift") > 1, F.lit("wrong_day"))
    )
    return g.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "mic", "session_date", "n_rows", "problem"
    )


def out_of_hours_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument and UTC day, archived lines captured while the venue
    was closed, and their share."""
    use_utc(spark)
    inst = read_instruments(spark, data_dir)
    lines = tracked_lines(read_archive(spark, data_dir), inst).where(F.col("observed_ts").isNotNull())
    lines = with_instrument(lines.select("isin", "observed_ts"), inst, "mic")
    flagged = with_session_flag(lines, read_sessions(spark, data_dir), "observed_ts", "in_session")
    return flagged.groupBy("isin", F.to_date("observed_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("in_session")).alias("n_out_of_hours"),
    ).withColumn("share", F.col("n_out_of_hours") / F.col("n_lines"))


def _history_with_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    inst = read_instruments(spark, data_dir)
    h = archive_history(read_archive(spark, data_dir), inst)
    return with_instrument(timed(h), inst, "mic", "tz")


def in_session_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly statistics by venue-local hour over quotes captured during the
    instrument's own session."""
    h = within_sessions(_history_with_venue(spark, data_dir), read_sessions(spark, data_dir), "observed_ts")
    out = stats.local_hourly_stats(h)
    return out.withColumnRenamed("hour", "local_hour")


def session_phase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spreads near the open, in the core session and near the close."""
    h = _history_with_venue(spark, data_dir).where(F.col("spread_pct").isNotNull())
    h = h.withColumn("_local_date", local_date(F.col("observed_ts"), F.col("tz")))
    matched = attach_session(h, read_sessions(spark, data_dir), "observed_ts", "_local_date")
    return stats.session_phase_stats(matched)


def _instrument_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tracked instrument and distinct session of its venue."""
    inst = read_instruments(spark, data_dir).select("isin", "mic")
    return (distinct_sessions(read_sessions(spark, data_dir))).join(inst, "mic")


def session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each session's whole minutes held by the clean history."""
    use_utc(spark)
    sess = _instrument_sessions(spark, data_dir)
    sess = sess.withColumn("n_minutes", whole_minutes(F.col("market_open"), F.col("market_close")))

    hist = _history_with_venue(spark, data_dir).select("isin", "mic", "exchange_ts")
    hist = hist.where(F.unix_micros("exchange_ts") % _MINUTE_MICROS == 0)
    buckets = (
        session_buckets(read_sessions(spark, data_dir)).select(
            F.col("mic").alias("_mic"), "bucket_date", "session_date", "market_open", "market_close"
        )
    )
    cond = (
        (hist["mic"] == buckets["_mic"])
        & (F.to_date(hist["exchange_ts"]) == buckets["bucket_date"])
        & (hist["exchange_ts"] >= buckets["market_open"])
        & (hist["exchange_ts"] < buckets["market_close"])
    )
    covered = hist.join(buckets, cond).groupBy("isin", "session_date").agg(F.count(F.lit(1)).alias("covered"))
    out = sess.join(covered, ["isin", "session_date"], "left").withColumn(
        "covered", F.coalesce(F.col("covered"), F.lit(0)).cast("long")
    )
    return out.select(
        "isin",
        "session_date",
        "n_minutes",
        "covered",
        F.when(F.col("n_minutes") > 0, F.col("covered") / F.col("n_minutes")).alias("coverage"),
    )


def capture_gaps(spark: SparkSession, data_dir: str, max_gap_seconds: float = 300.0) -> DataFrame:
    """Stretches over ``max_gap_seconds`` inside sessions without any captured
    page of the instrument (any status); session ends count as points.
    ``max_gap_seconds`` must be at least 60."""
    if max_gap_seconds < 60:
        raise ValueError("capture gaps are found per clock minute; use max_gap_seconds >= 60")
    use_utc(spark)
    inst = read_instruments(spark, data_dir)
    pages = with_instrument(read_pages(spark, data_dir).select("isin", "observed_ts"), inst, "mic")
    buckets = (
        session_buckets(read_sessions(spark, data_dir)).select(
            F.col("mic").alias("_mic"), "bucket_date", "session_date", "market_open", "market_close"
        )
    )
    cond = (
        (pages["mic"] == buckets["_mic"])
        & (F.to_date(pages["observed_ts"]) == buckets["bucket_date"])
        & (pages["observed_ts"] >= buckets["market_open"])
        & (pages["observed_ts"] <= buckets["market_close"])
    )
    points = pages.join(buckets, cond).select("isin", "session_date", "market_open", F.col("observed_ts").alias("ts"))
    sess = _instrument_sessions(spark, data_dir).where(F.col("market_close") >= F.col("market_open"))
    ends = sess.select("isin", "session_date", "market_open", F.col("market_open").alias("ts")).unionByName(
        sess.select("isin", "session_date", "market_open", F.col("market_close").alias("ts"))
    )
    # Points of one clock minute are under a minute apart, so a gap over
    # max_gap_seconds (at least a minute) can only run from the last point
    # of a minute to the first point of the next minute that has one. Each
    # session is reduced to its first and last point per minute (partial
    # aggregation), and the window runs over at most one row per minute of
    # the session, however many pages an instrument receives.
    minutes = (
        points.unionByName(ends)
        .groupBy("isin", "session_date", "market_open", F.date_trunc("minute", "ts").alias("_minute"))
        .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    )
    w = Window.partitionBy("isin", "session_date", "market_open").orderBy("_minute")
    gaps = minutes.withColumn("gap_end", F.lead("_first").over(w)).withColumn(
        "gap_s", seconds_between(F.col("_last"), F.col("gap_end"))
    )
    return gaps.where(F.col("gap_s") > max_gap_seconds).select(
        "isin", "session_date", F.col("_last").alias("gap_start"), "gap_end", "gap_s"
    )


def page_ingest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed quotes of tracked instruments captured during their venue's
    session, with capture_date = venue-local date of the capture."""
    use_utc(spark)
    tables = (read(spark, data_dir) for read in (read_pages, read_instruments, read_sessions))
    return ingest_quotes(*tables)
