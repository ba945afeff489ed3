"""From captured pages to typed quotes, with every rejected page accounted for.

A page yields a quote when its request got a usable response (a status that
is present and not 400-599) and both a bid and an ask were found. Pages that
fail are kept aside with the first reason that applies, so captures can be
inspected and retried instead of silently disappearing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelab.functions.spreads import with_spreads
from quotelab.functions.timefmt import local_date, seconds_between
from quotelab.operators.extract import page_text, typed_pairs, with_quote_fields
from quotelab.operators.joins import with_instrument, within_sessions
from quotelab.schemas import QUOTE_COLUMNS

FEED_SHIFT = 40  # seq div 2^40 names the capture feed


def usable(status: Column) -> Column:
    """A response came back and is not a client or server error."""
    return status.isNotNull() & ~status.between(400, 599)


def page_status(pages: DataFrame) -> DataFrame:
    """Classify every page: 'ok' (200-399 with a body), 'failed' (no
    response), 'error' (400-599) or 'invalid'; flag pages whose body holds a
    quote block."""
    st = F.col("http_status")
    status = (
        F.when(st.isNull(), F.lit("failed"))
        .when(st.between(400, 599), F.lit("error"))
        .when(st.between(200, 399) & F.col("html").isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )
    return pages.withColumns(
        {
            "status": status,
            "has_quote_block": F.when(
                F.col("html").isNotNull(), F.col("html").contains("head_detail_bottom")
            ),
        }
    )


def page_fields(pages: DataFrame, only_usable: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse pages (seq, isin, observed_ts, http_status, html and the extra
    columns ``keep``) into bid, ask, last, time_text, exchange_ts and
    exchange_ts_raw. With ``only_usable`` pages without a usable response are
    not parsed (their fields are NULL)."""
    cols = pages.select("seq", "isin", "observed_ts", "http_status", "html", *keep)
    if only_usable:
        cols = cols.withColumn("html", F.when(usable(F.col("http_status")), F.col("html")))
    return with_quote_fields(page_text(cols))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Every page with its parsed fields and ``reason``: NULL for a page that
    yields a quote, else 'no_response', 'http_error', 'no_bid' or 'no_ask'."""
    parsed = page_fields(pages, only_usable=True)
    st = F.col("http_status")
    reason = (
        F.when(st.isNull(), F.lit("no_response"))
        .when(st.between(400, 599), F.lit("http_error"))
        .when(F.col("bid").isNull(), F.lit("no_bid"))
        .when(F.col("ask").isNull(), F.lit("no_ask"))
    )
    return parsed.withColumn("reason", reason)


def quotes_from_fields(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Two-sided rows of parsed pages with spreads, in the quote layout
    (plus the columns ``extra``)."""
    two_sided = parsed.where(F.col("bid").isNotNull() & F.col("ask").isNotNull())
    return with_spreads(two_sided).select(*QUOTE_COLUMNS, *extra)


def quote_records(pages: DataFrame) -> DataFrame:
    """Every usable two-sided page as a typed quote (no instrument or market
    hours restriction; repeated deliveries kept)."""
    parsed = page_fields(pages.where(usable(F.col("http_status"))))
    return quotes_from_fields(parsed)


def ingest_quotes(pages: DataFrame, instruments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Batch or streaming pages -> typed quotes of tracked instruments captured
    during their venue's session, with capture_date = venue-local date of the
    capture. Stateless.

    Status, instrument and session filters run before the HTML pass, so only
    pages that can become quotes are parsed."""
    tracked = with_instrument(pages.where(usable(F.col("http_status"))), instruments, "mic", "tz")
    parsed = page_fields(within_sessions(tracked, sessions, "observed_ts"), keep=("tz",))
    dated = parsed.withColumn("capture_date", local_date(F.col("observed_ts"), F.col("tz")))
    return quotes_from_fields(dated, extra=("capture_date",))


def label_pairs(pages: DataFrame) -> DataFrame:
    """One row per label/value pair of every page body, numbered from 1 in
    document order, with the side the label names and whether the value is a
    strict number. Keeps seq and observed_ts of the page."""
    text = page_text(pages.where(F.col("html").isNotNull()).select("seq", "observed_ts", "html"))
    return text.select(
        "seq", "observed_ts", F.posexplode(typed_pairs(F.col("pairs"))).alias("_pos", "_p")
    ).select(
        "seq",
        "observed_ts",
        (F.col("_pos") + 1).cast("int").alias("pos"),
        F.col("_p.label").alias("label"),
        F.col("_p.value").alias("value"),
        F.col("_p.side").alias("side"),
        F.col("_p.num").isNotNull().alias("numeric"),
    )


def label_variants(pairs: DataFrame) -> DataFrame:
    """Per distinct label text: its side, how often it occurs, on how many
    pages, how often with a numeric value, and when it was first/last seen."""
    return pairs.groupBy("label").agg(
        F.first("side").alias("side"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_distinct("seq").alias("n_pages"),
        F.count(F.when(F.col("numeric"), 1)).alias("n_numeric"),
        F.min("observed_ts").alias("first_seen"),
        F.max("observed_ts").alias("last_seen"),
    )


def page_duplicates(pages: DataFrame) -> DataFrame:
    """Sets of pages delivered more than once under different seq: same isin,
    capture time, status and body (NULLs equal).

    Bodies are grouped by their SHA-256 digest and length rather than by the
    text itself, so the shuffle moves 40 bytes per page instead of the page."""
    digest = F.sha2(F.col("html"), 256)
    return (
        pages.groupBy("isin", "observed_ts", "http_status", digest.alias("_h"), F.length("html").alias("_l"))
        .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
        .select("first_seq", "last_seq", "n_copies", "isin", "observed_ts")
    )


def feed(seq: Column) -> Column:
    return F.shiftright(seq, FEED_SHIFT)


def late_pages(pages: DataFrame, late_seconds: float = 60.0, block_bits: int = 16) -> DataFrame:
    """Pages captured more than ``late_seconds`` before the newest page that
    arrived earlier in the same feed.

    The running maximum over a feed is computed in blocks of 2^block_bits
    consecutive seq: a per-block maximum (small table) gives each block the
    newest time of all earlier blocks, and a window inside the block adds the
    rest. A feed never has to fit in one task."""
    rows = pages.select(
        "seq", "isin", "observed_ts", feed(F.col("seq")).alias("_feed"), F.shiftright("seq", block_bits).alias("_blk")
    )
    block_max = rows.groupBy("_feed", "_blk").agg(F.max("observed_ts").alias("_bmax"))
    w_blocks = Window.partitionBy("_feed").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select("_feed", "_blk", F.max("_bmax").over(w_blocks).alias("_carry"))
    w_rows = Window.partitionBy("_feed", "_blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_inblk", F.max("observed_ts").over(w_rows))
    newest = F.greatest(F.col("_inblk"), F.col("_carry"))
    out = within.join(carry, ["_feed", "_blk"], "left").withColumn("newest_before", newest)
    lateness = seconds_between(F.col("observed_ts"), F.col("newest_before"))
    return out.where(lateness > late_seconds).select(
        "seq", "isin", "observed_ts", "newest_before", lateness.alias("lateness_s")
    )


def collector_runs(pages: DataFrame, pause_seconds: float = 600.0) -> DataFrame:
    """Runs of each capture feed separated by pauses over ``pause_seconds``, which must be
    at least 60.

    Pages of one clock minute are under a minute apart, so they are first reduced to one
    row per feed and minute; the windows then hold at most a minute's row for each minute of
    a day, and a day's row for each day. A run is identified by its start time, carried
    forward by a running max within the day plus the latest start of earlier days."""
    if pause_seconds < 60:
        raise ValueError("runs are found per clock minute; use pause_seconds >= 60")
    rows = pages.select(
        feed(F.col("seq")).alias("feed"), "observed_ts", "http_status", "isin",
        F.date_trunc("minute", "observed_ts").alias("_minute"),
    )
    minutes = rows.groupBy("feed", "_minute").agg(
        F.min("observed_ts").alias("_first"), F.max("observed_ts").alias("_last")
    ).withColumn("_day", F.to_date("_minute"))
    w_day = Window.partitionBy("feed", "_day").orderBy("_minute")
    w_days = Window.partitionBy("feed").orderBy("_day")
    per_day = minutes.groupBy("feed", "_day").agg(F.max("_last").alias("_day_last")).withColumn(
        "_before", F.lag("_day_last").over(w_days)
    )
    minutes = minutes.withColumn("_prev", F.lag("_last").over(w_day)).join(
        per_day.select("feed", "_day", "_before"), ["feed", "_day"]
    )
    prev = F.coalesce("_prev", "_before")
    is_start = prev.isNull() | (seconds_between(prev, F.col("_first")) > pause_seconds)
    minutes = minutes.withColumn("_start", F.when(is_start, F.col("_first")))
    starts = minutes.groupBy("feed", "_day").agg(F.max("_start").alias("_day_start")).withColumn(
        "_prior", F.max("_day_start").over(w_days.rowsBetween(Window.unboundedPreceding, -1))
    )
    minutes = minutes.withColumn("_in_day", F.max("_start").over(w_day)).join(
        starts.select("feed", "_day", "_prior"), ["feed", "_day"]
    )
    runs = minutes.select("feed", "_minute", F.coalesce("_in_day", "_prior").alias("run_start"))
    ok = F.col("http_status").between(200, 399)
    return rows.join(runs, ["feed", "_minute"]).groupBy("feed", "run_start").agg(
        F.max("observed_ts").alias("run_end"),
        F.count(F.lit(1)).alias("n_pages"),
        F.count(F.when(ok, 1)).alias("n_ok"),
        F.count_distinct("isin").alias("n_isins"),
    ).select("feed", "run_start", "run_end", "n_pages", "n_ok", "n_isins")
