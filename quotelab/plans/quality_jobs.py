"""Jobs that judge quotes, set bad ones aside and explain missing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.operators import quality
from quotelab.operators.history import archive_history
from quotelab.operators.joins import with_instrument, within_sessions
from quotelab.operators.pages import page_fields, usable
from quotelab.plans.history_reports import CLEAN_HISTORY_SQL
from quotelab.plans.store_jobs import for_write, read_table
from quotelab.plans.venue_jobs import page_ingest_rows
from quotelab.session import cut_lineage, output_path, use_utc
from quotelab.sources.tables import read_archive, read_instruments, read_pages, read_sessions


def _written(df: DataFrame, path: str, *by: str) -> DataFrame:
    """Write ``df`` divided by the columns ``by`` and return the written table."""
    for_write(df, *by).write.partitionBy(*by).parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def curated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean history with quality flags.

    Writes the flagged history to one table and the quotes without a flag to another, both
    divided by capture date, and returns the first."""
    use_utc(spark)
    instruments = read_instruments(spark, data_dir)
    history = with_instrument(archive_history(read_archive(spark, data_dir), instruments), instruments, "mic")
    columns = ["isin", "exchange_ts", "observed_ts", "bid", "ask", "last", "spread_pct", *quality.FLAGS, "usable"]
    flagged = quality.with_quality_flags(history, read_sessions(spark, data_dir)).select(*columns, "capture_date")
    root = output_path(spark, "curated_history")
    table = _written(flagged, f"{root}/flagged", "capture_date")
    _written(table.where("usable"), f"{root}/usable", "capture_date")
    return table.select(columns)


def misread_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page quotes whose bid or ask is far from the prices around it.

    Writes all page quotes once, divided by whether they are misread: the folder
    ``misread=true`` is the quarantine, ``misread=false`` the table for later statistics."""
    judged = quality.misread_sides(cut_lineage(page_ingest_rows(spark, data_dir)))
    table = _written(judged.withColumn("misread", F.col("side").isNotNull()), output_path(spark, "judged_quotes"), "misread")
    return table.where("misread").select("seq", "isin", "observed_ts", "bid", "ask", "usual_price", "side")


def missing_minute_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument and session, how many minutes have a quote from the pages, and how many
    lack one for which cause. Only pages around sessions are parsed, and only once."""
    use_utc(spark)
    pages, instruments = read_pages(spark, data_dir), read_instruments(spark, data_dir)
    sessions = read_sessions(spark, data_dir)
    tracked = with_instrument(pages.where(usable(F.col("http_status"))), instruments, "mic")
    # the last minute may end after the close
    longer = sessions.withColumn("market_close", F.col("market_close") + F.make_dt_interval(mins=F.lit(1)))
    parsed = page_fields(within_sessions(tracked, longer, "observed_ts"), keep=("mic",))
    quotes = parsed.where("bid is not null and ask is not null").select("isin", "mic", "observed_ts", "exchange_ts")
    return quality.minute_causes(pages, cut_lineage(quotes), instruments, sessions)


# Reference SQL (DuckDB, tables registered as views under their names).
CURATED_HISTORY_SQL = CLEAN_HISTORY_SQL + """,
flagged AS (
  SELECT h.isin, exchange_ts, observed_ts, bid, ask, last, spread_pct,
    exchange_ts IS NULL AS untimed,
    bid IS NULL OR ask IS NULL OR spread_pct IS NULL AS incomplete,
    coalesce(ask < bid, false) AS crossed,
    coalesce(bid <= ask AND (last < bid OR last > ask), false) AS last_outside,
    NOT EXISTS (FROM trading_sessions s
      WHERE s.mic = i.mic AND h.observed_tz BETWEEN s.market_open AND s.market_close) AS off_session,
    coalesce(observed_ts - exchange_ts > INTERVAL 300 SECOND, false) AS stale
  FROM history h JOIN instruments i USING (isin)
)
SELECT *, NOT (untimed OR incomplete OR crossed OR last_outside OR off_session OR stale) AS usable FROM flagged
"""
