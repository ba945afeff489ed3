"""Readers for the four input tables, each with its fixed schema.

``data_dir`` is any folder (local, HDFS, object store) holding
``instruments.parquet``, ``trading_sessions.parquet``,
``quote_archive.parquet`` and ``quote_pages.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelab import schemas


def _read(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked instruments: isin, name, ticker, mic, currency, tz."""
    return _read(spark, data_dir, "instruments", schemas.INSTRUMENTS)


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange calendar: one row per venue and trading day (copies possible)."""
    return _read(spark, data_dir, "trading_sessions", schemas.TRADING_SESSIONS)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collector CSV lines with every field as text."""
    return _read(spark, data_dir, "quote_archive", schemas.QUOTE_ARCHIVE)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured quote pages: seq, isin, observed_ts, http_status, html."""
    return _read(spark, data_dir, "quote_pages", schemas.QUOTE_PAGES)
