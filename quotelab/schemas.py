"""Fixed schemas of the input tables and of the typed quote rows.

Inputs are always read with these schemas, never inferred, so a drifting file
layout fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INSTRUMENTS = StructType(
    [
        StructField("isin", StringType()),
        StructField("name", StringType()),
        StructField("ticker", StringType()),
        StructField("mic", StringType()),
        StructField("currency", StringType()),
        StructField("tz", StringType()),
    ]
)

TRADING_SESSIONS = StructType(
    [
        StructField("mic", StringType()),
        StructField("session_date", DateType()),
        StructField("market_open", TimestampType()),
        StructField("market_close", TimestampType()),
    ]
)

# One row per collector CSV line, every field still text.
QUOTE_ARCHIVE = StructType(
    [
        StructField("file_path", StringType()),
        StructField("line_no", LongType()),
        StructField("timestamp_local", StringType()),
        StructField("timestamp_euronext", StringType()),
        StructField("isin", StringType()),
        StructField("bid", StringType()),
        StructField("ask", StringType()),
        StructField("last", StringType()),
        StructField("midprice", StringType()),
        StructField("spread_abs", StringType()),
        StructField("spread_pct", StringType()),
    ]
)

# The nine fields of a collector CSV line, in file order.
CSV_FIELDS = [
    "timestamp_local",
    "timestamp_euronext",
    "isin",
    "bid",
    "ask",
    "last",
    "midprice",
    "spread_abs",
    "spread_pct",
]

QUOTE_PAGES = StructType(
    [
        StructField("seq", LongType()),
        StructField("isin", StringType()),
        StructField("observed_ts", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("html", StringType()),
    ]
)

# Text pulled out of one page by the HTML pass; typing happens in Spark.
LABEL_PAIR = StructType([StructField("label", StringType()), StructField("value", StringType())])

# Columns of a typed quote extracted from a page, in output order.
QUOTE_COLUMNS = [
    "seq",
    "isin",
    "observed_ts",
    "exchange_ts",
    "exchange_ts_raw",
    "bid",
    "ask",
    "last",
    "midprice",
    "spread_abs",
    "spread_pct",
]

# Columns of a typed archive line in the history table, in output order.
HISTORY_COLUMNS = [
    "isin",
    "observed_ts",
    "exchange_ts",
    "exchange_ts_raw",
    "bid",
    "ask",
    "last",
    "midprice",
    "spread_abs",
    "spread_pct",
    "capture_date",
    "file_path",
    "line_no",
]
