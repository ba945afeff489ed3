"""Typing of the collector's CSV archive lines.

Archive lines arrive as text. Times are ISO-8601 with a numeric offset and
become UTC instants; prices and spreads are strict finite decimals; anything
else becomes NULL. Stored spreads are kept as written, never recomputed, so
statistics see exactly what the collector stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.functions.text import parse_number, strip_ws
from quotelab.functions.timefmt import iso_to_utc

PRICE_FIELDS = ["bid", "ask", "last", "midprice", "spread_abs", "spread_pct"]


def exchange_ts_raw(text, parsed):
    """The exchange-time text when it is non-empty and did not parse."""
    return F.when(parsed.isNull() & (strip_ws(text) != ""), text)


def typed_fields(text: DataFrame) -> list:
    """Typed columns of the nine collector fields held as text: isin,
    observed_ts, exchange_ts, exchange_ts_raw, the six prices and spreads,
    and capture_date (UTC date of observed_ts)."""
    observed = iso_to_utc(F.col("timestamp_local"))
    exchange = iso_to_utc(F.col("timestamp_euronext"))
    return [
        "isin",
        observed.alias("observed_ts"),
        exchange.alias("exchange_ts"),
        exchange_ts_raw(F.col("timestamp_euronext"), exchange).alias("exchange_ts_raw"),
        *[parse_number(F.col(c)).alias(c) for c in PRICE_FIELDS],
        F.to_date(observed).alias("capture_date"),
    ]


def typed_lines(archive: DataFrame) -> DataFrame:
    """Archive text rows -> typed rows (one per input row, copies kept).

    Output: file_path, line_no, isin, observed_ts, exchange_ts,
    exchange_ts_raw, bid, ask, last, midprice, spread_abs, spread_pct,
    capture_date (UTC date of observed_ts).
    """
    return archive.select("file_path", "line_no", *typed_fields(archive))
