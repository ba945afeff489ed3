"""Jobs on a market small enough to work out their results by hand.

Rows are given as text and numbers: times as day and clock in UTC, dates as ``D05``, numbers
rounded to six decimals.
"""

from __future__ import annotations

import datetime

import pytest

import small_market
from quotelab.plans import archive_checks, history_reports, page_jobs, store_jobs, venue_jobs
from quotelab.streaming import pages as streaming

MODULES = (archive_checks, history_reports, page_jobs, store_jobs, venue_jobs, streaming)

#: By job: the columns that are compared, then the rows.
EXPECTED = {
    "venue_open_auction_spreads": (
        "mic n_open open_spread_mean n_rest rest_spread_mean",
        [
            ("QNYC", 0, None, 1, 2.0),
            ("QPAR", 0, None, 2, 1.5),
        ],
    ),
    "market_overlap_spreads": (
        "isin other_mic n_shared shared_spread_mean n_alone alone_spread_mean",
        [
            ("ALPHA", "QLIS", 0, None, 3, 2.333333),
            ("ALPHA", "QNYC", 1, 4.0, 2, 1.5),
            ("BETA", "QLIS", 0, None, 1, 2.0),
            ("BETA", "QPAR", 1, 2.0, 0, None),
        ],
    ),
    "local_daily_stats": (
        "isin date spread_pct_mean spread_pct_min spread_pct_max n_observations first_ts last_ts",
        [
            ("ALPHA", "D05", 2.333333, 1.0, 4.0, 3, "05 09:00:00", "05 16:00:00"),
            ("ALPHA", "D06", None, None, None, 0, "06 08:05:00", "06 08:05:00"),
            ("BETA", "D05", 2.0, 2.0, 2.0, 1, "05 15:00:00", "05 15:00:00"),
        ],
    ),
    "spread_rollup": (
        "level mic isin month spread_pct_mean n_observations",
        [
            (0, None, None, None, 2.25, 4),
            (1, "QNYC", None, None, 2.0, 1),
            (1, "QPAR", None, None, 2.333333, 3),
            (2, "QNYC", "BETA", None, 2.0, 1),
            (2, "QPAR", "ALPHA", None, 2.333333, 3),
            (3, "QNYC", "BETA", "D01", 2.0, 1),
            (3, "QPAR", "ALPHA", "D01", 2.333333, 3),
        ],
    ),
    "venue_hourly_stats": (
        "mic local_hour n_instruments n_observations spread_pct_mean spread_pct_median_of_means",
        [
            ("QNYC", 10, 1, 1, 2.0, 2.0),
            ("QPAR", 10, 1, 2, 1.5, 1.5),
            ("QPAR", 17, 1, 1, 4.0, 4.0),
        ],
    ),
    "capture_latency_stats": (
        "isin date n lag_min lag_mean lag_max n_over_120",
        [
            ("ALPHA", "D05", 3, -580.0, 1008.333333, 3600.0, 1),
            ("ALPHA", "D06", 1, 0.0, 0.0, 0.0, 0),
            ("BETA", "D05", 1, 30.0, 30.0, 30.0, 0),
        ],
    ),
    "approx_spread_quantiles": (
        "isin hour n p05 p25 p50 p75 p95",
        [
            ("ALPHA", 16, 1, 4.0, 4.0, 4.0, 4.0, 4.0),
            ("ALPHA", 9, 2, 1.0, 1.0, 1.0, 2.0, 2.0),
            ("BETA", 15, 1, 2.0, 2.0, 2.0, 2.0, 2.0),
        ],
    ),
    "time_buckets": (
        "isin exchange_ts hour date spread_pct",
        [
            ("ALPHA", "05 09:00:00", 9, "D05", 2.0),
            ("ALPHA", "05 09:10:00", 9, "D05", 1.0),
            ("ALPHA", "05 16:00:00", 16, "D05", 4.0),
            ("ALPHA", "06 08:05:00", 8, "D06", None),
            ("BETA", "05 15:00:00", 15, "D05", 2.0),
        ],
    ),
    "intraday_series": (
        "isin exchange_ts spread_pct spread_pct_mean mean_label",
        [
            ("ALPHA", "05 09:00:00", 2.0, 2.25, "2.2500%"),
            ("ALPHA", "05 09:10:00", 1.0, 2.25, "2.2500%"),
            ("ALPHA", "05 16:00:00", 4.0, 2.25, "2.2500%"),
            ("ALPHA", "06 08:05:00", None, 2.25, "2.2500%"),
            ("BETA", "05 15:00:00", 2.0, 2.0, "2.0000%"),
        ],
    ),
    "last_outside_quote": (
        "isin exchange_ts bid ask last side",
        [
            ("ALPHA", "05 09:10:00", 99.5, 100.5, 102.0, "above"),
        ],
    ),
    "instrument_summary_enriched": (
        "isin name ticker mic currency spread_pct_mean spread_pct_std spread_abs_mean n_observations",
        [
            ("ALPHA", " Alpha \xa0Fund ", "ALF", "QPAR", "EUR", 2.25, 1.2583, 2.25, 5),
            ("BETA", "Beta Fund", "BET", "QNYC", "USD", 2.0, None, 1.0, 1),
        ],
    ),
    "extraction_quality_daily": (
        "isin date n_pages n_quotes n_no_response n_http_error n_no_bid n_no_ask n_no_time n_no_last",
        [
            ("ALPHA", "D05", 7, 5, 1, 1, 0, 0, 0, 0),
            ("BETA", "D05", 1, 0, 0, 0, 1, 0, 0, 0),
            ("BETA", "D06", 1, 1, 0, 0, 0, 0, 0, 0),
            ("STRANGER", "D05", 1, 1, 0, 0, 0, 0, 0, 0),
        ],
    ),
    "page_label_variants": (
        "label side n_pairs n_pages n_numeric first_seen last_seen",
        [
            ("Best Ask", "ask", 8, 8, 8, "05 09:00:02", "06 15:00:00"),
            ("Best Bid", "bid", 8, 8, 7, "05 09:00:02", "06 15:00:00"),
        ],
    ),
    "page_duplicates": (
        "first_seq last_seq n_copies isin observed_ts",
        [
            (2, 3, 2, "ALPHA", "05 09:00:02"),
        ],
    ),
    "late_pages": (
        "seq isin observed_ts newest_before lateness_s",
        [
            (10, "STRANGER", "05 10:00:00", "06 15:00:00", 104400.0),
            (5, "ALPHA", "05 09:18:00", "05 09:20:00", 120.0),
            (8, "BETA", "05 15:00:00", "05 18:00:00", 10800.0),
        ],
    ),
    "untracked_isins": (
        "isin source n_rows first_seen last_seen",
        [
            ("STRANGER", "archive", 1, "05 15:01:00", "05 15:01:00"),
            ("STRANGER", "pages", 1, "05 10:00:00", "05 10:00:00"),
        ],
    ),
    "instrument_table": (
        "isin name ticker mic currency tz first_session last_session",
        [
            ("ALPHA", " Alpha \xa0Fund ", "ALF", "QPAR", "EUR", "Europe/Paris", "D05", "D06"),
            ("BETA", "Beta Fund", "BET", "QNYC", "USD", "America/New_York", "D05", "D05"),
        ],
    ),
    "clean_instrument_names": (
        "isin name name_clean changed",
        [
            ("ALPHA", " Alpha \xa0Fund ", "Alpha Fund", True),
            ("BETA", "Beta Fund", "Beta Fund", False),
        ],
    ),
    "instrument_lookup": (
        "seq isin mic tz observed_ts",
        [
            (1, "ALPHA", "QPAR", "Europe/Paris", "05 09:00:10"),
            (2, "ALPHA", "QPAR", "Europe/Paris", "05 09:00:02"),
            (3, "ALPHA", "QPAR", "Europe/Paris", "05 09:00:02"),
            (4, "ALPHA", "QPAR", "Europe/Paris", "05 09:20:00"),
            (7, "ALPHA", "QPAR", "Europe/Paris", "05 18:00:00"),
            (9, "BETA", "QNYC", "America/New_York", "06 15:00:00"),
        ],
    ),
    "trading_day_filter": (
        "seq isin mic session_date observed_ts",
        [
            (1, "ALPHA", "QPAR", "D05", "05 09:00:10"),
            (2, "ALPHA", "QPAR", "D05", "05 09:00:02"),
            (3, "ALPHA", "QPAR", "D05", "05 09:00:02"),
            (4, "ALPHA", "QPAR", "D05", "05 09:20:00"),
            (7, "ALPHA", "QPAR", "D05", "05 18:00:00"),
        ],
    ),
    "calendar_coverage": (
        "mic local_date n_quotes after_calendar_end",
        [
            ("QNYC", "D06", 1, True),
        ],
    ),
    "session_validation": (
        "mic session_date n_rows problem",
        [
            ("QLIS", "D05", 1, "inverted"),
            ("QPAR", "D06", 2, "repeated"),
        ],
    ),
    "out_of_hours_captures": (
        "isin date n_lines n_out_of_hours share",
        [
            ("ALPHA", "D05", 7, 1, 0.142857),
            ("ALPHA", "D06", 1, 0, 0.0),
            ("BETA", "D05", 1, 0, 0.0),
        ],
    ),
    "in_session_hourly_stats": (
        "isin local_hour spread_pct_mean spread_pct_min spread_pct_max spread_pct_std n_observations",
        [
            ("ALPHA", 10, 1.5, 1.0, 2.0, 0.707107, 2),
            ("ALPHA", 9, None, None, None, None, 0),
            ("BETA", 10, 2.0, 2.0, 2.0, None, 1),
        ],
    ),
    "session_phase_stats": (
        "isin phase n_observations spread_pct_mean spread_pct_max",
        [
            ("ALPHA", "core", 2, 1.5, 2.0),
            ("BETA", "core", 1, 2.0, 2.0),
        ],
    ),
    "session_coverage": (
        "isin session_date n_minutes covered coverage",
        [
            ("ALPHA", "D05", 510, 3, 0.005882),
            ("ALPHA", "D06", 510, 1, 0.001961),
            ("BETA", "D05", 390, 1, 0.002564),
        ],
    ),
    "stale_exchange_times": (
        "isin exchange_ts n_lines first_capture last_capture span_s",
        [
            ("ALPHA", "05 09:00:00", 3, "05 09:00:05", "05 09:07:00", 415.0),
        ],
    ),
    "spread_recompute_check": (
        "file_path line_no field stored recomputed",
        [
            ("c2/ALPHA_2026-01-05.csv", 4, "midprice", None, 100.0),
            ("c2/ALPHA_2026-01-05.csv", 4, "spread_abs", None, 0.0),
            ("c2/ALPHA_2026-01-05.csv", 4, "spread_pct", None, 0.0),
        ],
    ),
    "minute_conflicts": (
        "isin date n_minutes n_multi n_multi_collector n_conflicting",
        [
            ("ALPHA", "D05", 3, 1, 1, 1),
            ("ALPHA", "D06", 1, 0, 0, 0),
            ("BETA", "D05", 1, 0, 0, 0),
        ],
    ),
    "approx_distinct_minutes": (
        "isin date n_lines n_minutes_est",
        [
            ("ALPHA", "D05", 6, 3),
            ("ALPHA", "D06", 1, 1),
            ("BETA", "D05", 1, 1),
        ],
    ),
    "archive_line_quarantine": (
        "file_path line_no isin reason",
        [
            ("c1/BETA_2026-01-05.csv", 3, "STRANGER", "untracked"),
            ("c2/ALPHA_2026-01-05.csv", 3, "ALPHA", "bad_exchange_time"),
            ("c2/ALPHA_2026-01-05.csv", 4, "ALPHA", "truncated"),
        ],
    ),
    "parse_exchange_time": (
        "timestamp_euronext exchange_ts kind",
        [
            ("05/01/2026 - 10:08 CET", "05 09:08:00", "page"),
            ("2026-01-05T10:00:00+01:00", "05 09:00:00", "iso"),
            ("2026-01-05T10:10:00+01:00", "05 09:10:00", "iso"),
            ("2026-01-05T16:00:00+01:00", "05 15:00:00", "iso"),
            ("2026-01-05T16:01:00+01:00", "05 15:01:00", "iso"),
            ("2026-01-05T17:00:00+01:00", "05 16:00:00", "iso"),
            ("2026-01-06T09:05:00+01:00", "06 08:05:00", "iso"),
        ],
    ),
    "dedup_first": (
        "seq isin exchange_ts bid ask spread_pct",
        [
            (2, "ALPHA", "05 09:00:00", 99.0, 101.0, 2.0),
            (4, "ALPHA", "05 09:20:00", 98.0, 102.0, 4.0),
        ],
    ),
    "union_quotes": (
        "source seq file_path line_no exchange_ts spread_pct",
        [
            ("archive", None, "c1/ALPHA_2026-01-05.csv", 2, "05 09:00:00", 2.0),
            ("archive", None, "c1/ALPHA_2026-01-05.csv", 3, "05 09:00:00", 1.0),
            ("archive", None, "c1/ALPHA_2026-01-05.csv", 3, "05 09:00:00", 1.0),
            ("archive", None, "c1/ALPHA_2026-01-05.csv", 4, "05 09:10:00", 1.0),
            ("archive", None, "c1/ALPHA_2026-01-05.csv", 5, "05 16:00:00", 4.0),
            ("archive", None, "c1/BETA_2026-01-05.csv", 2, "05 15:00:00", 2.0),
            ("archive", None, "c2/ALPHA_2026-01-05.csv", 2, "05 09:00:00", 2.0),
            ("archive", None, "c2/ALPHA_2026-01-05.csv", 3, None, 2.0),
            ("archive", None, "c2/ALPHA_2026-01-05.csv", 4, "06 08:05:00", None),
            ("pages", 1, None, None, "05 09:00:00", 1.0),
            ("pages", 2, None, None, "05 09:00:00", 2.0),
            ("pages", 3, None, None, "05 09:00:00", 2.0),
            ("pages", 4, None, None, "05 09:20:00", 4.0),
        ],
    ),
    "source_reconciliation": (
        "isin date n_archive n_pages n_both n_price_diff max_abs_spread_diff",
        [
            ("ALPHA", "D05", 3, 2, 1, 0, 0.0),
            ("ALPHA", "D06", 1, 0, 0, 0, None),
            ("BETA", "D05", 1, 0, 0, 0, None),
        ],
    ),
    "quote_history_merge": (
        "isin exchange_ts observed_ts bid ask spread_pct source seq",
        [
            ("ALPHA", "05 09:00:00", "05 09:00:02", 99.0, 101.0, 2.0, "pages", 2),
            ("ALPHA", "05 09:10:00", "05 09:00:20", 99.5, 100.5, 1.0, "archive", None),
            ("ALPHA", "05 09:20:00", "05 09:20:00", 98.0, 102.0, 4.0, "pages", 4),
            ("ALPHA", "05 16:00:00", "05 17:00:00", 98.0, 102.0, 4.0, "archive", None),
            ("ALPHA", "06 08:05:00", "06 08:05:00", 100.0, 100.0, None, "archive", None),
            ("ALPHA", None, "05 09:08:00", 99.0, 101.0, 2.0, "archive", None),
            ("BETA", "05 15:00:00", "05 15:00:30", 49.5, 50.5, 2.0, "archive", None),
        ],
    ),
    "incremental_archive_import": (
        "isin exchange_ts exchange_ts_raw spread_pct file_path line_no",
        [
            ("ALPHA", "05 09:00:00", None, 2.0, "c1/ALPHA_2026-01-05.csv", 2),
            ("ALPHA", "05 09:10:00", None, 1.0, "c1/ALPHA_2026-01-05.csv", 4),
            ("ALPHA", "05 16:00:00", None, 4.0, "c1/ALPHA_2026-01-05.csv", 5),
            ("ALPHA", "06 08:05:00", None, None, "c2/ALPHA_2026-01-05.csv", 4),
            ("ALPHA", None, "05/01/2026 - 10:08 CET", 2.0, "c2/ALPHA_2026-01-05.csv", 3),
            ("BETA", "05 15:00:00", None, 2.0, "c1/BETA_2026-01-05.csv", 2),
        ],
    ),
    "stats_report": (
        "isin spread_pct_mean spread_pct_min spread_pct_max spread_pct_std spread_abs_mean n_observations date_start date_end",
        [
            ("ALPHA", 2.25, 1.0, 4.0, 1.2583, 2.25, 5, "2026-01-05 09:00:00+00:00", "2026-01-06 08:05:00+00:00"),
            ("BETA", 2.0, 2.0, 2.0, None, 1.0, 1, "2026-01-05 15:00:00+00:00", "2026-01-05 15:00:00+00:00"),
        ],
    ),
    "chart_tables": (
        "isin chart n_rows",
        [
            ("ALPHA", "density", 200),
            ("ALPHA", "error_bars", 3),
            ("ALPHA", "histogram", 30),
            ("ALPHA", "series", 4),
            ("BETA", "error_bars", 1),
            ("BETA", "histogram", 30),
            ("BETA", "series", 1),
        ],
    ),
    "quote_store_compaction": (
        "seq isin exchange_ts spread_pct capture_date",
        [
            (1, "ALPHA", "05 09:00:00", 1.0, "D05"),
            (2, "ALPHA", "05 09:00:00", 2.0, "D05"),
            (3, "ALPHA", "05 09:00:00", 2.0, "D05"),
            (4, "ALPHA", "05 09:20:00", 4.0, "D05"),
        ],
    ),
    "stream_spread_bars": (
        "isin bar_start open high low close mean n",
        [
            ("ALPHA", "05 09:00:00", 2.0, 2.0, 2.0, 2.0, 2.0, 1),
            ("ALPHA", "05 09:20:00", 4.0, 4.0, 4.0, 4.0, 4.0, 1),
        ],
    ),
    "hourly_error_bars": (
        "isin hour position spread_pct_mean err err_lo err_hi",
        [
            ("ALPHA", 16, 2, 4.0, 0.0, 4.0, 4.0),
            ("ALPHA", 8, 0, None, 0.0, None, None),
            ("ALPHA", 9, 1, 1.5, 0.707107, 0.792893, 2.207107),
            ("BETA", 15, 0, 2.0, 0.0, 2.0, 2.0),
        ],
    ),
    "snapshot_scan": (
        "seq status has_quote_block",
        [
            (1, "ok", True),
            (10, "ok", True),
            (2, "ok", True),
            (3, "ok", True),
            (4, "ok", True),
            (5, "error", False),
            (6, "failed", None),
            (7, "ok", True),
            (8, "ok", True),
            (9, "ok", True),
        ],
    ),
    "format_timestamps": (
        "seq observed_local exchange_local file_date exchange_utc_text",
        [
            (1, "2026-01-05T10:00:10+01:00", "2026-01-05T10:00:00+01:00", "2026-01-05", "2026-01-05 09:00:00+00:00"),
            (2, "2026-01-05T10:00:02+01:00", "2026-01-05T10:00:00+01:00", "2026-01-05", "2026-01-05 09:00:00+00:00"),
            (3, "2026-01-05T10:00:02+01:00", "2026-01-05T10:00:00+01:00", "2026-01-05", "2026-01-05 09:00:00+00:00"),
            (4, "2026-01-05T10:20:00+01:00", "2026-01-05T10:20:00+01:00", "2026-01-05", "2026-01-05 09:20:00+00:00"),
        ],
    ),
    "time_weighted_spreads": (
        "isin session_date n_quotes covered_s spread_pct_twa spread_pct_mean",
        [
            ("ALPHA", "D05", 3, 27000.0, 1.222222, 2.333333),
            ("BETA", "D05", 1, 21600.0, 2.0, 2.0),
        ],
    ),
    "archive_repair": (
        "file_path line_no exchange_ts midprice spread_abs spread_pct time_repaired spread_repaired",
        [
            ("c1/ALPHA_2026-01-05.csv", 2, "05 09:00:00", 100.0, 2.0, 2.0, False, False),
            ("c1/ALPHA_2026-01-05.csv", 3, "05 09:00:00", 100.0, 1.0, 1.0, False, False),
            ("c1/ALPHA_2026-01-05.csv", 4, "05 09:10:00", 100.0, 1.0, 1.0, False, False),
            ("c1/ALPHA_2026-01-05.csv", 5, "05 16:00:00", 100.0, 4.0, 4.0, False, False),
            ("c1/BETA_2026-01-05.csv", 2, "05 15:00:00", 50.0, 1.0, 2.0, False, False),
            ("c1/BETA_2026-01-05.csv", 3, "05 15:01:00", 1.5, 1.0, 66.6667, False, False),
            ("c2/ALPHA_2026-01-05.csv", 2, "05 09:00:00", 100.0, 2.0, 2.0, False, False),
            ("c2/ALPHA_2026-01-05.csv", 3, "05 09:08:00", 100.0, 2.0, 2.0, True, False),
            ("c2/ALPHA_2026-01-05.csv", 4, "06 08:05:00", 100.0, 0.0, 0.0, False, True),
        ],
    ),
    "collector_scorecard": (
        "collector date n_lines n_repeated n_isins n_untimed n_cut n_clock_steps longest_pause_s n_only_here",
        [
            ("c1", "D05", 6, 1, 3, 0, 0, 1, 21595.0, 4),
            ("c2", "D05", 2, 0, 1, 1, 0, 0, 60.0, 0),
            ("c2", "D06", 1, 0, 1, 0, 1, 0, None, 1),
        ],
    ),
    "collection_report": (
        "isin n_files n_lines n_observations spread_pct_mean spread_pct_min spread_pct_max spread_pct_std spread_abs_mean date_start date_end",
        [
            ("ALPHA", 1, 4, 2, 3.0, 2.0, 4.0, 1.4142, 3.0, "2026-01-05 09:00:00+00:00", "2026-01-05 09:20:00+00:00"),
        ],
    ),
    "market_hours_filter": (
        "seq isin mic observed_ts market_open market_close",
        [
            (1, "ALPHA", "QPAR", "05 09:00:10", "05 08:00:00", "05 16:30:00"),
            (2, "ALPHA", "QPAR", "05 09:00:02", "05 08:00:00", "05 16:30:00"),
            (3, "ALPHA", "QPAR", "05 09:00:02", "05 08:00:00", "05 16:30:00"),
            (4, "ALPHA", "QPAR", "05 09:20:00", "05 08:00:00", "05 16:30:00"),
        ],
    ),
}


def plain(value):
    if isinstance(value, datetime.datetime):
        return f"{value:%d %H:%M:%S}"
    if isinstance(value, datetime.date):
        return f"{value:D%d}"
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, str):
        for name in ("ALPHA", "BETA", "STRANGER"):
            value = value.replace(getattr(small_market, name), name)
    return value


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("market"))
    small_market.write_tables(spark, folder)
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_job(spark, market, name):
    columns, rows = EXPECTED[name]
    job = next(getattr(m, name) for m in MODULES if hasattr(m, name))
    found = job(spark, market).select(*columns.split()).collect()
    assert sorted((tuple(map(plain, r)) for r in found), key=str) == rows


def test_profiles_of_hourly_spreads(spark, market):
    """ALPHA's spread is 1.5 at 10 h and 4 at 17 h, 2.75 on average; hours without quotes count as 1."""
    found = {r.isin: r for r in history_reports.spread_profile_clusters(spark, market).collect()}
    alpha = found[small_market.ALPHA]
    assert (alpha.n_hours, alpha.peak_hour, alpha.cheapest_hour) == (2, 17, 10)
    assert {round(x, 4) for x in alpha.profile} == {1.0, round(1.5 / 2.75, 4), round(4 / 2.75, 4)}
    assert alpha.cluster != found[small_market.BETA].cluster
