"""The history reports against reference SQL run by DuckDB on the same tables.

Each report is run at a mid-size scale and on the small table copy that holds
nulls, repeated lines and repeated keys, and must return the same rows.
"""

from __future__ import annotations

import pytest

from compare import assert_frames_match, duck_connection
from quotelab.plans import history_reports as hr

CASES = [
    (hr.hourly_stats, hr.HOURLY_STATS_SQL),
    (hr.daily_stats, hr.DAILY_STATS_SQL),
    (hr.summary_stats, hr.SUMMARY_STATS_SQL),
    (hr.local_hourly_stats, hr.LOCAL_HOURLY_STATS_SQL),
    (hr.weekday_hour_profile, hr.WEEKDAY_HOUR_PROFILE_SQL),
    (hr.crossed_locked_quotes, hr.CROSSED_LOCKED_QUOTES_SQL),
    (hr.exact_daily_median, hr.EXACT_DAILY_MEDIAN_SQL),
    (hr.widest_spread_minutes, hr.WIDEST_SPREAD_MINUTES_SQL),
    (hr.chronological_order, hr.CHRONOLOGICAL_ORDER_SQL),
    (hr.rolling_spread_mean, hr.ROLLING_SPREAD_MEAN_SQL),
    (hr.price_jumps, hr.PRICE_JUMPS_SQL),
    (hr.time_weighted_spreads, hr.TIME_WEIGHTED_SPREADS_SQL),
    (hr.spread_volatility_regimes, hr.SPREAD_VOLATILITY_REGIMES_SQL),
    (hr.cheapest_hour_backtest, hr.CHEAPEST_HOUR_BACKTEST_SQL),
    (hr.venue_open_auction_spreads, hr.VENUE_OPEN_AUCTION_SPREADS_SQL),
    (hr.market_overlap_spreads, hr.MARKET_OVERLAP_SPREADS_SQL),
    (hr.cheaper_substitutes, hr.CHEAPER_SUBSTITUTES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    actual = job(spark, data_dir).toPandas()
    expected = duck_connection(data_dir).execute(sql).df()
    assert_frames_match(actual, expected, rel=1e-7, abs_=1e-9)
