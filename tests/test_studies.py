"""Studies of spreads on made-up histories whose answers are stated."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import functions as F

from quotelab.operators import studies
from quotelab.functions.timefmt import labelled_time_to_utc

START = datetime.date(2025, 11, 3)


def _history(spark, rows):
    """Quotes as (isin, day number, clock, spread)."""
    text = [(i, f"{START + datetime.timedelta(d)} {clock}", float(s)) for i, d, clock, s in rows]
    return spark.createDataFrame(text, "isin string, t string, spread_pct double").select(
        "isin", F.col("t").cast("timestamp").alias("exchange_ts"), "spread_pct", F.lit("UTC").alias("tz"), F.lit("M").alias("mic")
    )


def test_days_outside_their_band(spark):
    """Means go 1, 3, 1, 3, ... over 20 days with a long gap; then come 5, 2 and -1."""
    days = [*range(10), *range(100, 110), 110, 111, 112]
    means = [1.0, 3.0] * 10 + [5.0, 2.0, -1.0]
    rows = [("A", START + datetime.timedelta(d), m, 7) for d, m in zip(days, means)]
    rows += [("B", START + datetime.timedelta(d), 1.0 if d < 18 else 99.0, 1) for d in range(20)]  # too few to judge
    rows += [("A", START + datetime.timedelta(50), None, 0)]
    daily = spark.createDataFrame(rows, "isin string, date date, spread_pct_mean double, n_observations long")
    found = studies.days_outside_band(daily).orderBy("date").collect()
    assert [(r.isin, (r.date - START).days, r.day_mean, r.side) for r in found] == [("A", 110, 5.0, "above"), ("A", 112, -1.0, "below")]
    assert found[0].band_mean == 2.0 and math.isclose(found[0].band_std, math.sqrt(20 / 19))


def test_cheapest_hour_is_chosen_from_earlier_days(spark):
    """9 h and 11 h tie at 1 until day 20; day 21 has no quote at 9 h; on day 22 it is dear."""
    rows = [("A", d, f"{h}:30:00", s) for d in range(20) for h, s in (("09", 1), ("10", 2), ("11", 1))]
    rows += [("A", 20, "09:10:00", 1), ("A", 20, "10:10:00", 5), ("A", 21, "10:10:00", 1), ("A", 22, "09:10:00", 4), ("A", 22, "12:10:00", 2)]
    rows += [("B", d, "09:00:00", 1) for d in range(20)]
    found = [tuple(r) for r in studies.cheapest_hour_backtest(_history(spark, rows)).collect()]
    assert found == [("A", 2, 2.5, 3.0, 1)]


def test_forecasts_know_only_the_days_before(spark):
    def rows(late):
        early = [("A", d, f"{h:02}:00:00", 1 + h % 3 + d % 2) for d in range(60) for h in (9, 10, 11)]
        return early + [("A", d, f"{h:02}:00:00", late) for d in range(60, 80) for h in (9, 12)] + [("B", 79, "09:00:00", 1)]

    low, high = (
        {(r.date, r.hour): r for r in studies.spread_forecast(_history(spark, rows(x))).collect()} for x in (0, 50)
    )
    assert len(low) == 40 and low.keys() == high.keys()
    for key, row in low.items():
        assert (row.baseline, row.forecast) == (high[key].baseline, high[key].forecast)
        assert math.isfinite(row.forecast) and (row.actual, high[key].actual) == (0, 50)
    baselines = {hour: round(r.baseline, 6) for (_, hour), r in low.items()}
    assert baselines == {9: 1.5, 12: 2.5}  # 12 h has no known quotes, so all hours count
    assert studies.spread_forecast(_history(spark, rows(1)).limit(0)).collect() == []


def test_time_weights(spark):
    """Spread 2 holds for an hour, then 4 for half an hour; a repeat of 4 changes no weight."""
    sessions = spark.sql("select 'M' mic, date'2025-11-03' session_date, timestamp'2025-11-03 09:00:00' market_open, timestamp'2025-11-03 11:30:00' market_close")
    rows = [("A", 0, "10:00:00", 2), ("A", 0, "11:00:00", 4), ("B", 0, "11:30:00", 7), ("A", 0, "12:00:00", 9)]
    found = {r.isin: r for r in studies.time_weighted_spreads(_history(spark, rows), sessions).collect()}
    more = studies.time_weighted_spreads(_history(spark, [*rows, ("A", 0, "11:10:00", 4)]), sessions).where("isin = 'A'").first()
    a, b = found["A"], found["B"]
    assert (a.n_quotes, a.covered_s, round(a.spread_pct_twa, 9), a.spread_pct_mean) == (2, 5400.0, round(8 / 3, 9), 3.0)
    assert (b.n_quotes, b.covered_s, b.spread_pct_twa, b.spread_pct_mean) == (1, 0.0, None, 7.0)
    assert math.isclose(more.spread_pct_twa, a.spread_pct_twa)


def test_repeated_autumn_hour_is_told_by_its_label(spark):
    times = {
        "26/10/2025 - 02:30 CEST": "2025-10-26 00:30:00",
        "26/10/2025 - 02:30 CET": "2025-10-26 01:30:00",
        "1/7/2025 - 9:05 CET": "2025-07-01 07:05:00",
        "1/12/2025 - 9:05 CEST": "2025-12-01 08:05:00",
        "31/02/2025 - 09:05 CET": "None",
        "01/07/2025 - 09:05": "None",
    }
    df = spark.createDataFrame([(t,) for t in times], "t string")
    assert {r.t: str(r.u) for r in df.select("t", labelled_time_to_utc(F.col("t")).cast("string").alias("u")).collect()} == times
