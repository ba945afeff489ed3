"""Alerts on wide spreads, on made-up quotes and from a stream whose pages arrive out of order."""

from __future__ import annotations

from collections import defaultdict
from statistics import fmean

from pyspark.sql import functions as F

from quotelab.operators import alerts
from quotelab.plans import store_jobs
from quotelab.session import output_path
from quotelab.streaming import pages as streaming


def plain_alerts(quotes):
    """Alerts of (isin, exchange_ts, spread_pct), day by day."""
    days = defaultdict(lambda: defaultdict(list))
    for isin, ts, spread in sorted(q for q in quotes if q[1] is not None and q[2] is not None):
        days[isin][ts.date()].append((ts, spread))
    found = set()
    for isin, of_isin in days.items():
        usual = None
        for day in sorted(of_isin):
            run = []
            for ts, spread in [*of_isin[day], (None, None)]:
                if spread is not None and usual is not None and spread > 2 * usual + 1e-9:
                    run.append((ts, spread))
                elif run:
                    found.add((isin, run[0][0], run[-1][0], len(run), max(s for _, s in run), round(usual, 9)))
                    run = []
            usual = fmean(s for _, s in of_isin[day])
    return found


def _tuples(df):
    cols = ("isin", "start_ts", "end_ts", "n_quotes", "peak_spread_pct", F.round("usual_spread_pct", 9))
    return {tuple(r) for r in df.select(*cols).collect()}


def test_runs_of_wide_quotes(spark):
    """The usual spread is 0.1 from the first day; exactly twice that isn't wide."""
    rows = [("A", f"2026-01-0{d} 10:0{m}:00", s) for d, m, s in [
        (5, 0, 0.1), (7, 0, 0.3), (7, 1, 0.5), (7, 2, 0.2), (7, 3, 0.21), (7, 4, None), (7, 5, 0.4), (8, 0, 9.0)]]
    rows.append(("B", "2026-01-07 10:00:00", 5.0))
    text = spark.createDataFrame(rows, "isin string, t string, spread_pct double")
    history = store_jobs.with_day(text.withColumn("exchange_ts", F.col("t").cast("timestamp")))
    found = alerts.wide_runs(history, alerts.usual_spreads(streaming.daily_spreads(history)))
    short = {(r[0], f"{r[1]:%d %H:%M}", f"{r[2]:%H:%M}", r[3], r[4]) for r in _tuples(found)}
    # a quote without a spread doesn't break a run
    assert short == {("A", "07 10:00", "10:01", 2, 0.5), ("A", "07 10:03", "10:05", 2, 0.4), ("A", "08 10:00", "10:00", 1, 9.0)}


def test_stream_corrects_alerts_as_pages_arrive(spark, data_root, tmp_path):
    """Three files arrive, each followed by a restart; days are spread over all of them."""
    source = f"{data_root}/sf0.001"
    for table in ("instruments", "trading_sessions"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(str(tmp_path / f"{table}.parquet"))
    pages = spark.read.parquet(f"{source}/quote_pages.parquet")
    root, seen = output_path(spark, "alerts-test"), []
    for part in (2, 0, 1):
        arriving = pages.where(F.pmod(F.xxhash64("seq"), F.lit(3)) == part)
        arriving.coalesce(1).write.mode("append").parquet(str(tmp_path / "quote_pages.parquet"))
        streaming.start_history_stream(spark, str(tmp_path), root, [streaming.refresh_alerts]).awaitTermination()
        quotes = store_jobs.dedup_first(spark, str(tmp_path)).select("isin", "exchange_ts", "spread_pct")
        seen.append(_tuples(streaming.stream_results(spark, root, "alerts", streaming.ALERTS)))
        assert seen[-1] == plain_alerts(tuple(r) for r in quotes.collect())
    assert seen[0] - seen[1] and seen[2]  # some alerts were withdrawn or changed
