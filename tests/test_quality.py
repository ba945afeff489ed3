"""Quality flags, misread prices and missing minutes against plain versions on the same tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from statistics import median

import pytest

from compare import assert_frames_match, duck_connection
from quotelab.operators import quality
from quotelab.plans import page_jobs, quality_jobs, store_jobs
from quotelab.plans.venue_jobs import page_ingest_rows

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


@FOLDERS
def test_curated_history_matches_sql(spark, data_root, folder):
    found = quality_jobs.curated_history(spark, f"{data_root}/{folder}").toPandas()
    expected = duck_connection(f"{data_root}/{folder}").execute(quality_jobs.CURATED_HISTORY_SQL).df()
    assert_frames_match(found, expected, keys=["isin", "exchange_ts"])
    assert 0 < found["usable"].sum() < len(found)


def plain_misread(quotes):
    """Misread quotes of (isin, observed_ts, seq, bid, ask), by looking at each one's neighbours."""
    by_isin = defaultdict(list)
    for q in sorted(quotes):
        by_isin[q[0]].append(q)
    found = {}
    for rows in by_isin.values():
        for i, (_, _, seq, bid, ask) in enumerate(rows):
            near = rows[max(i - 5, 0):i] + rows[i + 1:i + 6]
            if near:
                usual = median(p for q in near for p in q[3:])
                wrong = [n for n, p in (("bid", bid), ("ask", ask)) if p > 2 * usual or p < usual / 2]
                if wrong:
                    found[seq] = (round(usual, 9), "both" if len(wrong) == 2 else wrong[0])
    return found


@FOLDERS
def test_misread_quotes(spark, data_root, folder):
    found = quality_jobs.misread_quotes(spark, f"{data_root}/{folder}").collect()
    quotes = page_ingest_rows(spark, f"{data_root}/{folder}").select("isin", "observed_ts", "seq", "bid", "ask").collect()
    assert {r.seq: (round(r.usual_price, 9), r.side) for r in found} == plain_misread(map(tuple, quotes))


def test_misread_sides_across_days_and_blocks(spark):
    """Prices made up for the test: every seventh bid and every eleventh ask is a size."""
    start = datetime(2026, 1, 5, 22, tzinfo=UTC)
    rows = [("A", start + timedelta(minutes=7 * i), i, 900.0 if i % 7 == 0 else 10.0, 3.0 if i % 11 == 0 else 10.5)
            for i in range(60)]
    rows += [("B", start, 100, 1.0, 900.0), ("C", start, 101, 1.0, 1.0), ("C", start, 102, 3.0, 1.0)]
    quotes = spark.createDataFrame(rows, "isin string, observed_ts timestamp, seq long, bid double, ask double")
    expected = plain_misread(rows)
    assert 100 not in expected and expected[102] == (1.0, "bid")
    for block in (3, 10, 5000):
        found = quality.misread_sides(quotes, block=block).collect()
        assert len(found) == len(rows)
        assert {r.seq: (r.usual_price, r.side) for r in found if r.side} == expected


def plain_causes(pages, records, history, instruments, sessions):
    """Causes by going through every minute of every session."""
    of_minute, any_page = defaultdict(list), set()
    for seq, isin, ts, status in pages:
        minute = ts.replace(second=0, microsecond=0)
        of_minute[isin, minute].append((seq, status))
        any_page.add(minute)
    counts = Counter()
    for isin, mic in instruments:
        for of_mic, date, opens, closes in set(sessions):
            minute = opens.replace(second=0, microsecond=0)
            minute += timedelta(minutes=minute < opens)
            while of_mic == mic and minute < closes:
                here = of_minute.get((isin, minute), [])
                if (isin, minute) in history:
                    cause = "covered"
                elif minute not in any_page:
                    cause = "collector_silent"
                elif not here:
                    cause = "not_polled"
                elif all(status is None or 400 <= status <= 599 for _, status in here):
                    cause = "request_failed"
                elif not any(seq in records for seq, _ in here):
                    cause = "no_quote"
                else:
                    cause = "other_time"
                counts[isin, date, cause] += 1
                minute += timedelta(minutes=1)
    return dict(counts)


@FOLDERS
def test_missing_minute_causes(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    found = quality_jobs.missing_minute_causes(spark, data_dir).collect()

    def rows(df, *columns):
        return [tuple(r) for r in df.select(*columns).collect()]

    expected = plain_causes(
        rows(spark.read.parquet(f"{data_dir}/quote_pages.parquet"), "seq", "isin", "observed_ts", "http_status"),
        {s for s, in rows(page_jobs.quote_records(spark, data_dir), "seq")},
        set(rows(store_jobs.dedup_first(spark, data_dir), "isin", "exchange_ts")),
        rows(spark.read.parquet(f"{data_dir}/instruments.parquet"), "isin", "mic"),
        rows(spark.read.parquet(f"{data_dir}/trading_sessions.parquet"), "mic", "session_date", "market_open", "market_close"),
    )
    assert {(r.isin, r.session_date, r.cause): r.n_minutes for r in found} == expected
    assert len({cause for _, _, cause in expected}) >= 5
