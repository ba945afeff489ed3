"""Streams give the same result as the batch jobs over the same pages, and a
restarted ingest adds nothing twice."""

from __future__ import annotations

import uuid

import small_market
from compare import assert_frames_match
from quotelab import schemas
from quotelab.operators import stats
from quotelab.plans import store_jobs
from quotelab.plans.venue_jobs import page_ingest_rows
from quotelab.session import output_path
from quotelab.streaming import pages as streaming


def test_stream_ingest_equals_batch_and_restarts_cleanly(spark, odd_dir):
    root = output_path(spark, f"stream-test-{uuid.uuid4().hex[:6]}")
    store, ckpt = f"{root}/store", f"{root}/_checkpoint"
    streaming.start_page_ingest(spark, odd_dir, store, ckpt).awaitTermination()
    first = spark.read.parquet(store).count()
    streaming.start_page_ingest(spark, odd_dir, store, ckpt).awaitTermination()
    streamed = spark.read.parquet(store).select(*schemas.QUOTE_COLUMNS, "capture_date")
    assert streamed.count() == first
    batch = page_ingest_rows(spark, odd_dir).select(*schemas.QUOTE_COLUMNS, "capture_date")
    assert_frames_match(streamed.toPandas(), batch.toPandas(), rel=0, abs_=0)


def test_stream_ingest_writes_small_files_in_several_tasks(spark, tmp_path):
    """A made-up instrument with 100 quotes on each of 60 days."""
    html = small_market.html("1.%04d", "2.%04d", "05/01/2026 - 10:00 CET")
    tables = {
        "instruments": "select 'XX1' isin, 'One' name, 'ONE' ticker, 'XMIC' mic, 'EUR' currency, 'UTC' tz",
        "trading_sessions": """select 'XMIC' mic, date_add(date'2026-01-01', int(id)) session_date,
            timestamp(session_date) market_open, timestamp(date_add(session_date, 1)) market_close from range(60)""",
        "quote_pages": f"""select id seq, 'XX1' isin, timestamp_seconds(1767261600 + id % 60 * 86400 + id) observed_ts,
            200 http_status, format_string('{html}', id, id) html from range(6000)""",
    }
    for name, rows in tables.items():
        typed = spark.sql(rows).to(getattr(schemas, name.upper()))
        typed.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    store = str(tmp_path / "store")
    streaming.start_page_ingest(spark, str(tmp_path), store, str(tmp_path / "progress")).awaitTermination()
    quotes = spark.read.parquet(store)
    tasks = {file.rsplit("/", 1)[1].split("-")[1] for file in quotes.inputFiles()}
    assert quotes.count() == 6000 and len(tasks) > 1


def test_stream_dedup_and_stats_equal_batch(spark, mid_dir):
    dedup = store_jobs.dedup_first(spark, mid_dir)
    assert_frames_match(
        streaming.stream_quote_dedup(spark, mid_dir).toPandas(), dedup.toPandas(), rel=0, abs_=0
    )
    assert_frames_match(
        streaming.stream_hourly_stats(spark, mid_dir).toPandas(),
        stats.hourly_stats(dedup).toPandas(),
        rel=1e-6,
        abs_=1e-9,
    )
    assert_frames_match(
        streaming.stream_daily_stats(spark, mid_dir).toPandas(),
        stats.daily_stats(dedup).toPandas(),
        rel=1e-9,
        abs_=1e-12,
    )
