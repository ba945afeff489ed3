"""Tables of batches lose no row when a write stops midway, a batch adds files only to the
days it touches, and streamed deviations are exact for equal values."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quotelab import schemas
from quotelab.operators.history import first_per_key
from quotelab.plans import store_jobs
from quotelab.sources import batches
from quotelab.streaming import pages as streaming

SCHEMA = "isin string, exchange_ts timestamp, bid double"


def _rows(spark, *rows):
    """Made-up quotes as (isin, exchange time text, bid)."""
    text = spark.createDataFrame(list(rows), "isin string, t string, bid double")
    return store_jobs.with_day(text.select("isin", F.col("t").cast("timestamp").alias("exchange_ts"), "bid"))


def _stored(spark, path):
    rows = batches.read_batches(spark, path, SCHEMA)
    rows = first_per_key(rows, ["isin", "exchange_ts"], ["bid"]).collect()
    return sorted((r.isin, str(r.exchange_ts), r.bid) for r in rows)


FIRST = [("A", "2025-01-02 10:00:00", 3.0), ("B", "2025-01-02 11:00:00", 4.0), ("A", "2025-01-03 10:00:00", 5.0), ("A", None, 6.0)]
SECOND = [("A", "2025-01-02 10:00:00", 2.0), ("A", "2025-01-02 12:00:00", 7.0), ("A", None, 9.0)]
MERGED = [("A", "2025-01-02 10:00:00", 2.0), ("A", "2025-01-02 12:00:00", 7.0), ("A", "2025-01-03 10:00:00", 5.0),
          ("A", "None", 6.0), ("B", "2025-01-02 11:00:00", 4.0)]


def test_batch_that_stops_midway_loses_nothing(spark, tmp_path):
    path = str(tmp_path / "history")
    assert _stored(spark, path) == []
    batches.write_batch(_rows(spark, *FIRST), path, 0)
    before = _stored(spark, path)
    assert len(before) == len(FIRST)
    fails = F.udf(lambda bid: 1 / (bid - 7), "double")  # stops at one of the new rows
    with pytest.raises(Exception):
        batches.write_batch(_rows(spark, *SECOND).withColumn("bid", fails("bid")), path, 1)
    assert _stored(spark, path) == before
    for _ in range(2):  # again after the stop, then once more
        batches.write_batch(_rows(spark, *SECOND), path, 1)
        assert _stored(spark, path) == MERGED


def test_only_touched_days_get_files(spark, tmp_path):
    path = str(tmp_path / "history")
    batches.write_batch(_rows(spark, *FIRST), path, 0)
    batches.write_batch(_rows(spark, ("C", "2025-01-03 09:00:00", 1.0)), path, 1)
    assert [f.rsplit("=", 1)[1] for f in glob.glob(f"{path}/batch=1/*=*")] == ["2025-01-03"]
    rows = batches.read_batches(spark, path, SCHEMA)
    day = batches.days_of_batch(spark, path, 1)
    assert sorted(r.isin for r in batches.on_days(rows, day).collect()) == ["A", "C"]
    assert [r.bid for r in batches.on_days(rows, [None]).collect()] == [6.0]


def test_newest_results_of_a_day_replace_earlier_ones(spark, tmp_path):
    path = str(tmp_path / "results")
    days = sorted(d for d in {r.ex_date for r in _rows(spark, *FIRST).collect()} if d)
    timed = _rows(spark, *FIRST[:3])
    batches.write_results(timed, days, path, 0)
    batches.write_results(timed.limit(0), days[:1], path, 1)  # nothing is left of the first day
    rows = batches.read_results(spark, path, SCHEMA).collect()
    assert [(r.isin, r.bid) for r in rows] == [("A", 5.0)]


def test_import_resumes_after_a_stop(spark, odd_dir, tmp_path, monkeypatch):
    """The first run stops after its rows are written and before its files are recorded."""
    archive = spark.read.parquet(f"{odd_dir}/quote_archive.parquet")
    instruments = spark.read.parquet(f"{odd_dir}/instruments.parquet")
    history, log = str(tmp_path / "history"), str(tmp_path / "log")
    write = DataFrameWriter.parquet

    def stop_at_log(self, target, *args, **kwargs):
        if target.startswith(log):
            raise OSError("stopped")
        return write(self, target, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", stop_at_log)
        with pytest.raises(OSError):
            store_jobs.import_archive_batch(spark, archive, instruments, history, log, 2)
    runs = 0
    while store_jobs.import_archive_batch(spark, archive, instruments, history, log, 2):
        runs += 1
    assert runs == 2
    expected = store_jobs.archive_history(archive, instruments).select(schemas.HISTORY_COLUMNS)
    rows = batches.read_batches(spark, history, expected.schema)
    found = store_jobs.first_per_minute(rows, store_jobs.ARCHIVE_ORDER).select(schemas.HISTORY_COLUMNS)
    assert found.exceptAll(expected).count() == 0 and found.count() == expected.count()
    logged = store_jobs.imported_files(spark, log).select("file_path")
    assert logged.count() == archive.select("file_path").distinct().count()


def test_equal_spreads_deviate_by_exactly_zero(spark, tmp_path):
    """Made-up quotes with one spread over several days of unequal length."""
    history = store_jobs.with_day(spark.range(0, 1000).select(
        F.lit("A").alias("isin"),
        F.timestamp_seconds(F.col("id") * F.col("id") + 1_700_000_000).alias("exchange_ts"),
        F.lit(0.1).alias("spread_pct"),
    ))
    rows = streaming.hourly_from_partials(streaming.hourly_partials(history)).collect()
    assert sum(r.n_observations for r in rows) == 1000
    assert {(r.spread_pct_std, r.spread_pct_mean) for r in rows if r.n_observations > 1} == {(0.0, 0.1)}
