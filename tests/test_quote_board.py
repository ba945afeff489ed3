"""The board of newest quotes from a stream whose pages arrive out of order."""

from __future__ import annotations

from collections import defaultdict
from statistics import fmean

from pyspark.sql import functions as F

from quotelab.plans.venue_jobs import page_ingest_rows
from quotelab.session import output_path
from quotelab.streaming import pages as streaming


def plain_board(quotes):
    """The board of all quotes that have arrived."""
    newest, clean, days = {}, {}, defaultdict(list)
    for q in sorted(quotes, key=lambda q: (q.observed_ts, -q.seq)):
        newest[q.isin] = q
    for q in sorted(quotes, key=lambda q: (q.observed_ts, q.seq)):
        clean.setdefault((q.isin, q.exchange_ts), q)
    for q in clean.values():
        if q.spread_pct is not None:
            days[q.isin, q.capture_date].append(q.spread_pct)
    board = set()
    for isin, q in newest.items():
        day = days[isin, q.capture_date]
        figures = (len(day), *((round(fmean(day), 9), min(day), max(day)) if day else (None,) * 3))
        board.add((isin, q.observed_ts, q.exchange_ts, q.bid, q.ask, q.spread_pct, q.capture_date, *figures))
    return board


def test_board_as_pages_arrive(spark, data_root, tmp_path):
    """Three files arrive, each followed by a restart; each holds pages of all days."""
    for table in ("instruments", "trading_sessions"):
        spark.read.parquet(f"{data_root}/odd/{table}.parquet").write.parquet(str(tmp_path / f"{table}.parquet"))
    pages = spark.read.parquet(f"{data_root}/odd/quote_pages.parquet")
    refresh = streaming.per_day("captured", streaming.captured_spreads)
    root, seen = output_path(spark, "board-test"), []
    assert streaming.quote_board(spark, root).collect() == []
    for part in (2, 0, 1):
        arriving = pages.where(F.pmod(F.xxhash64("seq"), F.lit(3)) == part)
        arriving.coalesce(1).write.mode("append").parquet(str(tmp_path / "quote_pages.parquet"))
        streaming.start_history_stream(spark, str(tmp_path), root, [refresh], streaming.renew_board).awaitTermination()
        board = streaming.quote_board(spark, root).drop("seq").withColumn("day_mean", F.round("day_mean", 9))
        seen.append({tuple(r) for r in board.collect()})
        assert seen[-1] == plain_board(page_ingest_rows(spark, str(tmp_path)).collect())
    assert seen[0] != seen[1] != seen[2]


def test_a_batch_that_runs_again_changes_nothing(spark, odd_dir):
    root = output_path(spark, "board-again")
    refresh = streaming.per_day("captured", streaming.captured_spreads)
    streaming.start_history_stream(spark, odd_dir, root, [refresh], streaming.renew_board).awaitTermination()
    before = sorted(streaming.quote_board(spark, root).collect(), key=str)
    streaming.renew_board(page_ingest_rows(spark, odd_dir), root, 0)
    assert before and sorted(streaming.quote_board(spark, root).collect(), key=str) == before
