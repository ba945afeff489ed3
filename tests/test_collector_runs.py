"""Runs of page captures, on made-up pages with a pause, a new day and equal times."""

from __future__ import annotations

from pyspark.sql import functions as F

from quotelab.operators.pages import collector_runs


def test_runs_hold_all_pages_of_their_first_moment(spark):
    pages = spark.createDataFrame(
        [
            (1, "A", "2025-01-02 23:40:00", 200),
            (2, "A", "2025-01-02 23:55:00", 200),
            (3, "B", "2025-01-02 23:55:00", 503),
            (4, "C", "2025-01-02 23:55:00", None),
            (5, "A", "2025-01-03 00:01:00", 200),
            (6, "A", "2025-01-03 09:00:00", 200),
        ],
        "seq long, isin string, t string, http_status int",
    ).withColumn("observed_ts", F.col("t").cast("timestamp"))
    runs = collector_runs(pages).orderBy("run_start").collect()
    assert [(str(r.run_start), str(r.run_end), r.n_pages, r.n_ok, r.n_isins) for r in runs] == [
        ("2025-01-02 23:40:00", "2025-01-02 23:40:00", 1, 1, 1),
        ("2025-01-02 23:55:00", "2025-01-03 00:01:00", 4, 2, 3),
        ("2025-01-03 09:00:00", "2025-01-03 09:00:00", 1, 1, 1),
    ]
