"""Collector CSV files grow across runs, keep one header each and are read by field name."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from quotelab.plans import store_jobs
from quotelab.schemas import CSV_FIELDS
from quotelab.sources import quote_csv
from quotelab.sources.quote_csv import append_quote_csv, read_quote_csv

HEADER = ",".join(CSV_FIELDS)


def _lines(spark, *rows):
    """Made-up lines as (file name, seq, isin, exchange time text)."""
    df = spark.createDataFrame(list(rows), "file_name string, seq long, isin string, timestamp_euronext string")
    others = {c: F.lit("1.5") for c in CSV_FIELDS if c not in df.columns}
    return df.withColumns(others | {
        "timestamp_local": F.concat(F.lit("2026-01-05T10:00:0"), "seq", F.lit("+01:00")),
        "last": F.lit(""),
        "observed_ts": F.timestamp_seconds("seq"),
    })


def _files(root):
    return {os.path.basename(f): open(f).read().splitlines() for f in glob.glob(f"{root}/*.csv")}


def test_runs_add_to_the_same_files(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "csv")
    first = _lines(spark, ("A_2026-01-05.csv", 2, "A", 'x, "y"'), ("A_2026-01-05.csv", 1, "A", ""), ("B_2026-01-05.csv", 3, "B", None))
    append_quote_csv(first, root, "one")
    before = _files(root)
    assert before["A_2026-01-05.csv"] == [
        HEADER,
        "2026-01-05T10:00:01+01:00,,A,1.5,1.5,,1.5,1.5,1.5",
        '2026-01-05T10:00:02+01:00,"x, ""y""",A,1.5,1.5,,1.5,1.5,1.5',
    ]
    second = _lines(spark, ("A_2026-01-05.csv", 4, "A", "z"), ("C_2026-01-06.csv", 5, "C", "z"))

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(quote_csv, "_put_in_place", stop)
        with pytest.raises(OSError):
            append_quote_csv(second, root, "two")
    assert _files(root) == before
    for _ in range(2):  # after the stop, then once more
        append_quote_csv(second, root, "two")
        after = _files(root)
        assert sorted(after) == ["A_2026-01-05.csv", "B_2026-01-05.csv", "C_2026-01-06.csv"]
        assert after["A_2026-01-05.csv"][:3] == before["A_2026-01-05.csv"] and len(after["A_2026-01-05.csv"]) == 4
        assert after["B_2026-01-05.csv"] == before["B_2026-01-05.csv"]
        assert all(text.count(HEADER) == 1 for text in after.values())
    read = {(r.isin, r.timestamp_euronext) for r in read_quote_csv(spark, root).collect()}
    assert read == {("A", None), ("A", 'x, "y"'), ("A", "z"), ("B", None), ("C", "z")}


def test_fields_are_matched_by_header(spark, tmp_path):
    (tmp_path / "A_1.csv").write_text("isin,note,bid,timestamp_local\nA,n,2.5,t\n")
    rows = read_quote_csv(spark, str(tmp_path)).collect()
    assert [(r.isin, r.bid, r.timestamp_local, r.ask) for r in rows] == [("A", "2.5", "t", None)]
    (tmp_path / "B_1.csv").write_text("bid,timestamp_local,isin\n3.5,u,B\n")
    rows = read_quote_csv(spark, str(tmp_path)).collect()
    assert {(r.isin, r.bid, r.timestamp_local, r.ask) for r in rows} == {("A", "2.5", "t", None), ("B", "3.5", "u", None)}
    (tmp_path / "C_1.csv").write_text("4.5,v,C\n")
    with pytest.raises(Exception, match="no header"):
        read_quote_csv(spark, str(tmp_path)).collect()


def test_missing_files_raise(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_quote_csv(spark, str(tmp_path))
    append_quote_csv(_lines(spark, ("A_2026-01-05.csv", 1, "A", "")), str(tmp_path), "one")
    assert store_jobs.collected_summary(spark, str(tmp_path), ["A"]).count() == 1
    with pytest.raises(FileNotFoundError, match="B"):
        store_jobs.collected_summary(spark, str(tmp_path), ["A", "B"])


def test_report_does_not_depend_on_runs(spark, odd_dir):
    once, thrice = (
        {tuple(r) for r in store_jobs.collection_report(spark, odd_dir, runs).collect()} for runs in (1, 3)
    )
    assert once == thrice and once
    clean = {r.isin: r.n for r in store_jobs.dedup_first(spark, odd_dir).groupBy("isin").agg(F.count("*").alias("n")).collect()}
    assert all(row[3] <= row[2] for row in once) and {row[0]: row[3] for row in once}.keys() == clean.keys()


def test_each_file_is_listed_with_the_attempt_that_wrote_it(spark, tmp_path):
    root = str(tmp_path / "csv")
    append_quote_csv(_lines(spark, ("A_2026-01-05.csv", 1, "A", ""), ("B_2026-01-05.csv", 2, "B", "")), root, "one")
    listed = spark.read.parquet(f"{root}/_runs/one").collect()
    assert sorted(r.file_name for r in listed) == sorted(_files(root)) and all(r.folder for r in listed)
    assert not glob.glob(f"{root}/_files/*/*.csv")


def test_files_may_have_many_fields(spark, tmp_path):
    others = [f"note{i}" for i in range(30)]
    (tmp_path / "A_1.csv").write_text(",".join([*others, *CSV_FIELDS]) + "\n" + ",".join(["n"] * 30 + list("abcdefghi")) + "\n")
    rows = read_quote_csv(spark, str(tmp_path)).collect()
    assert [tuple(r[c] for c in CSV_FIELDS) for r in rows] == [tuple("abcdefghi")]


def test_report_keeps_to_the_files_that_it_was_made_from(spark, tmp_path):
    root = str(tmp_path / "csv")
    append_quote_csv(_lines(spark, ("A_2026-01-05.csv", 1, "A", "")), root, "one")
    report = store_jobs.collected_summary(spark, root)
    append_quote_csv(_lines(spark, ("A_2026-01-05.csv", 2, "A", "")), root, "two")
    assert [(r.n_files, r.n_lines) for r in report.collect()] == [(1, 1)]
