"""Store jobs: the CSV layout reads back to the quotes it was written from,
the archive import writes the clean history partitioned by instrument and
capture date, and an empty archive is refused."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from compare import assert_frames_match
from quotelab import schemas
from quotelab.plans import history_reports, store_jobs
from quotelab.plans.venue_jobs import page_ingest_rows
from quotelab.session import output_path

FIELDS = ["isin", "observed_ts", "exchange_ts", "bid", "ask", "last", "midprice", "spread_abs", "spread_pct"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_round_trip(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    scanned = store_jobs.quote_csv_scan(spark, data_dir).select(*FIELDS).toPandas()
    written = page_ingest_rows(spark, data_dir).select(*FIELDS).toPandas()
    assert_frames_match(scanned, written, rel=0, abs_=0)


def test_archive_import_writes_partitioned_history(spark, odd_dir):
    path = output_path(spark, "import-test")
    rows = store_jobs.archive_import_to(spark, odd_dir, path)
    clean = history_reports.clean_history(spark, odd_dir)
    cols = [c for c in clean.columns]
    assert_frames_match(rows.select(*cols).toPandas(), clean.toPandas(), rel=0, abs_=0)
    folders = glob.glob(f"{path}/isin=*/capture_date=*")
    assert folders and all(os.path.isdir(f) for f in folders)
    stored = store_jobs.read_table(spark, path, rows.schema).count()
    assert stored == rows.count()


def test_empty_archive_is_refused(spark, odd_dir, tmp_path):
    empty = tmp_path / "empty"
    empty.mkdir()
    for name in ("instruments", "trading_sessions", "quote_pages"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(str(empty / f"{name}.parquet"))
    spark.createDataFrame([], schemas.QUOTE_ARCHIVE).write.parquet(str(empty / "quote_archive.parquet"))
    with pytest.raises(ValueError):
        store_jobs.archive_import_to(spark, str(empty), output_path(spark, "empty-import"))


def test_partitioned_write_splits_a_hot_value(spark, tmp_path):
    """One made-up instrument-day holds most rows: it is written by several
    tasks, the others by one each, and the table reads back unchanged."""
    hot = spark.range(0, 600).select(F.lit("HOT").alias("isin"), F.lit("2025-01-02").alias("day"), "id")
    cold = spark.range(600, 660).select(
        F.concat(F.lit("C"), (F.col("id") % 3).cast("string")).alias("isin"), F.lit("2025-01-02").alias("day"), "id"
    )
    nulls = spark.range(660, 670).select(F.lit("C0").alias("isin"), F.lit(None).cast("string").alias("day"), "id")
    df = hot.unionByName(cold).unionByName(nulls)
    out = str(tmp_path / "t")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "2k")
    try:
        store_jobs.for_write(df, "isin", "day").write.partitionBy("isin", "day").parquet(out)
    finally:
        spark.conf.unset(size)
    back = spark.read.parquet(out)
    assert sorted(r["id"] for r in back.select("id").collect()) == list(range(670))
    hot_files = glob.glob(f"{out}/isin=HOT/day=2025-01-02/*.parquet")
    assert len(hot_files) > 1
    for folder in glob.glob(f"{out}/isin=C*/day=*"):
        assert len(glob.glob(f"{folder}/*.parquet")) == 1, folder


def test_statistics_csv_keeps_isin_and_replaces_only_exported_files(spark, tmp_path):
    """Made-up statistics of two instruments; the second export has one of them."""
    hourly = spark.sql(
        "select isin, 9 hour, 0.1D spread_pct_mean, 0.1D spread_pct_min, 0.1D spread_pct_max,"
        " 0.0D spread_pct_std, 3L n_observations from values ('AA'), ('BB') t(isin)"
    )
    daily = hourly.selectExpr(
        "isin", "date'2025-01-02' date", "spread_pct_mean", "spread_pct_min", "spread_pct_max", "n_observations"
    )
    root = str(tmp_path / "csv")
    store_jobs.stats_csv_export_to(hourly, daily, root)
    again = [df.where("isin = 'AA'").withColumn("n_observations", F.lit(5)) for df in (hourly, daily)]
    store_jobs.stats_csv_export_to(*again, root)
    files = glob.glob(f"{root}/hourly/_isin=*/*.csv")
    assert len(files) == 2
    assert {open(f).readline().split(",")[0] for f in files} == {"isin"}
    read = {(r.table, r.isin, r.n_observations) for r in store_jobs.read_stats_csv(spark, root).collect()}
    assert read == {("hourly", "AA", 5), ("hourly", "BB", 3), ("daily", "AA", 5), ("daily", "BB", 3)}


def test_compaction_switches_readers_at_once(spark, tmp_path):
    """A made-up store with repeated rows and a day without a date, written in three appends."""
    rows = spark.sql(
        "select isin, date(day) capture_date, id % 5 as seq from range(40), values ('AA', '2025-01-02'),"
        " ('AA', null), ('BB', '2025-01-03') t(isin, day)"
    )
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    for _ in range(3):
        store_jobs.append_to_store(rows, old)
    store_jobs.publish_store(spark, old, rows.schema, "compaction_test")
    reader = spark.table("compaction_test")
    store_jobs.compact_store(spark, old, rows.schema, new, "compaction_test")
    files = [{f.rsplit("/", 1)[0] for f in df.inputFiles()} for df in (reader, spark.table("compaction_test"))]
    assert all("/old/" in f for f in files[0]) and all("/new/" in f for f in files[1])
    assert len(spark.table("compaction_test").inputFiles()) == 3 < len(reader.inputFiles())
    assert sorted(map(str, spark.table("compaction_test").collect())) == sorted(map(str, rows.collect() * 3))
    assert spark.table("compaction_test").schema.simpleString() == rows.schema.simpleString()


def test_listing_a_store_takes_a_task_per_core_at_most(spark, tmp_path):
    path, sc = str(tmp_path / "store"), spark.sparkContext
    spark.range(60).selectExpr("id", "id as day").write.partitionBy("day").parquet(path)
    sc.setJobGroup("listing", "list a store")
    try:
        stored = store_jobs.read_table(spark, path, StructType.fromDDL("id long, day long"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    status = sc.statusTracker()
    jobs = [status.getJobInfo(j) for j in status.getJobIdsForGroup("listing")]
    tasks = [status.getStageInfo(s).numTasks for job in jobs for s in job.stageIds]
    assert tasks and max(tasks) <= sc.defaultParallelism
    assert stored.where("id = day").count() == 60
