"""Jobs that build and maintain stored tables: the archive history, the page
quote store, merged histories, CSV exports and the report bundles.

Tables are Parquet folders under the shared output folder:

- the archive history and the page quote store by (isin, capture_date);
- merged histories by batch and exchange date (``quotelab.sources.batches``): a merge
  adds a batch, and readers choose among the quotes of a minute;
- exported statistics by isin, so re-exporting an instrument replaces only
  its files.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelab import schemas
from quotelab.functions.text import decimal_text
from quotelab.functions.timefmt import local_iso_text
from quotelab.operators import distribution, stats
from quotelab.operators.history import (
    ARCHIVE_ORDER,
    CAPTURE_ORDER,
    archive_history,
    first_per_key,
    first_per_minute,
    tracked_lines,
)
from quotelab.operators.pages import ingest_quotes
from quotelab.plans.venue_jobs import page_ingest_rows
from quotelab.session import cut_lineage, output_path, setting, use_utc
from quotelab.sources import batches
from quotelab.sources.archive import typed_fields
from quotelab.sources.quote_csv import append_quote_csv, read_quote_csv
from quotelab.sources.tables import read_archive, read_instruments, read_pages, read_sessions

PAGE_STORE_PARTITIONS = ("isin", "capture_date")


def for_write(df: DataFrame, *cols: str) -> DataFrame:
    """Cluster rows by the output partition columns before a partitioned write.

    Adaptive execution merges small partition values into one writer task and splits
    one that is too large for a task, by the sizes that the shuffle has measured. A
    micro-batch of a stream is clustered by value alone."""
    return df.repartition(*cols) if df.isStreaming else df.hint("rebalance", *cols)


def many_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let small files be written by as many tasks as there are cores: the time that they take
    depends on their number rather than their size."""
    return setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")


def write_by_instrument_day(df: DataFrame, path: str, mode: str) -> None:
    """Write quotes partitioned by isin and capture_date, which makes many small files."""
    with many_writers(df.sparkSession):
        for_write(df, *PAGE_STORE_PARTITIONS).write.mode(mode).partitionBy(*PAGE_STORE_PARTITIONS).parquet(path)


def listing_by_cores(spark: SparkSession) -> AbstractContextManager[None]:
    """List the folders of stores in as many tasks as there are cores.

    By default Spark starts a task for each of an instrument's days, which takes longer
    than listing them."""
    cores = str(spark.sparkContext.defaultParallelism)
    return setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with a fixed schema (partition columns typed as
    declared, never inferred from folder names)."""
    with listing_by_cores(spark):
        return spark.read.schema(schema).parquet(path)


# ----------------------------------------------------------------- history


def require_rows(df: DataFrame, what: str) -> None:
    """Raise when ``df`` is empty (reads at most one row)."""
    if df.limit(1).count() == 0:
        raise ValueError(f"{what} is empty")


def archive_import_to(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Type the archive, keep tracked instruments, keep the first line per
    (isin, exchange_ts) and write the history partitioned by isin and
    capture_date. Fails on an empty archive. Returns the written table."""
    use_utc(spark)
    archive = read_archive(spark, data_dir)
    require_rows(archive, "quote archive")
    hist = archive_history(archive, read_instruments(spark, data_dir))
    write_by_instrument_day(hist, path, "errorifexists")
    return read_table(spark, path, hist.schema).select(hist.columns)


def archive_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed, deduplicated archive history, written as a table."""
    return archive_import_to(spark, data_dir, output_path(spark, "history"))


# ----------------------------------------------------------------- page store


def append_to_store(quotes: DataFrame, path: str) -> None:
    """Append typed quotes to the store partitioned by isin and capture_date."""
    write_by_instrument_day(quotes, path, "append")


def page_ingest_to(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Extract quotes of tracked instruments captured in session and append
    them to the store at ``path``. Returns the store."""
    rows = page_ingest_rows(spark, data_dir)
    append_to_store(rows, path)
    return read_table(spark, path, rows.schema).select(rows.columns)


def page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured pages -> typed in-session quotes appended to a quote store."""
    return page_ingest_to(spark, data_dir, output_path(spark, "quote_store"))


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page quotes reduced to the first capture per (isin, exchange_ts)."""
    rows = page_ingest_rows(spark, data_dir)
    return first_per_minute(rows, CAPTURE_ORDER).select(*schemas.QUOTE_COLUMNS)


def union_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed archive lines (not deduplicated) stacked with page quotes, with
    a source marker and columns aligned by name."""
    use_utc(spark)
    archive = tracked_lines(read_archive(spark, data_dir), read_instruments(spark, data_dir))
    archive = archive.drop("capture_date").withColumn("source", F.lit("archive"))
    pages = page_ingest_rows(spark, data_dir).drop("capture_date").withColumn("source", F.lit("pages"))
    cols = [
        "source", "seq", "file_path", "line_no", "isin", "observed_ts", "exchange_ts", "exchange_ts_raw",
        "bid", "ask", "last", "midprice", "spread_abs", "spread_pct",
    ]
    both = archive.unionByName(pages, allowMissingColumns=True)
    return both.select(
        "source",
        F.col("seq").cast("long"),
        F.col("file_path").cast("string"),
        F.col("line_no").cast("long"),
        *cols[4:],
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per isin and UTC day, minutes held by the archive history, by the page
    history and by both, with price and spread disagreements."""
    use_utc(spark)
    left = archive_history(read_archive(spark, data_dir), read_instruments(spark, data_dir))
    left = left.where(F.col("exchange_ts").isNotNull()).select(
        "isin", "exchange_ts", F.col("bid").alias("a_bid"), F.col("ask").alias("a_ask"),
        F.col("spread_pct").alias("a_pct"), F.lit(True).alias("_a"),
    )
    right = dedup_first(spark, data_dir).where(F.col("exchange_ts").isNotNull()).select(
        "isin", "exchange_ts", F.col("bid").alias("p_bid"), F.col("ask").alias("p_ask"),
        F.col("spread_pct").alias("p_pct"), F.lit(True).alias("_p"),
    )
    j = left.join(right, ["isin", "exchange_ts"], "full_outer")
    both = F.col("_a").isNotNull() & F.col("_p").isNotNull()

    def differs(a, b):
        one_null = a.isNull() != b.isNull()
        return one_null | (a.isNotNull() & b.isNotNull() & (F.abs(a - b) > 1e-9))

    price_diff = both & (differs(F.col("a_bid"), F.col("p_bid")) | differs(F.col("a_ask"), F.col("p_ask")))
    spread_diff = F.when(both, F.abs(F.col("a_pct") - F.col("p_pct")))
    return j.groupBy("isin", F.to_date("exchange_ts").alias("date")).agg(
        F.count("_a").alias("n_archive"),
        F.count("_p").alias("n_pages"),
        F.count(F.when(both, 1)).alias("n_both"),
        F.count(F.when(price_diff, 1)).alias("n_price_diff"),
        F.max(spread_diff).alias("max_abs_spread_diff"),
    )


# ----------------------------------------------------------------- merged histories


def with_day(rows: DataFrame) -> DataFrame:
    """Add the UTC exchange date by which merged histories are stored."""
    return rows.withColumn(batches.DAY, F.to_date("exchange_ts"))


def quote_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge page quotes into the archive-derived history: per (isin,
    exchange_ts) the earliest capture wins, the archive row on a tie, then the
    smaller seq. Merging the same pages again changes nothing."""
    use_utc(spark)
    path = output_path(spark, "merged_history")
    cols = ["isin", "exchange_ts", "observed_ts", "bid", "ask", "spread_pct", "source", "seq"]
    archive = archive_history(read_archive(spark, data_dir), read_instruments(spark, data_dir))
    archive = archive.withColumns({"source": F.lit("archive"), "seq": F.lit(None).cast("long")}).select(cols)
    batches.write_batch(with_day(archive), path, 0)
    pages = page_ingest_rows(spark, data_dir).withColumn("source", F.lit("pages")).select(cols)
    batches.write_batch(with_day(first_per_minute(pages, CAPTURE_ORDER)), path, 1)
    order = [F.col("observed_ts").asc_nulls_last(), F.col("source"), F.col("seq").asc_nulls_first()]
    rows = batches.read_batches(spark, path, archive.schema)
    return first_per_key(rows, ["isin", "exchange_ts"], order).select(cols)


def imported_files(spark: SparkSession, log_path: str) -> DataFrame:
    """The durable log of imported archive files (file_path, batch)."""
    if not batches.path_exists(spark, log_path):
        return spark.createDataFrame([], "file_path string, batch long")
    return spark.read.schema("file_path string, batch long").parquet(log_path)


def import_archive_batch(spark: SparkSession, archive: DataFrame, instruments: DataFrame,
                         history_path: str, log_path: str, parts: int) -> bool:
    """Import the next batch of archive files that are not in the log.

    Files are dealt into ``parts`` groups by a hash of their path; one run
    imports the lowest group that still has unimported files as the history's next batch
    and then records the files in the log. A stop between the two steps only makes the next
    run write the same batch again. Returns False when no file was left."""
    done = imported_files(spark, log_path)
    group = F.pmod(F.xxhash64("file_path"), F.lit(parts))
    files = archive.select("file_path").distinct().withColumn("group", group)
    pending = files.join(done, "file_path", "left_anti")
    lowest = pending.agg(F.min("group")).first()[0]
    if lowest is None:
        return False
    number = done.agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]
    todo = cut_lineage(pending.where(F.col("group") == lowest).select("file_path"))
    lines = tracked_lines(archive.join(todo, "file_path", "left_semi"), instruments)
    rows = first_per_minute(lines, ARCHIVE_ORDER).select(*schemas.HISTORY_COLUMNS)
    batches.write_batch(with_day(rows), history_path, number)
    todo.write.mode("overwrite").parquet(f"{log_path}/batch={number}")
    return True


def incremental_archive_import(spark: SparkSession, data_dir: str, parts: int = 4) -> DataFrame:
    """Import the archive batch by batch until no file is left; the
    history then equals the one-shot import."""
    use_utc(spark)
    root = output_path(spark, "incremental_import")
    history_path, log_path = f"{root}/history", f"{root}/imported_files"
    archive = read_archive(spark, data_dir)
    instruments = read_instruments(spark, data_dir)
    while import_archive_batch(spark, archive, instruments, history_path, log_path, parts):
        pass
    rows = batches.read_batches(spark, history_path, archive_history(archive, instruments).schema)
    return first_per_minute(rows, ARCHIVE_ORDER).select(*schemas.HISTORY_COLUMNS)


# ----------------------------------------------------------------- statistics tables


def write_daily_stats(daily: DataFrame, path: str, dynamic: bool) -> None:
    """Write daily statistics partitioned by date; with ``dynamic`` only the
    dates present in ``daily`` are replaced."""
    w = for_write(daily, "date").write.mode("overwrite")
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.partitionBy("date").parquet(path)


def refresh_daily_stats(spark: SparkSession, history: DataFrame, new_files: DataFrame, path: str) -> None:
    """Recompute daily statistics for the (isin, UTC date) keys touched by
    history rows from ``new_files`` and overwrite just those dates.

    ``history`` carries file_path; all of a touched date's instruments are
    rewritten, since the date is the partition."""
    touched = (
        history.join((new_files.select("file_path").distinct()), "file_path", "left_semi")
        .where(F.col("exchange_ts").isNotNull())
        .select(F.to_date("exchange_ts").alias("date"))
        .distinct()
    )
    dates = (touched)
    rows = history.where(F.col("exchange_ts").isNotNull()).withColumn("date", F.to_date("exchange_ts"))
    fresh = stats.daily_stats(rows.join(dates, "date", "left_semi").drop("date"))
    write_daily_stats(cut_lineage(fresh), path, dynamic=True)


def stats_csv_export_to(hourly: DataFrame, daily: DataFrame, root: str) -> None:
    """Write hourly and daily statistics as CSV with a header, one folder per
    isin, rows sorted by bucket; only the exported isins' folders are
    replaced."""
    for name, df, bucket in (("hourly", hourly, "hour"), ("daily", daily, "date")):
        (
            df.withColumn("_isin", F.col("isin"))
            .repartition("_isin")
            .sortWithinPartitions("_isin", bucket)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("header", True)
            .partitionBy("_isin")
            .csv(f"{root}/{name}")
        )


_HOURLY_CSV = "isin string, hour int, spread_pct_mean double, spread_pct_min double, spread_pct_max double, spread_pct_std double, n_observations long, _isin string"
_DAILY_CSV = "isin string, date date, spread_pct_mean double, spread_pct_min double, spread_pct_max double, n_observations long, _isin string"


def read_stats_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read exported statistics back: table, isin, bucket text, n_observations."""
    hourly = spark.read.schema(_HOURLY_CSV).option("header", True).option("enforceSchema", False).csv(f"{root}/hourly")
    daily = spark.read.schema(_DAILY_CSV).option("header", True).option("enforceSchema", False).csv(f"{root}/daily")
    return hourly.select(
        F.lit("hourly").alias("table"), "isin", F.col("hour").cast("string").alias("bucket"), "n_observations"
    ).unionByName(
        daily.select(
            F.lit("daily").alias("table"), "isin", F.date_format("date", "yyyy-MM-dd").alias("bucket"), "n_observations"
        )
    )


def _checkpointed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    archive = read_archive(spark, data_dir)
    require_rows(archive, "quote archive")
    return cut_lineage(archive_history(archive, read_instruments(spark, data_dir)))


def stats_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export hourly and daily statistics as CSV per instrument."""
    hist = _checkpointed_history(spark, data_dir)
    root = output_path(spark, "stats_csv")
    stats_csv_export_to(stats.hourly_stats(hist), stats.daily_stats(hist), root)
    return read_stats_csv(spark, root)


def stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive once, write hourly and daily statistics per
    instrument and return the rounded overall summary. Fails when a tracked
    instrument has no archive line."""
    hist = _checkpointed_history(spark, data_dir)
    inst = read_instruments(spark, data_dir)
    missing = inst.select("isin").join(hist.select("isin").distinct(), "isin", "left_anti")
    gone = [r["isin"] for r in missing.limit(20).collect()]
    if gone:
        raise ValueError(f"no archive lines for tracked instruments: {gone}")
    stats_csv_export_to(stats.hourly_stats(hist), stats.daily_stats(hist), output_path(spark, "stats_report"))
    return stats.summary_stats(hist)


def chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the series, histogram, density and error-bar tables partitioned
    by isin and return the number of rows written per (isin, chart)."""
    hist = _checkpointed_history(spark, data_dir)
    root = output_path(spark, "charts")
    tables = {
        "series": distribution.intraday_series(hist),
        "histogram": distribution.spread_histogram(hist),
        "density": distribution.spread_kde(hist),
        "error_bars": distribution.hourly_error_bars(hist),
    }
    counts = None
    for chart, df in tables.items():
        for_write(df, "isin").write.partitionBy("isin").parquet(f"{root}/{chart}")
        c = (
            spark.read.schema(df.schema).parquet(f"{root}/{chart}")
            .groupBy("isin")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("chart", F.lit(chart))
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts.select("isin", "chart", "n_rows")


# ----------------------------------------------------------------- store maintenance


def publish_store(spark: SparkSession, path: str, schema: StructType, view: str) -> None:
    """Let the catalog view ``view`` read the store at ``path`` from now on.

    Replacing a view is one step in the catalog, and running queries keep the files that
    they have opened, so readers see either the old or the new store."""
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
    with listing_by_cores(spark):
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM parquet.`{path}`")


def compact_store(spark: SparkSession, path: str, schema: StructType, target_path: str, view: str) -> None:
    """Rewrite every partition of the store at ``path`` into few files under
    ``target_path``, then switch ``view`` to them.

    Raises RuntimeError, and leaves the view as it is, if a partition's number of rows has
    changed. The old files stay until no reader needs them."""
    write_by_instrument_day(read_table(spark, path, schema), target_path, "errorifexists")
    before, after = (
        read_table(spark, p, schema).groupBy(*PAGE_STORE_PARTITIONS).agg(F.count("*").alias("n"))
        for p in (path, target_path)
    )
    if before.exceptAll(after).union(after.exceptAll(before)).head(1):
        raise RuntimeError(f"{target_path} doesn't hold the rows of {path}")
    publish_store(spark, target_path, schema, view)


def quote_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quote store from several appends, then compact it while readers use it
    through a view. Returns what the view reads afterwards."""
    rows = cut_lineage(page_ingest_rows(spark, data_dir))
    path = output_path(spark, "quote_store")
    view = path.rsplit("/", 1)[1].replace("-", "_")
    # Four appends of a checkpointed (hence stable) input leave several small
    # files per partition, as a streaming sink does; together they hold every row.
    for part in rows.randomSplit([1.0, 1.0, 1.0, 1.0], seed=7):
        append_to_store(part, path)
    publish_store(spark, path, rows.schema, view)
    compact_store(spark, path, rows.schema, f"{path}_compacted", view)
    with listing_by_cores(spark):
        return spark.table(view).select(*schemas.QUOTE_COLUMNS, "capture_date")


def quote_csv_lines(quotes: DataFrame) -> DataFrame:
    """Quotes in the collector's nine-field text layout, with the file they
    belong to ('{isin}_{capture_date}.csv') and their seq."""
    def num(c):
        return F.coalesce(decimal_text(F.col(c)), F.lit(""))

    euronext = F.coalesce(
        local_iso_text(F.col("exchange_ts"), with_fraction=False), F.col("exchange_ts_raw"), F.lit("")
    )
    return quotes.select(
        F.concat(F.col("isin"), F.lit("_"), F.date_format("capture_date", "yyyy-MM-dd"), F.lit(".csv")).alias("file_name"),
        "seq",
        F.coalesce(local_iso_text(F.col("observed_ts")), F.lit("")).alias("timestamp_local"),
        euronext.alias("timestamp_euronext"),
        "isin",
        num("bid").alias("bid"),
        num("ask").alias("ask"),
        num("last").alias("last"),
        num("midprice").alias("midprice"),
        num("spread_abs").alias("spread_abs"),
        num("spread_pct").alias("spread_pct"),
        "observed_ts",
        "capture_date",
    )


def quote_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ingested page quotes as collector CSV files, one per instrument and
    date, and return the written lines."""
    lines = cut_lineage(quote_csv_lines(page_ingest_rows(spark, data_dir)))
    append_quote_csv(lines, output_path(spark, "quote_csv"), "export")
    return lines.drop("observed_ts", "capture_date")


def quote_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ingested page quotes in the collector CSV layout, then read the
    files back and type them like archive lines: one row per CSV line with the file it
    came from."""
    use_utc(spark)
    root = output_path(spark, "quote_csv_scan")
    append_quote_csv(quote_csv_lines(page_ingest_rows(spark, data_dir)), root, "export")
    text = read_quote_csv(spark, root)
    return text.select("file_path", *typed_fields(text))


def collection_report(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Collect the captured pages in ``runs`` runs by their order of arrival, each of which
    adds to the same CSV files, and report each instrument's overall spread from the
    files alone."""
    use_utc(spark)
    root = output_path(spark, "collected_csv")
    pages, instruments = read_pages(spark, data_dir), read_instruments(spark, data_dir)
    steps = [i / runs for i in range(1, runs)]
    ends = pages.agg(F.percentile_approx("seq", steps or [0.5])).first()[0] if steps else []
    bounds = [None, *(ends or []), None]
    for run, (after, until) in enumerate(zip(bounds, bounds[1:])):
        part = pages if after is None else pages.where(F.col("seq") > after)
        part = part if until is None else part.where(F.col("seq") <= until)
        quotes = ingest_quotes(part, instruments, read_sessions(spark, data_dir))
        append_quote_csv(quote_csv_lines(quotes), root, str(run))
    return collected_summary(spark, root)


def collected_summary(spark: SparkSession, root: str, isins: Iterable[str] = ()) -> DataFrame:
    """Spread summary per instrument of the CSV files in ``root``. Per exchange time the
    quote that was captured first counts, of several the first line. Raises
    FileNotFoundError if one of ``isins`` has no file."""
    text = read_quote_csv(spark, root)
    lines = cut_lineage(text.select("file_path", "place", *typed_fields(text)))  # files are read once
    if wanted := set(isins):
        present = lines.where(F.col("isin").isin(list(wanted))).select("isin").distinct()
        if missing := wanted - {r.isin for r in present.collect()}:
            raise FileNotFoundError(f"no quote files of {sorted(missing)}")
    files = lines.groupBy("isin").agg(
        F.count_distinct("file_path").alias("n_files"), F.count("*").alias("n_lines")
    )
    kept = first_per_minute(lines, ("observed_ts", "place"))
    return files.join(stats.summary_stats(kept), "isin").select(
        "isin", "n_files", "n_lines", "n_observations", "spread_pct_mean", "spread_pct_min",
        "spread_pct_max", "spread_pct_std", "spread_abs_mean", "date_start", "date_end",
    )
