"""Structured Streaming over arriving quote pages.

Two shapes of stream:

- **Ingest** is stateless: each micro-batch filters, parses and appends its
  quotes to a file sink partitioned by (isin, capture_date). The sink's commit
  log and the query checkpoint make a restart neither lose nor repeat rows.
- **Clean history** needs the first capture per (isin, exchange_ts) even
  when a page arrives late, after a later capture of the same minute. Each
  micro-batch adds its quotes to a table of batches, from which readers take the first
  of each minute, and then computes anew what it has changed: statistics, bars
  and alerts of the days it touched. A micro-batch that is run again after a failure
  replaces its own folders only; the query checkpoint records which input has been
  processed.

Daily statistics and 5-minute bars never cross a day. Hourly statistics pool all days: the
stream keeps moments per (isin, day, hour) and the final statistics combine them. Alerts
compare a day with the one before, so a change to a day also renews the next one's.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotelab import schemas
from quotelab.operators import alerts
from quotelab.operators.history import CAPTURE_ORDER, first_per_key, first_per_minute
from quotelab.operators.pages import ingest_quotes
from quotelab.plans.store_jobs import for_write, many_writers, with_day
from quotelab.session import output_path, use_utc
from quotelab.sources import batches
from quotelab.sources.tables import read_instruments, read_sessions

DEFAULT_TRIGGER = "30 seconds"


def page_stream(spark: SparkSession, pages_dir: str, name: str = "quote_pages.parquet") -> DataFrame:
    """Pages arriving as Parquet files, read with the fixed page schema.

    ``name`` in ``pages_dir`` is a folder that files are added to, or a single file."""
    return (
        spark.readStream.schema(schemas.QUOTE_PAGES)
        .option("maxFilesPerTrigger", 100)
        .parquet(f"{pages_dir}/{name[:-1]}[{name[-1]}]")  # a pattern may also match a file
    )


def _start(writer, trigger_once: bool, trigger: str):
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime=trigger)
    return writer.start()


def start_page_ingest(spark: SparkSession, data_dir: str, store_path: str, checkpoint: str,
                      trigger_once: bool = True, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Start the ingest stream into a Parquet file sink at ``store_path``."""
    use_utc(spark)
    quotes = ingest_quotes(
        page_stream(spark, data_dir), read_instruments(spark, data_dir), read_sessions(spark, data_dir)
    )
    writer = (
        for_write(quotes, "isin", "capture_date")
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("isin", "capture_date")
        .outputMode("append")
    )
    with many_writers(spark):  # a query keeps the settings that it starts with
        return _start(writer.option("path", store_path), trigger_once, trigger)


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stream over all available pages, then read the sink
    (through its commit log) back."""
    root = output_path(spark, "stream_ingest")
    store, ckpt = f"{root}/quote_store", f"{root}/_checkpoint"
    q = start_page_ingest(spark, data_dir, store, ckpt, trigger_once=True)
    q.awaitTermination()
    return spark.read.parquet(store).select(*schemas.QUOTE_COLUMNS, "capture_date")


# ----------------------------------------------------------------- clean history stream

CLEAN_COLUMNS = schemas.QUOTE_COLUMNS
#: The history's columns with types.
CLEAN_SCHEMA = (
    "seq long, isin string, observed_ts timestamp, exchange_ts timestamp, exchange_ts_raw string,"
    " bid double, ask double, last double, midprice double, spread_abs double, spread_pct double, capture_date date"
)
DAILY = "isin string, spread_pct_mean double, spread_pct_min double, spread_pct_max double, n_observations long"
PARTIALS = "isin string, hour int, n long, mean double, m2 double, mn double, mx double"
BARS = "isin string, bar_start timestamp, open double, high double, low double, close double, mean double, n long"
ALERTS = (
    "isin string, start_ts timestamp, end_ts timestamp, n_quotes long, peak_spread_pct double, usual_spread_pct double"
)

#: Computes anew, under a stream's folder, what a micro-batch has changed on some days.
Refresher = Callable[[SparkSession, str, list[datetime.date], int], None]
#: Takes all quotes of a micro-batch, the stream's folder and the batch's number.
BatchStep = Callable[[DataFrame, str, int], None]


def clean_history(spark: SparkSession, root: str, days: Iterable[datetime.date | None] | None = None) -> DataFrame:
    """The history that a stream keeps under ``root``, of all days or of some: the first
    capture of each instrument and exchange time."""
    rows = batches.read_batches(spark, f"{root}/history", CLEAN_SCHEMA)
    return first_per_minute(rows if days is None else batches.on_days(rows, days), CAPTURE_ORDER)


def stream_results(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The newest results of a refresher, with the day as ``ex_date``."""
    return batches.read_results(spark, f"{root}/{name}", schema)


def per_day(name: str, compute: Callable[[DataFrame], DataFrame]) -> Refresher:
    """A refresher for results that follow from each day's clean history alone."""

    def refresh(spark: SparkSession, root: str, days: list[datetime.date], batch: int) -> None:
        batches.write_results(compute(clean_history(spark, root, days)), days, f"{root}/{name}", batch)

    return refresh


def daily_spreads(history: DataFrame) -> DataFrame:
    """Daily statistics per instrument."""
    return history.groupBy("isin", batches.DAY).agg(
        F.avg("spread_pct").alias("spread_pct_mean"),
        F.min("spread_pct").alias("spread_pct_min"),
        F.max("spread_pct").alias("spread_pct_max"),
        F.count("spread_pct").alias("n_observations"),
    )


def hourly_partials(history: DataFrame) -> DataFrame:
    """Each instrument's spread moments by day and UTC hour: count, mean, sum of squared
    deviations, minimum and maximum."""
    x = F.col("spread_pct")
    return history.groupBy("isin", batches.DAY, F.hour("exchange_ts").cast("int").alias("hour")).agg(
        F.count(x).alias("n"),
        # rounding must not carry the mean of equal values away from them
        F.least(F.greatest(F.avg(x), F.min(x)), F.max(x)).alias("mean"),
        (F.var_pop(x) * F.count(x)).alias("m2"),
        F.min(x).alias("mn"),
        F.max(x).alias("mx"),
    )


def spread_bars(history: DataFrame, minutes: int = 5) -> DataFrame:
    """Spread bars (open, high, low, close, mean, n); a bar starts at exchange_ts floored to
    ``minutes`` since the epoch."""
    step = minutes * 60_000_000
    rows = history.where(F.col("spread_pct").isNotNull()).withColumn(
        "bar_start", F.timestamp_micros(F.floor(F.unix_micros("exchange_ts") / step) * step)
    )
    point = F.struct(F.col("exchange_ts"), F.col("spread_pct"))
    return rows.groupBy("isin", batches.DAY, "bar_start").agg(
        F.min(point)["spread_pct"].alias("open"),
        F.max("spread_pct").alias("high"),
        F.min("spread_pct").alias("low"),
        F.max(point)["spread_pct"].alias("close"),
        F.avg("spread_pct").alias("mean"),
        F.count(F.lit(1)).alias("n"),
    )


def refresh_alerts(spark: SparkSession, root: str, days: list[datetime.date], batch: int) -> None:
    """Renew the daily means of ``days``, then the alerts of these days and of those whose
    usual spread they change."""
    per_day("daily", daily_spreads)(spark, root, days, batch)
    usual = alerts.usual_spreads(stream_results(spark, root, "daily", DAILY))
    touched = F.array(*[F.lit(d) for d in days])
    follows = F.exists(touched, lambda d: (d < F.col(batches.DAY)) & (F.col("usual_day").isNull() | (d >= F.col("usual_day"))))
    later = {r[batches.DAY] for r in usual.where(follows).select(batches.DAY).distinct().collect()}
    changed = sorted({*days, *later})
    found = alerts.wide_runs(clean_history(spark, root, changed), usual)
    batches.write_results(found, changed, f"{root}/alerts", batch)


def start_history_stream(spark: SparkSession, data_dir: str, root: str,
                         refreshers: Iterable[Refresher] = (), last_step: BatchStep | None = None,
                         trigger_once: bool = True, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Start the clean-history stream under ``root``.

    Every micro-batch writes its quotes, the first capture per (isin, exchange_ts) within
    the batch, as the next batch of ``root/history``; then each refresher renews its
    table for the exchange dates touched, and ``last_step`` gets all quotes of the batch."""
    use_utc(spark)
    quotes = ingest_quotes(
        page_stream(spark, data_dir), read_instruments(spark, data_dir), read_sessions(spark, data_dir)
    )
    path = f"{root}/history"

    def process(rows: DataFrame, batch: int) -> None:
        session = rows.sparkSession
        use_utc(session)
        if last_step:
            rows = rows.persist()  # pages are parsed once for both uses
        batches.write_batch(with_day(first_per_minute(rows, CAPTURE_ORDER)), path, batch)
        days = [d for d in batches.days_of_batch(session, path, batch) if d is not None]
        for refresh in refreshers if days else ():
            refresh(session, root, days, batch)
        if last_step:
            last_step(rows, root, batch)
            rows.unpersist()

    writer = quotes.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(process)
    return _start(writer, trigger_once, trigger)


def _run_history_stream(spark: SparkSession, data_dir: str, name: str, *refreshers: Refresher,
                        last_step: BatchStep | None = None) -> str:
    root = output_path(spark, name)
    start_history_stream(spark, data_dir, root, refreshers, last_step).awaitTermination()
    return root


def stream_quote_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean history kept up to date from the page stream."""
    return clean_history(spark, _run_history_stream(spark, data_dir, "stream_history")).select(*CLEAN_COLUMNS)


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics per instrument maintained from the page stream."""
    root = _run_history_stream(spark, data_dir, "stream_daily", per_day("daily", daily_spreads))
    return stream_results(spark, root, "daily", DAILY).select(
        "isin", F.col(batches.DAY).alias("date"), "spread_pct_mean", "spread_pct_min", "spread_pct_max", "n_observations"
    )


def hourly_from_partials(partials: DataFrame) -> DataFrame:
    """Combine the moments of days into hourly statistics.

    Means are taken relative to the smallest daily mean, so that no large sums cancel
    and equal values have a deviation of exactly 0."""
    base = F.min("mean").over(Window.partitionBy("isin", "hour"))
    shift = F.col("mean") - F.col("base")
    g = partials.withColumn("base", base).groupBy("isin", "hour").agg(
        F.sum("n").alias("n"),
        F.min("base").alias("base"),
        F.sum(F.col("n") * shift).alias("s1"),
        F.sum(F.col("m2") + F.col("n") * shift * shift).alias("s2"),
        F.min("mn").alias("mn"),
        F.max("mx").alias("mx"),
    )
    n = F.col("n").cast("double")
    var = (F.col("s2") - F.col("s1") * F.col("s1") / n) / (n - 1)
    return g.select(
        "isin",
        "hour",
        F.when(F.col("n") > 0, F.col("base") + F.col("s1") / n).alias("spread_pct_mean"),
        F.col("mn").alias("spread_pct_min"),
        F.col("mx").alias("spread_pct_max"),
        F.when(F.col("n") > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("spread_pct_std"),
        F.col("n").cast("long").alias("n_observations"),
    )


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly statistics per instrument maintained from the page stream."""
    root = _run_history_stream(spark, data_dir, "stream_hourly", per_day("hourly_partials", hourly_partials))
    return hourly_from_partials(stream_results(spark, root, "hourly_partials", PARTIALS))


def stream_spread_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute spread bars per instrument maintained from the page stream."""
    root = _run_history_stream(spark, data_dir, "stream_bars", per_day("bars", spread_bars))
    return stream_results(spark, root, "bars", BARS).drop(batches.DAY)


def stream_wide_spread_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of unusually wide spreads, kept right as late pages arrive."""
    root = _run_history_stream(spark, data_dir, "stream_alerts", refresh_alerts)
    return stream_results(spark, root, "alerts", ALERTS).drop(batches.DAY)


# ----------------------------------------------------------------- quote board

CAPTURED = "isin string, capture_date date, n long, total double, mn double, mx double"
NEWEST = (
    "isin string, observed_ts timestamp, exchange_ts timestamp, bid double, ask double, spread_pct double,"
    " capture_date date"
)
BOARD = f"{NEWEST}, day_n long, day_mean double, day_min double, day_max double, seq long"


def captured_spreads(history: DataFrame) -> DataFrame:
    """Spreads of a clean history by exchange date and venue-local date of capture, which
    differ for stale pages."""
    return history.groupBy("isin", batches.DAY, "capture_date").agg(
        F.count("spread_pct").alias("n"),
        F.sum("spread_pct").alias("total"),
        F.min("spread_pct").alias("mn"),
        F.max("spread_pct").alias("mx"),
    )


def quote_board(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The board after the newest micro-batch, or after the newest one before ``before``.
    It is empty if there is none."""
    path = f"{root}/board"
    if not batches.path_exists(spark, path):
        return spark.createDataFrame([], BOARD)
    numbers = spark.read.schema(f"isin string, {batches.BATCH} long").parquet(path).select(batches.BATCH)
    last = numbers.where(F.lit(True) if before is None else F.col(batches.BATCH) < before).agg(F.max(batches.BATCH)).first()[0]
    return spark.createDataFrame([], BOARD) if last is None else spark.read.schema(BOARD).parquet(f"{path}/{batches.BATCH}={last}")


def renew_board(quotes: DataFrame, root: str, batch: int) -> None:
    """Write the board anew from the one before and a micro-batch's quotes.

    A quote stays until one that was captured later arrives; the figures of its day follow
    the clean history, so late pages change them."""
    spark = quotes.sparkSession
    columns = [*StructType.fromDDL(NEWEST).names, "seq"]
    seen = quote_board(spark, root, batch).select(columns).unionByName(quotes.select(columns))
    newest = first_per_key(seen, ["isin"], [F.col("observed_ts").desc(), F.col("seq")])
    timed = stream_results(spark, root, "captured", CAPTURED)
    untimed = captured_spreads(clean_history(spark, root, [None]))
    days = timed.unionByName(untimed).groupBy("isin", "capture_date").agg(
        F.sum("n").alias("day_n"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("day_mean"),
        F.min("mn").alias("day_min"),
        F.max("mx").alias("day_max"),
    )
    board = newest.join(days, ["isin", "capture_date"], "left").na.fill(0, ["day_n"])
    board.select(StructType.fromDDL(BOARD).names).write.mode("overwrite").parquet(f"{root}/board/{batches.BATCH}={batch}")


def stream_quote_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instrument's newest quote beside the spreads of its day so far, kept up to date
    from the page stream."""
    refresh = per_day("captured", captured_spreads)
    return quote_board(spark, _run_history_stream(spark, data_dir, "stream_board", refresh, last_step=renew_board)).drop("seq")
