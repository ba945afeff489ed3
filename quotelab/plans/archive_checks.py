"""Checks and typing reports over the raw quote archive.

The archive is the collector's CSV output, one row per line. Files synced
twice leave identical copies of a (file_path, line_no); checks that must count
a line once collapse copies by the full row (copies are identical).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelab.functions.spreads import midprice, spread_abs, spread_pct
from quotelab.functions.text import collapse_ws, parse_number, strip_ws
from quotelab.functions.timefmt import (
    iso_to_utc,
    labelled_time_to_utc,
    local_iso_text,
    page_time_to_utc,
    seconds_between,
    utc_summary_text,
)
from quotelab.operators.joins import tracked_only
from quotelab.plans.venue_jobs import page_ingest_rows
from quotelab.session import output_path, use_utc
from quotelab.sources.archive import typed_fields, typed_lines
from quotelab.sources.tables import read_archive, read_instruments

#: Tasks that share the lines of one split of the archive's files, which are compressed.
PARTS_PER_SPLIT = 16


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_archive(spark, data_dir)


def _distinct_typed(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Typed archive lines with copies of a line collapsed. Name the typed columns you need
    besides ``file_path`` and ``line_no``: fewer and shorter ones are shuffled."""
    archive = _archive(spark, data_dir)
    lines = typed_lines(archive).select("file_path", "line_no", *cols)
    return distinct_lines(lines, archive, "file_path", "line_no")


def distinct_lines(lines: DataFrame, archive: DataFrame, *keys: str) -> DataFrame:
    """Collapse copies, which agree in ``keys``, among lines taken from ``archive``.

    Nearly all lines differ, so a task holds all that it gets. They are dealt out first, to
    more tasks the larger the archive is, so that no task's share grows with it."""
    return lines.repartition(PARTS_PER_SPLIT * max(1, archive.rdd.getNumPartitions()), *keys).distinct()


def archive_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_path, line_no) stored more than once, with the number of copies."""
    return (
        _archive(spark, data_dir)
        .groupBy("file_path", "line_no")
        .agg(F.min("isin").alias("isin"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("file_path", "line_no", "isin", "copies")
    )


def clock_step_detection(spark: SparkSession, data_dir: str, block_bits: int = 12) -> DataFrame:
    """Lines whose capture time is earlier than that of the nearest earlier
    line of the same file with a capture time.

    Files are cut into blocks of 2^block_bits consecutive line numbers. The
    last capture time of each block (a small table) gives every block the
    last time of the blocks before it, and a window inside the block does the
    rest, so a very large file never has to fit in one task."""
    return clock_steps(_distinct_typed(spark, data_dir, "observed_ts"), block_bits)


def clock_steps(lines: DataFrame, block_bits: int = 12) -> DataFrame:
    """Clock steps among distinct lines (file_path, line_no, observed_ts)."""
    rows = lines.withColumn("_blk", F.shiftright("line_no", block_bits))
    timed_rows = rows.where(F.col("observed_ts").isNotNull())
    block_last = timed_rows.groupBy("file_path", "_blk").agg(
        F.max_by("observed_ts", "line_no").alias("_blast")
    )
    w_blocks = Window.partitionBy("file_path").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_last.select(
        "file_path", "_blk", F.last("_blast", ignorenulls=True).over(w_blocks).alias("_carry")
    )
    w_rows = Window.partitionBy("file_path", "_blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_inblk", F.last("observed_ts", ignorenulls=True).over(w_rows))
    prev = F.coalesce(F.col("_inblk"), F.col("_carry"))
    rows = within.join(carry, ["file_path", "_blk"], "left").withColumn("prev_observed_ts", prev)
    return rows.where(F.col("observed_ts") < F.col("prev_observed_ts")).select(
        "file_path",
        "line_no",
        "observed_ts",
        "prev_observed_ts",
        seconds_between(F.col("observed_ts"), F.col("prev_observed_ts")).alias("step_s"),
    )


def stale_exchange_times(spark: SparkSession, data_dir: str, min_span_seconds: float = 300.0) -> DataFrame:
    """Exchange times that stayed on the page for over five minutes of captures."""
    lines = _distinct_typed(spark, data_dir, "isin", "observed_ts", "exchange_ts")
    rows = tracked_only(lines, read_instruments(spark, data_dir))
    g = (
        rows.where(F.col("exchange_ts").isNotNull())
        .groupBy("isin", "exchange_ts")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("observed_ts").alias("first_capture"),
            F.max("observed_ts").alias("last_capture"),
        )
        .withColumn("span_s", seconds_between(F.col("first_capture"), F.col("last_capture")))
    )
    return g.where(F.col("span_s") > min_span_seconds)


def spread_recompute_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose stored midprice or spreads are missing or differ from the
    values recomputed from bid and ask by more than one unit in the last
    decimal (ties rounded either way pass)."""
    fields = ("bid", "ask", "midprice", "spread_abs", "spread_pct")
    rows = _distinct_typed(spark, data_dir, *fields).where(F.col("bid").isNotNull() & F.col("ask").isNotNull())
    b, a = F.col("bid"), F.col("ask")
    checks = [("midprice", midprice(b, a), 6), ("spread_abs", spread_abs(b, a), 6), ("spread_pct", spread_pct(b, a), 4)]
    items = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                F.col(name).alias("stored"),
                expr.alias("recomputed"),
                F.lit(10.0 ** -digits).alias("unit"),
            )
            for name, expr, digits in checks
        ]
    )
    out = rows.select("file_path", "line_no", F.explode(items).alias("c")).select(
        "file_path", "line_no", "c.field", "c.stored", "c.recomputed", "c.unit"
    )
    differs = (
        F.col("stored").isNull()
        | F.col("recomputed").isNull()
        | (F.abs(F.col("stored") - F.col("recomputed")) > F.col("unit") * 1.000001)
    )
    return out.where(differs).drop("unit")


def minute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument and UTC day: exchange minutes stored by several lines,
    by several collectors, or with differing prices."""
    archive = _archive(spark, data_dir)
    lines = tracked_only(typed_lines(archive), read_instruments(spark, data_dir))
    lines = lines.where(F.col("exchange_ts").isNotNull() & F.col("bid").isNotNull() & F.col("ask").isNotNull())
    # lines of a minute are brought together once, for all three steps
    lines = lines.select("file_path", "line_no", "isin", "exchange_ts", "bid", "ask")
    rows = distinct_lines(lines, archive, "isin", "exchange_ts")
    sides = [f(c).alias(f"{f.__name__}_{c}") for c in ("bid", "ask") for f in (F.min, F.max)]
    by_collector = rows.groupBy("isin", "exchange_ts", F.substring_index("file_path", "/", 1).alias("collector")).agg(
        F.count("*").alias("n"), *sides
    )
    differs = [F.min(f"min_{c}") < F.max(f"max_{c}") for c in ("bid", "ask")]
    per_min = by_collector.groupBy("isin", "exchange_ts").agg(
        F.sum("n").alias("_lines"), F.count("collector").alias("_collectors"), (differs[0] | differs[1]).alias("_differ")
    )
    return per_min.groupBy("isin", F.to_date("exchange_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n_minutes"),
        F.count(F.when(F.col("_lines") >= 2, 1)).alias("n_multi"),
        F.count(F.when(F.col("_collectors") >= 2, 1)).alias("n_multi_collector"),
        F.count_if("_differ").alias("n_conflicting"),
    )


def approx_distinct_minutes(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per instrument and UTC day: archive lines with an exchange time (all
    copies) and a HyperLogLog++ estimate of their distinct exchange minutes."""
    rows = tracked_only(typed_lines(_archive(spark, data_dir)), read_instruments(spark, data_dir))
    rows = rows.where(F.col("exchange_ts").isNotNull())
    g = rows.groupBy("isin", F.to_date("exchange_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("exchange_ts", rsd).alias("_est"),
    )
    return g.select("isin", "date", "n_lines", F.least("_est", "n_lines").cast("long").alias("n_minutes_est"))


def line_reasons(archive: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every archive row with ``reason``: the first failed check of
    'untracked', 'bad_capture_time', 'missing_side', 'truncated',
    'bad_exchange_time'; NULL for a valid line."""
    keys = (instruments.select(F.col("isin").alias("_tracked")).where(F.col("_tracked").isNotNull()).distinct())
    rows = archive.join(keys, archive["isin"] == keys["_tracked"], "left")

    def bad_number(c):
        return parse_number(F.col(c)).isNull()

    euronext = F.col("timestamp_euronext")
    reason = (
        F.when(F.col("_tracked").isNull(), F.lit("untracked"))
        .when(iso_to_utc(F.col("timestamp_local")).isNull(), F.lit("bad_capture_time"))
        .when(bad_number("bid") | bad_number("ask"), F.lit("missing_side"))
        .when(bad_number("midprice") | bad_number("spread_abs") | bad_number("spread_pct"), F.lit("truncated"))
        .when(
            euronext.isNotNull() & (strip_ws(euronext) != "") & iso_to_utc(euronext).isNull(),
            F.lit("bad_exchange_time"),
        )
    )
    return rows.withColumn("reason", reason).drop("_tracked")


def archive_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside archive lines that cannot enter the history, with the reason.

    Writes all lines once, unchanged, to a table partitioned by whether they are valid,
    and returns the others."""
    checked = line_reasons(_archive(spark, data_dir), read_instruments(spark, data_dir))
    path = output_path(spark, "archive_checked")
    checked.withColumn("valid", F.col("reason").isNull()).write.partitionBy("valid").parquet(path)
    schema = "file_path string, line_no long, isin string, reason string, valid boolean"
    return spark.read.schema(schema).parquet(path).where("not valid").drop("valid")


def repaired_lines(archive: DataFrame) -> DataFrame:
    """Typed archive lines with missing exchange times and spreads filled in where the line
    still tells them; one row per (file_path, line_no).

    Exchange times in page form ('2/4/2026 - 17:40 CET' or CEST) are read as Paris wall
    time. Spread fields that are missing are computed from bid and ask. Values that are
    there stay as they are, and ``last`` is never filled in."""
    text = archive.dropDuplicates(["file_path", "line_no"])
    typed = text.select("file_path", "line_no", *typed_fields(text), "timestamp_euronext")
    made = {
        "exchange_ts": labelled_time_to_utc(collapse_ws(F.col("timestamp_euronext"))),
        "midprice": midprice(F.col("bid"), F.col("ask")),
        "spread_abs": spread_abs(F.col("bid"), F.col("ask")),
        "spread_pct": spread_pct(F.col("bid"), F.col("ask")),
    }
    filled = {c: F.col(c).isNull() & value.isNotNull() for c, value in made.items()}
    return typed.select(
        "file_path", "line_no", "isin", "observed_ts",
        *[F.coalesce(F.col(c), made[c]).alias(c) if c in made else c
          for c in ("exchange_ts", "bid", "ask", "last", "midprice", "spread_abs", "spread_pct")],
        filled["exchange_ts"].alias("time_repaired"),
        (filled["midprice"] | filled["spread_abs"] | filled["spread_pct"]).alias("spread_repaired"),
    )


def archive_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild damaged archive lines in a table of their own; the archive stays as it is."""
    path = output_path(spark, "archive_repaired")
    repaired = repaired_lines(_archive(spark, data_dir))
    repaired.write.parquet(path)
    return spark.read.schema(repaired.schema).parquet(path)


def scorecard(archive: DataFrame) -> DataFrame:
    """Volume, faults and unique contribution of each collector per UTC day of capture.

    The parts are aggregated on their own and put side by side by a last aggregation, so
    that lines without a capture time stay together under a null date."""
    fields = ["isin", "observed_ts", "exchange_ts", "midprice", "spread_abs", "spread_pct"]
    copies = (
        typed_lines(archive)
        .groupBy("file_path", "line_no")
        .agg(F.count("*").alias("copies"), F.min(F.struct(*fields)).alias("line"))
    )
    lines = copies.select(
        "file_path", "line_no", "copies", "line.*",
        F.substring_index("file_path", "/", 1).alias("collector"), F.to_date("line.observed_ts").alias("date"),
    )
    cut = F.col("midprice").isNull() | F.col("spread_abs").isNull() | F.col("spread_pct").isNull()
    counts = lines.groupBy("collector", "date").agg(
        F.count("*").alias("n_lines"),
        F.sum(F.col("copies") - 1).alias("n_repeated"),
        F.count_distinct("isin").alias("n_isins"),
        F.count_if(F.col("exchange_ts").isNull()).alias("n_untimed"),
        F.count_if(cut).alias("n_cut"),
    )
    steps = clock_steps(lines.select("file_path", "line_no", "observed_ts")).groupBy(
        F.substring_index("file_path", "/", 1).alias("collector"), F.to_date("observed_ts").alias("date")
    ).agg(F.count("*").alias("n_clock_steps"))

    # pauses within each minute, then between the minutes of a day
    minute = F.date_trunc("minute", "observed_ts")
    in_minute = Window.partitionBy("collector", minute).orderBy("observed_ts")
    of_day = Window.partitionBy("collector", "date").orderBy("minute")
    within = lines.where("observed_ts is not null").select(
        "collector", "date", "observed_ts", minute.alias("minute"),
        seconds_between(F.lag("observed_ts").over(in_minute), F.col("observed_ts")).alias("pause"),
    )
    minutes = within.groupBy("collector", "date", "minute").agg(
        F.min("observed_ts").alias("first"), F.max("observed_ts").alias("last"), F.max("pause").alias("pause")
    )
    between = seconds_between(F.lag("last").over(of_day), F.col("first"))
    pauses = minutes.select("collector", "date", F.greatest("pause", between).alias("pause")).groupBy(
        "collector", "date"
    ).agg(F.max("pause").alias("longest_pause_s"))

    keys = lines.where("exchange_ts is not null").groupBy("isin", "exchange_ts").agg(
        F.min("collector").alias("collector"), F.max("collector").alias("other"),
        F.collect_set(F.struct("date")).alias("dates"),
    )
    alone = keys.where("collector = other").select("collector", F.inline("dates")).groupBy(
        "collector", "date"
    ).agg(F.count("*").alias("n_only_here"))

    parts = counts
    for part in (steps, pauses, alone):
        parts = parts.unionByName(part, allowMissingColumns=True)
    columns = ("n_lines", "n_repeated", "n_isins", "n_untimed", "n_cut", "n_clock_steps", "longest_pause_s", "n_only_here")
    return parts.groupBy("collector", "date").agg(
        *[F.max(c).alias(c) if c == "longest_pause_s" else F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns]
    )


def collector_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the archive's collectors day by day."""
    return scorecard(_archive(spark, data_dir))


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price text typed by the strict number rules, one row per line."""
    rows = _archive(spark, data_dir).select("file_path", "line_no", "bid", "ask", "last").distinct()
    return rows.select("file_path", "line_no", *[parse_number(F.col(c)).alias(c) for c in ("bid", "ask", "last")])


def to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture and exchange time text read as UTC instants, one row per line."""
    return _distinct_typed(spark, data_dir, "observed_ts", "exchange_ts", "exchange_ts_raw")


def parse_exchange_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct exchange-time text: ISO-8601 with offset, else the page
    form in Paris wall time, else invalid."""
    texts = _archive(spark, data_dir).select("timestamp_euronext").where(F.col("timestamp_euronext").isNotNull()).distinct()
    t = F.col("timestamp_euronext")
    iso = iso_to_utc(t)
    page = page_time_to_utc(t)
    return texts.select(
        "timestamp_euronext",
        F.coalesce(iso, page).alias("exchange_ts"),
        F.when(iso.isNotNull(), F.lit("iso")).when(page.isNotNull(), F.lit("page")).otherwise(F.lit("invalid")).alias("kind"),
    )


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested page quotes' times in the archive's text forms."""
    rows = page_ingest_rows(spark, data_dir)
    return rows.select(
        "seq",
        local_iso_text(F.col("observed_ts")).alias("observed_local"),
        local_iso_text(F.col("exchange_ts")).alias("exchange_local"),
        F.date_format("capture_date", "yyyy-MM-dd").alias("file_date"),
        utc_summary_text(F.col("exchange_ts")).alias("exchange_utc_text"),
    )
