"""Jobs over captured quote pages: scanning, extraction, rejects and
collection health. Each takes ``(spark, data_dir)``; jobs that quarantine
rows write them under the shared output folder (see ``quotelab.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.functions.spreads import midprice, spread_abs, spread_pct
from quotelab.operators import pages as P
from quotelab.operators.joins import untracked_only
from quotelab.session import output_path, use_utc
from quotelab.sources.archive import typed_lines
from quotelab.sources.tables import read_archive, read_instruments, read_pages


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_pages(spark, data_dir)


def _parsed_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with a body, parsed (any status)."""
    pages = _pages(spark, data_dir).where(F.col("html").isNotNull())
    return P.page_fields(pages)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Write set-aside rows as Parquet; one folder per run."""
    df.write.mode("errorifexists").parquet(path)


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages with a status ('ok', 'failed', 'error', 'invalid') and a
    quote-block flag; pages that are not 'ok' are also written to a
    quarantine table."""
    scanned = P.page_status(_pages(spark, data_dir))
    write_quarantine(scanned.where(F.col("status") != "ok"), output_path(spark, "page_quarantine"))
    return scanned


def response_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose request got a usable response, all columns unchanged."""
    return _pages(spark, data_dir).where(P.usable(F.col("http_status")))


def extract_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last traded price read from every page body."""
    return _parsed_bodies(spark, data_dir).select("seq", "last")


def extract_bid_ask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best bid and best ask read from every page body."""
    return _parsed_bodies(spark, data_dir).select("seq", "bid", "ask")


def extract_exchange_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exchange time text of every page body and its UTC instant."""
    return _parsed_bodies(spark, data_dir).select("seq", "time_text", "exchange_ts")


def two_sided_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable pages that carry both a bid and an ask."""
    pages = _pages(spark, data_dir).where(P.usable(F.col("http_status")))
    parsed = P.page_fields(pages)
    return parsed.where(F.col("bid").isNotNull() & F.col("ask").isNotNull()).select(
        "seq", "isin", "bid", "ask", "last"
    )


def spread_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Midprice and spreads of every two-sided extracted quote."""
    b, a = F.col("bid"), F.col("ask")
    return two_sided_filter(spark, data_dir).select(
        "seq", midprice(b, a).alias("midprice"), spread_abs(b, a).alias("spread_abs"), spread_pct(b, a).alias("spread_pct")
    )


def quote_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable two-sided page as the collector's quote record."""
    return P.quote_records(_pages(spark, data_dir))


def page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that yield no quote, with the first reason that applies; also
    written to a quarantine table for inspection and retry."""
    outcomes = P.page_outcomes(_pages(spark, data_dir))
    rejects = outcomes.where(F.col("reason").isNotNull()).select(
        "seq", "isin", "observed_ts", "http_status", "reason"
    )
    path = output_path(spark, "page_rejects")
    write_quarantine(rejects, path)
    return spark.read.parquet(path)


def extraction_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture outcomes per instrument and UTC day."""
    o = P.page_outcomes(_pages(spark, data_dir))
    kept = F.col("reason").isNull()

    def n(cond):
        return F.count(F.when(cond, 1))

    return o.groupBy("isin", F.to_date("observed_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n_pages"),
        n(kept).alias("n_quotes"),
        n(F.col("reason") == "no_response").alias("n_no_response"),
        n(F.col("reason") == "http_error").alias("n_http_error"),
        n(F.col("reason") == "no_bid").alias("n_no_bid"),
        n(F.col("reason") == "no_ask").alias("n_no_ask"),
        n(kept & F.col("exchange_ts").isNull()).alias("n_no_time"),
        n(kept & F.col("last").isNull()).alias("n_no_last"),
    )


def classify_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label/value pair on page bodies with the side its label names."""
    return P.label_pairs(_pages(spark, data_dir)).select("seq", "pos", "label", "value", "side", "numeric")


def page_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct label texts with their side and how often they occur."""
    return P.label_variants(P.label_pairs(_pages(spark, data_dir)))


def page_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages delivered more than once under different seq."""
    return P.page_duplicates(_pages(spark, data_dir))


def late_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that arrived over a minute after a later-captured page of the feed."""
    return P.late_pages(_pages(spark, data_dir))


def collector_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uptime runs of each capture feed, split at pauses over ten minutes."""
    return P.collector_runs(_pages(spark, data_dir))


def untracked_isins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments seen in the archive or in pages but not tracked."""
    use_utc(spark)
    inst = read_instruments(spark, data_dir)
    archive = untracked_only(typed_lines(read_archive(spark, data_dir)), inst).select(
        "isin", F.lit("archive").alias("source"), F.col("observed_ts")
    )
    pages = untracked_only(read_pages(spark, data_dir), inst).select(
        "isin", F.lit("pages").alias("source"), "observed_ts"
    )
    return (
        archive.unionByName(pages)
        .groupBy("isin", "source")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("observed_ts").alias("first_seen"),
            F.max("observed_ts").alias("last_seen"),
        )
    )

