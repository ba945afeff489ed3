"""Chart tables: the spread series, its histogram, its density curve and the
hourly profile with error bars.

Per-instrument constants (bounds, mean, deviation) are aggregated first into a
table with one row per instrument and joined back; that table is bounded by
the instrument count and broadcast after a size check. No window spans a whole
instrument.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelab.functions.spreads import mean_label
from quotelab.operators.history import timed
from quotelab.operators.stats import hourly_stats

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200


def spread_means(history: DataFrame) -> DataFrame:
    """Mean of the non-null spreads per isin over all history rows."""
    return history.groupBy("isin").agg(F.avg(F.col("spread_pct")).alias("spread_pct_mean"))


def intraday_series(history: DataFrame) -> DataFrame:
    """Every timed point beside the instrument's overall mean spread (the
    untimed row counts toward the mean but is not a point)."""
    means = (spread_means(history))
    return (
        timed(history)
        .select("isin", "exchange_ts", "spread_pct")
        .join(means, "isin")
        .withColumn("mean_label", mean_label(F.col("spread_pct_mean")))
    )


def _bounds(history: DataFrame) -> DataFrame:
    values = history.where(F.col("spread_pct").isNotNull())
    b = values.groupBy("isin").agg(
        F.min(F.col("spread_pct")).alias("_lo"),
        F.max(F.col("spread_pct")).alias("_hi"),
        F.avg(F.col("spread_pct")).alias("spread_pct_mean"),
        F.count(F.col("spread_pct")).alias("_n"),
        F.stddev_samp(F.col("spread_pct")).alias("_s"),
    )
    # A constant sample gets a unit-wide range centred on its value.
    same = F.col("_lo") == F.col("_hi")
    return b.withColumns(
        {
            "_lo": F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")),
            "_hi": F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")),
        }
    )


def _edge(i, bins: int):
    """The i-th bin edge, lo + i * (hi - lo) / bins in that order of operations."""
    return F.col("_lo") + i * (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))


def _bin_index(bins: int):
    """Bin of the spread, at most the last one. The quotient is moved by one where it
    disagrees with the exact edges, so that floating-point division never puts a value
    in a neighbouring bin."""
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    raw = F.least(F.floor((F.col("spread_pct") - F.col("_lo")) / width).cast("int"), F.lit(bins - 1))
    i = F.when(F.col("spread_pct") < _edge(raw, bins), raw - 1).otherwise(raw)
    return F.when((i < bins - 1) & (F.col("spread_pct") >= _edge(i + 1, bins)), i + 1).otherwise(i)


def spread_histogram(history: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts of the spread in ``bins`` equal-width bins per isin; bins are
    half-open except the last, empty bins included, with the mean as marker."""
    bounds = _bounds(history)
    b = (bounds.select("isin", "_lo", "_hi"))
    counts = (
        history.where(F.col("spread_pct").isNotNull())
        .join(b, "isin")
        .withColumn("bin", _bin_index(bins))
        .groupBy("isin", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = bounds.select(
        "isin",
        "_lo",
        "_hi",
        "spread_pct_mean",
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"),
    )
    return grid.join(counts, ["isin", "bin"], "left").select(
        "isin",
        F.col("bin").cast("int").alias("bin"),
        _edge(F.col("bin"), bins).alias("bin_lo"),
        F.when(F.col("bin") == bins - 1, F.col("_hi"))
        .otherwise(_edge(F.col("bin") + 1, bins))
        .alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "spread_pct_mean",
        mean_label(F.col("spread_pct_mean")).alias("mean_label"),
    )


def spread_kde(history: DataFrame, points: int = DENSITY_POINTS, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Gaussian kernel density of the spread per isin on ``points`` grid points
    from min to max, with Scott's bandwidth, scaled to histogram counts.

    Spreads have four decimals, so the sum runs over distinct values weighted
    by their counts: exact, and far smaller than the rows. Instruments with
    fewer than two values or no variance get no curve."""
    values = history.where(F.col("spread_pct").isNotNull())
    stats = (
        values.groupBy("isin")
        .agg(
            F.count(F.col("spread_pct")).alias("_n"),
            F.stddev_samp(F.col("spread_pct")).alias("_s"),
            F.min(F.col("spread_pct")).alias("_lo"),
            F.max(F.col("spread_pct")).alias("_hi"),
        )
        .where((F.col("_n") >= 2) & (F.col("_s") > 0))
        .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    )
    grid = stats.select(
        "isin",
        "_n",
        "_h",
        "_lo",
        "_hi",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    ).withColumn(
        "g", F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    )
    weights = values.groupBy("isin", "spread_pct").agg(F.count(F.lit(1)).alias("_c"))
    z = (F.col("g") - F.col("spread_pct")) / F.col("_h")
    dens = (
        weights.join((grid), "isin")
        .groupBy("isin", "point", "g", "_n", "_h", "_lo", "_hi")
        .agg(F.sum(F.col("_c") * F.exp(-0.5 * z * z)).alias("_k"))
    )
    density = F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
    return dens.select(
        "isin",
        F.col("point").cast("int").alias("point"),
        F.col("g").alias("spread_pct"),
        density.alias("density"),
        (density * F.col("_n") * (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))).alias("scaled_count"),
    )


def hourly_error_bars(history: DataFrame) -> DataFrame:
    """Hourly mean with a one-deviation error bar (0 when undefined); hours
    with data are numbered from 0 per isin. The window runs over at most 24
    aggregated rows per instrument."""
    h = hourly_stats(history)
    err = F.coalesce(F.col("spread_pct_std"), F.lit(0.0))
    mean = F.col("spread_pct_mean")
    w = Window.partitionBy("isin").orderBy("hour")
    return h.select(
        "isin",
        "hour",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        "spread_pct_mean",
        err.alias("err"),
        F.when(mean.isNotNull(), mean - err).alias("err_lo"),
        F.when(mean.isNotNull(), mean + err).alias("err_hi"),
    )
