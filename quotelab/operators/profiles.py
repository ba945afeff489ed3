"""Grouping instruments by the shape of their intraday spread profile.

Each instrument's profile is its mean spread per venue-local hour divided by
the mean of those hourly means, so instruments that are cheap at the same
times of day look alike whatever their spread level. Hours without data count
as level 1.0. Profiles are clustered with k-means (Spark ML); the profile
table has one row per instrument, while the work that scales with the data is
the hourly aggregation before it.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.session import cut_lineage

HOURS = 24


def hourly_profiles(local_hourly: DataFrame) -> DataFrame:
    """Per isin: ``profile``, the 24 normalised hourly means (0 = midnight
    local time), and ``n_hours`` with data."""
    rows = local_hourly.where(F.col("spread_pct_mean").isNotNull())
    per = rows.groupBy("isin").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "spread_pct_mean"))).alias("_m"),
        F.avg("spread_pct_mean").alias("_level"),
        F.count(F.lit(1)).alias("n_hours"),
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS - 1)),
        lambda h: F.coalesce(
            F.try_divide(F.element_at(F.col("_m"), h), F.when(F.col("_level") != 0, F.col("_level"))),
            F.lit(1.0),
        ),
    )
    return per.select("isin", "n_hours", profile.alias("profile"))


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Assign each profile to one of ``k`` k-means clusters (fewer when there
    are fewer instruments); adds ``cluster`` and the profile's peak and
    cheapest local hours."""
    # The profile table has one row per instrument; materialising it once
    # keeps the count, the k-means passes and the assignment from each
    # recomputing the history aggregation behind it.
    profiles = cut_lineage(profiles)
    n = profiles.count()
    k = max(1, min(k, n))
    vec = profiles.withColumn("features", array_to_vector("profile"))
    if k == 1:
        out = vec.withColumn("prediction", F.lit(0))
    else:
        out = KMeans(k=k, seed=seed, featuresCol="features").fit(vec).transform(vec)
    peak = F.array_position(F.col("profile"), F.array_max("profile")) - 1
    cheap = F.array_position(F.col("profile"), F.array_min("profile")) - 1
    return out.select(
        "isin",
        F.col("prediction").cast("int").alias("cluster"),
        "n_hours",
        peak.cast("int").alias("peak_hour"),
        cheap.cast("int").alias("cheapest_hour"),
        "profile",
    )
