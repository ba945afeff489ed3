"""Parquet tables that grow by numbered batches.

Each batch has a folder of its own, divided by day. Running a batch again replaces that
folder only, so a stop loses nothing and a repeat adds nothing. No batch changes the rows
of another: readers choose the first row of each key, or each day's newest results.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType

DAY = "ex_date"
BATCH = "batch"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    there = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(there)


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Write ``rows``, which have a column ``ex_date``, as batch ``batch`` of the table."""
    rows.hint("rebalance", DAY).write.mode("overwrite").partitionBy(DAY).parquet(f"{path}/{BATCH}={batch}")


def _typed(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All rows of all batches with ``ex_date`` and ``batch``. A missing table is empty."""
    columns = StructType([f for f in _typed(schema) if f.name not in (DAY, BATCH)])
    columns = columns.add(DAY, DateType()).add(BATCH, LongType())
    if not path_exists(spark, path):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(path)


def days_of_batch(spark: SparkSession, path: str, batch: int) -> list[datetime.date | None]:
    """The days that a batch has rows of."""
    days = spark.read.schema(f"{DAY} date").parquet(f"{path}/{BATCH}={batch}").distinct()
    return [r[DAY] for r in days.collect()]


def on_days(rows: DataFrame, days: Iterable[datetime.date | None]) -> DataFrame:
    """The rows of some days; only their folders are read."""
    named = [d for d in days if d is not None]
    chosen = F.col(DAY).isin(named)
    return rows.where(chosen if len(named) == len(list(days)) else chosen | F.col(DAY).isNull())


def write_results(
    results: DataFrame, days: Iterable[datetime.date], path: str, batch: int
) -> None:
    """Write what a batch has made of ``days``, which replaces earlier results of these days
    for readers. Each day also gets a row of nulls, which says that it was done even if it has
    no results any more."""
    done = results.sparkSession.createDataFrame([(d,) for d in days], f"{DAY} date")
    write_batch(results.unionByName(done, allowMissingColumns=True), path, batch)


def read_results(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The newest results of each day; ``schema`` begins with a column that is never null."""
    rows = read_batches(spark, path, schema)
    newest = rows.groupBy(DAY).agg(F.max(BATCH).alias(BATCH))
    return rows.join(newest, [DAY, BATCH]).where(F.col(_typed(schema)[0].name).isNotNull()).drop(BATCH)
