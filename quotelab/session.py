"""Session settings and shared storage locations.

All time bucketing in this package (UTC hour, UTC date, text rendering) relies
on the session time zone being UTC, so every job calls :func:`use_utc` first.

Outputs and lineage cuts go to the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
fresh private folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so that hour(), to_date() and
    date_format() bucket instants in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and the session runs in local mode, a private folder is
    created and registered; on a cluster a missing setting is an error because
    a machine-local folder would not be visible to executors.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running quotelab jobs"
            )
        root = tempfile.mkdtemp(prefix="quotelab-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job's outputs."""
    return f"{shared_dir(spark)}/quotelab/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (checkpoint in the shared folder), so that a
    lost executor recomputes from the checkpoint rather than the whole plan."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Use another value of a session setting for the actions inside."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
