"""Collector CSV files: one per instrument and date, which later runs add lines to."""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.schemas import CSV_FIELDS
from quotelab.session import cut_lineage, setting
from quotelab.sources.batches import path_exists

#: Quotes inside a field are doubled, and empty fields are left bare.
FORMAT = {"escape": '"', "emptyValue": "", "nullValue": ""}


def read_quote_csv(spark: SparkSession, root: str) -> DataFrame:
    """All lines of the CSV files in ``root``: the collector's fields as text, ``file_path``
    and ``place``, the line's number in its file.

    Fields are matched by the names in each file's header, in any order and among others;
    a missing one is null. Raises FileNotFoundError if there is no file, and fails on a file
    that has lines before its header.
    """
    if not _has_files(spark, root):
        raise FileNotFoundError(f"no quote CSV files in {root}")
    uri, columns = _uri(spark, root), CSV_FIELDS

    def cells(line: str) -> list[str]:
        return next(csv.reader([line])) if '"' in line else line.split(",")

    def lines_of(path: str, stream: Iterable[str]) -> Iterator[tuple]:
        at = None
        for place, line in enumerate(stream):
            line = line.rstrip("\n")
            if not line.strip():
                continue
            found = cells(line)
            if columns[0] in found:
                at = [found.index(c) if c in found else None for c in columns]
            elif at is None:
                raise ValueError(f"no header in {path}")
            else:
                yield path, place, *[found[i] or None if i is not None and i < len(found) else None for i in at]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = fs.FileSystem.from_uri(uri)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for path, whole in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    with files.open_input_stream(f"{top}/{whole.rsplit('/', 1)[-1]}", compression=None) as stream:
                        yield from lines_of(path, io.TextIOWrapper(stream, "utf-8-sig", "replace"))

        found = rows()
        while part := list(islice(found, 10_000)):
            kinds = [pa.string(), pa.int64(), *[pa.string()] * len(columns)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*part), kinds)], names=["file_path", "place", *columns]
            )

    # the scan only lists the files: one of Spark's text readers for each would cost more than its lines
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(root)
    schema = ", ".join(["file_path string", "place long", *[f"{c} string" for c in columns]])
    few = listed.select("_metadata.file_path", "path").coalesce(4 * spark.sparkContext.defaultParallelism)
    return few.mapInArrow(read, schema)


def append_quote_csv(lines: DataFrame, root: str, run: str) -> None:
    """Add ``lines`` to the CSV files in ``root``, which keep one header each.

    ``lines`` has ``file_name``, the collector's fields as text, and ``observed_ts`` and
    ``seq``, by which new lines are ordered. The files that a run changes are first written
    whole to a folder of their own, then put in place one by one, so readers see each file
    before or after, never in between. (HDFS can't replace a file in one step; there it is
    missing for a moment.) Calling it again with the name of a run that was stopped finishes
    it, and changes nothing if it was finished.

    Tasks write and move the files themselves, through the file systems that pyarrow knows.
    """
    spark = lines.sparkSession
    staged = f"{root}/_runs/{run}"
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        text = F.to_csv(F.struct(*CSV_FIELDS), FORMAT).alias("value")
        grows = _has_files(spark, root)
        lines = cut_lineage(lines) if grows else lines
        no_place = F.lit(None).cast("long").alias("place")
        parts = lines.select("file_name", F.lit(2).alias("part"), no_place, "observed_ts", "seq", text)
        if grows:
            last = F.element_at(F.split("file_path", "/"), -1)
            name = F.url_decode(F.replace(last, F.lit("+"), F.lit("%2B"))).alias("file_name")
            old = read_quote_csv(spark, root).select(name, F.lit(1).alias("part"), "place", text)
            names = lines.select("file_name").distinct()
            parts = parts.unionByName(old.join(names, "file_name", "left_semi"), allowMissingColumns=True)
        ordered = parts.repartition("file_name").sortWithinPartitions("file_name", "part", "place", "observed_ts", "seq")
        # many small files: writers are kept busy by their number rather than their size
        with setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k"):
            _write_files(ordered.select("file_name", "value"), f"{root}/_files").write.mode("overwrite").parquet(staged)
    _put_in_place(spark, staged, root)


def _has_files(spark: SparkSession, root: str) -> bool:
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/*.csv")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return bool(found) and len(found) > 0


def _uri(spark: SparkSession, path: str) -> str:
    """The path with its file system, which Spark's settings may leave out."""
    there = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(there).toUri().toString()


def _write_files(lines: DataFrame, folder: str) -> DataFrame:
    """Write ``value`` of each file's consecutive lines below a header; returns the files'
    names and the folder below ``folder`` that holds each.

    Every attempt of a task has a folder of its own, so that only files of those which Spark
    has accepted are listed in the result."""
    uri, header = _uri(lines.sparkSession, folder), ",".join(CSV_FIELDS)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = fs.FileSystem.from_uri(uri)
        attempt = uuid.uuid4().hex
        files.create_dir(f"{top}/{attempt}")
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        for name, group in groupby(rows, itemgetter(0)):
            name = name or "undated"  # isn't read as a CSV file
            with files.open_output_stream(f"{top}/{attempt}/{name}", compression=None, buffer_size=1 << 16) as out:
                out.write(f"{header}\n".encode())
                for _, value in group:
                    out.write(f"{value}\n".encode())
            yield pa.RecordBatch.from_pydict({"file_name": [name], "folder": [attempt]})

    return lines.mapInArrow(write, "file_name string, folder string")


def _put_in_place(spark: SparkSession, staged: str, root: str) -> None:
    """Give each staged file its name, replacing the one that it continues."""
    uri = _uri(spark, root)

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for row in batch.to_pylist():
                with suppress(FileNotFoundError):  # it is in place already
                    files.move(f"{top}/_files/{row['folder']}/{row['file_name']}", f"{top}/{row['file_name']}")
            yield batch

    found = spark.read.schema("file_name string, folder string").parquet(staged)
    found.mapInArrow(put, found.schema).write.format("noop").mode("overwrite").save()
