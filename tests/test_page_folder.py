"""Streams over a folder of page files that grows between runs."""

from __future__ import annotations

from quotelab import schemas
from quotelab.streaming.pages import page_stream


def test_stream_reads_every_file_and_resumes(spark, small_dir, tmp_path):
    pages = spark.read.schema(schemas.QUOTE_PAGES).parquet(f"{small_dir}/quote_pages.parquet")
    folder, sink = str(tmp_path / "quote_pages.parquet"), str(tmp_path / "seen")
    expected = 0
    for part in range(3):
        arriving = pages.where(f"pmod(seq, 3) = {part}")
        arriving.repartition(2).write.mode("append").parquet(folder)
        expected += arriving.count()
        query = (
            page_stream(spark, str(tmp_path))
            .writeStream.option("checkpointLocation", str(tmp_path / "state"))
            .trigger(availableNow=True)
            .start(sink)
        )
        query.awaitTermination()
        assert spark.read.parquet(sink).count() == expected
