"""Sketches of made-up texts: which hashes they keep, and how alike they make texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from quotelab.llm.threshold_sketch import as_text, compare_texts, merge, sketch


def words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


def test_likeness(spark):
    """Half of the second text's words, all of them in the third one's, and none at all."""
    rows = [(1, words(0, 8000), words(4000, 8000)), (2, words(0, 4000), words(0, 40_000)), (3, words(0, 900), words(1000, 900)),
            (4, "a b", "a  b"), (5, None, ""), (6, "", "a"), (6, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, other string")
    found = sorted((r.doc_id, r.near_other) for r in compare_texts(docs, "text", "other").collect())
    assert abs(found[0][1] - 0.5) < 0.1
    assert found[1:] == [(2, 1.0), (3, 0.0), (4, 1.0), (5, 1.0), (6, 0.0), (6, 0.0)]
    assert compare_texts(docs.limit(0), "text", "other").collect() == []


def test_size_and_merging(spark):
    """About one hash in 16 is kept, and sketches of parts merge into that of the whole."""
    df = spark.createDataFrame([(words(0, 16_000), words(0, 9000), words(8996, 7004))], "whole string, a string, b string")
    row = df.select(
        sketch(F.col("whole")).alias("whole"), merge(sketch(F.col("a")), sketch(F.col("b"))).alias("parts"),
        as_text(sketch(F.col("whole"))).alias("text"),
    ).first()
    assert 850 < len(row.whole) < 1150 and len(row.text) == 8 * len(row.whole)
    assert set(row.whole) <= set(row.parts) and len(row.parts) <= len(row.whole) + 2
