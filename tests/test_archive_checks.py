"""Archive checks against plain-Python versions over the typed archive lines."""

from __future__ import annotations

import pytest

from compare import assert_frames_match
from quotelab.plans import archive_checks
from quotelab.sources.archive import typed_lines
from quotelab.sources.tables import read_archive


def _brute_clock_steps(typed):
    out = []
    for path, g in typed.sort_values(["file_path", "line_no"]).groupby("file_path"):
        prev = None
        for row in g.itertuples(index=False):
            if row.observed_ts is not None and prev is not None and row.observed_ts < prev:
                out.append((path, row.line_no, row.observed_ts, prev))
            if row.observed_ts is not None:
                prev = row.observed_ts
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("block_bits", [1, 12, 40])
def test_clock_steps_match_brute_force(spark, data_root, folder, block_bits):
    data_dir = f"{data_root}/{folder}"
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    typed = typed_lines(read_archive(spark, data_dir).distinct()).select("file_path", "line_no", "observed_ts")
    pdf = typed.toPandas().astype(object)
    pdf = pdf.where(pdf.notna(), None)
    want = sorted(_brute_clock_steps(pdf))
    got = archive_checks.clock_step_detection(spark, data_dir, block_bits=block_bits)
    got = sorted(
        (r["file_path"], r["line_no"], r["observed_ts"], r["prev_observed_ts"]) for r in got.collect()
    )
    assert [(a, b) for a, b, _, _ in got] == [(a, b) for a, b, _, _ in want]
    assert all(str(g[2]) == str(w[2]) and str(g[3]) == str(w[3]) for g, w in zip(got, want))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_lines_match_pandas(spark, data_root, folder):
    import pandas as pd

    data_dir = f"{data_root}/{folder}"
    raw = pd.read_parquet(f"{data_dir}/quote_archive.parquet", columns=["file_path", "line_no", "isin"])
    g = raw.groupby(["file_path", "line_no"]).agg(isin=("isin", "min"), copies=("isin", "size")).reset_index()
    want = g[g["copies"] >= 2][["file_path", "line_no", "isin", "copies"]].reset_index(drop=True)
    got = archive_checks.archive_duplicate_lines(spark, data_dir).toPandas()
    assert_frames_match(got, want, rel=0, abs_=0)


def test_a_larger_archive_is_shared_by_more_tasks(spark):
    """Made-up lines, each of which comes twice."""
    small, large = (spark.range(0, 40, 1, n).selectExpr("concat('c/', id % 2) file_path", "id % 20 line_no") for n in (1, 3))
    found = [archive_checks.distinct_lines(x, x, "file_path", "line_no") for x in (small, large)]
    assert [x.count() for x in found] == [20, 20]
    assert found[1].rdd.getNumPartitions() == 3 * found[0].rdd.getNumPartitions()
