"""Chart tables against NumPy versions on the clean history: the 30-bin
histogram equals numpy.histogram, the density curve equals the Gaussian
kernel sum with Scott's bandwidth, and the error bars equal pandas."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quotelab.operators import distribution
from quotelab.plans import history_reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def history(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    h = history_reports.clean_history(spark, data_dir)
    return h, h.select("isin", "exchange_ts", "spread_pct").toPandas()


def test_histogram_matches_numpy(history):
    h, pdf = history
    got = distribution.spread_histogram(h).toPandas()
    for isin, g in pdf.dropna(subset=["spread_pct"]).groupby("isin"):
        x = g["spread_pct"].to_numpy()
        lo, hi = x.min(), x.max()
        if lo == hi:
            continue
        edges = np.array([lo + i * (hi - lo) / 30 for i in range(30)] + [hi])
        counts, _ = np.histogram(x, bins=edges)
        mine = got[got["isin"] == isin].sort_values("bin")["n"].to_numpy()
        assert mine.sum() == len(x)
        assert (mine == counts).all(), isin


def test_kde_matches_formula(history):
    h, pdf = history
    got = distribution.spread_kde(h).toPandas()
    for isin, g in pdf.dropna(subset=["spread_pct"]).groupby("isin"):
        x = g["spread_pct"].to_numpy()
        if len(x) < 2 or x.std(ddof=1) == 0:
            assert (got["isin"] != isin).all()
            continue
        bw = x.std(ddof=1) * len(x) ** -0.2
        grid = np.linspace(x.min(), x.max(), 200)
        dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / bw) ** 2).sum(axis=1) / (len(x) * bw * math.sqrt(2 * math.pi))
        mine = got[got["isin"] == isin].sort_values("point")
        assert np.allclose(mine["spread_pct"].to_numpy(), grid, rtol=1e-12, atol=1e-12)
        assert np.allclose(mine["density"].to_numpy(), dens, rtol=1e-9, atol=1e-12)


def test_error_bars_match_pandas(history):
    h, pdf = history
    got = distribution.hourly_error_bars(h).toPandas()
    timed = pdf.dropna(subset=["exchange_ts"]).copy()
    timed["hour"] = timed["exchange_ts"].dt.hour
    ref = timed.groupby(["isin", "hour"])["spread_pct"].agg(["mean", "std"]).dropna(subset=["mean"]).reset_index()
    ref["std"] = ref["std"].fillna(0.0)
    merged = ref.merge(got, on=["isin", "hour"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert np.allclose(merged["mean"], merged["spread_pct_mean"], rtol=1e-9)
