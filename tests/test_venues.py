"""Instrument and session filters against plain-Python versions over the
test tables: a page is in session when any session of its venue contains its
capture time, both ends included."""

from __future__ import annotations

import pandas as pd
import pytest

from quotelab.plans import page_jobs, venue_jobs


def _frames(data_dir):
    pages = pd.read_parquet(f"{data_dir}/quote_pages.parquet", columns=["seq", "isin", "observed_ts", "http_status"])
    inst = pd.read_parquet(f"{data_dir}/instruments.parquet").drop_duplicates("isin")
    sess = pd.read_parquet(f"{data_dir}/trading_sessions.parquet")
    return pages, inst, sess


def _utc(s):
    s = pd.to_datetime(s)
    return s.dt.tz_localize("UTC") if s.dt.tz is None else s.dt.tz_convert("UTC")


def _in_session_seqs(data_dir):
    pages, inst, sess = _frames(data_dir)
    tracked = pages.merge(inst[["isin", "mic", "tz"]], on="isin")
    tracked["observed_ts"] = _utc(tracked["observed_ts"])
    sess = sess.assign(market_open=_utc(sess["market_open"]), market_close=_utc(sess["market_close"]))
    by_mic = {m: g for m, g in sess.groupby("mic")}
    keep = {}
    for row in tracked.itertuples(index=False):
        g = by_mic.get(row.mic)
        if g is None or pd.isna(row.observed_ts):
            continue
        if ((g["market_open"] <= row.observed_ts) & (row.observed_ts <= g["market_close"])).any():
            keep[row.seq] = row.observed_ts.tz_convert(row.tz).date()
    return keep


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_page_ingest_rows_match_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected_dates = _in_session_seqs(data_dir)
    two_sided = {r["seq"] for r in page_jobs.quote_records(spark, data_dir).select("seq").collect()}
    got = {r["seq"]: r["capture_date"] for r in venue_jobs.page_ingest_rows(spark, data_dir).select("seq", "capture_date").collect()}
    assert set(got) == set(expected_dates) & two_sided
    assert all(got[s] == expected_dates[s] for s in got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_market_hours_filter_match_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = venue_jobs.market_hours_filter(spark, data_dir).select("seq").toPandas()["seq"]
    assert got.is_unique
    expected = set(_in_session_seqs(data_dir))
    lookup = {r["seq"] for r in venue_jobs.instrument_lookup(spark, data_dir).select("seq").collect()}
    assert set(got) == expected & lookup


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_capture_gaps_match_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    pages, inst, sess = _frames(data_dir)
    pages = pages.merge(inst[["isin", "mic"]], on="isin")
    pages["observed_ts"] = _utc(pages["observed_ts"])
    sess = sess.drop_duplicates(["mic", "session_date"]).assign(
        market_open=_utc(sess["market_open"]), market_close=_utc(sess["market_close"])
    )
    sess = sess[sess["market_close"] >= sess["market_open"]]
    want = []
    for (isin, mic), g in pages.groupby(["isin", "mic"]):
        for s in sess[sess["mic"] == mic].itertuples(index=False):
            inside = g[(g["observed_ts"] >= s.market_open) & (g["observed_ts"] <= s.market_close)]["observed_ts"]
            pts = sorted(set(inside) | {s.market_open, s.market_close})
            for a, b in zip(pts, pts[1:]):
                if (b - a).total_seconds() > 300:
                    want.append((isin, a.tz_convert(None), b.tz_convert(None)))
    for isin in set(inst["isin"]) - set(pages["isin"]):
        mic = inst.loc[inst["isin"] == isin, "mic"].iloc[0]
        for s in sess[sess["mic"] == mic].itertuples(index=False):
            if (s.market_close - s.market_open).total_seconds() > 300:
                want.append((isin, s.market_open.tz_convert(None), s.market_close.tz_convert(None)))
    got = venue_jobs.capture_gaps(spark, data_dir).toPandas()
    got_set = sorted((r.isin, pd.Timestamp(r.gap_start), pd.Timestamp(r.gap_end)) for r in got.itertuples())
    assert got_set == sorted(want)
