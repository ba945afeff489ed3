"""Page extraction on hand-built pages covering the label, number and time
rules, plus the page jobs checked against plain-Python versions.

All pages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quotelab import schemas
from quotelab.operators import pages as P
from quotelab.operators import extract
from quotelab.operators.extract import parse_page

UTC = dt.timezone.utc


def page(pairs, time_text="08/04/2025 - 17:35 CET", last="12.34", extra_block=""):
    """A page in the quote page layout with the given (label, value) pairs."""
    h5 = "".join(f"<h5><span>{label}</span><span>{value}</span></h5>" for label, value in pairs)
    price = f'<span id="header-instrument-price">{last}</span>' if last is not None else ""
    when = f"<div>{time_text}</div>" if time_text is not None else ""
    return (
        f"<html><body><header>{price}</header>"
        f'<div class="head_detail_bottom">{when}{h5}</div>{extra_block}</body></html>'
    )


BASE = dt.datetime(2025, 4, 8, 15, 36, tzinfo=UTC)

# (seq, http_status, html) and the expected (bid, ask, last, exchange_ts, exchange_ts_raw)
CASES = [
    (1, 200, page([("Bid", "12.30"), ("Ask", "12.40")]), (12.30, 12.40, 12.34, dt.datetime(2025, 4, 8, 15, 35), None)),
    # a later 'Bid size' pair is still a bid label and wins
    (2, 200, page([("Bid", "12.30"), ("Ask", "12.40"), ("Bid size", "500")]), (500.0, 12.40, 12.34, dt.datetime(2025, 4, 8, 15, 35), None)),
    # a non-number leaves the earlier value in place
    (3, 200, page([("Bid", "12.30"), ("Bid", "n/a"), ("Best ASK", "1e1")]), (12.30, 10.0, 12.34, dt.datetime(2025, 4, 8, 15, 35), None)),
    # separators, nan and inf are not numbers
    (4, 200, page([("Bid", "1,234.5"), ("Ask", "nan"), ("Ask", "inf")], last="abc"), (None, None, None, dt.datetime(2025, 4, 8, 15, 35), None)),
    # an h5 with one direct span gives nothing; nested spans are not direct children
    (5, 200, page([]).replace("</div></body>", "<h5><span>Bid</span></h5><h5><b><span>Ask</span></b><span>3</span></h5></div></body>"), (None, None, 12.34, dt.datetime(2025, 4, 8, 15, 35), None)),
    # 'CEST' is not the page format: time is kept as raw text
    (6, 200, page([("Bid", "1"), ("Ask", "2")], time_text="08/04/2025 - 17:35 CEST"), (1.0, 2.0, 12.34, None, "08/04/2025 - 17:35 CEST")),
    # an autumn wall time that occurs twice resolves to standard time
    (7, 200, page([("Bid", "1"), ("Ask", "2")], time_text="26/10/2025 - 2:30 CET"), (1.0, 2.0, 12.34, dt.datetime(2025, 10, 26, 1, 30), None)),
    # white space, including no-break spaces, is collapsed before matching
    (8, 200, page([("  Bid\n", " 7.5 "), ("Ask", "8")], time_text="8/4/2025 - 17:35 CET"), (7.5, 8.0, 12.34, dt.datetime(2025, 4, 8, 15, 35), None)),
    # a second detail block adds pairs but not the time
    (9, 200, page([("Bid", "1")], extra_block='<div class="head_detail_bottom"><div>x</div><h5><span>Ask</span><span>4</span></h5></div>'), (1.0, 4.0, 12.34, dt.datetime(2025, 4, 8, 15, 35), None)),
    (10, 404, page([("Bid", "1"), ("Ask", "2")]), None),
    (11, None, None, None),
    (12, 200, page([("Bid", "-1"), ("Ask", "1")]), (-1.0, 1.0, 12.34, dt.datetime(2025, 4, 8, 15, 35), None)),
]


@pytest.fixture(scope="module")
def pages_df(spark):
    rows = [(seq, "FR0000000001", BASE, status, html) for seq, status, html, _ in CASES]
    return spark.createDataFrame(rows, schemas.QUOTE_PAGES)


def test_parse_page_structure():
    last, pairs, time_text = parse_page(page([("Bid", "1"), ("Ask", "2")]))
    assert last == "12.34"
    assert pairs == [{"label": "Bid", "value": "1"}, {"label": "Ask", "value": "2"}]
    assert time_text == "08/04/2025 - 17:35 CET"
    assert parse_page("<html><p>nothing</p></html>") == (None, [], None)


def test_regular_markup_needs_no_html_parser(monkeypatch):
    """Pages in regular markup are read without HTMLParser and give what it gives."""
    parts = [
        '<!doctype html><!-- <div> > --><script type="x">if (a<b) "&amp;"</script><p>1 > 0 &amp; 2',
        '<IMG alt="id=" src="?a=1&b=2" class="head_detail_bottom"><br/><div/>',
        '<div class="head_detail_bottom" class="x"><h5><span>Bid</span> <b>x</b><SPAN >&nbsp;3<i>4</i></SPAN ></h5>',
        '<style>a > b {}</style><span id="header-instrument-price">5<script>6</script></span></p></section>tail &lt',
    ]
    regular = [html for *_, html, _ in CASES if html] + parts
    regular.append("".join(regular))
    with monkeypatch.context() as patch:
        patch.setattr(extract, "_regular_tree", lambda html: None)
        wanted = [parse_page(html) for html in regular]
    monkeypatch.setattr(extract, "HTMLParser", None)
    assert [parse_page(html) for html in regular] == wanted


@pytest.mark.parametrize("price", ["<span id='header-instrument-price'>7</span>", "<title>x</title><b id=header-instrument-price>7</b>"])
def test_other_markup_is_read_too(price):
    assert parse_page(f"{price}<div class=head_detail_bottom><div>now</div><h5><span>Ask<span>1") == ("7", [], "now")


def test_page_fields(spark, pages_df):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = {r["seq"]: r for r in P.page_fields(pages_df, only_usable=True).collect()}
    for seq, status, _, want in CASES:
        r = got[seq]
        if want is None:
            assert r["bid"] is None and r["ask"] is None, seq
            continue
        bid, ask, last, ts, raw = want
        assert (r["bid"], r["ask"], r["last"]) == (bid, ask, last), seq
        assert r["exchange_ts"] == ts, seq
        assert r["exchange_ts_raw"] == raw, seq


def test_quote_records_and_rejects(spark, pages_df):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    quotes = {r["seq"]: r for r in P.quote_records(pages_df).collect()}
    two_sided = {seq for seq, _, _, want in CASES if want and want[0] is not None and want[1] is not None}
    assert set(quotes) == two_sided
    for seq, r in quotes.items():
        bid, ask = r["bid"], r["ask"]
        mid = (bid + ask) / 2
        assert r["midprice"] == pytest.approx(round(mid, 6))
        assert r["spread_abs"] == pytest.approx(round(ask - bid, 6))
        if mid == 0:
            assert r["spread_pct"] is None
        else:
            assert r["spread_pct"] == pytest.approx(round((ask - bid) / mid * 100, 4))
    reasons = {r["seq"]: r["reason"] for r in P.page_outcomes(pages_df).collect()}
    assert reasons[10] == "http_error" and reasons[11] == "no_response"
    assert reasons[4] == "no_bid" and reasons[5] == "no_bid"
    assert all(reasons[s] is None for s in two_sided)


def test_label_pairs_match_parser(spark, pages_df):
    """Every pair the job lists is the parser's pair, in document order."""
    got = sorted((r["seq"], r["pos"], r["label"], r["value"]) for r in P.label_pairs(pages_df).collect())
    want = []
    for seq, _, html, _ in CASES:
        if html is None:
            continue
        for i, p in enumerate(parse_page(html)[1], start=1):
            want.append((seq, i, " ".join(p["label"].split()), " ".join(p["value"].split())))
    assert got == sorted(want)


def test_rejects_and_quotes_partition_the_pages(spark, odd_dir):
    """Over the table copy with nulls and repeated rows, every page is either
    a quote record or a reject, never both, and no spread is infinite."""
    from quotelab.plans import page_jobs

    total = {r["seq"] for r in page_jobs.snapshot_scan(spark, odd_dir).select("seq").collect()}
    rejects = {r["seq"] for r in page_jobs.page_rejects(spark, odd_dir).select("seq").collect()}
    quotes = {r["seq"] for r in page_jobs.quote_records(spark, odd_dir).select("seq").collect()}
    assert not rejects & quotes
    assert rejects | quotes == total
    spreads = page_jobs.spread_metrics(spark, odd_dir).toPandas()
    assert not spreads["spread_pct"].map(lambda v: v is not None and math.isinf(v)).any()
