"""Trade costs and cheaper funds on rows small enough to check by hand."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from quotelab.operators import trading

MONDAY = datetime(2026, 1, 5, 9, tzinfo=UTC)


def test_trades_get_the_latest_earlier_quote(spark):
    quotes = spark.createDataFrame(
        [("A", MONDAY, 1.0), ("A", MONDAY + timedelta(minutes=5), 2.0), ("A", MONDAY + timedelta(days=3), -4.0), ("B", MONDAY, 9.0)],
        "isin string, exchange_ts timestamp, spread_pct double",
    )
    trades = [
        (1, "A", -timedelta(seconds=1)),  # before any quote
        (2, "A", timedelta(0)),  # at a quote's own time
        (3, "A", timedelta(minutes=4, seconds=59)),
        (4, "A", timedelta(days=2)),  # the newest quote is two days old
        (5, "A", timedelta(days=3, minutes=1)),  # crossed
        (6, "C", timedelta(0)),  # never quoted
        (7, None, timedelta(0)),
        (7, "A", timedelta(0)),
    ]
    table = spark.createDataFrame(
        [(i, isin, MONDAY + after, 100.0) for i, isin, after in trades], "trade_id long, isin string, trade_ts timestamp, amount double"
    )
    found = trading.trade_costs(table, quotes).select("trade_id", "isin", "age_s", "spread_pct", "cost").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, "A", None, None, None), (2, "A", 0.0, 1.0, 0.5), (3, "A", 299.0, 1.0, 0.5), (4, "A", 172500.0, 2.0, 1.0),
        (5, "A", 60.0, -4.0, -2.0), (6, "C", None, None, None), (7, None, None, None, None), (7, "A", 0.0, 1.0, 0.5),
    ], key=str)
    assert trading.trade_costs(table, quotes.limit(0)).where("cost is null").count() == len(trades)


def test_substitutes_in_blocks_of_any_size(spark):
    """Prices made up for the test: TWIN and COPY move exactly like DEAR, FLAT doesn't move,
    YOUNG has too few days, OTHER moves on its own."""
    steps = random.Random(3)
    moves = [steps.gauss(0, 0.01) for _ in range(30)]
    own = [steps.gauss(0, 0.01) for _ in range(30)]
    funds = {
        "DEAR": (5.0, moves), "TWIN": (1.0, moves), "COPY": (2.0, moves), "FLAT": (0.5, [0.0] * 30),
        "YOUNG": (0.1, moves[:20]), "OTHER": (0.3, own),
    }
    rows = []
    for isin, (spread, changes) in funds.items():
        price = 100.0
        for day, change in enumerate(changes):
            price *= math.exp(change)
            rows.append((isin, MONDAY + timedelta(days=day), price, price, spread))
            rows.append((isin, MONDAY + timedelta(days=day, minutes=-1), 1.0, 1.0, spread))  # not the day's last
    history = spark.createDataFrame(rows, "isin string, exchange_ts timestamp, bid double, ask double, spread_pct double")
    for block in (1, 2, 500):
        found = trading.cheaper_substitutes(history, block=block)
        best = {r.isin: (r.substitute, r.n_returns, r.spread_mean, r.substitute_spread_mean) for r in found.collect()}
        assert best == {
            "DEAR": ("COPY", 29, 5.0, 2.0), "COPY": ("TWIN", 29, 2.0, 1.0), "TWIN": ("OTHER", 29, 1.0, 0.3),
        }
        assert found.where(F.col("isin") == "COPY").first().correlation > 1 - 1e-9
    assert trading.cheaper_substitutes(history.limit(0)).collect() == []
