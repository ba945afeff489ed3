"""Spread arithmetic on bid and ask columns.

The collector rounds the midprice and the absolute spread to 6 decimals and
the relative spread to 4 decimals, the latter computed from the unrounded
difference and midpoint. A zero midpoint has no relative spread.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def midprice(bid: Column, ask: Column) -> Column:
    return F.round((bid + ask) / F.lit(2.0), 6)


def spread_abs(bid: Column, ask: Column) -> Column:
    """ask - bid; zero for locked and negative for crossed quotes."""
    return F.round(ask - bid, 6)


def spread_pct(bid: Column, ask: Column) -> Column:
    """Relative spread in percent of the midpoint, NULL for a zero midpoint."""
    mid = (bid + ask) / F.lit(2.0)
    return F.round(F.try_divide(ask - bid, F.when(mid != 0, mid)) * F.lit(100.0), 4)


def with_spreads(df, bid: str = "bid", ask: str = "ask"):
    """Add midprice, spread_abs and spread_pct to a DataFrame of quotes."""
    b, a = F.col(bid), F.col(ask)
    return df.withColumns(
        {"midprice": midprice(b, a), "spread_abs": spread_abs(b, a), "spread_pct": spread_pct(b, a)}
    )


def mean_label(mean: Column) -> Column:
    """A mean as a chart label: four decimals and a percent sign."""
    return F.when(mean.isNotNull(), F.format_string("%.4f%%", mean))
