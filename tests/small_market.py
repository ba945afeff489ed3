"""A made-up market of two instruments, with few enough rows to work out results by hand.

ALPHA trades at QPAR (Paris time), BETA at QNYC (New York time). All times below are UTC
on Monday 2026-01-05 unless they say otherwise.
"""

from __future__ import annotations

from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from quotelab import schemas

ALPHA, BETA, STRANGER = "FR0000000001", "US0000000002", "XX0000000009"
DAY = date(2026, 1, 5)


def at(clock: str, day: int = 5) -> datetime:
    return datetime.fromisoformat(f"2026-01-{day:02}T{clock}").replace(tzinfo=UTC)


INSTRUMENTS = [
    (ALPHA, " Alpha  Fund ", "ALF", "QPAR", "EUR", "Europe/Paris"),
    (BETA, "Beta Fund", "BET", "QNYC", "USD", "America/New_York"),
]
SESSIONS = [
    ("QPAR", DAY, at("08:00"), at("16:30")),
    ("QPAR", date(2026, 1, 6), at("08:00", 6), at("16:30", 6)),
    ("QPAR", date(2026, 1, 6), at("08:00", 6), at("16:30", 6)),
    ("QNYC", DAY, at("14:30"), at("21:00")),
    ("QLIS", DAY, at("16:30"), at("08:00")),
]


def line(path: str, number: int, isin: str, captured: str, shown: str | None, bid: float, ask: float,
         last: str = "", day: int = 5, cut: bool = False) -> tuple:
    """An archive line with the collector's Paris times; ``shown`` may be text of a page."""
    paris = ZoneInfo("Europe/Paris")
    local = at(captured, day).astimezone(paris).isoformat()
    if shown is not None and len(shown) == 5:
        shown = at(shown, day).astimezone(paris).isoformat()
    middle = (bid + ask) / 2
    spreads = ("", "", "") if cut else (str(middle), str(round(ask - bid, 6)), str(round((ask - bid) / middle * 100, 4)))
    return (path, number, local, shown or "", isin, str(bid), str(ask), last, *spreads)


FILE_1, FILE_2, FILE_3 = f"c1/{ALPHA}_2026-01-05.csv", f"c2/{ALPHA}_2026-01-05.csv", f"c1/{BETA}_2026-01-05.csv"
ARCHIVE = [
    line(FILE_1, 2, ALPHA, "09:00:05", "09:00", 99.0, 101.0, "100.0"),  # spread 2 %
    line(FILE_1, 3, ALPHA, "09:00:35", "09:00", 99.5, 100.5, "100.0"),  # the same minute again
    line(FILE_1, 3, ALPHA, "09:00:35", "09:00", 99.5, 100.5, "100.0"),  # a copy of the line
    line(FILE_1, 4, ALPHA, "09:00:20", "09:10", 99.5, 100.5, "102.0"),  # clock stepped back; 1 %
    line(FILE_1, 5, ALPHA, "17:00:00", "16:00", 98.0, 102.0),  # captured after the close; 4 %
    line(FILE_2, 2, ALPHA, "09:07:00", "09:00", 99.0, 101.0, "100.0"),  # the same minute, another collector
    line(FILE_2, 3, ALPHA, "09:08:00", "05/01/2026 - 10:08 CET", 99.0, 101.0),
    line(FILE_2, 4, ALPHA, "08:05:00", "08:05", 100.0, 100.0, day=6, cut=True),
    line(FILE_3, 2, BETA, "15:00:30", "15:00", 49.5, 50.5),  # 2 %
    line(FILE_3, 3, STRANGER, "15:01:00", "15:01", 1.0, 2.0),
]


def html(bid: str, ask: str, shown: str, last: str = "100.0") -> str:
    return (
        f'<span id="header-instrument-price">{last}</span><div class="head_detail_bottom"><div>{shown}</div>'
        f"<h5><span>Best Bid</span><span>{bid}</span></h5><h5><span>Best Ask</span><span>{ask}</span></h5></div>"
    )


PAGES = [
    (1, ALPHA, at("09:00:10"), 200, html("99.5", "100.5", "05/01/2026 - 10:00 CET")),
    (2, ALPHA, at("09:00:02"), 200, html("99.0", "101.0", "05/01/2026 - 10:00 CET")),  # earlier, arrives later
    (3, ALPHA, at("09:00:02"), 200, html("99.0", "101.0", "05/01/2026 - 10:00 CET")),  # delivered twice
    (4, ALPHA, at("09:20:00"), 200, html("98.0", "102.0", "05/01/2026 - 10:20 CET")),
    (5, ALPHA, at("09:18:00"), 503, "down"),  # over a minute late
    (6, ALPHA, at("09:21:00"), None, None),
    (7, ALPHA, at("18:00:00"), 200, html("99.5", "100.5", "05/01/2026 - 17:30 CET")),  # after the close
    (8, BETA, at("15:00:00"), 200, html("-", "50.5", "05/01/2026 - 16:00 CET")),  # no bid
    (9, BETA, at("15:00:00", 6), 200, html("49.5", "50.5", "06/01/2026 - 16:00 CET")),  # not in the calendar
    (10, STRANGER, at("10:00:00"), 200, html("1.0", "2.0", "05/01/2026 - 11:00 CET")),
]


def write_tables(spark, folder: str) -> None:
    tables = {
        "instruments": (INSTRUMENTS, schemas.INSTRUMENTS),
        "trading_sessions": (SESSIONS, schemas.TRADING_SESSIONS),
        "quote_archive": (ARCHIVE, schemas.QUOTE_ARCHIVE),
        "quote_pages": (PAGES, schemas.QUOTE_PAGES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
