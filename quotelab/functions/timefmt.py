"""Time parsing and rendering expressions.

All functions assume the session time zone is UTC (see ``quotelab.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 with a numeric offset, as the collector writes it:
# 2026-04-02T09:00:01.123456+02:00 (fraction optional, up to six digits).
ISO_OFFSET_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?[+-][0-9]{2}:[0-9]{2}$"
)

# The exchange time printed on a quote page, e.g. "02/04/2026 - 17:40 CET".
# 'CET' is a literal label: the wall time is Paris time whatever the season.
PAGE_TIME_PATTERN = "d/M/yyyy - H:m 'CET'"
PAGE_TIME_ZONE = "Europe/Paris"

# Zone of the collector's clock, used for the archive's local text forms.
COLLECTOR_TIME_ZONE = "Europe/Paris"

_HOUR_MICROS = 3_600_000_000


def iso_to_utc(text: Column) -> Column:
    """ISO-8601 text with offset -> the instant it names; other text NULL."""
    return F.when(text.rlike(ISO_OFFSET_PATTERN), text.try_cast("timestamp"))


def is_page_time(text: Column) -> Column:
    """True when the text reads as a valid page time."""
    return F.try_to_timestamp(text, F.lit(PAGE_TIME_PATTERN)).isNotNull()


def page_time_to_utc(text: Column, tz: str = PAGE_TIME_ZONE) -> Column:
    """Page time text -> UTC instant, NULL when it does not match or the date
    is impossible.

    The wall time is taken in ``tz``. A wall time that occurs twice (autumn)
    resolves to the later, standard-time instant; a wall time skipped in spring
    moves forward by the length of the gap.
    """
    first, later = _instants(F.try_to_timestamp(text, F.lit(PAGE_TIME_PATTERN)), tz)
    return F.coalesce(later, first)


def labelled_time_to_utc(text: Column, tz: str = PAGE_TIME_ZONE) -> Column:
    """Like :func:`page_time_to_utc`, but the text may also end in CEST. Of a wall time
    that occurs twice, CEST names the earlier, summer-time instant."""
    summer = F.endswith(text, F.lit(" CEST"))
    as_page = F.when(summer, F.regexp_replace(text, "CEST$", "CET")).otherwise(text)
    first, later = _instants(F.try_to_timestamp(as_page, F.lit(PAGE_TIME_PATTERN)), tz)
    return F.when(summer, first).otherwise(F.coalesce(later, first))


def _instants(wall: Column, tz: str) -> tuple[Column, Column]:
    """The first instant that a wall time names, and the second if it occurs twice."""
    first = F.to_utc_timestamp(wall, tz)
    later = F.timestamp_micros(F.unix_micros(first) + F.lit(_HOUR_MICROS))
    return first, F.when(F.from_utc_timestamp(later, tz) == wall, later)


def epoch_seconds(ts: Column) -> Column:
    """Instant -> seconds since the epoch as a double (microsecond precision)."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def whole_minutes(start: Column, end: Column) -> Column:
    """How many whole UTC minutes begin at or after ``start`` and before ``end``."""
    minute = F.lit(60_000_000)
    return F.greatest(F.ceil(F.unix_micros(end) / minute) - F.ceil(F.unix_micros(start) / minute), F.lit(0)).cast("long")


def local_wall(ts: Column, tz) -> Column:
    """The wall-clock time of ``ts`` in zone ``tz`` (a name or a column)."""
    return F.from_utc_timestamp(ts, tz)


def local_date(ts: Column, tz) -> Column:
    """Calendar date of ``ts`` in zone ``tz``."""
    return F.to_date(F.from_utc_timestamp(ts, tz))


def local_iso_text(ts: Column, tz=COLLECTOR_TIME_ZONE, with_fraction: bool = True) -> Column:
    """Render ``ts`` as wall time in ``tz`` with the offset in force:
    ``yyyy-MM-ddTHH:mm:ss[.ffffff]+hh:mm``. The six-digit fraction is left out
    when it is zero (or always, with ``with_fraction=False``)."""
    tz_col = F.lit(tz) if isinstance(tz, str) else tz
    wall = F.from_utc_timestamp(ts, tz_col)
    offset_min = ((F.unix_micros(wall) - F.unix_micros(ts)) / F.lit(60_000_000)).cast("long")
    sign = F.when(offset_min < 0, F.lit("-")).otherwise(F.lit("+"))
    abs_min = F.abs(offset_min)
    offset = F.format_string(
        "%s%02d:%02d", sign, (abs_min / 60).cast("int"), (abs_min % 60).cast("int")
    )
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    if with_fraction:
        frac = F.when(micros != 0, F.format_string(".%06d", micros)).otherwise(F.lit(""))
        base = F.concat(base, frac)
    return F.when(ts.isNotNull(), F.concat(base, offset))


def utc_summary_text(ts: Column) -> Column:
    """Render ``ts`` as 'yyyy-MM-dd HH:mm:ss+00:00' (the summary's text form)."""
    return F.when(ts.isNotNull(), F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit("+00:00")))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of ``ts`` in UTC."""
    return F.hour(ts).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.to_date(ts)


def iso_weekday(d: Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return ((F.dayofweek(d) + 5) % 7 + 1).cast("int")
