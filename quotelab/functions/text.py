"""Text column expressions: white space, strict numbers, quote labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent. No separators, no nan/inf, no suffixes.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# (?U) makes \s match every Unicode white space character, including the
# no-break space that quote pages put between the time and its zone label.
_WS_RUN = r"(?U)\s+"


def collapse_ws(col: Column) -> Column:
    """Replace every run of white space by one space and trim both ends."""
    return F.trim(F.regexp_replace(col, _WS_RUN, " "))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space, keep the inside."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def is_number_text(col: Column) -> Column:
    """True when the (already stripped) text is a finite decimal number."""
    return col.rlike(NUMBER_PATTERN)


def parse_number(col: Column) -> Column:
    """Strict text -> double.

    Surrounding white space is ignored. Empty text, thousands separators,
    commas, underscores, 'nan', 'inf' and anything else give NULL, and so does
    a number too large to be finite. Values are the nearest double to the text.
    """
    return parse_stripped_number(strip_ws(col))


def parse_stripped_number(text: Column) -> Column:
    """:func:`parse_number` of text without white space around it."""
    value = text.try_cast("double")
    return F.when(is_number_text(text) & (F.abs(value) < F.lit(float("inf"))), value)


def label_side(label: Column) -> Column:
    """'bid' when the label contains 'bid' in any case, else 'ask' when it
    contains 'ask', else NULL. 'Bid size' is therefore a bid label."""
    low = F.lower(label)
    return F.when(low.contains("bid"), F.lit("bid")).when(low.contains("ask"), F.lit("ask"))


def decimal_text(col: Column) -> Column:
    """A double as plain decimal text with the shortest digits that read back
    as the same value ('5.0', '52.4', '0.0005'), never in exponent form."""
    as_dec = col.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(as_dec, "0+$", ""), r"\.$", ".0")
    return F.when(col == 0, F.lit("0.0")).when(col.isNotNull(), F.coalesce(trimmed, col.cast("string")))
