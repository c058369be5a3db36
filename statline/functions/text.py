"""Text column expressions: season lists and dashboard labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline.functions.numeric import INTEGER_TEXT, strip_ws

# Shown in place of a missing rolling mean.
MISSING_LABEL = "—"


def season_items(years: Column) -> Column:
    """The comma-separated items of a typed season list, trimmed, with blank
    items removed; NULL when the text is NULL."""
    items = F.transform(F.split(years, ",", -1), strip_ws)
    return F.filter(items, lambda x: x != F.lit(""))


def parse_seasons(years: Column) -> Column:
    """``array<bigint>`` of the typed seasons in order, repeats kept; NULL when
    the text is NULL or any item is not an optional sign and digits, or is too
    large for a bigint."""
    return F.when(seasons_valid(years), F.transform(season_items(years), lambda x: x.try_cast(T.LongType())))


def seasons_valid(years: Column) -> Column:
    """True when :func:`parse_seasons` gives a list."""
    whole = lambda x: x.rlike(INTEGER_TEXT) & x.try_cast(T.LongType()).isNotNull()
    return F.coalesce(F.forall(season_items(years), whole), F.lit(False))


def integer_label(c: Column) -> Column:
    """A whole number in plain decimal."""
    return c.cast(T.LongType()).cast(T.StringType())


def decimal_label(c: Column, places: int) -> Column:
    """A mean with exactly ``places`` decimals, or an em dash when NULL."""
    return F.when(c.isNull(), F.lit(MISSING_LABEL)).otherwise(F.format_string(f"%.{places}f", c))
