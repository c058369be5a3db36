"""Numeric column expressions: lenient integer coercion and NaN-safe sums.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number as typed by hand: optional sign, digits, optional
# fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
# An integer as typed by hand: optional sign and digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (not only blanks, as ``trim`` does)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.nanvl(c, F.lit(None).cast(T.DoubleType()))


def parse_number_text(c: Column) -> Column:
    """Text to a bigint truncated toward zero, or NULL when the trimmed text is
    not a decimal number. Integers are parsed directly so that values above
    2^53 stay exact; other numbers go through double."""
    s = strip_ws(c)
    return F.when(
        s.rlike(DECIMAL_TEXT),
        F.coalesce(s.try_cast(T.LongType()), s.try_cast(T.DoubleType()).try_cast(T.LongType())),
    )


def truncate_to_long(c: Column, data_type: T.DataType) -> Column:
    """Any numeric or text column to bigint truncated toward zero, NULL when
    missing, NaN or unparsable."""
    if isinstance(data_type, T.StringType):
        return parse_number_text(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return nan_to_null(c).try_cast(T.LongType())
    if isinstance(data_type, T.NullType):
        return F.lit(None).cast(T.LongType())
    return c.try_cast(T.LongType())


def coerce_long(c: Column, data_type: T.DataType) -> Column:
    """As :func:`truncate_to_long`, with 0 in place of NULL."""
    return F.coalesce(truncate_to_long(c, data_type), F.lit(0).cast(T.LongType()))


def sum_or_zero(c: Column) -> Column:
    """Sum skipping NULL and NaN; a group without any value gives 0.0."""
    return F.coalesce(F.sum(nan_to_null(c.cast(T.DoubleType()))), F.lit(0.0))


def sum_skip_nan(c: Column) -> Column:
    """Sum skipping NULL and NaN; NULL for a group without any value."""
    return F.sum(nan_to_null(c.cast(T.DoubleType())))
