"""Column expressions used by the operators."""

from statline.functions.numeric import (
    coerce_long,
    nan_to_null,
    parse_number_text,
    strip_ws,
    sum_or_zero,
    sum_skip_nan,
    truncate_to_long,
)
from statline.functions.text import decimal_label, integer_label, parse_seasons, seasons_valid

__all__ = [
    "coerce_long",
    "decimal_label",
    "integer_label",
    "nan_to_null",
    "parse_number_text",
    "parse_seasons",
    "seasons_valid",
    "strip_ws",
    "sum_or_zero",
    "sum_skip_nan",
    "truncate_to_long",
]
