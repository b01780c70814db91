"""Column expressions: text clean-up, number parsing and aggregates."""

from carelens.functions.aggregates import (
    chosen_value,
    distinct_count,
    mean,
    ratio,
    ratio_of_totals,
    round_exact,
    round_half_up,
    row_count,
    set_size,
    total,
)
from carelens.functions.numbers import parse_decimal, parse_double, parse_long
from carelens.functions.text import blank_to_null, clean_code, trim_spaces

__all__ = [
    "blank_to_null",
    "chosen_value",
    "clean_code",
    "distinct_count",
    "mean",
    "parse_decimal",
    "parse_double",
    "parse_long",
    "ratio",
    "ratio_of_totals",
    "round_exact",
    "round_half_up",
    "row_count",
    "set_size",
    "total",
    "trim_spaces",
]
