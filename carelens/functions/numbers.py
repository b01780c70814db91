"""Parsing of numbers that arrive as text.

Every numeric field of the extracts is delivered as text, sometimes malformed
('1,234', '$5', 'NA', '', ' 12 ', '1.2000E+01'). The rules here are strict and
the same under ANSI and non-ANSI sessions: the trimmed text must match a plain
number pattern before it is converted with ``try_cast``, so nothing raises and
nothing that merely resembles a number (a unit suffix, 'NaN', a tab) slips in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.functions.text import trim_spaces

# The patterns end in \z, as $ would also match before a final line break.
# An optionally signed run of digits: the only accepted form of an identifier.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number with an optional exponent: '12', '-3.', '.5', '1.2000E+01'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Decimal types used when sums must be exact (display rounding of money).
# Service counts carry at most a few decimals and averages at most about ten;
# their product then still fits decimal(38, 13) without losing digits.
SERVICES_DECIMAL = "decimal(17,3)"
AMOUNT_DECIMAL = "decimal(20,10)"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_long(col: Column | str) -> Column:
    """Trimmed digits with an optional sign that fit in 64 bits, else NULL.

    '1234567890' parses; 'N/A', '123.0', '1 234' and an overflowing value do not.
    """
    text = trim_spaces(_col(col))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(col: Column | str) -> Column:
    """Trimmed decimal text, exponent allowed, as a double; anything else is NULL."""
    text = trim_spaces(_col(col))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_decimal(col: Column | str, decimal_type: str) -> Column:
    """Like :func:`parse_double` but into an exact decimal type."""
    text = trim_spaces(_col(col))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(decimal_type))


def as_decimal(value: Column | str, decimal_type: str) -> Column:
    """A double as the decimal it was written as; NULL if the type can't hold all its digits."""
    exact = _col(value).try_cast(decimal_type)
    return F.when(exact.cast("double") == _col(value), exact)
