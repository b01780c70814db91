"""Text clean-up expressions for raw extract fields.

The extracts pad values with ASCII spaces. Only those are stripped: a tab or a
no-break space is part of the value and survives, which Spark's ``trim``
already guarantees (it removes the space character and nothing else).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column | str) -> Column:
    """Strip leading and trailing ASCII spaces; NULL stays NULL, blanks become ''."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def clean_code(col: Column | str) -> Column:
    """Trimmed and upper-cased text, used for state codes."""
    return F.upper(trim_spaces(col))


def blank_to_null(col: Column | str) -> Column:
    """Map '' to NULL and keep every other value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != F.lit(""), c)
