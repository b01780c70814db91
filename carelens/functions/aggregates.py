"""Aggregate expressions shared by the reports.

All of them are built-in Spark aggregates, so they run in whole-stage codegen
and take part in map-side partial aggregation: a group that holds a third of
all rows is reduced inside each input partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def total(col: Column | str) -> Column:
    """Sum that skips NULLs and is NULL when every value is NULL."""
    return F.sum(_col(col))


def row_count() -> Column:
    """Rows per group, rows with NULLs included."""
    return F.count(F.lit(1))


def distinct_count(col: Column | str) -> Column:
    """Exact number of distinct non-NULL values, 0 when all are NULL."""
    return F.count_distinct(_col(col))


def set_size(col: Column | str) -> Column:
    """Exact number of distinct non-NULL values through a per-group set.

    Equal to :func:`distinct_count`, but several of these fit in one aggregate
    without the row expansion Spark uses for several distinct counts. Only for
    columns with few distinct values per group: the set holds distinct values,
    not rows, so a group with many repeated rows still stays small.
    """
    return F.size(F.collect_set(_col(col))).cast("bigint")


def mean(col: Column | str) -> Column:
    """Unweighted mean of the non-NULL values."""
    return F.avg(_col(col))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when either is NULL or the divisor is 0."""
    return F.try_divide(numerator, F.when(denominator != 0, denominator))


def ratio_of_totals(numerator: Column | str, denominator: Column | str) -> Column:
    """sum(numerator) / sum(denominator), each sum skipping its own NULLs.

    A row with a NULL numerator still adds its denominator, as a weighted mean
    of per-row rates does.
    """
    return ratio(F.sum(_col(numerator)), F.sum(_col(denominator)))


def exact_total(value: Column, exact: Column) -> Column:
    """Sum of ``value`` as a struct (amount, exact), which also sorts by size.

    ``exact`` is the same value as a decimal, NULL where it doesn't fit one. The
    exact sum is NULL if a value or the sum doesn't fit; ``amount`` is then the
    sum of doubles, so no figure is lost for its size. NULLs are skipped.
    """
    total = F.when(F.count_if(value.isNotNull() & exact.isNull()) == 0, F.try_sum(exact))
    return F.struct(F.coalesce(total.cast("double"), F.sum(value)).alias("amount"), total.alias("exact"))


def rounded(total: Column, scale: int) -> Column:
    """An :func:`exact_total` rounded half up for display, as a double."""
    amount = total["amount"]
    return F.coalesce(F.round(total["exact"], scale).cast("double"), round_half_up(amount, scale), amount)


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """The quotient of two :func:`exact_total` as a struct (amount, exact) of the same kind."""
    quotient = F.try_divide(numerator["exact"], denominator["exact"])
    amount = ratio(numerator["amount"], denominator["amount"])
    return F.struct(F.coalesce(quotient.cast("double"), amount).alias("amount"), quotient.alias("exact"))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """The quotient of two :func:`exact_total` rounded half up to cents.

    Decimal division drops digits, so a quotient close to half a cent is decided
    by multiplying back.
    """
    top, bottom = F.abs(numerator["exact"]), F.abs(denominator["exact"])
    near = F.round(F.try_divide(top, bottom), 2).cast("decimal(24,2)")

    def reaches(cents: Column) -> Column:
        return top.cast("decimal(38,13)") >= (cents * bottom).try_cast("decimal(38,13)")

    half, cent = F.lit("0.005").cast("decimal(4,3)"), F.lit("0.01").cast("decimal(3,2)")
    size = F.when(reaches(near + half), near + cent).when(~reaches(near - half), near - cent).otherwise(near)
    negative = (numerator["amount"] < 0) != (denominator["amount"] < 0)
    amount = ratio(numerator["amount"], denominator["amount"])
    return F.coalesce(F.when(negative, -size).otherwise(size).cast("double"), round_half_up(amount, 2), amount)


def chosen_value(col: Column | str) -> Column:
    """One of the group's non-NULL values, NULL only if all are NULL.

    The smallest value is taken, so the choice does not depend on how the input
    is split into partitions or ordered between runs.
    """
    return F.min(_col(col))


def round_half_up(col: Column | str, scale: int) -> Column:
    """Round a double half up (away from zero) at ``scale`` decimals.

    Rounding goes through a decimal so the decision is taken on the decimal
    digits a reader sees, and the result is returned as a double.
    """
    c = _col(col)
    return F.round(c.try_cast("decimal(38,12)"), scale).cast("double")


def round_exact(col: Column | str, scale: int) -> Column:
    """Round an exact decimal value half up and return it as a double."""
    return F.round(_col(col), scale).cast("double")
