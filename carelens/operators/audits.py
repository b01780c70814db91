"""Integration audits as small DataFrames.

Each audit is a one-row (or one-row-per-label) aggregate, so it can be shown,
stored or asserted on. Jobs raise :class:`AuditError` when an audit that must
hold does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.aggregates import round_half_up


class AuditError(RuntimeError):
    """An integration audit that must hold did not."""


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """One row: ``row_count`` and ``distinct_keys`` (NULL counted as one key).

    The distinct keys come from a grouping on the key, whose partial
    aggregation keeps the shuffle to one row per key and task.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_keys"),
    )


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct keys and whether ``key`` identifies rows."""
    return key_counts(df, key).withColumn(
        "is_unique", F.col("row_count") == F.col("distinct_keys")
    )


def match_rate(df: DataFrame, indicator: str) -> DataFrame:
    """Rows with a non-NULL ``indicator``, the rest, and the matched percentage.

    The percentage is rounded half up to 2 decimals and NULL on empty input.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_all"), F.count(F.col(indicator)).alias("matched_rows")
    )
    return counts.select(
        "matched_rows",
        (F.col("_all") - F.col("matched_rows")).alias("unmatched_rows"),
        round_half_up(
            F.try_divide(F.col("matched_rows") * F.lit(100.0), F.when(F.col("_all") > 0, F.col("_all"))), 2
        ).alias("match_rate_pct"),
    )


def label_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per value of ``label``; a value that does not occur has no row."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
