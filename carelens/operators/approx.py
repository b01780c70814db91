"""Cheap estimates: distinct counts, quantiles and frequent values.

``approx_distinct`` uses Spark's theta sketch, merged map-side in one pass, which
is exact for small groups (where a relative error is most visible). ``quantiles``
uses Spark's Greenwald-Khanna sketch through ``percentile_approx``: the
answer is an actual value whose rank is within ``1/accuracy`` of the target.
``frequent_values`` counts every value exactly with map-side combining, which
costs one small shuffle of (value, count) pairs; it is exact, so any error
bound on shares is met.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.profile import attach_row


def approx_distinct(
    df: DataFrame,
    group: Sequence[str],
    col: str,
    rsd: float = 0.01,
    exact_up_to: int = 100,
    name: str = "approx_distinct",
) -> DataFrame:
    """Estimated distinct non-NULL ``col`` values per group.

    The sketch keeps so many hashes that its relative standard deviation is at
    most ``rsd``. A group with fewer distinct values than that, and with at most
    ``exact_up_to`` in any case, keeps all of its hashes and is counted exactly.
    """
    log_hashes = max(4, math.ceil(math.log2(max(rsd**-2, exact_up_to + 1))))
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(col, log_hashes))
    return df.groupBy(*group).agg(F.coalesce(estimate, F.lit(0)).cast("bigint").alias(name))


def quantiles(
    df: DataFrame,
    group: Sequence[str],
    col: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate quantiles of ``col`` per group, plus the group's row count.

    Each result is one of the group's values whose rank is within
    ``n / accuracy`` of the exact quantile's rank.
    """
    q = F.percentile_approx(col, list(probs), accuracy).alias("_q")
    out = df.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), q)
    return out.select(
        *group, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def frequent_values(
    df: DataFrame, col: str, min_share: float, name: str = "est_share"
) -> DataFrame:
    """Values of ``col`` holding at least ``min_share`` of all rows.

    NULL is not reported as a value but counts in the total.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    total_rows = df.agg(F.count(F.lit(1)).alias("_total"))
    shares = attach_row(counts.where(F.col(col).isNotNull()), total_rows).select(
        col, (F.col("_n") / F.col("_total")).alias(name)
    )
    return shares.where(F.col(name) >= min_share)
