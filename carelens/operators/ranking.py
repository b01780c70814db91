"""Ordering, top-k and per-group ranking.

Ranking always sorts on unrounded measures, descending with NULLs last, and
breaks ties on the group keys ascending, so equal inputs give equal output
order. ``top_k`` becomes a single ``TakeOrderedAndProject`` (each task keeps
its own k best rows; no full sort). Per-group top-k uses ``row_number`` over a
window, and Spark inserts a partial group limit before the shuffle, so a
large group never ships more than k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.workspace import shared_root


def order_keys(measure: str, ties: Sequence[str]) -> list[Column]:
    """Sort keys: the measure descending NULLs last, then ties ascending NULLs last."""
    return [F.col(measure).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in ties]]


def ranked(df: DataFrame, measure: str, ties: Sequence[str]) -> DataFrame:
    """All rows, sorted by ``measure`` descending with deterministic ties."""
    return df.orderBy(*order_keys(measure, ties))


def top_k(df: DataFrame, measure: str, k: int, ties: Sequence[str]) -> DataFrame:
    """The first ``k`` rows of :func:`ranked`."""
    return ranked(df, measure, ties).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    measure: str,
    k: int,
    ties: Sequence[str],
    rank_name: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``measure`` descending, gap-free."""
    window = Window.partitionBy(*group).orderBy(*order_keys(measure, ties))
    return df.withColumn(rank_name, F.row_number().over(window)).where(
        F.col(rank_name) <= k
    )


def percentile_rank(
    df: DataFrame, group: Sequence[str], measure: str, name: str = "pct_rank"
) -> DataFrame:
    """(r - 1) / (n - 1) within each group, ascending, NULL measures lowest.

    r is 1 plus the number of the group's rows strictly before (ties share r);
    a group of one row gets 0. Exact, without sorting any group in one task:
    rows are range-partitioned on (group, measure), which keeps equal keys in
    one partition and splits a large group across several; each partition
    ranks its own slice, and a small table of per-partition counts gives each
    slice its offset within the group. The placed rows are checkpointed to the
    shared checkpoint folder so both uses see the same placement.
    """
    spark = df.sparkSession
    shared_root(spark)
    group = list(group)
    order = [F.col(g).asc_nulls_first() for g in group] + [F.col(measure).asc_nulls_first()]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(parts, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    local = placed.withColumn(
        "_local",
        F.rank().over(
            Window.partitionBy("_part", *group).orderBy(F.col(measure).asc_nulls_first())
        ),
    )
    counts = placed.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        F.col("_part").alias("_p"),
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*group)).alias("_total"),
    )
    cond = F.col("_part") == F.col("_p")
    for i, g in enumerate(group):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    ranked = local.join(offsets, cond)
    pct = F.when(
        F.col("_total") > 1,
        (F.col("_offset") + F.col("_local") - 1) / (F.col("_total") - 1),
    ).otherwise(F.lit(0.0))
    return ranked.select(*df.columns, pct.alias(name))


def positions(df: DataFrame, group: str, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows of each group from 1 in the given order, for groups of any size.

    Rows are range-partitioned on the group and the order, so each partition holds
    a slice of the result. It numbers its own rows, and a small table of counts
    says how many rows of the group come before. The placed rows are
    checkpointed, so both uses see the same slices.
    """
    shared_root(df.sparkSession)
    placed = df.repartitionByRange(F.col(group), *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = placed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    numbered = placed.withColumn("_local", local).join(offsets, [group, "_part"])
    return numbered.select(*df.columns, (F.col("_before") + F.col("_local")).alias(name))
