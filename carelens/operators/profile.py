"""Profiling of raw tables: shape, schema, NULLs and key repetition.

Every profile is one pass: NULL counts for all columns come from a single
global aggregate, and key statistics from one grouping on the key (partial
aggregation keeps its shuffle to one row per key and task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.sources.extracts import quoted


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row DataFrame to every row of ``df``.

    The row is read through a scalar subquery (one struct), so no join is
    planned and the one-row aggregate runs once.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()
    return df.select("*", *[packed[c].alias(c) for c in one_row.columns])


def shape(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``column_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "column_count", F.lit(len(df.columns)).cast("int")
    )


def schema_rows(df: DataFrame) -> list[tuple[int, str, str, bool]]:
    """(position, name, simple type, nullable) for every column of ``df``."""
    return [
        (i, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(df.schema.fields, start=1)
    ]


def schema_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each named table: position, name, type, nullability.

    Built from the schemas alone; no data is read.
    """
    rows = [
        (name, pos, col, typ, nullable)
        for name, df in tables.items()
        for pos, col, typ, nullable in schema_rows(df)
    ]
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("nullable", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def null_counts(df: DataFrame) -> DataFrame:
    """One wide row: each column's NULL count under that column's name.

    Blank text, spaces and 'NA' are values, not NULL.
    """
    return df.agg(
        *[F.count_if(quoted(c).isNull()).alias(c) for c in df.columns]
    )


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """One row: ``distinct_keys`` and ``duplicated_keys`` of ``key`` as stored.

    NULL counts as one key; a duplicated key is one that occurs on two or more
    rows (keys are counted, not surplus rows).
    """
    per_key = df.groupBy(quoted(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_rows") > 1).alias("duplicated_keys"),
    )


def partition_layout(df: DataFrame, by: str | None = None) -> DataFrame:
    """Rows per value of ``by`` (NULL one group), or per scan partition if None."""
    if by is None:
        return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(
            F.count(F.lit(1)).alias("row_count")
        )
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("row_count"))


def column_profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row per column: type, NULL count, table size and key repetition.

    Two aggregates in one plan: the NULL counts of all columns (one global
    aggregate) and the key profile, whose single row is attached to each
    column's row.
    """
    fields = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, 1)]
    nulls = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(quoted(name).isNull()).alias(f"_n{i}") for i, name, _ in fields],
    )
    stacked = nulls.select(
        F.col("_rows"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"),
                        F.lit(i).cast("int").alias("position"),
                        F.lit(typ).alias("data_type"),
                        F.col(f"_n{i}").alias("null_count"),
                    )
                    for i, name, typ in fields
                ]
            )
        ).alias("c"),
    )
    keys = key_profile(df, key)
    return attach_row(stacked, keys).select(
        F.lit(table_name).alias("table_name"),
        F.col("c.column_name").alias("column_name"),
        F.col("c.position").alias("position"),
        F.col("c.data_type").alias("data_type"),
        F.col("c.null_count").alias("null_count"),
        F.col("_rows").alias("row_count"),
        F.lit(len(fields)).cast("int").alias("column_count"),
        F.col("distinct_keys").alias("distinct_npi"),
        F.col("duplicated_keys").alias("duplicated_npi"),
    )
