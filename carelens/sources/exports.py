"""Sinks for finished summaries: complete Parquet tables and small CSV exports.

Both overwrite their target, so a rerun replaces the output whole. A CSV export
is a top-k result (at most a few dozen rows) and is written as a single file:
the rows are gathered into one partition only after the limit. Doubles are
written through decimals so large values appear in plain notation rather than
as ``4.096E10``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as Parquet."""
    df.write.mode("overwrite").parquet(path)


def _plain(field: T.StructField, scales: dict[str, int]):
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        scale = scales.get(field.name, 10)
        value = F.col(field.name)
        plain = value.try_cast(f"decimal(38,{scale})")
        too_large = F.raise_error(F.concat(F.lit(f"{field.name} does not fit the export: "), value.cast("string")))
        return F.when(value.isNotNull() & plain.isNull(), too_large).otherwise(plain).alias(field.name)
    return F.col(field.name)


def write_csv_export(df: DataFrame, path: str, scales: dict[str, int] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as one CSV file with a header row.

    ``scales`` gives the decimals to print per double column (default 10).
    ``df`` must be small (a top-k result): it is written by one task.
    """
    plain = df.select([_plain(f, scales or {}) for f in df.schema.fields])
    (
        plain.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by :func:`write_csv_export`, in file order."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        # Quoted empty text is text; only an empty field without quotes is NULL.
        .option("nullValue", "\0")
        .schema(schema)
        .csv(path)
    )
