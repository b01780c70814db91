"""Reading corpus tables, storing intermediate ones, and numbering rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.workspace import shared_root


# Folders that this process wrote, and the tables that read them.
_FOLDERS: set[str] = set()
_COPIES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    The copy survives lost executors, fixes values that depend on how a run was
    partitioned, and gives later joins the table's real size.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/carelens/corpus/{name}-{uuid.uuid4().hex}"
    _FOLDERS.add(path)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _COPIES[table] = path
    return table


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the table that ``make`` returns, and delete those that were stored on the way to it."""
    before = set(_FOLDERS)
    table = stored(make(), name)
    for path in set(_FOLDERS) - before - {_COPIES[table]}:
        _delete(table.sparkSession, path)
    return table


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process wrote."""
    _FOLDERS.remove(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`stored` returned, once nothing reads them any more."""
    for table in tables:
        path = _COPIES.pop(table, None)
        if path in _FOLDERS:
            _delete(table.sparkSession, path)


def numbered(df: DataFrame, groups: Sequence[str], name: str) -> DataFrame:
    """Add the column ``name``: gapless numbers from 0 within each group.

    Rows are numbered in the order they are stored. Each stored partition
    numbers its own rows, and one row per group and partition carries the count
    of the rows before it, so no task holds a whole group. ``df`` is stored
    first, so keep it narrow; group columns must not be NULL.
    """
    rows = stored(
        df.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}),
        "numbered",
    )
    keys = [*groups, "_part"]
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_n"))
        .select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    local = F.row_number().over(Window.partitionBy(*keys).orderBy("_row")) - 1
    return (
        rows.withColumn("_local", local)
        .join(offsets, keys)
        .withColumn(name, F.col("_before") + F.col("_local"))
        .drop("_part", "_row", "_local", "_before")
    )
