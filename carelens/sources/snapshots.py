"""Keyed tables kept as committed Parquet versions.

A keyed target table (latest service lines, current enrollment records) is
updated by merging a batch into it. Each merge writes a complete new version
into its own folder ``v=<number>``; Spark's job commit leaves a ``_SUCCESS``
marker only once every task has finished, so a version without the marker is
an interrupted write and is ignored (and overwritten by the retry). Readers
always see the newest committed version, so a rerun or a restart after a
stop leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers under ``path`` whose write has been committed."""
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def version_path(path: str, version: int) -> str:
    """The folder of version ``version`` of the table at ``path``."""
    return f"{path.rstrip('/')}/{_PREFIX}{version:09d}"


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The newest committed version number, or None for an empty table."""
    versions = committed_versions(spark, path)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest committed version, or an empty table of ``schema``.

    Stored columns are cast to the declared types, so a version written with
    a wider type (an older layout) still reads as the current schema.
    """
    version = latest_version(spark, path)
    declared = StructType.fromDDL(schema)
    if version is None:
        return spark.createDataFrame([], declared)
    stored = spark.read.parquet(version_path(path, version))
    return stored.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def commit_version(df: DataFrame, path: str, version: int) -> None:
    """Write ``df`` as version ``version`` (replacing an interrupted attempt)."""
    df.write.mode("overwrite").parquet(version_path(path, version))


def commit(spark: SparkSession, path: str, version: int) -> None:
    """Mark version ``version`` as complete, where several tables were written into its folder."""
    fs, marker, _ = _fs(spark, f"{version_path(path, version)}/_SUCCESS")
    fs.create(marker, True).close()
