"""Streaming jobs over arriving services deliveries.

Service lines arrive as files in a landing folder. Each job reads them with
Structured Streaming, keeps its progress in a checkpoint folder (so a restart
after a stop neither skips nor repeats a file), and runs with an
``availableNow`` trigger: everything that has landed is processed, then the
query stops, which suits scheduled runs; the same code runs continuously with
a processing-time trigger.

Late lines (loaded long after their data year) are never dropped: the running
aggregates keep one state row per key (specialty, load month, data year), a
bounded set, and emit complete results, so no watermark is needed to bound
the state. The master append is a stream-static join with the enrollment
dimension, written by the file sink, whose commit log makes every line land
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.functions.aggregates import total
from carelens.plans.cleaning import clean_enrollment, conformed_services, with_estimated_totals
from carelens.plans.master import enrollment_dimension, master_from_clean
from carelens.sources.exports import write_table
from carelens.sources.extracts import (
    ENROLLMENT_TABLE,
    SERVICES_FIELDS,
    SERVICES_TABLE,
    enrollment_extract,
    read_table,
    select_fields,
)
from carelens.sources.master_store import MASTER_COLUMNS, PARTITION_COLUMN, read_master
from carelens.workspace import is_folder, state_dir


def landing_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table ``<tables_dir>/<name>.parquet`` read as a stream.

    A table that is a folder is watched as it is, with its partition columns.
    The file source watches folders or globs only, so a single file is named
    through a one-character class that matches only itself.
    """
    schema = read_table(spark, tables_dir, name).schema
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    return landing_stream(spark, path if is_folder(spark, path) else f"{path[:-1]}[t]", schema)


def _clean_flag(conformed: DataFrame) -> DataFrame:
    return with_estimated_totals(conformed).withColumn(
        "_clean", F.col("NPI").isNotNull() & F.col("HCPCS_CODE").isNotNull()
    )


def _replace_each_batch(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, target)

    return write


def run_to_table(agg: DataFrame, target: str, checkpoint: str) -> None:
    """Run a complete-mode aggregate over what has landed; replace ``target`` each batch."""
    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_replace_each_batch(target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def specialty_totals(lines: DataFrame) -> DataFrame:
    """Running rows, services and payment per specialty over clean lines."""
    clean = _clean_flag(conformed_services(select_fields(lines, SERVICES_FIELDS))).where(
        F.col("_clean") & F.col("PROVIDER_SPECIALTY").isNotNull()
    )
    return clean.groupBy("PROVIDER_SPECIALTY").agg(
        F.count(F.lit(1)).alias("rows"),
        total("TOTAL_SERVICES").alias("services"),
        total("ESTIMATED_TOTAL_MEDICARE_PAYMENT").alias("payment"),
    )


def monthly_load_volume(lines: DataFrame, session_time_zone: str) -> DataFrame:
    """Raw and clean lines, services and payment per calendar month (UTC) of loading."""
    utc = F.to_utc_timestamp(F.col("loaded_at"), session_time_zone)
    rows = _clean_flag(
        conformed_services(select_fields(lines, SERVICES_FIELDS, ("loaded_at",)), keep=("loaded_at",))
    ).withColumn("load_month", F.to_date(F.date_trunc("month", utc)))
    clean = F.col("_clean")
    return rows.groupBy("load_month").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.sum(F.when(clean, F.col("TOTAL_SERVICES"))).alias("services"),
        F.sum(F.when(clean, F.col("ESTIMATED_TOTAL_MEDICARE_PAYMENT"))).alias("payment"),
    )


def late_lines_by_year(lines: DataFrame) -> DataFrame:
    """Per data year: all lines, lines loaded from 1 January (UTC) of year + 2, and
    the payment of the late clean lines."""
    fields = select_fields(lines, SERVICES_FIELDS, ("data_year", "loaded_at"))
    rows = _clean_flag(conformed_services(fields, keep=("data_year", "loaded_at")))
    cutoff = F.make_timestamp(
        F.col("data_year") + 2, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    late = F.col("loaded_at") >= cutoff
    return rows.groupBy("data_year").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(late).alias("late_rows"),
        F.sum(F.when(late & F.col("_clean"), F.col("ESTIMATED_TOTAL_MEDICARE_PAYMENT"))).alias(
            "late_payment"
        ),
    )


def append_to_master(
    lines: DataFrame,
    dimension: DataFrame,
    master_path: str,
    checkpoint: str,
    broadcast: bool | None = None,
    files_per_state: int = 4,
) -> None:
    """Clean arriving lines, attach enrollment and append them to the master.

    Each batch is dealt by state, so it adds at most ``files_per_state`` files to a
    state's folder, however many tasks read it; a large state is written by as
    many tasks.

    The dimension is a static table joined to each micro-batch; the file sink
    commits each batch's files atomically in its log, so a restarted stream
    writes every line exactly once.
    """
    services = with_estimated_totals(
        conformed_services(select_fields(lines, SERVICES_FIELDS))
    ).where(F.col("NPI").isNotNull() & F.col("HCPCS_CODE").isNotNull())
    master = master_from_clean(services, dimension, broadcast=broadcast).select(*MASTER_COLUMNS)
    part = F.pmod(F.xxhash64("NPI", "HCPCS_CODE", "PLACE_OF_SERVICE"), F.lit(files_per_state))
    query = (
        master.repartition(F.col(PARTITION_COLUMN), part)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(PARTITION_COLUMN)
        .option("path", master_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Runs over a folder of stored extracts


def _run_aggregate(spark: SparkSession, tables_dir: str, job: str, agg: DataFrame) -> DataFrame:
    target = state_dir(spark, job, tables_dir, "result")
    run_to_table(agg, target, state_dir(spark, job, tables_dir, "checkpoint"))
    return spark.read.parquet(target)


def stream_specialty_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the services table through running per-specialty totals; return them."""
    lines = table_stream(spark, tables_dir, SERVICES_TABLE)
    return _run_aggregate(spark, tables_dir, "stream_specialty_totals", specialty_totals(lines))


def stream_monthly_load_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the services table through per-month load volumes; return them."""
    lines = table_stream(spark, tables_dir, SERVICES_TABLE)
    tz = spark.conf.get("spark.sql.session.timeZone")
    agg = monthly_load_volume(lines, tz)
    return _run_aggregate(spark, tables_dir, "stream_monthly_load_volume", agg)


def stream_late_lines_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the services table through per-year late-line counts; return them."""
    lines = table_stream(spark, tables_dir, SERVICES_TABLE)
    agg = late_lines_by_year(lines)
    return _run_aggregate(spark, tables_dir, "stream_late_lines_by_year", agg)


def stream_master_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the services through cleaning and the join into a master; return it.

    The enrollment dimension is written once to the job folder before the
    stream starts, so each micro-batch joins a stored table instead of
    recomputing the enrollment aggregate, and Spark broadcasts it if its stored
    size allows.
    """
    enrollment = enrollment_extract(read_table(spark, tables_dir, ENROLLMENT_TABLE))
    dim_path = state_dir(spark, "stream_master_append", tables_dir, "enrollment_dimension")
    write_table(enrollment_dimension(clean_enrollment(enrollment)), dim_path)
    dimension = spark.read.parquet(dim_path)
    master_path = state_dir(spark, "stream_master_append", tables_dir, "master")
    checkpoint = state_dir(spark, "stream_master_append", tables_dir, "checkpoint")
    lines = table_stream(spark, tables_dir, SERVICES_TABLE)
    append_to_master(lines, dimension, master_path, checkpoint)
    return read_master(spark, master_path)
