"""Keeping the latest version of restated lines and records.

Service lines are restated (the same provider, code, place and year loaded
again later with new figures) and enrollment records recur in every
quarterly extract. These merges keep one current row per key. Each is an
aggregate whose result does not depend on how rows are split into batches
or in which order batches arrive: the winner per key is the row with the
greatest load time (or extract date), ties broken on the row's values, so
merging batches one by one equals merging them all at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.plans.cleaning import clean_enrollment, clean_services
from carelens.sources import snapshots
from carelens.sources.extracts import (
    ENROLLMENT_FIELDS,
    ENROLLMENT_TABLE,
    SERVICES_FIELDS,
    SERVICES_TABLE,
    read_table,
    select_fields,
)
from carelens.workspace import state_dir

SERVICE_KEY = ("NPI", "HCPCS_CODE", "PLACE_OF_SERVICE", "data_year")
SERVICE_VALUES = ("TOTAL_SERVICES", "AVG_MEDICARE_PAYMENT", "ESTIMATED_TOTAL_MEDICARE_PAYMENT")
LATEST_SERVICES_SCHEMA = (
    "NPI bigint, HCPCS_CODE string, PLACE_OF_SERVICE string, data_year int, "
    "loaded_at timestamp, TOTAL_SERVICES double, AVG_MEDICARE_PAYMENT double, "
    "ESTIMATED_TOTAL_MEDICARE_PAYMENT double"
)

CURRENT_RECORD_SCHEMA = (
    "ENRLMT_ID string, NPI bigint, ENROLLMENT_PROVIDER_TYPE string, "
    "ENROLLMENT_STATE string, first_extract date, last_extract date"
)


# ---------------------------------------------------------------------------
# Latest version of each service line


def service_deliveries(services_raw: DataFrame) -> DataFrame:
    """Clean service lines with the data year, load time and delivery file of their raw row."""
    keep = ("data_year", "loaded_at", "source_file")
    fields = select_fields(services_raw, SERVICES_FIELDS, keep)
    return clean_services(fields, keep=keep).select(
        *SERVICE_KEY, "loaded_at", *SERVICE_VALUES, "source_file"
    )


def latest_by_key(rows: DataFrame) -> DataFrame:
    """One row per service key: the one loaded last (ties: largest values).

    Grouping on the key keeps NULL places equal to each other; the winner is
    the maximum of a struct led by the load time. Spark combines it map-side
    (sort-based, as the winner is a whole row), so a heavily restated key
    ships one row per task.
    """
    best = F.max(F.struct("loaded_at", *SERVICE_VALUES)).alias("_best")
    return rows.groupBy(*SERVICE_KEY).agg(best).select(
        *SERVICE_KEY, "_best.loaded_at", *[f"_best.{c}" for c in SERVICE_VALUES]
    )


def upsert_latest_services(
    spark: SparkSession, target: str, deliveries: DataFrame, version: int | None = None
) -> DataFrame:
    """Merge ``deliveries`` into the keyed table at ``target``; return the table.

    All lines given are merged, whatever was merged before: the last loaded
    version of a key wins, so merging a line again changes nothing and a
    delivery may arrive in parts. ``version`` numbers the merge (a stream
    passes its batch number, so a replayed batch is skipped); by default the
    next one.
    """
    current_version = snapshots.latest_version(spark, target)
    current = snapshots.read_current(spark, target, LATEST_SERVICES_SCHEMA)
    if version is not None and current_version is not None and version <= current_version:
        return current
    merged = latest_by_key(current.unionByName(deliveries.select(*current.columns)))
    nxt = version if version is not None else (current_version or 0) + 1
    snapshots.commit_version(merged, target, nxt)
    return snapshots.read_current(spark, target, LATEST_SERVICES_SCHEMA)


# ---------------------------------------------------------------------------
# Current enrollment records and their history


def enrollment_records(enrollment_raw: DataFrame) -> DataFrame:
    """Clean enrollment rows with their record ID and extract date."""
    fields = select_fields(enrollment_raw, ENROLLMENT_FIELDS, ("ENRLMT_ID", "extract_date"))
    return clean_enrollment(fields, keep=("ENRLMT_ID", "extract_date"))


def current_records(records: DataFrame) -> DataFrame:
    """One row per enrollment record: first and last extract, values of the last.

    Accepts raw record rows (with ``extract_date``) or rows already in the
    current form (with first and last extract), so the same aggregate merges
    a new extract into the current table.
    """
    if "extract_date" in records.columns:
        records = records.select(
            "ENRLMT_ID",
            "NPI",
            "ENROLLMENT_PROVIDER_TYPE",
            "ENROLLMENT_STATE",
            F.col("extract_date").alias("first_extract"),
            F.col("extract_date").alias("last_extract"),
        )
    latest = F.max(
        F.struct("last_extract", "NPI", "ENROLLMENT_PROVIDER_TYPE", "ENROLLMENT_STATE")
    ).alias("_latest")
    return records.groupBy("ENRLMT_ID").agg(
        latest, F.min("first_extract").alias("first_extract")
    ).select(
        "ENRLMT_ID",
        "_latest.NPI",
        "_latest.ENROLLMENT_PROVIDER_TYPE",
        "_latest.ENROLLMENT_STATE",
        "first_extract",
        F.col("_latest.last_extract").alias("last_extract"),
    )


def upsert_current_records(
    spark: SparkSession, target: str, records: DataFrame, version: int | None = None
) -> DataFrame:
    """Merge enrollment record rows into the current-records table at ``target``.

    An older extract arriving after a newer one cannot overwrite newer values:
    the winner per record is decided by extract date, not arrival.

    All rows given are merged, so an extract may arrive in parts, and merging
    it again changes nothing. ``version`` numbers the merge (a stream passes
    its batch number, so a replayed batch is skipped); by default the next one.
    """
    current_version = snapshots.latest_version(spark, target)
    current = snapshots.read_current(spark, target, CURRENT_RECORD_SCHEMA)
    if version is not None and current_version is not None and version <= current_version:
        return current
    merged = current_records(current.unionByName(current_records(records)))
    snapshots.commit_version(merged, target, version if version is not None else (current_version or 0) + 1)
    return snapshots.read_current(spark, target, CURRENT_RECORD_SCHEMA)


def record_history(records: DataFrame) -> DataFrame:
    """Per record and (state, type) pair seen with it: first, last and count of extracts.

    NULL is a value of state or type here, as grouping keeps NULLs together.
    """
    return records.groupBy("ENRLMT_ID", "ENROLLMENT_STATE", "ENROLLMENT_PROVIDER_TYPE").agg(
        F.min("extract_date").alias("first_seen"),
        F.max("extract_date").alias("last_seen"),
        F.count_distinct("extract_date").alias("extracts"),
    )


# ---------------------------------------------------------------------------
# Runs over a folder of stored extracts


def latest_service_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the delivery files of the services table into its keyed target.

    The target belongs to the table's location, so lines added to the table
    since an earlier run join what that run merged.
    """
    target = state_dir(spark, "latest_service_rows", tables_dir, "target")
    deliveries = service_deliveries(read_table(spark, tables_dir, SERVICES_TABLE))
    return upsert_latest_services(spark, target, deliveries)


def enrollment_current_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the enrollment extracts of ``tables_dir`` into their current-records table.

    One current row per enrollment record (see :func:`upsert_current_records`).
    """
    target = state_dir(spark, "enrollment_current_records", tables_dir, "target")
    records = enrollment_records(read_table(spark, tables_dir, ENROLLMENT_TABLE))
    return upsert_current_records(spark, target, records)


def enrollment_record_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`record_history` over the enrollment extract stored in ``tables_dir``."""
    return record_history(enrollment_records(read_table(spark, tables_dir, ENROLLMENT_TABLE)))
