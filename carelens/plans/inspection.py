"""Profiling and integration audits over a folder of stored extracts.

These are the checks a data team runs before trusting the master: table
shapes and schemas, NULL and key profiles of the raw extracts, key
uniqueness of the enrollment dimension, row preservation across the join,
the enrollment match rate and the state-agreement split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import audits, profile
from carelens.operators.profile import attach_row
from carelens.plans.cleaning import clean_enrollment, clean_services
from carelens.plans.master import enrollment_dimension, master_from_tables
from carelens.sources.extracts import (
    ENROLLMENT_TABLE,
    SERVICES_TABLE,
    enrollment_extract,
    read_enrollment_extract,
    read_services_extract,
    read_table,
    services_extract,
)

# The provider key of each raw extract.
RAW_KEYS = ((SERVICES_TABLE, "Rndrng_NPI"), (ENROLLMENT_TABLE, "NPI"))


def _master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return master_from_tables(spark, tables_dir)


def read_services_extract_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The services extract of ``tables_dir``: thirteen text fields, as stored."""
    return read_services_extract(spark, tables_dir)


def read_enrollment_extract_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrollment extract of ``tables_dir``: seven text fields, as stored."""
    return read_enrollment_extract(spark, tables_dir)


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of both raw extracts and of the master."""
    parts = [
        profile.shape(read_table(spark, tables_dir, name)).select(
            F.lit(name).alias("table_name"), "row_count", "column_count"
        )
        for name, _ in RAW_KEYS
    ]
    parts.append(
        profile.shape(_master(spark, tables_dir)).select(
            F.lit("master").alias("table_name"), "row_count", "column_count"
        )
    )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, type and nullability of every column of both raw extracts."""
    return profile.schema_report(
        spark, {name: read_table(spark, tables_dir, name) for name, _ in RAW_KEYS}
    )


def preview_rows(
    spark: SparkSession, tables_dir: str, n: int = 10, columns: Sequence[str] = ("*",), table: str | None = None
) -> DataFrame:
    """Any ``n`` rows of the master or of ``table``, with the chosen columns.

    ``table`` is the name of a raw extract, or ``clean_services`` or
    ``clean_enrollment`` for a cleaned one. Values are shown as they are. The
    limit stops the scan early.
    """
    derived = {None: _master, "clean_services": clean_services_from_tables, "clean_enrollment": clean_enrollment_from_tables}
    rows = derived[table](spark, tables_dir) if table in derived else read_table(spark, tables_dir, table)
    return rows.select(*columns).limit(n)


def preview_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten service lines as delivered: provider, procedure, services and payment."""
    columns = ("Rndrng_NPI", "Rndrng_Prvdr_Type", "HCPCS_Cd", "HCPCS_Desc", "Tot_Srvcs", "Avg_Mdcr_Pymt_Amt")
    return preview_rows(spark, tables_dir, columns=columns, table=SERVICES_TABLE)


def null_counts_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every column of the raw services extract, in one row."""
    return profile.null_counts(read_table(spark, tables_dir, SERVICES_TABLE))


def null_counts_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every column of the raw enrollment extract, in one row."""
    return profile.null_counts(read_table(spark, tables_dir, ENROLLMENT_TABLE))


def _key_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [
        profile.key_profile(read_table(spark, tables_dir, name), key).select(
            F.lit(name).alias("table_name"), "distinct_keys", "duplicated_keys"
        )
        for name, key in RAW_KEYS
    ]
    return parts[0].unionByName(parts[1])


def distinct_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct provider keys per raw extract, byte for byte, NULL as one key."""
    return _key_profiles(spark, tables_dir).select("table_name", "distinct_keys")


def duplicate_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider keys occurring on two or more rows, per raw extract."""
    return _key_profiles(spark, tables_dir).select("table_name", "duplicated_keys")


def partition_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows per stored state partition (NULL, including blanks, is one)."""
    return profile.partition_layout(_master(spark, tables_dir), "PROVIDER_STATE")


def key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether NPI identifies rows of clean enrollment and of the dimension."""
    clean = clean_enrollment(read_enrollment_extract(spark, tables_dir))
    return (
        audits.check_unique(clean, "NPI")
        .select(F.lit("clean_enrollment").alias("dataset"), "*")
        .unionByName(
            audits.check_unique(enrollment_dimension(clean), "NPI").select(
                F.lit("enrollment_dimension").alias("dataset"), "*"
            )
        )
    )


def join_row_preservation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service rows and NPIs before the join, rows after it, and whether equal.

    The rows after are counted on the joined master itself (the stored one
    when the build job has written it); a dimension column is referenced so
    the optimizer cannot drop the join from the count.
    """
    services = clean_services(read_services_extract(spark, tables_dir))
    before = audits.key_counts(services, "NPI").select(
        F.col("row_count").alias("rows_before"), F.col("distinct_keys").alias("npis_before")
    )
    after = _master(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.max(F.col("ENROLLMENT_RECORD_COUNT")).alias("_touch"),
    ).drop("_touch")
    return attach_row(before, after).withColumn(
        "preserved", F.col("rows_before") == F.col("rows_after")
    )


def match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows that found an enrollment provider type, and the percentage."""
    return audits.match_rate(_master(spark, tables_dir), "ENROLLMENT_PROVIDER_TYPE")


def state_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows per state-agreement label."""
    return audits.label_counts(_master(spark, tables_dir), "STATE_MATCH").select(
        "STATE_MATCH", "row_count"
    )


def clean_services_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean services (master columns 1-15) of the extract in ``tables_dir``."""
    return clean_services(services_extract(read_table(spark, tables_dir, SERVICES_TABLE)))


def clean_enrollment_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean enrollment rows of the extract in ``tables_dir``."""
    return clean_enrollment(enrollment_extract(read_table(spark, tables_dir, ENROLLMENT_TABLE)))


def enrollment_dimension_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One enrollment row per NPI for the extract in ``tables_dir``."""
    return enrollment_dimension(clean_enrollment_from_tables(spark, tables_dir))
