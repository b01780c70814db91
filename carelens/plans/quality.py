"""Data-quality checks on the raw extracts and on the join.

Cleaning drops rows and the join leaves some providers unmatched; these
reports make both visible: quarantined lines with a reason, state codes that
fail validation, exact duplicate deliveries, providers on only one side of
the join, providers billing from several states, enrollment records that
disagree with each other, and codes billed under several descriptions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.aggregates import distinct_count, set_size, total
from carelens.functions.text import clean_code
from carelens.plans.cleaning import clean_services, quarantined_services
from carelens.plans.master import (
    clean_enrollment_from_tables,
    clean_services_from_tables,
    master_from_tables,
)
from carelens.sources.exports import write_table
from carelens.sources.extracts import (
    ENROLLMENT_TABLE,
    SERVICES_TABLE,
    STATE_CODES_TABLE,
    quoted,
    read_table,
)
from carelens.workspace import output_dir

# The bit map of repeated rows has 2 ** 19 words of 64 bits: some 30 MB in memory when full.
_MARK_WORD_BITS = 19


def write_with_quarantine(raw_services: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean service rows and the rows cleaning drops to two tables."""
    write_table(clean_services(raw_services, keep=("data_year", "source_file", "loaded_at")), clean_path)
    write_table(quarantined_services(raw_services), quarantine_path)


def invalid_state_values(
    services_raw: DataFrame, enrollment_raw: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Cleaned state values of both extracts that are not known state codes.

    Values are grouped per source first (partial aggregation), then checked
    against the fixed reference table with an anti join on a broadcast side
    of under a hundred rows.
    """
    values = (
        services_raw.select(
            F.lit("services").alias("source"),
            clean_code(quoted("Rndrng_Prvdr_State_Abrvtn")).alias("state_value"),
        )
        .unionByName(
            enrollment_raw.select(
                F.lit("enrollment").alias("source"),
                clean_code(quoted("STATE_CD")).alias("state_value"),
            )
        )
        .where(F.col("state_value").isNotNull())
        .groupBy("source", "state_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    known = F.broadcast(state_codes.select(F.col("state_cd").alias("state_value")))
    return values.join(known, "state_value", "left_anti").select(
        "source", "state_value", "row_count"
    )


def duplicate_service_rows(services_raw: DataFrame) -> DataFrame:
    """Groups of raw service rows equal in every column (NULL equal to NULL).

    Two passes keep the shuffle small. First a 64-bit hash of each whole row
    is counted, which shuffles one number per row (after map-side combining)
    instead of the row. Hashes seen more than once are marked in a bit map of
    at most ``2 ** _MARK_WORD_BITS`` words, which is sent to every task, so a
    row whose bit is not set is dropped where it was read. Only the others are
    grouped on all their columns, which decides equality exactly: equal rows
    always share a bit, and rows that merely collide fall into separate groups.
    """
    cols = services_raw.columns
    row_hash = F.xxhash64(*[quoted(c) for c in cols]).alias("_row_hash")
    hashed = services_raw.select("*", row_hash)
    word = F.shiftrightunsigned("_row_hash", 6).bitwiseAND(F.lit(2**_MARK_WORD_BITS - 1)).alias("_word")
    bit = F.col("_row_hash").bitwiseAND(F.lit(63)).cast("int").alias("_bit")
    repeated = hashed.groupBy("_row_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    mark = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_bit"))
    marks = repeated.select(word, bit).groupBy("_word").agg(F.bit_or(mark).alias("_marks"))
    groups = (
        hashed.select("*", word, bit)
        .join(F.broadcast(marks), "_word")
        .where(F.getbit("_marks", F.col("_bit")) == 1)
        .groupBy(*[quoted(c) for c in cols])
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return groups.where(F.col("copies") > 1).select(
        "Rndrng_NPI", "HCPCS_Cd", "Place_Of_Srvc", "data_year", "source_file", "loaded_at", "copies"
    )


def unmatched_service_providers(services: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Billing NPIs with no clean enrollment row, with their lines and payment."""
    per_npi = services.groupBy("NPI").agg(
        F.count(F.lit(1)).alias("service_rows"),
        total("ESTIMATED_TOTAL_MEDICARE_PAYMENT").alias("payment"),
    )
    # Distinct keys first: map-side aggregation shrinks the side being shuffled.
    return per_npi.join(enrollment.select("NPI").distinct(), "NPI", "left_anti")


def enrolled_without_services(services: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Enrolled NPIs with no clean service line, with their enrollment rows."""
    per_npi = enrollment.groupBy("NPI").agg(F.count(F.lit(1)).alias("enrollment_rows"))
    # Distinct keys first: one row per provider and task is shuffled, not every line.
    return per_npi.join(services.select("NPI").distinct(), "NPI", "left_anti")


def multi_state_providers(master: DataFrame) -> DataFrame:
    """NPIs billing from two or more states, with their enrolled state count."""
    per_npi = (
        master.groupBy("NPI")
        .agg(
            F.count_distinct("PROVIDER_STATE").alias("billing_states"),
            F.max("DISTINCT_ENROLLMENT_STATES").alias("_enrolled"),
        )
        .where(F.col("billing_states") >= 2)
    )
    return per_npi.select(
        "NPI",
        "billing_states",
        F.coalesce(F.col("_enrolled"), F.lit(0)).cast("bigint").alias("enrollment_states"),
    )


def enrollment_conflicts(enrollment: DataFrame) -> DataFrame:
    """NPIs whose enrollment records disagree on provider type or state."""
    per_npi = enrollment.groupBy("NPI").agg(
        F.count(F.lit(1)).alias("record_count"),
        set_size("ENROLLMENT_PROVIDER_TYPE").alias("type_count"),
        set_size("ENROLLMENT_STATE").alias("state_count"),
        # Not a set: a placeholder NPI can carry any number of names.
        distinct_count("LAST_NAME").alias("last_name_count"),
    )
    return per_npi.where((F.col("type_count") > 1) | (F.col("state_count") > 1))


def code_description_variants(services: DataFrame) -> DataFrame:
    """Codes billed under two or more distinct description wordings.

    A plain distinct count, which Spark plans as two hash aggregates (code
    and description, then code), so the lines never need sorting.
    """
    per_code = services.groupBy("HCPCS_CODE").agg(
        distinct_count("HCPCS_DESCRIPTION").alias("variants"),
        F.count(F.lit(1)).alias("code_rows"),
    )
    return per_code.where(F.col("variants") >= 2)


# ---------------------------------------------------------------------------
# Runs over a folder of stored extracts


def services_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean and quarantined service rows side by side; return the quarantine."""
    raw = read_table(spark, tables_dir, SERVICES_TABLE)
    work = output_dir(spark, "services_quarantine", tables_dir)
    write_with_quarantine(raw, f"{work}/clean_services", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine")


def invalid_state_values_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`invalid_state_values` over the extracts stored in ``tables_dir``."""
    return invalid_state_values(
        read_table(spark, tables_dir, SERVICES_TABLE),
        read_table(spark, tables_dir, ENROLLMENT_TABLE),
        read_table(spark, tables_dir, STATE_CODES_TABLE),
    )


def duplicate_service_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`duplicate_service_rows` over the extracts stored in ``tables_dir``."""
    return duplicate_service_rows(read_table(spark, tables_dir, SERVICES_TABLE))


def unmatched_service_providers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`unmatched_service_providers` over the extracts stored in ``tables_dir``."""
    return unmatched_service_providers(
        clean_services_from_tables(spark, tables_dir), clean_enrollment_from_tables(spark, tables_dir)
    )


def enrolled_without_services_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`enrolled_without_services` over the extracts stored in ``tables_dir``."""
    return enrolled_without_services(
        clean_services_from_tables(spark, tables_dir), clean_enrollment_from_tables(spark, tables_dir)
    )


def multi_state_providers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`multi_state_providers` over the extracts stored in ``tables_dir``."""
    return multi_state_providers(master_from_tables(spark, tables_dir))


def enrollment_conflicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`enrollment_conflicts` over the extracts stored in ``tables_dir``."""
    return enrollment_conflicts(clean_enrollment_from_tables(spark, tables_dir))


def code_description_variants_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`code_description_variants` over the extracts stored in ``tables_dir``."""
    return code_description_variants(clean_services_from_tables(spark, tables_dir))

