"""The master table: clean services with one enrollment row per provider.

Enrollment is reduced to one row per NPI (the enrollment dimension) before the
join, so attaching it can neither drop nor multiply service lines. Each service
line then gets a state-agreement label. The result has the 25 master columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.aggregates import chosen_value, row_count, set_size
from carelens.functions.text import blank_to_null
from carelens.operators.joins import enrich
from carelens.plans.cleaning import clean_enrollment, clean_services
from carelens.schema import DIMENSION_COLUMNS, ENROLLMENT_COLUMNS, SERVICE_COLUMNS
from carelens.sources.extracts import read_enrollment_extract, read_services_extract
from carelens.sources.master_store import read_master
from carelens.workspace import commit_time, output_dir

# State-agreement labels.
MATCH = "MATCH"
DIFFERENT = "DIFFERENT"
NO_ENROLLMENT_MATCH = "NO_ENROLLMENT_MATCH"


def enrollment_dimension(enrollment: DataFrame) -> DataFrame:
    """One row per NPI of clean enrollment, with master columns 16-24.

    Each text column holds one of the NPI's non-NULL values, chosen per column
    (so a row can mix records) and independent of input order. Record count
    counts rows; the two distinct counts count distinct non-NULL values.
    One hash aggregate with a single shuffle on NPI: the per-NPI value sets
    hold distinct types and states only, so they stay small however many
    records a provider has.
    """
    text = ENROLLMENT_COLUMNS[1:]
    return enrollment.groupBy("NPI").agg(
        *[chosen_value(c).alias(c) for c in text],
        row_count().alias("ENROLLMENT_RECORD_COUNT"),
        set_size("ENROLLMENT_PROVIDER_TYPE").alias("DISTINCT_ENROLLMENT_TYPES"),
        set_size("ENROLLMENT_STATE").alias("DISTINCT_ENROLLMENT_STATES"),
    )


def state_match_label(provider_state: str = "PROVIDER_STATE",
                      enrollment_state: str = "ENROLLMENT_STATE"):
    """'MATCH' when the states are equal, 'NO_ENROLLMENT_MATCH' when the
    enrollment state is NULL, otherwise 'DIFFERENT' (a NULL billed state beside
    a known enrollment state is 'DIFFERENT')."""
    p, e = F.col(provider_state), F.col(enrollment_state)
    return (
        F.when(p == e, F.lit(MATCH))
        .when(e.isNull(), F.lit(NO_ENROLLMENT_MATCH))
        .otherwise(F.lit(DIFFERENT))
    )


def master_from_clean(
    services: DataFrame, dimension: DataFrame, broadcast: bool | None = None
) -> DataFrame:
    """Join clean services to the dimension and label state agreement.

    Only after labelling does a blank billed state become NULL, which is how
    it is stored and read back from the state-partitioned master.
    """
    joined = enrich(services, dimension, "NPI", broadcast=broadcast)
    return joined.select(
        *[
            blank_to_null("PROVIDER_STATE").alias(c) if c == "PROVIDER_STATE" else F.col(c)
            for c in SERVICE_COLUMNS
        ],
        *DIMENSION_COLUMNS,
        state_match_label().alias("STATE_MATCH"),
    )


def build_master(
    services_raw: DataFrame,
    enrollment_raw: DataFrame,
    broadcast: bool | None = None,
) -> DataFrame:
    """The 25-column master from the two raw extracts (lazy, nothing written)."""
    services = clean_services(services_raw)
    dimension = enrollment_dimension(clean_enrollment(enrollment_raw))
    return master_from_clean(services, dimension, broadcast=broadcast)


def build_dir(spark: SparkSession, tables_dir: str) -> str:
    """The master build job's folder for the extracts in ``tables_dir``."""
    return output_dir(spark, "build_master", tables_dir)


def stored_master_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the master build job keeps the master of ``tables_dir``."""
    return f"{build_dir(spark, tables_dir)}/master"


def audited_master_path(spark: SparkSession, tables_dir: str) -> str | None:
    """The stored master of ``tables_dir`` if it passed the build job's audits.

    The build job writes its audit table only after every audit passed, with
    the commit time of the master it checked; a master rewritten since (for
    example by a run whose audits failed) does not count.
    """
    master = stored_master_path(spark, tables_dir)
    audit = f"{build_dir(spark, tables_dir)}/audit"
    written = commit_time(spark, master)
    if written is None or commit_time(spark, audit) is None:
        return None
    checked = spark.read.parquet(audit).select("master_committed_at").first()
    return master if checked is not None and checked[0] == written else None


def master_from_tables(spark: SparkSession, tables_dir: str, reuse: bool = True) -> DataFrame:
    """The master of the extracts stored in ``tables_dir``.

    When the master build job has already written, committed and audited the
    master of these very extracts (same files, same library version), that
    stored master is read: reports then scan only the Parquet columns they
    use, instead of parsing and joining the raw extracts again. Otherwise the
    master is built lazily from the extracts; both give the same rows.
    """
    stored = audited_master_path(spark, tables_dir) if reuse else None
    if stored is not None:
        return read_master(spark, stored)
    return build_master(
        read_services_extract(spark, tables_dir),
        read_enrollment_extract(spark, tables_dir),
    )


def clean_services_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean services of the extract stored in ``tables_dir``."""
    return clean_services(read_services_extract(spark, tables_dir))


def clean_enrollment_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean enrollment of the extract stored in ``tables_dir``."""
    return clean_enrollment(read_enrollment_extract(spark, tables_dir))


def enrollment_dimension_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrollment dimension of the extract stored in ``tables_dir``."""
    return enrollment_dimension(clean_enrollment_from_tables(spark, tables_dir))
