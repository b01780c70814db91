"""Audits of delivered services files and the master of current lines.

Deliveries repeat and restate lines. ``audit_deliveries`` reports what each file
loses on the way to payment totals and sets its unreadable lines aside.
``refresh_current_master`` builds master and summaries from the latest version of
each line only, and publishes them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelens.functions.aggregates import row_count, total
from carelens.plans.cleaning import (
    SERVICE_MEASURES,
    clean_enrollment,
    clean_services,
    conformed_services,
    with_estimated_totals,
)
from carelens.plans.jobs import SUMMARY_TABLES, AuditError
from carelens.plans.master import enrollment_dimension, master_from_clean
from carelens.plans.reference_sql import MASTER_CTES
from carelens.schema import SERVICE_COLUMNS
from carelens.sources import snapshots
from carelens.sources.exports import write_table
from carelens.sources.extracts import (
    ENROLLMENT_TABLE,
    SERVICES_FIELDS,
    SERVICES_TABLE,
    enrollment_extract,
    quoted,
    read_table,
    select_fields,
)
from carelens.sources.master_store import read_master, write_master
from carelens.workspace import materialize, output_dir


def audit_deliveries(services_raw: DataFrame, unreadable_path: str) -> DataFrame:
    """Per delivered file: its lines, those that cleaning drops, and those with figures that can't be read.

    ``unreadable_rows`` have a measure that was delivered but is no number;
    ``unpriced_rows`` add nothing to payment totals. Both count kept lines only.
    The unreadable lines are written to ``unreadable_path`` as delivered, to be
    corrected. The extract is read once: file, load time and findings of all
    lines are stored, with the whole line where it is unreadable, and both
    outputs come from that copy, so they always agree.
    """
    line = F.struct(*[quoted(c) for c in services_raw.columns])
    raw = services_raw.select(line.alias("line"), "*")
    kept = ("line", "source_file", "loaded_at")
    clean = with_estimated_totals(conformed_services(raw, keep=kept))
    usable = F.col("NPI").isNotNull() & F.col("HCPCS_CODE").isNotNull()
    lost = [F.col("line")[source].isNotNull() & F.col(name).isNull() for source, name in SERVICE_MEASURES]
    unreadable = usable & F.greatest(*lost)
    found = materialize(
        clean.select(
            "source_file",
            "loaded_at",
            (~usable).alias("dropped"),
            (usable & F.col("ESTIMATED_TOTAL_MEDICARE_PAYMENT").isNull()).alias("unpriced"),
            F.when(unreadable, F.col("line")).alias("line"),
        )
    )
    write_table(found.where(F.col("line").isNotNull()).select("line.*"), unreadable_path)
    return found.groupBy("source_file").agg(
        row_count().alias("raw_rows"),
        F.count_if("dropped").alias("dropped_rows"),
        F.count("line").alias("unreadable_rows"),
        F.count_if("unpriced").alias("unpriced_rows"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )


AUDIT_DELIVERIES_SQL = MASTER_CTES + f"""
SELECT source_file, count(*) AS raw_rows,
  count(*) FILTER (NOT usable) AS dropped_rows,
  count(*) FILTER (usable AND unreadable) AS unreadable_rows,
  count(*) FILTER (usable AND TOTAL_SERVICES * AVG_MEDICARE_PAYMENT IS NULL) AS unpriced_rows,
  min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM (
  SELECT c.*, c.NPI IS NOT NULL AND c.HCPCS_CODE IS NOT NULL AS usable,
    {' OR '.join(f'(r.{source} IS NOT NULL AND c.{name} IS NULL)' for source, name in SERVICE_MEASURES)} AS unreadable
  FROM conformed_services c POSITIONAL JOIN provider_services r
) GROUP BY source_file
"""


# ---------------------------------------------------------------------------
# The master of current lines

_VERSION_KEY = ("NPI", "HCPCS_CODE", "PLACE_OF_SERVICE", "data_year")


def current_lines(services: DataFrame) -> DataFrame:
    """The latest version of each service line, with how often and with what payment it was delivered.

    The version loaded last counts; of several, the one with the highest
    payment. Copies and restatements of a line are combined within each task
    first, so a line that was delivered very often moves once per task.
    """
    payment = "ESTIMATED_TOTAL_MEDICARE_PAYMENT"
    values = [c for c in SERVICE_COLUMNS if c not in _VERSION_KEY]
    latest = F.max(F.struct("loaded_at", payment, F.struct(*values).alias("values"))).alias("latest")
    return (
        services.groupBy(*_VERSION_KEY)
        .agg(latest, row_count().alias("delivered_rows"), total(payment).alias("delivered_payment"))
        .select(
            *_VERSION_KEY, *[F.col(f"latest.values.{c}").alias(c) for c in values], "delivered_rows", "delivered_payment"
        )
        .select(*SERVICE_COLUMNS, "data_year", "delivered_rows", "delivered_payment")
    )


def refresh_current_master(
    spark: SparkSession, services_raw: DataFrame, enrollment_raw: DataFrame, work_dir: str
) -> DataFrame:
    """Build and publish the master and four summaries of current lines; return the payment of each year.

    All outputs of a run are written into one new folder below ``work_dir``, which
    counts only once it is complete. So readers, who ask :func:`current_outputs`,
    never see outputs of two runs together, wherever a run stops. Raises
    :class:`AuditError` if attaching enrollment changes the number of lines.
    """
    keep = ("data_year", "loaded_at")
    services = clean_services(select_fields(services_raw, SERVICES_FIELDS, keep), keep)
    version = (snapshots.latest_version(spark, work_dir) or 0) + 1
    run = snapshots.version_path(work_dir, version)

    write_table(current_lines(services), f"{run}/lines")
    lines = spark.read.parquet(f"{run}/lines")
    write_table(enrollment_dimension(clean_enrollment(enrollment_extract(enrollment_raw))), f"{run}/enrollment_dimension")
    dimension = spark.read.parquet(f"{run}/enrollment_dimension")

    written = Observation()
    write_master(master_from_clean(lines.select(*SERVICE_COLUMNS), dimension), f"{run}/master", observation=written)
    before, after = lines.count(), written.get["rows"]
    if before != after:
        raise AuditError(f"join changed current lines: {before} before, {after} after")
    master = read_master(spark, f"{run}/master")
    for name, summary in SUMMARY_TABLES:
        write_table(summary(master), f"{run}/{name}")
    snapshots.commit(spark, work_dir, version)
    return lines.groupBy("data_year").agg(
        F.sum("delivered_rows").alias("delivered_rows"),
        row_count().alias("current_rows"),
        total("delivered_payment").alias("delivered_payment"),
        total("ESTIMATED_TOTAL_MEDICARE_PAYMENT").alias("current_payment"),
    )


def current_outputs(spark: SparkSession, work_dir: str) -> str | None:
    """The folder with all outputs of the last complete refresh, if there is one."""
    version = snapshots.latest_version(spark, work_dir)
    return None if version is None else snapshots.version_path(work_dir, version)


CURRENT_PAYMENT_SQL = MASTER_CTES + """
SELECT data_year, count(*) AS delivered_rows, count(*) FILTER (rn = 1) AS current_rows,
  sum(ESTIMATED_TOTAL_MEDICARE_PAYMENT) AS delivered_payment,
  sum(ESTIMATED_TOTAL_MEDICARE_PAYMENT) FILTER (rn = 1) AS current_payment
FROM (
  SELECT *, row_number() OVER (PARTITION BY NPI, HCPCS_CODE, PLACE_OF_SERVICE, data_year
    ORDER BY loaded_at DESC, ESTIMATED_TOTAL_MEDICARE_PAYMENT DESC NULLS LAST) AS rn
  FROM clean_services
) GROUP BY data_year
"""


# ---------------------------------------------------------------------------
# Runs over a folder of stored extracts


def audit_deliveries_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`audit_deliveries` over the extract in ``tables_dir``; unreadable lines go to the job folder."""
    path = output_dir(spark, "audit_deliveries", tables_dir, "unreadable_lines")
    return audit_deliveries(read_table(spark, tables_dir, SERVICES_TABLE), path)


def refresh_current_master_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`refresh_current_master` over the extracts in ``tables_dir``, into the job folder."""
    services, enrollment = (read_table(spark, tables_dir, name) for name in (SERVICES_TABLE, ENROLLMENT_TABLE))
    return refresh_current_master(spark, services, enrollment, output_dir(spark, "refresh_current_master", tables_dir))
