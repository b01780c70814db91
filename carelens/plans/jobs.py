"""The four batch jobs and the end-to-end refresh.

1. ``profile_raw_extracts``: types, NULL counts and key repetition of both
   raw extracts.
2. ``clean_extracts``: rows kept and dropped by cleaning, per extract.
3. ``build_master_job``: enrollment dimension, join, state labels, audits,
   and the master written partitioned by state, then read back and checked.
4. ``publish_summaries``: the seven summaries from the stored master; four
   complete Parquet tables and two top-20 CSV exports.

``refresh_all`` runs 3 then 4. Every output is written in overwrite mode, so a
rerun (also after a run stopped midway) leaves each output holding exactly
one complete run. Audit failures raise before any summary is written.

Audits ride on the writes where that is exact: rows written and match
counts are collected with ``Observation`` on the final stage of the master
write. Rows entering the join are counted separately (a scan of the key
columns only). The dimension is written once as its own table, which cuts
its lineage and lets its key audit read a small stored table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelens.functions.numbers import parse_long
from carelens.operators.audits import AuditError, check_unique
from carelens.operators.profile import attach_row, column_profile
from carelens.plans import summaries as S
from carelens.plans.cleaning import clean_enrollment, clean_services, conformed_services
from carelens.plans.master import (
    DIFFERENT,
    MATCH,
    NO_ENROLLMENT_MATCH,
    audited_master_path,
    build_dir,
    enrollment_dimension,
    master_from_clean,
    master_from_tables,
    stored_master_path,
)
from carelens.sources.exports import read_csv_export, write_csv_export, write_table
from carelens.sources.extracts import (
    ENROLLMENT_TABLE,
    SERVICES_TABLE,
    enrollment_extract,
    quoted,
    read_table,
    services_extract,
)
from carelens.sources.master_store import read_master, stored_as_declared, write_master
from carelens.workspace import commit_time, output_dir

log = logging.getLogger(__name__)


# ---------------------------------------------------------------------------
# 1. Profiling


def profile_raw_extracts(services_raw: DataFrame, enrollment_raw: DataFrame) -> DataFrame:
    """Per column of both raw tables: stored type, NULL count, table size, key repetition."""
    return column_profile(services_raw, SERVICES_TABLE, "Rndrng_NPI").unionByName(
        column_profile(enrollment_raw, ENROLLMENT_TABLE, "NPI")
    )


# ---------------------------------------------------------------------------
# 2. Cleaning report


def clean_extracts(services_raw: DataFrame, enrollment_raw: DataFrame) -> DataFrame:
    """Raw, kept and dropped rows of each extract under the cleaning rules.

    One aggregate per extract: the clean row count is the number of rows whose
    parsed NPI (and, for services, code) is present, exactly the rows
    ``clean_services`` and ``clean_enrollment`` keep. The clean schemas are
    logged.
    """
    services = conformed_services(services_extract(services_raw)).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("NPI").isNotNull() & F.col("HCPCS_CODE").isNotNull()).alias("clean_rows"),
    ).select(F.lit(SERVICES_TABLE).alias("table_name"), "raw_rows", "clean_rows")
    enrollment = clean_enrollment_counts(enrollment_raw)
    log.info("clean services schema: %s", clean_services(services_extract(services_raw)).schema.simpleString())
    log.info("clean enrollment schema: %s", clean_enrollment(enrollment_extract(enrollment_raw)).schema.simpleString())
    return services.unionByName(enrollment).withColumn(
        "dropped_rows", F.col("raw_rows") - F.col("clean_rows")
    )


def clean_enrollment_counts(enrollment_raw: DataFrame) -> DataFrame:
    """Raw rows and rows with a parsable NPI of the enrollment extract."""
    return enrollment_raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(parse_long(quoted("NPI"))).alias("clean_rows"),
    ).select(F.lit(ENROLLMENT_TABLE).alias("table_name"), "raw_rows", "clean_rows")


# ---------------------------------------------------------------------------
# 3. Master build


@dataclass
class BuildReport:
    """What one master build wrote and what its audits found."""

    master_path: str
    rows_before: int
    rows_written: int
    rows_read_back: int
    columns_read_back: int
    dimension_rows: int
    dimension_keys: int
    matched_rows: int
    key_matched_rows: int
    state_match: dict[str, int] = field(default_factory=dict)
    master_committed_at: int | None = None

    @property
    def match_rate_pct(self) -> float | None:
        if self.rows_written == 0:
            return None
        return float(
            (Decimal(100 * self.matched_rows) / Decimal(self.rows_written)).quantize(
                Decimal("0.01"), rounding=ROUND_HALF_UP
            )
        )

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """The audit results as a one-row table, stored beside the master."""
        row = (
            self.rows_before,
            self.rows_written,
            self.rows_read_back,
            self.columns_read_back,
            self.dimension_rows,
            self.dimension_keys,
            self.matched_rows,
            self.rows_written - self.matched_rows,
            self.match_rate_pct,
            self.key_matched_rows,
            *[self.state_match.get(k, 0) for k in (MATCH, DIFFERENT, NO_ENROLLMENT_MATCH)],
            self.master_committed_at,
        )
        schema = (
            "rows_before bigint, rows_written bigint, rows_read_back bigint, columns int, "
            "dimension_rows bigint, dimension_keys bigint, matched_rows bigint, "
            "unmatched_rows bigint, match_rate_pct double, key_matched_rows bigint, "
            "match bigint, different bigint, no_enrollment_match bigint, "
            "master_committed_at bigint"
        )
        return spark.createDataFrame([row], schema)


def build_master_job(
    spark: SparkSession,
    services_raw: DataFrame,
    enrollment_raw: DataFrame,
    work_dir: str,
    broadcast: bool | None = None,
) -> BuildReport:
    """Build, audit, write and read back the master under ``work_dir``.

    ``broadcast`` None leaves it to Spark, which knows the dimension's stored
    size, how to join it.
    Raises :class:`AuditError` if the dimension repeats an NPI, if the join
    changes the number of service rows, or if the stored master differs from
    what was written. The audit results (row counts, match rate, state
    agreement counts) are stored as a one-row table ``audit`` beside the master.
    """
    dim_path = f"{work_dir}/enrollment_dimension"
    master_path = f"{work_dir}/master"

    dimension = enrollment_dimension(clean_enrollment(enrollment_extract(enrollment_raw)))
    write_table(dimension, dim_path)
    stored_dim = spark.read.parquet(dim_path)
    uniq = check_unique(stored_dim, "NPI").first()
    if not uniq["is_unique"]:
        raise AuditError(
            f"enrollment dimension repeats NPIs: {uniq['row_count']} rows, "
            f"{uniq['distinct_keys']} keys"
        )

    # Rows entering the join are counted on their own (a pruned scan of the
    # key columns); rows leaving it are observed on the write's final stage,
    # whose metrics count each partition once even when tasks are retried.
    services = clean_services(services_extract(services_raw))
    rows_before = services.count()
    after = Observation()
    master = master_from_clean(services, stored_dim, broadcast=broadcast)
    write_master(master, master_path, observation=after)
    written = after.get
    if rows_before != written["rows"]:
        raise AuditError(
            f"join changed service rows: {rows_before} before, {written['rows']} after"
        )

    stored = read_master(spark, master_path)
    rows_back = stored.count()
    if rows_back != written["rows"] or not stored_as_declared(spark, master_path):
        raise AuditError(
            f"stored master differs: {rows_back} rows read, {written['rows']} written"
        )
    report = BuildReport(
        master_path=master_path,
        rows_before=rows_before,
        rows_written=written["rows"],
        rows_read_back=rows_back,
        columns_read_back=len(stored.columns),
        dimension_rows=uniq["row_count"],
        dimension_keys=uniq["distinct_keys"],
        matched_rows=written["type_matched"],
        key_matched_rows=written["key_matched"],
        state_match={k: written[k] for k in (MATCH, DIFFERENT, NO_ENROLLMENT_MATCH) if written[k]},
        master_committed_at=commit_time(spark, master_path),
    )
    # Written only when every audit passed; it names the master it checked.
    write_table(report.as_frame(spark), f"{work_dir}/audit")
    return report


# ---------------------------------------------------------------------------
# 4. Publishing

# Output name -> (format, summary) of the four complete tables.
SUMMARY_TABLES = (
    ("specialty_payments", S.specialty_payments),
    ("hcpcs_payments", S.procedure_payments),
    ("state_utilization", S.state_utilization),
    ("provider_types", S.provider_type_volume),
)

# Decimals printed in the CSV exports.
SPECIALTY_CSV_SCALES = {S.PAYMENT: 2, S.SERVICES: 0, S.MEAN_PAYMENT: 2}
STATE_CSV_SCALES = {S.SERVICES: 0, S.BENEFICIARIES: 0, S.PAYMENT: 2}


@dataclass
class PublishResult:
    """Rows written per output; the three summaries that are not written, and
    how many groups each has."""

    outputs: DataFrame
    unwritten: dict[str, DataFrame]
    groups: dict[str, int] = field(default_factory=dict)


def _write_counted(df: DataFrame, write) -> int:
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return obs.get["rows"]


def publish_summaries(spark: SparkSession, master_path: str, out_dir: str) -> PublishResult:
    """Compute the seven summaries of the stored master and write six outputs."""
    master = read_master(spark, master_path)
    written: list[tuple[str, str, int]] = []
    for name, summary in SUMMARY_TABLES:
        n = _write_counted(summary(master), lambda d, n=name: write_table(d, f"{out_dir}/{n}"))
        written.append((name, "parquet", n))

    exports = (
        ("top_specialties", S.top_specialties_display(master), SPECIALTY_CSV_SCALES),
        ("top_states", S.top_states_display(master), STATE_CSV_SCALES),
    )
    for name, top, scales in exports:
        n = _write_counted(
            top, lambda d, n=name, s=scales: write_csv_export(d, f"{out_dir}/{n}", s)
        )
        written.append((name, "csv", n))

    outputs = spark.createDataFrame(written, "output_name string, format string, row_count bigint")
    unwritten = {
        "specialty_weighted_payment": S.specialty_weighted_payment(master),
        "provider_payments": S.provider_payments(master),
        "place_of_service": S.place_of_service(master),
    }
    groups = {name: df.count() for name, df in unwritten.items()}
    for name, n in groups.items():
        log.info("%s: %d groups", name, n)
    return PublishResult(outputs=outputs, unwritten=unwritten, groups=groups)


def read_export(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back a CSV export with the schema of the DataFrame it was written from."""
    return read_csv_export(spark, path, like.schema)


def refresh_all(
    spark: SparkSession, services_raw: DataFrame, enrollment_raw: DataFrame, work_dir: str
) -> DataFrame:
    """Raw extracts to master, audits, summaries and exports in one run.

    Returns one row per output left behind: 'master' and the six published
    outputs, with their row counts.
    """
    report = build_master_job(spark, services_raw, enrollment_raw, work_dir)
    published = publish_summaries(spark, report.master_path, f"{work_dir}/summaries")
    master_row = spark.createDataFrame(
        [("master", report.rows_written)], "output_name string, row_count bigint"
    )
    return master_row.unionByName(published.outputs.select("output_name", "row_count"))


# ---------------------------------------------------------------------------
# Runs over a folder of stored extracts


def _raw(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, SERVICES_TABLE),
        read_table(spark, tables_dir, ENROLLMENT_TABLE),
    )


def profile_raw_extracts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile both raw extracts of ``tables_dir``."""
    return profile_raw_extracts(*_raw(spark, tables_dir))


def clean_extracts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept and dropped by cleaning, for the extracts of ``tables_dir``."""
    return clean_extracts(*_raw(spark, tables_dir))


def build_master_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the master build into the job folder and return the stored master.

    Reports over the same extracts then read this stored master
    (see ``master_from_tables``).
    """
    report = build_master_job(spark, *_raw(spark, tables_dir), build_dir(spark, tables_dir))
    return read_master(spark, report.master_path)


def _audited_master(spark: SparkSession, tables_dir: str) -> str:
    """The build job's master of ``tables_dir``, building it when none has passed its audits."""
    if audited_master_path(spark, tables_dir) is None:
        build_master_job(spark, *_raw(spark, tables_dir), build_dir(spark, tables_dir))
    return stored_master_path(spark, tables_dir)


def master_readback_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the written master back with its declared schema and compare counts.

    Uses the master (and the audit table holding the rows written) that the
    build job committed for these extracts, running the build job first when
    there is none.
    """
    master_path = _audited_master(spark, tables_dir)
    rows_written = spark.read.parquet(f"{build_dir(spark, tables_dir)}/audit").select("rows_written")
    stored = read_master(spark, master_path)
    same_schema = stored_as_declared(spark, master_path)
    counted = stored.agg(F.count(F.lit(1)).alias("row_count"))
    return attach_row(counted, rows_written).select(
        "row_count",
        F.lit(len(stored.columns)).cast("int").alias("column_count"),
        "rows_written",
        ((F.col("row_count") == F.col("rows_written")) & F.lit(same_schema)).alias("matches"),
    )


def publish_summaries_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the summaries of the master of ``tables_dir``; one row per written output.

    Starts from the master the build job committed (and audited) for these
    extracts, and runs the build job first when there is none.
    """
    master_path = _audited_master(spark, tables_dir)
    work = output_dir(spark, "publish_summaries", tables_dir)
    return publish_summaries(spark, master_path, f"{work}/summaries").outputs


def refresh_all_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole refresh for the extracts of ``tables_dir``, into its job folder."""
    return refresh_all(spark, *_raw(spark, tables_dir), output_dir(spark, "refresh_all", tables_dir))


def top_specialties_csv_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the top 20 specialties as one CSV file and return it read back."""
    top = S.top_specialties_display(master_from_tables(spark, tables_dir))
    path = output_dir(spark, "top_specialties_csv", tables_dir, "top_specialties")
    write_csv_export(top, path, SPECIALTY_CSV_SCALES)
    return read_csv_export(spark, path, top.schema)


def top_states_csv_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the top 20 states as one CSV file and return it read back."""
    top = S.top_states_display(master_from_tables(spark, tables_dir))
    path = output_dir(spark, "top_states_csv", tables_dir, "top_states")
    write_csv_export(top, path, STATE_CSV_SCALES)
    return read_csv_export(spark, path, top.schema)
