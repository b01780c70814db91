"""Jobs stop on failed audits and write their outputs whole."""

from __future__ import annotations

import os

import pytest

from carelens.operators.audits import AuditError
from carelens.plans import jobs
from carelens.plans.cleaning import clean_enrollment
from carelens.sources.extracts import read_table


def test_refresh_stops_before_summaries_when_dimension_repeats_keys(spark, data_root, scratch, monkeypatch):
    tables = f"{data_root}/sf0.001"
    services = read_table(spark, tables, "provider_services")
    enrollment = read_table(spark, tables, "provider_enrollment")
    # A dimension that keeps every enrollment row repeats NPIs.
    monkeypatch.setattr(jobs, "enrollment_dimension", lambda clean: clean)
    with pytest.raises(AuditError):
        jobs.refresh_all(spark, services, enrollment, scratch)
    assert not os.path.exists(os.path.join(scratch, "summaries"))
    assert not os.path.exists(os.path.join(scratch, "master"))


def test_build_report(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    report = jobs.build_master_job(
        spark,
        read_table(spark, tables, "provider_services"),
        read_table(spark, tables, "provider_enrollment"),
        scratch,
    )
    assert report.rows_before == report.rows_written == report.rows_read_back
    assert report.columns_read_back == 25
    assert report.dimension_rows == report.dimension_keys
    assert sum(report.state_match.values()) == report.rows_written
    assert report.key_matched_rows >= report.matched_rows
    enrolled = clean_enrollment(read_table(spark, tables, "provider_enrollment"))
    assert report.dimension_keys == enrolled.select("NPI").distinct().count()


def test_outputs_are_replaced_whole(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    services = read_table(spark, tables, "provider_services")
    enrollment = read_table(spark, tables, "provider_enrollment")
    first = sorted(tuple(r) for r in jobs.refresh_all(spark, services, enrollment, scratch).collect())
    again = sorted(tuple(r) for r in jobs.refresh_all(spark, services, enrollment, scratch).collect())
    assert first == again
    stored = spark.read.parquet(os.path.join(scratch, "summaries", "specialty_payments")).count()
    assert stored == dict(first)["specialty_payments"]
    csv_parts = [f for f in os.listdir(os.path.join(scratch, "summaries", "top_states")) if f.endswith(".csv")]
    assert len(csv_parts) == 1
    with open(os.path.join(scratch, "summaries", "top_states", csv_parts[0])) as fh:
        text = fh.read()
    assert text.startswith("PROVIDER_STATE,TOTAL_SERVICES")
    assert "E+" not in text and "E-" not in text


def test_audit_table_is_stored(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    report = jobs.build_master_job(
        spark,
        read_table(spark, tables, "provider_services"),
        read_table(spark, tables, "provider_enrollment"),
        scratch,
    )
    audit = spark.read.parquet(os.path.join(scratch, "audit")).first()
    assert audit["rows_written"] == report.rows_written
    assert audit["matched_rows"] + audit["unmatched_rows"] == audit["rows_written"]
    assert audit["match"] + audit["different"] + audit["no_enrollment_match"] == audit["rows_written"]
    assert audit["match_rate_pct"] == report.match_rate_pct


def test_master_failing_audit_is_not_reused(spark, data_root, monkeypatch):
    from carelens.plans import master as master_module

    tables = f"{data_root}/sf0.001"
    jobs.build_master_from_tables(spark, tables)
    assert master_module.audited_master_path(spark, tables) is not None
    # Rewrite the master through a run whose join multiplies rows.
    real = jobs.enrollment_dimension
    monkeypatch.setattr(jobs, "enrollment_dimension", lambda clean: real(clean).unionByName(real(clean)))
    monkeypatch.setattr(jobs, "check_unique", lambda df, key: df.sparkSession.createDataFrame(
        [(1, 1, True)], "row_count bigint, distinct_keys bigint, is_unique boolean"))
    with pytest.raises(AuditError):
        jobs.build_master_job(
            spark,
            read_table(spark, tables, "provider_services"),
            read_table(spark, tables, "provider_enrollment"),
            master_module.build_dir(spark, tables),
        )
    assert master_module.audited_master_path(spark, tables) is None
    monkeypatch.undo()
    lazy = master_module.master_from_tables(spark, tables)
    assert lazy.count() == master_module.master_from_tables(spark, tables, reuse=False).count()
