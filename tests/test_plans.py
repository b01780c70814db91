"""Physical plans: pruned and filtered scans, top-k without a full sort,
broadcast on request, and no Python evaluation anywhere."""

from __future__ import annotations

import pytest

from carelens.operators.joins import enrich
from carelens.operators.ranking import top_k
from carelens.plans import quality
from carelens.plans import summaries as S
from carelens.plans.cleaning import clean_services
from carelens.plans.master import (
    clean_services_from_tables,
    enrollment_dimension_from_tables,
    master_from_clean,
    master_from_tables,
)
from carelens.sources.extracts import read_table, services_extract
from tests.rowdiff import diff


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_services_scan_is_pruned_and_filtered(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.001", "provider_services")
    text = plan(clean_services(services_extract(raw)))
    assert "IsNotNull(Rndrng_NPI)" in text and "IsNotNull(HCPCS_Cd)" in text
    assert "loaded_at" not in text and "source_file" not in text


def test_report_reads_only_needed_columns(spark, data_root):
    text = plan(S.specialty_payments(master_from_tables(spark, f"{data_root}/sf0.001")))
    assert "Avg_Sbmtd_Chrg" not in text
    assert "partial_sum" in text


def test_top_k_avoids_full_sort(spark, data_root):
    master = master_from_tables(spark, f"{data_root}/sf0.001")
    text = plan(top_k(S.specialty_payments(master), "ESTIMATED_MEDICARE_PAYMENT", 20, ["PROVIDER_SPECIALTY"]))
    assert "TakeOrderedAndProject" in text


def test_broadcast_on_request(spark):
    fact = spark.range(100).withColumnRenamed("id", "k")
    dim = spark.range(10).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in plan(enrich(fact, dim, "k", broadcast=True))
    assert "SortMergeJoin" in plan(enrich(fact, dim, "k", broadcast=False))


def test_no_python_evaluation(spark, data_root):
    master = master_from_tables(spark, f"{data_root}/sf0.001")
    for report in (S.specialty_payments, S.procedure_payments, S.chart_series, S.top_states_display):
        text = plan(report(master))
        assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_per_group_top_k_limits_before_the_shuffle(spark, data_root):
    from carelens.plans.analyses import top_providers_per_state

    master = master_from_tables(spark, f"{data_root}/sf0.001", reuse=False)
    text = plan(top_providers_per_state(master))
    assert "WindowGroupLimit" in text


def test_master_join_not_forced_to_broadcast(spark, data_root):
    master = master_from_tables(spark, f"{data_root}/sf0.001", reuse=False)
    logical = master._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in logical.lower()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "of_lines,of_master",
    [
        (S.provider_type_volume_of_lines, S.provider_type_volume),
        (S.provider_payments_of_lines, S.provider_payments),
    ],
)
def test_lines_are_reduced_before_enrollment_is_joined(spark, data_root, folder, of_lines, of_master):
    services = clean_services_from_tables(spark, f"{data_root}/{folder}")
    dimension = enrollment_dimension_from_tables(spark, f"{data_root}/{folder}")
    found = of_lines(services, dimension)
    expected = of_master(master_from_clean(services, dimension))
    assert found.columns == expected.columns
    assert diff([tuple(r) for r in found.collect()], [tuple(r) for r in expected.collect()]) is None
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    join, lines = plan.index("Join "), plan.index("Tot_Srvcs")
    assert "Aggregate [NPI" in plan[join:lines]


def test_only_possible_duplicate_rows_are_shuffled_whole(spark, monkeypatch):
    # Lines 0 to 19 are delivered twice; all lines are made up for the test.
    lines = spark.range(3000).union(spark.range(20)).selectExpr(
        "string(id) AS Rndrng_NPI", "'A' AS HCPCS_Cd", "'O' AS Place_Of_Srvc", "2023 AS data_year",
        "'f.csv' AS source_file", "timestamp'2024-01-01' AS loaded_at", "string(id % 7) AS Tot_Srvcs",
    )
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables with many repeated lines
    try:
        for bits in (19, 0):  # with one word of marks, many single lines meet a set bit
            monkeypatch.setattr(quality, "_MARK_WORD_BITS", bits)
            found = quality.duplicate_service_rows(lines)
            assert {(r.Rndrng_NPI, r.copies) for r in found.collect()} == {(str(i), 2) for i in range(20)}
            assert "BroadcastHashJoin" in plan(found) and "SortMergeJoin" not in plan(found)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
