"""Ranked reports come in rank order; the master is stored one folder per state."""

from __future__ import annotations

import os

import pytest

from carelens.plans import jobs
from carelens.plans import summaries as S
from carelens.plans.master import build_master
from carelens.sources.extracts import read_enrollment_extract, read_services_extract, read_table
from carelens.sources.master_store import read_master, write_master

RANKED = [
    (S.specialty_payments, "ESTIMATED_MEDICARE_PAYMENT", ["PROVIDER_SPECIALTY"]),
    (S.procedure_payments, "ESTIMATED_MEDICARE_PAYMENT", ["HCPCS_CODE", "HCPCS_DESCRIPTION"]),
    (S.state_utilization, "TOTAL_SERVICES", ["PROVIDER_STATE"]),
    (S.provider_type_volume, "TOTAL_SERVICES", ["ENROLLMENT_PROVIDER_TYPE"]),
    (S.specialty_weighted_payment, "WEIGHTED_AVERAGE_PAYMENT_PER_SERVICE", ["PROVIDER_SPECIALTY"]),
    (S.provider_payments, "ESTIMATED_MEDICARE_PAYMENT", ["NPI", "PROVIDER_STATE"]),
    (S.place_of_service, "TOTAL_SERVICES", ["PLACE_OF_SERVICE"]),
]


@pytest.fixture(scope="module")
def master(spark, data_root):
    tables = f"{data_root}/odd"
    return build_master(read_services_extract(spark, tables), read_enrollment_extract(spark, tables))


def _sort_key(row, measure, ties):
    m = row[measure]
    return (m is None, -(m or 0.0), *[(row[t] is None, row[t] if row[t] is not None else "") for t in ties])


@pytest.mark.parametrize("report,measure,ties", RANKED, ids=[r.__name__ for r, _, _ in RANKED])
def test_rank_order(master, report, measure, ties):
    got = report(master).collect()
    assert got == sorted(got, key=lambda r: _sort_key(r, measure, ties))


def test_chart_positions_ascend(master):
    rows = S.chart_series(master).collect()
    for series in ("specialty_payment", "procedure_payment", "state_services"):
        part = sorted((r for r in rows if r["series"] == series), key=lambda r: r["position"])
        assert [r["position"] for r in part] == list(range(1, len(part) + 1))
        values = [r["value"] for r in part]
        assert values == sorted(values)


def test_master_is_stored_one_folder_per_state(spark, data_root, master, scratch):
    path = os.path.join(scratch, "master")
    write_master(master, path)
    folders = {f for f in os.listdir(path) if not f.startswith(("_", "."))}
    states = {r[0] for r in master.select("PROVIDER_STATE").distinct().collect()}
    expected = {f"PROVIDER_STATE={s}" for s in states if s is not None}
    if None in states:
        expected.add("PROVIDER_STATE=__HIVE_DEFAULT_PARTITION__")
    assert folders == expected
    back = read_master(spark, path)
    assert back.columns == master.columns
    assert back.count() == master.count()


def test_exports_keep_rank_order(spark, data_root):
    tables = f"{data_root}/sf0.001"
    back = jobs.top_states_csv_from_tables(spark, tables).collect()
    direct = S.top_states_display(
        build_master(read_services_extract(spark, tables), read_enrollment_extract(spark, tables))
    ).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in direct]
    assert read_table(spark, tables, "provider_services").count() > 0
