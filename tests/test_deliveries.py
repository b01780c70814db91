"""Deliveries: lines set aside, and a master of current lines that is published whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelens.plans import deliveries
from carelens.plans.summaries import specialty_payments
from carelens.sources.extracts import read_table
from carelens.sources.master_store import read_master
from tests.rowdiff import diff


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_unreadable_lines_are_set_aside_as_delivered(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/odd", "provider_services")
    report = deliveries.audit_deliveries(raw, f"{scratch}/unreadable").collect()
    aside = spark.read.parquet(f"{scratch}/unreadable")
    assert aside.schema.fieldNames() == raw.columns
    counts = {r.source_file: r["count"] for r in aside.groupBy("source_file").count().collect()}
    assert counts and counts == {r.source_file: r.unreadable_rows for r in report if r.unreadable_rows}
    assert aside.exceptAll(raw).isEmpty()


def test_a_stop_between_outputs_leaves_the_last_complete_refresh(spark, data_root, scratch, monkeypatch):
    services, enrollment = (read_table(spark, f"{data_root}/sf0.001", f"provider_{n}") for n in ("services", "enrollment"))
    early, work = services.where("data_year < 2022"), f"{scratch}/current"
    assert deliveries.current_outputs(spark, work) is None
    first = rows(deliveries.refresh_current_master(spark, early, enrollment, work))
    complete = deliveries.current_outputs(spark, work)

    write, done = deliveries.write_table, []

    def stops(df, path):
        if path.endswith("state_utilization"):
            raise KeyboardInterrupt
        done.append(path)
        write(df, path)

    monkeypatch.setattr(deliveries, "write_table", stops)
    with pytest.raises(KeyboardInterrupt):
        deliveries.refresh_current_master(spark, services, enrollment, work)
    assert len(done) == 4 and deliveries.current_outputs(spark, work) == complete
    monkeypatch.setattr(deliveries, "write_table", write)

    # The rerun takes the place of the run that stopped.
    second = rows(deliveries.refresh_current_master(spark, services, enrollment, work))
    outputs = deliveries.current_outputs(spark, work)
    assert outputs != complete and len(second) > len(first) > 0
    master = read_master(spark, f"{outputs}/master")
    assert master.count() == sum(r[2] for r in second)
    assert diff(rows(spark.read.parquet(f"{outputs}/specialty_payments")), rows(specialty_payments(master))) is None


def test_copies_change_only_what_was_delivered(spark, data_root, scratch):
    services, enrollment = (read_table(spark, f"{data_root}/sf0.001", f"provider_{n}") for n in ("services", "enrollment"))
    columns = ["data_year", "current_rows", "current_payment"]
    once = deliveries.refresh_current_master(spark, services, enrollment, f"{scratch}/a").select(*columns)
    twice = services.union(services).orderBy(F.xxhash64("HCPCS_Cd", "loaded_at"))
    again = deliveries.refresh_current_master(spark, twice, enrollment, f"{scratch}/b").select(*columns)
    assert diff(rows(again), rows(once)) is None
