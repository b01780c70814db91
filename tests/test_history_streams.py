"""Upserts are order-independent and idempotent; streams survive restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from carelens.plans import history
from carelens.plans.cleaning import clean_enrollment, clean_services
from carelens.plans.master import build_master, enrollment_dimension
from carelens.sources import snapshots
from carelens.sources.extracts import enrollment_extract, read_table, services_extract
from carelens.sources.master_store import read_master
from carelens.streaming import services as services_stream
from carelens.streaming.enrollment import apply_extracts
from carelens.workspace import state_dir
from tests.rowdiff import diff


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_latest_rows_independent_of_delivery_order(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/sf0.001", "provider_services")
    deliveries = history.service_deliveries(raw)
    all_at_once = rows(history.upsert_latest_services(spark, f"{scratch}/a", deliveries))
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    for name in reversed(files):
        one = history.service_deliveries(raw.where(F.col("source_file") == name))
        history.upsert_latest_services(spark, f"{scratch}/b", one)
    one_by_one = rows(history.upsert_latest_services(spark, f"{scratch}/b", deliveries.limit(0)))
    assert diff(one_by_one, all_at_once) is None
    again = rows(history.upsert_latest_services(spark, f"{scratch}/a", deliveries))
    assert diff(again, all_at_once) is None


def test_deliveries_and_extracts_may_arrive_in_parts(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    lines = history.service_deliveries(read_table(spark, tables, "provider_services"))
    records = history.enrollment_records(read_table(spark, tables, "provider_enrollment"))
    even = F.col("NPI") % 2 == 0
    for merge, whole, given in (
        (history.upsert_latest_services, history.latest_by_key(lines), lines),
        (history.upsert_current_records, history.current_records(records), records),
    ):
        for versions in ((None, None), (1, 2)):
            target = f"{scratch}/{merge.__name__}{versions[0]}"
            merge(spark, target, given.where(even), version=versions[0])
            got = merge(spark, target, given.where(~even), version=versions[1])
            assert diff(rows(got), rows(whole.select(*got.columns))) is None


def test_registered_stream_goes_on_with_a_partitioned_table(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/sf0.001", "provider_services")
    table = f"{scratch}/tables/provider_services.parquet"
    raw.where("data_year <= 2021").write.partitionBy("data_year").parquet(table)
    services_stream.stream_specialty_totals(spark, f"{scratch}/tables").collect()
    raw.where("data_year > 2021").write.mode("append").partitionBy("data_year").parquet(table)
    got = rows(services_stream.stream_specialty_totals(spark, f"{scratch}/tables"))
    assert diff(got, rows(services_stream.stream_specialty_totals(spark, f"{data_root}/sf0.001"))) is None
    offsets = os.listdir(state_dir(spark, "stream_specialty_totals", f"{scratch}/tables", "checkpoint", "offsets"))
    assert len([name for name in offsets if name.isdigit()]) == 2


def test_replayed_batch_is_not_applied_twice(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/sf0.001", "provider_services")
    deliveries = history.service_deliveries(raw)
    first = rows(history.upsert_latest_services(spark, f"{scratch}/t", deliveries, version=1))
    replay = rows(history.upsert_latest_services(spark, f"{scratch}/t", deliveries, version=1))
    assert replay == first or diff(replay, first) is None


def test_older_extract_does_not_overwrite_newer(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/sf0.001", "provider_enrollment")
    records = history.enrollment_records(raw)
    expected = rows(history.current_records(records))
    dates = sorted(r[0] for r in records.select("extract_date").distinct().collect())
    for d in reversed(dates):
        history.upsert_current_records(spark, f"{scratch}/c", records.where(F.col("extract_date") == d))
    got = rows(history.upsert_current_records(spark, f"{scratch}/c", records.limit(0)))
    assert diff(got, expected) is None


def _land(spark, raw, landing, names):
    for name in names:
        raw.where(F.col("source_file") == name).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(landing, name.replace(".csv", ""))
        )


def test_stream_totals_restart_neither_skips_nor_repeats(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/sf0.001", "provider_services")
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    landing, target, checkpoint = (f"{scratch}/landing", f"{scratch}/out", f"{scratch}/chk")
    expected = rows(
        clean_services(services_extract(raw))
        .where(F.col("PROVIDER_SPECIALTY").isNotNull())
        .groupBy("PROVIDER_SPECIALTY")
        .agg(F.count(F.lit(1)), F.sum("TOTAL_SERVICES"), F.sum("ESTIMATED_TOTAL_MEDICARE_PAYMENT"))
    )

    def run():
        lines = services_stream.landing_stream(spark, f"{landing}/*", raw.schema, files_per_batch=2)
        services_stream.run_to_table(services_stream.specialty_totals(lines), target, checkpoint)
        return rows(spark.read.parquet(target))

    _land(spark, raw, landing, files[: len(files) // 2])
    run()
    _land(spark, raw, landing, files[len(files) // 2:])
    assert diff(run(), expected) is None
    assert diff(run(), expected) is None


def test_stream_master_append_restart_lands_each_line_once(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    raw = read_table(spark, tables, "provider_services")
    enrollment = read_table(spark, tables, "provider_enrollment")
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    landing = f"{scratch}/landing"
    dim = enrollment_dimension(clean_enrollment(enrollment_extract(enrollment)))

    def run():
        lines = services_stream.landing_stream(spark, f"{landing}/*", raw.schema, files_per_batch=3)
        services_stream.append_to_master(lines, dim, f"{scratch}/master", f"{scratch}/chk")

    _land(spark, raw, landing, files[:5])
    run()
    _land(spark, raw, landing, files[5:])
    run()
    run()
    got = rows(read_master(spark, f"{scratch}/master"))
    expected = rows(build_master(services_extract(raw), enrollment_extract(enrollment)))
    assert diff(got, expected) is None


def test_a_batch_adds_few_files_to_each_state(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/sf0.001", "provider_services")
    enrollment = read_table(spark, f"{data_root}/sf0.001", "provider_enrollment")
    dim = enrollment_dimension(clean_enrollment(enrollment_extract(enrollment)))
    raw.repartition(12).write.parquet(f"{scratch}/landing")
    lines = services_stream.landing_stream(spark, f"{scratch}/landing", raw.schema, files_per_batch=12)
    services_stream.append_to_master(lines, dim, f"{scratch}/master", f"{scratch}/chk", files_per_state=2)
    master = read_master(spark, f"{scratch}/master")
    written = master.select("PROVIDER_STATE", F.input_file_name().alias("file")).distinct()
    files = [r["count"] for r in written.groupBy("PROVIDER_STATE").count().collect()]
    assert len(files) > 10 and max(files) <= 2


def test_stream_enrollment_current_restart(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/sf0.001", "provider_enrollment")
    dates = sorted(r[0] for r in raw.select("extract_date").distinct().collect())
    landing = f"{scratch}/landing"
    # Newer extracts land first, older ones later.
    for i, d in enumerate(reversed(dates)):
        raw.where(F.col("extract_date") == d).coalesce(1).write.parquet(f"{landing}/e{i:02d}")
        if i == len(dates) // 2:
            stream = services_stream.landing_stream(spark, f"{landing}/*", raw.schema, 2)
            apply_extracts(spark, stream, f"{scratch}/target", f"{scratch}/chk")
    stream = services_stream.landing_stream(spark, f"{landing}/*", raw.schema, 2)
    apply_extracts(spark, stream, f"{scratch}/target", f"{scratch}/chk")
    got = rows(snapshots.read_current(spark, f"{scratch}/target", history.CURRENT_RECORD_SCHEMA))
    expected = rows(history.current_records(history.enrollment_records(raw)))
    assert diff(got, expected) is None


def test_load_months_are_utc_whatever_the_session_zone(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/sf0.001", "provider_services")
    expected = rows(
        raw.select(F.date_format(F.col("loaded_at"), "yyyy-MM").alias("m")).groupBy("m").count()
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        lines = services_stream.landing_stream(
            spark, f"{data_root}/sf0.001/provider_services.parque[t]", raw.schema
        )
        agg = services_stream.monthly_load_volume(lines, "America/Los_Angeles")
        services_stream.run_to_table(agg, f"{scratch}/out", f"{scratch}/chk")
        got = rows(
            spark.read.parquet(f"{scratch}/out").select(
                F.date_format("load_month", "yyyy-MM"), "raw_rows"
            )
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert sorted(got) == sorted(expected)


def test_stream_merges_an_extract_split_over_batches(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/sf0.001", "provider_enrollment")
    # One extract delivered as two files, in two batches.
    raw.where(F.col("ENRLMT_ID") < "I2").coalesce(1).write.parquet(f"{scratch}/landing/a")
    stream = services_stream.landing_stream(spark, f"{scratch}/landing/*", raw.schema, 1)
    apply_extracts(spark, stream, f"{scratch}/target", f"{scratch}/chk")
    raw.where(~(F.col("ENRLMT_ID") < "I2")).coalesce(1).write.parquet(f"{scratch}/landing/b")
    stream = services_stream.landing_stream(spark, f"{scratch}/landing/*", raw.schema, 1)
    apply_extracts(spark, stream, f"{scratch}/target", f"{scratch}/chk")
    got = rows(snapshots.read_current(spark, f"{scratch}/target", history.CURRENT_RECORD_SCHEMA))
    expected = rows(history.current_records(history.enrollment_records(raw)))
    assert diff(got, expected) is None
