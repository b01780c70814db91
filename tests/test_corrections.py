"""Repairs of numbers, what they add to payments, and payments as known month by month."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelens.functions.numbers import parse_double, parse_long
from carelens.plans import corrections
from carelens.plans.cleaning import clean_enrollment, clean_services
from carelens.plans.deliveries import refresh_current_master
from carelens.plans.master import enrollment_dimension, master_from_clean
from carelens.schema import SERVICE_COLUMNS
from carelens.sources.extracts import read_table
from tests.conftest import duck
from tests.rowdiff import diff


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query,reference",
    [
        (corrections.inconsistent_figures_from_tables, corrections.INCONSISTENT_FIGURES_SQL),
        (corrections.payment_completeness_from_tables, corrections.PAYMENT_COMPLETENESS_SQL),
    ],
)
def test_matches_reference_sql(spark, data_root, folder, query, reference):
    df, expected = query(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}").execute(reference)
    assert df.columns == [d[0] for d in expected.description]
    rows = [tuple(r) for r in df.collect()]
    assert rows and diff(rows, expected.fetchall()) is None


def test_numbers_are_repaired_only_if_their_digits_are_certain(spark):
    # Made-up figures.
    measures = {
        "$1,234.50": 1234.5, " $5 ": 5.0, "1,234,567": 1234567.0, "$-5": -5.0, "1,5": None, "-$5": None, "$$5": None,
        "1,2345": None, "1234,567": None, "1.5,000": None, "NA": None, "$": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(t,) for t in measures], "t string")
    found = rows.select("t", parse_double(corrections.repaired_measure(F.col("t")))).collect()
    assert dict(map(tuple, found)) == measures
    numbers = {"1234567890.0": 1234567890, " 12.0 ": 12, "12.00": None, "12.5": None, ".0": None, None: None}
    rows = spark.createDataFrame([(t,) for t in numbers], "t string")
    assert dict(map(tuple, rows.select("t", parse_long(corrections.repaired_npi(F.col("t")))).collect())) == numbers


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recovered_payments_fill_the_gap_to_the_corrected_table(spark, data_root, scratch, folder):
    raw, enrollment = (read_table(spark, f"{data_root}/{folder}", f"provider_{n}") for n in ("services", "enrollment"))
    repaired = corrections.repair_service_lines(raw, f"{scratch}/services")
    corrected, before = spark.read.parquet(f"{scratch}/services"), clean_services(raw)
    payment = F.coalesce(F.sum(corrections.PAYMENT), F.lit(0.0))
    gain = repaired.agg(F.coalesce(F.sum("recovered_payment"), F.lit(0.0))).first()[0]
    assert gain > 0
    assert corrected.agg(payment).first()[0] == pytest.approx(before.agg(payment).first()[0] + gain, rel=1e-9)
    # Lines without a repair are those of plain cleaning.
    untouched = corrected.where("not repaired").select(*SERVICE_COLUMNS)
    assert untouched.exceptAll(before).isEmpty()
    master = master_from_clean(corrected.select(*SERVICE_COLUMNS), enrollment_dimension(clean_enrollment(enrollment)))
    assert master.count() == corrected.count() >= before.count()


def test_the_last_month_has_the_current_lines(spark, data_root, scratch):
    services, enrollment = (read_table(spark, f"{data_root}/odd", f"provider_{n}") for n in ("services", "enrollment"))
    current = refresh_current_master(spark, services, enrollment, f"{scratch}/current")
    known = corrections.payment_completeness(services.union(services), "UTC")
    last = known.groupBy("data_year").agg(F.max_by(F.struct("known_lines", "known_payment"), "month").alias("l"))
    rows = [tuple(r) for r in last.select("data_year", "l.*").collect()]
    assert diff(rows, [(r.data_year, r.current_rows, r.current_payment) for r in current.collect()]) is None
