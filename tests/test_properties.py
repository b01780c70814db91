"""Results do not depend on partitioning or row order; totals add up; empty input works."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelens.functions.numbers import parse_double, parse_long
from carelens.functions.text import trim_spaces
from carelens.operators.audits import match_rate
from carelens.operators.ranking import top_k
from carelens.plans import summaries as S
from carelens.plans.cleaning import clean_enrollment
from carelens.plans.master import build_master, enrollment_dimension
from carelens.sources.extracts import (
    enrollment_extract,
    read_enrollment_extract,
    read_services_extract,
    read_table,
)
from tests.rowdiff import diff


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_summaries_ignore_partitioning(spark, data_root):
    tables = f"{data_root}/odd"
    services, enrollment = read_services_extract(spark, tables), read_enrollment_extract(spark, tables)
    base = build_master(services, enrollment)
    shuffled = build_master(
        services.repartition(7).orderBy(F.rand(3)), enrollment.repartition(5).orderBy(F.rand(5))
    )
    for report in (S.specialty_payments, S.provider_payments, S.place_of_service, S.chart_series):
        assert diff(rows(report(shuffled)), rows(report(base))) is None


def test_dimension_choice_is_stable(spark, data_root):
    raw = read_table(spark, f"{data_root}/odd", "provider_enrollment")
    a = enrollment_dimension(clean_enrollment(enrollment_extract(raw)))
    b = enrollment_dimension(clean_enrollment(enrollment_extract(raw.repartition(9).orderBy(F.rand(1)))))
    assert diff(rows(a), rows(b)) is None


def test_group_totals_equal_master_totals(spark, data_root):
    tables = f"{data_root}/sf0.001"
    master = build_master(read_services_extract(spark, tables), read_enrollment_extract(spark, tables))
    whole = master.agg(F.sum("TOTAL_SERVICES"), F.sum("ESTIMATED_TOTAL_MEDICARE_PAYMENT")).first()
    for report in (S.provider_payments, S.place_of_service):
        sums = report(master).agg(F.sum("TOTAL_SERVICES"), F.sum("ESTIMATED_MEDICARE_PAYMENT")).first()
        assert abs(sums[0] - whole[0]) < 1e-6 * abs(whole[0])
        assert abs(sums[1] - whole[1]) < 1e-6 * abs(whole[1])


def test_empty_input(spark, data_root):
    tables = f"{data_root}/sf0.001"
    services = read_services_extract(spark, tables).limit(0)
    enrollment = read_enrollment_extract(spark, tables).limit(0)
    master = build_master(services, enrollment)
    assert master.count() == 0
    assert rows(match_rate(master, "ENROLLMENT_PROVIDER_TYPE")) == [(0, 0, None)]
    assert rows(S.specialty_payments(master)) == []
    assert rows(S.top_specialties_display(master)) == []


def test_top_k_tie_is_broken_by_key(spark):
    df = spark.createDataFrame(
        [("b", 5.0), ("a", 5.0), ("c", None), ("d", 7.0)], "k string, v double"
    )
    assert rows(top_k(df, "v", 3, ["k"])) == [("d", 7.0), ("a", 5.0), ("b", 5.0)]


def test_number_rules(spark):
    # Made-up raw values, including malformed ones.
    values = [" 12 ", "1,234", "$5", "NA", "", "1.2000E+01", "-3.", ".5", "\t5", "5d", "NaN", None]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(parse_double("x")).collect()]
    assert got == [12.0, None, None, None, None, 12.0, -3.0, 0.5, None, None, None, None]
    ids = ["1234567890", " 42 ", "N/A", "123.0", "+7", "99999999999999999999", "0x10"]
    df = spark.createDataFrame([(v,) for v in ids], "x string")
    assert [r[0] for r in df.select(parse_long("x")).collect()] == [
        1234567890, 42, None, None, 7, None, None
    ]


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([(" a ",), ("\ta\t",), (" a",), ("  ",)], "x string")
    assert [r[0] for r in df.select(trim_spaces("x")).collect()] == ["a", "\ta\t", " a", ""]
