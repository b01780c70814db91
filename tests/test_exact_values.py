"""Values that must not change on their way: parsed text, bounds, exports, stored columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelens.functions.numbers import parse_double, parse_long
from carelens.plans.summaries import specialty_weighted_payment
from carelens.sources.exports import read_csv_export, write_csv_export
from carelens.sources.master_store import stored_as_declared


def test_a_final_line_break_is_no_part_of_a_number(spark):
    row = spark.createDataFrame([("1234567890\n", "1.5\n", " 7 ")], "a string, b string, c string")
    assert tuple(row.select(parse_long("a"), parse_double("b"), parse_long("c")).first()) == (None, None, 7)


def test_services_bound_is_exact(spark):
    # 25,000 rows of 0.4 services are 10,000 in total, but less as a sum of doubles.
    master = spark.range(25_000).select(
        F.lit("Cardiology").alias("PROVIDER_SPECIALTY"),
        F.lit(0.4).alias("TOTAL_SERVICES"),
        F.lit(1.0).alias("ESTIMATED_TOTAL_MEDICARE_PAYMENT"),
    )
    assert specialty_weighted_payment(master).count() == 1


def test_labels_survive_an_export(spark, scratch):
    labels = ["", "\ttab", " space ", "two\nlines", 'a "quote"', "a,b"]
    df = spark.createDataFrame([(t, 1.5 if t else None) for t in labels], "label string, value double")
    write_csv_export(df, f"{scratch}/e")
    got = [tuple(r) for r in read_csv_export(spark, f"{scratch}/e", df.schema).collect()]
    assert sorted(got, key=str) == sorted(map(tuple, df.collect()), key=str)


def test_a_value_too_large_for_the_export_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="does not fit"):
        write_csv_export(spark.createDataFrame([(1e30,)], "value double"), f"{scratch}/e")


def test_a_missing_stored_column_is_noticed(spark, data_root, scratch):
    from carelens.plans.master import master_from_tables
    from carelens.sources.master_store import write_master

    master = master_from_tables(spark, f"{data_root}/sf0.001", reuse=False)
    write_master(master, f"{scratch}/whole")
    assert stored_as_declared(spark, f"{scratch}/whole")
    spark.read.parquet(f"{scratch}/whole").drop("HCPCS_CODE").write.partitionBy("PROVIDER_STATE").parquet(f"{scratch}/part")
    assert not stored_as_declared(spark, f"{scratch}/part")
