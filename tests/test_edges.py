"""Edge cases of reading and joining: quoting, odd names, padding, hot keys."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from carelens.operators.joins import enrich
from carelens.plans import summaries as S
from carelens.plans.cleaning import clean_services
from carelens.plans.master import build_master
from carelens.sources.extracts import read_csv, select_fields
from tests.rowdiff import diff


def test_csv_doubled_quotes_dotted_names_and_padding(spark, scratch):
    path = os.path.join(scratch, "x.csv")
    # Made-up rows: a doubled quote inside a quoted field, a tab and a
    # no-break space as padding, and a header name containing a dot.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('code,desc.text,extra\n')
        fh.write('A1,"Say ""hi"", twice",1\n')
        fh.write('\tA2\t," spaced ",2\n')
        fh.write(' A3,,3\n')
    df = select_fields(read_csv(spark, path), ["code", "desc.text"])
    rows = [tuple(r) for r in df.collect()]
    assert rows == [("A1", 'Say "hi", twice'), ("\tA2\t", " spaced "), (" A3", None)]
    trimmed = [r[0] for r in df.select(F.trim(F.col("code"))).collect()]
    assert trimmed == ["A1", "\tA2\t", " A3"]


def _skewed_extracts(spark):
    # Made-up extracts: provider 1000000001 bills a third of all lines, and
    # code 00001 appears on half of them.
    lines = []
    for i in range(3000):
        npi = "1000000001" if i % 3 == 0 else str(1000000002 + i % 97)
        code = "00001" if i % 2 == 0 else f"{i % 50:05d}"
        lines.append((npi, f"Spec{i % 7}", ["NY", "ca ", " TX"][i % 3], code, f"Desc {code}",
                      "F" if i % 5 else "O", "11", str(i % 40 + 1), "12", "100.5", "80", f"{i % 9}.25", "60"))
    services = spark.createDataFrame(
        lines,
        "Rndrng_NPI string, Rndrng_Prvdr_Type string, Rndrng_Prvdr_State_Abrvtn string, HCPCS_Cd string, "
        "HCPCS_Desc string, Place_Of_Srvc string, Tot_Benes string, Tot_Srvcs string, "
        "Tot_Bene_Day_Srvcs string, Avg_Sbmtd_Chrg string, Avg_Mdcr_Alowd_Amt string, "
        "Avg_Mdcr_Pymt_Amt string, Avg_Mdcr_Stdzd_Amt string",
    )
    records = [(str(1000000001 + i % 60), f"Type{i % 4}", ["NY", "CA"][i % 2], "F", None, "L", None)
               for i in range(400)]
    enrollment = spark.createDataFrame(
        records,
        "NPI string, PROVIDER_TYPE_DESC string, STATE_CD string, FIRST_NAME string, "
        "MDL_NAME string, LAST_NAME string, ORG_NAME string",
    )
    return services, enrollment


def test_hot_provider_same_result_with_and_without_broadcast(spark):
    services, enrollment = _skewed_extracts(spark)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
        merged = build_master(services.repartition(8), enrollment, broadcast=False)
        plan = merged._jdf.queryExecution().executedPlan().toString()
        merge_rows = [tuple(r) for r in merged.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    broadcast_rows = [tuple(r) for r in build_master(services, enrollment, broadcast=True).collect()]
    assert len(merge_rows) == 3000
    assert diff(merge_rows, broadcast_rows) is None


def test_hot_code_summaries_exact(spark):
    services, enrollment = _skewed_extracts(spark)
    master = build_master(services, enrollment)
    got = {r[0]: r for r in S.procedure_payments(master).collect()}
    clean = clean_services(services).where(F.col("HCPCS_CODE") == "00001")
    expected = clean.agg(F.sum("ESTIMATED_TOTAL_MEDICARE_PAYMENT"), F.count_distinct("NPI")).first()
    assert abs(got["00001"][2] - expected[0]) < 1e-6
    assert got["00001"][4] == expected[1]


def test_enrich_keeps_unmatched_rows_once(spark):
    fact = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k bigint, v string")
    dim = spark.createDataFrame([(1, "x"), (3, "y")], "k bigint, w string")
    rows = [tuple(r) for r in enrich(fact, dim, "k").collect()]
    expected = [(1, "a", "x"), (1, "b", "x"), (2, "c", None), (None, "d", None)]
    assert diff(rows, expected) is None
