"""Reports without reference SQL, checked against brute-force computations."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from carelens.operators.ranking import percentile_rank
from carelens.plans import analyses, inspection, jobs
from carelens.plans.master import master_from_tables
from carelens.sources.extracts import read_table


def test_anomaly_scores_match_brute_force(spark, data_root):
    master = master_from_tables(spark, f"{data_root}/sf0.01")
    got = analyses.billing_anomaly_scores(master).toPandas()
    lines = (
        master.where(F.col("PROVIDER_SPECIALTY").isNotNull() & F.col("PROVIDER_STATE").isNotNull())
        .select("NPI", "PROVIDER_SPECIALTY", "PROVIDER_STATE", "TOTAL_SERVICES",
                "ESTIMATED_TOTAL_MEDICARE_PAYMENT")
        .toPandas()
    )
    key = ["PROVIDER_SPECIALTY", "PROVIDER_STATE", "NPI"]
    both = lines.dropna(subset=["TOTAL_SERVICES", "ESTIMATED_TOTAL_MEDICARE_PAYMENT"])
    rate = (
        both.groupby(key)["ESTIMATED_TOTAL_MEDICARE_PAYMENT"].sum()
        / both.groupby(key)["TOTAL_SERVICES"].sum()
    ).rename("rate")
    services = lines.groupby(key)["TOTAL_SERVICES"].sum(min_count=1).rename("services")
    per = pd.concat([services, rate], axis=1).reset_index()
    per["lr"] = per["rate"].clip(lower=0).map(math.log1p)
    per["lv"] = per["services"].clip(lower=0).map(math.log1p)
    peer = ["PROVIDER_SPECIALTY", "PROVIDER_STATE"]
    g = per.groupby(peer)
    per["peers"] = g["NPI"].transform("count")
    per["zr"] = (per["lr"] - g["lr"].transform("mean")) / g["lr"].transform(lambda s: s.std(ddof=0))
    per["zv"] = (per["lv"] - g["lv"].transform("mean")) / g["lv"].transform(lambda s: s.std(ddof=0))
    merged = got.merge(per, on=key, how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["peers_x"] == merged["peers_y"]).all()
    big = merged[merged["zr"].notna() & merged["zv"].notna()
                 & merged["zr"].abs().lt(1e300) & merged["zv"].abs().lt(1e300)]
    expected = big[["zr", "zv"]].clip(lower=0).max(axis=1)
    assert ((big["anomaly_score"] - expected).abs() < 1e-6).all()
    scores = got["anomaly_score"].tolist()
    present = [s for s in scores if s == s and s is not None]
    assert present == sorted(present, reverse=True)


def test_percentile_rank_splits_large_groups(spark):
    # One group holds most rows, with ties; many partitions split it.
    rows = [("big", float(i % 97)) for i in range(3000)] + [("small", 1.0), ("one", None)]
    rows += [("big", None)] * 5
    df = spark.createDataFrame(rows, "g string, v double")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        got = percentile_rank(df, ["g"], "v").toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g, part in pdf.groupby("g"):
        n = len(part)
        vals = part["v"].tolist()
        for v in set(vals):
            if v != v or v is None:
                before = 0
                mine = got[(got.g == g) & got.v.isna()]
            else:
                before = sum(1 for x in vals if x != x or x is None) + sum(
                    1 for x in vals if x == x and x is not None and x < v
                )
                mine = got[(got.g == g) & (got.v == v)]
            expected = 0.0 if n == 1 else before / (n - 1)
            assert (mine.pct_rank - expected).abs().max() < 1e-12


def test_profile_raw_extracts_agrees_with_parts(spark, data_root):
    tables = f"{data_root}/odd"
    prof = jobs.profile_raw_extracts_from_tables(spark, tables).toPandas()
    nulls = inspection.null_counts_services(spark, tables).first().asDict()
    svc = prof[prof.table_name == "provider_services"].set_index("column_name")
    assert svc["null_count"].to_dict() == nulls
    assert svc.loc["data_year", "data_type"] == "int"
    assert svc.loc["loaded_at", "data_type"] == "timestamp"
    assert list(svc["position"]) == list(range(1, 24))
    keys = dict(inspection.distinct_key_count(spark, tables).collect())
    dups = dict(inspection.duplicate_key_count(spark, tables).collect())
    for name in ("provider_services", "provider_enrollment"):
        part = prof[prof.table_name == name]
        assert set(part["distinct_npi"]) == {keys[name]}
        assert set(part["duplicated_npi"]) == {dups[name]}
        assert set(part["row_count"]) == {read_table(spark, tables, name).count()}


def test_schema_report_and_preview(spark, data_root):
    tables = f"{data_root}/sf0.001"
    report = inspection.schema_report(spark, tables).collect()
    assert len(report) == 23 + 12
    assert report[0]["column_name"] == "Rndrng_NPI" and report[0]["position"] == 1
    preview = inspection.preview_rows(spark, tables).collect()
    master = jobs.build_master_from_tables(spark, tables)
    assert len(preview) == 10 and len(preview[0]) == 25
    master_rows = [tuple(r) for r in master.collect()]
    for r in preview:
        assert tuple(r) in master_rows


def test_refresh_twice_gives_same_outputs(spark, data_root):
    tables = f"{data_root}/sf0.001"
    first = sorted(tuple(r) for r in jobs.refresh_all_from_tables(spark, tables).collect())
    second = sorted(tuple(r) for r in jobs.refresh_all_from_tables(spark, tables).collect())
    assert first == second
    assert dict(first)["master"] == jobs.build_master_from_tables(spark, tables).count()


def test_preview_of_chosen_columns_of_an_extract(spark, data_root):
    columns = ["Rndrng_NPI", "HCPCS_Cd"]
    found = inspection.preview_rows(spark, f"{data_root}/sf0.001", 3, columns, "provider_services")
    assert found.columns == columns and found.count() == 3
