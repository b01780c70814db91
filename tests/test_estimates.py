"""Approximate reports meet their error bounds; provider groups match a brute force."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from carelens.operators.approx import approx_distinct
from carelens.plans import estimates
from carelens.plans.master import clean_enrollment_from_tables, master_from_tables


def test_approx_providers_within_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    master = master_from_tables(spark, tables)
    exact = dict(
        master.where(F.col("PROVIDER_SPECIALTY").isNotNull())
        .groupBy("PROVIDER_SPECIALTY")
        .agg(F.count_distinct("NPI"))
        .collect()
    )
    got = dict(estimates.approx_providers_by_specialty(master).collect())
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n <= 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_payment_quantiles_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.01"
    master = master_from_tables(spark, tables)
    values = defaultdict(list)
    for code, v in (
        master.where(F.col("HCPCS_CODE").isNotNull() & F.col("AVG_MEDICARE_PAYMENT").isNotNull())
        .select("HCPCS_CODE", "AVG_MEDICARE_PAYMENT")
        .collect()
    ):
        values[code].append(v)
    got = {r[0]: r for r in estimates.payment_quantiles_by_procedure(master).collect()}
    assert set(got) == set(values)
    for code, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[code][1] == n
        for q, idx in ((0.5, 2), (0.9, 3)):
            exact_rank = math.ceil(q * n)
            answer = got[code][idx]
            assert answer in vs
            ranks = [i + 1 for i, v in enumerate(vs) if v == answer]
            assert min(abs(r - exact_rank) for r in ranks) <= math.ceil(0.01 * n)


def test_heavy_procedures_bounds(spark, data_root):
    master = master_from_tables(spark, f"{data_root}/sf0.01")
    total = master.count()
    shares = {c: n / total for c, n in master.groupBy("HCPCS_CODE").count().collect() if c is not None}
    got = dict(estimates.approx_heavy_procedures(master).collect())
    for code, share in shares.items():
        if share >= 0.015:
            assert code in got
        if share < 0.005:
            assert code not in got
    for code, est in got.items():
        assert abs(est - shares[code]) <= 0.002


def _brute_force_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_org = defaultdict(list)
    for npi, org in pairs:
        by_org[org].append(npi)
        find(npi)
    for members in by_org.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(set)
    for npi in parent:
        comps[find(npi)].add(npi)
    out = {}
    for members in comps.values():
        if len(members) >= 2:
            for npi in members:
                out[npi] = (min(members), len(members))
    return out


def test_shared_organization_groups(spark, data_root):
    for folder in ("sf0.01", "odd"):
        enrollment = clean_enrollment_from_tables(spark, f"{data_root}/{folder}")
        pairs = [
            (r[0], r[1].lower())
            for r in enrollment.select("NPI", "ORGANIZATION_NAME").collect()
            if r[1] is not None and r[1] != ""
        ]
        expected = _brute_force_groups(pairs)
        got = {r[0]: (r[1], r[2]) for r in estimates.shared_organization_groups(enrollment).collect()}
        assert got == expected


def test_groups_follow_chains(spark):
    # Made-up links: 1-2 share "a", 2-3 share "B"/"b", 4 alone, 5-6 share "c".
    rows = [(1, "a"), (2, "A"), (2, "b"), (3, "B"), (4, "d"), (5, "c"), (6, "c"), (7, None), (8, "")]
    df = spark.createDataFrame(rows, "NPI bigint, ORGANIZATION_NAME string")
    got = sorted(tuple(r) for r in estimates.shared_organization_groups(df).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (5, 5, 2), (6, 5, 2)]


def test_approx_distinct_small_groups_exact_with_null_key(spark):
    rows = [(None, i % 7) for i in range(50)] + [("a", i) for i in range(3000)] + [("b", 1), ("b", 1)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = dict(approx_distinct(df, ["g"], "v", 0.01, 100, "n").collect())
    assert got[None] == 7 and got["b"] == 1
    assert abs(got["a"] - 3000) <= 150


def test_approx_distinct_reads_its_rows_once(spark):
    df = spark.createDataFrame([("a", None), ("b", 1), ("b", 2)], "g string, v long")
    counted = approx_distinct(df, ["g"], "v", name="n")
    assert dict(counted.collect()) == {"a": 0, "b": 2}
    assert counted._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
