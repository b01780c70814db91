"""Generated inputs: the number and text rules agree with a plain statement of
them; the distributed percentile rank, provider groups and duplicate
detection agree with brute-force computations; batch-by-batch merges equal
one merge of everything."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from carelens.functions.numbers import parse_double, parse_long
from carelens.functions.text import clean_code, trim_spaces
from carelens.operators.ranking import percentile_rank
from carelens.plans.estimates import shared_organization_groups
from carelens.plans.history import latest_by_key, upsert_latest_services
from carelens.plans.quality import duplicate_service_rows

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")

pieces = st.sampled_from(
    ["1", "0", "42", "007", ".", "-", "+", "e", "E", "5", " ", "\t", ",", "$", "NA", "x", " ", "9" * 20]
)
texts = st.one_of(st.none(), st.lists(pieces, max_size=6).map("".join))


def expected_double(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not DECIMAL.fullmatch(t):
        return None
    value = float(t)
    return value


def expected_long(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not INTEGER.fullmatch(t):
        return None
    value = int(t)
    return value if -(2**63) <= value < 2**63 else None


@settings(max_examples=40, deadline=None)
@given(st.lists(texts, min_size=1, max_size=30))
def test_rules_match_plain_statement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = df.select(
        parse_double("x").alias("d"), parse_long("x").alias("l"),
        trim_spaces("x").alias("t"), clean_code("x").alias("c"),
    ).collect()
    for v, row in zip(values, got):
        assert row["d"] == expected_double(v)
        assert row["l"] == expected_long(v)
        assert row["t"] == (None if v is None else v.strip(" "))
        assert row["c"] == (None if v is None else v.strip(" ").upper())


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(0, 6))),
        min_size=1,
        max_size=60,
    ),
    st.integers(1, 9),
)
def test_percentile_rank_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame([(g, None if v is None else float(v)) for g, v in rows], "g string, v double")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        got = sorted((r["g"], r["v"] is None, r["v"] or 0.0, r["pct_rank"]) for r in percentile_rank(df, ["g"], "v").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    expected = []
    for g, v in rows:
        peers = [w for h, w in rows if h == g]
        n = len(peers)
        before = sum(1 for w in peers if (w is None and v is not None) or (w is not None and v is not None and w < v))
        expected.append((g, v is None, float(v or 0), 0.0 if n == 1 else before / (n - 1)))
    assert len(got) == len(expected)
    for a, b in zip(got, sorted(expected)):
        assert a[:3] == b[:3] and abs(a[3] - b[3]) < 1e-12


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 25), st.sampled_from(["a", "B", "b", "c", "d", "e", "E", None, ""])),
                min_size=1, max_size=40))
def test_organization_groups_match_union_find(spark, links):
    df = spark.createDataFrame(list(links), "NPI bigint, ORGANIZATION_NAME string")
    got = {r[0]: (r[1], r[2]) for r in shared_organization_groups(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    first_of = {}
    for npi, org in links:
        if org:
            find(npi)
            key = org.lower()
            if key in first_of:
                a, b = find(first_of[key]), find(npi)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first_of[key] = npi
    groups = {}
    for npi in parent:
        groups.setdefault(find(npi), set()).add(npi)
    expected = {n: (min(m), len(m)) for m in groups.values() if len(m) > 1 for n in m}
    assert got == expected


_RAW_COLUMNS = (
    "Rndrng_NPI string, HCPCS_Cd string, Place_Of_Srvc string, data_year int, "
    "source_file string, loaded_at timestamp, Tot_Srvcs string"
)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["1", "2", None]), st.sampled_from(["A", None]),
                          st.sampled_from(["F", "O", None]), st.sampled_from(["5", "6", None])),
                min_size=1, max_size=40))
def test_duplicate_rows_match_plain_count(spark, values):
    when = dt.datetime(2024, 1, 1)
    rows = [(npi, code, place, 2023, "f.csv", when, srv) for npi, code, place, srv in values]
    df = spark.createDataFrame(rows, _RAW_COLUMNS)
    got = sorted(
        (
            (tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in r[:6]), r[6])
            for r in duplicate_service_rows(df).collect()
        ),
        key=repr,
    )
    counts = Counter(rows)
    expected = sorted(((r[:6], n) for r, n in counts.items() if n > 1), key=repr)
    assert got == expected


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.sampled_from(["A", "B"]), st.sampled_from(["F", None]),
                  st.integers(0, 4), st.integers(1, 5), st.integers(0, 2)),
        min_size=1, max_size=25,
    ),
    st.randoms(use_true_random=False),
)
def test_latest_rows_do_not_depend_on_batches(spark, lines, rnd):
    base = dt.datetime(2024, 1, 1)
    rows = [
        (npi, code, place, 2023, base + dt.timedelta(days=day), float(srv), 1.5, float(srv) * 1.5, f"d{batch}")
        for npi, code, place, day, srv, batch in lines
    ]
    schema = (
        "NPI bigint, HCPCS_CODE string, PLACE_OF_SERVICE string, data_year int, loaded_at timestamp, "
        "TOTAL_SERVICES double, AVG_MEDICARE_PAYMENT double, ESTIMATED_TOTAL_MEDICARE_PAYMENT double, "
        "source_file string"
    )
    whole = sorted(map(tuple, latest_by_key(spark.createDataFrame(rows, schema)).collect()), key=repr)
    target = tempfile.mkdtemp(prefix="run-")
    batches = sorted({r[-1] for r in rows})
    rnd.shuffle(batches)
    for b in batches:
        upsert_latest_services(spark, target, spark.createDataFrame([r for r in rows if r[-1] == b], schema))
    merged = upsert_latest_services(spark, target, spark.createDataFrame([], schema))
    assert sorted(map(tuple, merged.collect()), key=repr) == whole
