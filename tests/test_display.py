"""Summaries for display against exact fractions, and figures of any size."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from carelens.plans import display, summaries
from carelens.plans.display import display_provider_types, display_summaries
from carelens.plans.master import master_from_tables

# Summary: group columns, measure of rank.
GROUPS = {
    "specialty_payments": (("PROVIDER_SPECIALTY",), "payment"),
    "procedure_payments": (("HCPCS_CODE", "HCPCS_DESCRIPTION"), "payment"),
    "state_utilization": (("PROVIDER_STATE",), "services"),
    "specialty_weighted_payment": (("PROVIDER_SPECIALTY",), "weighted"),
    "provider_payments": (("NPI", "PROVIDER_STATE"), "payment"),
    "place_of_service": (("PLACE_OF_SERVICE",), "services"),
}
FIGURES = {
    "ESTIMATED_MEDICARE_PAYMENT": ("payment", 2),
    "TOTAL_SERVICES": ("services", 0),
    "AVERAGE_PAYMENT_PER_SERVICE": ("mean", 2),
    "WEIGHTED_AVERAGE_PAYMENT_PER_SERVICE": ("weighted", 2),
}


def exact(value: float | None) -> Fraction | None:
    return None if value is None else Fraction(Decimal(repr(value)))


def half_up(value: Fraction | None, scale: int) -> float | None:
    if value is None:
        return None
    size = int(abs(value) * 10**scale + Fraction(1, 2))
    return float(Decimal(size if value >= 0 else -size).scaleb(-scale))


def add(values) -> Fraction | None:
    known = [v for v in values if v is not None]
    return sum(known, Fraction(0)) if known else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_places_and_figures(spark, data_root, folder):
    master = master_from_tables(spark, f"{data_root}/{folder}").cache()
    lines = master.collect()
    found = defaultdict(list)
    for r in display_summaries(master).collect():
        found[r.summary].append(r)
    assert found.keys() == GROUPS.keys()
    for name, (keys, measure) in GROUPS.items():
        groups = defaultdict(list)
        for r in lines:
            if r[keys[0]] is not None or name == "place_of_service":
                groups[tuple(r[k] for k in keys)].append((exact(r.TOTAL_SERVICES), exact(r.AVG_MEDICARE_PAYMENT)))
        totals = {}
        for key, values in groups.items():
            services, rates = add(s for s, _ in values), [p for _, p in values if p is not None]
            payment = add(s * p for s, p in values if s is not None and p is not None)
            totals[key] = {
                "services": services,
                "payment": payment,
                "mean": add(rates) / len(rates) if rates else None,
                "weighted": payment / services if payment is not None and services else None,
            }
        if name == "specialty_weighted_payment":
            totals = {k: t for k, t in totals.items() if (t["services"] or 0) >= 10_000}

        def place(key):
            value = totals[key][measure]
            return (value is None, -(value or 0), *[(k is None, k or 0 if isinstance(k, int) else k or "") for k in key])

        rows = sorted(found[name], key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(1, len(totals) + 1))
        for r, key in zip(rows, sorted(totals, key=place)):
            assert (r.item, r.detail) == (None if key[0] is None else str(key[0]), key[1] if len(key) > 1 else None)
            for column, (figure, scale) in FIGURES.items():
                if r[column] is not None:
                    assert r[column] == half_up(totals[key][figure], scale), (name, key, column)
    types = display_provider_types(master)
    assert types.count() == master.select("ENROLLMENT_PROVIDER_TYPE").dropna().distinct().count()
    master.unpersist()


def test_large_figures_stay(spark, data_root):
    # Service counts far beyond what the decimals hold, made up for the test.
    master = master_from_tables(spark, f"{data_root}/sf0.001")
    large = F.when(F.col("PROVIDER_SPECIALTY") == "Cardiology", F.lit(2e18)).otherwise(F.col("TOTAL_SERVICES"))
    master = master.withColumn("TOTAL_SERVICES", large).withColumn(
        "ESTIMATED_TOTAL_MEDICARE_PAYMENT", large * F.col("AVG_MEDICARE_PAYMENT")
    )
    top = summaries.top_specialties_display(master).first()
    assert top.PROVIDER_SPECIALTY == "Cardiology" and top.TOTAL_SERVICES >= 2e18
    chart = summaries.chart_series(master).where("series = 'specialty_payment'").orderBy(F.desc("position")).first()
    assert chart.label == "Cardiology" and chart.value == pytest.approx(top.ESTIMATED_MEDICARE_PAYMENT)
    assert "Cardiology" in {r[0] for r in summaries.specialty_weighted_payment(master).collect()}
    assert display_summaries(master).where("summary = 'specialty_payments'").orderBy("position").first().item == "Cardiology"


def test_names_are_not_held_per_line(spark, data_root):
    master = master_from_tables(spark, f"{data_root}/sf0.001")
    providers = next(s for s in display._SUMMARIES if s.names)
    plan = display._groups(master, providers)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Aggregate\(keys=\[(.*?)\]", plan)
    assert any("HCPCS_CODE" in k for k in keys)
    assert not any("HCPCS_CODE" in k and "LAST_NAME" in k for k in keys)
