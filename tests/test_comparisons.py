"""Comparison reports against values worked out by hand."""

from __future__ import annotations

import pytest

from carelens.plans import comparisons as C

MASTER = (
    "NPI long, PROVIDER_SPECIALTY string, PROVIDER_STATE string, HCPCS_CODE string, PLACE_OF_SERVICE string, "
    "TOTAL_SERVICES double, TOTAL_BENEFICIARIES double, ESTIMATED_TOTAL_MEDICARE_PAYMENT double"
)
YEARLY = (
    "NPI long, PROVIDER_SPECIALTY string, data_year int, HCPCS_CODE string, "
    "TOTAL_SERVICES double, ESTIMATED_TOTAL_MEDICARE_PAYMENT double"
)


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_states_with_equal_cost_share_a_rank(spark):
    lines = [
        (1, "A", "CA", "x", "O", 1.0, 2.0, 10.0),
        (1, "A", "NY", "x", "O", 1.0, 4.0, 20.0),
        (1, "A", "TX", "x", "O", 1.0, 10.0, 10.0),
        (1, "A", "TX", "x", "O", 1.0, 10.0, None),
        (1, "A", "ZZ", "x", "O", 1.0, 0.0, 10.0),
        (1, "A", None, "x", "O", 1.0, 1.0, 99.0),
    ]
    found = C.state_payment_per_beneficiary(spark.createDataFrame(lines, MASTER))
    assert _rows(found, "PROVIDER_STATE") == [
        ("CA", 10.0, 2.0, 5.0, 1),
        ("NY", 20.0, 4.0, 5.0, 1),
        ("TX", 10.0, 20.0, 0.5, 3),
        ("ZZ", 10.0, 0.0, None, None),
    ]


def test_price_index_compares_the_same_services(spark):
    lines = [
        (1, "A", "CA", "x", None, 1.0, 1.0, 30.0),
        (1, "A", "NY", "x", None, 1.0, 1.0, 10.0),
        (1, "A", "NY", "y", "O", 2.0, 1.0, 8.0),
        (1, "A", "TX", "z", "O", 0.0, 1.0, 0.0),
    ]
    found = _rows(C.state_price_index(spark.createDataFrame(lines, MASTER)), "PROVIDER_STATE")
    assert found == [("CA", 30.0, 20.0, 1.5), ("NY", 18.0, 28.0, pytest.approx(18 / 28))]


def test_breadth_quartiles_are_breadths_that_occur(spark):
    lines = [
        (npi, "A", "CA", f"c{code}", "O", 1.0, 1.0, 1.0)
        for npi, breadth in enumerate([1, 2, 2, 7])
        for code in [*range(breadth), 0]
    ]
    found = C.provider_code_breadth(spark.createDataFrame(lines, MASTER))
    assert _rows(found, "PROVIDER_SPECIALTY") == [("A", 4, 1, 1, 2, 2, 7)]


def test_turnover_covers_gaps_and_years_after_the_last(spark):
    lines = [
        (1, "A", 2018, "x", 1.0, 1.0),
        (1, "A", 2018, "y", 1.0, 1.0),
        (2, "A", 2018, "x", 1.0, 1.0),
        (2, "A", 2019, "x", 1.0, 1.0),
        (1, "A", 2021, "x", 1.0, 1.0),
        (3, None, 2022, "x", 1.0, 1.0),
    ]
    found = C.provider_turnover(spark.createDataFrame(lines, YEARLY))
    assert found.columns[2:] == ["active", "first_time", "continuing", "returning", "stopped"]
    assert _rows(found, "data_year") == [
        ("A", 2018, 2, 2, 0, 0, 0),
        ("A", 2019, 1, 0, 1, 0, 1),
        ("A", 2020, 0, 0, 0, 0, 1),
        ("A", 2021, 1, 0, 0, 1, 0),
        ("A", 2022, 0, 0, 0, 0, 1),
    ]


def test_drivers_add_up_to_the_change(spark):
    lines = [
        (1, "A", 2020, "kept", 10.0, 100.0),
        (1, "A", 2020, "dropped", 1.0, 7.0),
        (1, "A", 2021, "kept", 20.0, 300.0),
        (1, "A", 2021, "added", 1.0, 5.0),
        (1, "A", 2023, "kept", 1.0, 1.0),
        (1, "B", 2021, "kept", 1.0, 1.0),
    ]
    found = C.payment_change_drivers(spark.createDataFrame(lines, YEARLY))
    assert _rows(found, "data_year") == [("A", 2021, 305.0, 107.0, 100.0, 100.0, 5.0, -7.0)]
