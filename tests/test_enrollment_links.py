"""Enrollment known when lines were loaded, and matches by name."""

from __future__ import annotations

from datetime import date, datetime

from carelens.plans.enrollment_links import enrollment_in_force, suggested_matches
from carelens.schema import ENROLLMENT_COLUMNS, SERVICE_COLUMNS


def services(spark, rows: list[tuple], more: str):
    """Clean lines with NPI, state and further columns; all other columns are NULL."""
    df = spark.createDataFrame(rows, f"NPI bigint, PROVIDER_STATE string, {more}")
    return df.selectExpr("*", *[f"CAST(NULL AS string) AS {c}" for c in SERVICE_COLUMNS if c not in df.columns])


def enrolled(spark, rows: list[tuple], columns: str):
    df = spark.createDataFrame(rows, columns)
    return df.selectExpr("*", *[f"CAST(NULL AS string) AS {c}" for c in ENROLLMENT_COLUMNS if c not in df.columns])


def test_only_what_was_known_counts(spark):
    lines = [(1, s, 2023, datetime(2023, m, d, 23)) for s, m, d in [("NY", 3, 31), ("NY", 4, 1), ("TX", 4, 2), (None, 9, 1)]]
    lines += [(2, "NY", 2023, datetime(2023, 5, 1)), (2, "NY", 2023, datetime(2023, 5, 1))]
    lines = services(spark, lines, "data_year int, loaded_at timestamp")
    extracts = [(1, "NY", date(2023, 4, 1)), (1, "CA", date(2023, 4, 1)), (1, "CA", date(2023, 4, 1)), (1, None, date(2023, 7, 1))]
    schema = "NPI bigint, ENROLLMENT_STATE string, extract_date date"

    def found(known):
        rows = enrollment_in_force(lines, enrolled(spark, known, schema), "UTC").collect()
        return sorted((r.NPI, r.loaded_at, r.extract_date, r.enrolled_states, r.state_match) for r in rows if r.loaded_at.month < 9)

    before = found(extracts)
    assert [r[2:] for r in before] == [
        (None, 0, "NO_ENROLLMENT_MATCH"), (date(2023, 4, 1), 2, "MATCH"), (date(2023, 4, 1), 2, "DIFFERENT"),
        (None, 0, "NO_ENROLLMENT_MATCH"), (None, 0, "NO_ENROLLMENT_MATCH"),
    ]
    assert found([*extracts, (1, "TX", date(2023, 8, 1)), (2, "NY", date(2023, 6, 1))]) == before


def test_candidates_by_name_and_state(spark):
    # Names made up for the test; many providers share one name and have a second one each or in common.
    names = "Rndrng_Prvdr_Ent_Cd string, Rndrng_Prvdr_Last_Org_Name string, Rndrng_Prvdr_First_Name string"
    lines = [(i, "NY", "I", " Smith", "ann ") for i in range(100, 140)] + [(i, "TX", "I", "Smith", "Ann") for i in range(120, 140)]
    lines += [(1, "NY", "O", "Clinic", None), (2, "NY", "I", "Clinic", None), (3, None, "O", "Clinic", None), (900, "NY", "I", "Smith", "Ann")]
    known = [(900 + i, "NY", "SMITH", "Ann", None) for i in range(30)] + [(929, "TX", "Smith", "ANN", None), (990, "TX", "Smith", "Ann", None)]
    known += [(950, "NY", None, None, "CLINIC"), (950, "NY", None, None, "Clinic"), (951, "CA", None, None, "Clinic")]
    columns = "NPI bigint, ENROLLMENT_STATE string, LAST_NAME string, FIRST_NAME string, ORGANIZATION_NAME string"
    found = suggested_matches(services(spark, lines, names), enrolled(spark, known, columns)).collect()
    assert {r.NPI: (r.candidates, r.suggested_npi) for r in found} == (
        dict.fromkeys(range(100, 120), (30, None)) | dict.fromkeys(range(120, 140), (31, None)) | {1: (1, 950), 2: (0, None), 3: (0, None)}
    )
    assert len(found) == 43
