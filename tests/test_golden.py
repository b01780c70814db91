"""Hand-checked results on a ten-line services file and an eight-line enrollment file.

The files are made up for the test: a few providers with padded, mixed-case
and missing values, a malformed NPI, a blank code and a provider without
enrollment. Expected values were worked out by hand.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from carelens.operators.audits import check_unique, match_rate
from carelens.plans import summaries as S
from carelens.plans.cleaning import clean_enrollment, clean_services
from carelens.plans.master import build_master, enrollment_dimension
from carelens.sources.extracts import (
    enrollment_extract,
    read_csv,
    services_extract,
)

SERVICES_CSV = """Rndrng_NPI,Rndrng_Prvdr_Type,Rndrng_Prvdr_State_Abrvtn,HCPCS_Cd,HCPCS_Desc,Place_Of_Srvc,Tot_Benes,Tot_Srvcs,Tot_Bene_Day_Srvcs,Avg_Sbmtd_Chrg,Avg_Mdcr_Alowd_Amt,Avg_Mdcr_Pymt_Amt,Avg_Mdcr_Stdzd_Amt
1," Cardiology "," ny ",00100,Visit,F,11,9000,12,200,150,10,90
1,Cardiology,NY,J0001,Drug,O,11,1000,12,200,150,100,90
2,Urology,CA,00100,Visit,O,11,9999,12,200,150,20,90
3,,TX,00100,"Visit, long",,11,2.5,12,200,150,0.402,90
4,Podiatry,,J0001,Drug,F,11,10000,12,200,150,,90
4,Podiatry,,00100,Visit,F,11,10000,12,200,150,4,90
5,Oncology,"  ","  ",,O,11,0,12,200,150,5,90
,Urology,CA,00100,Visit,O,11,1,12,200,150,1,90
2,Urology,CA,,Visit,O,11,1,12,200,150,1,90
abc,Urology,CA,00100,Visit,O,11,1,12,200,150,1,90
"""

ENROLLMENT_CSV = """NPI,ENROLLMENT_ORDER,PROVIDER_TYPE_DESC,STATE_CD,FIRST_NAME,MDL_NAME,LAST_NAME,ORG_NAME
1,E1,," ny",First1,,Last1,
1,E2,Type B,NJ,First1,M,Last1,
1,E3,Type A,NY,First1,,Last1,
2,E4,,NV,,,,"Clinic, LLC"
4,E5,Type A,FL,First4,,Last4,
5,E6,Type A,,First5,,Last5,
9,E7,Type C,WA,First9,,Last9,
,E8,Type C,WA,,,,
"""


@pytest.fixture()
def raw(spark, scratch):
    services_path = os.path.join(scratch, "services.csv")
    enrollment_path = os.path.join(scratch, "enrollment.csv")
    with open(services_path, "w") as fh:
        fh.write(SERVICES_CSV)
    with open(enrollment_path, "w") as fh:
        fh.write(ENROLLMENT_CSV)
    return (
        services_extract(read_csv(spark, services_path)),
        enrollment_extract(read_csv(spark, enrollment_path)),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning_counts(raw):
    services, enrollment = raw
    clean = clean_services(services)
    assert clean.count() == 7
    assert sorted(r[0] for r in rows(clean.select("NPI"))) == [1, 1, 2, 3, 4, 4, 5]
    assert clean.where("HCPCS_CODE = ''").count() == 1
    assert clean_enrollment(enrollment).count() == 7
    dim = enrollment_dimension(clean_enrollment(enrollment))
    assert dim.count() == 5
    assert rows(check_unique(dim, "NPI").select("is_unique")) == [(True,)]
    assert rows(check_unique(clean_enrollment(enrollment), "NPI").select("is_unique")) == [(False,)]


def test_dimension_mixes_records(raw):
    _, enrollment = raw
    dim = enrollment_dimension(clean_enrollment(enrollment)).where("NPI = 1").first()
    assert dim["ENROLLMENT_PROVIDER_TYPE"] in ("Type A", "Type B")
    assert dim["ENROLLMENT_STATE"] in ("NY", "NJ")
    assert dim["MIDDLE_NAME"] == "M"
    assert (
        dim["ENROLLMENT_RECORD_COUNT"],
        dim["DISTINCT_ENROLLMENT_TYPES"],
        dim["DISTINCT_ENROLLMENT_STATES"],
    ) == (3, 2, 2)


def test_master_and_audits(raw):
    master = build_master(*raw)
    assert len(master.columns) == 25
    assert master.count() == 7
    assert master.where("NPI = 9").count() == 0
    rate = match_rate(master, "ENROLLMENT_PROVIDER_TYPE").first()
    assert (rate["matched_rows"], rate["unmatched_rows"], rate["match_rate_pct"]) == (5, 2, 71.43)
    labels = dict(rows(master.groupBy("STATE_MATCH").count()))
    assert labels["NO_ENROLLMENT_MATCH"] == 2
    assert sum(labels.values()) == 7
    # A blank billed state is NULL in the master, after labelling.
    assert master.where("NPI = 5").first()["PROVIDER_STATE"] is None


def test_specialty_payments(raw):
    got = rows(S.specialty_payments(build_master(*raw)))
    assert got == [
        ("Urology", 199980.0, 9999.0, 1, 20.0),
        ("Cardiology", 190000.0, 10000.0, 1, 55.0),
        ("Podiatry", 40000.0, 20000.0, 1, 4.0),
        ("Oncology", 0.0, 0.0, 1, 5.0),
    ]


def test_procedure_payments(raw):
    got = rows(S.procedure_payments(build_master(*raw)))
    assert [r[:2] for r in got] == [
        ("00100", "Visit"), ("J0001", "Drug"), ("00100", "Visit, long"), ("", None)
    ]
    assert got[0][2:5] == (329980.0, 28999.0, 3)
    assert got[0][5] == pytest.approx(34 / 3)
    assert got[2][2] == pytest.approx(1.005)


def test_state_utilization(raw):
    got = rows(S.state_utilization(build_master(*raw)))
    assert [r[0] for r in got] == ["NY", "CA", "TX"]
    assert got[0][1:] == (10000.0, 22.0, 190000.0, 1)


def test_provider_types_laws(raw):
    master = build_master(*raw)
    got = rows(S.provider_type_volume(master))
    matched = master.where(F.col("ENROLLMENT_PROVIDER_TYPE").isNotNull()).agg(
        F.sum("TOTAL_SERVICES")
    ).first()[0]
    assert sum(r[1] for r in got) == matched
    assert {r[0] for r in got} <= {"Type A", "Type B"}


def test_weighted_payment_threshold(raw):
    got = rows(S.specialty_weighted_payment(build_master(*raw)))
    assert got == [("Cardiology", 10000.0, 19.0), ("Podiatry", 20000.0, 2.0)]


def test_provider_payments_order(raw):
    got = rows(S.provider_payments(build_master(*raw)))
    assert [r[0] for r in got] == [2, 1, 4, 3, 5]


def test_place_of_service(raw):
    got = rows(S.place_of_service(build_master(*raw)))
    assert [r[0] for r in got] == ["F", "O", None]
    assert got[0][1:] == (29000.0, 130000.0, 7.0)
    assert got[1][3] == pytest.approx(125 / 3)


def test_display_rounding_is_half_up_on_exact_sums(raw):
    master = build_master(*raw)
    top = rows(S.top_states_display(master))
    assert top[2] == ("TX", 3.0, 11.0, 1.01, 1)
    chart = rows(S.chart_series(master).where("series = 'procedure_payment'"))
    assert [r[1] for r in chart] == [1, 2, 3, 4]
    assert [r[3] for r in chart] == [0.0, 1.01, 100000.0, 329980.0]
