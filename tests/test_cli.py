"""The command line runs the refresh from CSV extracts and prints reports."""

from __future__ import annotations

import os

from carelens.__main__ import main
from tests.test_golden import ENROLLMENT_CSV, SERVICES_CSV


def test_refresh_from_csv_files(spark, scratch, capsys):
    services = os.path.join(scratch, "services.csv")
    enrollment = os.path.join(scratch, "enrollment.csv")
    with open(services, "w") as fh:
        fh.write(SERVICES_CSV)
    with open(enrollment, "w") as fh:
        fh.write(ENROLLMENT_CSV)
    out = os.path.join(scratch, "out")
    assert main(["refresh", "--services", services, "--enrollment", enrollment, "--out", out], spark) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert printed["master"] == "7"
    assert printed["specialty_payments"] == "4"
    assert os.path.isdir(os.path.join(out, "summaries", "top_states"))


def test_report(spark, data_root, capsys):
    assert main(["report", "state_utilization", "--tables", f"{data_root}/sf0.001", "--rows", "3"], spark) == 0
    assert "PROVIDER_STATE" in capsys.readouterr().out
