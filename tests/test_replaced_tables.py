"""What jobs carry from run to run: added files continue it, replaced ones begin it anew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelens.plans import history
from carelens.sources.extracts import read_table
from carelens.streaming import enrollment as enrollment_stream
from carelens.streaming import services as services_stream
from tests.rowdiff import diff

JOBS = [
    history.latest_service_rows_from_tables,
    history.enrollment_current_records_from_tables,
    services_stream.stream_specialty_totals,
    services_stream.stream_monthly_load_volume,
    services_stream.stream_late_lines_by_year,
    services_stream.stream_master_append,
    enrollment_stream.stream_enrollment_current,
]


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_replaced_tables_leave_nothing_behind(spark, data_root, scratch, job):
    raw = {name: read_table(spark, f"{data_root}/sf0.001", name) for name in ("provider_services", "provider_enrollment")}
    odd = F.crc32(F.coalesce("Rndrng_NPI", F.lit(""))) % 2 == 1

    def write(folder: str, mode: str, half) -> None:
        raw["provider_services"].where(half).coalesce(1).write.mode(mode).parquet(f"{folder}/provider_services.parquet")
        enrolled = raw["provider_enrollment"].where(F.month("extract_date") > 6 if mode == "overwrite" else F.lit(True))
        enrolled.coalesce(1).write.mode(mode).parquet(f"{folder}/provider_enrollment.parquet")

    write(f"{scratch}/a", "error", ~odd)
    job(spark, f"{scratch}/a").collect()
    write(f"{scratch}/a", "overwrite", odd)
    write(f"{scratch}/b", "overwrite", odd)
    assert diff(rows(job(spark, f"{scratch}/a")), rows(job(spark, f"{scratch}/b"))) is None
