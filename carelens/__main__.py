"""Command line: run the refresh or print one report.

    python -m carelens refresh --services S --enrollment E --out DIR [--format csv|parquet]
    python -m carelens report NAME --tables DIR [--rows N]

``refresh`` builds and audits the master from the two extracts (CSV files or
folders with a header row, or Parquet), then writes the four summary tables
and the two CSV exports under ``--out`` and prints what it wrote. ``report``
prints one summary of the extracts stored in a tables folder
(``provider_services.parquet``, ``provider_enrollment.parquet``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from carelens.plans import jobs, summaries
from carelens.plans.master import master_from_tables
from carelens.sources.extracts import read_csv

# Report name -> summary of the master.
REPORTS = {
    "specialty_payments": summaries.specialty_payments,
    "procedure_payments": summaries.procedure_payments,
    "state_utilization": summaries.state_utilization,
    "provider_type_volume": summaries.provider_type_volume,
    "specialty_weighted_payment": summaries.specialty_weighted_payment,
    "provider_payments": summaries.provider_payments,
    "place_of_service": summaries.place_of_service,
    "chart_series": summaries.chart_series,
}


def _read(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return read_csv(spark, path) if fmt == "csv" else spark.read.parquet(path)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carelens", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="master, audits, summaries and exports")
    refresh.add_argument("--services", required=True)
    refresh.add_argument("--enrollment", required=True)
    refresh.add_argument("--out", required=True)
    refresh.add_argument("--format", choices=("csv", "parquet"), default="csv")
    report = sub.add_parser("report", help="print one summary")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--tables", required=True)
    report.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = spark or SparkSession.builder.appName("carelens").getOrCreate()
    if args.command == "refresh":
        services = _read(spark, args.services, args.format)
        enrollment = _read(spark, args.enrollment, args.format)
        outputs = jobs.refresh_all(spark, services, enrollment, args.out)
        for name, rows in outputs.collect():
            print(f"{name}\t{rows}")
    else:
        REPORTS[args.name](master_from_tables(spark, args.tables)).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
