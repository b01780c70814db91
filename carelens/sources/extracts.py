"""Readers for the two raw extracts.

The extracts are read by field name, every field as text, and only the fields
the jobs use are kept. Text stays exactly as delivered (no trimming or
conversion); cleaning happens later, in one place. A missing field is an error
rather than a silently NULL column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The thirteen services fields the jobs use, in master-column order.
SERVICES_FIELDS = (
    "Rndrng_NPI",
    "Rndrng_Prvdr_Type",
    "Rndrng_Prvdr_State_Abrvtn",
    "HCPCS_Cd",
    "HCPCS_Desc",
    "Place_Of_Srvc",
    "Tot_Benes",
    "Tot_Srvcs",
    "Tot_Bene_Day_Srvcs",
    "Avg_Sbmtd_Chrg",
    "Avg_Mdcr_Alowd_Amt",
    "Avg_Mdcr_Pymt_Amt",
    "Avg_Mdcr_Stdzd_Amt",
)

# The seven enrollment fields the jobs use.
ENROLLMENT_FIELDS = (
    "NPI",
    "PROVIDER_TYPE_DESC",
    "STATE_CD",
    "FIRST_NAME",
    "MDL_NAME",
    "LAST_NAME",
    "ORG_NAME",
)

SERVICES_TABLE = "provider_services"
ENROLLMENT_TABLE = "provider_enrollment"
STATE_CODES_TABLE = "state_codes"


def quoted(name: str):
    """A column reference that also works for names containing dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """A CSV file or folder with a header row.

    Without inference every field is text, which keeps leading zeros of codes
    and avoids a full extra pass over the file. Doubled quotes inside quoted
    fields are read as one quote.
    """
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", infer)
        .csv(path)
    )


def select_fields(df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Keep ``fields`` by name, in the given order, each as text.

    ``keep`` names further columns (load times, data years) carried after the
    text fields with their own types.
    """
    missing = [f for f in (*fields, *keep) if f not in df.columns]
    if missing:
        raise ValueError(f"extract lacks required fields: {missing}")
    return df.select(
        [quoted(f).cast("string").alias(f) for f in fields] + [quoted(k).alias(k) for k in keep]
    )


def services_extract(raw: DataFrame) -> DataFrame:
    """The thirteen services fields of a raw services table."""
    return select_fields(raw, SERVICES_FIELDS)


def enrollment_extract(raw: DataFrame) -> DataFrame:
    """The seven enrollment fields of a raw enrollment table."""
    return select_fields(raw, ENROLLMENT_FIELDS)


def read_services_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The services extract of a tables folder, thirteen text fields."""
    return services_extract(read_table(spark, tables_dir, SERVICES_TABLE))


def read_enrollment_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrollment extract of a tables folder, seven text fields."""
    return enrollment_extract(read_table(spark, tables_dir, ENROLLMENT_TABLE))
