"""Cleaning of the raw extracts into typed, conformed rows.

Services become master columns 1-15: trimmed text, an upper-cased state, the
NPI as a 64-bit integer, the seven measures as doubles, and two estimated
totals (the extract carries per-service averages, not totals). Enrollment
becomes the NPI plus six trimmed fields. Rows without a usable NPI (or, for
services, without a procedure code) are dropped; repeated rows are kept on
purpose, because each delivered line is a billed line.

Everything here is a single projection and filter over the scan, so Spark
fuses it into one code-generated stage and prunes unread columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.numbers import parse_double, parse_long
from carelens.functions.text import clean_code, trim_spaces
from carelens.schema import SERVICE_COLUMNS
from carelens.sources.extracts import quoted

# Raw measure field -> clean column.
SERVICE_MEASURES = (
    ("Tot_Benes", "TOTAL_BENEFICIARIES"),
    ("Tot_Srvcs", "TOTAL_SERVICES"),
    ("Tot_Bene_Day_Srvcs", "TOTAL_BENEFICIARY_DAY_SERVICES"),
    ("Avg_Sbmtd_Chrg", "AVG_SUBMITTED_CHARGE"),
    ("Avg_Mdcr_Alowd_Amt", "AVG_MEDICARE_ALLOWED"),
    ("Avg_Mdcr_Pymt_Amt", "AVG_MEDICARE_PAYMENT"),
    ("Avg_Mdcr_Stdzd_Amt", "AVG_STANDARDIZED_PAYMENT"),
)


def conformed_services(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Services columns 1-13 for every raw row, before any row is dropped."""
    return raw.select(
        parse_long(quoted("Rndrng_NPI")).alias("NPI"),
        trim_spaces(quoted("Rndrng_Prvdr_Type")).alias("PROVIDER_SPECIALTY"),
        clean_code(quoted("Rndrng_Prvdr_State_Abrvtn")).alias("PROVIDER_STATE"),
        trim_spaces(quoted("HCPCS_Cd")).alias("HCPCS_CODE"),
        trim_spaces(quoted("HCPCS_Desc")).alias("HCPCS_DESCRIPTION"),
        trim_spaces(quoted("Place_Of_Srvc")).alias("PLACE_OF_SERVICE"),
        *[parse_double(quoted(src)).alias(dst) for src, dst in SERVICE_MEASURES],
        *[quoted(k).alias(k) for k in keep],
    )


def with_estimated_totals(df: DataFrame) -> DataFrame:
    """Add payment and submitted-charge totals: services times the averages."""
    services = F.col("TOTAL_SERVICES")
    return df.withColumns(
        {
            "ESTIMATED_TOTAL_MEDICARE_PAYMENT": services * F.col("AVG_MEDICARE_PAYMENT"),
            "ESTIMATED_TOTAL_SUBMITTED_CHARGE": services * F.col("AVG_SUBMITTED_CHARGE"),
        }
    )


def clean_services(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Master columns 1-15 for each raw service row with a usable NPI and code.

    ``keep`` names raw columns (such as ``data_year`` or ``loaded_at``) carried
    through unchanged after the fifteen clean columns.
    """
    # The plain NULL tests are pushed into the scan; the parsed tests follow.
    present = raw.where(quoted("Rndrng_NPI").isNotNull() & quoted("HCPCS_Cd").isNotNull())
    conformed = conformed_services(present, keep).where(
        F.col("NPI").isNotNull() & F.col("HCPCS_CODE").isNotNull()
    )
    return with_estimated_totals(conformed).select(*SERVICE_COLUMNS, *keep)


def clean_enrollment(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """NPI plus six cleaned fields for each raw row whose NPI parses.

    Repeated rows and repeated NPIs are kept; ``keep`` carries extra raw
    columns (such as ``ENRLMT_ID`` or ``extract_date``) through unchanged.
    """
    present = raw.where(quoted("NPI").isNotNull())
    return present.select(
        parse_long(quoted("NPI")).alias("NPI"),
        trim_spaces(quoted("PROVIDER_TYPE_DESC")).alias("ENROLLMENT_PROVIDER_TYPE"),
        clean_code(quoted("STATE_CD")).alias("ENROLLMENT_STATE"),
        trim_spaces(quoted("FIRST_NAME")).alias("FIRST_NAME"),
        trim_spaces(quoted("MDL_NAME")).alias("MIDDLE_NAME"),
        trim_spaces(quoted("LAST_NAME")).alias("LAST_NAME"),
        trim_spaces(quoted("ORG_NAME")).alias("ORGANIZATION_NAME"),
        *[quoted(k).alias(k) for k in keep],
    ).where(F.col("NPI").isNotNull())


def quarantined_services(raw: DataFrame) -> DataFrame:
    """Raw service rows that :func:`clean_services` drops, with the reason.

    'BAD_NPI' when the NPI is NULL or does not parse, else 'MISSING_CODE'.
    Together with the clean rows they account for every raw row.
    """
    npi = parse_long(quoted("Rndrng_NPI"))
    reason = F.when(npi.isNull(), F.lit("BAD_NPI")).when(
        quoted("HCPCS_Cd").isNull(), F.lit("MISSING_CODE")
    )
    return raw.select(
        reason.alias("reason"),
        quoted("Rndrng_NPI").alias("Rndrng_NPI"),
        quoted("HCPCS_Cd").alias("HCPCS_Cd"),
        quoted("source_file").alias("source_file"),
        quoted("loaded_at").alias("loaded_at"),
    ).where(F.col("reason").isNotNull())
