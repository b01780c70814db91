"""Approximate reports and provider networks.

Distinct providers per specialty, payment quantiles per procedure and the
procedures that dominate billed lines, each within a stated error and at a
fraction of the exact cost; and groups of providers connected through shared
organisation names in enrollment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.approx import approx_distinct, frequent_values, quantiles
from carelens.operators.components import bipartite_components
from carelens.plans.master import clean_enrollment_from_tables, master_from_tables

# Relative standard deviation of the distinct-count sketch; 5 sigma is 5%.
DISTINCT_RSD = 0.01
# Groups with at most this many providers are counted exactly.
EXACT_UP_TO = 100
# Quantile sketch accuracy: rank error at most 0.2% of a group's rows.
QUANTILE_ACCURACY = 500
# Procedures holding at least this share of billed lines are reported.
HEAVY_SHARE = 0.01


def approx_providers_by_specialty(master: DataFrame) -> DataFrame:
    """Estimated distinct billing providers per specialty (exact when small)."""
    rows = master.where(F.col("PROVIDER_SPECIALTY").isNotNull())
    return approx_distinct(
        rows, ["PROVIDER_SPECIALTY"], "NPI", DISTINCT_RSD, EXACT_UP_TO, "approx_providers"
    )


def payment_quantiles_by_procedure(master: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of payment per service, per code."""
    rows = master.where(
        F.col("HCPCS_CODE").isNotNull() & F.col("AVG_MEDICARE_PAYMENT").isNotNull()
    )
    return quantiles(
        rows, ["HCPCS_CODE"], "AVG_MEDICARE_PAYMENT", [0.5, 0.9], ["p50", "p90"],
        QUANTILE_ACCURACY,
    )


def approx_heavy_procedures(master: DataFrame, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Codes making up at least ``min_share`` of all master lines, with their share."""
    return frequent_values(master.select("HCPCS_CODE"), "HCPCS_CODE", min_share)


def shared_organization_groups(enrollment: DataFrame) -> DataFrame:
    """Providers connected through shared organisation names, in groups of two or more.

    Names are compared trimmed and ignoring case; links chain, so two
    providers that never share a name can still be in one group. The group
    id is the smallest NPI of the group.
    """
    org = F.lower(F.col("ORGANIZATION_NAME"))
    edges = enrollment.where(org.isNotNull() & (org != "")).select("NPI", org.alias("org"))
    groups = bipartite_components(edges, "NPI", "org").withColumnRenamed("component", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes.where(F.col("group_size") >= 2), "group_id").select(
        "NPI", "group_id", "group_size"
    )


# ---------------------------------------------------------------------------
# Runs over a folder of stored extracts


def approx_providers_by_specialty_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`approx_providers_by_specialty` over the extracts stored in ``tables_dir``."""
    return approx_providers_by_specialty(master_from_tables(spark, tables_dir))


def payment_quantiles_by_procedure_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`payment_quantiles_by_procedure` over the extracts stored in ``tables_dir``."""
    return payment_quantiles_by_procedure(master_from_tables(spark, tables_dir))


def approx_heavy_procedures_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`approx_heavy_procedures` over the extracts stored in ``tables_dir``."""
    return approx_heavy_procedures(master_from_tables(spark, tables_dir))


def shared_organization_groups_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`shared_organization_groups` over the extracts stored in ``tables_dir``."""
    return shared_organization_groups(clean_enrollment_from_tables(spark, tables_dir))
