"""The seven ranked summaries of the master, their display forms and exports.

Each summary is one aggregate over the master followed by a sort of the (small)
grouped result: a filter on the group key, a hash aggregate with map-side
partial aggregation, and a range-partitioned sort of one row per group. Values
are unrounded; the ``*_display`` functions and the chart series round for
people, on exact decimal sums, so that a total ending in a half cent rounds
the same way everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.aggregates import (
    distinct_count,
    exact_total,
    mean,
    ratio,
    rounded,
    rounded_ratio,
    row_count,
    total,
)
from carelens.functions.numbers import AMOUNT_DECIMAL, SERVICES_DECIMAL, as_decimal
from carelens.functions.text import blank_to_null
from carelens.operators.ranking import ranked, top_k
from carelens.plans.master import (
    audited_master_path,
    clean_services_from_tables,
    enrollment_dimension_from_tables,
    master_from_tables,
)

PAYMENT = "ESTIMATED_MEDICARE_PAYMENT"
SERVICES = "TOTAL_SERVICES"
BENEFICIARIES = "TOTAL_BENEFICIARIES"
PROVIDERS = "UNIQUE_PROVIDERS"
CODES = "DISTINCT_HCPCS_CODES"
MEAN_PAYMENT = "AVERAGE_PAYMENT_PER_SERVICE"
WEIGHTED_PAYMENT = "WEIGHTED_AVERAGE_PAYMENT_PER_SERVICE"

# Specialties need at least this many services to be ranked by weighted payment.
MIN_WEIGHTED_SERVICES = 10000


def specialty_payments(master: DataFrame) -> DataFrame:
    """Specialties by estimated payment, with services, providers and mean payment."""
    grouped = (
        master.where(F.col("PROVIDER_SPECIALTY").isNotNull())
        .groupBy("PROVIDER_SPECIALTY")
        .agg(
            total("ESTIMATED_TOTAL_MEDICARE_PAYMENT").alias(PAYMENT),
            total("TOTAL_SERVICES").alias(SERVICES),
            distinct_count("NPI").alias(PROVIDERS),
            mean("AVG_MEDICARE_PAYMENT").alias(MEAN_PAYMENT),
        )
    )
    return ranked(grouped, PAYMENT, ["PROVIDER_SPECIALTY"])


def procedure_payments(master: DataFrame) -> DataFrame:
    """Code and description pairs by estimated payment (a NULL description is a group)."""
    grouped = (
        master.where(F.col("HCPCS_CODE").isNotNull())
        .groupBy("HCPCS_CODE", "HCPCS_DESCRIPTION")
        .agg(
            total("ESTIMATED_TOTAL_MEDICARE_PAYMENT").alias(PAYMENT),
            total("TOTAL_SERVICES").alias(SERVICES),
            distinct_count("NPI").alias(PROVIDERS),
            mean("AVG_MEDICARE_PAYMENT").alias(MEAN_PAYMENT),
        )
    )
    return ranked(grouped, PAYMENT, ["HCPCS_CODE", "HCPCS_DESCRIPTION"])


def state_utilization(master: DataFrame) -> DataFrame:
    """Billing states by services, with beneficiaries, payment and providers."""
    grouped = (
        master.where(F.col("PROVIDER_STATE").isNotNull())
        .groupBy("PROVIDER_STATE")
        .agg(
            total("TOTAL_SERVICES").alias(SERVICES),
            total("TOTAL_BENEFICIARIES").alias(BENEFICIARIES),
            total("ESTIMATED_TOTAL_MEDICARE_PAYMENT").alias(PAYMENT),
            distinct_count("NPI").alias(PROVIDERS),
        )
    )
    return ranked(grouped, SERVICES, ["PROVIDER_STATE"])


def provider_type_volume(master: DataFrame) -> DataFrame:
    """Enrollment provider types by services; lines without enrollment are left out."""
    grouped = (
        master.where(F.col("ENROLLMENT_PROVIDER_TYPE").isNotNull())
        .groupBy("ENROLLMENT_PROVIDER_TYPE")
        .agg(
            total("TOTAL_SERVICES").alias(SERVICES),
            total("ESTIMATED_TOTAL_MEDICARE_PAYMENT").alias(PAYMENT),
            distinct_count("NPI").alias(PROVIDERS),
        )
    )
    return ranked(grouped, SERVICES, ["ENROLLMENT_PROVIDER_TYPE"])


def provider_type_volume_of_lines(services: DataFrame, dimension: DataFrame) -> DataFrame:
    """:func:`provider_type_volume` from clean lines: they are summed up per provider before enrollment is joined."""
    per_provider = services.groupBy("NPI").agg(
        total("TOTAL_SERVICES").alias("_services"), total("ESTIMATED_TOTAL_MEDICARE_PAYMENT").alias("_payment")
    )
    typed = dimension.select("NPI", "ENROLLMENT_PROVIDER_TYPE").where(F.col("ENROLLMENT_PROVIDER_TYPE").isNotNull())
    grouped = (
        per_provider.join(typed, "NPI")
        .groupBy("ENROLLMENT_PROVIDER_TYPE")
        .agg(total("_services").alias(SERVICES), total("_payment").alias(PAYMENT), row_count().alias(PROVIDERS))
    )
    return ranked(grouped, SERVICES, ["ENROLLMENT_PROVIDER_TYPE"])


def specialty_weighted_payment(
    master: DataFrame, min_services: float = MIN_WEIGHTED_SERVICES
) -> DataFrame:
    """Specialties with enough services, by payment per service weighted by services."""
    grouped = (
        master.where(F.col("PROVIDER_SPECIALTY").isNotNull())
        .groupBy("PROVIDER_SPECIALTY")
        .agg(
            total("TOTAL_SERVICES").alias(SERVICES),
            total("ESTIMATED_TOTAL_MEDICARE_PAYMENT").alias("_payment"),
            # A sum of doubles may drift just below the bound; that of decimals is exact.
            services_total().alias("_services"),
        )
        .where(F.coalesce(F.col("_services.exact") >= F.lit(min_services), F.col("_services.amount") >= min_services))
        .select(
            "PROVIDER_SPECIALTY",
            SERVICES,
            ratio(F.col("_payment"), F.col(SERVICES)).alias(WEIGHTED_PAYMENT),
        )
    )
    return ranked(grouped, WEIGHTED_PAYMENT, ["PROVIDER_SPECIALTY"])


def provider_payments(master: DataFrame) -> DataFrame:
    """Providers per billing state by payment, with names, services and codes.

    Names are the dimension's values, fixed per NPI, so grouping on them adds
    no groups; as keys they keep the aggregate hash-based (string minimums
    would force a sort-based aggregate over every line).
    """
    keys = ["NPI", "FIRST_NAME", "LAST_NAME", "ORGANIZATION_NAME", "PROVIDER_STATE"]
    grouped = master.groupBy(*keys).agg(
        total("ESTIMATED_TOTAL_MEDICARE_PAYMENT").alias(PAYMENT),
        total("TOTAL_SERVICES").alias(SERVICES),
        distinct_count("HCPCS_CODE").alias(CODES),
    )
    return ranked(grouped, PAYMENT, ["NPI", "PROVIDER_STATE"])


def provider_payments_of_lines(services: DataFrame, dimension: DataFrame) -> DataFrame:
    """:func:`provider_payments` from clean lines: names are joined to one row per provider and state."""
    names = ["FIRST_NAME", "LAST_NAME", "ORGANIZATION_NAME"]
    per_provider = services.groupBy("NPI", blank_to_null("PROVIDER_STATE").alias("PROVIDER_STATE")).agg(
        total("ESTIMATED_TOTAL_MEDICARE_PAYMENT").alias(PAYMENT),
        total("TOTAL_SERVICES").alias(SERVICES),
        distinct_count("HCPCS_CODE").alias(CODES),
    )
    grouped = per_provider.join(dimension.select("NPI", *names), "NPI", "left").select(
        "NPI", *names, "PROVIDER_STATE", PAYMENT, SERVICES, CODES
    )
    return ranked(grouped, PAYMENT, ["NPI", "PROVIDER_STATE"])


def place_of_service(master: DataFrame) -> DataFrame:
    """Places of service (NULL kept as a group) by services, payment and mean payment."""
    grouped = master.groupBy("PLACE_OF_SERVICE").agg(
        total("TOTAL_SERVICES").alias(SERVICES),
        total("ESTIMATED_TOTAL_MEDICARE_PAYMENT").alias(PAYMENT),
        mean("AVG_MEDICARE_PAYMENT").alias(MEAN_PAYMENT),
    )
    return ranked(grouped, SERVICES, ["PLACE_OF_SERVICE"])


# ---------------------------------------------------------------------------
# Display forms: exact decimal sums, rounded half up after ranking.


def services_total() -> Column:
    """Services of a group, exact while all figures fit decimals."""
    return exact_total(F.col("TOTAL_SERVICES"), as_decimal("TOTAL_SERVICES", SERVICES_DECIMAL))


def beneficiaries_total() -> Column:
    """Beneficiaries of a group, like :func:`services_total`."""
    return exact_total(F.col("TOTAL_BENEFICIARIES"), as_decimal("TOTAL_BENEFICIARIES", SERVICES_DECIMAL))


def payment_total() -> Column:
    """Estimated payment of a group.

    The doubles hold the parsed decimal text; casting back recovers it, and the
    product of two decimals is exact.
    """
    payment = as_decimal("TOTAL_SERVICES", SERVICES_DECIMAL) * as_decimal("AVG_MEDICARE_PAYMENT", AMOUNT_DECIMAL)
    return exact_total(F.col("ESTIMATED_TOTAL_MEDICARE_PAYMENT"), payment)


def rate_total() -> Column:
    """Sum of a group's payments per service, for their plain mean."""
    return exact_total(F.col("AVG_MEDICARE_PAYMENT"), as_decimal("AVG_MEDICARE_PAYMENT", AMOUNT_DECIMAL))


def rate_count() -> Column:
    """How many lines of a group have a payment per service, in the form of the totals."""
    n = F.count("AVG_MEDICARE_PAYMENT")
    return F.struct(n.cast("double").alias("amount"), n.cast("decimal(20,0)").alias("exact"))


def top_specialties_display(master: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` specialties by payment, rounded for display.

    Payment and mean payment are rounded to cents, services to whole numbers,
    all from exact decimal sums; ranking uses the unrounded sums.
    """
    grouped = (
        master.where(F.col("PROVIDER_SPECIALTY").isNotNull())
        .groupBy("PROVIDER_SPECIALTY")
        .agg(
            payment_total().alias("_payment"),
            services_total().alias("_services"),
            distinct_count("NPI").alias(PROVIDERS),
            rate_total().alias("_rates"),
            rate_count().alias("_n"),
        )
    )
    best = top_k(grouped, "_payment", k, ["PROVIDER_SPECIALTY"])
    return best.select(
        "PROVIDER_SPECIALTY",
        rounded(F.col("_payment"), 2).alias(PAYMENT),
        rounded(F.col("_services"), 0).alias(SERVICES),
        PROVIDERS,
        rounded_ratio(F.col("_rates"), F.col("_n")).alias(MEAN_PAYMENT),
    )


def top_states_display(master: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` states by services, rounded for display (exact sums)."""
    grouped = (
        master.where(F.col("PROVIDER_STATE").isNotNull())
        .groupBy("PROVIDER_STATE")
        .agg(
            services_total().alias("_services"),
            beneficiaries_total().alias("_benes"),
            payment_total().alias("_payment"),
            distinct_count("NPI").alias(PROVIDERS),
        )
    )
    best = top_k(grouped, "_services", k, ["PROVIDER_STATE"])
    return best.select(
        "PROVIDER_STATE",
        rounded(F.col("_services"), 0).alias(SERVICES),
        rounded(F.col("_benes"), 0).alias(BENEFICIARIES),
        rounded(F.col("_payment"), 2).alias(PAYMENT),
        PROVIDERS,
    )


def _series(best: DataFrame, name: str, label: str, value_col: str, scale: int) -> DataFrame:
    """One chart series: rows of ``best`` (carrying ``_rank``) positioned by value."""
    labelled = best.select(
        F.lit(name).alias("series"),
        F.col(label).alias("label"),
        rounded(F.col(value_col), scale).alias("value"),
        F.col("_rank"),
    )
    w = Window.partitionBy("series").orderBy(
        F.col("value").asc_nulls_first(), F.col("label").asc_nulls_first(), F.col("_rank")
    )
    return labelled.select(
        "series", F.row_number().over(w).cast("int").alias("position"), "label", "value"
    )


def _ranked_top(grouped: DataFrame, measure: str, ties: list[str], k: int) -> DataFrame:
    """The ``k`` best groups numbered by rank (the window spans those k rows only)."""
    w = Window.orderBy(F.col(measure).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in ties])
    return top_k(grouped, measure, k, ties).withColumn("_rank", F.row_number().over(w))


def chart_series(master: DataFrame, k: int = 10) -> DataFrame:
    """Data behind three bar charts, ascending by value within each series.

    'specialty_payment' and 'procedure_payment': top ``k`` specialties and
    codes by payment (cents); 'state_services': top ``k`` states by services
    (whole numbers). Ranking uses unrounded values and the summaries' ties.
    """
    spec = (
        master.where(F.col("PROVIDER_SPECIALTY").isNotNull())
        .groupBy("PROVIDER_SPECIALTY")
        .agg(payment_total().alias("_value"))
    )
    proc = (
        master.where(F.col("HCPCS_CODE").isNotNull())
        .groupBy("HCPCS_CODE", "HCPCS_DESCRIPTION")
        .agg(payment_total().alias("_value"))
    )
    state = (
        master.where(F.col("PROVIDER_STATE").isNotNull())
        .groupBy("PROVIDER_STATE")
        .agg(services_total().alias("_value"))
    )
    return (
        _series(_ranked_top(spec, "_value", ["PROVIDER_SPECIALTY"], k),
                "specialty_payment", "PROVIDER_SPECIALTY", "_value", 2)
        .unionByName(
            _series(_ranked_top(proc, "_value", ["HCPCS_CODE", "HCPCS_DESCRIPTION"], k),
                    "procedure_payment", "HCPCS_CODE", "_value", 2)
        )
        .unionByName(
            _series(_ranked_top(state, "_value", ["PROVIDER_STATE"], k),
                    "state_services", "PROVIDER_STATE", "_value", 0)
        )
    )


# ---------------------------------------------------------------------------
# Runs over a folder of stored extracts (see ``master_from_tables``).


def _master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return master_from_tables(spark, tables_dir)


def _lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean service lines and the enrollment dimension, for reports that reduce lines before joining."""
    return clean_services_from_tables(spark, tables_dir), enrollment_dimension_from_tables(spark, tables_dir)


def specialty_payments_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`specialty_payments` over the extracts stored in ``tables_dir``."""
    return specialty_payments(_master(spark, tables_dir))


def procedure_payments_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`procedure_payments` over the extracts stored in ``tables_dir``."""
    return procedure_payments(_master(spark, tables_dir))


def state_utilization_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`state_utilization` over the extracts stored in ``tables_dir``."""
    return state_utilization(_master(spark, tables_dir))


def provider_type_volume_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`provider_type_volume` over the extracts stored in ``tables_dir``."""
    if audited_master_path(spark, tables_dir) is None:
        return provider_type_volume_of_lines(*_lines(spark, tables_dir))
    return provider_type_volume(_master(spark, tables_dir))


def specialty_weighted_payment_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`specialty_weighted_payment` over the extracts stored in ``tables_dir``."""
    return specialty_weighted_payment(_master(spark, tables_dir))


def provider_payments_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`provider_payments` over the extracts stored in ``tables_dir``."""
    if audited_master_path(spark, tables_dir) is None:
        return provider_payments_of_lines(*_lines(spark, tables_dir))
    return provider_payments(_master(spark, tables_dir))


def place_of_service_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`place_of_service` over the extracts stored in ``tables_dir``."""
    return place_of_service(_master(spark, tables_dir))


def chart_series_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`chart_series` over the extracts stored in ``tables_dir``."""
    return chart_series(_master(spark, tables_dir))
