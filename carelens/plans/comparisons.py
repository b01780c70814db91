"""Comparisons between states, years and providers.

Cost and price levels of billing states, the drivers of yearly payment
changes, providers that start and stop billing, and how many procedure codes
they bill. Each report first reduces the lines to one row per group with
map-side combining; windows and joins only see those reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.aggregates import distinct_count, ratio, row_count, total
from carelens.operators.profile import attach_row
from carelens.plans.cleaning import clean_services
from carelens.plans.master import master_from_tables
from carelens.sources.extracts import SERVICES_TABLE, read_table

PAYMENT = "ESTIMATED_TOTAL_MEDICARE_PAYMENT"


def state_payment_per_beneficiary(master: DataFrame) -> DataFrame:
    """Billing states by estimated payment per beneficiary; equal states share a rank.

    Beneficiaries are summed over lines, so they are not distinct people.
    """
    states = (
        master.where(F.col("PROVIDER_STATE").isNotNull())
        .groupBy("PROVIDER_STATE")
        .agg(total(PAYMENT).alias("payment"), total("TOTAL_BENEFICIARIES").alias("beneficiaries"))
        .withColumn("payment_per_beneficiary", ratio(F.col("payment"), F.col("beneficiaries")))
    )
    # One row per state, so a single window over all of them is small.
    rank = F.rank().over(Window.orderBy(F.col("payment_per_beneficiary").desc_nulls_last()))
    return states.withColumn("_rank", rank.cast("bigint")).select(
        *states.columns,
        F.when(F.col("payment_per_beneficiary").isNotNull(), F.col("_rank")).alias("cost_rank"),
    )


def state_price_index(master: DataFrame) -> DataFrame:
    """Each state's payment relative to the same services at national rates.

    A rate belongs to a procedure code and place of service (NULL is a place of
    its own). Codes and places without services are left out for all states.
    """
    priced = (
        master.where(F.col("PROVIDER_STATE").isNotNull() & F.col(PAYMENT).isNotNull())
        .groupBy("PROVIDER_STATE", "HCPCS_CODE", "PLACE_OF_SERVICE")
        .agg(total(PAYMENT).alias("_payment"), total("TOTAL_SERVICES").alias("_services"))
    )
    nation = Window.partitionBy("HCPCS_CODE", "PLACE_OF_SERVICE")
    rated = priced.withColumns(
        {"_all_payment": F.sum("_payment").over(nation), "_all_services": F.sum("_services").over(nation)}
    ).where(F.col("_all_services") > 0)
    states = rated.groupBy("PROVIDER_STATE").agg(
        total("_payment").alias("payment"),
        F.sum(F.col("_services") * F.col("_all_payment") / F.col("_all_services")).alias("expected_payment"),
    )
    return states.withColumn("price_index", ratio(F.col("payment"), F.col("expected_payment")))


def provider_code_breadth(master: DataFrame) -> DataFrame:
    """Quartiles of the number of procedure codes that a specialty's providers bill.

    Providers are counted per breadth first; a quartile is the smallest breadth
    that enough providers do not exceed, so it is always one that occurs.
    """
    breadths = (
        master.where(F.col("PROVIDER_SPECIALTY").isNotNull())
        .groupBy("PROVIDER_SPECIALTY", "NPI")
        .agg(distinct_count("HCPCS_CODE").alias("codes"))
        .groupBy("PROVIDER_SPECIALTY", "codes")
        .agg(row_count().alias("_n"))
    )
    specialty = Window.partitionBy("PROVIDER_SPECIALTY")
    up_to = specialty.orderBy("codes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = breadths.withColumns({"_up_to": F.sum("_n").over(up_to), "_all": F.sum("_n").over(specialty)})

    def quartile(quarters: int):
        return F.min(F.when(F.col("_up_to") * 4 >= F.col("_all") * quarters, F.col("codes")))

    return counted.groupBy("PROVIDER_SPECIALTY").agg(
        F.sum("_n").alias("providers"),
        F.min("codes").alias("min_codes"),
        quartile(1).alias("p25_codes"),
        quartile(2).alias("median_codes"),
        quartile(3).alias("p75_codes"),
        F.max("codes").alias("max_codes"),
    )


def provider_turnover(services: DataFrame) -> DataFrame:
    """Providers that start, continue, return to and stop billing, per specialty and year.

    ``services`` are clean lines with their ``data_year``. Every year from a
    specialty's first to the latest of all lines has a row, gaps included.
    """
    years = services.where(F.col("data_year").isNotNull())
    active = (
        years.where(F.col("PROVIDER_SPECIALTY").isNotNull()).select("PROVIDER_SPECIALTY", "NPI", "data_year").distinct()
    )
    career = Window.partitionBy("PROVIDER_SPECIALTY", "NPI").orderBy("data_year")
    year, before, after = F.col("data_year"), F.col("_before"), F.col("_after")
    counts = (
        active.withColumns({"_before": F.lag("data_year").over(career), "_after": F.lead("data_year").over(career)})
        .groupBy("PROVIDER_SPECIALTY", "data_year")
        .agg(
            row_count().alias("active"),
            F.count_if(before.isNull()).alias("first_time"),
            F.count_if(before == year - 1).alias("continuing"),
            F.count_if(before < year - 1).alias("returning"),
            F.count_if(after.isNull() | (after > year + 1)).alias("_leaving"),
        )
    )
    first = counts.groupBy("PROVIDER_SPECIALTY").agg(F.min("data_year").alias("_first"))
    latest = years.agg(F.max("data_year").alias("_latest"))
    calendar = attach_row(first, latest).select(
        "PROVIDER_SPECIALTY", F.explode(F.sequence("_first", "_latest")).alias("data_year")
    )
    stopped = counts.select("PROVIDER_SPECIALTY", (year + 1).alias("data_year"), F.col("_leaving").alias("stopped"))
    keys = ["PROVIDER_SPECIALTY", "data_year"]
    return (
        calendar.join(counts.drop("_leaving"), keys, "left")
        .join(stopped, keys, "left")
        .fillna(0, ["active", "first_time", "continuing", "returning", "stopped"])
    )


def payment_change_drivers(services: DataFrame) -> DataFrame:
    """Each specialty's yearly payment change by prices, volumes, and codes added or dropped.

    ``services`` are clean lines with their ``data_year``. The four effects add
    up to the change. Years whose year before has no lines have no row.
    """
    keys = ["PROVIDER_SPECIALTY", "data_year", "HCPCS_CODE"]
    codes = (
        services.where(F.col("PROVIDER_SPECIALTY").isNotNull() & F.col(PAYMENT).isNotNull())
        .groupBy(*keys)
        .agg(total(PAYMENT).alias("p"), total("TOTAL_SERVICES").alias("s"))
        .where("s > 0")
    )
    prior = codes.select(
        "PROVIDER_SPECIALTY",
        (F.col("data_year") + 1).alias("data_year"),
        "HCPCS_CODE",
        F.col("p").alias("p0"),
        F.col("s").alias("s0"),
    )
    p, s, p0, s0 = (F.col(c) for c in ("p", "s", "p0", "s0"))

    def effect(value):
        return F.coalesce(F.sum(value), F.lit(0.0))

    # Effects of codes in both years are NULL, and so skipped, where one year lacks the code.
    return (
        codes.join(prior, keys, "full")
        .groupBy("PROVIDER_SPECIALTY", "data_year")
        .agg(
            total("p").alias("payment"),
            total("p0").alias("prior_payment"),
            effect((p / s - p0 / s0) * s).alias("price_effect"),
            effect((s - s0) * p0 / s0).alias("volume_effect"),
            effect(F.when(s0.isNull(), p)).alias("added_effect"),
            effect(F.when(s.isNull(), -p0)).alias("dropped_effect"),
        )
        .where(F.col("payment").isNotNull() & F.col("prior_payment").isNotNull())
    )


# ---------------------------------------------------------------------------
# Runs over a folder of stored extracts


def _yearly_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_services(read_table(spark, tables_dir, SERVICES_TABLE), keep=("data_year",))


def state_payment_per_beneficiary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`state_payment_per_beneficiary` over the extracts stored in ``tables_dir``."""
    return state_payment_per_beneficiary(master_from_tables(spark, tables_dir))


def state_price_index_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`state_price_index` over the extracts stored in ``tables_dir``."""
    return state_price_index(master_from_tables(spark, tables_dir))


def provider_code_breadth_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`provider_code_breadth` over the extracts stored in ``tables_dir``."""
    return provider_code_breadth(master_from_tables(spark, tables_dir))


def provider_turnover_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`provider_turnover` over the extracts stored in ``tables_dir``."""
    return provider_turnover(_yearly_services(spark, tables_dir))


def payment_change_drivers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`payment_change_drivers` over the extracts stored in ``tables_dir``."""
    return payment_change_drivers(_yearly_services(spark, tables_dir))
