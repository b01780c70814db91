"""Further analyses of billing: trends, spreads, concentration and peers.

These answer the questions the seven summaries leave open: how payment moves
from year to year, how prices vary between states, how concentrated payment
is among providers, which providers bill far above their peers. All are
aggregates over the master (or over clean services where the data year is
needed), with per-group rankings done by windows over already-aggregated
rows, never over raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.aggregates import distinct_count, ratio, total
from carelens.operators.ranking import percentile_rank, top_k_per_group
from carelens.plans.cleaning import clean_services
from carelens.plans.master import (
    clean_enrollment_from_tables,
    clean_services_from_tables,
    master_from_tables,
)
from carelens.sources.extracts import (
    SERVICES_FIELDS,
    SERVICES_TABLE,
    STATE_CODES_TABLE,
    read_table,
    select_fields,
)
from carelens.workspace import materialize

PAYMENT = "ESTIMATED_TOTAL_MEDICARE_PAYMENT"
SUBMITTED = "ESTIMATED_TOTAL_SUBMITTED_CHARGE"
SERVICES = "TOTAL_SERVICES"


def _both(a: str, b: str) -> Column:
    return F.col(a).isNotNull() & F.col(b).isNotNull()


# ---------------------------------------------------------------------------
# Trends by data year


def specialty_payments_by_year(services_by_year: DataFrame) -> DataFrame:
    """Payment, services and providers per specialty and data year.

    ``services_by_year`` is clean services carrying ``data_year``; every
    delivered line counts, restatements included.
    """
    return (
        services_by_year.where(F.col("PROVIDER_SPECIALTY").isNotNull())
        .groupBy("PROVIDER_SPECIALTY", "data_year")
        .agg(
            total(PAYMENT).alias("ESTIMATED_MEDICARE_PAYMENT"),
            total(SERVICES).alias("TOTAL_SERVICES"),
            distinct_count("NPI").alias("UNIQUE_PROVIDERS"),
        )
    )


def payment_trend_yoy(by_year: DataFrame) -> DataFrame:
    """Year-over-year change of payment per specialty.

    The prior payment is that of data_year - 1 only; after a gap it is NULL.
    The window runs over one row per specialty and year.
    """
    w = Window.partitionBy("PROVIDER_SPECIALTY").orderBy("data_year")
    prev_year = F.lag("data_year").over(w)
    prev_pay = F.lag("ESTIMATED_MEDICARE_PAYMENT").over(w)
    with_prior = by_year.select(
        "PROVIDER_SPECIALTY",
        "data_year",
        F.col("ESTIMATED_MEDICARE_PAYMENT").alias("payment"),
        F.when(prev_year == F.col("data_year") - 1, prev_pay).alias("prior_payment"),
    )
    return with_prior.withColumn(
        "change_pct",
        ratio(F.col("payment") - F.col("prior_payment"), F.col("prior_payment")) * 100.0,
    )


# ---------------------------------------------------------------------------
# Prices and charges


def procedure_state_price_spread(master: DataFrame) -> DataFrame:
    """Per code: how payment per service varies between billing states.

    Per code and state the rate is payment over services, summed over rows
    where both are present. Codes without any rate keep a row with NULLs.
    """
    both = _both(PAYMENT, SERVICES)
    per_state = (
        master.where(F.col("HCPCS_CODE").isNotNull() & F.col("PROVIDER_STATE").isNotNull())
        .groupBy("HCPCS_CODE", "PROVIDER_STATE")
        .agg(
            ratio(
                F.sum(F.when(both, F.col(PAYMENT))), F.sum(F.when(both, F.col(SERVICES)))
            ).alias("rate")
        )
    )
    per_code = per_state.groupBy("HCPCS_CODE").agg(
        F.count("rate").alias("state_count"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )
    return per_code.withColumn("spread_ratio", ratio(F.col("max_rate"), F.col("min_rate")))


def charge_to_payment_ratio(master: DataFrame) -> DataFrame:
    """Per specialty: submitted charges over payment, on rows with both present."""
    both = _both(SUBMITTED, PAYMENT)
    sums = (
        master.where(F.col("PROVIDER_SPECIALTY").isNotNull())
        .groupBy("PROVIDER_SPECIALTY")
        .agg(
            F.sum(F.when(both, F.col(SUBMITTED))).alias("submitted_total"),
            F.sum(F.when(both, F.col(PAYMENT))).alias("payment_total"),
        )
    )
    return sums.withColumn(
        "charge_ratio", ratio(F.col("submitted_total"), F.col("payment_total"))
    )


# ---------------------------------------------------------------------------
# Rankings within groups


def top_procedures_per_specialty(master: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` codes with the largest payment within each specialty."""
    per_code = (
        master.where(F.col("PROVIDER_SPECIALTY").isNotNull() & F.col("HCPCS_CODE").isNotNull())
        .groupBy("PROVIDER_SPECIALTY", "HCPCS_CODE")
        .agg(total(PAYMENT).alias("payment"))
    )
    best = top_k_per_group(per_code, ["PROVIDER_SPECIALTY"], "payment", k, ["HCPCS_CODE"])
    return best.select(
        "PROVIDER_SPECIALTY", F.col("rank").cast("int").alias("rank"), "HCPCS_CODE", "payment"
    )


def top_providers_per_state(master: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` providers with the largest payment within each billing state."""
    per_npi = (
        master.where(F.col("PROVIDER_STATE").isNotNull())
        .groupBy("PROVIDER_STATE", "NPI")
        .agg(total(PAYMENT).alias("payment"), total(SERVICES).alias("services"))
    )
    best = top_k_per_group(per_npi, ["PROVIDER_STATE"], "payment", k, ["NPI"])
    return best.select(
        "PROVIDER_STATE", F.col("rank").cast("int").alias("rank"), "NPI", "payment", "services"
    )


def provider_payment_concentration(master: DataFrame, k: int = 10) -> DataFrame:
    """Per specialty: the share of payment going to its ``k`` best-paid providers.

    Totals come from a plain aggregate; the top-k sum from a per-group limit,
    so no specialty's full provider list has to be sorted in one task. The
    per-provider sums feed both and are materialized once.
    """
    per_npi = materialize(
        master.where(F.col("PROVIDER_SPECIALTY").isNotNull() & F.col(PAYMENT).isNotNull())
        .groupBy("PROVIDER_SPECIALTY", "NPI")
        .agg(F.sum(PAYMENT).alias("provider_payment"))
    )
    totals = per_npi.groupBy("PROVIDER_SPECIALTY").agg(
        F.count(F.lit(1)).alias("providers"), F.sum("provider_payment").alias("payment_total")
    )
    top = (
        top_k_per_group(per_npi, ["PROVIDER_SPECIALTY"], "provider_payment", k, ["NPI"])
        .groupBy("PROVIDER_SPECIALTY")
        .agg(F.sum("provider_payment").alias("top10_payment"))
    )
    return totals.join(top, "PROVIDER_SPECIALTY").select(
        "PROVIDER_SPECIALTY",
        "providers",
        "payment_total",
        "top10_payment",
        ratio(F.col("top10_payment"), F.col("payment_total")).alias("top10_share"),
    )


def provider_percentile_rank(master: DataFrame) -> DataFrame:
    """Each provider's percentile rank by payment within its specialty."""
    per_npi = (
        master.where(F.col("PROVIDER_SPECIALTY").isNotNull())
        .groupBy("PROVIDER_SPECIALTY", "NPI")
        .agg(total(PAYMENT).alias("payment"))
    )
    return percentile_rank(per_npi, ["PROVIDER_SPECIALTY"], "payment")


def provider_percentile_rank_by_state(master: DataFrame) -> DataFrame:
    """Each provider's percentile rank by payment within its billing state.

    Like :func:`provider_percentile_rank`, with local peers (the state)
    instead of the specialty; rows without a billing state are left out.
    """
    per_npi = (
        master.where(F.col("PROVIDER_STATE").isNotNull())
        .groupBy("PROVIDER_STATE", "NPI")
        .agg(total(PAYMENT).alias("payment"))
    )
    return percentile_rank(per_npi, ["PROVIDER_STATE"], "payment")


def specialty_state_payment_matrix(master: DataFrame) -> DataFrame:
    """Payment, services and providers per specialty and billing state, with the
    state's share of the specialty's national payment.

    The national totals are summed from the per-state rows (at most one per
    state and specialty), not from the lines.
    """
    cells = (
        master.where(F.col("PROVIDER_SPECIALTY").isNotNull() & F.col("PROVIDER_STATE").isNotNull())
        .groupBy("PROVIDER_SPECIALTY", "PROVIDER_STATE")
        .agg(
            total(PAYMENT).alias("payment"),
            total(SERVICES).alias("services"),
            distinct_count("NPI").alias("providers"),
        )
    )
    national = cells.groupBy("PROVIDER_SPECIALTY").agg(F.sum("payment").alias("_national"))
    return cells.join(national, "PROVIDER_SPECIALTY").select(
        "PROVIDER_SPECIALTY",
        "PROVIDER_STATE",
        "payment",
        "services",
        "providers",
        ratio(F.col("payment"), F.col("_national")).alias("share_of_specialty_payment"),
    )


def drug_payment_share(services_with_drug_flag: DataFrame) -> DataFrame:
    """Per specialty: estimated payment for drug codes, for all codes, and the drug share.

    ``services_with_drug_flag`` is clean services carrying the extract's
    ``HCPCS_Drug_Ind`` ('Y' for a drug code). Sums skip NULL payments; the
    share is NULL when the total is NULL or 0.
    """
    drug = F.col("HCPCS_Drug_Ind") == "Y"
    sums = (
        services_with_drug_flag.where(F.col("PROVIDER_SPECIALTY").isNotNull())
        .groupBy("PROVIDER_SPECIALTY")
        .agg(
            F.coalesce(F.sum(F.when(drug, F.col(PAYMENT))), F.lit(0.0)).alias("drug_payment"),
            total(PAYMENT).alias("payment"),
        )
    )
    return sums.withColumn("drug_share", ratio(F.col("drug_payment"), F.col("payment")))


# ---------------------------------------------------------------------------
# Mix and crosswalks


def specialty_type_crosswalk(services: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Billed specialty against every enrolled provider type, in distinct NPIs.

    Both sides are reduced to distinct (NPI, value) pairs before the join, so
    a provider with many lines or records contributes one pair per value.
    """
    billed = (
        services.where(F.col("PROVIDER_SPECIALTY").isNotNull())
        .select("NPI", "PROVIDER_SPECIALTY")
        .distinct()
    )
    enrolled = (
        enrollment.where(F.col("ENROLLMENT_PROVIDER_TYPE").isNotNull())
        .select("NPI", "ENROLLMENT_PROVIDER_TYPE")
        .distinct()
    )
    return (
        billed.join(enrolled, "NPI")
        .groupBy("PROVIDER_SPECIALTY", "ENROLLMENT_PROVIDER_TYPE")
        .agg(F.count(F.lit(1)).alias("npi_count"))
    )


def place_of_service_mix(master: DataFrame) -> DataFrame:
    """Per specialty: services in facilities ('F'), offices ('O') and elsewhere."""
    place = F.col("PLACE_OF_SERVICE")
    services = F.col(SERVICES)

    def part(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, services)), F.lit(0.0))

    sums = (
        master.where(F.col("PROVIDER_SPECIALTY").isNotNull())
        .groupBy("PROVIDER_SPECIALTY")
        .agg(
            part(place == "F").alias("facility_services"),
            part(place == "O").alias("office_services"),
            part(place.isNull() | ~place.isin("F", "O")).alias("other_services"),
        )
    )
    return sums.withColumn(
        "facility_share",
        ratio(F.col("facility_services"), F.col("facility_services") + F.col("office_services")),
    )


def region_state_rollup(master: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Services and payment by census region and state, with subtotals and a total.

    Lines are first reduced to one row per billing state; the state
    reference (a fixed table of postal codes, under a hundred rows) is
    broadcast onto those, and one ``rollup`` over them gives all three levels.
    """
    regions = F.broadcast(
        state_codes.select(
            F.col("state_cd").alias("PROVIDER_STATE"), F.col("census_region").alias("_region")
        )
    )
    per_state = (
        master.groupBy("PROVIDER_STATE")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            total(SERVICES).alias("_services"),
            total(PAYMENT).alias("_payment"),
        )
        .join(regions, "PROVIDER_STATE", "left")
        .withColumn("census_region", F.coalesce(F.col("_region"), F.lit("Unknown")))
    )
    # The rollup runs over one row per state, not over the lines.
    rolled = per_state.rollup("census_region", "PROVIDER_STATE").agg(
        F.grouping_id().alias("_gid"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_services").alias("services"),
        F.sum("_payment").alias("payment"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("state"))
        .when(F.col("_gid") == 1, F.lit("region"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(
        level.alias("level"), "census_region", "PROVIDER_STATE", "rows", "services", "payment"
    )


# ---------------------------------------------------------------------------
# Peer comparison


def provider_peer_outliers(master: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Provider-procedure rows paid far above peers billing the same code.

    Code statistics (mean, population standard deviation) come from one
    aggregate and are joined back to the lines; the join is on the code,
    whose hottest value AQE splits or whose small statistics table it
    broadcasts.
    """
    lines = master.where(
        F.col("HCPCS_CODE").isNotNull() & F.col("AVG_MEDICARE_PAYMENT").isNotNull()
    ).select("NPI", "HCPCS_CODE", "PLACE_OF_SERVICE", "AVG_MEDICARE_PAYMENT")
    stats = lines.groupBy("HCPCS_CODE").agg(
        F.avg("AVG_MEDICARE_PAYMENT").alias("code_mean"),
        F.stddev_pop("AVG_MEDICARE_PAYMENT").alias("_sd"),
    ).where(F.col("_sd") > 0)
    scored = lines.join(stats, "HCPCS_CODE").withColumn(
        "z", (F.col("AVG_MEDICARE_PAYMENT") - F.col("code_mean")) / F.col("_sd")
    )
    return scored.where(F.col("z") > threshold).select(
        "NPI", "HCPCS_CODE", "PLACE_OF_SERVICE", "AVG_MEDICARE_PAYMENT", "code_mean", "z"
    )


def billing_anomaly_scores(master: DataFrame) -> DataFrame:
    """Score providers for unusual billing against peers of the same specialty and state.

    Per provider, specialty and billing state: total payment, services and
    payment per service. Against the peer group (same specialty and state),
    each provider gets z-scores of log payment per service and log services,
    and ``anomaly_score`` is the larger of the two positive deviations. Groups
    without spread get NULL scores (the providers are still listed); ``peers``
    tells how much a score rests on. Rows come sorted by score, highest
    first, through a range-partitioned sort. Peer statistics are one
    aggregate per group joined back on the group keys; no provider is
    compared pairwise. The per-provider rows feed both the statistics and
    the scores, so they are materialized once.
    """
    rows = master.where(
        F.col("PROVIDER_SPECIALTY").isNotNull() & F.col("PROVIDER_STATE").isNotNull()
    )
    peer = ["PROVIDER_SPECIALTY", "PROVIDER_STATE"]
    per_npi = materialize(rows.groupBy(*peer, "NPI").agg(
        total(PAYMENT).alias("payment"),
        total(SERVICES).alias("services"),
        ratio(
            F.sum(F.when(_both(PAYMENT, SERVICES), F.col(PAYMENT))),
            F.sum(F.when(_both(PAYMENT, SERVICES), F.col(SERVICES))),
        ).alias("payment_per_service"),
    ).withColumns(
        {
            "_rate": F.log1p(F.greatest(F.col("payment_per_service"), F.lit(0.0))),
            "_volume": F.log1p(F.greatest(F.col("services"), F.lit(0.0))),
        }
    ))
    stats = per_npi.groupBy(*peer).agg(
        F.count(F.lit(1)).alias("peers"),
        F.avg("_rate").alias("_rate_mean"),
        F.stddev_pop("_rate").alias("_rate_sd"),
        F.avg("_volume").alias("_volume_mean"),
        F.stddev_pop("_volume").alias("_volume_sd"),
    )
    z_rate = ratio(F.col("_rate") - F.col("_rate_mean"), F.col("_rate_sd"))
    z_volume = ratio(F.col("_volume") - F.col("_volume_mean"), F.col("_volume_sd"))
    scored = per_npi.join(stats, peer).select(
        "NPI", *peer, "peers", "payment", "services", "payment_per_service",
        z_rate.alias("z_payment_per_service"), z_volume.alias("z_services"),
    )
    # greatest() skips NULLs: the score is NULL only when both z-scores are.
    larger = F.greatest(F.col("z_payment_per_service"), F.col("z_services"))
    scored = scored.withColumn(
        "anomaly_score", F.when(larger.isNotNull(), F.greatest(larger, F.lit(0.0)))
    )
    return scored.orderBy(
        F.col("anomaly_score").desc_nulls_last(), F.col("NPI"), *[F.col(c) for c in peer]
    )


# ---------------------------------------------------------------------------
# Runs over a folder of stored extracts


def _services_with_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, SERVICES_TABLE)
    return clean_services(select_fields(raw, SERVICES_FIELDS, ("data_year",)), keep=("data_year",))


def specialty_payments_by_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`specialty_payments_by_year` over the extracts stored in ``tables_dir``."""
    return specialty_payments_by_year(_services_with_year(spark, tables_dir))


def payment_trend_yoy_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`payment_trend_yoy` over the extracts stored in ``tables_dir``."""
    return payment_trend_yoy(specialty_payments_by_year_from_tables(spark, tables_dir))


def procedure_state_price_spread_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`procedure_state_price_spread` over the extracts stored in ``tables_dir``."""
    return procedure_state_price_spread(master_from_tables(spark, tables_dir))


def charge_to_payment_ratio_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`charge_to_payment_ratio` over the extracts stored in ``tables_dir``."""
    return charge_to_payment_ratio(master_from_tables(spark, tables_dir))


def top_procedures_per_specialty_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`top_procedures_per_specialty` over the extracts stored in ``tables_dir``."""
    return top_procedures_per_specialty(master_from_tables(spark, tables_dir))


def top_providers_per_state_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`top_providers_per_state` over the extracts stored in ``tables_dir``."""
    return top_providers_per_state(master_from_tables(spark, tables_dir))


def provider_payment_concentration_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`provider_payment_concentration` over the extracts stored in ``tables_dir``."""
    return provider_payment_concentration(master_from_tables(spark, tables_dir))


def provider_percentile_rank_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`provider_percentile_rank` over the extracts stored in ``tables_dir``."""
    return provider_percentile_rank(master_from_tables(spark, tables_dir))


def specialty_type_crosswalk_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`specialty_type_crosswalk` over the extracts stored in ``tables_dir``."""
    return specialty_type_crosswalk(
        clean_services_from_tables(spark, tables_dir), clean_enrollment_from_tables(spark, tables_dir)
    )


def place_of_service_mix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`place_of_service_mix` over the extracts stored in ``tables_dir``."""
    return place_of_service_mix(master_from_tables(spark, tables_dir))


def region_state_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`region_state_rollup` over the extracts stored in ``tables_dir``."""
    return region_state_rollup(
        master_from_tables(spark, tables_dir), read_table(spark, tables_dir, STATE_CODES_TABLE)
    )


def provider_peer_outliers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`provider_peer_outliers` over the extracts stored in ``tables_dir``."""
    return provider_peer_outliers(master_from_tables(spark, tables_dir))


def billing_anomaly_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`billing_anomaly_scores` over the extracts stored in ``tables_dir``."""
    return billing_anomaly_scores(master_from_tables(spark, tables_dir))


def provider_percentile_rank_by_state_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`provider_percentile_rank_by_state` over the extracts stored in ``tables_dir``."""
    return provider_percentile_rank_by_state(master_from_tables(spark, tables_dir))


def specialty_state_payment_matrix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`specialty_state_payment_matrix` over the extracts stored in ``tables_dir``."""
    return specialty_state_payment_matrix(master_from_tables(spark, tables_dir))


def drug_payment_share_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`drug_payment_share` over the extracts stored in ``tables_dir``."""
    raw = read_table(spark, tables_dir, SERVICES_TABLE)
    keep = ("HCPCS_Drug_Ind",)
    return drug_payment_share(clean_services(select_fields(raw, SERVICES_FIELDS, keep), keep=keep))
