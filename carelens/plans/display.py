"""The seven summaries as people read them: every group in its place, with rounded figures.

Places and rounding rest on exact decimal totals. A summary can have as many
groups as there are providers, so places are given by slices of the sorted
groups, never by sorting all of them in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.aggregates import distinct_count, exact_ratio, rounded, rounded_ratio
from carelens.operators.ranking import positions
from carelens.plans import summaries as S
from carelens.plans.master import master_from_tables
from carelens.sources.exports import write_table
from carelens.workspace import output_dir

_NAMES = ("FIRST_NAME", "LAST_NAME", "ORGANIZATION_NAME")
_ORDER_TYPE = "struct<amount:double,exact:decimal(38,13)>"


@dataclass(frozen=True)
class _Summary:
    """A summary's group columns, its measure of rank, and which figures it shows."""

    name: str
    item: str
    order: str
    figures: Sequence[str]
    detail: str | None = None
    names: Sequence[str] = ()
    keeps_null: bool = False
    min_services: float | None = None


_SUMMARIES = (
    _Summary("specialty_payments", "PROVIDER_SPECIALTY", S.PAYMENT, (S.PAYMENT, S.SERVICES, S.PROVIDERS, S.MEAN_PAYMENT)),
    _Summary(
        "procedure_payments",
        "HCPCS_CODE",
        S.PAYMENT,
        (S.PAYMENT, S.SERVICES, S.PROVIDERS, S.MEAN_PAYMENT),
        detail="HCPCS_DESCRIPTION",
    ),
    _Summary("state_utilization", "PROVIDER_STATE", S.SERVICES, (S.SERVICES, S.BENEFICIARIES, S.PAYMENT, S.PROVIDERS)),
    _Summary(
        "specialty_weighted_payment",
        "PROVIDER_SPECIALTY",
        S.WEIGHTED_PAYMENT,
        (S.SERVICES, S.WEIGHTED_PAYMENT),
        min_services=S.MIN_WEIGHTED_SERVICES,
    ),
    _Summary(
        "provider_payments", "NPI", S.PAYMENT, (S.PAYMENT, S.SERVICES, S.CODES), detail="PROVIDER_STATE", names=_NAMES
    ),
    _Summary("place_of_service", "PLACE_OF_SERVICE", S.SERVICES, (S.SERVICES, S.PAYMENT, S.MEAN_PAYMENT), keeps_null=True),
)
_PROVIDER_TYPES = _Summary(
    "provider_type_volume", "ENROLLMENT_PROVIDER_TYPE", S.SERVICES, (S.SERVICES, S.PAYMENT, S.PROVIDERS)
)


def _groups(master: DataFrame, summary: _Summary) -> DataFrame:
    """The groups of a summary with rounded figures, and with ``_order`` and ``_key`` to sort them by."""
    rows = master if summary.keeps_null else master.where(F.col(summary.item).isNotNull())
    keys = [summary.item, *([summary.detail] if summary.detail else [])]
    totals = {
        S.SERVICES: S.services_total(),
        S.PAYMENT: S.payment_total(),
        S.BENEFICIARIES: S.beneficiaries_total(),
        "_rates": S.rate_total(),
        "_n": S.rate_count(),
        S.PROVIDERS: distinct_count("NPI"),
        S.CODES: distinct_count("HCPCS_CODE"),
    }
    needed = {S.MEAN_PAYMENT: ("_rates", "_n"), S.WEIGHTED_PAYMENT: (S.PAYMENT, S.SERVICES)}
    used = dict.fromkeys(part for figure in summary.figures for part in needed.get(figure, (figure,)))
    grouped = rows.groupBy(*keys).agg(*[totals[name].alias(f"_total{name}") for name in used])

    def total(name: str) -> Column:
        return F.col(f"_total{name}")

    if summary.min_services is not None:
        services = total(S.SERVICES)
        grouped = grouped.where(
            F.coalesce(services["exact"] >= F.lit(summary.min_services), services["amount"] >= summary.min_services)
        )
    if summary.names:
        # The names belong to the item. As group keys they would be held once per line, not once per item.
        grouped = grouped.join(rows.select(summary.item, *summary.names).distinct(), summary.item)
    order = exact_ratio(*map(total, needed[summary.order])) if summary.order in needed else total(summary.order)

    def figure(name: str) -> Column:
        if name in (S.PROVIDERS, S.CODES):
            return (total(name) if name in summary.figures else F.lit(None)).cast("bigint").alias(name)
        if name not in summary.figures:
            return F.lit(None).cast("double").alias(name)
        if name in needed:
            return rounded_ratio(*map(total, needed[name])).alias(name)
        return rounded(total(name), 2 if name == S.PAYMENT else 0).alias(name)

    figures = (
        S.PAYMENT, S.SERVICES, S.BENEFICIARIES, S.PROVIDERS, S.MEAN_PAYMENT, S.WEIGHTED_PAYMENT, S.CODES
    )
    return grouped.select(
        F.lit(summary.name).alias("summary"),
        F.col(summary.item).cast("string").alias("item"),
        (F.col(summary.detail) if summary.detail else F.lit(None).cast("string")).alias("detail"),
        *[(F.col(n) if n in summary.names else F.lit(None).cast("string")).alias(n) for n in _NAMES],
        *map(figure, figures),
        order.cast(_ORDER_TYPE).alias("_order"),
        # Providers are in order as numbers, all other groups as text.
        (F.col("NPI") if summary.item == "NPI" else F.lit(None).cast("bigint")).alias("_key"),
    )


def _placed(groups: DataFrame) -> DataFrame:
    order = [F.col("_order").desc(), F.col("_key"), F.col("item").asc_nulls_last(), F.col("detail").asc_nulls_last()]
    placed = positions(groups, "summary", order)
    return placed.select("summary", "position", *[c for c in groups.columns if c not in ("summary", "_order", "_key")])


def display_summaries(master: DataFrame) -> DataFrame:
    """All groups of six summaries of the master, in rank order and rounded.

    Ranks are those before rounding. ``item`` names the group; ``detail`` is a
    procedure's description or a provider's billing state.
    """
    return _placed(reduce(DataFrame.unionByName, [_groups(master, s) for s in _SUMMARIES]))


def display_provider_types(master: DataFrame) -> DataFrame:
    """Enrollment provider types by services, in rank order and rounded."""
    placed = _placed(_groups(master, _PROVIDER_TYPES))
    return placed.select("position", F.col("item").alias(_PROVIDER_TYPES.item), *_PROVIDER_TYPES.figures)


def display_summaries_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the provider types to the job folder and return the other six summaries of ``tables_dir``."""
    master = master_from_tables(spark, tables_dir)
    write_table(display_provider_types(master), output_dir(spark, "display_summaries", tables_dir, "provider_types"))
    return display_summaries(master)
