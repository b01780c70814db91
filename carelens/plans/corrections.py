"""Service lines to correct, and what corrections add to payment totals.

``inconsistent_figures`` lists figures that can't all be right together.
``repair_service_lines`` recovers lines and figures that are lost only because of
how a number is written. ``payment_completeness`` follows how each year's payment
grows and is corrected as lines load.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.aggregates import ratio, row_count, total
from carelens.functions.numbers import parse_double, parse_long
from carelens.functions.text import trim_spaces
from carelens.plans.cleaning import SERVICE_MEASURES, clean_services
from carelens.plans.reference_sql import MASTER_CTES
from carelens.schema import SERVICE_COLUMNS
from carelens.sources.exports import write_table
from carelens.sources.extracts import SERVICES_FIELDS, SERVICES_TABLE, quoted, read_table, select_fields
from carelens.workspace import output_dir

PAYMENT = "ESTIMATED_TOTAL_MEDICARE_PAYMENT"

# ---------------------------------------------------------------------------
# Figures that contradict each other

#: Each figure and what it can't be below: a number or another figure. Groups of
#: fewer than 11 beneficiaries are not published.
LOWER_BOUNDS = (
    ("TOTAL_BENEFICIARIES", 11),
    ("TOTAL_BENEFICIARY_DAY_SERVICES", "TOTAL_BENEFICIARIES"),
    ("TOTAL_SERVICES", "TOTAL_BENEFICIARY_DAY_SERVICES"),
    ("AVG_MEDICARE_PAYMENT", 0),
    ("AVG_MEDICARE_ALLOWED", "AVG_MEDICARE_PAYMENT"),
    ("AVG_SUBMITTED_CHARGE", "AVG_MEDICARE_ALLOWED"),
)


def inconsistent_figures(services_raw: DataFrame) -> DataFrame:
    """One row per clean line and figure that is below its lower bound; NULLs are never below."""

    def broken(figure: str, bound: str | int) -> Column:
        low = F.col(bound) if isinstance(bound, str) else F.lit(float(bound))
        found = F.struct(F.lit(figure).alias("figure"), F.col(figure).alias("value"), low.alias("lower_bound"))
        return F.when(low > F.col(figure), found)

    lines = clean_services(services_raw, ("data_year", "source_file", "loaded_at"))
    return lines.select("*", F.inline(F.array_compact(F.array(*[broken(*b) for b in LOWER_BOUNDS])))).select(
        "figure", "value", "lower_bound", "NPI", "HCPCS_CODE", "PLACE_OF_SERVICE", "data_year", "source_file", "loaded_at", PAYMENT
    )


INCONSISTENT_FIGURES_SQL = MASTER_CTES + " UNION ALL ".join(
    f"""SELECT '{figure}' AS figure, {figure} AS value, CAST({bound} AS DOUBLE) AS lower_bound, NPI, HCPCS_CODE,
  PLACE_OF_SERVICE, data_year, source_file, loaded_at, TOTAL_SERVICES * AVG_MEDICARE_PAYMENT AS {PAYMENT}
FROM conformed_services WHERE NPI IS NOT NULL AND HCPCS_CODE IS NOT NULL AND {figure} < {bound}
"""
    for figure, bound in LOWER_BOUNDS
)

# ---------------------------------------------------------------------------
# Numbers that are only written in an unusual way

#: Commas that part the digits before the decimal point into groups of three.
GROUPED_DIGITS = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+([.eE][^,]*)?\z"


def repaired_measure(text: Column) -> Column:
    """The text without one leading '$' and without commas between groups of three digits."""
    plain = trim_spaces(F.regexp_replace(trim_spaces(text), r"^\$", ""))
    return F.when(plain.rlike(GROUPED_DIGITS), F.replace(plain, F.lit(","), F.lit(""))).otherwise(plain)


def repaired_npi(text: Column) -> Column:
    """The text without one trailing '.0'."""
    return F.regexp_replace(trim_spaces(text), r"\.0\z", "")


def repair_service_lines(services_raw: DataFrame, corrected_path: str) -> DataFrame:
    """Write all service lines, repaired where cleaning can't read a number, and return the repaired ones.

    Only texts that the cleaning rules can't read are touched, and they stay NULL
    if they are no number after repair either. The table at ``corrected_path``
    holds the columns of ``clean_services``, so a master can be built from it;
    ``repaired`` marks the lines that gained a value, and ``recovered_payment`` is
    what the repair adds to payment totals.
    """
    raw = select_fields(services_raw, SERVICES_FIELDS, ("data_year", "source_file"))
    fields = {"Rndrng_NPI": (parse_long, repaired_npi)}
    fields |= {source: (parse_double, repaired_measure) for source, _ in SERVICE_MEASURES}
    texts, gained = {}, []
    for name, (parse, repair) in fields.items():
        text = quoted(name)
        better = parse(text).isNull() & parse(repair(text)).isNotNull()
        texts[name] = F.when(better, repair(text)).otherwise(text)
        gained.append(F.coalesce(better, F.lit(False)))
    # A payment needs the line's NPI, its services and its mean payment.
    needed = ("Rndrng_NPI", "Tot_Srvcs", "Avg_Mdcr_Pymt_Amt")
    unpaid = reduce(or_, [fields[name][0](quoted(name)).isNull() for name in needed])
    marked = raw.select(
        *[texts.get(c, quoted(c)).alias(c) for c in raw.columns],
        reduce(or_, gained).alias("repaired"),
        unpaid.alias("unpaid"),
    )
    lines = clean_services(marked, ("data_year", "source_file", "repaired", "unpaid"))
    recovered = F.when(F.col("unpaid"), F.coalesce(PAYMENT, F.lit(0.0))).otherwise(0.0)
    write_table(lines.withColumn("recovered_payment", recovered).drop("unpaid"), corrected_path)
    corrected = services_raw.sparkSession.read.parquet(corrected_path)
    return corrected.where("repaired").select(*SERVICE_COLUMNS, "data_year", "source_file", "recovered_payment")


# ---------------------------------------------------------------------------
# How complete a year's payment is


def payment_completeness(services_raw: DataFrame, session_time_zone: str) -> DataFrame:
    """Lines and payment of each data year as known at the end of each month (UTC) of loading.

    Of a line's versions loaded by then, the last one counts; of several, the one
    with the highest payment. Each version is known for a span of months. Lines are
    summed up by span first, so only spans, of which a year has few, are spread over
    their months.
    """
    key = ["NPI", "HCPCS_CODE", "PLACE_OF_SERVICE", "data_year"]
    loaded = F.to_utc_timestamp("loaded_at", session_time_zone)
    latest = (
        clean_services(services_raw, ("data_year", "loaded_at"))
        .withColumn("month", F.to_date(F.date_trunc("month", loaded)))
        .groupBy(*key, "month")
        .agg(F.max(F.struct("loaded_at", PAYMENT))[PAYMENT].alias("payment"))
    )
    until = F.add_months(F.lead("month").over(Window.partitionBy(*key).orderBy("month")), -1)
    spans = (
        latest.withColumn("until", until)
        .groupBy("data_year", "month", "until")
        .agg(row_count().alias("lines"), total("payment").alias("payment"))
    )
    # From here on there are at most as many rows as pairs of months in a year's loads.
    year = Window.partitionBy("data_year")
    last = F.coalesce("until", F.max("month").over(year))
    months = spans.withColumn("last", last).select(
        "data_year", "lines", "payment", F.explode(F.expr("sequence(month, last, interval 1 month)")).alias("month")
    )
    known = months.groupBy("data_year", "month").agg(
        F.sum("lines").alias("known_lines"), total("payment").alias("known_payment")
    )
    final = F.max_by(F.struct("known_payment"), "month").over(year)["known_payment"]
    age = (F.year("month") - F.col("data_year") - 1) * 12 + F.month("month")
    return known.select(
        "data_year", "month", age.cast("int").alias("age_months"), "known_lines", "known_payment",
        ratio(F.col("known_payment"), final).alias("completeness"),
    )


PAYMENT_COMPLETENESS_SQL = MASTER_CTES + f""",
months AS (
  SELECT data_year, CAST(unnest(generate_series(date_trunc('month', min(loaded_at)),
    date_trunc('month', max(loaded_at)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM clean_services GROUP BY data_year
),
versions AS (
  SELECT m.data_year, m.month, {PAYMENT} AS payment, row_number() OVER (
    PARTITION BY m.month, NPI, HCPCS_CODE, PLACE_OF_SERVICE, m.data_year
    ORDER BY loaded_at DESC, {PAYMENT} DESC NULLS LAST) AS rn
  FROM months m JOIN clean_services s ON s.data_year = m.data_year AND s.loaded_at < m.month + INTERVAL 1 MONTH
),
known AS (
  SELECT data_year, month, count(*) AS known_lines, sum(payment) AS known_payment
  FROM versions WHERE rn = 1 GROUP BY data_year, month
)
SELECT data_year, month, CAST((year(month) - data_year - 1) * 12 + month(month) AS INTEGER) AS age_months,
  known_lines, known_payment, known_payment / nullif(last_value(known_payment) OVER (
    PARTITION BY data_year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS completeness
FROM known
"""


# ---------------------------------------------------------------------------
# Runs over a folder of stored extracts


def inconsistent_figures_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`inconsistent_figures` over the extract in ``tables_dir``."""
    return inconsistent_figures(read_table(spark, tables_dir, SERVICES_TABLE))


def repair_service_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`repair_service_lines` over the extract in ``tables_dir``; all lines go to the job folder."""
    path = output_dir(spark, "repair_service_lines", tables_dir, "services")
    return repair_service_lines(read_table(spark, tables_dir, SERVICES_TABLE), path)


def payment_completeness_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`payment_completeness` over the extract in ``tables_dir``."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return payment_completeness(read_table(spark, tables_dir, SERVICES_TABLE), zone)
