"""Links between service lines and enrollment beyond the provider identifier.

``enrollment_in_force`` attaches what was known when a line was loaded.
``suggested_matches`` finds, by name and state, the enrollment of providers
whose identifier has none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.text import trim_spaces
from carelens.plans.cleaning import clean_enrollment, clean_services
from carelens.plans.master import DIFFERENT, MATCH, NO_ENROLLMENT_MATCH
from carelens.plans.reference_sql import MASTER_CTES
from carelens.sources.extracts import (
    ENROLLMENT_FIELDS,
    ENROLLMENT_TABLE,
    SERVICES_FIELDS,
    SERVICES_TABLE,
    read_table,
    select_fields,
)

_NAME_FIELDS = ("Rndrng_Prvdr_Ent_Cd", "Rndrng_Prvdr_Last_Org_Name", "Rndrng_Prvdr_First_Name")


def enrollment_in_force(services: DataFrame, enrollment: DataFrame, session_time_zone: str) -> DataFrame:
    """Each clean service line with the enrollment extract that was the latest when it was loaded.

    ``services`` carries ``data_year`` and ``loaded_at``, ``enrollment`` carries
    ``extract_date``. A provider's extracts are put in order with the days on
    which its lines were loaded, each day once, so the last extract before a day
    is found in one pass: no line meets all extracts of its provider, and a
    provider with very many lines is a few thousand days. Lines then join by
    provider and day.

    ``state_match`` compares the billed state with all states of that extract.
    """
    extracts = enrollment.groupBy("NPI", F.col("extract_date").alias("day")).agg(
        # States are few; the set holds each once.
        F.collect_set("ENROLLMENT_STATE").alias("states")
    )
    lines = services.withColumn("_day", F.to_date(F.to_utc_timestamp("loaded_at", session_time_zone)))
    days = lines.select("NPI", F.col("_day").alias("day")).distinct()
    events = extracts.select("NPI", "day", F.struct("day", "states").alias("extract")).unionByName(
        days.withColumn("extract", F.lit(None)), allowMissingColumns=True
    )
    # An extract counts from its own day on: rows of one day see each other.
    known = Window.partitionBy("NPI").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = (
        events.withColumn("latest", F.max("extract.day").over(known))
        .where(F.col("extract").isNull() & F.col("latest").isNotNull())
        .select("NPI", F.col("day").alias("_day"), F.col("latest").alias("day"))
        .join(extracts, ["NPI", "day"])
    )
    states = F.coalesce("states", F.array().cast("array<string>"))
    return lines.join(in_force, ["NPI", "_day"], "left").select(
        "NPI",
        "HCPCS_CODE",
        "PLACE_OF_SERVICE",
        "PROVIDER_STATE",
        "data_year",
        "loaded_at",
        F.col("day").alias("extract_date"),
        F.size(states).cast("bigint").alias("enrolled_states"),
        F.when(F.array_contains(states, F.col("PROVIDER_STATE")), F.lit(MATCH))
        .when(F.size(states) == 0, F.lit(NO_ENROLLMENT_MATCH))
        .otherwise(F.lit(DIFFERENT))
        .alias("state_match"),
    )


ENROLLMENT_IN_FORCE_SQL = MASTER_CTES + """
, extracts AS (
  SELECT NPI, extract_date, count(DISTINCT ENROLLMENT_STATE) AS states,
    coalesce(list(DISTINCT ENROLLMENT_STATE) FILTER (ENROLLMENT_STATE IS NOT NULL), []) AS names
  FROM clean_enrollment GROUP BY NPI, extract_date
)
SELECT s.NPI, s.HCPCS_CODE, s.PLACE_OF_SERVICE, s.PROVIDER_STATE, s.data_year, s.loaded_at,
  e.extract_date, coalesce(e.states, 0) AS enrolled_states,
  CASE WHEN coalesce(list_contains(e.names, s.PROVIDER_STATE), false) THEN 'MATCH'
       WHEN coalesce(e.states, 0) = 0 THEN 'NO_ENROLLMENT_MATCH' ELSE 'DIFFERENT' END AS state_match
FROM clean_services s ASOF LEFT JOIN extracts e
  ON s.NPI = e.NPI AND CAST(s.loaded_at AS TIMESTAMP)::DATE >= e.extract_date
"""


def _name_key(state: Column, *names: Column) -> Column:
    """State and names as one text; NULL if any of them is missing or blank."""
    parts = [F.nullif(F.upper(trim_spaces(p)), F.lit("")) for p in (state, *names)]
    # With their lengths, so that different parts never give the same text.
    return F.concat(*[F.concat(F.length(p).cast("string"), F.lit(":"), p) for p in parts])


def suggested_matches(services: DataFrame, enrollment: DataFrame) -> DataFrame:
    """For each billing provider without enrollment: how many enrolled providers have its name and state.

    ``services`` carries the provider's kind and names as delivered. An
    organisation goes by its name, a person by last and first name, each with
    the state. ``suggested_npi`` is the only such provider, NULL if there are
    none or several.

    Providers with the same names and states share their candidates, so these
    are listed once for each different set of names, not for each provider; a
    frequent name does not meet all its bearers on both sides.
    """
    kind, last, first = (F.col(f) for f in _NAME_FIELDS)
    state = F.col("PROVIDER_STATE")
    key = F.when(kind == "O", F.concat(F.lit("O"), _name_key(state, last))).otherwise(
        F.concat(F.lit("P"), _name_key(state, last, first))
    )
    unmatched = services.select("NPI", key.alias("key")).distinct()
    unmatched = unmatched.join(enrollment.select("NPI").distinct(), "NPI", "left_anti")
    # A set of keys is told by its size and 128 bits of hashes, as it may be of any size.
    same = unmatched.groupBy("NPI").agg(
        F.count("key").alias("n"),
        F.bit_xor(F.xxhash64("key")).alias("h1"),
        F.bit_xor(F.xxhash64("key", F.lit("second"))).alias("h2"),
    )
    sets = ["n", "h1", "h2"]
    one_of_each = same.where("n > 0").groupBy(*sets).agg(F.min("NPI").alias("NPI"))

    enrolled_state = F.col("ENROLLMENT_STATE")
    names = F.array(
        F.concat(F.lit("O"), _name_key(enrolled_state, F.col("ORGANIZATION_NAME"))),
        F.concat(F.lit("P"), _name_key(enrolled_state, F.col("LAST_NAME"), F.col("FIRST_NAME"))),
    )
    enrolled = enrollment.select(F.col("NPI").alias("candidate"), F.explode(names).alias("key")).dropna().distinct()
    found = (
        one_of_each.join(unmatched, "NPI")
        .join(enrolled, "key")
        .groupBy(*sets)
        .agg(F.count_distinct("candidate").alias("candidates"), F.min("candidate").alias("first"))
    )
    return same.join(found, sets, "left").select(
        "NPI",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("first")).alias("suggested_npi"),
    )


SUGGESTED_MATCHES_SQL = MASTER_CTES + """
, lines AS (
  SELECT DISTINCT TRY_CAST(trim(Rndrng_NPI, ' ') AS BIGINT) AS NPI,
    Rndrng_Prvdr_Ent_Cd = 'O' AS is_organization,
    nullif(upper(trim(Rndrng_Prvdr_State_Abrvtn, ' ')), '') AS state,
    nullif(upper(trim(Rndrng_Prvdr_Last_Org_Name, ' ')), '') AS last,
    nullif(upper(trim(Rndrng_Prvdr_First_Name, ' ')), '') AS first
  FROM provider_services
  WHERE regexp_full_match(trim(Rndrng_NPI, ' '), '[+-]?[0-9]+') AND HCPCS_Cd IS NOT NULL
), pairs AS (
  SELECT DISTINCT l.NPI, e.NPI AS candidate FROM lines l JOIN clean_enrollment e
    ON l.state = e.ENROLLMENT_STATE AND l.last =
       upper(CASE WHEN l.is_organization THEN e.ORGANIZATION_NAME ELSE e.LAST_NAME END)
    AND (l.is_organization OR l.first = upper(e.FIRST_NAME))
)
SELECT u.NPI, count(p.candidate) AS candidates,
  CASE WHEN count(p.candidate) = 1 THEN min(p.candidate) END AS suggested_npi
FROM (SELECT DISTINCT NPI FROM lines WHERE NPI IS NOT NULL AND NPI NOT IN (SELECT NPI FROM clean_enrollment)) u
LEFT JOIN pairs p USING (NPI) GROUP BY u.NPI
"""


# ---------------------------------------------------------------------------
# Runs over a folder of stored extracts


def _enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = select_fields(read_table(spark, tables_dir, ENROLLMENT_TABLE), ENROLLMENT_FIELDS, ("extract_date",))
    return clean_enrollment(fields, keep=("extract_date",))


def enrollment_in_force_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`enrollment_in_force` over the extracts stored in ``tables_dir``."""
    keep = ("data_year", "loaded_at")
    services = clean_services(select_fields(read_table(spark, tables_dir, SERVICES_TABLE), SERVICES_FIELDS, keep), keep)
    return enrollment_in_force(services, _enrollment(spark, tables_dir), spark.conf.get("spark.sql.session.timeZone"))


def suggested_matches_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`suggested_matches` over the extracts stored in ``tables_dir``."""
    raw = read_table(spark, tables_dir, SERVICES_TABLE)
    services = clean_services(select_fields(raw, SERVICES_FIELDS, _NAME_FIELDS), _NAME_FIELDS)
    return suggested_matches(services, _enrollment(spark, tables_dir))
