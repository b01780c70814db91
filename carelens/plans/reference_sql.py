"""DuckDB SQL stating what the master reports return, used to test them.

Each constant is a complete query over the raw tables registered as views
under their names (``provider_services``, ``provider_enrollment``,
``state_codes``). They restate the cleaning rules independently of the Spark
code: ASCII-space trimming, strict number patterns, one enrollment row per NPI
holding the smallest non-NULL value per column, and the state-agreement label.
"""

from __future__ import annotations

_LONG = "CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}, ' ') AS BIGINT) END"
_DOUBLE = (
    "CASE WHEN regexp_full_match(trim({c}, ' '), "
    "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END"
)


def _long(c: str) -> str:
    return _LONG.format(c=c)


def _double(c: str) -> str:
    return _DOUBLE.format(c=c)


# Clean services, clean enrollment, the dimension and the master as CTEs.
MASTER_CTES = f"""
WITH conformed_services AS (
  SELECT
    {_long('Rndrng_NPI')} AS NPI,
    trim(Rndrng_Prvdr_Type, ' ') AS PROVIDER_SPECIALTY,
    upper(trim(Rndrng_Prvdr_State_Abrvtn, ' ')) AS PROVIDER_STATE,
    trim(HCPCS_Cd, ' ') AS HCPCS_CODE,
    trim(HCPCS_Desc, ' ') AS HCPCS_DESCRIPTION,
    trim(Place_Of_Srvc, ' ') AS PLACE_OF_SERVICE,
    {_double('Tot_Benes')} AS TOTAL_BENEFICIARIES,
    {_double('Tot_Srvcs')} AS TOTAL_SERVICES,
    {_double('Tot_Bene_Day_Srvcs')} AS TOTAL_BENEFICIARY_DAY_SERVICES,
    {_double('Avg_Sbmtd_Chrg')} AS AVG_SUBMITTED_CHARGE,
    {_double('Avg_Mdcr_Alowd_Amt')} AS AVG_MEDICARE_ALLOWED,
    {_double('Avg_Mdcr_Pymt_Amt')} AS AVG_MEDICARE_PAYMENT,
    {_double('Avg_Mdcr_Stdzd_Amt')} AS AVG_STANDARDIZED_PAYMENT,
    data_year, loaded_at, source_file
  FROM provider_services
),
clean_services AS (
  SELECT NPI, PROVIDER_SPECIALTY, PROVIDER_STATE, HCPCS_CODE, HCPCS_DESCRIPTION,
    PLACE_OF_SERVICE, TOTAL_BENEFICIARIES, TOTAL_SERVICES, TOTAL_BENEFICIARY_DAY_SERVICES,
    AVG_SUBMITTED_CHARGE, AVG_MEDICARE_ALLOWED, AVG_MEDICARE_PAYMENT, AVG_STANDARDIZED_PAYMENT,
    TOTAL_SERVICES * AVG_MEDICARE_PAYMENT AS ESTIMATED_TOTAL_MEDICARE_PAYMENT,
    TOTAL_SERVICES * AVG_SUBMITTED_CHARGE AS ESTIMATED_TOTAL_SUBMITTED_CHARGE,
    data_year, loaded_at
  FROM conformed_services
  WHERE NPI IS NOT NULL AND HCPCS_CODE IS NOT NULL
),
clean_enrollment AS (
  SELECT * FROM (
    SELECT
      {_long('NPI')} AS NPI,
      trim(PROVIDER_TYPE_DESC, ' ') AS ENROLLMENT_PROVIDER_TYPE,
      upper(trim(STATE_CD, ' ')) AS ENROLLMENT_STATE,
      trim(FIRST_NAME, ' ') AS FIRST_NAME,
      trim(MDL_NAME, ' ') AS MIDDLE_NAME,
      trim(LAST_NAME, ' ') AS LAST_NAME,
      trim(ORG_NAME, ' ') AS ORGANIZATION_NAME,
      ENRLMT_ID, extract_date
    FROM provider_enrollment
  ) WHERE NPI IS NOT NULL
),
enrollment_dimension AS (
  SELECT NPI,
    min(ENROLLMENT_PROVIDER_TYPE) AS ENROLLMENT_PROVIDER_TYPE,
    min(ENROLLMENT_STATE) AS ENROLLMENT_STATE,
    min(FIRST_NAME) AS FIRST_NAME,
    min(MIDDLE_NAME) AS MIDDLE_NAME,
    min(LAST_NAME) AS LAST_NAME,
    min(ORGANIZATION_NAME) AS ORGANIZATION_NAME,
    count(*) AS ENROLLMENT_RECORD_COUNT,
    count(DISTINCT ENROLLMENT_PROVIDER_TYPE) AS DISTINCT_ENROLLMENT_TYPES,
    count(DISTINCT ENROLLMENT_STATE) AS DISTINCT_ENROLLMENT_STATES
  FROM clean_enrollment GROUP BY NPI
),
master AS (
  SELECT s.NPI, s.PROVIDER_SPECIALTY, nullif(s.PROVIDER_STATE, '') AS PROVIDER_STATE,
    s.HCPCS_CODE, s.HCPCS_DESCRIPTION, s.PLACE_OF_SERVICE, s.TOTAL_BENEFICIARIES,
    s.TOTAL_SERVICES, s.TOTAL_BENEFICIARY_DAY_SERVICES, s.AVG_SUBMITTED_CHARGE,
    s.AVG_MEDICARE_ALLOWED, s.AVG_MEDICARE_PAYMENT, s.AVG_STANDARDIZED_PAYMENT,
    s.ESTIMATED_TOTAL_MEDICARE_PAYMENT, s.ESTIMATED_TOTAL_SUBMITTED_CHARGE,
    d.ENROLLMENT_PROVIDER_TYPE, d.ENROLLMENT_STATE, d.FIRST_NAME, d.MIDDLE_NAME,
    d.LAST_NAME, d.ORGANIZATION_NAME, d.ENROLLMENT_RECORD_COUNT,
    d.DISTINCT_ENROLLMENT_TYPES, d.DISTINCT_ENROLLMENT_STATES,
    CASE WHEN s.PROVIDER_STATE = d.ENROLLMENT_STATE THEN 'MATCH'
         WHEN d.ENROLLMENT_STATE IS NULL THEN 'NO_ENROLLMENT_MATCH'
         ELSE 'DIFFERENT' END AS STATE_MATCH
  FROM clean_services s LEFT JOIN enrollment_dimension d ON s.NPI = d.NPI
)
"""

# The fifteen clean services columns.
_SERVICE_COLS = (
    "NPI, PROVIDER_SPECIALTY, PROVIDER_STATE, HCPCS_CODE, HCPCS_DESCRIPTION, PLACE_OF_SERVICE, "
    "TOTAL_BENEFICIARIES, TOTAL_SERVICES, TOTAL_BENEFICIARY_DAY_SERVICES, AVG_SUBMITTED_CHARGE, "
    "AVG_MEDICARE_ALLOWED, AVG_MEDICARE_PAYMENT, AVG_STANDARDIZED_PAYMENT, "
    "ESTIMATED_TOTAL_MEDICARE_PAYMENT, ESTIMATED_TOTAL_SUBMITTED_CHARGE"
)

READ_SERVICES_EXTRACT_SQL = """
SELECT Rndrng_NPI, Rndrng_Prvdr_Type, Rndrng_Prvdr_State_Abrvtn, HCPCS_Cd, HCPCS_Desc,
  Place_Of_Srvc, Tot_Benes, Tot_Srvcs, Tot_Bene_Day_Srvcs, Avg_Sbmtd_Chrg,
  Avg_Mdcr_Alowd_Amt, Avg_Mdcr_Pymt_Amt, Avg_Mdcr_Stdzd_Amt
FROM provider_services
"""

READ_ENROLLMENT_EXTRACT_SQL = """
SELECT NPI, PROVIDER_TYPE_DESC, STATE_CD, FIRST_NAME, MDL_NAME, LAST_NAME, ORG_NAME
FROM provider_enrollment
"""

CLEAN_SERVICES_SQL = MASTER_CTES + f"SELECT {_SERVICE_COLS} FROM clean_services"

CLEAN_ENROLLMENT_SQL = MASTER_CTES + """
SELECT NPI, ENROLLMENT_PROVIDER_TYPE, ENROLLMENT_STATE, FIRST_NAME, MIDDLE_NAME, LAST_NAME,
  ORGANIZATION_NAME FROM clean_enrollment
"""

ENROLLMENT_DIMENSION_SQL = MASTER_CTES + "SELECT * FROM enrollment_dimension"

MASTER_SQL = MASTER_CTES + "SELECT * FROM master"

KEY_UNIQUENESS_SQL = MASTER_CTES + """
SELECT 'clean_enrollment' AS dataset, count(*) AS row_count,
  count(DISTINCT NPI) + max(CASE WHEN NPI IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
  count(*) = count(DISTINCT NPI) + max(CASE WHEN NPI IS NULL THEN 1 ELSE 0 END) AS is_unique
FROM clean_enrollment
UNION ALL
SELECT 'enrollment_dimension', count(*), count(DISTINCT NPI), count(*) = count(DISTINCT NPI)
FROM enrollment_dimension
"""

JOIN_ROW_PRESERVATION_SQL = MASTER_CTES + """
SELECT b.rows_before, b.npis_before, a.rows_after, b.rows_before = a.rows_after AS preserved
FROM (SELECT count(*) AS rows_before, count(DISTINCT NPI) AS npis_before FROM clean_services) b,
     (SELECT count(*) AS rows_after FROM master) a
"""

MATCH_RATE_SQL = MASTER_CTES + """
SELECT count(ENROLLMENT_PROVIDER_TYPE) AS matched_rows,
  count(*) - count(ENROLLMENT_PROVIDER_TYPE) AS unmatched_rows,
  CAST(round(CAST(100.0 * count(ENROLLMENT_PROVIDER_TYPE) / nullif(count(*), 0) AS DECIMAL(38, 12)), 2) AS DOUBLE)
    AS match_rate_pct
FROM master
"""

STATE_MATCH_COUNTS_SQL = MASTER_CTES + """
SELECT STATE_MATCH, count(*) AS row_count FROM master GROUP BY STATE_MATCH
"""

MASTER_READBACK_SQL = MASTER_CTES + """
SELECT count(*) AS row_count, 25 AS column_count, count(*) AS rows_written, true AS matches
FROM master
"""

SPECIALTY_PAYMENTS_SQL = MASTER_CTES + """
SELECT PROVIDER_SPECIALTY,
  sum(ESTIMATED_TOTAL_MEDICARE_PAYMENT) AS ESTIMATED_MEDICARE_PAYMENT,
  sum(TOTAL_SERVICES) AS TOTAL_SERVICES,
  count(DISTINCT NPI) AS UNIQUE_PROVIDERS,
  avg(AVG_MEDICARE_PAYMENT) AS AVERAGE_PAYMENT_PER_SERVICE
FROM master WHERE PROVIDER_SPECIALTY IS NOT NULL
GROUP BY PROVIDER_SPECIALTY
ORDER BY ESTIMATED_MEDICARE_PAYMENT DESC NULLS LAST, PROVIDER_SPECIALTY ASC NULLS LAST
"""

PROCEDURE_PAYMENTS_SQL = MASTER_CTES + """
SELECT HCPCS_CODE, HCPCS_DESCRIPTION,
  sum(ESTIMATED_TOTAL_MEDICARE_PAYMENT) AS ESTIMATED_MEDICARE_PAYMENT,
  sum(TOTAL_SERVICES) AS TOTAL_SERVICES,
  count(DISTINCT NPI) AS UNIQUE_PROVIDERS,
  avg(AVG_MEDICARE_PAYMENT) AS AVERAGE_PAYMENT_PER_SERVICE
FROM master WHERE HCPCS_CODE IS NOT NULL
GROUP BY HCPCS_CODE, HCPCS_DESCRIPTION
ORDER BY ESTIMATED_MEDICARE_PAYMENT DESC NULLS LAST, HCPCS_CODE ASC NULLS LAST,
  HCPCS_DESCRIPTION ASC NULLS LAST
"""

STATE_UTILIZATION_SQL = MASTER_CTES + """
SELECT PROVIDER_STATE,
  sum(TOTAL_SERVICES) AS TOTAL_SERVICES,
  sum(TOTAL_BENEFICIARIES) AS TOTAL_BENEFICIARIES,
  sum(ESTIMATED_TOTAL_MEDICARE_PAYMENT) AS ESTIMATED_MEDICARE_PAYMENT,
  count(DISTINCT NPI) AS UNIQUE_PROVIDERS
FROM master WHERE PROVIDER_STATE IS NOT NULL
GROUP BY PROVIDER_STATE
ORDER BY TOTAL_SERVICES DESC NULLS LAST, PROVIDER_STATE ASC NULLS LAST
"""

PROVIDER_TYPE_VOLUME_SQL = MASTER_CTES + """
SELECT ENROLLMENT_PROVIDER_TYPE,
  sum(TOTAL_SERVICES) AS TOTAL_SERVICES,
  sum(ESTIMATED_TOTAL_MEDICARE_PAYMENT) AS ESTIMATED_MEDICARE_PAYMENT,
  count(DISTINCT NPI) AS UNIQUE_PROVIDERS
FROM master WHERE ENROLLMENT_PROVIDER_TYPE IS NOT NULL
GROUP BY ENROLLMENT_PROVIDER_TYPE
ORDER BY TOTAL_SERVICES DESC NULLS LAST, ENROLLMENT_PROVIDER_TYPE ASC NULLS LAST
"""

SPECIALTY_WEIGHTED_PAYMENT_SQL = MASTER_CTES + """
SELECT PROVIDER_SPECIALTY, TOTAL_SERVICES,
  payment / nullif(TOTAL_SERVICES, 0) AS WEIGHTED_AVERAGE_PAYMENT_PER_SERVICE
FROM (
  SELECT PROVIDER_SPECIALTY, sum(TOTAL_SERVICES) AS TOTAL_SERVICES,
    sum(ESTIMATED_TOTAL_MEDICARE_PAYMENT) AS payment
  FROM master WHERE PROVIDER_SPECIALTY IS NOT NULL GROUP BY PROVIDER_SPECIALTY
) WHERE TOTAL_SERVICES >= 10000
ORDER BY WEIGHTED_AVERAGE_PAYMENT_PER_SERVICE DESC NULLS LAST, PROVIDER_SPECIALTY ASC NULLS LAST
"""

PROVIDER_PAYMENTS_SQL = MASTER_CTES + """
SELECT NPI, min(FIRST_NAME) AS FIRST_NAME, min(LAST_NAME) AS LAST_NAME,
  min(ORGANIZATION_NAME) AS ORGANIZATION_NAME, PROVIDER_STATE,
  sum(ESTIMATED_TOTAL_MEDICARE_PAYMENT) AS ESTIMATED_MEDICARE_PAYMENT,
  sum(TOTAL_SERVICES) AS TOTAL_SERVICES,
  count(DISTINCT HCPCS_CODE) AS DISTINCT_HCPCS_CODES
FROM master GROUP BY NPI, PROVIDER_STATE
ORDER BY ESTIMATED_MEDICARE_PAYMENT DESC NULLS LAST, NPI ASC NULLS LAST, PROVIDER_STATE ASC NULLS LAST
"""

PLACE_OF_SERVICE_SQL = MASTER_CTES + """
SELECT PLACE_OF_SERVICE,
  sum(TOTAL_SERVICES) AS TOTAL_SERVICES,
  sum(ESTIMATED_TOTAL_MEDICARE_PAYMENT) AS ESTIMATED_MEDICARE_PAYMENT,
  avg(AVG_MEDICARE_PAYMENT) AS AVERAGE_PAYMENT_PER_SERVICE
FROM master GROUP BY PLACE_OF_SERVICE
ORDER BY TOTAL_SERVICES DESC NULLS LAST, PLACE_OF_SERVICE ASC NULLS LAST
"""

# Exact decimal forms of services and payment, as the display rounding uses.
_EXACT_SERVICES = "CAST(TOTAL_SERVICES AS DECIMAL(17,3))"
_EXACT_PAYMENT = f"({_EXACT_SERVICES} * CAST(AVG_MEDICARE_PAYMENT AS DECIMAL(20,10)))"

TOP_SPECIALTIES_CSV_SQL = MASTER_CTES + f"""
SELECT PROVIDER_SPECIALTY,
  CAST(round(payment, 2) AS DOUBLE) AS ESTIMATED_MEDICARE_PAYMENT,
  CAST(round(services, 0) AS DOUBLE) AS TOTAL_SERVICES,
  UNIQUE_PROVIDERS,
  CAST(round(CAST(mean_sum / nullif(mean_n, 0) AS DECIMAL(38,10)), 2) AS DOUBLE)
    AS AVERAGE_PAYMENT_PER_SERVICE
FROM (
  SELECT PROVIDER_SPECIALTY, sum({_EXACT_PAYMENT}) AS payment, sum({_EXACT_SERVICES}) AS services,
    count(DISTINCT NPI) AS UNIQUE_PROVIDERS,
    sum(CAST(AVG_MEDICARE_PAYMENT AS DECIMAL(20,10))) AS mean_sum,
    count(AVG_MEDICARE_PAYMENT) AS mean_n
  FROM master WHERE PROVIDER_SPECIALTY IS NOT NULL GROUP BY PROVIDER_SPECIALTY
)
ORDER BY payment DESC NULLS LAST, PROVIDER_SPECIALTY ASC NULLS LAST
LIMIT 20
"""

TOP_STATES_CSV_SQL = MASTER_CTES + f"""
SELECT PROVIDER_STATE,
  CAST(round(services, 0) AS DOUBLE) AS TOTAL_SERVICES,
  CAST(round(benes, 0) AS DOUBLE) AS TOTAL_BENEFICIARIES,
  CAST(round(payment, 2) AS DOUBLE) AS ESTIMATED_MEDICARE_PAYMENT,
  UNIQUE_PROVIDERS
FROM (
  SELECT PROVIDER_STATE, sum({_EXACT_SERVICES}) AS services,
    sum(CAST(TOTAL_BENEFICIARIES AS DECIMAL(17,3))) AS benes,
    sum({_EXACT_PAYMENT}) AS payment, count(DISTINCT NPI) AS UNIQUE_PROVIDERS
  FROM master WHERE PROVIDER_STATE IS NOT NULL GROUP BY PROVIDER_STATE
)
ORDER BY services DESC NULLS LAST, PROVIDER_STATE ASC NULLS LAST
LIMIT 20
"""

CHART_SERIES_SQL = MASTER_CTES + f"""
, spec AS (
  SELECT 'specialty_payment' AS series, PROVIDER_SPECIALTY AS label,
    CAST(round(v, 2) AS DOUBLE) AS value,
    row_number() OVER (ORDER BY v DESC NULLS LAST, PROVIDER_SPECIALTY ASC NULLS LAST) AS rnk
  FROM (SELECT PROVIDER_SPECIALTY, sum({_EXACT_PAYMENT}) AS v FROM master
        WHERE PROVIDER_SPECIALTY IS NOT NULL GROUP BY PROVIDER_SPECIALTY)
), proc AS (
  SELECT 'procedure_payment' AS series, HCPCS_CODE AS label,
    CAST(round(v, 2) AS DOUBLE) AS value,
    row_number() OVER (ORDER BY v DESC NULLS LAST, HCPCS_CODE ASC NULLS LAST,
                       HCPCS_DESCRIPTION ASC NULLS LAST) AS rnk
  FROM (SELECT HCPCS_CODE, HCPCS_DESCRIPTION, sum({_EXACT_PAYMENT}) AS v FROM master
        WHERE HCPCS_CODE IS NOT NULL GROUP BY HCPCS_CODE, HCPCS_DESCRIPTION)
), st AS (
  SELECT 'state_services' AS series, PROVIDER_STATE AS label,
    CAST(round(v, 0) AS DOUBLE) AS value,
    row_number() OVER (ORDER BY v DESC NULLS LAST, PROVIDER_STATE ASC NULLS LAST) AS rnk
  FROM (SELECT PROVIDER_STATE, sum({_EXACT_SERVICES}) AS v FROM master
        WHERE PROVIDER_STATE IS NOT NULL GROUP BY PROVIDER_STATE)
), top AS (
  SELECT * FROM spec WHERE rnk <= 10
  UNION ALL SELECT * FROM proc WHERE rnk <= 10
  UNION ALL SELECT * FROM st WHERE rnk <= 10
)
SELECT series,
  CAST(row_number() OVER (PARTITION BY series ORDER BY value ASC NULLS FIRST,
       label ASC NULLS FIRST, rnk) AS INTEGER) AS position,
  label, value
FROM top
"""

CLEAN_EXTRACTS_SQL = MASTER_CTES + """
SELECT 'provider_services' AS table_name, (SELECT count(*) FROM provider_services) AS raw_rows,
  (SELECT count(*) FROM clean_services) AS clean_rows,
  (SELECT count(*) FROM provider_services) - (SELECT count(*) FROM clean_services) AS dropped_rows
UNION ALL
SELECT 'provider_enrollment', (SELECT count(*) FROM provider_enrollment),
  (SELECT count(*) FROM clean_enrollment),
  (SELECT count(*) FROM provider_enrollment) - (SELECT count(*) FROM clean_enrollment)
"""

TABLE_SHAPE_SQL = MASTER_CTES + """
SELECT 'provider_services' AS table_name, count(*) AS row_count, 23 AS column_count
FROM provider_services
UNION ALL SELECT 'provider_enrollment', count(*), 12 FROM provider_enrollment
UNION ALL SELECT 'master', count(*), 25 FROM master
"""

DISTINCT_KEY_COUNT_SQL = """
SELECT 'provider_services' AS table_name, count(*) AS distinct_keys
FROM (SELECT Rndrng_NPI FROM provider_services GROUP BY Rndrng_NPI)
UNION ALL
SELECT 'provider_enrollment', count(*) FROM (SELECT NPI FROM provider_enrollment GROUP BY NPI)
"""

DUPLICATE_KEY_COUNT_SQL = """
SELECT 'provider_services' AS table_name, count(*) AS duplicated_keys
FROM (SELECT Rndrng_NPI FROM provider_services GROUP BY Rndrng_NPI HAVING count(*) > 1)
UNION ALL
SELECT 'provider_enrollment', count(*)
FROM (SELECT NPI FROM provider_enrollment GROUP BY NPI HAVING count(*) > 1)
"""

PARTITION_LAYOUT_SQL = MASTER_CTES + """
SELECT PROVIDER_STATE, count(*) AS row_count FROM master GROUP BY PROVIDER_STATE
"""

# Raw columns of each extract, in stored order.
SERVICES_RAW_COLUMNS = (
    "Rndrng_NPI", "Rndrng_Prvdr_Last_Org_Name", "Rndrng_Prvdr_First_Name", "Rndrng_Prvdr_Crdntls",
    "Rndrng_Prvdr_Ent_Cd", "Rndrng_Prvdr_City", "Rndrng_Prvdr_State_Abrvtn", "Rndrng_Prvdr_Zip5",
    "Rndrng_Prvdr_Type", "HCPCS_Cd", "HCPCS_Desc", "HCPCS_Drug_Ind", "Place_Of_Srvc", "Tot_Benes",
    "Tot_Srvcs", "Tot_Bene_Day_Srvcs", "Avg_Sbmtd_Chrg", "Avg_Mdcr_Alowd_Amt", "Avg_Mdcr_Pymt_Amt",
    "Avg_Mdcr_Stdzd_Amt", "data_year", "source_file", "loaded_at",
)
ENROLLMENT_RAW_COLUMNS = (
    "NPI", "MULTIPLE_NPI_FLAG", "PECOS_ASCT_CNTL_ID", "ENRLMT_ID", "PROVIDER_TYPE_CD",
    "PROVIDER_TYPE_DESC", "STATE_CD", "FIRST_NAME", "MDL_NAME", "LAST_NAME", "ORG_NAME",
    "extract_date",
)

NULL_COUNTS_SERVICES_SQL = (
    "SELECT "
    + ", ".join(f"count(*) - count({c}) AS {c}" for c in SERVICES_RAW_COLUMNS)
    + " FROM provider_services"
)

NULL_COUNTS_ENROLLMENT_SQL = (
    "SELECT "
    + ", ".join(f"count(*) - count({c}) AS {c}" for c in ENROLLMENT_RAW_COLUMNS)
    + " FROM provider_enrollment"
)

PUBLISH_SUMMARIES_SQL = MASTER_CTES + """
SELECT 'specialty_payments' AS output_name, 'parquet' AS format,
  (SELECT count(DISTINCT PROVIDER_SPECIALTY) FROM master) AS row_count
UNION ALL SELECT 'hcpcs_payments', 'parquet',
  (SELECT count(*) FROM (SELECT DISTINCT HCPCS_CODE, HCPCS_DESCRIPTION FROM master WHERE HCPCS_CODE IS NOT NULL))
UNION ALL SELECT 'state_utilization', 'parquet', (SELECT count(DISTINCT PROVIDER_STATE) FROM master)
UNION ALL SELECT 'provider_types', 'parquet',
  (SELECT count(DISTINCT ENROLLMENT_PROVIDER_TYPE) FROM master)
UNION ALL SELECT 'top_specialties', 'csv', (SELECT least(20, count(DISTINCT PROVIDER_SPECIALTY)) FROM master)
UNION ALL SELECT 'top_states', 'csv', (SELECT least(20, count(DISTINCT PROVIDER_STATE)) FROM master)
"""

REFRESH_ALL_SQL = MASTER_CTES + """
SELECT 'master' AS output_name, (SELECT count(*) FROM master) AS row_count
UNION ALL SELECT 'specialty_payments', (SELECT count(DISTINCT PROVIDER_SPECIALTY) FROM master)
UNION ALL SELECT 'hcpcs_payments',
  (SELECT count(*) FROM (SELECT DISTINCT HCPCS_CODE, HCPCS_DESCRIPTION FROM master WHERE HCPCS_CODE IS NOT NULL))
UNION ALL SELECT 'state_utilization', (SELECT count(DISTINCT PROVIDER_STATE) FROM master)
UNION ALL SELECT 'provider_types', (SELECT count(DISTINCT ENROLLMENT_PROVIDER_TYPE) FROM master)
UNION ALL SELECT 'top_specialties', (SELECT least(20, count(DISTINCT PROVIDER_SPECIALTY)) FROM master)
UNION ALL SELECT 'top_states', (SELECT least(20, count(DISTINCT PROVIDER_STATE)) FROM master)
"""

# ---------------------------------------------------------------------------
# Trends, spreads, rankings and mixes

_BY_YEAR = """
, by_year AS (
  SELECT PROVIDER_SPECIALTY, data_year,
    sum(ESTIMATED_TOTAL_MEDICARE_PAYMENT) AS ESTIMATED_MEDICARE_PAYMENT,
    sum(TOTAL_SERVICES) AS TOTAL_SERVICES,
    count(DISTINCT NPI) AS UNIQUE_PROVIDERS
  FROM clean_services WHERE PROVIDER_SPECIALTY IS NOT NULL
  GROUP BY PROVIDER_SPECIALTY, data_year
)
"""

SPECIALTY_PAYMENTS_BY_YEAR_SQL = MASTER_CTES + _BY_YEAR + "SELECT * FROM by_year"

PAYMENT_TREND_YOY_SQL = MASTER_CTES + _BY_YEAR + """
SELECT c.PROVIDER_SPECIALTY, c.data_year, c.ESTIMATED_MEDICARE_PAYMENT AS payment,
  p.ESTIMATED_MEDICARE_PAYMENT AS prior_payment,
  (c.ESTIMATED_MEDICARE_PAYMENT - p.ESTIMATED_MEDICARE_PAYMENT)
    / nullif(p.ESTIMATED_MEDICARE_PAYMENT, 0) * 100.0 AS change_pct
FROM by_year c LEFT JOIN by_year p
  ON p.PROVIDER_SPECIALTY = c.PROVIDER_SPECIALTY AND p.data_year = c.data_year - 1
"""

PROCEDURE_STATE_PRICE_SPREAD_SQL = MASTER_CTES + """
, per_state AS (
  SELECT HCPCS_CODE, PROVIDER_STATE,
    sum(CASE WHEN ESTIMATED_TOTAL_MEDICARE_PAYMENT IS NOT NULL AND TOTAL_SERVICES IS NOT NULL
             THEN ESTIMATED_TOTAL_MEDICARE_PAYMENT END)
    / nullif(sum(CASE WHEN ESTIMATED_TOTAL_MEDICARE_PAYMENT IS NOT NULL AND TOTAL_SERVICES IS NOT NULL
             THEN TOTAL_SERVICES END), 0) AS rate
  FROM master WHERE HCPCS_CODE IS NOT NULL AND PROVIDER_STATE IS NOT NULL
  GROUP BY HCPCS_CODE, PROVIDER_STATE
)
SELECT HCPCS_CODE, count(rate) AS state_count, min(rate) AS min_rate, max(rate) AS max_rate,
  max(rate) / nullif(min(rate), 0) AS spread_ratio
FROM per_state GROUP BY HCPCS_CODE
"""

CHARGE_TO_PAYMENT_RATIO_SQL = MASTER_CTES + """
SELECT PROVIDER_SPECIALTY, submitted_total, payment_total,
  submitted_total / nullif(payment_total, 0) AS charge_ratio
FROM (
  SELECT PROVIDER_SPECIALTY,
    sum(CASE WHEN ESTIMATED_TOTAL_SUBMITTED_CHARGE IS NOT NULL AND ESTIMATED_TOTAL_MEDICARE_PAYMENT IS NOT NULL
             THEN ESTIMATED_TOTAL_SUBMITTED_CHARGE END) AS submitted_total,
    sum(CASE WHEN ESTIMATED_TOTAL_SUBMITTED_CHARGE IS NOT NULL AND ESTIMATED_TOTAL_MEDICARE_PAYMENT IS NOT NULL
             THEN ESTIMATED_TOTAL_MEDICARE_PAYMENT END) AS payment_total
  FROM master WHERE PROVIDER_SPECIALTY IS NOT NULL GROUP BY PROVIDER_SPECIALTY
)
"""

TOP_PROCEDURES_PER_SPECIALTY_SQL = MASTER_CTES + """
SELECT PROVIDER_SPECIALTY, CAST(rnk AS INTEGER) AS rank, HCPCS_CODE, payment FROM (
  SELECT *, row_number() OVER (PARTITION BY PROVIDER_SPECIALTY
      ORDER BY payment DESC NULLS LAST, HCPCS_CODE ASC) AS rnk
  FROM (
    SELECT PROVIDER_SPECIALTY, HCPCS_CODE, sum(ESTIMATED_TOTAL_MEDICARE_PAYMENT) AS payment
    FROM master WHERE PROVIDER_SPECIALTY IS NOT NULL AND HCPCS_CODE IS NOT NULL
    GROUP BY PROVIDER_SPECIALTY, HCPCS_CODE
  )
) WHERE rnk <= 5
"""

TOP_PROVIDERS_PER_STATE_SQL = MASTER_CTES + """
SELECT PROVIDER_STATE, CAST(rnk AS INTEGER) AS rank, NPI, payment, services FROM (
  SELECT *, row_number() OVER (PARTITION BY PROVIDER_STATE
      ORDER BY payment DESC NULLS LAST, NPI ASC) AS rnk
  FROM (
    SELECT PROVIDER_STATE, NPI, sum(ESTIMATED_TOTAL_MEDICARE_PAYMENT) AS payment,
      sum(TOTAL_SERVICES) AS services
    FROM master WHERE PROVIDER_STATE IS NOT NULL GROUP BY PROVIDER_STATE, NPI
  )
) WHERE rnk <= 10
"""

PROVIDER_PAYMENT_CONCENTRATION_SQL = MASTER_CTES + """
, per_npi AS (
  SELECT PROVIDER_SPECIALTY, NPI, sum(ESTIMATED_TOTAL_MEDICARE_PAYMENT) AS pay
  FROM master WHERE PROVIDER_SPECIALTY IS NOT NULL AND ESTIMATED_TOTAL_MEDICARE_PAYMENT IS NOT NULL
  GROUP BY PROVIDER_SPECIALTY, NPI
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY PROVIDER_SPECIALTY ORDER BY pay DESC, NPI) AS rnk
  FROM per_npi
)
SELECT PROVIDER_SPECIALTY, count(*) AS providers, sum(pay) AS payment_total,
  sum(CASE WHEN rnk <= 10 THEN pay END) AS top10_payment,
  sum(CASE WHEN rnk <= 10 THEN pay END) / nullif(sum(pay), 0) AS top10_share
FROM ranked GROUP BY PROVIDER_SPECIALTY
"""

PROVIDER_PERCENTILE_RANK_SQL = MASTER_CTES + """
SELECT PROVIDER_SPECIALTY, NPI, payment,
  percent_rank() OVER (PARTITION BY PROVIDER_SPECIALTY ORDER BY payment ASC NULLS FIRST) AS pct_rank
FROM (
  SELECT PROVIDER_SPECIALTY, NPI, sum(ESTIMATED_TOTAL_MEDICARE_PAYMENT) AS payment
  FROM master WHERE PROVIDER_SPECIALTY IS NOT NULL GROUP BY PROVIDER_SPECIALTY, NPI
)
"""

SPECIALTY_TYPE_CROSSWALK_SQL = MASTER_CTES + """
SELECT s.PROVIDER_SPECIALTY, e.ENROLLMENT_PROVIDER_TYPE, count(DISTINCT s.NPI) AS npi_count
FROM (SELECT DISTINCT NPI, PROVIDER_SPECIALTY FROM clean_services WHERE PROVIDER_SPECIALTY IS NOT NULL) s
JOIN (SELECT DISTINCT NPI, ENROLLMENT_PROVIDER_TYPE FROM clean_enrollment
      WHERE ENROLLMENT_PROVIDER_TYPE IS NOT NULL) e ON s.NPI = e.NPI
GROUP BY s.PROVIDER_SPECIALTY, e.ENROLLMENT_PROVIDER_TYPE
"""

PLACE_OF_SERVICE_MIX_SQL = MASTER_CTES + """
SELECT PROVIDER_SPECIALTY, f AS facility_services, o AS office_services, x AS other_services,
  f / nullif(f + o, 0) AS facility_share
FROM (
  SELECT PROVIDER_SPECIALTY,
    coalesce(sum(CASE WHEN PLACE_OF_SERVICE = 'F' THEN TOTAL_SERVICES END), 0.0) AS f,
    coalesce(sum(CASE WHEN PLACE_OF_SERVICE = 'O' THEN TOTAL_SERVICES END), 0.0) AS o,
    coalesce(sum(CASE WHEN PLACE_OF_SERVICE IS NULL OR PLACE_OF_SERVICE NOT IN ('F', 'O')
                 THEN TOTAL_SERVICES END), 0.0) AS x
  FROM master WHERE PROVIDER_SPECIALTY IS NOT NULL GROUP BY PROVIDER_SPECIALTY
)
"""

REGION_STATE_ROLLUP_SQL = MASTER_CTES + """
, tagged AS (
  SELECT m.*, coalesce(c.census_region, 'Unknown') AS census_region
  FROM master m LEFT JOIN state_codes c ON c.state_cd = m.PROVIDER_STATE
)
SELECT 'state' AS level, census_region, PROVIDER_STATE, count(*) AS rows,
  sum(TOTAL_SERVICES) AS services, sum(ESTIMATED_TOTAL_MEDICARE_PAYMENT) AS payment
FROM tagged GROUP BY census_region, PROVIDER_STATE
UNION ALL
SELECT 'region', census_region, NULL, count(*), sum(TOTAL_SERVICES),
  sum(ESTIMATED_TOTAL_MEDICARE_PAYMENT)
FROM tagged GROUP BY census_region
UNION ALL
SELECT 'total', NULL, NULL, count(*), sum(TOTAL_SERVICES), sum(ESTIMATED_TOTAL_MEDICARE_PAYMENT)
FROM tagged
"""

PROVIDER_PEER_OUTLIERS_SQL = MASTER_CTES + """
, lines AS (
  SELECT NPI, HCPCS_CODE, PLACE_OF_SERVICE, AVG_MEDICARE_PAYMENT FROM master
  WHERE HCPCS_CODE IS NOT NULL AND AVG_MEDICARE_PAYMENT IS NOT NULL
), stats AS (
  SELECT HCPCS_CODE, avg(AVG_MEDICARE_PAYMENT) AS code_mean, stddev_pop(AVG_MEDICARE_PAYMENT) AS sd
  FROM lines GROUP BY HCPCS_CODE
)
SELECT l.NPI, l.HCPCS_CODE, l.PLACE_OF_SERVICE, l.AVG_MEDICARE_PAYMENT, s.code_mean,
  (l.AVG_MEDICARE_PAYMENT - s.code_mean) / s.sd AS z
FROM lines l JOIN stats s ON l.HCPCS_CODE = s.HCPCS_CODE
WHERE s.sd > 0 AND (l.AVG_MEDICARE_PAYMENT - s.code_mean) / s.sd > 3
"""

# ---------------------------------------------------------------------------
# Data quality

SERVICES_QUARANTINE_SQL = MASTER_CTES + f"""
SELECT CASE WHEN {_long('Rndrng_NPI')} IS NULL THEN 'BAD_NPI' ELSE 'MISSING_CODE' END AS reason,
  Rndrng_NPI, HCPCS_Cd, source_file, loaded_at
FROM provider_services
WHERE {_long('Rndrng_NPI')} IS NULL OR HCPCS_Cd IS NULL
"""

INVALID_STATE_VALUES_SQL = """
SELECT source, state_value, count(*) AS row_count FROM (
  SELECT 'services' AS source, upper(trim(Rndrng_Prvdr_State_Abrvtn, ' ')) AS state_value
  FROM provider_services
  UNION ALL
  SELECT 'enrollment', upper(trim(STATE_CD, ' ')) FROM provider_enrollment
) v
WHERE state_value IS NOT NULL AND state_value NOT IN (SELECT state_cd FROM state_codes)
GROUP BY source, state_value
"""

DUPLICATE_SERVICE_ROWS_SQL = """
SELECT Rndrng_NPI, HCPCS_Cd, Place_Of_Srvc, data_year, source_file, loaded_at, copies FROM (
  SELECT *, count(*) AS copies FROM provider_services GROUP BY ALL
) WHERE copies > 1
"""

UNMATCHED_SERVICE_PROVIDERS_SQL = MASTER_CTES + """
SELECT NPI, count(*) AS service_rows, sum(ESTIMATED_TOTAL_MEDICARE_PAYMENT) AS payment
FROM clean_services WHERE NPI NOT IN (SELECT NPI FROM clean_enrollment)
GROUP BY NPI
"""

ENROLLED_WITHOUT_SERVICES_SQL = MASTER_CTES + """
SELECT NPI, count(*) AS enrollment_rows
FROM clean_enrollment WHERE NPI NOT IN (SELECT NPI FROM clean_services)
GROUP BY NPI
"""

MULTI_STATE_PROVIDERS_SQL = MASTER_CTES + """
SELECT NPI, count(DISTINCT PROVIDER_STATE) AS billing_states,
  coalesce(max(DISTINCT_ENROLLMENT_STATES), 0) AS enrollment_states
FROM master GROUP BY NPI HAVING count(DISTINCT PROVIDER_STATE) >= 2
"""

ENROLLMENT_CONFLICTS_SQL = MASTER_CTES + """
SELECT NPI, count(*) AS record_count, count(DISTINCT ENROLLMENT_PROVIDER_TYPE) AS type_count,
  count(DISTINCT ENROLLMENT_STATE) AS state_count, count(DISTINCT LAST_NAME) AS last_name_count
FROM clean_enrollment GROUP BY NPI
HAVING count(DISTINCT ENROLLMENT_PROVIDER_TYPE) > 1 OR count(DISTINCT ENROLLMENT_STATE) > 1
"""

CODE_DESCRIPTION_VARIANTS_SQL = MASTER_CTES + """
SELECT HCPCS_CODE, count(DISTINCT HCPCS_DESCRIPTION) AS variants, count(*) AS code_rows
FROM clean_services GROUP BY HCPCS_CODE HAVING count(DISTINCT HCPCS_DESCRIPTION) >= 2
"""

# ---------------------------------------------------------------------------
# Latest versions and histories

LATEST_SERVICE_ROWS_SQL = MASTER_CTES + """
SELECT NPI, HCPCS_CODE, PLACE_OF_SERVICE, data_year, loaded_at, TOTAL_SERVICES,
  AVG_MEDICARE_PAYMENT, ESTIMATED_TOTAL_MEDICARE_PAYMENT
FROM (
  SELECT *, row_number() OVER (PARTITION BY NPI, HCPCS_CODE, PLACE_OF_SERVICE, data_year
      ORDER BY loaded_at DESC, TOTAL_SERVICES DESC NULLS LAST, AVG_MEDICARE_PAYMENT DESC NULLS LAST,
               ESTIMATED_TOTAL_MEDICARE_PAYMENT DESC NULLS LAST) AS rn
  FROM clean_services
) WHERE rn = 1
"""

ENROLLMENT_CURRENT_RECORDS_SQL = MASTER_CTES + """
SELECT ENRLMT_ID, NPI, ENROLLMENT_PROVIDER_TYPE, ENROLLMENT_STATE, first_extract,
  extract_date AS last_extract
FROM (
  SELECT *, min(extract_date) OVER (PARTITION BY ENRLMT_ID) AS first_extract,
    row_number() OVER (PARTITION BY ENRLMT_ID ORDER BY extract_date DESC, NPI DESC NULLS LAST,
      ENROLLMENT_PROVIDER_TYPE DESC NULLS LAST, ENROLLMENT_STATE DESC NULLS LAST) AS rn
  FROM clean_enrollment
) WHERE rn = 1
"""

ENROLLMENT_RECORD_HISTORY_SQL = MASTER_CTES + """
SELECT ENRLMT_ID, ENROLLMENT_STATE, ENROLLMENT_PROVIDER_TYPE, min(extract_date) AS first_seen,
  max(extract_date) AS last_seen, count(DISTINCT extract_date) AS extracts
FROM clean_enrollment GROUP BY ENRLMT_ID, ENROLLMENT_STATE, ENROLLMENT_PROVIDER_TYPE
"""

# ---------------------------------------------------------------------------
# Streams (their final results) and frequent codes

STREAM_SPECIALTY_TOTALS_SQL = MASTER_CTES + """
SELECT PROVIDER_SPECIALTY, count(*) AS rows, sum(TOTAL_SERVICES) AS services,
  sum(ESTIMATED_TOTAL_MEDICARE_PAYMENT) AS payment
FROM clean_services WHERE PROVIDER_SPECIALTY IS NOT NULL GROUP BY PROVIDER_SPECIALTY
"""

STREAM_MONTHLY_LOAD_VOLUME_SQL = MASTER_CTES + """
SELECT CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) AS load_month,
  count(*) AS raw_rows,
  count(*) FILTER (WHERE NPI IS NOT NULL AND HCPCS_CODE IS NOT NULL) AS clean_rows,
  sum(CASE WHEN NPI IS NOT NULL AND HCPCS_CODE IS NOT NULL THEN TOTAL_SERVICES END) AS services,
  sum(CASE WHEN NPI IS NOT NULL AND HCPCS_CODE IS NOT NULL
      THEN TOTAL_SERVICES * AVG_MEDICARE_PAYMENT END) AS payment
FROM conformed_services GROUP BY 1
"""

STREAM_LATE_LINES_BY_YEAR_SQL = MASTER_CTES + """
SELECT data_year, count(*) AS raw_rows,
  count(*) FILTER (WHERE year(loaded_at AT TIME ZONE 'UTC') >= data_year + 2) AS late_rows,
  sum(CASE WHEN year(loaded_at AT TIME ZONE 'UTC') >= data_year + 2
           AND NPI IS NOT NULL AND HCPCS_CODE IS NOT NULL
      THEN TOTAL_SERVICES * AVG_MEDICARE_PAYMENT END) AS late_payment
FROM conformed_services GROUP BY data_year
"""

APPROX_HEAVY_PROCEDURES_SQL = MASTER_CTES + """
SELECT HCPCS_CODE, count(*) / (SELECT count(*) FROM master) AS est_share
FROM master WHERE HCPCS_CODE IS NOT NULL GROUP BY HCPCS_CODE
HAVING count(*) / (SELECT count(*) FROM master) >= 0.01
"""

PROVIDER_PERCENTILE_RANK_BY_STATE_SQL = MASTER_CTES + """
SELECT PROVIDER_STATE, NPI, payment,
  percent_rank() OVER (PARTITION BY PROVIDER_STATE ORDER BY payment ASC NULLS FIRST) AS pct_rank
FROM (
  SELECT PROVIDER_STATE, NPI, sum(ESTIMATED_TOTAL_MEDICARE_PAYMENT) AS payment
  FROM master WHERE PROVIDER_STATE IS NOT NULL GROUP BY PROVIDER_STATE, NPI
)
"""

SPECIALTY_STATE_PAYMENT_MATRIX_SQL = MASTER_CTES + """
, cells AS (
  SELECT PROVIDER_SPECIALTY, PROVIDER_STATE, sum(ESTIMATED_TOTAL_MEDICARE_PAYMENT) AS payment,
    sum(TOTAL_SERVICES) AS services, count(DISTINCT NPI) AS providers
  FROM master WHERE PROVIDER_SPECIALTY IS NOT NULL AND PROVIDER_STATE IS NOT NULL
  GROUP BY PROVIDER_SPECIALTY, PROVIDER_STATE
)
SELECT c.PROVIDER_SPECIALTY, c.PROVIDER_STATE, c.payment, c.services, c.providers,
  c.payment / nullif(n.national, 0) AS share_of_specialty_payment
FROM cells c JOIN (SELECT PROVIDER_SPECIALTY, sum(payment) AS national FROM cells
                   GROUP BY PROVIDER_SPECIALTY) n ON c.PROVIDER_SPECIALTY = n.PROVIDER_SPECIALTY
"""

DRUG_PAYMENT_SHARE_SQL = f"""
WITH s AS (
  SELECT trim(Rndrng_Prvdr_Type, ' ') AS PROVIDER_SPECIALTY, HCPCS_Drug_Ind,
    {_double('Tot_Srvcs')} * {_double('Avg_Mdcr_Pymt_Amt')} AS pay
  FROM provider_services
  WHERE {_long('Rndrng_NPI')} IS NOT NULL AND HCPCS_Cd IS NOT NULL
)
SELECT PROVIDER_SPECIALTY,
  coalesce(sum(CASE WHEN HCPCS_Drug_Ind = 'Y' THEN pay END), 0.0) AS drug_payment,
  sum(pay) AS payment,
  coalesce(sum(CASE WHEN HCPCS_Drug_Ind = 'Y' THEN pay END), 0.0) / nullif(sum(pay), 0) AS drug_share
FROM s WHERE PROVIDER_SPECIALTY IS NOT NULL GROUP BY PROVIDER_SPECIALTY
"""

# DuckDB type names of the stored extracts, as Spark names them.
_SPARK_TYPE = """CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
  WHEN 'BIGINT' THEN 'bigint' WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double'
  WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END"""

SCHEMA_REPORT_SQL = f"""
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
  {_SPARK_TYPE} AS data_type, true AS nullable
FROM information_schema.columns
WHERE table_name IN ('provider_services', 'provider_enrollment')
"""


def _profile(table: str, key: str, columns: tuple[str, ...]) -> str:
    nulls = ", ".join(f"count(*) - count({c}) AS {c}" for c in columns)
    return f"""
SELECT '{table}' AS table_name, c.column_name, CAST(c.ordinal_position AS INTEGER) AS position,
  {_SPARK_TYPE.replace('data_type', 'c.data_type')} AS data_type, n.null_count,
  (SELECT count(*) FROM {table}) AS row_count, CAST({len(columns)} AS INTEGER) AS column_count,
  k.distinct_npi, k.duplicated_npi
FROM information_schema.columns c
JOIN (UNPIVOT (SELECT {nulls} FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE null_count) n
  ON n.column_name = c.column_name
CROSS JOIN (SELECT count(*) AS distinct_npi, count(*) FILTER (WHERE n > 1) AS duplicated_npi
            FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY {key})) k
WHERE c.table_name = '{table}'
"""


PROFILE_RAW_EXTRACTS_SQL = (
    _profile("provider_services", "Rndrng_NPI", SERVICES_RAW_COLUMNS)
    + " UNION ALL "
    + _profile("provider_enrollment", "NPI", ENROLLMENT_RAW_COLUMNS)
)
