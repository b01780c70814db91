"""Every report with reference SQL returns the SQL's rows (DuckDB as oracle).

Run over the small tables and over the odd tables, which add NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from carelens.plans import analyses, deliveries, enrollment_links, estimates, history, inspection, jobs, quality, summaries
from carelens.plans import reference_sql as sql
from carelens.streaming import enrollment as enrollment_stream
from carelens.streaming import services as services_stream
from tests.conftest import duck
from tests.rowdiff import diff

CASES = [
    (inspection.read_services_extract_from_tables, sql.READ_SERVICES_EXTRACT_SQL),
    (inspection.read_enrollment_extract_from_tables, sql.READ_ENROLLMENT_EXTRACT_SQL),
    (inspection.clean_services_from_tables, sql.CLEAN_SERVICES_SQL),
    (inspection.clean_enrollment_from_tables, sql.CLEAN_ENROLLMENT_SQL),
    (inspection.enrollment_dimension_from_tables, sql.ENROLLMENT_DIMENSION_SQL),
    (jobs.build_master_from_tables, sql.MASTER_SQL),
    (inspection.key_uniqueness, sql.KEY_UNIQUENESS_SQL),
    (inspection.join_row_preservation, sql.JOIN_ROW_PRESERVATION_SQL),
    (inspection.match_rate, sql.MATCH_RATE_SQL),
    (inspection.state_match_counts, sql.STATE_MATCH_COUNTS_SQL),
    (jobs.master_readback_from_tables, sql.MASTER_READBACK_SQL),
    (summaries.specialty_payments_from_tables, sql.SPECIALTY_PAYMENTS_SQL),
    (summaries.procedure_payments_from_tables, sql.PROCEDURE_PAYMENTS_SQL),
    (summaries.state_utilization_from_tables, sql.STATE_UTILIZATION_SQL),
    (summaries.provider_type_volume_from_tables, sql.PROVIDER_TYPE_VOLUME_SQL),
    (summaries.specialty_weighted_payment_from_tables, sql.SPECIALTY_WEIGHTED_PAYMENT_SQL),
    (summaries.provider_payments_from_tables, sql.PROVIDER_PAYMENTS_SQL),
    (summaries.place_of_service_from_tables, sql.PLACE_OF_SERVICE_SQL),
    (jobs.top_specialties_csv_from_tables, sql.TOP_SPECIALTIES_CSV_SQL),
    (jobs.top_states_csv_from_tables, sql.TOP_STATES_CSV_SQL),
    (summaries.chart_series_from_tables, sql.CHART_SERIES_SQL),
    (jobs.clean_extracts_from_tables, sql.CLEAN_EXTRACTS_SQL),
    (jobs.publish_summaries_from_tables, sql.PUBLISH_SUMMARIES_SQL),
    (jobs.refresh_all_from_tables, sql.REFRESH_ALL_SQL),
    (inspection.table_shape, sql.TABLE_SHAPE_SQL),
    (inspection.null_counts_services, sql.NULL_COUNTS_SERVICES_SQL),
    (inspection.null_counts_enrollment, sql.NULL_COUNTS_ENROLLMENT_SQL),
    (inspection.distinct_key_count, sql.DISTINCT_KEY_COUNT_SQL),
    (inspection.duplicate_key_count, sql.DUPLICATE_KEY_COUNT_SQL),
    (inspection.partition_layout, sql.PARTITION_LAYOUT_SQL),
    (analyses.specialty_payments_by_year_from_tables, sql.SPECIALTY_PAYMENTS_BY_YEAR_SQL),
    (analyses.payment_trend_yoy_from_tables, sql.PAYMENT_TREND_YOY_SQL),
    (analyses.procedure_state_price_spread_from_tables, sql.PROCEDURE_STATE_PRICE_SPREAD_SQL),
    (analyses.charge_to_payment_ratio_from_tables, sql.CHARGE_TO_PAYMENT_RATIO_SQL),
    (analyses.top_procedures_per_specialty_from_tables, sql.TOP_PROCEDURES_PER_SPECIALTY_SQL),
    (analyses.top_providers_per_state_from_tables, sql.TOP_PROVIDERS_PER_STATE_SQL),
    (analyses.provider_payment_concentration_from_tables, sql.PROVIDER_PAYMENT_CONCENTRATION_SQL),
    (analyses.specialty_type_crosswalk_from_tables, sql.SPECIALTY_TYPE_CROSSWALK_SQL),
    (analyses.place_of_service_mix_from_tables, sql.PLACE_OF_SERVICE_MIX_SQL),
    (analyses.region_state_rollup_from_tables, sql.REGION_STATE_ROLLUP_SQL),
    (analyses.provider_peer_outliers_from_tables, sql.PROVIDER_PEER_OUTLIERS_SQL),
    (analyses.provider_percentile_rank_from_tables, sql.PROVIDER_PERCENTILE_RANK_SQL),
    (analyses.provider_percentile_rank_by_state_from_tables, sql.PROVIDER_PERCENTILE_RANK_BY_STATE_SQL),
    (analyses.specialty_state_payment_matrix_from_tables, sql.SPECIALTY_STATE_PAYMENT_MATRIX_SQL),
    (analyses.drug_payment_share_from_tables, sql.DRUG_PAYMENT_SHARE_SQL),
    (inspection.schema_report, sql.SCHEMA_REPORT_SQL),
    (jobs.profile_raw_extracts_from_tables, sql.PROFILE_RAW_EXTRACTS_SQL),
    (quality.services_quarantine_from_tables, sql.SERVICES_QUARANTINE_SQL),
    (quality.invalid_state_values_from_tables, sql.INVALID_STATE_VALUES_SQL),
    (quality.duplicate_service_rows_from_tables, sql.DUPLICATE_SERVICE_ROWS_SQL),
    (quality.unmatched_service_providers_from_tables, sql.UNMATCHED_SERVICE_PROVIDERS_SQL),
    (quality.enrolled_without_services_from_tables, sql.ENROLLED_WITHOUT_SERVICES_SQL),
    (quality.multi_state_providers_from_tables, sql.MULTI_STATE_PROVIDERS_SQL),
    (quality.enrollment_conflicts_from_tables, sql.ENROLLMENT_CONFLICTS_SQL),
    (quality.code_description_variants_from_tables, sql.CODE_DESCRIPTION_VARIANTS_SQL),
    (history.latest_service_rows_from_tables, sql.LATEST_SERVICE_ROWS_SQL),
    (history.enrollment_current_records_from_tables, sql.ENROLLMENT_CURRENT_RECORDS_SQL),
    (history.enrollment_record_history_from_tables, sql.ENROLLMENT_RECORD_HISTORY_SQL),
    (estimates.approx_heavy_procedures_from_tables, sql.APPROX_HEAVY_PROCEDURES_SQL),
    (enrollment_links.enrollment_in_force_from_tables, enrollment_links.ENROLLMENT_IN_FORCE_SQL),
    (enrollment_links.suggested_matches_from_tables, enrollment_links.SUGGESTED_MATCHES_SQL),
    (deliveries.audit_deliveries_from_tables, deliveries.AUDIT_DELIVERIES_SQL),
    (deliveries.refresh_current_master_from_tables, deliveries.CURRENT_PAYMENT_SQL),
    (services_stream.stream_specialty_totals, sql.STREAM_SPECIALTY_TOTALS_SQL),
    (services_stream.stream_monthly_load_volume, sql.STREAM_MONTHLY_LOAD_VOLUME_SQL),
    (services_stream.stream_late_lines_by_year, sql.STREAM_LATE_LINES_BY_YEAR_SQL),
    (services_stream.stream_master_append, sql.MASTER_SQL),
    (enrollment_stream.stream_enrollment_current, sql.ENROLLMENT_CURRENT_RECORDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,reference", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_root, folder, query, reference):
    tables_dir = f"{data_root}/{folder}"
    df = query(spark, tables_dir)
    got = [tuple(r) for r in df.collect()]
    res = duck(tables_dir).execute(reference)
    assert df.columns == [d[0] for d in res.description]
    assert diff(got, res.fetchall()) is None, diff(got, res.fetchall())
