"""Column names of the clean tables and of the master, in order."""

from __future__ import annotations

# Clean services: master columns 1-15.
SERVICE_COLUMNS = (
    "NPI",
    "PROVIDER_SPECIALTY",
    "PROVIDER_STATE",
    "HCPCS_CODE",
    "HCPCS_DESCRIPTION",
    "PLACE_OF_SERVICE",
    "TOTAL_BENEFICIARIES",
    "TOTAL_SERVICES",
    "TOTAL_BENEFICIARY_DAY_SERVICES",
    "AVG_SUBMITTED_CHARGE",
    "AVG_MEDICARE_ALLOWED",
    "AVG_MEDICARE_PAYMENT",
    "AVG_STANDARDIZED_PAYMENT",
    "ESTIMATED_TOTAL_MEDICARE_PAYMENT",
    "ESTIMATED_TOTAL_SUBMITTED_CHARGE",
)

# Clean enrollment: NPI and the six row-level values.
ENROLLMENT_COLUMNS = (
    "NPI",
    "ENROLLMENT_PROVIDER_TYPE",
    "ENROLLMENT_STATE",
    "FIRST_NAME",
    "MIDDLE_NAME",
    "LAST_NAME",
    "ORGANIZATION_NAME",
)

# Enrollment dimension: master columns 16-24 (after the NPI key).
DIMENSION_COLUMNS = (
    "ENROLLMENT_PROVIDER_TYPE",
    "ENROLLMENT_STATE",
    "FIRST_NAME",
    "MIDDLE_NAME",
    "LAST_NAME",
    "ORGANIZATION_NAME",
    "ENROLLMENT_RECORD_COUNT",
    "DISTINCT_ENROLLMENT_TYPES",
    "DISTINCT_ENROLLMENT_STATES",
)

# All 25 master columns.
MASTER_COLUMNS = (*SERVICE_COLUMNS, *DIMENSION_COLUMNS, "STATE_MATCH")
