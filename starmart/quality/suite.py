"""Data quality check definitions for the warehouse.

To add custom checks, pass an extended list to the job that runs them, for example
``[*ALL_CHECKS, *holds("fct_complaints", "coalesce(days_to_company, 0) < 400")]``.
"""

from collections.abc import Sequence

from starmart.operators.checks import (
    Check,
    accepted_values,
    not_null,
    relationships,
    unique,
    unique_combination,
)
from starmart.sources.tables import BUCKET_COUNT_COLUMNS, RESPONSE_BUCKETS

# Accepted values for the raw feed and the jurisdictions lookup.
SUBMISSION_CHANNELS = (
    "Web",
    "Phone",
    "Referral",
    "Postal mail",
    "Fax",
    "Email",
    "Web Referral",
)
CENSUS_REGIONS = ("Northeast", "Midwest", "South", "West")
JURISDICTION_TYPES = (
    "state",
    "district",
    "territory",
    "freely_associated_state",
    "military",
)


def _primary_key_checks(relation: str, *columns: str) -> list[Check]:
    return [*unique(relation, *columns), *not_null(relation, *columns)]


STAGING_CHECKS = (
    *_primary_key_checks("raw_complaints", "complaint_id"),
    *_primary_key_checks("stage_complaints", "complaint_id"),
    *not_null("stage_complaints", "received_date"),
    *accepted_values("stage_complaints", "submission_channel", SUBMISSION_CHANNELS),
    *_primary_key_checks("response_flags", "complaint_id"),
    *_primary_key_checks("canonical_company_names", "company_name_raw"),
    *not_null("canonical_company_names", "company_name"),
    *_primary_key_checks("date_spine", "date_day"),
)

LOOKUP_CHECKS = (
    *_primary_key_checks("product_groups", "product"),
    *not_null("product_groups", "product_group"),
    *_primary_key_checks("jurisdictions", "state_code"),
    *not_null("jurisdictions", "state_name", "jurisdiction_type"),
    *accepted_values("jurisdictions", "census_region", CENSUS_REGIONS),
    *accepted_values("jurisdictions", "jurisdiction_type", JURISDICTION_TYPES),
    *not_null("company_overrides", "variant_name", "canonical_name"),
    *unique("company_overrides", "upper(variant_name)"),
    *relationships(
        "company_overrides", "variant_name", "stage_complaints", "company_name_raw"
    ),
)

DIMENSION_CHECKS = (
    *_primary_key_checks("dim_company", "company_key", "company_name"),
    *not_null("dim_company", "name_variant_count"),
    *_primary_key_checks("dim_date", "date_day"),
    *not_null("dim_date", "year_month", "is_weekend"),
    *_primary_key_checks("dim_product", "product_key"),
    *not_null("dim_product", "product", "product_group", "display_order"),
    *unique_combination("dim_product", "product", "sub_product"),
    *_primary_key_checks("dim_state", "state_code"),
    *not_null("dim_state", "state_name", "jurisdiction_type", "is_unpopulated"),
)

FACT_CHECKS = (
    *_primary_key_checks("fct_complaints", "complaint_id"),
    *not_null("fct_complaints", "received_date", "company_key", "product_key"),
    *not_null(
        "fct_complaints",
        "submission_channel",
        "response_bucket",
        "is_timely",
        "got_relief",
    ),
    *relationships("fct_complaints", "received_date", "dim_date", "date_day"),
    *relationships("fct_complaints", "company_key", "dim_company", "company_key"),
    *relationships("fct_complaints", "product_key", "dim_product", "product_key"),
    *relationships("fct_complaints", "state_code", "dim_state", "state_code"),
    *accepted_values("fct_complaints", "response_bucket", RESPONSE_BUCKETS),
)

REPORT_CHECKS = (
    *unique_combination("monthly_trends", "month_start_date", "product_group"),
    *not_null("monthly_trends", "month_start_date", "year_month"),
    *not_null("monthly_trends", "product_group", "display_order", "complaint_count"),
    *_primary_key_checks("company_scorecard", "company_key"),
    *not_null("company_scorecard", "company_name", "complaint_count"),
    *not_null("company_scorecard", "timely_response_rate", "relief_rate"),
    *unique_combination("state_summary", "state_code", "product_group"),
    *not_null("state_summary", "state_code", "state_name", "jurisdiction_type"),
    *not_null(
        "state_summary",
        "product_group",
        "display_order",
        "complaint_count",
        *BUCKET_COUNT_COLUMNS
    ),
)

ALL_CHECKS = (
    *STAGING_CHECKS,
    *LOOKUP_CHECKS,
    *DIMENSION_CHECKS,
    *FACT_CHECKS,
    *REPORT_CHECKS,
)

# Blocking checks for each gated build policy. "tripwire" tolerates dirty source data, but fails
# on a product with no product group, which would be silently dropped from the dashboard.
GATE_POLICIES = {
    "strict": ALL_CHECKS,
    "tripwire": tuple(check for check in ALL_CHECKS if check.relation == "dim_product"),
}


def filter_checks_by_name(
    name: str, checks: Sequence[Check] = ALL_CHECKS
) -> list[Check]:
    """Return the checks with the given name, such as ``accepted_values``."""
    return [check for check in checks if check.name == name]
