"""Schema definitions for the source feed, lookup tables and star schema tables."""

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    If ``month_of`` names a date or timestamp column, the table is partitioned by that column's
    month, so date filters can prune partitions and each month can be overwritten independently.
    """

    name: str
    columns: dict[str, str] = field(hash=False)
    month_of: str | None = None
    rescans: bool = field(default=False, compare=False)

    def rescanning(self) -> "Table":
        """Return a copy of this definition that lets writes scan their input several times."""
        return replace(self, rescans=True)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


def columns_of_type(dtype: str, *names: str) -> dict[str, str]:
    """Map each column name to the same data type."""
    return dict.fromkeys(names, dtype)


RESPONSE_BUCKETS = (
    "explanation_only",
    "in_progress",
    "nonmonetary_relief",
    "monetary_relief",
    "other",
    "no_response",
)
BUCKET_COUNT_COLUMNS = tuple(f"{bucket}_count" for bucket in RESPONSE_BUCKETS)

COMPLAINT_FIELDS = {
    "complaint_id": "bigint",
    **columns_of_type("timestamp", "date_received", "date_sent_to_company"),
    **columns_of_type("string", "product", "sub_product", "issue", "sub_issue", "tags"),
    **columns_of_type("string", "company", "state", "zip_code", "submitted_via"),
    **columns_of_type(
        "string",
        "company_response_to_consumer",
        "company_public_response",
        "timely_response",
    ),
}
RAW_COMPLAINTS = Table("raw_complaints", {**COMPLAINT_FIELDS, "loaded_at": "timestamp"})
COMPLAINT_UPDATES = Table("complaint_updates", RAW_COMPLAINTS.columns)
EXPORT_FILES = Table(
    "export_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "fetched_at": "timestamp",
        "body": "string",
    },
)
COMPLAINT_NARRATIVES = Table(
    "complaint_narratives",
    {
        "complaint_id": "bigint",
        "date_received": "timestamp",
        **columns_of_type("string", "issue", "narrative"),
    },
)
REPORT_REVISIONS = Table(
    "report_revisions",
    {
        "revision_id": "bigint",
        "report": "string",
        "version": "int",
        "declared_columns": "array<struct<column_name:string,data_type:string,required:boolean>>",
    },
)

GROUP_COLUMNS = {"product_group": "string", "display_order": "int"}
COMPANY_OVERRIDES = Table(
    "company_overrides", columns_of_type("string", "variant_name", "canonical_name")
)
PRODUCT_GROUPS = Table("product_groups", {"product": "string", **GROUP_COLUMNS})
JURISDICTIONS = Table(
    "jurisdictions",
    {
        **columns_of_type(
            "string", "state_code", "state_name", "census_region", "jurisdiction_type"
        ),
        "population": "int",
    },
)
LOOKUPS = (COMPANY_OVERRIDES, PRODUCT_GROUPS, JURISDICTIONS)

STAGED_COLUMNS = {
    "complaint_id": "string",
    **columns_of_type("date", "received_date", "sent_to_company_date"),
    **columns_of_type("string", "product", "sub_product", "issue", "sub_issue", "tags"),
    **columns_of_type(
        "string", "company_name_raw", "state_code", "zip_code", "submission_channel"
    ),
    **columns_of_type(
        "string", "company_response", "company_public_response", "is_timely_response"
    ),
    "loaded_at": "timestamp",
}

DIM_COMPANY = Table(
    "dim_company",
    {"company_key": "string", "company_name": "string", "name_variant_count": "bigint"},
)
DIM_PRODUCT = Table(
    "dim_product",
    {
        **columns_of_type("string", "product_key", "product", "sub_product"),
        **GROUP_COLUMNS,
    },
)
DIM_DATE = Table(
    "dim_date",
    {
        "date_day": "date",
        **columns_of_type("bigint", "year_number", "month_number"),
        **columns_of_type("date", "month_start_date", "quarter_start_date"),
        "year_month": "string",
        "is_weekend": "boolean",
    },
)
DIM_STATE = Table("dim_state", {**JURISDICTIONS.columns, "is_unpopulated": "boolean"})
FCT_COMPLAINTS = Table(
    "fct_complaints",
    {
        "complaint_id": "string",
        "received_date": "date",
        **columns_of_type("string", "company_key", "product_key", "state_code"),
        **columns_of_type("string", "submission_channel", "response_bucket"),
        **columns_of_type("boolean", "is_timely", "got_relief"),
        "days_to_company": "bigint",
    },
    month_of="received_date",
)

RESPONSE_METRIC_COLUMNS = {
    "complaint_count": "bigint",
    **columns_of_type("double", "timely_response_rate", "relief_rate"),
}
MONTHLY_TRENDS = Table(
    "monthly_trends",
    {
        "month_start_date": "date",
        "year_month": "string",
        **GROUP_COLUMNS,
        **RESPONSE_METRIC_COLUMNS,
    },
)
COMPANY_SCORECARD = Table(
    "company_scorecard",
    {
        **columns_of_type("string", "company_key", "company_name"),
        **RESPONSE_METRIC_COLUMNS,
        "median_days_to_company": "double",
    },
)
STATE_SUMMARY = Table(
    "state_summary",
    {
        **JURISDICTIONS.columns,
        **GROUP_COLUMNS,
        "complaint_count": "bigint",
        "complaints_per_100k": "double",
        **columns_of_type("bigint", *BUCKET_COUNT_COLUMNS),
    },
)
REPORTS = (MONTHLY_TRENDS, COMPANY_SCORECARD, STATE_SUMMARY)

QUALITY_REPORT = Table(
    "quality_report",
    {
        **columns_of_type("string", "relation", "check_name", "subject"),
        "failures": "bigint",
        "status": "string",
    },
)
