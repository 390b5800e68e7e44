"""Staging layer: the only place where the raw feed is renamed, cast and cleaned.

The rules are SQL strings so that the DataFrame code and the persistent catalog view can share them.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import utc_date_sql
from starmart.functions.text import trim_to_null_sql
from starmart.settings import DEFAULT_START_DATE

STAGING_VIEW = "stage_complaints"

_CONVERSIONS = {
    "complaint_id": "string(complaint_id)",
    "received_date": utc_date_sql("date_received"),
    "sent_to_company_date": utc_date_sql("date_sent_to_company"),
    "product": trim_to_null_sql("product"),
    "sub_product": trim_to_null_sql("sub_product"),
    "issue": trim_to_null_sql("issue"),
    "sub_issue": trim_to_null_sql("sub_issue"),
    "tags": trim_to_null_sql("tags"),
    "company_name_raw": trim_to_null_sql("company"),
    "state_code": f"upper({trim_to_null_sql('state')})",
    "zip_code": trim_to_null_sql("zip_code"),
    "submission_channel": trim_to_null_sql("submitted_via"),
    "company_response": trim_to_null_sql("company_response_to_consumer"),
    "company_public_response": trim_to_null_sql("company_public_response"),
    "is_timely_response": "timely_response",
    "loaded_at": "loaded_at",
}

# Map the feed's non-standard state values to a postal abbreviation or null.
_STANDARD_STATE_SQL = """CASE state_code
    WHEN 'NONE' THEN NULL
    WHEN 'UNITED STATES MINOR OUTLYING ISLANDS' THEN 'UM'
    ELSE state_code END"""

_CONVERSION_EXPRS = [
    f"{expression} AS {name}" for name, expression in _CONVERSIONS.items()
]
_STANDARDISATION_EXPRS = [
    f"{_STANDARD_STATE_SQL} AS {c}" if c == "state_code" else c for c in _CONVERSIONS
]


def stage_complaints(
    raw: DataFrame, start_date: date = DEFAULT_START_DATE
) -> DataFrame:
    """Return cleaned rows that have a complaint ID and were received on or after ``start_date``.

    Duplicates are kept: the checks report them, and staging does not guess which one is correct.
    """
    return clean(raw.filter(staging_filter(start_date)))


def staging_sql(raw_table: str, start_date: date) -> str:
    """Return the SQL equivalent of :func:`stage_complaints` for a catalog table."""
    subquery = f"SELECT {', '.join(_CONVERSION_EXPRS)} FROM {raw_table} WHERE {_staging_filter_sql(start_date)}"
    return f"SELECT {', '.join(_STANDARDISATION_EXPRS)} FROM ({subquery})"


def staging_filter(start_date: date) -> Column:
    """Return the staging predicate. It uses raw columns, so it is pushed down to the scan."""
    return F.expr(_staging_filter_sql(start_date))


def received_from(start_date: date) -> Column:
    """Return a predicate for raw rows received on or after a UTC date."""
    return F.expr(_received_from_sql(start_date))


def clean(raw: DataFrame, *carried: str) -> DataFrame:
    """Convert all raw rows to the staging schema, appending the ``carried`` columns unchanged."""
    return raw.selectExpr(*_CONVERSION_EXPRS, *carried).selectExpr(
        *_STANDARDISATION_EXPRS, *carried
    )


def _staging_filter_sql(start_date: date) -> str:
    return f"complaint_id IS NOT NULL AND {_received_from_sql(start_date)}"


def _received_from_sql(start_date: date) -> str:
    return f"date_received >= TIMESTAMP_LTZ '{start_date} 00:00:00Z'"
