"""Classification of company responses to complaints."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values used in the source feed. Relief requires an exact match, while buckets match on a prefix,
# so a complaint can fall in a relief bucket even though got_relief is false.
TIMELY = "Yes"
IN_PROGRESS = "In progress"
RELIEF_OUTCOMES = ("Closed with monetary relief", "Closed with non-monetary relief")
CLOSING_PREFIXES = {
    "Closed with monetary": "monetary_relief",
    "Closed with non-monetary": "nonmonetary_relief",
    "Closed with explanation": "explanation_only",
}


def is_timely(timely_col: str) -> Column:
    """Return whether the company responded on time; null if the source value is null."""
    return F.col(timely_col) == TIMELY


def got_relief(outcome_col: str) -> Column:
    """Return whether the outcome is monetary or non-monetary relief; null if it is missing."""
    return F.col(outcome_col).isin(*RELIEF_OUTCOMES)


def response_bucket(outcome_col: str) -> Column:
    """Map every outcome to one of six buckets, so that bucket counts sum to the total."""
    outcome = F.col(outcome_col)
    bucket = F.when(outcome.isNull(), "no_response").when(
        outcome == IN_PROGRESS, "in_progress"
    )
    for prefix, name in CLOSING_PREFIXES.items():
        bucket = bucket.when(outcome.startswith(prefix), name)
    return bucket.otherwise("other")


def with_response_flags(staged: DataFrame) -> DataFrame:
    """Add ``is_timely``, ``got_relief``, ``response_bucket`` and ``days_to_company``."""
    return staged.withColumns(_response_flag_columns())


def response_flags(staged: DataFrame) -> DataFrame:
    """Return each staged row's response flags with the dates and outcome they derive from."""
    source_cols = (
        "complaint_id",
        "received_date",
        "sent_to_company_date",
        "company_response",
    )
    return with_response_flags(staged).select(*source_cols, *_response_flag_columns())


@cache
def _response_flag_columns() -> dict[str, Column]:
    return {
        "is_timely": is_timely("is_timely_response"),
        "got_relief": got_relief("company_response"),
        "response_bucket": response_bucket("company_response"),
        "days_to_company": F.datediff("sent_to_company_date", "received_date").cast(
            "bigint"
        ),
    }
