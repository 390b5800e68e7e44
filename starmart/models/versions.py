"""Deduplication of complaints that are loaded more than once.

The latest load takes precedence. Ties within a load are broken by taking the maximum row, comparing
the staged columns from left to right. The rule depends only on row values, so the result is
unaffected by arrival order, batching or redelivery.
"""

from pyspark.sql import Column, DataFrame

from starmart.operators.ranking import max_row_per_key
from starmart.sources.tables import STAGED_COLUMNS

VERSION_KEY = ("complaint_id", "loaded_at")
CONTENT_COLUMNS = tuple(name for name in STAGED_COLUMNS if name not in VERSION_KEY)
PRECEDENCE_COLUMNS = ("loaded_at", *CONTENT_COLUMNS)


def deduplicate_versions(staged: DataFrame) -> DataFrame:
    """Deduplicate to one row per complaint and load."""
    return max_row_per_key(staged, VERSION_KEY, CONTENT_COLUMNS)


def get_latest_versions(staged: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per complaint, taken from the latest load that contains it."""
    return max_row_per_key(staged, ["complaint_id"], PRECEDENCE_COLUMNS, **aggregates)
