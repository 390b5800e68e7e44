"""Column profiling and distribution drift detection.

Both unpivot the columns and count each value in a single pass, regardless of the number of
columns. Partial aggregation combines frequent values before the shuffle.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import pass_or_fail, row_count, sum_columns
from starmart.functions.text import strip_spaces
from starmart.operators.frames import create_literal_df, union_all

RECENT_DAYS, BASELINE_DAYS = 90, 365
DRIFT_COLUMNS = (
    "product",
    "issue",
    "company_name_raw",
    "state_code",
    "submission_channel",
    "company_response",
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: null, blank, padded and distinct counts, and most frequent value."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    value_counts_df = (
        df.unpivot([], string_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(row_count("n"))
        .withColumn("stripped", strip_spaces("value"))
    )
    not_null_filter = "FILTER (WHERE value IS NOT NULL)"
    return (
        _with_placeholder_rows(value_counts_df, string_columns)
        .groupBy("column_name")
        .agg(
            F.expr("coalesce(sum(n), 0) AS row_count"),
            F.expr("coalesce(sum(if(value IS NULL, n, 0)), 0) AS null_rows"),
            F.expr("sum(if(stripped = '', n, 0)) AS blank_rows"),
            F.expr("sum(if(stripped NOT IN ('', value), n, 0)) AS padded_rows"),
            F.expr("count(value) AS distinct_values"),
            F.expr("max(length(value)) AS max_length"),
            F.expr(f"(min(struct(-n, value)) {not_null_filter}).value AS top_value"),
            F.expr(f"max(n) {not_null_filter} AS top_rows"),
        )
    )


def distribution_drift(
    staged_df: DataFrame,
    today: date,
    columns: Sequence[str] = DRIFT_COLUMNS,
    recent_days: int = RECENT_DAYS,
    baseline_days: int = BASELINE_DAYS,
    tolerance: float = 0.1,
) -> DataFrame:
    """Measure each column's drift between the recent period and the preceding baseline period.

    ``distance`` is the total variation distance: the fraction of recent rows that would have to
    change value for the two distributions to match.
    """
    recent_start = today - timedelta(days=recent_days)
    received = F.col("received_date")
    df = staged_df.filter(
        received.between(recent_start - timedelta(days=baseline_days), today)
    )
    df = df.withColumn("is_recent", received >= recent_start)
    period_aggregates = (
        F.expr("count_if(is_recent) AS recent_rows"),
        F.expr("count_if(NOT is_recent) AS baseline_rows"),
    )
    value_counts_df = (
        df.unpivot("is_recent", list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(*period_aggregates)
        .withColumn("sizes", df.agg(F.struct(*period_aggregates)).scalar())
    )
    # Compare proportions over a common denominator so the sum is exact regardless of row order.
    numerator = """sum(abs(CAST(recent_rows AS DECIMAL(16)) * sizes.baseline_rows
                     - CAST(baseline_rows AS DECIMAL(16)) * sizes.recent_rows))"""
    denominator = "2D * sum(recent_rows) * sum(baseline_rows)"
    return (
        _with_placeholder_rows(value_counts_df, columns)
        .groupBy("column_name")
        .agg(
            *sum_columns("recent_rows", "baseline_rows"),
            F.expr("count_if(baseline_rows = 0) AS new_values"),
            F.expr("count_if(recent_rows = 0) AS vanished_values"),
            F.expr(
                f"try_divide(CAST({numerator} AS DOUBLE), {denominator}) AS distance"
            ),
        )
        .withColumn("status", pass_or_fail(F.col("distance") <= tolerance))
    )


def _with_placeholder_rows(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each column, so that an empty table still gets a full report."""
    names_df = create_literal_df(
        counts_df.sparkSession, [[name] for name in columns], "column_name string"
    )
    return union_all([counts_df, names_df])
