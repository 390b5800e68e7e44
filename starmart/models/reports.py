"""The three dashboard reports, one per page.

Each report aggregates complaints before joining labels and filling gaps, so everything after the
first shuffle operates on report-sized data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.measures import row_count, sum_columns
from starmart.models.companies import company_key
from starmart.models.states import complaints_per_100k
from starmart.operators.gapfill import fill_gaps
from starmart.sources import tables

COUNT_COLUMNS = ("complaint_count", "timely_count", "relief_count")

_GROUP_COLUMNS = tuple(tables.GROUP_COLUMNS)


def count_responses(facts: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Count complaints, timely responses and relief outcomes per key. The counts are additive."""
    return facts.groupBy(*keys).agg(
        row_count("complaint_count"),
        F.expr("count_if(is_timely) AS timely_count"),
        F.expr("count_if(got_relief) AS relief_count"),
    )


def response_rates() -> list[Column]:
    """Return aggregate expressions that compute timely and relief rates from response counts."""
    return [
        F.expr(
            "try_divide(sum(timely_count), sum(complaint_count)) AS timely_response_rate"
        ),
        F.expr("try_divide(sum(relief_count), sum(complaint_count)) AS relief_rate"),
    ]


def compute_scorecard_metrics(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute scorecard metrics per key from response counts also grouped by ``days_to_company``.

    The median is exact but needs only one row per distinct delay, regardless of company size.
    """
    median = F.expr(
        "percentile(days_to_company, 0.5, complaint_count) AS median_days_to_company"
    )
    return counts.groupBy(*keys).agg(
        *sum_columns("complaint_count"), *response_rates(), median
    )


def company_scorecard(
    facts: DataFrame, companies: DataFrame | None = None
) -> DataFrame:
    """Compute complaint count, timely rate, relief rate and median forwarding delay per company.

    ``facts`` must already be filtered to the scoring period. It needs ``company_key`` if the
    company dimension is passed, and ``company_name`` otherwise.
    """
    key = "company_name" if companies is None else "company_key"
    counts = count_responses(
        facts.filter(f"{key} IS NOT NULL"), [key, "days_to_company"]
    )
    metrics = compute_scorecard_metrics(counts, [key])
    if companies is None:
        metrics = metrics.withColumn("company_key", company_key())
    else:
        metrics = metrics.join(companies, "company_key")
    return metrics.selectExpr(*tables.COMPANY_SCORECARD.columns)


def count_monthly_responses(facts: DataFrame) -> DataFrame:
    """Count responses by month, ``product_group`` and ``display_order``, skipping null products."""
    month = month_start("received_date").alias("month_start_date")
    return count_responses(
        facts.filter("product IS NOT NULL"), [month, *_GROUP_COLUMNS]
    )


def monthly_trends(counts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute counts and response rates for every calendar month and every group with complaints.

    A month without complaints has a count of 0 and null rates, since the rates are undefined.
    """
    return _densify_group_counts(counts, dates.select("month_start_date")).selectExpr(
        "month_start_date",
        "date_format(month_start_date, 'yyyy-MM') AS year_month",
        *_GROUP_COLUMNS,
        "complaint_count",
        "try_divide(timely_count, complaint_count) AS timely_response_rate",
        "try_divide(relief_count, complaint_count) AS relief_rate",
    )


def state_summary(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Compute complaint count, per-capita rate and response breakdown per jurisdiction and group.

    ``facts`` must include the product and its group. Rows without a known jurisdiction or product
    group are excluded from all counts.
    """
    bucket_counts = (
        F.expr(f"count_if(response_bucket = '{bucket}') AS {name}")
        for bucket, name in zip(tables.RESPONSE_BUCKETS, tables.BUCKET_COUNT_COLUMNS)
    )
    counts = (
        facts.filter("product IS NOT NULL")
        .groupBy("state_code", *_GROUP_COLUMNS)
        .agg(row_count("complaint_count"), *bucket_counts)
    )
    return (
        _densify_group_counts(counts, states.select("state_code"))
        .join(states, "state_code")
        .withColumn("complaints_per_100k", complaints_per_100k())
        .selectExpr(*tables.STATE_SUMMARY.columns)
    )


def _densify_group_counts(counts: DataFrame, spine: DataFrame) -> DataFrame:
    """Zero-fill each group's counts and repeat the group totals for each of its display orders.

    Unmapped products are not counted, but appear as a null group so that a check catches them.
    """
    (spine_col,) = spine.columns
    masked = counts.withColumn(
        spine_col, F.expr(f"if(product_group IS NULL, NULL, {spine_col})")
    )
    group_totals = {
        name: F.expr(f"sum({name}) OVER (PARTITION BY product_group, {spine_col})")
        for name in counts.columns
        if name not in (spine_col, *_GROUP_COLUMNS)
    }
    return fill_gaps(masked, _GROUP_COLUMNS, spine).withColumns(group_totals)
