"""Company trends and comparisons. All functions expect facts with a ``company_name`` column.

Complaints can be heavily skewed by company, so every function aggregates first. Windows and joins
then process one row per company and month, issue or product, regardless of complaint volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index, month_start
from starmart.functions.measures import row_count, sum_columns
from starmart.models.reports import compute_scorecard_metrics, count_responses
from starmart.operators.joins import join_null_safe
from starmart.operators.ranking import with_rank_and_total
from starmart.settings import Settings


def company_monthly_growth(facts: DataFrame, settings: Settings) -> DataFrame:
    """Return each company's complaint count, share, rank and growth per complete month.

    Prior-month and prior-year counts are 0 if there were no complaints, or null if that month is
    before the calendar starts.
    """
    first_month = settings.start_date.replace(day=1)
    current_month = settings.today.replace(day=1)
    monthly_counts = (
        facts.filter(
            F.col("company_name").isNotNull() & (F.col("received_date") < current_month)
        )
        .groupBy("company_name", month_start("received_date").alias("month_start_date"))
        .agg(row_count("complaint_count"))
    )
    month_window = Window.partitionBy("company_name").orderBy("month_index")

    def get_lagged_count(months: int) -> Column:
        count = F.sum("complaint_count").over(
            month_window.rangeBetween(-months, -months)
        )
        in_calendar = F.add_months("month_start_date", -months) >= first_month
        return F.when(in_calendar, F.coalesce(count, F.lit(0)))

    lag_columns = {
        "previous_month_count": get_lagged_count(1),
        "previous_year_count": get_lagged_count(12),
    }
    return (
        with_rank_and_total(monthly_counts, "month_start_date", "complaint_count")
        .withColumn("month_index", month_index("month_start_date"))
        .withColumns(lag_columns)
        .selectExpr(
            "company_name",
            "month_start_date",
            "complaint_count",
            *lag_columns,
            "try_divide(complaint_count, previous_year_count) - 1 AS year_growth",
            "complaint_count / total AS month_share",
            "rank AS month_rank",
        )
    )


def scorecard_history(facts: DataFrame, settings: Settings) -> DataFrame:
    """Return the rolling scorecard at each past month end whose full window is in the calendar.

    Each complaint contributes to a contiguous range of month ends. Complaints are pre-aggregated
    by range, and only the aggregates are exploded to one row per month end, after the last shuffle.
    """
    window_days = settings.scorecard_days
    earliest_as_of = F.date_add(F.lit(settings.start_date), window_days)
    first_month = month_start(F.greatest("received_date", earliest_as_of))
    expiry_date = F.least(
        F.date_add("received_date", window_days + 1), F.lit(settings.today)
    )
    range_columns = {
        "first_month": first_month,
        "months": month_index(expiry_date) - month_index(first_month),
    }
    eligible_facts = facts.withColumns(range_columns).filter(
        "company_name IS NOT NULL AND months > 0"
    )
    response_counts = (
        count_responses(
            eligible_facts, ["company_name", *range_columns, "days_to_company"]
        )
        .repartition("company_name")
        .selectExpr("*", "explode(sequence(0, months - 1)) AS later")
        .withColumn("as_of_date", F.expr("last_day(add_months(first_month, later))"))
    )
    return compute_scorecard_metrics(response_counts, ["as_of_date", "company_name"])


def company_peer_benchmark(facts: DataFrame) -> DataFrame:
    """Compare each company's relief and timeliness with the expected values for its product mix.

    An index of 1 equals the market rate for the same products, so a lender is not penalized just
    because loan complaints rarely end in relief.
    """
    product_keys = ["product", "sub_product"]
    valid_facts = facts.filter("company_name IS NOT NULL AND product IS NOT NULL")
    response_counts = count_responses(valid_facts, ["company_name", *product_keys])
    market_rates = response_counts.groupBy(*product_keys).agg(
        F.expr("sum(relief_count) / sum(complaint_count) AS market_relief"),
        F.expr("sum(timely_count) / sum(complaint_count) AS market_timely"),
    )
    agg_exprs = sum_columns("complaint_count")
    for outcome in ("relief", "timely"):
        expected_sql = f"sum(complaint_count * market_{outcome})"
        agg_exprs += [
            *sum_columns(f"{outcome}_count"),
            F.expr(f"{expected_sql} AS expected_{outcome}"),
            F.expr(
                f"try_divide(sum({outcome}_count), {expected_sql}) AS {outcome}_index"
            ),
        ]
    return (
        join_null_safe(response_counts, market_rates, product_keys)
        .groupBy("company_name")
        .agg(*agg_exprs)
    )


def top_issues_by_company(facts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each company's top issues and their share of its complaints, breaking ties by issue."""
    issue_counts = (
        facts.filter("company_name IS NOT NULL AND issue IS NOT NULL")
        .groupBy("company_name", "issue")
        .agg(row_count("complaint_count"))
    )
    # Compute totals separately from the ranking window so that Spark can apply the per-company
    # top-N limit before the shuffle.
    company_totals = issue_counts.groupBy("company_name").agg(
        F.sum("complaint_count").alias("company_total")
    )
    rank_window = Window.partitionBy("company_name").orderBy(
        F.desc("complaint_count"), "issue"
    )
    return (
        issue_counts.withColumn("issue_rank", F.row_number().over(rank_window))
        .filter(F.col("issue_rank") <= top_n)
        .join(company_totals, "company_name")
        .selectExpr(
            "company_name",
            "issue_rank",
            "issue",
            "complaint_count",
            "complaint_count / company_total AS share",
        )
    )


def open_backlog_aging(facts: DataFrame, today: date) -> DataFrame:
    """Count each company's in-progress complaints, bucketed by days since receipt."""
    return (
        facts.withColumn(
            "age", F.datediff(F.lit(today), "received_date").cast("bigint")
        )
        .filter("response_bucket = 'in_progress' AND age >= 0")
        .groupBy("company_name")
        .agg(
            row_count("open_count"),
            F.expr("count_if(age <= 15) AS days_0_15"),
            F.expr("count_if(age BETWEEN 16 AND 60) AS days_16_60"),
            F.expr("count_if(age > 60) AS days_over_60"),
            F.expr("count_if(days_to_company IS NULL) AS unsent_count"),
            F.expr("max(age) AS oldest_days"),
        )
    )
