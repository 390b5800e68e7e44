"""Jobs that compute metrics for the dashboard's charts and company pages."""

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import companies, dashboard
from starmart.functions.dates import month_start
from starmart.queries.common import SETTINGS, TODAY, load_star

TREND_GROUPS = ("Housing", "Transfers")


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 companies by complaint count over the last 365 days."""
    return dashboard.top_companies(load_star(spark, data_dir).company_scorecard)


def volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly complaint volume for the product groups in ``TREND_GROUPS``."""
    star = load_star(spark, data_dir)
    month_col = month_start("received_date").alias("month_start_date")
    monthly_counts_df = dashboard.count_by_product_group(star.group_facts, month_col)
    return dashboard.volume_trend(monthly_counts_df, star.dim_date, TREND_GROUPS)


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product group's share of the complaints shown on the state map."""
    star = load_star(spark, data_dir)
    state_counts_df = dashboard.count_by_product_group(star.group_facts, "state_code")
    return dashboard.product_mix(state_counts_df, star.dim_state)


def state_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaints per 100,000 residents for each jurisdiction on the state map."""
    star = load_star(spark, data_dir)
    state_counts_df = dashboard.count_by_product_group(star.group_facts, "state_code")
    return dashboard.state_rates(state_counts_df, star.dim_state)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of volume and response metrics over year, product group, region and channel."""
    star = load_star(spark, data_dir)
    return dashboard.dashboard_cube(star.labelled_facts, star.dim_state)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily volume per product group, with rolling 7-day and 28-day totals."""
    star = load_star(spark, data_dir)
    return dashboard.daily_volume(star.group_facts, star.dim_date)


def calendar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaint counts for every day in the date dimension, including days with none."""
    star = load_star(spark, data_dir)
    return dashboard.calendar_activity(star.response_flags, star.dim_date)


def company_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's monthly complaints, rank and share, compared with the prior month and year."""
    return companies.company_monthly_growth(
        load_star(spark, data_dir).company_facts, SETTINGS
    )


def scorecard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 365-day company scorecard as of each month end."""
    return companies.scorecard_history(
        load_star(spark, data_dir).company_facts, SETTINGS
    )


def company_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each company's relief and timeliness over the last 365 days, adjusted for product mix."""
    return companies.company_peer_benchmark(
        load_star(spark, data_dir).scorecard_period.company_facts
    )


def top_issues_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's three most frequent issues over the last 365 days."""
    return companies.top_issues_by_company(
        load_star(spark, data_dir).scorecard_period.company_facts
    )


def open_backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's in-progress complaints by age."""
    return companies.open_backlog_aging(load_star(spark, data_dir).company_facts, TODAY)
