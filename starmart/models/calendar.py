"""The date dimension used for reporting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession


class CalendarGapError(RuntimeError):
    """Raised when a complaint's received date is missing from the date dimension."""


def date_spine(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Generate one ``date_day`` row per date from ``start_date`` to ``end_date``, inclusive."""
    if start_date > end_date:
        raise ValueError(
            f"the calendar cannot start on {start_date} and end on {end_date}"
        )
    days = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return days.selectExpr(
        f"date_add(DATE '{start_date}', CAST(id AS INT)) AS date_day"
    )


def dim_date(spine: DataFrame) -> DataFrame:
    """Build the date dimension with year, month, quarter and weekend attributes."""
    return spine.selectExpr(
        "date_day",
        "CAST(year(date_day) AS BIGINT) AS year_number",
        "CAST(month(date_day) AS BIGINT) AS month_number",
        "trunc(date_day, 'month') AS month_start_date",
        "trunc(date_day, 'quarter') AS quarter_start_date",
        "date_format(date_day, 'yyyy-MM') AS year_month",
        "weekday(date_day) >= 5 AS is_weekend",
    )


def validate_date_coverage(dates: DataFrame, staged: DataFrame, today: date) -> None:
    """Raise if any staged ``received_date`` through ``today`` is missing from the dimension."""
    received_dates = staged.selectExpr("received_date AS date_day").filter(
        f"date_day <= DATE '{today}'"
    )
    missing_dates = received_dates.distinct().join(dates, "date_day", "left_anti")
    if first_missing_date := missing_dates.selectExpr("min(date_day)").first()[0]:
        raise CalendarGapError(f"the date dimension lacks {first_missing_date}")
