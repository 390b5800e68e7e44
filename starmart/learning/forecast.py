"""Forecasting monthly complaint volume a year ahead.

A group's forecast is its previous year's volume, multiplied by its year-over-year growth and its
monthly seasonality. Both factors are estimated from the full history with exponential decay. They
are shrunk toward the market-wide estimates, because a small group's own estimates are mostly noise.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index
from starmart.functions.measures import row_count


def forecast_volume(
    facts: DataFrame,
    first_month: date,
    today: date,
    market_weight: float = 2000,
    season_decay: float = 0.8,
    growth_decay: float = 0.3,
) -> DataFrame:
    """Forecast twelve months from ``first_month`` per ``product_group``, using earlier months.

    Months completed by ``today`` include their actual count, so a past ``first_month`` backtests
    the forecast. ``market_weight`` is the weight of the market-wide prior, as a pseudo-count of
    complaints. Each decay factor is the weight of a year relative to the following year.
    """
    month_offset = month_index("received_date") - month_index(F.lit(first_month))

    def decayed_sum(decay: float, condition: str, min_age: int) -> Column:
        return F.expr(f"sum(if({condition}, n * pow({decay}, age - {min_age}), 0))")

    monthly_counts = (
        facts.filter("product_group IS NOT NULL")
        .groupBy("product_group", month_offset.alias("ahead"))
        .agg(row_count("n"))
        .selectExpr("*", "-floor(ahead / 12) AS years_back")
        .selectExpr("*", "max(years_back) OVER (PARTITION BY product_group) AS oldest")
        .selectExpr("*", "explode(sequence(0, 11)) AS step")
        .selectExpr("*", "if(pmod(ahead, 12) = step, years_back, NULL) AS age")
        .groupBy("product_group", "step")
        .agg(
            F.expr("sum(if(age = 0, n, 0)) AS actual"),
            F.expr("sum(if(age = 1, n, 0)) AS last_year"),
            decayed_sum(growth_decay, "age >= 1 AND age < oldest", 1).alias("later"),
            decayed_sum(growth_decay, "age >= 2", 2).alias("earlier"),
            decayed_sum(season_decay, "age >= 1", 1).alias("season"),
        )
    )
    group_window = Window.partitionBy("product_group")
    month_window = Window.partitionBy("step")
    yearly_totals = {
        f"{name}_total": F.sum(name).over(group_window)
        for name in ("last_year", "later", "earlier", "season")
    }

    def smoothed_ratio(numerator: str, denominator: str, default: float) -> Column:
        market_ratio = F.try_divide(
            F.sum(numerator).over(month_window), F.sum(denominator).over(month_window)
        )
        prior_count = market_weight * F.coalesce(market_ratio, F.lit(default))
        return (F.col(numerator) + prior_count) / (F.col(denominator) + market_weight)

    growth = smoothed_ratio("later_total", "earlier_total", default=1.0)
    seasonality = smoothed_ratio("season", "season_total", default=1 / 12)
    month = F.add_months(F.lit(first_month.replace(day=1)), F.col("step"))
    return monthly_counts.withColumns(yearly_totals).select(
        month.alias("month_start_date"),
        "product_group",
        F.when(month < today.replace(day=1), F.col("actual")).alias("actual_count"),
        F.col("last_year").alias("last_year_count"),
        (F.col("last_year_total") * growth * seasonality).alias("forecast_count"),
    )
