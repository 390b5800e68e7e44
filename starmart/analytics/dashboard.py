"""Dashboard chart queries. The three main pages can be served from the stored reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.measures import row_count, flag_rate, sum_columns
from starmart.models.reports import response_rates, count_responses
from starmart.models.states import complaints_per_100k
from starmart.operators.gapfill import fill_gaps

CUBE_ATTRIBUTES = (
    "year_number",
    "product_group",
    "census_region",
    "submission_channel",
)


def top_companies(scorecard: DataFrame, top_n: int = 15) -> DataFrame:
    """Rank the top companies by complaint count, breaking ties by name."""
    sort_order = (F.desc("complaint_count"), F.asc("company_name"))
    top_df = scorecard.drop("company_key").orderBy(*sort_order).limit(top_n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("company_rank"), "*"
    )


def count_by_product_group(facts: DataFrame, dimension: Column | str) -> DataFrame:
    """Count complaints by ``dimension`` and product group, for when no report is available."""
    return facts.groupBy(dimension, "product_group").agg(row_count("complaint_count"))


def volume_trend(
    monthly_counts: DataFrame, dates: DataFrame, product_groups: Sequence[str]
) -> DataFrame:
    """Count complaints in the selected product groups for every month in the date dimension.

    ``monthly_counts`` is the monthly report, or any counts by ``month_start_date`` and group.
    """
    month_columns = ("month_start_date", "year_month")
    selected_counts = _deduplicate_group_counts(
        monthly_counts, "month_start_date"
    ).filter(F.col("product_group").isin(*product_groups))
    joined_df = (
        dates.select(*month_columns)
        .distinct()
        .join(selected_counts, "month_start_date", "left")
    )
    return joined_df.groupBy(*month_columns).agg(*sum_columns("complaint_count"))


def product_mix(state_counts: DataFrame, states: DataFrame) -> DataFrame:
    """Return each product group's share of the complaints whose state is in ``states``.

    ``state_counts`` is the state report, or any counts by ``state_code`` and group.
    """
    group_counts = (
        _deduplicate_group_counts(state_counts, "state_code")
        .join(
            states.selectExpr("state_code", "true AS is_on_map"), "state_code", "left"
        )
        .groupBy("product_group")
        .agg(F.expr("sum(if(is_on_map, complaint_count, 0)) AS complaint_count"))
    )
    grand_total = group_counts.agg(F.sum("complaint_count")).scalar()
    return group_counts.withColumn(
        "share", F.try_divide("complaint_count", grand_total)
    )


def state_rates(state_counts: DataFrame, states: DataFrame) -> DataFrame:
    """Return complaints per 100,000 residents, summing group counts rather than rounded rates."""
    return (
        states.join(
            _deduplicate_group_counts(state_counts, "state_code"), "state_code", "left"
        )
        .groupBy("state_code", "state_name", "population")
        .agg(*sum_columns("complaint_count"))
        .withColumn("complaints_per_100k", complaints_per_100k())
    )


def dashboard_cube(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Build a cube of volume and response metrics by year, product group, region and channel.

    ``total_level`` is a bitmask of the rolled-up attributes, which distinguishes a subtotal from a
    null value. Facts are pre-aggregated and repartitioned by company before being exploded into
    the 16 grouping sets. ``DataFrame.cube`` would shuffle all the expanded rows to count distinct
    companies.
    """
    enriched_facts = facts.join(
        states.select("state_code", "census_region"), "state_code", "left"
    )
    enriched_facts = enriched_facts.withColumn(
        "year_number", F.year("received_date").cast("bigint")
    )
    grouping_columns = {
        name: F.expr(f"if(total_level & {2**bit} = 0, {name}, NULL)")
        for bit, name in enumerate(reversed(CUBE_ATTRIBUTES))
    }
    return (
        count_responses(enriched_facts, [*CUBE_ATTRIBUTES, "company_name"])
        .repartition("company_name")
        .selectExpr(
            "*", f"explode(sequence(0, {2 ** len(CUBE_ATTRIBUTES) - 1})) AS total_level"
        )
        .withColumns(grouping_columns)
        .groupBy("total_level", *CUBE_ATTRIBUTES)
        .agg(
            *sum_columns("complaint_count"),
            F.count_distinct("company_name").alias("company_count"),
            *response_rates(),
        )
    )


def daily_volume(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Count complaints for every day and product group, with trailing 7-day and 28-day totals."""
    mapped_facts = facts.filter("product_group IS NOT NULL")
    daily_counts = count_by_product_group(
        mapped_facts, F.col("received_date").alias("date_day")
    )
    day_window = Window.partitionBy("product_group").orderBy("date_day")
    trailing_totals = (
        F.sum("complaint_count")
        .over(day_window.rowsBetween(1 - days, 0))
        .alias(f"count_{days}_days")
        for days in (7, 28)
    )
    return (
        fill_gaps(daily_counts, ["product_group"], dates.select("date_day"))
        .join(dates, "date_day")
        .select(
            "date_day",
            "product_group",
            "is_weekend",
            "complaint_count",
            *trailing_totals,
        )
    )


def calendar_activity(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Join daily complaint metrics to the date dimension, keeping days with no complaints."""
    daily_metrics = facts.groupBy(F.col("received_date").alias("date_day")).agg(
        row_count("complaint_count"),
        flag_rate("is_timely").alias("timely_response_rate"),
        flag_rate("got_relief").alias("relief_rate"),
    )
    return dates.join(daily_metrics, "date_day", "left").fillna(
        0, subset=["complaint_count"]
    )


def _deduplicate_group_counts(counts: DataFrame, dimension: str) -> DataFrame:
    """Drop unmapped groups and deduplicate counts repeated under multiple display orders."""
    mapped_counts = counts.filter("product_group IS NOT NULL")
    return mapped_counts.select(
        dimension, "product_group", "complaint_count"
    ).distinct()
