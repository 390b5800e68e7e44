"""Complaint version history across successive loads.

Complaints are deduplicated to one version per load before any window function is applied.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import (
    hours_between,
    start_of_utc_date,
    utc_date,
    utc_midnight,
)
from starmart.functions.measures import row_count, sum_columns
from starmart.models.companies import with_company_name
from starmart.models.facts import NAME_COLUMNS
from starmart.models.responses import response_bucket, with_response_flags
from starmart.models.staging import staging_filter, stage_complaints
from starmart.models.versions import (
    CONTENT_COLUMNS,
    PRECEDENCE_COLUMNS,
    deduplicate_versions,
    get_latest_versions,
)
from starmart.operators.compare import compare_fields
from starmart.operators.frames import create_literal_df, union_all
from starmart.operators.ranking import max_row_per_key
from starmart.sources.tables import RESPONSE_BUCKETS

COMPARED_FACT_COLUMNS = (
    "received_date",
    "state_code",
    "submission_channel",
    "response_bucket",
    "is_timely",
    "got_relief",
    "days_to_company",
    *NAME_COLUMNS,
)


def latest_complaints(staged: DataFrame) -> DataFrame:
    """Return each complaint's latest version, with its load count and first load time."""
    # collect_set is bounded by the number of loads and avoids a distinct count's extra shuffle.
    load_count = F.size(F.collect_set("loaded_at")).cast("bigint")
    return get_latest_versions(
        staged, version_count=load_count, first_loaded_at=F.min("loaded_at")
    )


def point_in_time_status(
    staged: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count complaints per response bucket as of each midnight, and how many were later revised.

    A version is valid from the first midnight at or after its load until it is superseded.
    Versions are pre-aggregated by validity interval before being exploded to one row per day.
    """
    num_days = (last_day - first_day).days + 1
    day_offset = F.ceil(hours_between(F.lit(utc_midnight(first_day)), "loaded_at") / 24)
    versions = staged.withColumn(
        "known_from", F.greatest(F.lit(0), F.least(day_offset, F.lit(num_days)))
    )
    version_window = Window.partitionBy("complaint_id").orderBy("known_from")
    unbounded_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    revision_columns = {
        "known_until": F.lead("known_from", default=num_days).over(version_window),
        "was_revised": F.last("response_bucket").over(unbounded_window)
        != F.col("response_bucket"),
    }
    interval_counts = (
        max_row_per_key(versions, ["complaint_id", "known_from"], PRECEDENCE_COLUMNS)
        .withColumn("response_bucket", response_bucket("company_response"))
        .withColumns(revision_columns)
        .filter("known_from < known_until")
        .groupBy("known_from", "known_until", "response_bucket")
        .agg(
            row_count("complaint_count"),
            F.count_if("was_revised").alias("revised_count"),
        )
        .selectExpr("*", "explode(sequence(known_from, known_until - 1)) AS day")
    )
    day_bucket_grid = create_literal_df(
        staged.sparkSession,
        [(day, bucket) for day in range(num_days) for bucket in RESPONSE_BUCKETS],
        "day bigint, response_bucket string",
    )
    known_at = start_of_utc_date(F.date_add(F.lit(first_day), F.col("day").cast("int")))
    return (
        union_all([interval_counts, day_bucket_grid])
        .groupBy(known_at.alias("known_at"), "response_bucket")
        .agg(*sum_columns("complaint_count", "revised_count"))
    )


def load_change_summary(
    raw: DataFrame, start_date: date, late_after_days: int = 30
) -> DataFrame:
    """Count the dropped, duplicate, new, changed, unchanged and late-arriving rows in each load."""
    version_window = Window.partitionBy("complaint_id").orderBy("loaded_at")
    change_counts = (
        deduplicate_versions(stage_complaints(raw, start_date))
        .withColumn("content", F.struct(*CONTENT_COLUMNS))
        .withColumn("before", F.lag("content").over(version_window))
        .withColumn("is_late", _days_until_load() > late_after_days)
        .groupBy("loaded_at")
        .agg(
            F.expr("count_if(before IS NULL) AS new_rows"),
            F.expr("count_if(content != before) AS changed_rows"),
            F.expr("count_if(content = before) AS unchanged_rows"),
            F.expr("count_if(before IS NULL AND is_late) AS late_rows"),
        )
    )
    load_totals = raw.groupBy("loaded_at").agg(
        row_count("delivered_rows"),
        F.count_if(staging_filter(start_date)).alias("staged_rows"),
    )
    count_columns = ["new_rows", "changed_rows", "unchanged_rows", "late_rows"]
    return (
        load_totals.join(change_counts, "loaded_at", "left")
        .fillna(0, subset=count_columns)
        .selectExpr(
            "loaded_at",
            "delivered_rows",
            "delivered_rows - staged_rows AS dropped_rows",
            "staged_rows - new_rows - changed_rows - unchanged_rows AS repeated_rows",
            *count_columns,
        )
    )


def lookback_audit(
    full_load: DataFrame,
    updates: DataFrame,
    overrides: DataFrame,
    lookback_days: int = 30,
) -> DataFrame:
    """Report the fact table errors caused by skipping updates outside the lookback window.

    Both complaint inputs must be staged. Facts built with only the updates to recently received
    complaints are compared, column by column, with facts built with all updates. The latter are
    derived by applying the skipped updates to the former, so the full load is scanned only once.
    """

    def get_latest_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return get_latest_versions(df).select(
            "complaint_id", F.struct(*PRECEDENCE_COLUMNS).alias(alias)
        )

    in_lookback = _days_until_load() <= lookback_days
    comparison_df = (
        get_latest_as_struct(
            full_load.unionByName(updates.filter(in_lookback)), "actual"
        )
        .join(
            get_latest_as_struct(updates.filter(~in_lookback), "skipped"),
            "complaint_id",
            "full",
        )
        .selectExpr("greatest(actual, skipped) AS expected", "actual")
    )
    for column in comparison_df.columns:
        comparison_df = _version_to_fact(comparison_df, column, overrides)
    return compare_fields(comparison_df, COMPARED_FACT_COLUMNS)


def _version_to_fact(df: DataFrame, column: str, overrides: DataFrame) -> DataFrame:
    facts = with_company_name(
        with_response_flags(df.select("*", f"{column}.*")), overrides
    )
    # Facts look up sub_product through the product key, so it is null whenever product is null.
    facts = facts.withColumn(
        "sub_product", F.expr("if(product IS NULL, NULL, sub_product)")
    )
    fact_struct = F.when(F.col(column).isNotNull(), F.struct(*COMPARED_FACT_COLUMNS))
    return facts.withColumn(column, fact_struct).select(*df.columns)


def _days_until_load() -> Column:
    return F.datediff(utc_date("loaded_at"), "received_date")
