"""Backfill selected monthly partitions of the fact table."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import in_months, month_start, month_range
from starmart.functions.measures import row_count
from starmart.models.facts import fct_complaints
from starmart.models.staging import received_from, stage_complaints
from starmart.models.versions import get_latest_versions
from starmart.settings import DEFAULT_START_DATE
from starmart.sources.scratch import temporary_folder
from starmart.sources.tables import FCT_COMPLAINTS, Table
from starmart.sources.warehouse import Warehouse

_BACKFILLED_FACTS = Table("backfilled_facts", FCT_COMPLAINTS.columns)


def backfill_months(
    warehouse: Warehouse,
    raw_df: DataFrame,
    overrides_df: DataFrame,
    first_month: date,
    last_month: date,
    start_date: date = DEFAULT_START_DATE,
) -> list[date]:
    """Overwrite the partitions from ``first_month`` through ``last_month`` with the latest data.

    ``raw_df`` holds the raw rows of all loads. Other partitions are untouched. Returns the months.
    """
    months = month_range(first_month, last_month)
    if not months:
        raise ValueError(f"there is no month from {first_month} through {last_month}")
    with temporary_folder(warehouse.spark, "backfill") as temp_dir:
        fact_df = fct_complaints(
            get_latest_complaints_in_months(raw_df, months, start_date), overrides_df
        )
        fact_df = Warehouse(warehouse.spark, temp_dir).store(_BACKFILLED_FACTS, fact_df)
        warehouse.replace_months(FCT_COMPLAINTS, fact_df, months)
    return months


def get_latest_complaints_in_months(
    raw_df: DataFrame, months: list[date], start_date: date
) -> DataFrame:
    """Return each complaint's latest version if it was received in the given consecutive months.

    Only those months are read in full, using predicate pushdown. The load time and received date
    are enough to tell whether a complaint has since moved to another month, so the scan of other
    months is pruned to those columns, and only complaints that appear in range are aggregated.
    """
    end_date = (months[-1] + timedelta(days=31)).replace(day=1)
    in_range = received_from(months[0]) & ~received_from(end_date)
    in_range_df = stage_complaints(raw_df.filter(in_range), start_date)
    out_of_range_df = (
        stage_complaints(raw_df.filter(~in_range), start_date)
        .join(
            in_range_df.select("complaint_id").distinct(), "complaint_id", "left_semi"
        )
        .groupBy("complaint_id")
        .agg(F.expr("max((loaded_at, received_date)) AS rival"))
    )
    candidates_df = get_latest_versions(in_range_df).join(
        out_of_range_df, "complaint_id", "left"
    )
    return candidates_df.filter(
        "rival IS NULL OR rival < (loaded_at, received_date)"
    ).drop("rival")


def summarize_months(fact_df: DataFrame, rebuilt_months: Collection[date]) -> DataFrame:
    """Summarize the fact table by month to verify a backfill."""
    return (
        fact_df.withColumn("month_start_date", month_start("received_date"))
        .groupBy("month_start_date")
        .agg(
            in_months("month_start_date", rebuilt_months).alias("was_rebuilt"),
            row_count("row_count"),
            F.count_distinct("complaint_id").alias("id_count"),
            F.expr("count_if(response_bucket = 'in_progress') AS in_progress_count"),
            F.expr("count_if(got_relief) AS relief_count"),
        )
    )
