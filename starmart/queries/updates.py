"""Jobs that process the incremental loads following the initial full load."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import history
from starmart.operators.batches import split_by_time, split_off_earliest
from starmart.plans import backfill, incremental, snapshot
from starmart.queries.common import (
    SETTINGS,
    TODAY,
    create_temp_warehouse,
    stage_raw,
    load_star,
)
from starmart.sources import tables
from starmart.sources.inputs import DataFolder

MERGED_SCHEMA = "merged"
HISTORY_SCHEMA = "history"
UPDATE_BATCHES = 2
BACKFILL_MONTHS = (date(2026, 6, 1), date(2026, 7, 1))
STATUS_DAYS = (TODAY + timedelta(days=1), TODAY + timedelta(days=15))


def latest_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each complaint across all loads."""
    return history.latest_complaints(stage_raw(DataFolder(spark, data_dir).all_loads))


def status_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time response breakdowns for fifteen days, and how much was later revised."""
    return history.point_in_time_status(
        stage_raw(DataFolder(spark, data_dir).all_loads), *STATUS_DAYS
    )


def load_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, late, changed, unchanged, duplicate and dropped rows in each load."""
    return history.load_change_summary(
        DataFolder(spark, data_dir).all_loads, SETTINGS.start_date
    )


def incremental_vs_full_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a fact table built with a 30-day lookback to a full refresh, column by column."""
    inputs = DataFolder(spark, data_dir)
    full_load = stage_raw(inputs.raw_complaints)
    updates = stage_raw(inputs.complaint_updates)
    return history.lookback_audit(full_load, updates, inputs.company_overrides)


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table from the full load, merge in the incremental loads, and return it."""
    inputs = DataFolder(spark, data_dir)
    warehouse = create_temp_warehouse(spark, MERGED_SCHEMA)
    overrides = inputs.company_overrides
    groups = inputs.product_groups
    for batch_id, batch in enumerate(_batches(inputs)):
        incremental.merge_into_fact(warehouse, batch, batch_id, overrides, groups)
    return incremental.read_current_fact(warehouse)


def dim_company_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch's companies and name variants into the company dimension, and return it."""
    inputs = DataFolder(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    for batch_id, batch in enumerate(_batches(inputs)):
        incremental.upsert_companies(
            warehouse, batch, batch_id, inputs.company_overrides
        )
    return warehouse.read(incremental.TRACKED_COMPANIES)


def monthly_trends_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly report, recompute months affected by incremental loads, and return it."""
    star = load_star(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    groups = star.inputs.product_groups
    for batch_id, batch in enumerate(_batches(star.inputs)):
        incremental.refresh_monthly_trends(
            warehouse, batch, batch_id, groups, star.dim_date
        )
    return warehouse.read(tables.MONTHLY_TRENDS)


def complaint_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each complaint's history in load order, and return its validity intervals."""
    warehouse = create_temp_warehouse(spark, HISTORY_SCHEMA)
    for batch_id, batch in enumerate(
        _split_into_ordered_batches(DataFolder(spark, data_dir).all_loads)
    ):
        snapshot.update_snapshot(warehouse, stage_raw(batch), batch_id)
    return snapshot.read_snapshot(warehouse)


def fact_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, backfill two months from the latest data, and summarise every month."""
    star = load_star(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    warehouse.replace(tables.FCT_COMPLAINTS, star.fct_complaints)
    all_loads = star.inputs.all_loads
    overrides = star.inputs.company_overrides
    backfilled = backfill.backfill_months(
        warehouse, all_loads, overrides, *BACKFILL_MONTHS
    )
    return backfill.summarize_months(warehouse.read(tables.FCT_COMPLAINTS), backfilled)


def _batches(inputs: DataFolder) -> list[DataFrame]:
    update_batches = split_by_time(
        inputs.complaint_updates, "loaded_at", UPDATE_BATCHES
    )
    return [stage_raw(df) for df in (inputs.raw_complaints, *update_batches)]


def _split_into_ordered_batches(loads: DataFrame) -> list[DataFrame]:
    first_load, later_loads = split_off_earliest(loads, "loaded_at")
    return [first_load, *split_by_time(later_loads, "loaded_at", UPDATE_BATCHES)]
