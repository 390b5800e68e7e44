"""Pinned dates and I/O helpers shared by the predefined jobs."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from starmart.models.staging import stage_complaints
from starmart.models.star import Star
from starmart.settings import Settings
from starmart.sources.inputs import DataFolder
from starmart.sources.scratch import scratch_folder
from starmart.sources.warehouse import Warehouse

TODAY = date(2026, 8, 6)
LOADED_AT = datetime(2026, 8, 6, 22, tzinfo=timezone.utc)
SETTINGS = Settings(today=TODAY)


def load_star(spark: SparkSession, data_dir: str) -> Star:
    """Return a lazily evaluated star schema over the input tables in ``data_dir``."""
    return Star(DataFolder(spark, data_dir), SETTINGS)


def stage_raw(raw_df: DataFrame) -> DataFrame:
    """Stage the raw rows received on or after the calendar's start date."""
    return stage_complaints(raw_df, SETTINGS.start_date)


def create_temp_warehouse(
    spark: SparkSession, catalog_schema: str | None = None
) -> Warehouse:
    """Create an empty warehouse in shared scratch space."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"), catalog_schema)
