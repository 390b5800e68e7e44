"""Streaming jobs, run by replaying historical data.

Rows are replayed in several batches, and the query is restarted between them. Updates arrive in
load order. Complaints arrive in the order they were sent to the company, so many are late-arriving
relative to their received date.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.batches import split_by_time
from starmart.plans.incremental import read_current_fact
from starmart.queries.common import create_temp_warehouse, stage_raw
from starmart.sources.archive import restore_exports
from starmart.sources.inputs import DataFolder
from starmart.streaming import closures, counts, facts, ingest, scorecard, surges
from starmart.streaming.replay import replay
from starmart.streaming.runner import read_feed

STREAMED_SCHEMA = "streamed"
FEED_BATCHES = 3
EXPORT_BATCHES = 2


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each arriving export file to the raw table exactly once, and return that table."""
    archive = DataFolder(spark, data_dir).export_files
    warehouse = create_temp_warehouse(spark)
    batches = split_by_time(archive, "fetched_at", EXPORT_BATCHES)
    replay(
        batches,
        lambda input_dir: ingest.ingest_exports(input_dir, warehouse),
        restore_exports,
    )
    return warehouse.read_batches(ingest.INGESTED_TABLE).drop(
        "other_columns", "batch_id"
    )


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update stream into the fact table and return its current state."""
    inputs = DataFolder(spark, data_dir)
    warehouse = create_temp_warehouse(spark, STREAMED_SCHEMA)
    lookups = inputs.company_overrides, inputs.product_groups
    _replay_updates(
        inputs, lambda raw: facts.upsert_facts(stage_raw(raw), warehouse, *lookups)
    )
    return read_current_fact(warehouse)


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain deduplicated daily counts per product group, including late-arriving complaints."""
    inputs = DataFolder(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    groups = inputs.product_groups
    _replay_feed(
        inputs, lambda raw: counts.count_daily_volume(stage_raw(raw), warehouse, groups)
    )
    return warehouse.read(counts.DAILY_COUNTS)


def stream_live_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each company's response metrics as its complaints are updated."""
    inputs = DataFolder(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    overrides = inputs.company_overrides
    _replay_updates(
        inputs,
        lambda raw: scorecard.maintain_scorecard(stage_raw(raw), warehouse, overrides),
    )
    return warehouse.read(scorecard.LIVE_SCORECARD).drop("timely_count", "relief_count")


def stream_company_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alerts for companies whose weekly volume surges relative to the prior four weeks."""
    inputs = DataFolder(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    overrides = inputs.company_overrides
    _replay_feed(
        inputs, lambda raw: surges.monitor_surges(stage_raw(raw), warehouse, overrides)
    )
    return warehouse.read(surges.SURGE_ALERTS)


def stream_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track open complaints across updates, and record when and how each first closes."""
    inputs = DataFolder(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    _replay_updates(
        inputs, lambda raw: closures.track_closures(stage_raw(raw), warehouse)
    )
    return warehouse.read(closures.CLOSURES).drop("opened_date")


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming updates and count data quality violations by load and type."""
    inputs = DataFolder(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    lookups = inputs.product_groups, inputs.jurisdictions
    _replay_updates(
        inputs, lambda raw: counts.count_violations(raw, warehouse, *lookups)
    )
    return warehouse.read(counts.LOAD_QUALITY)


def _replay_updates(
    inputs: DataFolder, start: Callable[[DataFrame], StreamingQuery]
) -> None:
    batches = split_by_time(inputs.complaint_updates, "loaded_at", FEED_BATCHES)
    replay(batches, lambda input_dir: start(read_feed(inputs.spark, input_dir)))


def _replay_feed(
    inputs: DataFolder, start: Callable[[DataFrame], StreamingQuery]
) -> None:
    batches = split_by_time(inputs.raw_complaints, "date_sent_to_company", FEED_BATCHES)
    replay(batches, lambda input_dir: start(read_feed(inputs.spark, input_dir)))
