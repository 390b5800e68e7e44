"""Track open complaints through to their first closure."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import hours_between, utc_date
from starmart.models.responses import with_response_flags
from starmart.models.versions import VERSION_KEY, deduplicate_versions
from starmart.sources.merge import BatchMerger
from starmart.sources.parquet import collect_months
from starmart.sources.tables import Table, columns_of_type
from starmart.sources.upsert import KeyedTable
from starmart.sources.warehouse import Warehouse
from starmart.streaming.runner import start_job, use_rocksdb_state_store

VERSION_BUCKETS = Table(
    "version_buckets",
    {"complaint_id": "string", "loaded_at": "timestamp", "response_bucket": "string"},
)
CLOSURES = Table(
    "complaint_closures",
    {
        "complaint_id": "string",
        **columns_of_type("timestamp", "opened_at", "closed_at"),
        "closing_bucket": "string",
        "hours_open": "double",
        "opened_date": "date",
    },
    month_of="opened_date",
)
_NEW_CLOSURES = Table(CLOSURES.name, CLOSURES.columns)


def track_closures(
    staged_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Track when each complaint was first seen open, and when and how it first closed after that.

    Streaming state deduplicates to one version per complaint and load, and each version's response
    bucket is upserted into a history table keyed by complaint. Closures for a batch's complaints
    are recomputed from their full history, so versions may arrive out of order.
    """
    history = KeyedTable(warehouse.area("state"), VERSION_BUCKETS, "complaint_id")
    incoming = warehouse.area("incoming")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = incoming.store(VERSION_BUCKETS, with_response_flags(batch_df))

        def merge_versions(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(
                updates_df, list(VERSION_KEY), "left_anti"
            ).unionByName(updates_df)

        history.upsert(batch_id, updates_df, merge_versions)
        closures_df = incoming.store(
            _NEW_CLOSURES, get_first_closures(history.read(keys=updates_df))
        )

        def merge_closures(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(
                updates_df, "complaint_id", "left_anti"
            ).unionByName(closures_df)

        def get_affected_months(existing_df: DataFrame) -> set[date]:
            stale_df = existing_df.join(updates_df, "complaint_id", "left_semi")
            return collect_months(stale_df.unionByName(closures_df), CLOSURES)

        BatchMerger(warehouse, CLOSURES).merge(
            batch_id, merge_closures, get_affected_months
        )

    with use_rocksdb_state_store(warehouse.spark):
        return start_job(
            deduplicate_versions(staged_df),
            warehouse,
            CLOSURES.name,
            process_batch,
            interval,
            "update",
        )


def get_first_closures(versions_df: DataFrame) -> DataFrame:
    """Build the closures table from one ``response_bucket`` per complaint and load."""
    open_time = F.expr("if(response_bucket = 'in_progress', loaded_at, NULL)")
    is_closure = "loaded_at > opened_at AND response_bucket NOT IN ('in_progress', 'no_response')"
    return (
        versions_df.withColumn(
            "opened_at", F.min(open_time).over(Window.partitionBy("complaint_id"))
        )
        .filter("opened_at IS NOT NULL")
        .groupBy("complaint_id", "opened_at")
        .agg(
            F.expr(
                f"min(struct(loaded_at, response_bucket)) FILTER (WHERE {is_closure}) AS closing"
            )
        )
        .select(
            "complaint_id",
            "opened_at",
            F.col("closing.loaded_at").alias("closed_at"),
            F.col("closing.response_bucket").alias("closing_bucket"),
            hours_between("opened_at", "closing.loaded_at").alias("hours_open"),
            utc_date("opened_at").alias("opened_date"),
        )
    )
