"""Running counts of complaints and data quality violations."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.measures import row_count, sum_columns
from starmart.models.products import with_product_group
from starmart.models.staging import clean, staging_filter
from starmart.models.states import with_unknown_state_flag
from starmart.quality.suite import SUBMISSION_CHANNELS
from starmart.settings import DEFAULT_START_DATE
from starmart.sources.merge import BatchMerger
from starmart.sources.tables import Table, columns_of_type
from starmart.sources.warehouse import Warehouse
from starmart.streaming.runner import start_job, use_rocksdb_state_store

DAILY_COUNTS = Table(
    "live_daily_volume",
    {"received_date": "date", "product_group": "string", "complaint_count": "bigint"},
)
LOAD_QUALITY = Table(
    "load_quality",
    {
        "loaded_at": "timestamp",
        **columns_of_type("bigint", "delivered_rows", "null_id_rows", "staged_rows"),
        **columns_of_type(
            "bigint", "no_company_rows", "no_response_rows", "unmapped_product_rows"
        ),
        **columns_of_type("bigint", "unknown_state_rows", "bad_channel_rows"),
    },
)


def count_daily_volume(
    staged_df: DataFrame,
    warehouse: Warehouse,
    groups_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain an exact distinct count of complaints per day and product group.

    Streaming state tracks the complaints seen for each day and group, and each batch adds only the
    new ones. Deduplication uses an aggregation to avoid skew: on a stream, ``dropDuplicates`` would
    shuffle every copy of a heavily duplicated complaint to the same task.
    """
    group_keys = ("received_date", "product_group")
    deduplicated_df = (
        with_product_group(staged_df, groups_df)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*group_keys, "complaint_id")
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            batch_df.filter("is_new")
            .groupBy(*group_keys)
            .agg(row_count("complaint_count"))
        )
        # Materialize even if already merged: Spark only commits state when the batch is consumed.
        delta_df = warehouse.area("incoming").store(DAILY_COUNTS, counts_df)

        def merge_counts(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df.union(delta_df)
                .groupBy(*group_keys)
                .agg(*sum_columns("complaint_count"))
            )

        BatchMerger(warehouse, DAILY_COUNTS).merge(batch_id, merge_counts)

    with use_rocksdb_state_store(warehouse.spark):
        return start_job(
            deduplicated_df,
            warehouse,
            DAILY_COUNTS.name,
            process_batch,
            interval,
            "update",
        )


def count_violations(
    raw_df: DataFrame,
    warehouse: Warehouse,
    groups_df: DataFrame,
    jurisdictions_df: DataFrame,
    start_date: date = DEFAULT_START_DATE,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain per-load row counts for each type of data quality violation.

    The counts are held in streaming state and are small enough to rewrite in full on every batch.
    """
    cleaned_df = clean(
        raw_df.withColumn("is_staged", staging_filter(start_date)), "is_staged"
    )
    enriched_df = with_unknown_state_flag(
        with_product_group(cleaned_df, groups_df), jurisdictions_df
    )
    violations = {
        "no_company_rows": F.col("company_name_raw").isNull(),
        "no_response_rows": F.col("company_response").isNull(),
        "unmapped_product_rows": F.expr(
            "product IS NOT NULL AND product_group IS NULL"
        ),
        "unknown_state_rows": F.col("unknown_state"),
        "bad_channel_rows": ~F.col("submission_channel").isin(*SUBMISSION_CHANNELS),
    }
    counts_df = enriched_df.groupBy("loaded_at").agg(
        row_count("delivered_rows"),
        F.expr("count_if(complaint_id IS NULL) AS null_id_rows"),
        F.expr("count_if(is_staged) AS staged_rows"),
        *(
            F.count_if(F.col("is_staged") & cond).alias(name)
            for name, cond in violations.items()
        ),
    )

    def overwrite_counts(batch_df: DataFrame, _: int) -> None:
        warehouse.replace(LOAD_QUALITY, batch_df)

    return start_job(
        counts_df, warehouse, LOAD_QUALITY.name, overwrite_counts, interval, "complete"
    )
