"""Upsert a stream of updates into the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.incremental import merge_into_fact
from starmart.sources.tables import STAGED_COLUMNS, Table
from starmart.sources.warehouse import Warehouse
from starmart.streaming.runner import query_id, start_job

# The merge scans each batch several times, a few columns at a time. Materializing the batch makes
# those scans cheap.
_STAGED_UPDATES = Table("staged_updates", STAGED_COLUMNS)


def upsert_facts(
    staged_df: DataFrame,
    warehouse: Warehouse,
    overrides_df: DataFrame,
    groups_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of staged updates into the fact table and its dimensions.

    The fact table itself holds the state, so the stream can continue from merges run by batch jobs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Prefix batch IDs with the query ID so a new checkpoint's batch 0 isn't skipped as a retry.
        updates_df = warehouse.area("incoming").store(_STAGED_UPDATES, batch_df)
        merge_into_fact(
            warehouse,
            updates_df,
            f"{query_id(batch_df)}-{batch_id}",
            overrides_df,
            groups_df,
        )

    return start_job(
        staged_df,
        warehouse,
        "upsert_facts",
        process_batch,
        interval,
        survives_reset=True,
    )
