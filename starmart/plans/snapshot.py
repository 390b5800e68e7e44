"""Track complaint history in an SCD Type 2 snapshot, since every load overwrites the raw table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.models.versions import deduplicate_versions
from starmart.operators.frames import limit_rows_per_task
from starmart.sources.tables import Table, columns_of_type
from starmart.sources.upsert import KeyedTable
from starmart.sources.warehouse import BatchId, Warehouse

TRACKED_COLUMNS = (
    "company_name_raw",
    "product",
    "state_code",
    "company_response",
    "is_timely_response",
)

# All rows of a complaint are in the monthly partition of its first known received date. ``seen_at``
# lists every load that contained the row's values, so late-arriving loads can be placed correctly.
SNAPSHOT = Table(
    "complaint_snapshot",
    {
        "complaint_id": "string",
        "version_number": "int",
        **columns_of_type("string", *TRACKED_COLUMNS),
        **columns_of_type("timestamp", "valid_from", "valid_to"),
        "is_current": "boolean",
        "first_received_date": "date",
        "seen_at": "array<timestamp>",
    },
    month_of="first_received_date",
)


def update_snapshot(
    warehouse: Warehouse, batch_df: DataFrame, batch_id: BatchId
) -> None:
    """Expire the rows changed by the staged batch and insert their new versions.

    Apply complete loads, in any order: late-arriving loads are merged into the history. A
    complaint's version from a previously applied load is ignored, so the update is idempotent.
    """
    _get_snapshot_table(warehouse).upsert(
        batch_id, batch_df, lambda history_df: _merge_history(history_df, batch_df)
    )


def read_snapshot(warehouse: Warehouse) -> DataFrame:
    """Return one row per complaint version, valid over ``[valid_from, valid_to)``."""
    return _get_snapshot_table(warehouse).read().drop("first_received_date", "seen_at")


def _get_snapshot_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, SNAPSHOT, "complaint_id")


def _merge_history(history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    base_columns = ("complaint_id", *TRACKED_COLUMNS)
    existing_df = history_df.selectExpr(
        *base_columns,
        "first_received_date",
        "explode(seen_at) AS loaded_at",
        "false AS is_new"
    )
    incoming_df = deduplicate_versions(
        limit_rows_per_task(batch_df, "complaint_id")
    ).selectExpr(
        *base_columns,
        "received_date AS first_received_date",
        "loaded_at",
        "true AS is_new"
    )
    load_window = Window.partitionBy("complaint_id").orderBy("loaded_at", "is_new")
    tracked_values = F.struct(*TRACKED_COLUMNS)
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("complaint_id").orderBy("valid_from")
    )
    return (
        existing_df.unionByName(incoming_df)
        .withColumn("load_before", F.lag("loaded_at").over(load_window))
        .filter("loaded_at IS DISTINCT FROM load_before")
        .withColumn(
            "is_change",
            ~tracked_values.eqNullSafe(F.lag(tracked_values).over(load_window)),
        )
        .withColumn("version_number", F.count_if("is_change").over(load_window))
        .withColumn(
            "first_received_date", F.first("first_received_date").over(load_window)
        )
        .groupBy(*base_columns, "version_number", "first_received_date")
        .agg(
            F.min("loaded_at").alias("valid_from"),
            F.collect_list("loaded_at").alias("seen_at"),
        )
        .withColumns(
            {"valid_to": next_valid_from, "is_current": next_valid_from.isNull()}
        )
    )
