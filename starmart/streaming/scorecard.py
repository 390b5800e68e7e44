"""Per-company response metrics, updated incrementally as complaints close, reopen or change company."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.measures import sum_columns
from starmart.models.companies import with_company_name
from starmart.models.reports import COUNT_COLUMNS, response_rates
from starmart.models.responses import with_response_flags
from starmart.models.versions import get_latest_versions
from starmart.operators.frames import union_all
from starmart.sources.merge import BatchMerger
from starmart.sources.tables import Table, columns_of_type
from starmart.sources.upsert import KeyedTable
from starmart.sources.warehouse import Warehouse
from starmart.streaming.runner import start_job, use_rocksdb_state_store

_COUNT_COLUMNS = (*COUNT_COLUMNS, "open_count")

CONTRIBUTIONS = Table(
    "scorecard_contributions",
    {
        **columns_of_type("string", "complaint_id", "company_name"),
        **columns_of_type("int", *_COUNT_COLUMNS),
    },
)
LIVE_SCORECARD = Table(
    "live_scorecard",
    {
        "company_name": "string",
        **columns_of_type("bigint", *_COUNT_COLUMNS),
        **columns_of_type("double", "timely_response_rate", "relief_rate"),
    },
)


def maintain_scorecard(
    staged_df: DataFrame,
    warehouse: Warehouse,
    overrides: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that aggregates the latest version of each complaint by company.

    Spark's state store holds the latest versions and emits those affected by each micro-batch.
    Each complaint's contribution to its company's totals is stored by complaint ID, so it can be
    retracted exactly when a newer version arrives. The stored totals are updated by the delta and
    never fully recomputed.
    """
    contributions = KeyedTable(warehouse.area("state"), CONTRIBUTIONS, "complaint_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        additions = warehouse.area("incoming").store(
            CONTRIBUTIONS, _compute_contributions(batch_df, overrides)
        )
        superseded = contributions.read(keys=additions)
        retractions = superseded.selectExpr(
            "company_name", *(f"-{name} AS {name}" for name in _COUNT_COLUMNS)
        )

        def merge_scorecard(existing_df: DataFrame) -> DataFrame:
            return (
                union_all([existing_df, additions, retractions])
                .filter("company_name IS NOT NULL")
                .groupBy("company_name")
                .agg(*sum_columns(*_COUNT_COLUMNS), *response_rates())
                .filter("complaint_count > 0")
            )

        BatchMerger(warehouse, LIVE_SCORECARD).merge(batch_id, merge_scorecard)
        contributions.upsert(batch_id, additions, lambda _: additions)

    latest_df = get_latest_versions(staged_df)
    with use_rocksdb_state_store(warehouse.spark):
        return start_job(
            latest_df, warehouse, LIVE_SCORECARD.name, process_batch, interval, "update"
        )


def _compute_contributions(latest_df: DataFrame, overrides: DataFrame) -> DataFrame:
    return with_company_name(with_response_flags(latest_df), overrides).selectExpr(
        "complaint_id",
        "company_name",
        "1 AS complaint_count",
        "if(is_timely, 1, 0) AS timely_count",
        "if(got_relief, 1, 0) AS relief_count",
        "if(response_bucket = 'in_progress', 1, 0) AS open_count",
    )
