"""Update stored tables incrementally from new loads, without a full rebuild.

Every job takes a batch of staged rows and its ``batch_id``. The first batch creates the tables.
Applied batches are recorded per table, so the jobs are idempotent and safe to retry after a
failure. The result does not depend on how rows are split or ordered into batches.

Keep these tables in a separate warehouse: they have more columns than those of a full build.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import in_months, month_start, utc_date
from starmart.functions.measures import row_count
from starmart.models import reports
from starmart.models.companies import company_key, with_company_name
from starmart.models.facts import with_dimension_names, with_fact_columns
from starmart.models.products import dim_product, with_product_group
from starmart.models.responses import with_response_flags
from starmart.models.versions import get_latest_versions
from starmart.operators.frames import union_all
from starmart.session import run_concurrently
from starmart.sources import tables
from starmart.sources.merge import BatchMerger
from starmart.sources.parquet import collect_months
from starmart.sources.tables import Table, columns_of_type
from starmart.sources.upsert import KeyedTable
from starmart.sources.warehouse import BatchId, Warehouse

_LOAD_RANGE_COLUMNS = columns_of_type("timestamp", "first_loaded_at", "last_loaded_at")
COMPANY_SPELLINGS = Table(
    "company_spellings",
    {
        **columns_of_type("string", "company_name_raw", "company_name"),
        **_LOAD_RANGE_COLUMNS,
    },
)
TRACKED_COMPANIES = Table(
    tables.DIM_COMPANY.name, {**tables.DIM_COMPANY.columns, **_LOAD_RANGE_COLUMNS}
)

# Keep every staged column, since any of them may be the tiebreaker against a later row.
_VERSION_COLUMNS = {**tables.STAGED_COLUMNS, "load_date": "date"}
_WINNING_VERSIONS = Table("winning_versions", _VERSION_COLUMNS)
CURRENT_COMPLAINTS = Table(
    "current_complaints", _VERSION_COLUMNS, month_of="received_date"
)
CURRENT_FACT = Table(
    tables.FCT_COMPLAINTS.name,
    {**tables.FCT_COMPLAINTS.columns, **_VERSION_COLUMNS},
    month_of="received_date",
)

MONTHLY_COUNTS = Table(
    "monthly_tallies",
    {
        "month_start_date": "date",
        **tables.GROUP_COLUMNS,
        **columns_of_type("bigint", *reports.COUNT_COLUMNS),
    },
)


def get_current_fact_table(warehouse: Warehouse) -> KeyedTable:
    """Return the fact table maintained by :func:`merge_into_fact`, with one row per complaint."""
    return KeyedTable(warehouse, CURRENT_FACT, "complaint_id")


def merge_into_fact(
    warehouse: Warehouse,
    batch_df: DataFrame,
    batch_id: BatchId,
    overrides_df: DataFrame,
    product_groups_df: DataFrame,
) -> None:
    """Upsert the batch into the fact table and update the company and product dimensions."""

    def build_changed_facts(existing_df: DataFrame) -> DataFrame:
        return with_fact_columns(
            _filter_newer_versions(batch_df, existing_df), overrides_df
        )

    run_concurrently(
        warehouse.spark,
        [
            lambda: get_current_fact_table(warehouse).upsert(
                batch_id, batch_df, build_changed_facts
            ),
            lambda: upsert_companies(warehouse, batch_df, batch_id, overrides_df),
            lambda: insert_new_products(
                warehouse, batch_df, batch_id, product_groups_df
            ),
        ],
    )


def read_current_fact(warehouse: Warehouse) -> DataFrame:
    """Read the current fact rows with their dimension names and load timestamp."""
    fact_df = (
        get_current_fact_table(warehouse)
        .read()
        .selectExpr(*tables.FCT_COMPLAINTS.columns, "loaded_at")
    )
    enriched_df = with_dimension_names(
        fact_df, warehouse.read(TRACKED_COMPANIES), warehouse.read(tables.DIM_PRODUCT)
    )
    return enriched_df.selectExpr("* EXCEPT (loaded_at)", "loaded_at")


def upsert_companies(
    warehouse: Warehouse,
    batch_df: DataFrame,
    batch_id: BatchId,
    overrides_df: DataFrame,
) -> None:
    """Insert the batch's new companies into the dimension and update the existing ones.

    Spellings are deduplicated across batches, so each name variant is counted only once.
    """
    load_range_aggs = (
        F.expr("min(first_loaded_at) AS first_loaded_at"),
        F.expr("max(last_loaded_at) AS last_loaded_at"),
    )

    def merge_spellings(existing_df: DataFrame) -> DataFrame:
        spellings_df = (
            batch_df.filter("company_name_raw IS NOT NULL")
            .withColumns(dict.fromkeys(_LOAD_RANGE_COLUMNS, F.col("loaded_at")))
            .groupBy("company_name_raw")
            .agg(*load_range_aggs)
        )
        combined_df = existing_df.unionByName(
            with_company_name(spellings_df, overrides_df)
        )
        return combined_df.groupBy("company_name_raw", "company_name").agg(
            *load_range_aggs
        )

    state_area = warehouse.area("state")
    BatchMerger(state_area, COMPANY_SPELLINGS).merge(batch_id, merge_spellings)
    companies_df = (
        state_area.read(COMPANY_SPELLINGS)
        .groupBy("company_name")
        .agg(row_count("name_variant_count"), *load_range_aggs)
        .withColumn("company_key", company_key())
    )
    BatchMerger(warehouse, TRACKED_COMPANIES).merge(batch_id, lambda _: companies_df)


def insert_new_products(
    warehouse: Warehouse,
    batch_df: DataFrame,
    batch_id: BatchId,
    product_groups_df: DataFrame,
) -> None:
    """Add the batch's new product and sub-product pairs to the dimension."""

    def merge_products(existing_df: DataFrame) -> DataFrame:
        new_df = dim_product(batch_df, product_groups_df).join(
            existing_df, "product_key", "left_anti"
        )
        return existing_df.unionByName(new_df)

    BatchMerger(warehouse, tables.DIM_PRODUCT).merge(batch_id, merge_products)


def refresh_monthly_trends(
    warehouse: Warehouse,
    batch_df: DataFrame,
    batch_id: BatchId,
    product_groups_df: DataFrame,
    dates_df: DataFrame,
) -> None:
    """Refresh the monthly report by re-aggregating only the months affected by the batch.

    A version affects a month only if it becomes the latest and changes a value the report counts.
    This includes a complaint's previous month when its date is corrected. Counts for all months are
    stored alongside the report, which is built from them without scanning the complaints.
    """
    complaints_table = KeyedTable(warehouse, CURRENT_COMPLAINTS, "complaint_id")
    months_log = warehouse.ledger("touched_months")
    batch_key = f"batch-{batch_id}"

    def prepare_updates(existing_df: DataFrame) -> DataFrame:
        updates_df = warehouse.area("incoming").store(
            _WINNING_VERSIONS, _filter_newer_versions(batch_df, existing_df)
        )
        # Record affected months before the upsert, since a retry could no longer see the old dates.
        if not months_log.has(batch_key):
            months_log.put(
                batch_key,
                {
                    "months": sorted(
                        map(str, _get_affected_months(updates_df, existing_df))
                    )
                },
            )
        return updates_df

    complaints_table.upsert(batch_id, batch_df, prepare_updates)
    months = set(map(date.fromisoformat, months_log.get(batch_key)["months"]))

    def merge_monthly_counts(existing_df: DataFrame) -> DataFrame:
        fact_df = with_product_group(
            with_response_flags(complaints_table.read(months)), product_groups_df
        )
        unaffected_df = existing_df.filter(~in_months("month_start_date", months))
        return unaffected_df.unionByName(reports.count_monthly_responses(fact_df))

    BatchMerger(warehouse, MONTHLY_COUNTS).merge(batch_id, merge_monthly_counts)
    report_df = reports.monthly_trends(warehouse.read(MONTHLY_COUNTS), dates_df)
    warehouse.replace(tables.MONTHLY_TRENDS, report_df)


def _get_affected_months(updates_df: DataFrame, existing_df: DataFrame) -> set[date]:
    """Return the months whose counts change when ``updates_df`` is upserted."""
    replaced_df = existing_df.join(updates_df, "complaint_id", "left_semi")
    signed_dfs = [
        updates_df.withColumn("sign", F.lit(1)),
        replaced_df.withColumn("sign", F.lit(-1)),
    ]
    changes_df = union_all(signed_dfs).withColumn(
        "received_date", month_start("received_date")
    )
    group_columns = ("received_date", "product", "is_timely", "got_relief")
    net_changes_df = (
        with_response_flags(changes_df)
        .groupBy(*group_columns)
        .agg(F.sum("sign").alias("net"))
    )
    return collect_months(net_changes_df.filter("net != 0"), CURRENT_COMPLAINTS)


def _filter_newer_versions(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return each complaint's latest batch version if it is newer than any in ``existing_df``."""
    # An existing row that predates the batch's first load cannot supersede a batch row. When loads
    # arrive in order that applies to every row, and Parquet statistics let the scan skip them.
    min_load_date = batch_df.agg(utc_date(F.min("loaded_at"))).scalar()
    candidates_df = existing_df.filter(F.col("load_date") >= min_load_date)
    candidates_df = candidates_df.selectExpr(
        *tables.STAGED_COLUMNS, "true AS is_stored"
    )
    latest_df = get_latest_versions(
        batch_df.withColumn("is_stored", F.lit(False)).unionByName(candidates_df)
    )
    return latest_df.filter("NOT is_stored").withColumn(
        "load_date", utc_date("loaded_at")
    )
