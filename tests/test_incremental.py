"""Tests that incrementally maintained tables are the same regardless of how loads are batched."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from starmart.models.calendar import date_spine, dim_date
from starmart.models.facts import fct_complaints
from starmart.plans import backfill, incremental, snapshot
from starmart.queries.plain_sql import load_plain_sql
from starmart.sources import tables
from starmart.sources.warehouse import Warehouse
from tests.builders import (
    CLOSED_WITH_EXPLANATION,
    IN_PROGRESS,
    make_complaint,
    get_parquet_mtimes,
    make_sources,
    make_staged_df,
)
from tests.comparison import rows
from tests.faults import dying


def test_retry_after_crash_moves_corrected_complaint_to_new_month(spark, warehouse):
    groups_df = make_sources(spark).product_groups
    dates_df = dim_date(date_spine(spark, date(2024, 1, 1), date(2024, 3, 15)))
    full_load_df = make_staged_df(
        spark, [make_complaint(1, product="Wire"), make_complaint(2, "2024-02-01")]
    )
    zip_only_update = make_complaint(
        2, "2024-02-01", loaded="2024-03-16", zip_code="12345"
    )
    corrections_df = make_staged_df(
        spark, [make_complaint(1, "2024-03-01", loaded="2024-03-16"), zip_only_update]
    )

    incremental.refresh_monthly_trends(warehouse, full_load_df, 0, groups_df, dates_df)
    with dying(
        Warehouse, "draft", lambda _, table, __: table == incremental.MONTHLY_COUNTS
    ):
        incremental.refresh_monthly_trends(
            warehouse, corrections_df, 1, groups_df, dates_df
        )
    incremental.refresh_monthly_trends(
        warehouse, corrections_df, 1, groups_df, dates_df
    )

    affected_months = warehouse.ledger("touched_months").get("batch-1")
    assert affected_months == {"months": ["2024-01-01", "2024-03-01"]}
    report_df = warehouse.read(tables.MONTHLY_TRENDS)
    assert rows(report_df, "year_month", "product_group", "complaint_count") == [
        ("2024-01", "Cards", 0),
        ("2024-02", "Cards", 1),
        ("2024-03", "Cards", 1),
    ]


@pytest.mark.parametrize(
    "batches", [[(0, 1), (2, 3), (1, 2)], [(1, 3), (2,), (0,)]], ids=["again", "late"]
)
def test_snapshot_versions_reverted_values_with_replayed_or_late_loads(
    spark, warehouse, batches
):
    warehouse = replace(warehouse, catalog_schema="snapshot_test")
    outcomes = {
        1: IN_PROGRESS,
        2: IN_PROGRESS,
        3: CLOSED_WITH_EXPLANATION,
        4: IN_PROGRESS,
    }
    loads = [
        make_complaint(1, outcome=outcome, loaded=f"2024-03-0{day}")
        for day, outcome in outcomes.items()
    ]
    for batch_id, batch in enumerate(batches):
        snapshot.update_snapshot(
            warehouse, make_staged_df(spark, [loads[n] for n in batch]), batch_id
        )
        assert (
            spark.table("snapshot_test.complaint_snapshot").filter("is_current").count()
            == 1
        )
    scd_columns = (
        "version_number",
        "company_response",
        "valid_from",
        "valid_to",
        "is_current",
    )
    assert rows(snapshot.read_snapshot(warehouse), *scd_columns) == [
        (1, IN_PROGRESS, datetime(2024, 3, 1), datetime(2024, 3, 3), False),
        (2, CLOSED_WITH_EXPLANATION, datetime(2024, 3, 3), datetime(2024, 3, 4), False),
        (3, IN_PROGRESS, datetime(2024, 3, 4), None, True),
    ]


def test_backfill_clears_emptied_partition_and_preserves_out_of_range_months(
    spark, warehouse
):
    overrides_df = make_sources(spark).company_overrides
    full_load = [make_complaint(1, "2024-01-31"), make_complaint(2, "2024-02-01")]
    warehouse.replace(
        tables.FCT_COMPLAINTS,
        fct_complaints(make_staged_df(spark, full_load), overrides_df),
    )
    january_mtimes = {
        p: t
        for p, t in get_parquet_mtimes(warehouse.root).items()
        if "2024-01-01" in str(p)
    }

    corrected_complaint = make_complaint(2, "2024-03-31", loaded="2024-04-01")
    all_loads_df = make_sources(spark, [*full_load, corrected_complaint]).raw_complaints
    february = date(2024, 2, 1)
    march = date(2024, 3, 1)
    for _ in range(2):
        backfill.backfill_months(warehouse, all_loads_df, overrides_df, february, march)
    fact_rows = rows(
        warehouse.read(tables.FCT_COMPLAINTS), "complaint_id", "received_date"
    )
    assert fact_rows == [("1", date(2024, 1, 31)), ("2", date(2024, 3, 31))]
    assert (
        january_mtimes
        and january_mtimes.items() <= get_parquet_mtimes(warehouse.root).items()
    )
