"""Test that merges and upserts apply each batch exactly once, regardless of where a job fails."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from starmart.sources.files import CommitLog
from starmart.sources.merge import BatchMerger
from starmart.sources.tables import Table
from starmart.sources.upsert import KeyedTable
from starmart.sources.warehouse import Warehouse
from tests.builders import get_parquet_mtimes, make_df
from tests.comparison import rows
from tests.effort import effort
from tests.faults import INJECTED_FAILURE_MESSAGE, dying, with_failing_partition

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
TOTALS_TABLE = Table(
    "totals", {"id": "int", "day": "date", "n": "bigint"}, month_of="day"
)


def make_additive_merge(batch_df):
    """Return a non-idempotent merge function, so applying a batch twice is detectable."""
    aggregations = F.max("day").alias("day"), F.sum("n").alias("n")
    return (
        lambda existing_df: existing_df.unionByName(batch_df)
        .groupBy("id")
        .agg(*aggregations)
    )


def merge(warehouse, batch_id, batch):
    months = {day for _, day, _ in batch}
    merge_fn = make_additive_merge(make_df(warehouse.spark, TOTALS_TABLE, batch))
    BatchMerger(warehouse, TOTALS_TABLE).merge(batch_id, merge_fn, lambda _: months)


def upsert(table: KeyedTable, batch_id, batch):
    batch_df = make_df(table.warehouse.spark, TOTALS_TABLE, batch)
    table.upsert(batch_id, batch_df, make_additive_merge(batch_df))


def lose_the_months(replace_months, warehouse, table, merged, months):
    replace_months(warehouse, table, merged.limit(0), months)


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(warehouse):
    merge(warehouse, 0, [(1, JAN, 1), (2, FEB, 1)])
    january_mtimes = {
        p: t
        for p, t in get_parquet_mtimes(warehouse.path(TOTALS_TABLE)).items()
        if str(JAN) in str(p)
    }
    for _ in range(2):
        merge(warehouse, 1, [(2, FEB, 10)])
    assert rows(warehouse.read(TOTALS_TABLE)) == [(1, JAN, 1), (2, FEB, 11)]
    assert (
        january_mtimes
        and january_mtimes.items()
        <= get_parquet_mtimes(warehouse.path(TOTALS_TABLE)).items()
    )


@pytest.mark.parametrize(
    "fault",
    [
        (Warehouse, "promote", lambda *_: True),
        (Warehouse, "replace_months", lambda *_: True, lose_the_months),
        (CommitLog, "put", lambda _, key, record: key == "batch-1"),
    ],
    ids=["before_the_overwrite", "during_the_overwrite", "after_the_overwrite"],
)
def test_failed_merge_recovers_on_retry(warehouse, fault):
    merge(warehouse, 0, [(1, JAN, 1), (2, FEB, 1), (3, FEB, 1)])
    with dying(*fault):
        merge(warehouse, 1, [(2, FEB, 10)])
    merge(warehouse, 1, [(2, FEB, 10)])
    assert rows(warehouse.read(TOTALS_TABLE)) == [
        (1, JAN, 1),
        (2, FEB, 11),
        (3, FEB, 1),
    ]


def test_incomplete_first_batch_is_not_treated_as_existing_table(warehouse):
    with dying(Warehouse, "promote", lambda *_: True):
        merge(warehouse, 0, [(1, JAN, 1)])
    assert not warehouse.has(TOTALS_TABLE)
    with dying(CommitLog, "put", lambda _, key, record: key == "batch-0"):
        merge(warehouse, 0, [(1, JAN, 1)])
    merge(warehouse, 1, [(1, JAN, 10)])
    merge(warehouse, 0, [(1, JAN, 1)])
    assert rows(warehouse.read(TOTALS_TABLE)) == [(1, JAN, 11)]


def test_replace_months_rejects_rows_outside_target_partitions(spark, warehouse):
    with pytest.raises(ValueError, match="outside the months"):
        warehouse.replace_months(
            TOTALS_TABLE, make_df(spark, TOTALS_TABLE, [(1, JAN, 1)]), [FEB]
        )


def test_append_batch_rejects_table_written_by_full_overwrite(spark, warehouse):
    log_table = Table("log", TOTALS_TABLE.columns)
    batch_df = make_df(spark, TOTALS_TABLE, [(1, JAN, 1)])
    warehouse.replace(log_table, batch_df)
    with pytest.raises(ValueError, match="written whole"):
        warehouse.append_batch(log_table, batch_df, 0)


def test_sql_reads_current_rows_after_each_upsert_and_only_compaction_rewrites_files(
    spark, warehouse
):
    table = KeyedTable(
        replace(warehouse, catalog_schema="merging_test"), TOTALS_TABLE, "id"
    )
    upsert(table, "empty", [])
    assert rows(spark.table("merging_test.totals")) == []

    expected = {n: (n, FEB, 1) for n in range(20)}
    upsert(table, "full", list(expected.values()))
    base_mtimes = get_parquet_mtimes(warehouse.root)
    part_sizes = []
    for day in range(1, 6):
        previous_mtimes = get_parquet_mtimes(warehouse.root)
        for batch_id in (day, day, "full"):
            upsert(table, batch_id, [(0, MAR, 10), (20 + day, JAN, 1)])
        expected |= {0: (0, MAR, 1 + 10 * day), 20 + day: (20 + day, JAN, 1)}
        catalog_df = spark.newSession().table("merging_test.totals")
        assert rows(catalog_df) == rows(table.read()) == sorted(expected.values())
        assert (
            day > 3
            or previous_mtimes.items() <= get_parquet_mtimes(warehouse.root).items()
        )
        part_sizes.append([part.rows for part in table.parts()])

    assert part_sizes == [[20, 2], [20, 2, 2], [20, 2, 2, 2], [20, 5], [20, 5, 2]]
    assert base_mtimes.items() <= get_parquet_mtimes(warehouse.root).items()
    assert rows(table.read([FEB]), "id") == [(n,) for n in range(1, 20)]
    assert not warehouse.has(TOTALS_TABLE)


@pytest.mark.parametrize("record", ["state-3", "batch-2"])
def test_failed_upsert_or_compaction_does_not_lose_or_duplicate_data(warehouse, record):
    table = KeyedTable(warehouse, TOTALS_TABLE, "id")
    upsert(table, 0, [(1, JAN, 1), (2, JAN, 1)])
    upsert(table, 1, [(1, FEB, 10)])
    with dying(CommitLog, "put", lambda _, key, content: key == "state-3"):
        table.compact()
    with dying(CommitLog, "put", lambda _, key, content: key == record):
        upsert(table, 2, [(2, JAN, 10)])
    upsert(table, 2, [(2, JAN, 10)])
    assert rows(table.read()) == [(1, FEB, 11), (2, JAN, 11)]


@pytest.mark.parametrize("month_of", [None, "day"])
def test_failed_overwrite_preserves_previous_table(spark, warehouse, month_of):
    table = replace(TOTALS_TABLE, month_of=month_of)
    catalog_warehouse = replace(warehouse, catalog_schema="safe_test")
    for n, day in enumerate([JAN, FEB, MAR]):
        catalog_warehouse.replace(table, make_df(spark, table, [(n, day, 1)]))
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            warehouse.replace(
                table, with_failing_partition(make_df(spark, table, [(9, JAN, 9)] * 8))
            )
        catalog_df = spark.newSession().table("safe_test.totals").select(*table.columns)
        assert rows(catalog_df) == rows(warehouse.read(table)) == [(n, day, 1)]
    warehouse.replace(table, warehouse.read(table).withColumn("n", F.lit(5)))
    assert rows(spark.table("safe_test.totals"), "n") == [(5,)]


def test_upsert_without_broadcast_avoids_shuffling_unaffected_rows(spark, warehouse):
    existing_df = spark.range(50_000).selectExpr(
        "int(id) AS id", f"DATE '{JAN}' AS day", "1L AS n"
    )
    batch_df = existing_df.filter("id % 100 = 0")
    table = KeyedTable(warehouse, TOTALS_TABLE, "id")
    table.upsert(0, existing_df, make_additive_merge(existing_df))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with effort(spark) as metrics:
            table.upsert(
                1,
                batch_df.selectExpr("bigint(id) AS id"),
                make_additive_merge(batch_df),
            )
            actual = rows(table.read(), "id", "n")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert actual == [(n, 1 if n % 100 else 2) for n in range(50_000)]
    assert metrics["shuffled_rows"] < 10_000
