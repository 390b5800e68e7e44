"""Rebuild the warehouse from the raw table.

A build records its date settings, then checkpoints each table once it is fully written. An
interrupted build can therefore be resumed, even on another day, without rewriting completed tables
or relying on incomplete ones.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from itertools import chain
from typing import Self

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmart.models.staging import STAGING_VIEW, staging_sql
from starmart.models.star import Star
from starmart.operators.checks import Check
from starmart.operators.frames import create_literal_df, union_all
from starmart.plans.load import RAW_TABLE, load_export
from starmart.plans.stored_star import (
    DIMENSIONS,
    MARTS,
    STORED_TABLES,
    StoredStar,
    get_relation_sizes,
)
from starmart.quality.suite import ALL_CHECKS
from starmart.session import run_concurrently
from starmart.settings import Settings
from starmart.sources import tables
from starmart.sources.catalog import CatalogSchema
from starmart.sources.inputs import Inputs, Sources
from starmart.sources.tables import Table
from starmart.sources.warehouse import Warehouse

# Tables in a layer depend only on earlier layers, so they are written concurrently.
_LAYERS = (tables.LOOKUPS, (tables.FCT_COMPLAINTS, *DIMENSIONS), tables.REPORTS)


class BuildRecord:
    """Settings and progress of the latest build, as recorded in the warehouse's commit log."""

    def __init__(self, warehouse: Warehouse) -> None:
        build_log = warehouse.ledger("builds")
        build_number = build_log.last_number("build")
        if build_number == 0:
            raise FileNotFoundError(f"no build was ever started in {warehouse.root}")
        record = build_log.get(f"build-{build_number}")
        self.settings = Settings.from_record(record["settings"])
        self.is_gated = record["is_gated"]
        self._progress = warehouse.ledger(f"builds/{build_number}")

    @classmethod
    def begin(
        cls, warehouse: Warehouse, settings: Settings, is_gated: bool = False
    ) -> Self:
        """Start a new build with no completed tables."""
        record = {"settings": settings.to_record(), "is_gated": is_gated}
        warehouse.ledger("builds").append("build", record)
        return cls(warehouse)

    def begin_run(self) -> int:
        """Record a new attempt at this build and return its run number, starting at 1."""
        run_number = self._progress.last_number("run") + 1
        self._progress.put(f"run-{run_number}", {})
        return run_number

    def finish(self, table: Table, run_number: int) -> None:
        """Record that the table is completely written."""
        self._progress.put(table.name, {"run": run_number})

    def finished_in(self, table: Table) -> int | None:
        """Return the number of the run that completed the table, or None."""
        record = self._progress.get(table.name)
        return None if record is None else record["run"]


def build_warehouse(
    inputs: Inputs,
    warehouse: Warehouse,
    settings: Settings,
    checks: Sequence[Check] = ALL_CHECKS,
    staging_view: str = STAGING_VIEW,
) -> StoredStar:
    """Overwrite the lookup, dimension, fact and report tables, and store the check results.

    A row count mismatch between the fact table and staging aborts the build; ``checks`` are
    non-blocking. The staging view is registered as described in :func:`register_staging_view`.
    """
    BuildRecord.begin(warehouse, settings)
    return resume_build(inputs, warehouse, checks, staging_view)


def resume_build(
    inputs: Inputs,
    warehouse: Warehouse,
    checks: Sequence[Check] = ALL_CHECKS,
    staging_view: str = STAGING_VIEW,
) -> StoredStar:
    """Write the latest build's pending tables, using that build's date settings."""
    record = BuildRecord(warehouse)
    if record.is_gated:
        raise RuntimeError(
            "resuming would bypass the last build's gate; run a new build instead"
        )
    star = StoredStar(inputs.raw_complaints, warehouse, record.settings)
    pending_tables = [
        [t for t in layer if record.finished_in(t) is None] for layer in _LAYERS
    ]
    if record.finished_in(tables.QUALITY_REPORT) is not None:
        checks = ()

    def write_table(table: Table) -> None:
        if table in tables.LOOKUPS:
            store_lookup(inputs, warehouse, table)
        else:
            star.rebuild(table)
        record.finish(table, run_number)

    def run_layer_checks(completed_layers: int) -> list[Row]:
        ready_checks = [
            check
            for check in checks
            if _count_required_layers(check) == completed_layers
        ]
        return star.check(ready_checks).collect() if ready_checks else []

    def write_and_check(layer: int) -> list[Row]:
        """Write a layer, then run its checks while the later layers are being written."""
        if layer == len(pending_tables):
            return []
        run_concurrently(
            warehouse.spark,
            (partial(write_table, table) for table in pending_tables[layer]),
        )
        steps = partial(run_layer_checks, layer + 1), partial(
            write_and_check, layer + 1
        )
        return list(chain(*run_concurrently(warehouse.spark, steps)))

    if any(pending_tables) or checks:
        run_number = record.begin_run()
        results = write_and_check(0)
        if checks:
            report_df = create_literal_df(
                warehouse.spark, results, tables.QUALITY_REPORT.schema
            )
            warehouse.replace(tables.QUALITY_REPORT, report_df.coalesce(1))
            record.finish(tables.QUALITY_REPORT, run_number)
    register_staging_view(Star(inputs, record.settings), warehouse, staging_view)
    return star


def register_staging_view(
    star: Star, warehouse: Warehouse, temp_view_name: str = STAGING_VIEW
) -> None:
    """Register staging as a temporary view and, when possible, as a persistent view.

    A persistent view requires a catalog schema and a raw table that can be referenced in SQL. It
    is not materialized, so it reflects each new load.
    """
    star.stage_complaints.createOrReplaceTempView(temp_view_name)
    if warehouse.catalog_schema and star.inputs.raw_name:
        query = staging_sql(star.inputs.raw_name, star.staging_start)
        CatalogSchema(warehouse.spark, warehouse.catalog_schema).list_view(
            STAGING_VIEW, query
        )


def store_lookup(inputs: Inputs, warehouse: Warehouse, table: Table) -> None:
    """Copy a lookup table into the warehouse, or only register it if it was read from there."""
    lookup_df = getattr(inputs, table.name)
    if warehouse.is_source_of(table, lookup_df):
        warehouse.sql_name(table)
    else:
        warehouse.replace(table, lookup_df)


def read_warehouse_inputs(
    warehouse: Warehouse, lookups: Mapping[str, DataFrame] | None = None
) -> Sources:
    """Read the raw table written by the load job, plus the stored lookups if none are given."""
    lookups = lookups or {table.name: warehouse.read(table) for table in tables.LOOKUPS}
    raw_df = warehouse.read(RAW_TABLE).select(*tables.RAW_COMPLAINTS.columns)
    return Sources(raw_df, **lookups, raw_name=warehouse.sql_name(RAW_TABLE))


def open_warehouse(raw_df: DataFrame, warehouse: Warehouse) -> StoredStar:
    """Open a warehouse with its latest build's settings, for validation or querying."""
    return StoredStar(raw_df, warehouse, BuildRecord(warehouse).settings)


def refresh_from_export(
    source_path: str,
    lookups: Mapping[str, DataFrame],
    warehouse: Warehouse,
    settings: Settings,
    loaded_at: datetime,
) -> StoredStar:
    """Run the nightly job: load CSV exports, rebuild the star schema and reports, run checks."""
    load_export(source_path, warehouse, loaded_at)
    return build_warehouse(
        read_warehouse_inputs(warehouse, lookups), warehouse, settings
    )


def summarize_build(star: StoredStar) -> DataFrame:
    """Return each relation's row count, reported complaint total and number of failed checks."""
    failed_checks_df = (
        star.warehouse.read(tables.QUALITY_REPORT)
        .groupBy("relation")
        .agg(F.expr("count_if(status = 'fail') AS failed_checks"))
    )
    staging_size_df = star.counted_models().name_counts.selectExpr(
        f"'{STAGING_VIEW}' AS relation", "coalesce(sum(staged_rows), 0) AS row_count"
    )
    sizes_df = union_all(
        [get_relation_sizes(star.relation, STORED_TABLES), staging_size_df]
    )
    return sizes_df.join(failed_checks_df, "relation", "left").fillna(
        0, subset=["failed_checks"]
    )


def summarize_runs(star: StoredStar) -> DataFrame:
    """Return each mart table's size and the run of the latest build that wrote it."""
    record = BuildRecord(star.warehouse)
    runs = [(mart.name, record.finished_in(mart)) for mart in MARTS]
    runs_df = create_literal_df(
        star.warehouse.spark, runs, "relation string, built_in_run int"
    )
    return runs_df.join(get_relation_sizes(star.relation, dict(runs)), "relation")


def _count_required_layers(check: Check) -> int:
    """Count the layers that must be written before a check can run.

    Relations that are not persisted require only the lookup layer.
    """
    layer_by_table = {
        table.name: number for number, layer in enumerate(_LAYERS, 1) for table in layer
    }
    return max(layer_by_table.get(name, 1) for name in (check.relation, check.parent))
