"""Exactly-once batch merges into Parquet tables.

Parquet has no MERGE, so the affected rows are rewritten. A full rewrite replaces the table and
stores the batch ID in its promotion record. Month partitions are overwritten in place, so they are
staged in a pending table first: if the job fails mid-write, recovery copies them again.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from starmart.operators.frames import create_literal_df
from starmart.sources.tables import Table
from starmart.sources.warehouse import BatchId, Warehouse


class AppliedBatches:
    """Tracks the batches that have already been applied to a table."""

    def __init__(self, warehouse: Warehouse, table: Table) -> None:
        self._ledger = warehouse.ledger(f"merges/{table.name}")

    def __contains__(self, batch_id: BatchId) -> bool:
        return self._ledger.has(f"batch-{batch_id}")

    def add(self, batch_id: BatchId | None) -> None:
        """Mark a batch as applied, unless ``batch_id`` is None or already recorded."""
        if batch_id is not None and batch_id not in self:
            self._ledger.put(f"batch-{batch_id}", {})


class BatchMerger:
    """Applies batches to one table. Any interrupted merge is completed on construction."""

    def __init__(self, warehouse: Warehouse, table: Table) -> None:
        self._warehouse = warehouse
        self._table = table
        self._applied = AppliedBatches(warehouse, table)
        self._pending = warehouse.area("pending")
        self._copy = replace(table, month_of=None)
        self._applied.add(warehouse.promotion(table).get("batch_id"))
        self._move_months_in()

    def merge(
        self,
        batch_id: BatchId,
        merge_fn: Callable[[DataFrame], DataFrame],
        get_affected_months: Callable[[DataFrame], set[date]] | None = None,
    ) -> None:
        """Overwrite the table with ``merge_fn(existing_df)``, unless the batch was already applied.

        For a month-partitioned table, ``get_affected_months(existing_df)`` returns the months that
        the batch can change; only those partitions are passed to ``merge_fn`` and rewritten.
        """
        warehouse, table = self._warehouse, self._table
        if batch_id in self._applied:
            return
        if not warehouse.has(table):
            self._replace(
                batch_id, merge_fn(create_literal_df(warehouse.spark, [], table.schema))
            )
        elif get_affected_months is None:
            self._replace(batch_id, merge_fn(warehouse.read(table)))
        else:
            months = get_affected_months(warehouse.read(table))
            self._pending.draft(
                self._copy, merge_fn(warehouse.read(table, months=months))
            )
            self._pending.promote(
                self._copy, {"batch_id": batch_id, "months": [*map(str, months)]}
            )
            self._move_months_in()

    def _replace(self, batch_id: BatchId, rows: DataFrame) -> None:
        self._warehouse.draft(self._table, rows)
        self._warehouse.promote(self._table, {"batch_id": batch_id})
        self._applied.add(batch_id)

    def _move_months_in(self) -> None:
        pending_commit = self._pending.promotion(self._copy)
        if pending_commit and pending_commit["batch_id"] not in self._applied:
            months = set(map(date.fromisoformat, pending_commit["months"]))
            self._warehouse.replace_months(
                self._table, self._pending.read(self._copy), months
            )
            self._applied.add(pending_commit["batch_id"])
