"""Merge-on-read upserts that avoid rewriting a large table for every batch.

Every daily load corrects a few complaints in nearly every historical month, so overwriting the
affected partitions would rewrite the whole table each day. Instead, each batch appends its changed
rows as a new *part*, and reads resolve each key to its rows in the latest part that contains it.
Parts of similar size are compacted, so a row is rewritten only a logarithmic number of times.

Parts are stored under internal paths and the table is exposed as a view of the current rows.
Readers therefore never see superseded rows, and compaction is transparent to them.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame

from starmart.session import bind_to_session
from starmart.sources import parquet
from starmart.sources.catalog import CatalogSchema, parquet_relation
from starmart.sources.files import CommitLog
from starmart.sources.merge import AppliedBatches
from starmart.sources.tables import Table
from starmart.sources.warehouse import BatchId, Warehouse

_FILTER_WORDS_LOG2 = 20


class Part(NamedTuple):
    """A part's directory number and row count."""

    folder: int
    rows: int


@dataclass(frozen=True)
class KeyedTable:
    """A table that supports upserts on a non-null ``key``. A key may have several rows.

    If the warehouse has a catalog schema, the table is registered there as a view of the same name.
    """

    warehouse: Warehouse
    table: Table
    key: str
    parts_per_compaction: int = 4

    def parts(self) -> list[Part]:
        """Return the current parts, oldest first. Only the oldest is partitioned by month."""
        return [Part(*part) for part in self._state().get("parts", [])]

    def read(
        self, months: Collection[date] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to the given ``months`` and ``keys``."""
        spark, part_dfs = self.warehouse.spark, {}
        for index, part in enumerate(self.parts()):
            df = parquet.read_folder(
                spark, self._layout(index), self._path(part), months=months
            )
            part_dfs[f"part_{index}"] = df if keys is None else self._of_keys(df, keys)
        relations = [f"{{{name}}}" for name in part_dfs]
        current_df = spark.sql(
            self._current_sql(relations, sift=keys is None), **part_dfs
        )
        if months is None:
            return current_df
        return current_df.filter(parquet.month_of(self.table).isin(list(months)))

    def upsert(
        self,
        batch_id: BatchId,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert the result of applying ``merge_fn`` to the current rows of the updated keys.

        Keys missing from the result keep their existing rows. Each batch is applied only once.
        """
        applied_batches = AppliedBatches(self.warehouse, self.table)
        applied_batches.add(self._state().get("batch_id"))
        self._publish()
        if batch_id in applied_batches:
            return
        self._commit(self.parts(), merge_fn(self.read(keys=updates_df)), batch_id)
        applied_batches.add(batch_id)
        row_counts = [part.rows for part in self.parts()]
        for index in range(len(row_counts) - self.parts_per_compaction + 1):
            if row_counts[index] <= sum(row_counts[index + 1 :]):
                self.compact(index)
                break

    def compact(self, start: int = 0) -> None:
        """Compact the parts from index ``start`` onward into one, dropping superseded rows."""
        parts = self.parts()
        if len(parts) - start > 1:
            self._commit(
                parts[:start], self.warehouse.spark.sql(self._view_sql(parts[start:]))
            )

    def _commit(
        self, parts: list[Part], df: DataFrame, batch_id: BatchId | None = None
    ) -> None:
        """Write ``df`` as a new part and atomically commit it with ``parts`` as the next snapshot.

        Directories are reused, but not while readers of the previous snapshot may still need them.
        """
        previous_ids = [part.folder for part in self.parts()]
        reserved_ids = {*previous_ids, *self._state().get("before", [])}
        part = Part(
            next(part_id for part_id in count() if part_id not in reserved_ids), 0
        )
        layout = self._layout(len(parts))
        path = self._path(part)
        parquet.write_folder(layout, df, path)
        if row_count := parquet.read_folder(self.warehouse.spark, layout, path).count():
            parts = [*parts, part._replace(rows=row_count)]
        self._states().append(
            "state", {"parts": parts, "before": previous_ids, "batch_id": batch_id}
        )
        self._publish()

    def _publish(self) -> None:
        if self.warehouse.catalog_schema is not None:
            schema = CatalogSchema(self.warehouse.spark, self.warehouse.catalog_schema)
            schema.list_view(self.table.name, self._view_sql(self.parts()))

    def _view_sql(self, parts: Sequence[Part]) -> str:
        spark = self.warehouse.spark
        return self._current_sql(
            [parquet_relation(spark, self._path(part)) for part in parts]
        )

    def _of_keys(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        keys = keys.selectExpr(
            f"CAST({self.key} AS {self.table.columns[self.key]}) AS {self.key}"
        )
        query = f"""
            SELECT {", ".join(self.table.columns)} FROM ({self._sifted_sql("{rows}", "{keys}")})
            LEFT SEMI JOIN (SELECT DISTINCT {self.key} AS _wanted FROM {{keys}})
            ON _candidate = _wanted"""
        spark = self.warehouse.spark
        return spark.sql(query, rows=df, keys=bind_to_session(keys, spark))

    def _sifted_sql(self, relation: str, keys: str) -> str:
        """Build SQL that adds ``_candidate``: the row's key, or null if definitely not in ``keys``.

        Membership is tested with a Bloom filter whose size is bounded regardless of the key count,
        so only candidate rows need to be shuffled for the exact join.
        """
        key_hash = f"xxhash64({self.key})"
        word_index = f"shiftrightunsigned({key_hash}, {64 - _FILTER_WORDS_LOG2})"
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (0, 6)
        )
        return f"""
            SELECT /*+ BROADCAST(bloom) */ {", ".join(self.table.columns)},
                   if((_bits | {mask}) = _bits, {self.key}, NULL) AS _candidate
            FROM {relation}
            LEFT JOIN (
                SELECT {word_index} AS _word, bit_or({mask}) AS _bits FROM {keys} GROUP BY {word_index}
            ) AS bloom ON {word_index} = _word"""

    def _current_sql(self, relations: Sequence[str], sift: bool = True) -> str:
        """Build SQL that merges the parts into the table's current rows.

        The large base part is only anti-joined with the newer parts' keys, never grouped or sorted.
        With ``sift``, a Bloom filter lets base rows that are definitely unchanged skip that join.
        """
        columns = ", ".join(self.table.columns)
        if not relations:
            nulls = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in self.table.columns.items()
            )
            return f"SELECT {', '.join(nulls)} WHERE false"
        base, *deltas = relations
        if not deltas:
            return f"SELECT {columns} FROM {base}"
        changes = " UNION ALL ".join(
            f"SELECT {columns}, {index} AS part FROM {delta}"
            for index, delta in enumerate(deltas)
        )
        unchanged = f"SELECT {columns} FROM {base} LEFT ANTI JOIN ({changes}) USING ({self.key})"
        if sift:
            flagged_base = self._sifted_sql(base, f"({changes})")
            unchanged = f"""
                SELECT {columns} FROM ({flagged_base}) WHERE _candidate IS NULL
                UNION ALL
                SELECT {columns} FROM (SELECT * FROM ({flagged_base}) WHERE _candidate IS NOT NULL)
                LEFT ANTI JOIN (SELECT {self.key} AS _changed FROM ({changes}))
                ON _candidate = _changed"""
        return f"""
            {unchanged}
            UNION ALL
            SELECT {columns}
            FROM (SELECT *, max(part) OVER (PARTITION BY {self.key}) AS newest FROM ({changes}))
            WHERE part = newest"""

    def _layout(self, part_index: int) -> Table:
        return self.table if part_index == 0 else replace(self.table, month_of=None)

    def _path(self, part: Part) -> str:
        return f"{self.warehouse.root}/parts/{self.table.name}/{part.folder}"

    def _states(self) -> CommitLog:
        return self.warehouse.ledger(f"parts/{self.table.name}")

    def _state(self) -> dict:
        return self._states().latest("state") or {}
