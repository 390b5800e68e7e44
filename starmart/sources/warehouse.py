"""A warehouse of Parquet tables with atomic replacement and optional catalog registration.

Each table has two directories, ``<root>/<name>/a`` and ``b``, and a commit log that tracks which is
active. A replacement is written to the inactive directory and then promoted with a single commit.
Readers see either the old or the new version and are unaffected by failed writes. No files are
moved or copied.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.frames import create_literal_df
from starmart.session import run_concurrently
from starmart.sources import parquet
from starmart.sources.catalog import CatalogSchema, parquet_relation
from starmart.sources.files import CommitLog, exists, get_fs_and_path
from starmart.sources.tables import Table

BatchId = str | int


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under ``root``. Each table supports one writer at a time.

    If ``catalog_schema`` is set, the schema is created if needed and every replaced table is
    registered as ``<catalog_schema>.<table name>``. Once registered, a table stays registered.
    """

    spark: SparkSession
    root: str
    catalog_schema: str | None = None

    def path(self, table: Table) -> str:
        """Return the table's current data directory."""
        commit = self.promotion(table)
        return f"{self.root}/{commit['folder']}" if commit else self._batches(table)

    def area(self, name: str) -> "Warehouse":
        """Return a nested warehouse for intermediate tables hidden from this one's readers."""
        return Warehouse(self.spark, f"{self.root}/{name}")

    def ledger(self, name: str) -> CommitLog:
        """Return the named commit log, which is persisted alongside the tables."""
        return CommitLog(self.spark, f"{self.root}/ledgers/{name}")

    def has(self, table: Table) -> bool:
        """Return whether a write to the table has ever completed."""
        return exists(self.spark, self.path(table))

    def is_source_of(self, table: Table, df: DataFrame) -> bool:
        """Return whether ``df`` reads any files from the table's current directory."""
        fs, hadoop_path = get_fs_and_path(self.spark, self.path(table))
        table_path = fs.makeQualified(hadoop_path).toUri().getRawPath()
        return any(
            urlsplit(uri).path.startswith(f"{table_path}/") for uri in df.inputFiles()
        )

    def read(
        self,
        table: Table,
        since: date | None = None,
        months: Collection[date] | None = None,
    ) -> DataFrame:
        """Read the table. Month-partitioned tables can be filtered by ``since`` and ``months``."""
        if (path := self.path(table)) != self._batches(table):
            return parquet.read_folder(self.spark, table, path, since, months)
        df = parquet.read_folder(self.spark, replace(table, month_of=None), path)
        if since is not None:
            df = df.filter(parquet.is_on_or_after(table, since))
        if months is not None:
            df = df.filter(parquet.month_of(table).isin(list(months)))
        return df.drop("batch_id")

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the table with ``df``, conformed to its schema. ``df`` may read from the table."""
        self.draft(table, df)
        self.promote(table)

    def replace_all(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Replace several tables concurrently."""
        run_concurrently(
            self.spark, (partial(self.replace, *item) for item in table_dfs.items())
        )

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table and read it back."""
        self.replace(table, df)
        return self.read(table)

    def draft(self, table: Table, df: DataFrame) -> None:
        """Write the table's next version to its inactive directory without publishing it."""
        # Sync the catalog: a crash during promotion can leave it pointing at the inactive directory.
        self.sql_name(table)
        parquet.write_folder(table, df, self.spare_folder(table))

    def read_draft(self, table: Table) -> DataFrame:
        """Read the version written by :meth:`draft` and not yet published by :meth:`promote`."""
        return parquet.read_folder(self.spark, table, self.spare_folder(table))

    def spare_folder(self, table: Table) -> str:
        """Return the path of the table's inactive directory."""
        return f"{self.root}/{table.name}/{'ab'[self._promotions(table).last_number('copy') % 2]}"

    def promote(
        self, table: Table, metadata: dict | None = None, path: str | None = None
    ) -> None:
        """Publish the draft, or another ``path`` in this warehouse, as the current version.

        ``metadata`` is stored in the same commit and returned by :meth:`promotion`.
        """
        commit = {
            "folder": (path or self.spare_folder(table)).removeprefix(f"{self.root}/"),
            "schema": self.catalog_schema or self.promotion(table).get("schema"),
        }
        self._promotions(table).append("copy", commit | (metadata or {}))
        self.sql_name(table)

    def promotion(self, table: Table) -> dict:
        """Return the commit record of the latest promotion, or an empty dict if there is none."""
        return self._promotions(table).latest("copy") or {}

    def sql_name(self, table: Table) -> str | None:
        """Return a SQL identifier that always resolves to the current data, or None if unavailable.

        Syncs the catalog first.
        """
        if not (commit := self.promotion(table)):
            return (
                parquet_relation(self.spark, self._batches(table))
                if self.has(table)
                else None
            )
        if (schema_name := self.catalog_schema or commit["schema"]) is None:
            return None
        schema = CatalogSchema(self.spark, schema_name)
        schema.list_table(table, f"{self.root}/{commit['folder']}")
        return schema.qualified(table.name)

    def replace_months(
        self, table: Table, df: DataFrame, months: Collection[date]
    ) -> None:
        """Overwrite the given month partitions with ``df``, leaving other partitions untouched.

        Listed months with no rows in ``df`` are emptied. ``df`` is evaluated twice, so materialize
        it first.
        """
        input_months = parquet.collect_months(df, table)
        path = self.path(table)
        if extra_months := input_months - set(months):
            raise ValueError(
                f"rows of {table.name} lie outside the months to replace: {extra_months}"
            )
        if not self.promotion(table):
            self.replace(table, df)
            return
        parquet.write_folder(table, df, path, keep_months=True)
        for month in set(months) - input_months:
            partition_path = parquet.month_partition_path(path, month)
            parquet.write_folder(
                replace(table, month_of=None), df.limit(0), partition_path
            )
        if name := self.sql_name(table):
            self.spark.catalog.recoverPartitions(name)

    def append_batch(self, table: Table, df: DataFrame, batch_id: BatchId) -> None:
        """Add a batch to an append-only table.

        Retries are idempotent because each batch overwrites its own directory.
        """
        if self.promotion(table):
            raise ValueError(
                f"{table.name} was written whole; readers would not see a batch"
            )
        parquet.write_folder(table, df, f"{self._batches(table)}/batch_id={batch_id}")

    def read_batches(self, table: Table) -> DataFrame:
        """Read all rows written by :meth:`append_batch`, including their ``batch_id``."""
        table_with_batch_id = Table(table.name, {**table.columns, "batch_id": "bigint"})
        if not self.has(table):
            return create_literal_df(self.spark, [], table_with_batch_id.schema)
        return parquet.read_folder(
            self.spark, table_with_batch_id, self._batches(table)
        )

    def _promotions(self, table: Table) -> CommitLog:
        return self.ledger(f"tables/{table.name}")

    def _batches(self, table: Table) -> str:
        return f"{self.root}/{table.name}/batches"


@dataclass(frozen=True, kw_only=True)
class OverlayWarehouse(Warehouse):
    """A warehouse that holds only the tables named in ``own``, and reads others from ``base``."""

    base: Warehouse
    own: frozenset[str]

    def read(
        self,
        table: Table,
        since: date | None = None,
        months: Collection[date] | None = None,
    ) -> DataFrame:
        """Read the table from the overlay if it is listed in ``own``, otherwise from ``base``."""
        if table.name in self.own:
            return super().read(table, since, months)
        return self.base.read(table, since, months)
