"""Register tables and views so that any session sharing the catalog can query them by name."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from starmart.functions.text import sql_string
from starmart.sources.files import qualify_path, escape_glob
from starmart.sources.parquet import MONTH_PARTITION_COLUMNS, get_stored_columns
from starmart.sources.tables import Table


@dataclass(frozen=True)
class CatalogSchema:
    """A catalog schema, created on first use. Its tables are external, so it never owns files."""

    spark: SparkSession
    name: str

    def qualified(self, name: str) -> str:
        """Return the quoted, schema-qualified SQL identifier for ``name``."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(name)}"

    def list_table(self, table: Table, folder: str) -> None:
        """Register an external table over the Parquet files in ``folder``, unless up to date."""
        name = self.qualified(table.name)
        location = qualify_path(self.spark, folder)
        object_type = self._kind(name)
        if object_type == "TABLE" and dict(
            self.spark.table(name).dtypes
        ) == get_stored_columns(table):
            if self._location(name) == location:
                return
            if table.month_of is None:
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {sql_string(location)}"
                )
                return

        # Partition recovery is slow, so run it under a temporary name and then swap the table in.
        temp_name = self.qualified(f"{table.name}_successor")
        columns = ", ".join(map(" ".join, get_stored_columns(table).items()))
        partition_clause = (
            f"PARTITIONED BY ({', '.join(MONTH_PARTITION_COLUMNS)})"
            if table.month_of
            else ""
        )
        if stale_object_type := self._kind(temp_name):
            self.spark.sql(f"DROP {stale_object_type} {temp_name}")
        self.spark.sql(
            f"CREATE TABLE {temp_name} ({columns}) USING parquet {partition_clause}"
            f" LOCATION {sql_string(location)}"
        )
        if table.month_of:
            self.spark.catalog.recoverPartitions(temp_name)
        if object_type:
            self.spark.sql(f"DROP {object_type} {name}")
        self.spark.sql(f"ALTER TABLE {temp_name} RENAME TO {name}")

    def list_view(self, name: str, query: str) -> None:
        """Create or replace a persistent view."""
        if self._kind(self.qualified(name)) == "TABLE":
            raise ValueError(
                f"{self.name}.{name} is a table; keep this view in another schema"
            )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def _kind(self, name: str) -> str | None:
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.name)}")
        if not self.spark.catalog.tableExists(name):
            return None
        table_type = self.spark.catalog.getTable(name).tableType
        if table_type == "MANAGED":
            raise ValueError(
                f"{name} is a managed table, whose files replacing it would delete"
            )
        return "VIEW" if table_type == "VIEW" else "TABLE"

    def _location(self, name: str) -> str:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        return qualify_path(self.spark, {row[0]: row[1] for row in details}["Location"])


def parquet_relation(spark: SparkSession, folder: str) -> str:
    """Return the SQL identifier for querying a folder of Parquet files directly."""
    return f"parquet.{_quote_identifier(escape_glob(qualify_path(spark, folder)))}"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
