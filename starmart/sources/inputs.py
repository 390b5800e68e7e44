"""Build inputs: the raw feed and the three lookup tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.sources import tables
from starmart.sources.catalog import parquet_relation


@dataclass(frozen=True)
class Sources:
    """Inputs supplied by the caller as DataFrames.

    ``raw_name`` is the SQL identifier of the raw table, if it has one.
    """

    raw_complaints: DataFrame
    company_overrides: DataFrame
    product_groups: DataFrame
    jurisdictions: DataFrame
    raw_name: str | None = None


@dataclass(frozen=True)
class DataFolder:
    """Inputs stored as ``<folder>/<table>.parquet``, each loaded lazily on first access."""

    spark: SparkSession
    folder: str

    @cached_property
    def raw_complaints(self) -> DataFrame:
        """The raw table from the initial full load."""
        return self._read(tables.RAW_COMPLAINTS)

    @property
    def raw_name(self) -> str:
        """The SQL identifier of the raw table."""
        return parquet_relation(self.spark, self._path(tables.RAW_COMPLAINTS))

    @property
    def lookups(self) -> dict[str, DataFrame]:
        """The three lookup tables, keyed by name."""
        return {table.name: getattr(self, table.name) for table in tables.LOOKUPS}

    @cached_property
    def complaint_updates(self) -> DataFrame:
        """The rows from the incremental loads."""
        return self._read(tables.COMPLAINT_UPDATES)

    @cached_property
    def all_loads(self) -> DataFrame:
        """The union of the full load and the incremental loads."""
        return self.raw_complaints.unionByName(self.complaint_updates)

    @cached_property
    def export_files(self) -> DataFrame:
        """The archive of delivered CSV exports, one row per file."""
        return self._read(tables.EXPORT_FILES)

    @cached_property
    def complaint_narratives(self) -> DataFrame:
        """Consumer narratives for a subset of the complaints in the raw table."""
        return self._read(tables.COMPLAINT_NARRATIVES)

    @cached_property
    def report_revisions(self) -> DataFrame:
        """The schemas that report owners have submitted for publication."""
        return self._read(tables.REPORT_REVISIONS)

    @cached_property
    def company_overrides(self) -> DataFrame:
        """Manually maintained display names for company name variants."""
        return self._read(tables.COMPANY_OVERRIDES)

    @cached_property
    def product_groups(self) -> DataFrame:
        """The mapping from product to dashboard group."""
        return self._read(tables.PRODUCT_GROUPS)

    @cached_property
    def jurisdictions(self) -> DataFrame:
        """States and territories, with their populations."""
        return self._read(tables.JURISDICTIONS)

    def _read(self, table: tables.Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self._path(table))

    def _path(self, table: tables.Table) -> str:
        return f"{self.folder}/{table.name}.parquet"


Inputs = Sources | DataFolder
