"""Read and write lookup tables as editable CSV files at ``<folder>/<lookup name>.csv``."""

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.files import escape_glob
from starmart.sources.inputs import Inputs
from starmart.sources.tables import LOOKUPS, Table

# Quotes are escaped by doubling, surrounding whitespace is preserved, and empty fields are null.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lookup(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a lookup with its declared schema, failing on a header mismatch or malformed value."""
    return spark.read.csv(
        escape_glob(f"{folder}/{table.name}.csv"),
        schema=table.schema,
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=True,
        **_CSV_OPTIONS,
    )


def write_lookups(inputs: Inputs, folder: str) -> None:
    """Export the three lookups for editing, in the CSV format that :func:`read_lookup` expects."""
    for table in LOOKUPS:
        df = getattr(inputs, table.name).select(*table.columns)
        df.write.csv(f"{folder}/{table.name}.csv", **_CSV_OPTIONS)
