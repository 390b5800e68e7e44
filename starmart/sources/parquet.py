"""Read and write tables as Parquet directories, optionally partitioned by month."""

from collections.abc import Collection
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import in_months, month_start, utc_date, utc_midnight
from starmart.operators.frames import NUM_SLICES, split_scan, union_all
from starmart.session import bind_to_session, clone_session
from starmart.sources.files import escape_glob
from starmart.sources.tables import Table

_YEAR, _MONTH = "year", "month"

# Concurrent file writers avoid a sort in each task. Union output partitioning is disabled because
# Spark would otherwise run a union of single-partition inputs as one task.
_NO_SHUFFLE_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": 24,
    "spark.sql.unionOutputPartitioning": "false",
}

MONTH_PARTITION_COLUMNS = {_YEAR: "int", _MONTH: "date"}


def get_stored_columns(table: Table) -> dict[str, str]:
    """Return the table's data columns followed by its partition columns, if any."""
    return {**table.columns, **(MONTH_PARTITION_COLUMNS if table.month_of else {})}


def read_folder(
    spark: SparkSession,
    table: Table,
    path: str,
    since: date | None = None,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Read a Parquet directory. ``since`` and ``months`` only filter month-partitioned tables."""
    schema = ", ".join(map(" ".join, get_stored_columns(table).items()))
    df = spark.read.schema(schema).parquet(escape_glob(path))
    if table.month_of is None:
        return df
    if since is not None:
        df = df.filter(
            (F.col(_MONTH) >= since.replace(day=1)) & is_on_or_after(table, since)
        )
    if months is not None:
        df = df.filter(in_months(_MONTH, months))
    return df.drop(*MONTH_PARTITION_COLUMNS)


def write_folder(
    table: Table, df: DataFrame, path: str, keep_months: bool = False
) -> None:
    """Overwrite ``path`` with ``df``, conformed to the table's schema.

    ``keep_months`` enables dynamic partition overwrite, which preserves months absent from ``df``.

    If ``table.rescans`` is set, rows are clustered by month by scanning the input several times
    instead of shuffling it. This suits input read directly from Parquet, which is much larger as
    shuffle data.
    """
    df = conform_to_schema(table, df)
    if table.month_of is None:
        df.write.parquet(path, mode="overwrite")
        return
    partition_columns = {_YEAR: F.year(month_of(table)), _MONTH: month_of(table)}
    df = df.withColumns(partition_columns)
    # Both strategies write few files per month and split large months across tasks.
    writer = (
        _limit_months_per_task(df) if table.rescans else df.hint("rebalance", _MONTH)
    ).write
    writer.option("partitionOverwriteMode", "dynamic" if keep_months else "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_columns))


def month_partition_path(table_path: str, month: date) -> str:
    """Return the path of a table's partition for ``month``."""
    return f"{table_path}/{_YEAR}={month.year}/{_MONTH}={month}"


def conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    casts = (
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    )
    return df.selectExpr(*casts)


def month_of(table: Table) -> Column:
    """Return the expression for a row's month partition value."""
    return month_start(
        utc_date(table.month_of)
        if _is_partitioned_by_timestamp(table)
        else table.month_of
    )


def is_on_or_after(table: Table, since: date) -> Column:
    """Return a predicate for rows of a month-partitioned table dated on or after ``since``."""
    return F.col(table.month_of) >= (
        utc_midnight(since) if _is_partitioned_by_timestamp(table) else since
    )


def collect_months(df: DataFrame, table: Table) -> set[date]:
    """Collect the distinct partition months in ``df``. They are few enough to fit on the driver."""
    return {row[0] for row in df.select(month_of(table)).distinct().collect()}


def _limit_months_per_task(df: DataFrame) -> DataFrame:
    """Make each task read several splits but keep only a few months, with one open file each."""
    num_tasks = max(ceil(df.rdd.getNumPartitions() / NUM_SLICES), 1)
    slices = split_scan(df, 12 * F.col(_YEAR) + F.month(_MONTH))
    clustered_df = union_all(slice_df.coalesce(num_tasks) for slice_df in slices)
    return bind_to_session(
        clustered_df, clone_session(df.sparkSession, _NO_SHUFFLE_WRITE_CONF)
    )


def _is_partitioned_by_timestamp(table: Table) -> bool:
    return table.columns[table.month_of] == "timestamp"
