"""Helpers for creating, unioning and partitioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.text import sql_string

NUM_SLICES = 8

_MAX_ROWS_PER_TASK = 1_200_000


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's name as a leading ``label_col`` column."""
    return union_all(
        df.selectExpr(f"{sql_string(name)} AS {label_col}", "*")
        for name, df in dfs.items()
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive work, only if ``df`` has few partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def split_scan(
    df: DataFrame, split_key: Column, num_slices: int = NUM_SLICES
) -> list[DataFrame]:
    """Split a scan into disjoint slices by a nullable integer key modulo ``num_slices``."""
    slice_id = F.pmod(F.coalesce(split_key, F.lit(0)), F.lit(num_slices))
    return [df.filter(slice_id == i) for i in range(num_slices)]


def limit_rows_per_task(
    df: DataFrame, key: str, task_rows: int = _MAX_ROWS_PER_TASK
) -> DataFrame:
    """Divide input partitions across tasks by hash of ``key`` if any exceeds ``task_rows`` rows.

    A Parquet split decompresses to many times its size, so sorting or grouping it in one task
    spills. This adds no shuffle of the data: the input is counted and then read once per slice.
    """
    sizes = df.select(F.spark_partition_id().alias("split")).groupBy("split").count()
    num_slices = min(
        ceil((sizes.agg(F.max("count")).first()[0] or 0) / task_rows), NUM_SLICES
    )
    return (
        union_all(split_scan(df, F.xxhash64(key), num_slices)) if num_slices > 1 else df
    )
