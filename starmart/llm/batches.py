"""Running vectorised code over Arrow batches of a bounded size."""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.rows import unique_column_name
from starmart.session import add_package_to_worker_path

MAX_BATCH_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Add the columns of ``schema``, computed from batches of ``input_col``.

    Only ``input_col`` is sent to Python; all other columns stay in the JVM.
    """
    _configure_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_udf(values: pa.Array) -> pa.Array:
        return _to_record_batch(compute(values), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would re-evaluate it for every filter on its output.
    nondeterministic_udf = compute_udf.asNondeterministic()
    temp_col = unique_column_name(df, "computed")
    output_cols = {name: F.col(temp_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(temp_col, nondeterministic_udf(input_col))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's batches to any number of output batches matching ``schema``."""
    _configure_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batch for batch in batches if batch.num_rows):
            if len(columns[0]):
                yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(transform_partition, spark_schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key]
        last_group_start = bisect_left(keys, True, key=keys[-1].equals)
        if last_group_start or (pending and not pending[0][key][0].equals(keys[0])):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type) if isinstance(column, list) else pa.array(column)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, names=schema.names).cast(schema)


def _configure_session(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set, and make this package importable on workers.

    Arrays derived from a text batch are many times its size. Spark reads the setting only at
    execution time, so it must remain set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)
    add_package_to_worker_path(spark)
