"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart.session import is_local
from starmart.sources.files import escape_glob, get_fs_and_path

Materializer = Callable[[DataFrame], DataFrame]


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_get_scratch_root(spark).rstrip('/')}/starmart-{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch directory, yield its path and delete it on exit."""
    path = scratch_folder(spark, label)
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates the lineage in a way that survives executor loss, and lets Spark plan downstream
    joins from the actual data size instead of an estimate.
    """
    return _written(df, scratch_folder(df.sparkSession, label))


@contextmanager
def temporary_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are all deleted on exit."""
    with temporary_folder(spark, label) as temp_dir:
        yield lambda df: _written(df, f"{temp_dir}/{uuid.uuid4().hex}")


class IterationMaterializer:
    """Materializes each iteration's result, deleting it once the next one is written."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._latest: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The DataFrame returned by the previous call becomes unreadable."""
        spark = df.sparkSession
        path = scratch_folder(spark, self._label)
        materialized_df = _written(df, path)
        if self._latest is not None:
            fs, hadoop_path = get_fs_and_path(spark, self._latest)
            fs.delete(hadoop_path, True)
        self._latest = path
        return materialized_df


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
