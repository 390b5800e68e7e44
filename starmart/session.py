"""Helpers for creating and configuring Spark sessions and running actions concurrently."""

import os
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_SETTINGS_LOCK = threading.RLock()

# These settings do not affect results. Microsecond timestamps have Parquet statistics, so date
# filters can skip row groups. A build has more stages than the default codegen cache holds, and
# capturing a call site for every column slows plan construction.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("starmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single JVM)."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the package root to ``PYTHONPATH`` so Python workers on this machine can import it."""
    root = str(Path(__file__).resolve().parents[1])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def clone_session(spark: SparkSession, conf: Mapping[str, str | int]) -> SparkSession:
    """Create a session that inherits this session's configuration, overridden by ``conf``."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # Static, application-level configs cannot be set on a session.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in conf.items():
        new_session.conf.set(key, value)
    return new_session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind ``df`` to another session in this application, so actions use that session's config."""
    view_name = f"starmart_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_file_listing_conf(spark: SparkSession) -> dict[str, int]:
    """Return settings that make large file listings use one task per core, not one per path."""
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    return {
        f"{prefix}.threshold": 1000,
        f"{prefix}.parallelism": spark.sparkContext.defaultParallelism,
    }


@contextmanager
def preferring(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``conf``, skipping keys that are already set on the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, conf[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small ones don't leave executors idle.

    All actions run to completion; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
