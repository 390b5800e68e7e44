"""Restore archived exports to a folder so that they can be re-ingested.

Each delivery is named ``<file_id>@<fetched_at in microseconds>@<file name>``, so its metadata can
be parsed from its path. It is either a file or a ``delivery=`` partition directory containing one.
"""

import os
from collections import Counter
from collections.abc import Iterable

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starmart.operators.frames import repartition_if_small
from starmart.session import add_package_to_worker_path
from starmart.sources.files import qualify_path, make_folder

_DELIVERY_PATH_PATTERN = r"/(?:delivery=)?(-?\d+)@(-?\d+)@[^/]*(?:/[^/]*)?\z"


def restore_exports(archive: DataFrame, folder: str) -> None:
    """Write each ``body`` to a newline-terminated delivery file in ``folder``."""
    sanitized_name = F.regexp_replace(
        F.right("file_name", F.lit(100)), r"[^A-Za-z0-9_.-]|_COPYING_", "-"
    )
    delivery_name = F.concat_ws(
        "@", "file_id", F.unix_micros("fetched_at"), sanitized_name
    )
    deliveries = repartition_if_small(
        archive.select(delivery_name.alias("delivery"), "body")
    )
    spark = archive.sparkSession
    scheme, _, path = qualify_path(spark, make_folder(spark, folder)).partition(":")
    if scheme == "file":
        # On a locally mounted file system, Spark's writer may spawn several processes per file.
        add_package_to_worker_path(spark)
        deliveries.foreachPartition(lambda rows: _write_files(rows, path))
    else:
        deliveries.write.mode("append").partitionBy("delivery").text(
            folder, compression="none"
        )


def delivery_file_id(path: Column | str) -> Column:
    """Extract the file ID from a delivery path, or null if the path does not match."""
    return F.regexp_extract(path, _DELIVERY_PATH_PATTERN, 1).try_cast("bigint")


def delivery_time(path: Column | str) -> Column:
    """Extract the timestamp from a delivery path, or null if the path does not match."""
    return F.timestamp_micros(
        F.regexp_extract(path, _DELIVERY_PATH_PATTERN, 2).try_cast("bigint")
    )


def _write_files(deliveries: Iterable[Row], folder: str) -> None:
    """Write files idempotently: a retried task rewrites the same bytes without truncating first."""
    partition_id = TaskContext.get().partitionId()
    name_counts = Counter()
    for name, body in deliveries:
        name_counts[name] += 1
        path = f"{folder}/{name}.{partition_id}-{name_counts[name]}.txt"
        with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
            file.write(f"{body or ''}\n".encode())
            file.truncate()
