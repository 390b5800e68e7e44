"""Replay historical data through a streaming job to backfill its tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.frames import repartition_if_small
from starmart.session import run_concurrently
from starmart.sources.files import move
from starmart.sources.scratch import temporary_folder


def write_parquet(rows: DataFrame, folder: str) -> None:
    """Write a delivery as enough Parquet files for the job to use every core."""
    repartition_if_small(rows).write.parquet(folder)


def replay(
    deliveries: Sequence[DataFrame],
    start_query: Callable[[str], StreamingQuery],
    write_fn: Callable[[DataFrame, str], None] = write_parquet,
) -> None:
    """Move deliveries into a temporary inbox in order, running the job to completion after each.

    ``start_query(inbox)`` starts the job; after the first delivery it resumes from its checkpoint.
    """
    spark = deliveries[0].sparkSession
    with temporary_folder(spark, "outbox") as outbox, temporary_folder(
        spark, "inbox"
    ) as inbox:
        write_tasks = (
            partial(write_fn, df, f"{outbox}/{i}") for i, df in enumerate(deliveries)
        )
        run_concurrently(spark, write_tasks)
        for i in range(len(deliveries)):
            move(spark, f"{outbox}/{i}", f"{inbox}/{i}")
            start_query(inbox).awaitTermination()
