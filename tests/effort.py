"""Collect Spark stage metrics for a block of code."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def effort(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with metrics for the stages run in the block.

    The keys are ``tasks``, ``shuffled_rows``, ``shuffled_bytes`` and ``largest_result``.
    """
    jvm_context, metrics = spark._jsc.sc(), Counter()
    spark.sparkContext.setLocalProperty(
        "spark.jobGroup.id", job_group := uuid.uuid4().hex
    )
    tracker = spark.sparkContext.statusTracker()

    def run_marker_stage() -> int:
        spark.range(0, 1, 1, 1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return max(
            tracker.getJobInfo(max(tracker.getJobIdsForGroup(job_group))).stageIds
        )

    try:
        first_stage_id = run_marker_stage() + 1
        yield metrics
        stages = map(
            jvm_context.statusStore().lastStageAttempt,
            range(first_stage_id, run_marker_stage()),
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    for stage in stages:
        metrics["tasks"] += stage.numCompleteTasks()
        metrics["shuffled_rows"] += stage.shuffleWriteRecords()
        metrics["shuffled_bytes"] += stage.shuffleWriteBytes()
        metrics["largest_result"] = max(metrics["largest_result"], stage.resultSize())
