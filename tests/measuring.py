"""Helpers for collecting Spark stage metrics from actions and streaming queries."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


class StageMetrics(NamedTuple):
    tasks: int
    shuffled_bytes: int
    rows_read: int


def measure_action(spark: SparkSession, action: Callable[[], object]) -> StageMetrics:
    """Run an action and return the aggregated metrics of the stages it triggered."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return _get_job_group_metrics(spark, job_group_id)


def measure_stream(spark: SparkSession, query: StreamingQuery) -> StageMetrics:
    """Wait for a streaming query to terminate and return the aggregated stage metrics for that run."""
    query.awaitTermination()
    return _get_job_group_metrics(spark, query.runId)


def _get_job_group_metrics(spark: SparkSession, job_group_id: str) -> StageMetrics:
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return StageMetrics(
        sum(stage.numCompleteTasks() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
        sum(stage.inputRecords() for stage in stages),
    )
