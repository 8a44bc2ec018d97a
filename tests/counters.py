"""Spark task metrics for the code under test."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the total number of input records read by its tasks."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stages = (stage for stage in stages if tracker.getStageInfo(stage))
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in tracked_stages
    )
