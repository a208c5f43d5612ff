"""Count a job's shuffle and output rows, which reveal how it scales long before its runtime does."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession


def run_with_row_metrics(
    spark: SparkSession, job: Callable[..., DataFrame], data_dir: str
) -> tuple[list[Row], int]:
    """Run a job and return its result rows and the total number of shuffle and output records it wrote."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        rows = job(spark, data_dir).collect()
    finally:
        sc.removeJobTag(job_tag)
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    stages = map(
        jvm_context.statusStore().lastStageAttempt,
        filter(sc.statusTracker().getStageInfo, stage_ids),
    )
    return rows, sum(
        stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages
    )
