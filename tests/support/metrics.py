"""Capture Spark stage metrics for a block of test code."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows that the block's jobs ``read`` from files and ``shuffled``.

    The yielded counter is only populated after the block exits.
    """
    row_counts = Counter()
    start_stage_id = _run_marker_stage(spark)
    yield row_counts
    end_stage_id = _run_marker_stage(spark)
    status_store = spark.sparkContext._jsc.sc().statusStore()
    for stage in map(
        status_store.lastStageAttempt, range(start_stage_id + 1, end_stage_id)
    ):
        row_counts.update(
            read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
        )


def _run_marker_stage(spark: SparkSession) -> int:
    """Run a trivial stage and return its id once all earlier stages are in the status store."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    spark.range(1).collect()
    sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    (job_id,) = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    return sc.statusTracker().getJobInfo(job_id).stageIds[0]
