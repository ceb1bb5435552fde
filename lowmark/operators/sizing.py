"""Choose the number of tasks based on input size.

Levels compress so well that a normal-sized file or shuffle partition expands to gigabytes once it
is unpivoted and sorted. Adaptive query execution (AQE) sees only the compressed size, and never
creates more partitions than the session is configured for. Steps that sort the full history
therefore set their own task count. The task count never affects results.
"""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame

from lowmark.sources.filesystem import SharedPath

TASK_BYTES_CONF = "spark.lowmark.storedBytesPerTask"

# This much Parquet holds a few hundred thousand snapshots.
_DEFAULT_TASK_BYTES = 8 * 1024 * 1024
_MAX_SAMPLED_FILES = 200


def estimate_task_count(df: DataFrame, fan_out: int = 1) -> int | None:
    """Estimate the task count that keeps partitions small if each row expands to ``fan_out`` rows.

    Return None if the session's partitioning is sufficient or the DataFrame has no input files.
    """
    spark = df.sparkSession
    bytes_per_task = int(spark.conf.get(TASK_BYTES_CONF, str(_DEFAULT_TASK_BYTES)))
    required_tasks = math.ceil(_estimate_input_bytes(df) * fan_out / bytes_per_task)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return None
    # A downstream join would reshuffle this side if it had fewer partitions than the other side.
    return max(required_tasks, shuffle_partitions)


def repartition_by_keys(df: DataFrame, num_tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by key, using the count from ``estimate_task_count`` if there is one."""
    return df.repartition(num_tasks, *keys) if num_tasks else df.repartition(*keys)


def _estimate_input_bytes(df: DataFrame) -> float:
    """Return the total size of the input files, extrapolated from a sample if there are many."""
    files = sorted(df.inputFiles())
    sampled_files = files[:: len(files) // _MAX_SAMPLED_FILES + 1]
    sampled_bytes = sum(
        SharedPath(df.sparkSession, unquote(file)).size() for file in sampled_files
    )
    return sampled_bytes * len(files) / max(len(sampled_files), 1)
