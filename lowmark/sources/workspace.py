"""Shared storage for intermediate results, so that they survive executor loss."""

import logging
import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from lowmark.sources.filesystem import SharedPath

logger = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_workspace_root(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may fall back on a temporary folder; on a cluster, other machines could
    not see it.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lowmark-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_workspace_root(spark).rstrip('/')}/lowmark-{spark.sparkContext.applicationId}"


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's workspace folder."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[SharedPath]:
    """Return a context manager for a temporary workspace folder that is deleted on exit."""
    return SharedPath(spark, _get_application_folder(spark)).temporary_folder("scratch")


def materialize(
    df: DataFrame, name: str, scratch: SharedPath | None = None
) -> DataFrame:
    """Write a DataFrame to the workspace, or to a scratch folder, and read it back.

    This truncates the lineage of iterative computations and reused results. Unlike a checkpoint,
    a Parquet table supports column pruning and gives the optimizer accurate size statistics.
    """
    path = f"{scratch}/{name}" if scratch else new_workspace_path(df.sparkSession, name)
    return write_table(df, path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet to a path that does not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_report(df: DataFrame, name: str) -> None:
    """Save a job's side output, register it as the temp view ``name``, and log its path."""
    path = new_workspace_path(df.sparkSession, name)
    write_table(df, path).createOrReplaceTempView(name)
    logger.warning("See the view %s, which is saved in %s", name, path)
