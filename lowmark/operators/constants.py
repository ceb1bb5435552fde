"""Helpers for building rows from literals, such as fixed report lines or a stored setting."""

from pyspark.sql import DataFrame, SparkSession


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()
