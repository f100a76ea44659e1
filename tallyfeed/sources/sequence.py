"""Sources that build a table instead of reading one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def inclusive_range(spark: SparkSession, low: int, high: int, partitions: int | None = None) -> DataFrame:
    """Integers ``low..high`` inclusive as column ``value``, generated on the executors."""
    return spark.range(low, high + 1, 1, partitions).select(F.col("id").alias("value"))


def from_values(spark: SparkSession, values: list, ddl: str = "value bigint") -> DataFrame:
    """A small literal table, for parameters and lookups that are part of a job."""
    return spark.createDataFrame([(v,) for v in values], ddl)
