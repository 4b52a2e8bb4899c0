"""Estimates task counts from data size, since Spark sizes tasks by compressed bytes, a poor proxy for memory use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.settings import bytes_per_task


def estimate_task_count(df: DataFrame, row_bytes: Column) -> int:
    """Estimate the tasks needed to fit ``df`` in memory at ``row_bytes`` per row, with at least one per core."""
    spark = df.sparkSession
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return max(
        spark.sparkContext.defaultParallelism, 1 + total_bytes // bytes_per_task(spark)
    )
