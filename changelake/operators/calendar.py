"""Gap filling for time series metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lead, sequence, when


def fill_gaps(
    df: DataFrame,
    key: str,
    period: str,
    measures: Sequence[str],
    max_gap: int | None = None,
) -> DataFrame:
    """Add a zero-filled row for each missing period between a key's first and last periods.

    ``period`` names a date or integer column. The input has one row per key and period, so each window
    partition is bounded by the number of periods. Gaps longer than ``max_gap`` periods are not filled.
    """
    current_period = col(period)
    gap_end = coalesce(
        lead(current_period).over(Window.partitionBy(key).orderBy(current_period)) - 1,
        current_period,
    )
    if max_gap is not None:
        gap_end = when(gap_end <= current_period + max_gap, gap_end).otherwise(
            current_period
        )
    periods = df.withColumn("_until", gap_end).withColumn(
        "_period", explode(sequence(current_period, "_until"))
    )
    filled_measures = [
        when(col("_period") == current_period, col(name)).otherwise(0).alias(name)
        for name in measures
    ]
    return periods.select(key, col("_period").alias(period), *filled_measures)
