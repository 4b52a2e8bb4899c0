"""Monitors change stream throughput: message, byte and operation counts per topic and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.times import utc_month
from changelake.jobs import job
from changelake.operators.traffic import TRAFFIC_COUNTS, aggregate_hourly_traffic
from changelake.sinks.folded_log import MergeOnReadLog
from changelake.sinks.lake import Lake
from changelake.sources.datasets import read_log
from changelake.sources.playback import Playback
from changelake.streaming.base import StreamJob


def _sum_traffic_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("topic", "window_start").agg(
        *[F.sum(name).alias(name) for name in TRAFFIC_COUNTS]
    )


class ChangeRate(StreamJob):
    """Maintains hourly traffic counts, including partial counts for the current hour.

    Each batch appends its own counts and keeps no window state, so late records are always counted.
    """

    name = "monitoring/change_rate"

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        schema = "topic string, window_start timestamp, " + ", ".join(
            f"{name} bigint" for name in TRAFFIC_COUNTS
        )
        self._counts = MergeOnReadLog(
            self.spark,
            self.path,
            schema,
            utc_month("window_start"),
            "month",
            _sum_traffic_counts,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._counts.append(aggregate_hourly_traffic(batch), batch_id)

    def read(self) -> DataFrame:
        return self._counts.read()


@job
def stream_change_rate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count the stream's messages, bytes and operations per topic and hour."""
    stream_job = ChangeRate(Lake.at(spark, lake_dir))
    stream_job.play(Playback.by_arrival(read_log(spark, data_dir, spread=False)))
    return stream_job.read()
