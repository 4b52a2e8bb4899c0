"""Deduplicates redelivered records in the change stream, across micro-batches and restarts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from changelake.functions.times import subtract_duration
from changelake.jobs import job
from changelake.records import RECORD_IDENTITY, RECORD_SCHEMA, RECORD_METADATA_DDL
from changelake.scratch import cached
from changelake.sinks.journal import OutputJournal, SeenRowStore
from changelake.sinks.lake import Lake
from changelake.sinks.versions import STREAM_RETAINED_VERSIONS, VersionedTable
from changelake.sources.datasets import read_log
from changelake.sources.playback import Playback
from changelake.streaming.base import StreamJob

REDELIVERY_HORIZON = timedelta(days=7)


class DistinctRecords(StreamJob):
    """Maintains an append-only table of deduplicated stream records.

    Deduplication state expires at a watermark that trails the latest broker timestamp (not event time) by
    ``horizon``. Records that arrive behind the watermark from earlier batches cannot be checked for duplicates,
    so they are routed to a separate table; see :meth:`overdue`.
    """

    name = "bronze/distinct_events"

    def __init__(self, lake: Lake, horizon: timedelta = REDELIVERY_HORIZON) -> None:
        super().__init__(lake)
        self._horizon = horizon
        self._passed = OutputJournal(self.spark, self.path, RECORD_SCHEMA)
        self._overdue = OutputJournal(
            self.spark, lake.path("bronze/overdue_events"), RECORD_SCHEMA
        )
        self.memory = SeenRowStore(
            self.spark,
            self._state_path("seen"),
            RECORD_METADATA_DDL,
            "record_ts",
            horizon,
        )
        self._clock = VersionedTable(
            self.spark,
            self._state_path("clock"),
            "record_ts timestamp",
            keep_versions=STREAM_RETAINED_VERSIONS,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._clock.has(batch_id):
            return
        with cached(batch):
            stats = self._times(batch, batch_id)
            record_ts = col("record_ts")
            prev_max_ts, min_ts, max_ts = map(
                _timestamp_from_micros, (stats.previous, stats.oldest, stats.newest)
            )
            is_late = (
                record_ts < subtract_duration(prev_max_ts, self._horizon)
            ).eqNullSafe(True)
            # A duplicate has the original's timestamp, so it falls between the batch minimum and the previous maximum.
            in_overlap = record_ts.between(min_ts, prev_max_ts)
            within_horizon = record_ts >= subtract_duration(max_ts, self._horizon)
            self.memory.pass_on(
                batch.where(~is_late),
                self._passed,
                batch_id,
                in_overlap,
                within_horizon,
            )
            if stats.has_overdue:
                self._overdue.write(batch.where(is_late), batch_id)
        self._clock.write(
            self.spark.range(1, numPartitions=1).select(max_ts.alias("record_ts")),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._passed.read()

    def overdue(self) -> DataFrame:
        """Return the records that arrived too late to be deduplicated, exactly as delivered."""
        return self._overdue.read()

    def _times(self, batch: DataFrame, batch_id: int) -> Row:
        """Compute the maximum timestamp before and after a batch, the minimum, and a late-data flag in one pass.

        Timestamps are returned as microseconds because Python's datetime cannot represent every broker timestamp.
        """
        high_water_mark = self._clock.read(batch_id - 1).withColumn(
            "previous", col("record_ts")
        )
        timestamps = high_water_mark.unionByName(
            batch.select("record_ts"), allowMissingColumns=True
        )
        prev_max_ts = F.max("previous")
        min_ts = F.min("record_ts")
        return timestamps.agg(
            unix_micros(prev_max_ts).alias("previous"),
            unix_micros(min_ts).alias("oldest"),
            unix_micros(F.max("record_ts")).alias("newest"),
            (min_ts < subtract_duration(prev_max_ts, self._horizon)).alias(
                "has_overdue"
            ),
        ).first()


def _timestamp_from_micros(microseconds: int | None) -> Column:
    return timestamp_micros(lit(microseconds).cast("bigint"))


@job
def stream_dedup(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the log, restarting once partway through, and list the deduplicated records."""
    stream_job = DistinctRecords(Lake.at(spark, lake_dir))
    playback = Playback.by_arrival(read_log(spark, data_dir, spread=False))
    stream_job.play(playback, deliveries=1)
    stream_job.play(playback)
    return stream_job.read().selectExpr(
        *RECORD_IDENTITY, "record_ts", "bigint(length(record_value)) as value_bytes"
    )
