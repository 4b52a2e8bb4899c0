"""Copy late, out-of-order changes to a side table instead of dropping them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, unix_micros

from changelake.entities import keys_only
from changelake.frames import union_all
from changelake.functions.times import HOUR, to_micros, millis_between
from changelake.jobs import job
from changelake.operators.changes import read_changes
from changelake.operators.ordered import OrderedRows, preceding_max
from changelake.records import RECORD_IDENTITY
from changelake.scratch import cached
from changelake.sinks.journal import OutputJournal
from changelake.sinks.lake import Lake
from changelake.sinks.versions import STREAM_RETAINED_VERSIONS, VersionedTable
from changelake.sources.datasets import read_log
from changelake.sources.playback import Playback
from changelake.streaming.base import StreamJob

_PARTITION_KEY = ["topic", "partition_no"]
_HIGH_WATERMARK_DDL = (
    "topic string, partition_no int, last_offset bigint, high_mark timestamp"
)
_LATE_CHANGE_DDL = """topic string, partition_no int, record_offset bigint, row_id bigint,
    event_time timestamp, high_mark timestamp, behind_ms bigint"""


class LateChanges(StreamJob):
    """Record changes whose event time is more than ``tolerance`` behind their partition's high watermark.

    The high watermark is the maximum event time at any lower offset. It is stored with the last processed
    offset, which also identifies duplicates from earlier batches. Each partition must arrive in offset order.
    """

    name = "monitoring/late_changes"

    def __init__(self, lake: Lake, tolerance: timedelta = HOUR) -> None:
        super().__init__(lake)
        self._tolerance = tolerance
        self._late = OutputJournal(self.spark, self.path, _LATE_CHANGE_DDL)
        self._marks = VersionedTable(
            self.spark,
            self._state_path("marks"),
            _HIGH_WATERMARK_DDL,
            keep_versions=STREAM_RETAINED_VERSIONS,
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return read_changes(records, *keys_only(self.lake.entities)).select(
            *RECORD_IDENTITY, "row_id", "event_time"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._marks.has(batch_id):
            return
        # A stored watermark has a null record_offset and sorts before its partition's changes, so no join is needed.
        watermarks = self._marks.read(batch_id - 1).withColumnRenamed(
            "high_mark", "event_time"
        )
        with cached(union_all([watermarks, batch]).distinct()) as timeline:
            self._late.write(self._late_among(timeline), batch_id)
            last_offset = F.max(coalesce("record_offset", "last_offset")).alias(
                "last_offset"
            )
            new_watermarks = timeline.groupBy(_PARTITION_KEY).agg(
                last_offset, F.max("event_time").alias("high_mark")
            )
            self._marks.write(new_watermarks, batch_id)

    def read(self) -> DataFrame:
        return self._late.read()

    def _late_among(self, timeline: DataFrame) -> DataFrame:
        with_watermarks = OrderedRows.by(
            timeline, _PARTITION_KEY, ["record_offset"]
        ).annotate(
            high_mark=preceding_max(col("event_time")),
            seen_until=preceding_max(col("last_offset")),
        )
        unprocessed = with_watermarks.rows.where(
            "seen_until is null or record_offset > seen_until"
        )
        late_changes = unprocessed.where(
            unix_micros("high_mark") - unix_micros("event_time")
            > to_micros(self._tolerance)
        )
        lateness_ms = millis_between("event_time", "high_mark").alias("behind_ms")
        return late_changes.select(
            *RECORD_IDENTITY, "row_id", "event_time", "high_mark", lateness_ms
        )


@job
def stream_late_changes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Flag changes that arrive more than an hour out of order."""
    table = LateChanges(Lake.at(spark, lake_dir))
    table.play(Playback.by_offset(read_log(spark, data_dir, spread=False)))
    return table.read()
