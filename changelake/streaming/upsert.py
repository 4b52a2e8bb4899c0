"""Keep a current-state table in sync with its source by upserting each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.entities import ORDER_LINE, Entity
from changelake.jobs import job
from changelake.operators.changes import CHANGE_ORDER, read_changes
from changelake.records import filter_by_entities
from changelake.sinks.lake import Lake
from changelake.sinks.mirror import Mirror
from changelake.sources.datasets import read_log
from changelake.sources.playback import Playback
from changelake.streaming.base import StreamJob


class LiveTable(StreamJob):
    """An entity's current rows. Late or duplicate messages never overwrite newer values or restore deleted rows."""

    def __init__(self, lake: Lake, entity: Entity = ORDER_LINE) -> None:
        self.name = f"gold/live_{entity.name}"
        super().__init__(lake)
        self._mirror = Mirror(self.spark, self.path, lake.entity(entity))

    def prepare(self, records: DataFrame) -> DataFrame:
        entity = self._mirror.entity
        return read_changes(records, entity).select(
            *entity.columns, *CHANGE_ORDER, "is_delete"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._mirror.merge(batch, batch_id)

    def read(self) -> DataFrame:
        return self._mirror.read()


@job
def stream_order_line_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the order-line stream into a current-state table, restarting the stream once partway through."""
    table = LiveTable(Lake.at(spark, lake_dir), ORDER_LINE)
    playback = Playback.by_arrival(
        filter_by_entities(read_log(spark, data_dir, spread=False), ORDER_LINE)
    )
    table.play(playback, deliveries=1)
    table.play(playback)
    return table.read()
