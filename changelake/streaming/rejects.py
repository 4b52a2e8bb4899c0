"""Quarantine invalid messages as they arrive, so a faulty producer is visible within one micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.jobs import job
from changelake.operators.validation import REJECTED_SCHEMA, rejected, validate
from changelake.records import RECORD_IDENTITY, RECORD_METADATA_DDL
from changelake.scratch import cached
from changelake.sinks.journal import OutputJournal, SeenRowStore
from changelake.sinks.lake import Lake
from changelake.sources.datasets import read_log
from changelake.sources.playback import Playback
from changelake.streaming.base import StreamJob


class RejectedRecords(StreamJob):
    """Quarantine records that Silver drops or nulls out, once each however late, with the raw value and reason.

    Deduplication runs after validation, so only the few rejected records are shuffled and kept in state.
    """

    name = "quarantine/streamed"

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        self._rejected = OutputJournal(self.spark, self.path, REJECTED_SCHEMA)
        self._seen = SeenRowStore(
            self.spark, self._state_path("seen"), RECORD_METADATA_DDL, "record_ts"
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return rejected(validate(records, self.lake.entities))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self._seen.pass_on(batch, self._rejected, batch_id)

    def read(self) -> DataFrame:
        return self._rejected.read()


@job
def stream_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate the stream and return the quarantined records with their rejection reasons and raw values."""
    table = RejectedRecords(Lake.at(spark, lake_dir))
    table.play(Playback.by_arrival(read_log(spark, data_dir, spread=False)))
    return table.read().select(*RECORD_IDENTITY, "reason", "bad_fields", "record_value")
