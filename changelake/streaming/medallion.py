"""Main streaming job that appends each micro-batch to Bronze, then to the Silver and Gold tables."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import nullcontext
from dataclasses import replace
from datetime import datetime
from functools import cache, partial
from itertools import groupby
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_distinct, when

from changelake.concurrency import run_concurrently
from changelake.files import Folder
from changelake.jobs import job
from changelake.operators.counts import count_table_rows
from changelake.operators.layers import LayerTable, parse_typed_images
from changelake.scratch import cached
from changelake.sinks.batch_log import WriteOutcome
from changelake.sinks.lake import BRONZE, Lake, Segment
from changelake.sinks.tables import file_per_folder
from changelake.sources.datasets import read_log
from changelake.sources.playback import Playback
from changelake.streaming.attempts import BatchAttempt
from changelake.streaming.base import StreamJob
from changelake.streaming.takeover import CheckpointTakeover

# Write small batches with few tasks to limit the number of small files.
_ROWS_PER_WRITER = 100_000
_SCANNED_ROWS_PER_WRITER = 10 * _ROWS_PER_WRITER

log = logging.getLogger(__name__)


class Medallion(StreamJob):
    """Write raw records to Bronze, parse them once, and fan them out to the Silver and Gold tables.

    No step shuffles the records. By default an error stops the stream and leaves the batch
    uncommitted; a restart keeps its completed appends and rewrites the rest in place, so no row
    is lost or duplicated.

    With ``keep_going`` the batch is committed despite errors. A Bronze failure then skips all
    downstream tables, a Silver failure skips the remaining Silver tables, and a Gold failure skips nothing.
    The batch log records the missing writes, and ``restore_gaps`` backfills any data that reached Bronze.

    The ``before_write`` and ``after_write`` hooks are called with the table name and batch id around each step.
    An exception in a hook fails that step, which is useful for health checks and recovery drills.
    """

    name = "medallion"
    writes_any_format = True

    def __init__(
        self,
        lake: Lake,
        keep_going: bool = False,
        processed_at: datetime | None = None,
        before_write: Callable[[str, int], None] | None = None,
        after_write: Callable[[str, int], None] | None = None,
    ) -> None:
        super().__init__(lake)
        self._keep_going = keep_going
        self._processed_at = processed_at
        self._before_write = before_write
        self._after_write = after_write
        self._takeover: CheckpointTakeover | None = None
        self._offsets: Folder | None = None

    def take_over(self, checkpoint: str | None = None) -> Medallion:
        """Bind the lake to a new checkpoint that replaces a lost one, and return the pipeline, ready to start.

        The stream then skips exactly the records in Bronze at takeover time and continues the lake's batch
        numbering. The old checkpoint is rejected if it reappears. Records removed by retention or a
        purge are treated as new. This is a no-op for a checkpoint that has already been used.
        """
        checkpoint_dir = self._progress(checkpoint)
        if not checkpoint_dir.exists("offsets"):
            CheckpointTakeover.record(
                self.lake.snapshot(),
                self._state_path("takeovers"),
                self._token_of(checkpoint_dir),
            )
        return self

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        fingerprint = self._plan(batch_id)
        batch_id += self._takeover.first_batch if self._takeover else 0
        if self.lake.batches.has_finished(batch_id):
            return
        with BatchAttempt(
            self.lake, self._state_path("attempts"), batch_id, fingerprint
        ) as attempt:
            with (
                self._takeover.unseen(batch) if self._takeover else nullcontext(batch)
            ) as records:
                outcomes = [
                    self._step(
                        BRONZE, attempt, partial(self._write_bronze, records, batch_id)
                    )
                ]
            if outcomes[0].status == "failed":
                outcomes += [
                    WriteOutcome(table.name, "skipped") for table in self.lake.layout
                ]
            elif self.lake.layout:
                outcomes += self._write_layers(attempt)
        self.lake.batches.finish(batch_id, outcomes)
        log.info(
            "Batch %d: %s",
            batch_id,
            ", ".join(f"{o.table_name} {o.status} {o.row_count}" for o in outcomes),
        )

    def read(self) -> DataFrame:
        """Return the batch log: status, row count and error per batch and table."""
        return self.lake.batches.read()

    def _checkpoint(self, checkpoint: str | None) -> str:
        self._takeover = CheckpointTakeover.latest(
            self.spark, self._state_path("takeovers")
        )
        path = super()._checkpoint(checkpoint)
        self._offsets = Folder(self.spark, f"{path}/offsets")
        return path

    def _plan(self, batch_id: int) -> str | None:
        """Return a fingerprint of what determines a batch's rows: its offset log entry and the stream's settings."""
        offset_entry = self._offsets and self._offsets.text(str(batch_id))
        return offset_entry and repr(
            (
                offset_entry,
                self.lake.subscription,
                self.lake.format,
                self.lake.layout,
                self._processed_at,
            )
        )

    def _paired_token(self) -> str | None:
        return self._takeover.token if self._takeover else super()._paired_token()

    def _write_bronze(self, records: DataFrame, batch_id: int) -> int:
        observation = Observation()
        with file_per_folder(records.sparkSession):
            Segment.of_batch(batch_id).write(
                self.lake.bronze, records.observe(observation, count("*").alias("rows"))
            )
        return observation.get["rows"]

    def _write_layers(self, attempt: BatchAttempt) -> list[WriteOutcome]:
        """Write Silver and Gold from the batch's Bronze files, which, unlike a cache, are compressed and split by size."""
        segment = Segment.of_batch(attempt.batch_id)
        records = self.lake.bronze.partition(segment.folder).read()
        pending_tables = [
            table for table in self.lake.layout if table.name not in attempt.kept
        ]
        with cached(
            parse_typed_images(records, pending_tables or self.lake.layout)
        ) as images:
            # Count lazily so that parsing runs inside a write step and its errors are handled like any step failure.
            get_entity_counts = cache(
                lambda: Counter(dict(images.groupBy("entity").count().collect()))
            )
            counts_lock = Lock()

            def write_table(table: LayerTable) -> int:
                with counts_lock:
                    counts = get_entity_counts()
                # Overwrite even with no rows: a failed batch from a lost checkpoint may have left stale rows here.
                if (
                    counts[table.entity.name]
                    or self.lake.layer(table).partition(segment.folder).exists()
                ):
                    output_df = _partition_for_write(
                        table.project(images, self._processed_at),
                        counts[table.entity.name],
                        counts,
                    )
                    segment.write(self.lake.layer(table), output_df)
                return counts[table.entity.name]

            def run_step(table: LayerTable) -> WriteOutcome:
                return self._step(table.name, attempt, partial(write_table, table))

            return list(
                self._one_by_one(run_step)
                if self._keep_going
                else self._layer_by_layer(run_step)
            )

    def _layer_by_layer(
        self, run_step: Callable[[LayerTable], WriteOutcome]
    ) -> Iterator[WriteOutcome]:
        """Write each layer's tables concurrently, which is safe when any error fails the whole batch."""
        for _, tables in groupby(self.lake.layout, lambda table: table.is_silver):
            yield from run_concurrently(self.spark, run_step, tables)

    def _one_by_one(
        self, run_step: Callable[[LayerTable], WriteOutcome]
    ) -> Iterator[WriteOutcome]:
        silver_failed = False
        for table in self.lake.layout:
            outcome = (
                WriteOutcome(table.name, "skipped")
                if table.is_silver and silver_failed
                else run_step(table)
            )
            silver_failed |= table.is_silver and outcome.status == "failed"
            yield outcome

    def _step(
        self, table_name: str, attempt: BatchAttempt, write: Callable[[], int]
    ) -> WriteOutcome:
        batch_id = attempt.batch_id
        try:
            if self._before_write:
                self._before_write(table_name, batch_id)
            row_count = (
                attempt.kept[table_name] if table_name in attempt.kept else write()
            )
            if self._after_write:
                self._after_write(table_name, batch_id)
            attempt.completed[table_name] = row_count
            return WriteOutcome(table_name, "written", row_count)
        except Exception as error:
            log.error("Batch %d: %s failed: %s", batch_id, table_name, error)
            if not self._keep_going:
                raise
            return WriteOutcome(
                table_name, "failed", error=f"{type(error).__name__}: {error}"
            )


def _partition_for_write(
    df: DataFrame, row_count: int, batch_counts: Counter
) -> DataFrame:
    """Size partitions by row count. Repartition if coalescing would make each task scan a large batch for few rows."""
    num_partitions = 1 + row_count // _ROWS_PER_WRITER
    needs_shuffle = batch_counts.total() > _SCANNED_ROWS_PER_WRITER * num_partitions
    return (
        df.repartition(num_partitions) if needs_shuffle else df.coalesce(num_partitions)
    )


def read_stored_ids(lake: Lake) -> dict[str, DataFrame]:
    """Return the ``row_id`` of every stored row, by table. Bronze is not parsed, so its ids are null."""
    return {
        BRONZE: lake.bronze.read().selectExpr("bigint(null) as row_id"),
        **lake.layer_ids(),
    }


def table_sizes(lake: Lake) -> DataFrame:
    """Count the published rows and distinct ids in each of the lake's append-only tables."""
    distinct_ids = when(col("table_name") != BRONZE, count_distinct("row_id"))
    return count_table_rows(lake.snapshot().ids(), distinct_ids.alias("distinct_ids"))


@job
def medallion_stream(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the log into Bronze, Silver and Gold, and return each table's row and distinct id counts."""
    lake = Lake.at(spark, lake_dir)
    Medallion(lake).play(Playback.by_arrival(read_log(spark, data_dir, spread=False)))
    return table_sizes(lake)


@job
def bronze_all_events(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream every record of the subscribed topics into Bronze, byte for byte, and return the table."""
    lake = replace(Lake.at(spark, lake_dir), layout=())
    Medallion(lake).play(Playback.by_arrival(read_log(spark, data_dir, spread=False)))
    return lake.records()


@job
def layer_row_counts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the log into the lake and report the number of rows written per micro-batch and table."""
    pipeline = Medallion(Lake.at(spark, lake_dir))
    pipeline.play(Playback.by_arrival(read_log(spark, data_dir, spread=False)))
    return pipeline.read().select("batch_id", "table_name", "row_count")
