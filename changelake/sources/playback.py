"""Replays a stored log into a streaming job as multiple micro-batches, for backfills and test runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from changelake.concurrency import run_concurrently
from changelake.files import Folder
from changelake.records import RECORD_SCHEMA
from changelake.scratch import new_scratch_path
from changelake.sinks.tables import Table

NUM_DELIVERIES = 3

_MIN_RECORDS_PER_FILE = 1000


def _quantile_boundaries(
    records: DataFrame, split_key: Column, num_splits: int
) -> list[int]:
    """Return the ``split_key`` values that divide the records into ``num_splits`` ranges of roughly equal size."""
    if num_splits < 2:
        return []
    quantiles = [index / num_splits for index in range(1, num_splits)]
    return records.agg(percentile_approx(split_key, quantiles, 1000)).first()[0] or [
        0
    ] * len(quantiles)


def _pieces(
    records: DataFrame, split_key: Column, boundaries: Sequence[int | datetime]
) -> list[DataFrame]:
    """Split the records into ranges of ``split_key``, with each boundary starting a new range."""
    boundaries = sorted(boundaries)
    tails = [
        records,
        *(records.where(split_key >= boundary) for boundary in boundaries),
    ]
    return [
        *(
            tail.where(split_key < boundary)
            for tail, boundary in zip(tails, boundaries)
        ),
        tails[-1],
    ]


class Playback:
    """Splits a log into deliveries and moves them into a stream's input folder one at a time.

    Each delivery becomes one micro-batch. Deliveries are written with one scan each and no shuffle, because
    a single write partitioned by delivery would make every task sort all of its messages in memory.
    """

    def __init__(
        self,
        records: DataFrame,
        split_key: Column,
        boundaries: Sequence[int | datetime],
    ) -> None:
        self._spark = records.sparkSession
        self._folder = Folder(self._spark, new_scratch_path(self._spark, "playback"))
        self._waiting = list(range(len(boundaries) + 1))
        self.inbox = f"{self._folder.path}/inbox"
        self._folder.make("inbox")
        # Target one file per core so that even a small delivery is parsed in parallel.
        num_files = len(self._waiting) * self._spark.sparkContext.defaultParallelism
        max_records = records.count() // num_files + _MIN_RECORDS_PER_FILE
        splits = _pieces(records, split_key, boundaries)

        def write_delivery(index: int) -> None:
            splits[index].write.option("maxRecordsPerFile", max_records).parquet(
                self._waiting_table(index).path
            )

        run_concurrently(self._spark, write_delivery, self._waiting)

    @classmethod
    def by_arrival(
        cls, records: DataFrame, num_deliveries: int = NUM_DELIVERIES
    ) -> Playback:
        """Split the records into deliveries by broker arrival time."""
        split_key = unix_micros("record_ts")
        return cls(
            records, split_key, _quantile_boundaries(records, split_key, num_deliveries)
        )

    @classmethod
    def by_offset(
        cls, records: DataFrame, num_deliveries: int = NUM_DELIVERIES
    ) -> Playback:
        """Split the records into deliveries by offset, preserving the broker's order within each topic partition."""
        split_key = col("record_offset")
        return cls(
            records, split_key, _quantile_boundaries(records, split_key, num_deliveries)
        )

    def deliveries(self) -> list[DataFrame]:
        """Return one DataFrame per pending delivery, for batch jobs that process them incrementally."""
        return [self._waiting_table(index).read() for index in self._waiting]

    def feed(self, query: StreamingQuery, num_deliveries: int | None = None) -> None:
        """Feed the next ``num_deliveries`` (all by default) to a query that reads ``inbox``, then stop the query.

        Any batch left unfinished by an earlier run is replayed first. Query failures propagate to the caller.
        """
        to_deliver = self._waiting[:num_deliveries]
        try:
            for index in to_deliver:
                self._deliver(index)
                query.processAllAvailable()
            if not to_deliver:
                query.processAllAvailable()
        finally:
            query.stop()

    def _waiting_table(self, index: int) -> Table:
        return Table(
            self._spark, f"{self._folder.path}/waiting/delivery={index}", RECORD_SCHEMA
        )

    def _deliver(self, index: int) -> None:
        self._folder.move(f"waiting/delivery={index}", f"inbox/{index}")
        self._waiting.remove(index)
