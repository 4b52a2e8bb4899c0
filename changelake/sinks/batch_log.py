"""Commit log of per-table write outcomes for each micro-batch of the main stream."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changelake.files import Folder, find_last_index
from changelake.sinks.tables import Table

_SCHEMA = (
    "batch_id bigint, table_name string, status string, row_count bigint, error string"
)


@dataclass(frozen=True)
class WriteOutcome:
    """Result of writing a micro-batch to one table: ``written``, ``failed`` or ``skipped``."""

    table_name: str
    status: str
    row_count: int = 0
    error: str | None = None


class BatchLog:
    """Commit log with one small JSON file per finished batch.

    The few batches with failed or skipped tables also get a marker in a separate folder, so finding them
    does not require a full log scan. For consecutive batches missing the same tables, only the last is read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def finish(self, batch_id: int, outcomes: Sequence[WriteOutcome]) -> None:
        """Log a batch's outcomes. The log file is created atomically, which publishes the batch to readers."""
        missing, gap_start = [
            outcome.table_name for outcome in outcomes if outcome.status != "written"
        ], batch_id
        if missing:
            self._mark("incomplete", batch_id)
            prev_missing, prev_gap_start = self._missing(batch_id - 1)
            gap_start = prev_gap_start if prev_missing == missing else batch_id
        lines = [
            json.dumps(
                {"batch_id": batch_id, "same_since": gap_start, **asdict(outcome)}
            )
            for outcome in outcomes
        ]
        self._folder.create(self._file_name(batch_id), "\n".join(lines))

    def has_finished(self, batch_id: int) -> bool:
        return self._folder.exists(self._file_name(batch_id))

    def last_finished(self) -> int:
        """Return the id of the latest finished batch, or -1 if there is none."""
        return find_last_index(self.has_finished)

    def read(self) -> DataFrame:
        """Return the status, row count and error for every finished batch and table."""
        return Table(
            self._spark,
            f"{self._folder.path}/batches",
            StructType.fromDDL(_SCHEMA),
            format="json",
        ).read()

    def gaps(self) -> dict[int, list[str]]:
        """Return the failed or skipped tables by batch id, excluding batches that have since been restored."""
        gaps, missing, gap_start = {}, [], None
        for batch_id in sorted(
            self._marked("incomplete") - self._marked("restored"), reverse=True
        ):
            if gap_start is None or batch_id < gap_start:
                missing, gap_start = self._missing(batch_id)
            gaps[batch_id] = missing
        # Markers can be stale: a batch may crash after being marked, then succeed on retry or still await one.
        return {
            batch_id: tables for batch_id, tables in reversed(gaps.items()) if tables
        }

    def mark_restored(self, batch_ids: Iterable[int]) -> None:
        for batch_id in batch_ids:
            self._mark("restored", batch_id)

    def _missing(self, batch_id: int) -> tuple[list[str], int]:
        """Return a batch's missing tables and the first id of the consecutive batches missing the same tables."""
        entries = list(
            map(
                json.loads,
                (self._folder.text(self._file_name(batch_id)) or "").splitlines(),
            )
        )
        missing = [
            entry["table_name"] for entry in entries if entry["status"] != "written"
        ]
        return missing, entries[0]["same_since"] if missing else batch_id

    def _mark(self, status: str, batch_id: int) -> None:
        if not self._folder.exists(f"{status}/{batch_id}"):
            self._folder.create(f"{status}/{batch_id}")

    def _marked(self, status: str) -> set[int]:
        return {int(name) for name in self._folder.names(status) if name.isdigit()}

    @staticmethod
    def _file_name(batch_id: int) -> str:
        return f"batches/{batch_id}.json"
