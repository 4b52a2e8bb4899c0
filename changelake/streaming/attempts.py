"""Tracks the appends completed by a failed micro-batch so that a retry can skip them."""

from __future__ import annotations

import hashlib
import json

from changelake.files import Folder, find_last_index
from changelake.sinks.lake import BRONZE, Lake, Segment


class BatchAttempt:
    """Context manager for one batch attempt. On failure, writes a manifest of completed appends under ``path``.

    ``plan`` is a string identifying the batch's records and how they are mapped. A retry reuses an append only
    if both the plan and the output files are unchanged. Nothing is reused without a plan or a manifest,
    for example after the process was killed.
    """

    def __init__(self, lake: Lake, path: str, batch_id: int, plan: str | None) -> None:
        self.batch_id = batch_id
        self._tables = {
            BRONZE: lake.bronze,
            **{table.name: lake.layer(table) for table in lake.layout},
        }
        self._plan = plan and hashlib.sha256(plan.encode()).hexdigest()
        self._notes = Folder(lake.spark, f"{path}/{batch_id}")
        self._last_note = find_last_index(
            lambda index: self._notes.exists(f"{index}.json")
        )
        # Both dicts map table names to row counts.
        self.kept = self._intact_appends()
        self.completed: dict[str, int] = {}

    def __enter__(self) -> BatchAttempt:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type and self._plan:
            appends = [
                (name, row_count, self._files(name))
                for name, row_count in self.completed.items()
            ]
            self._notes.create(
                f"{self._last_note + 1}.json",
                json.dumps({"plan": self._plan, "appends": appends}),
            )

    def _intact_appends(self) -> dict[str, int]:
        manifest = (
            json.loads(self._notes.text(f"{self._last_note}.json"))
            if self._last_note >= 0
            else None
        )
        appends = (
            manifest["appends"] if manifest and manifest["plan"] == self._plan else []
        )
        return {
            name: row_count
            for name, row_count, files in appends
            if files == self._files(name)
        }

    def _files(self, table_name: str) -> list[str]:
        return sorted(
            self._tables[table_name]
            .partition(Segment.of_batch(self.batch_id).folder)
            .read()
            .inputFiles()
        )
