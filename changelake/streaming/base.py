"""Base class for streaming jobs, covering output paths, checkpointing and idempotent batch writes."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changelake.files import Folder
from changelake.sinks.lake import Lake
from changelake.sources.change_stream import read_change_stream
from changelake.sources.playback import Playback

_PAIRING = "_pairing"


class StreamJob(ABC):
    """Incrementally maintains the lake table ``name`` from a stream of records."""

    name: str
    writes_any_format = False

    def __init__(self, lake: Lake) -> None:
        if lake.format != "parquet" and not self.writes_any_format:
            raise ValueError(
                f"{self.name} can be kept only as Parquet, not as {lake.format}"
            )
        self.lake = lake
        self.spark = lake.spark
        self.path = lake.path(self.name)

    def prepare(self, records: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before the sink."""
        return records

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows. Must be idempotent, since Spark may replay a batch."""

    def writer(
        self, records: DataFrame, checkpoint: str | None = None
    ) -> DataStreamWriter:
        """Build the stream writer, ready for a trigger and ``start``. The checkpoint defaults to a path in the lake."""
        writer = self.prepare(records).writeStream.foreachBatch(self.apply)
        return writer.option("checkpointLocation", self._checkpoint(checkpoint))

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the output table."""

    def start(
        self,
        source: str,
        checkpoint: str | None = None,
        options: Mapping[str, str] | None = None,
        **trigger: object,
    ) -> StreamingQuery:
        """Start or resume the stream from ``source``; see :func:`read_change_stream`.

        ``trigger`` takes Spark's trigger options, such as ``processingTime="1 minute"`` or ``availableNow=True``.
        """
        writer = self.writer(
            read_change_stream(self.spark, source, self.lake.subscription, options),
            checkpoint,
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def play(
        self,
        playback: Playback,
        deliveries: int | None = None,
        checkpoint: str | None = None,
    ) -> None:
        """Process the next deliveries of a stored log, resuming from the stream's checkpoint."""
        playback.feed(self.start(playback.inbox, checkpoint), deliveries)

    def _checkpoint(self, checkpoint: str | None) -> str:
        """Validate the checkpoint and return its path. On first use, pair it with the table using a shared token.

        Batch IDs are scoped to a checkpoint. With a different one, new batches would be mistaken for replays and lost.
        """
        checkpoint_dir = self._progress(checkpoint)
        token = self._paired_token()
        if token is None and not checkpoint_dir.exists("offsets"):
            Folder(self.spark, self._state_path("")).create(
                _PAIRING, self._token_of(checkpoint_dir)
            )
        elif token is None or checkpoint_dir.text(_PAIRING) != token:
            raise ValueError(
                f"The checkpoint {checkpoint_dir.path} does not belong to {self.name} in {self.lake.root}"
            )
        return checkpoint_dir.path

    def _progress(self, checkpoint: str | None) -> Folder:
        return Folder(
            self.spark, checkpoint or self.lake.path(f"checkpoints/{self.name}")
        )

    def _paired_token(self) -> str | None:
        return Folder(self.spark, self._state_path("")).text(_PAIRING)

    @staticmethod
    def _token_of(checkpoint_dir: Folder) -> str:
        if not checkpoint_dir.exists(_PAIRING):
            checkpoint_dir.create(_PAIRING, uuid.uuid4().hex)
        return checkpoint_dir.text(_PAIRING)

    def _state_path(self, subpath: str) -> str:
        return self.lake.path(f"state/{self.name}/{subpath}")
