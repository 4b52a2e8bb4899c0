"""Deduplication state for a stream that takes over an existing lake with a new checkpoint.

The broker replays every retained record, and offset gaps may be filled late, so a high watermark cannot
identify new records. Bronze is therefore scanned once, reading only its key columns, and indexed as
offset bitmaps. Batches entirely above the indexed offsets skip the bitmap lookup.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    concat_ws,
    expr,
    lit,
    shiftright,
)

from changelake.files import Folder, find_last_index
from changelake.operators.joins import salted_lookup_join
from changelake.scratch import cached
from changelake.sinks.lake import Snapshot
from changelake.sinks.tables import Table

_PARTITION_KEY = ["topic", "partition_no"]

# About 20 MB of bitmaps, enough for a batch of 12 million records.
MOST_BROADCAST_BITMAPS = 200_000


def _offset_block() -> Column:
    """Build the join key for a block of 64 consecutive offsets that share a bitmap."""
    return concat_ws(":", *_PARTITION_KEY, shiftright("record_offset", 6))


def _offset_bitmask() -> Column:
    return expr("shiftleft(1L, int(record_offset & 63))")


def _last_sequence_number(folder: Folder) -> int:
    return find_last_index(lambda number: folder.exists(f"{number}.json"))


@dataclass(frozen=True)
class CheckpointTakeover:
    """A switch to the checkpoint identified by ``token``, whose batch 0 maps to the lake's ``first_batch``."""

    spark: SparkSession
    path: str
    token: str
    first_batch: int
    subfolder: str

    @classmethod
    def record(cls, snapshot: Snapshot, path: str, token: str) -> None:
        """Index the lake's ingested offsets under ``path``. A small manifest, written last, commits the takeover."""
        spark = snapshot.lake.spark
        folder = Folder(spark, path)
        manifest = {
            "token": token,
            "first_batch": snapshot.batch_id + 1,
            "subfolder": folder.new_subfolder(),
        }
        takeover = cls(spark, path, **manifest)
        last_offset = F.max("record_offset").alias("record_offset")
        blocks = snapshot.records().groupBy(
            *_PARTITION_KEY, _offset_block().alias("block")
        )
        bitmaps = takeover._table("bitmaps").replace(
            blocks.agg(bit_or(_offset_bitmask()).alias("bitmap"), last_offset)
        )
        takeover._table("last_offsets").replace(
            bitmaps.groupBy(_PARTITION_KEY).agg(last_offset)
        )
        folder.create(f"{_last_sequence_number(folder) + 1}.json", json.dumps(manifest))

    @classmethod
    def latest(cls, spark: SparkSession, path: str) -> CheckpointTakeover | None:
        """Return the latest takeover, or None if the lake still uses its original checkpoint."""
        folder = Folder(spark, path)
        manifest = folder.text(f"{_last_sequence_number(folder)}.json")
        return cls(spark, path, **json.loads(manifest)) if manifest else None

    @contextmanager
    def unseen(self, records: DataFrame) -> Iterator[DataFrame]:
        """Yield the ``records`` that were not ingested before the takeover, including any duplicates among them.

        Only their offset blocks are cached, never the message payloads.
        """
        keyed_records = records.withColumn("block", _offset_block())
        first_offset = F.min("record_offset").alias("record_offset")
        with cached(
            keyed_records.groupBy(*_PARTITION_KEY, "block").agg(first_offset)
        ) as blocks:
            if self._lies_below(blocks):
                yield records
                return
            stored_bitmaps = self._table("bitmaps").read().select("block", "bitmap")
            with cached(stored_bitmaps.join(blocks, "block", "semi")) as bitmaps:
                if bitmaps.count() <= MOST_BROADCAST_BITMAPS:
                    joined = keyed_records.join(broadcast(bitmaps), "block", "left")
                else:
                    joined = salted_lookup_join(keyed_records, bitmaps, "block")
                is_new = coalesce("bitmap", lit(0)).bitwiseAND(_offset_bitmask()) == 0
                yield joined.where(is_new).select(records.columns)

    def _lies_below(self, incoming: DataFrame) -> bool:
        """Return whether, in every partition, all ``incoming`` offsets exceed the high watermark at takeover."""
        offset_bounds = incoming.groupBy(_PARTITION_KEY).agg(
            F.min("record_offset").alias("first_offset")
        )
        offset_bounds = offset_bounds.join(
            self._table("last_offsets").read(), _PARTITION_KEY
        )
        return offset_bounds.where("first_offset <= record_offset").isEmpty()

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{self.subfolder}/{name}")
