"""Bronze, Silver and Gold tables under one lake root, along with their batch log.

Each append-only table is partitioned by ``segment``, its unit of writing: ``batch-17`` for a
micro-batch, ``load-...`` for a one-off load, and a month or a label such as ``replayed`` after
maintenance. Writing a segment again overwrites it, which makes batch retries idempotent.
Segments of consecutive batches share an ``era`` partition, so compaction can skip earlier eras.
Each row also stores its ``batch_id``, so a snapshot reads the same rows even after maintenance moves them.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, when
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from changelake.concurrency import run_concurrently
from changelake.entities import ENTITIES, Entity, topic_name
from changelake.operators.layers import LAYER_TABLES, LayerTable, parse_typed_images
from changelake.records import RECORD_COLUMNS, RECORD_SCHEMA, filter_by_subscription
from changelake.scratch import new_scratch_path
from changelake.settings import source_prefix
from changelake.sinks.batch_log import BatchLog
from changelake.sinks.tables import Table

BRONZE = "bronze/all_events"
BATCHES_PER_ERA = 1000

# Rows from a full table rewrite get a separate era, so compacting later batches does not rewrite them.
REWRITTEN_ERA = -1

_LINEAGE_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("era", IntegerType()),
        StructField("segment", StringType()),
    ]
)
_BATCH_PREFIX = "batch-"
_MIN_RANGE_LENGTH = 100

# Lineage columns present in every append-only table, and the subset used for partitioning.
LINEAGE_COLUMNS = tuple(_LINEAGE_SCHEMA.names)
SEGMENT_COLUMNS = LINEAGE_COLUMNS[1:]


@dataclass(frozen=True)
class Segment:
    """The partition of an append-only table that holds the rows from a single write."""

    era: int
    name: str
    batch_id: int | None = None

    @classmethod
    def of_batch(cls, batch_id: int) -> Segment:
        return cls(batch_id // BATCHES_PER_ERA, f"{_BATCH_PREFIX}{batch_id}", batch_id)

    @property
    def folder(self) -> str:
        return f"era={self.era}/segment={self.name}"

    def write(self, table: Table, df: DataFrame) -> None:
        table.write_partition(
            self.folder, df.withColumn("batch_id", lit(self.batch_id).cast("bigint"))
        )


def _isin_ranges(column: Column, values: Iterable[int]) -> Column:
    """Like ``isin``, but use ``between`` for long consecutive runs, such as a persistently failing table's batches."""
    runs = [
        [value for _, value in run]
        for _, run in groupby(enumerate(sorted(values)), lambda x: x[1] - x[0])
    ]
    in_list = column.isin(
        [value for run in runs if len(run) < _MIN_RANGE_LENGTH for value in run]
    )
    return reduce(
        or_,
        (
            column.between(run[0], run[-1])
            for run in runs
            if len(run) >= _MIN_RANGE_LENGTH
        ),
        in_list,
    )


def in_batches(batch_ids: Iterable[int]) -> Column:
    """Return a predicate that matches rows in the segments of the given micro-batches."""
    return _isin_ranges(
        regexp_extract("segment", rf"\A{_BATCH_PREFIX}(\d+)\z", 1).try_cast("bigint"),
        batch_ids,
    )


@dataclass
class Lake:
    """The tables under ``root``, populated from the topics that match ``subscription``.

    ``topic_prefix`` defaults to the session setting, and ``subscription`` to all tables under that prefix.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    layout: Sequence[LayerTable] = LAYER_TABLES
    subscription: str | None = None
    topic_prefix: str | None = None

    def __post_init__(self) -> None:
        self.topic_prefix = self.topic_prefix or source_prefix(self.spark)
        self.subscription = self.subscription or topic_name("*", self.topic_prefix)
        self.layout = tuple(
            replace(table, entity=self.entity(table.entity)) for table in self.layout
        )

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None, topic_prefix: str | None = None
    ) -> Lake:
        """Return the lake at ``root``, or a new one in the session's shared folder if no root is given."""
        return cls(
            spark, root or new_scratch_path(spark, "lake"), topic_prefix=topic_prefix
        )

    @classmethod
    def unfilled(cls, spark: SparkSession, root: str | None) -> Lake:
        """Like :meth:`at`, but raise if Bronze already exists, since a full load would duplicate its records."""
        lake = cls.at(spark, root)
        if lake.bronze.exists():
            raise FileExistsError(
                f"{lake.root} already has a Bronze table, and this job loads its own"
            )
        return lake

    def entity(self, entity: Entity) -> Entity:
        """Return ``entity`` with this lake's topic prefix applied."""
        return entity.under(self.topic_prefix)

    @property
    def entities(self) -> tuple[Entity, ...]:
        return tuple(map(self.entity, ENTITIES))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str) -> Table:
        """Return a derived table, whose schema is inferred from the data last written to it."""
        return Table(self.spark, self.path(name), format=self.format)

    def replace_tables(
        self, table_dfs: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Overwrite several derived tables concurrently and return their stored rows by table name."""
        written_dfs = run_concurrently(
            self.spark,
            lambda name: self.table(name).replace(table_dfs[name]),
            table_dfs,
        )
        return dict(zip(table_dfs, written_dfs, strict=True))

    @property
    def batches(self) -> BatchLog:
        return BatchLog(self.spark, self.path("log"))

    @property
    def bronze(self) -> Table:
        schema = StructType([*RECORD_SCHEMA, *_LINEAGE_SCHEMA])
        return Table(
            self.spark,
            self.path(BRONZE),
            schema,
            (*SEGMENT_COLUMNS, "topic"),
            self.format,
        )

    def layer(self, table: LayerTable) -> Table:
        schema = StructType([*table.schema, *_LINEAGE_SCHEMA])
        return Table(
            self.spark, self.path(table.name), schema, SEGMENT_COLUMNS, self.format
        )

    def records(self) -> DataFrame:
        """Read the raw Bronze records, excluding partial output from unfinished or failed batches."""
        return replace(self.snapshot(), batch_id=sys.maxsize).records()

    def layer_ids(self) -> dict[str, DataFrame]:
        """Return the ``row_id`` of every Silver and Gold row, by table name."""
        return {
            table.name: self.layer(table).read().select(table.id_column).toDF("row_id")
            for table in self.layout
        }

    def append_bronze(self, records: DataFrame) -> None:
        """Append the records of subscribed topics to Bronze unchanged, as a one-off load."""
        self._new_load().write(
            self.bronze, filter_by_subscription(records, self.subscription)
        )

    def append_layer(
        self,
        table: LayerTable,
        records: DataFrame,
        processed_at: datetime | None = None,
    ) -> DataFrame:
        """Append the ``records`` that belong to ``table`` as a one-off load and return the appended rows.

        Empty writes are skipped, so a table exists only once it has data.
        """
        segment = self._new_load()
        table = replace(table, entity=self.entity(table.entity))
        projected_df = table.project(parse_typed_images(records, [table]), processed_at)
        if not projected_df.isEmpty():
            segment.write(self.layer(table), projected_df)
        return (
            self.layer(table)
            .read()
            .where(col("segment") == segment.name)
            .drop(*LINEAGE_COLUMNS)
        )

    def recover(self) -> None:
        """Complete any interrupted maintenance rewrites of the append-only tables."""
        for table in (self.bronze, *map(self.layer, self.layout)):
            table.recover()

    def restorable_gaps(self) -> dict[int, list[str]]:
        """Return the missing Silver and Gold tables by batch id, for batches that can be backfilled from Bronze."""
        return {
            batch_id: tables
            for batch_id, tables in self.batches.gaps().items()
            if BRONZE not in tables
        }

    def regrouped(self, df: DataFrame, **updates: Column) -> DataFrame:
        """Reassign the ``segment`` or ``era`` of stored rows, except in batches pending a retry or backfill."""
        is_pending = in_batches(
            [self.batches.last_finished() + 1, *self.restorable_gaps()]
        )
        return df.withColumns(
            {
                name: when(is_pending, col(name)).otherwise(expr)
                for name, expr in updates.items()
            }
        )

    def snapshot(self) -> Snapshot:
        """Return a view of the append-only tables isolated from later batches, crashes, compactions and replays."""
        return Snapshot(self, self.batches.last_finished(), self.batches.gaps())

    def _new_load(self) -> Segment:
        return Segment(
            Segment.of_batch(self.batches.last_finished() + 1).era,
            f"load-{uuid.uuid4().hex}",
        )


@dataclass(frozen=True)
class Snapshot:
    """The lake as of a finished micro-batch. Each batch is visible in all of a layer's tables or in none."""

    lake: Lake
    batch_id: int
    gaps: Mapping[int, Sequence[str]]

    def read(self, table: LayerTable) -> DataFrame:
        """Read the table's published rows."""
        layer_tables = {
            other.name
            for other in self.lake.layout
            if other.is_silver == table.is_silver
        }
        return self._published(self.lake.layer(table), layer_tables)

    def records(self) -> DataFrame:
        """Read the published Bronze records."""
        return self._published(self.lake.bronze, {BRONZE}).select(*RECORD_COLUMNS)

    def ids(self) -> dict[str, DataFrame]:
        """Return the ``row_id`` of every published row, by table name. Bronze is not parsed, so its ids are null."""
        layer_ids = {
            table.name: self.read(table).select(table.id_column).toDF("row_id")
            for table in self.lake.layout
        }
        return {
            BRONZE: self.records().selectExpr("bigint(null) as row_id"),
            **layer_ids,
        }

    def _published(self, table: Table, layer_tables: set[str]) -> DataFrame:
        incomplete_ids = [
            batch_id
            for batch_id, missing in self.gaps.items()
            if not layer_tables.isdisjoint(missing)
        ]
        batch_id = col("batch_id")
        is_published = batch_id.isNull() | (
            (batch_id <= self.batch_id) & ~_isin_ranges(batch_id, incomplete_ids)
        )
        # Prune the partitions of in-progress batches, since their files may be added or deleted during the read.
        is_pending = in_batches(
            [self.lake.batches.last_finished() + 1, *incomplete_ids]
        ).eqNullSafe(True)
        return table.read().where(~is_pending & is_published).drop(*LINEAGE_COLUMNS)
