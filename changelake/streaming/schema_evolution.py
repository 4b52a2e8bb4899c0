"""Schema evolution for a Silver table: new source fields become columns without stopping the stream."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, explode, map_filter, map_keys

from changelake.entities import CUSTOMER, Entity
from changelake.functions.names import sanitize_name
from changelake.jobs import job
from changelake.operators.changes import classify_records
from changelake.operators.envelope import parse_envelopes
from changelake.records import filter_by_entities
from changelake.scratch import cached
from changelake.sinks.folded_log import MergeOnReadLog
from changelake.sinks.journal import OutputJournal, SeenRowStore
from changelake.sinks.lake import Lake
from changelake.sources.datasets import read_log
from changelake.sources.playback import Playback
from changelake.streaming.base import StreamJob

_DELIVERY_DDL = "partition_no int, record_offset bigint, record_ts timestamp"


class WideningTable(StreamJob):
    """An entity's deduplicated upserts, with its mapped columns and a string column for each unmapped field.

    Unmapped fields are stored in a map, and their names in a separate table used to build the columns at
    read time. Any number of fields can be added, and earlier rows return null for them without a rewrite.
    """

    def __init__(self, lake: Lake, entity: Entity = CUSTOMER) -> None:
        self.name = f"silver/{entity.name}_wide"
        super().__init__(lake)
        self._entity = lake.entity(entity)
        self._fixed = ("partition_no", "record_offset", "record_ts", *entity.columns)
        schema = f"{_DELIVERY_DDL}, {entity.schema.toDDL()}, _fields map<string,string>"
        self._table = OutputJournal(self.spark, self.path, schema)
        self._seen = SeenRowStore(
            self.spark, self._state_path("seen"), _DELIVERY_DDL, "record_ts"
        )
        self._names = MergeOnReadLog(
            self.spark,
            self._state_path("names"),
            "name string",
            fold=lambda df: df.distinct(),
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        classified = classify_records(
            parse_envelopes(filter_by_entities(records, self._entity)), self._entity
        )
        unmapped_fields = map_filter(
            "after", lambda name, _: ~name.isin(*self._entity.source_names)
        )
        return classified.where("is_change and not is_delete").select(
            *self._fixed, unmapped_fields.alias("_fields")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self._names.append(
                batch.select(explode(map_keys("_fields")).alias("name")).distinct(),
                batch_id,
            )
            self._seen.pass_on(batch, self._table, batch_id)

    def field_names(self) -> DataFrame:
        """Return the original source ``name`` of every unmapped field seen so far."""
        return self._names.read()

    def read(self, fields: Sequence[str] | None = None) -> DataFrame:
        """Return the table with a column per unmapped field. Pass ``fields`` to limit them if it could be too wide."""
        if fields is None:
            fields = sorted(name for (name,) in self.field_names().collect())
        return self._table.read().select(*self._fixed, *map(self._column_for, fields))

    def added_values(self) -> DataFrame:
        """Return the non-null values of the added columns in long format, using the source field names."""
        exploded = self._table.read().withColumn(
            "column_name", explode(array_distinct(map_keys("_fields")))
        )
        return exploded.selectExpr(
            "partition_no",
            "record_offset",
            "column_name",
            *self._entity.key,
            "_fields[column_name] as column_value",
        ).dropna(subset="column_value")

    def _column_for(self, field_name: str) -> Column:
        """Return a field as a column, adding a hash suffix if its name is unsafe or collides, ignoring case."""
        column_name = sanitize_name(field_name)
        if (
            column_name != field_name
            or not column_name.isascii()
            or "__" in column_name
            or column_name in self._fixed
        ):
            column_name += "__" + hashlib.sha256(field_name.encode()).hexdigest()[:12]
        return col("_fields")[field_name].alias(column_name)


@job
def stream_schema_evolution(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream customer upserts into a table with an evolving schema and return the values of the added columns."""
    table = WideningTable(Lake.at(spark, lake_dir), CUSTOMER)
    table.play(
        Playback.by_arrival(
            filter_by_entities(read_log(spark, data_dir, spread=False), CUSTOMER)
        )
    )
    return table.added_values()
