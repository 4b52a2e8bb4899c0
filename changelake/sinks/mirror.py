"""A replica of a source table, kept in sync by merging CDC changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from changelake.entities import Entity
from changelake.operators.changes import (
    CHANGE_DDL,
    latest_changes,
    live_rows,
    get_old_and_new_states,
)
from changelake.sinks.folded_log import BucketedLog


class Mirror:
    """Stores the latest change for each key of an entity.

    Deletes are retained as tombstones, so a late upsert cannot restore a deleted row. Merging is
    therefore idempotent and independent of how the changes are ordered or batched.
    """

    def __init__(self, spark: SparkSession, path: str, entity: Entity) -> None:
        self.entity = entity
        schema = StructType([*entity.schema, *StructType.fromDDL(CHANGE_DDL)])
        self.versions = BucketedLog(
            spark,
            path,
            schema,
            entity.key[0],
            fold=partial(latest_changes, entity=entity),
        )

    def merge(self, changes: DataFrame, version: int) -> None:
        """Merge ``changes`` as ``version`` by appending the latest change per key. No-op if the version exists."""
        self.versions.append(latest_changes(changes, self.entity), version)

    def read(self, *extra_columns: str) -> DataFrame:
        """Read the non-deleted rows, with ``changed_at`` and any ``extra_columns`` from their latest change."""
        return live_rows(self.versions.read(), self.entity, *extra_columns)

    def net_changes(self, version: int) -> DataFrame:
        """Return the keys whose current values changed in ``version``, with ``old`` and ``new`` structs."""
        added_df = self.versions.added(version)
        before_df = self.versions.about(added_df, self.entity.key, version - 1)
        union_df = before_df.withColumn("is_old", lit(True)).unionByName(
            added_df.withColumn("is_old", lit(False))
        )
        return get_old_and_new_states(union_df, self.entity, col("is_old")).where(
            "not old <=> new"
        )
