"""Build SCD Type 2 history from changes: row versions with half-open validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from changelake.entities import Entity
from changelake.operators.changes import CHANGE_ORDER, read_changes
from changelake.operators.ordered import (
    OrderedRows,
    next_row,
    previous_row,
    running_count,
)
from changelake.scratch import materialize


def order_changes(
    changes: DataFrame, key_columns: Sequence[str], *columns: Column | str
) -> OrderedRows:
    """Deduplicate and order each key's changes, keeping only the key, change metadata and ``columns``."""
    deduplicated = changes.select(
        *key_columns, *CHANGE_ORDER, "is_delete", *columns
    ).distinct()
    return OrderedRows.by(materialize(deduplicated), key_columns, CHANGE_ORDER)


def add_validity_columns(changes: OrderedRows) -> DataFrame:
    """Add ``version_no``, the running count of upserts, and ``valid_to``, the time of the next change."""
    numbered = changes.annotate(
        version_no=running_count(~col("is_delete")), next=next_row("event_time")
    ).rows
    return numbered.withColumn("valid_to", col("next.event_time")).drop("next")


def versions(
    changes: DataFrame, key_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Convert the output of :func:`add_validity_columns` to SCD Type 2 rows. Deletes only close a version."""
    return changes.where("not is_delete").selectExpr(
        *key_columns,
        "version_no",
        *value_columns,
        "event_time as valid_from",
        "valid_to",
        "valid_to is null as is_current",
    )


def build_version_history(records: DataFrame, entity: Entity) -> DataFrame:
    """Build the entity's history with one version per upsert, including no-op updates."""
    changes = order_changes(
        read_changes(records, entity), entity.key, *entity.value_columns
    )
    return versions(add_validity_columns(changes), entity.key, entity.value_columns)


def filter_version_boundaries(
    changes: OrderedRows, tracked_columns: Sequence[str]
) -> OrderedRows:
    """Keep changes that open or close a version: deletes, and upserts that create a row or alter ``tracked_columns``."""
    state_columns = ("is_delete", *tracked_columns)
    has_changed = ~col("previous").eqNullSafe(struct(*state_columns))
    return changes.annotate(previous=previous_row(*state_columns)).where(
        col("is_delete") | has_changed
    )
