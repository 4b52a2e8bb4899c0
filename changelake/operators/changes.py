"""Parse CDC records into keyed row changes and apply them.

A change is a record with a parseable row key. It is a delete if its operation is ``d``, and
otherwise an upsert containing the full new row. Changes are applied in :data:`CHANGE_ORDER`,
not arrival order, and a row is live if its latest change is an upsert.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from changelake.entities import Entity
from changelake.operators.envelope import (
    by_entity,
    entity_name,
    project_mapped_fields,
    parse_envelopes,
    typed_columns,
)
from changelake.records import RECORD_IDENTITY, filter_by_entities

CHANGE_ORDER = ("event_time", "record_offset", "partition_no")

# DDL fragment for the columns needed to order and apply a stored change.
CHANGE_DDL = (
    "event_time timestamp, record_offset bigint, partition_no int, is_delete boolean"
)

# Uniquely identifies a row across all entities. ``row_line`` is null for single-column keys.
# The id comes first because Spark sorts fastest when the leading column has high cardinality.
ROW_KEY = ("row_id", "row_line", "entity")


def row_line(entity: Entity) -> Column:
    """Return the entity's second key column, or null for a single-column key."""
    return col(entity.key[1]) if len(entity.key) > 1 else lit(None).cast("int")


@cache
def _row_key_columns(entities: tuple[Entity, ...]) -> dict[str, Column]:
    def has_key(entity: Entity) -> Column:
        return col(entity.key[0]).isNotNull() & col(entity.key[-1]).isNotNull()

    return {
        "entity": entity_name(entities),
        "row_id": by_entity(entities, lambda entity: col(entity.key[0])),
        "row_line": by_entity(entities, row_line),
        "is_change": coalesce(by_entity(entities, has_key), lit(False)),
    }


def classify_records(envelopes: DataFrame, *entities: Entity) -> DataFrame:
    """Annotate each parsed record with its change type and row key, without dropping any records.

    Adds ``is_delete``, the ``image`` that identifies the row (``before`` for deletes, otherwise
    ``after``), the typed columns extracted from that image, :data:`ROW_KEY` and ``is_change``.
    """
    with_image = envelopes.selectExpr(
        "*",
        "op <=> 'd' as is_delete",
        "if(op <=> 'd', before, after) as image",
        "if(op <=> 'd', before_sent, after_sent) as image_sent",
    )
    return with_image.withColumns(
        typed_columns(with_image, "image", entities)
    ).withColumns(_row_key_columns(entities))


def classify(records: DataFrame, *entities: Entity) -> DataFrame:
    """Parse and classify every record, regardless of topic."""
    return classify_records(
        parse_envelopes(records, project_mapped_fields(*entities)), *entities
    )


def read_changes(records: DataFrame, *entities: Entity) -> DataFrame:
    """Read the changes for ``entities``, including duplicates, in a single scan with no shuffle."""
    return classify(filter_by_entities(records, *entities), *entities).where(
        "is_change"
    )


def once(changes: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate changes, keeping only the record identity, ``event_time`` and ``columns``.

    Only these columns are shuffled, and partial aggregation collapses duplicates before the shuffle.
    """
    return changes.select(*RECORD_IDENTITY, "event_time", *columns).distinct()


def last_change(
    value_columns: Sequence[str], condition: Column | None = None
) -> Column:
    """Aggregate the latest change into a struct of its ordering columns, ``is_delete`` and ``value_columns``.

    If ``condition`` is given, only matching changes are considered; the struct is null if none match.
    Partial aggregation runs in each task before the shuffle, so hot keys do not cause skew.
    """
    change = struct(*CHANGE_ORDER, "is_delete", *value_columns)
    return F.max(change if condition is None else when(condition, change))


def live_values(change_column: str, value_columns: Sequence[str]) -> Column:
    """Extract a struct of ``value_columns`` from a :func:`last_change` column, or null if the row is not live."""
    latest = col(change_column)
    return when(
        ~latest["is_delete"],
        struct(*[latest[name].alias(name) for name in value_columns]),
    )


def latest_changes(changes: DataFrame, entity: Entity, *measures: Column) -> DataFrame:
    """Return the latest change per key, including deletes, with any additional aggregates in ``measures``."""
    latest = changes.groupBy(*entity.key).agg(
        last_change(entity.value_columns).alias("last"), *measures
    )
    return latest.select("*", "last.*").drop("last")


def live_rows(latest: DataFrame, entity: Entity, *extra_columns: str) -> DataFrame:
    """Return the non-deleted rows from :func:`latest_changes`, with their event time as ``changed_at``."""
    return latest.where("not is_delete").select(
        *entity.columns, col("event_time").alias("changed_at"), *extra_columns
    )


def get_current_state(records: DataFrame, entity: Entity) -> DataFrame:
    """Reconstruct the current state of the source table from the full change log."""
    return live_rows(latest_changes(read_changes(records, entity), entity), entity)


def get_state_as_of(records: DataFrame, entity: Entity, as_of: datetime) -> DataFrame:
    """Reconstruct the source table at event time ``as_of``, including late-arriving changes."""
    changes = read_changes(records, entity).where(col("event_time") <= as_of)
    return live_rows(latest_changes(changes, entity), entity)


def get_old_and_new_states(
    changes: DataFrame,
    entity: Entity,
    old_filter: Column,
    new_filter: Column | None = None,
) -> DataFrame:
    """Return each key's ``old`` and ``new`` state as structs, built from the changes matching each filter.

    A struct is null if the row is not live. Both come from one aggregation, so no join is needed.
    """
    value_columns = entity.value_columns
    latest = changes.groupBy(*entity.key).agg(
        last_change(value_columns, old_filter).alias("old"),
        last_change(value_columns, new_filter).alias("new"),
    )
    return latest.withColumns(
        {
            "old": live_values("old", value_columns),
            "new": live_values("new", value_columns),
        }
    )
