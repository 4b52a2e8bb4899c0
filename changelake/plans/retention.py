"""Remove superseded history and deleted customers from the append-only tables.

These jobs replace files, so stop the stream while they run. Its checkpoint stays valid.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from changelake.concurrency import run_concurrently
from changelake.entities import CUSTOMER, ENTITIES, Entity, keys_only
from changelake.frames import create_small_dataframe
from changelake.functions.times import utc
from changelake.functions.values import total
from changelake.jobs import job
from changelake.operators.changes import (
    CHANGE_ORDER,
    ROW_KEY,
    classify,
    latest_changes,
    read_changes,
)
from changelake.operators.joins import salted_lookup_join
from changelake.operators.layers import DIM_CUSTOMER, SILVER_CUSTOMER, LayerTable
from changelake.records import RECORD_IDENTITY, filter_by_entities
from changelake.scratch import cached, materialize
from changelake.sinks.lake import BRONZE, SEGMENT_COLUMNS, Lake
from changelake.sinks.tables import Table
from changelake.sources.datasets import read_log


def retention_reason(cutoff: datetime, entities: Sequence[Entity] = ENTITIES) -> Column:
    """Return the reason a record is retained: ``recent``, ``unmapped``, or the ``latest`` change for its key."""
    has_entity = col("topic").isin([entity.topic for entity in entities])
    return (
        when(col("record_ts") >= cutoff, "recent")
        .when(~has_entity, "unmapped")
        .otherwise("latest")
    )


def apply_retention(
    lake: Lake, cutoff: datetime, entities: Sequence[Entity] = ENTITIES
) -> None:
    """Deduplicate Bronze and compact records that arrived before ``cutoff`` to the latest change per key.

    The latest change is retained even if it is a delete, so that a late upsert cannot recreate the row. Topics
    without an entity are not compacted, since their keys are unknown. Neither are records without a timestamp.

    Retained records are selected by their identity columns, and only partitions that lose rows are rewritten.
    """
    lake.recover()
    entities, identity_columns, records = (
        list(map(lake.entity, entities)),
        list(RECORD_IDENTITY),
        lake.bronze.read(),
    )
    is_before_cutoff = (col("record_ts") < cutoff).eqNullSafe(True)
    is_compactable = is_before_cutoff & col("topic").isin(
        [entity.topic for entity in entities]
    )
    location = struct(*identity_columns, *SEGMENT_COLUMNS)

    # For each compacted key or duplicated record, pick one record and one partition ("home") to retain it in.
    changes_by_key = read_changes(
        records.where(is_compactable), *keys_only(entities)
    ).groupBy(*ROW_KEY)
    latest_df = changes_by_key.agg(
        F.max(struct(*CHANGE_ORDER, location.alias("home")))["home"].alias("home")
    )
    record_counts = (
        records.where(~is_compactable)
        .groupBy(identity_columns)
        .agg(F.max(location).alias("home"), count("*").alias("copies"))
    )
    retained_locations = materialize(
        latest_df.select("home.*").union(
            record_counts.where("copies > 1").select("home.*")
        )
    )

    def select_retained(df: DataFrame) -> DataFrame:
        unique_df = df.where(~is_compactable).join(
            retained_locations, identity_columns, "anti"
        )
        return unique_df.unionByName(
            df.join(
                retained_locations, retained_locations.columns, "semi"
            ).dropDuplicates(identity_columns)
        )

    metadata_df = records.select(*identity_columns, *SEGMENT_COLUMNS, "record_ts")
    partition_columns = lake.bronze.partition_by
    affected_partitions = (
        metadata_df.groupBy(*partition_columns)
        .count()
        .subtract(select_retained(metadata_df).groupBy(*partition_columns).count())
    )
    if folders := lake.bronze.folders_of(affected_partitions):
        lake.bronze.rewrite(
            select_retained(lake.bronze.read_folders(folders)), folders=folders
        )


@dataclass(frozen=True)
class PurgeResult:
    """Row and ID counts from purging one table."""

    table_name: str
    rows_before: int
    rows_removed: int
    rows_after: int
    ids_removed: int


def purge_deleted(lake: Lake, entity: Entity = CUSTOMER) -> list[PurgeResult]:
    """Hard-delete rows whose latest source change is a delete from Bronze, Silver and Gold.

    Rows reinserted after a delete are retained. In Bronze, only the entity's topic is rewritten. It is
    purged last because it holds the delete events, so an interrupted purge can safely be rerun.
    """
    if len(entity.key) != 1:
        raise ValueError(f"Silver and Gold do not keep the whole key of {entity.name}")
    entity = lake.entity(entity)
    lake.recover()
    latest_df = latest_changes(
        read_changes(lake.records(), entity.only()), entity.only()
    )
    deleted_ids = materialize(
        latest_df.where("is_delete").select(col(entity.key[0]).alias("row_id"))
    )

    def purge_layer(table: LayerTable) -> PurgeResult:
        target_table = lake.layer(table)
        return _purge_table(
            table.name,
            target_table,
            target_table.read().withColumn("row_id", col(table.id_column)),
            deleted_ids,
        )

    layer_results = run_concurrently(
        lake.spark,
        purge_layer,
        [table for table in lake.layout if table.entity == entity],
    )
    records = classify(filter_by_entities(lake.bronze.read(), entity), entity.only())
    return [
        _purge_table(
            BRONZE,
            lake.bronze,
            records,
            deleted_ids,
            lake.bronze.folders("topic", [entity.topic]),
        ),
        *layer_results,
    ]


def _purge_table(
    name: str,
    table: Table,
    df: DataFrame,
    deleted_ids: DataFrame,
    folders: Sequence[str] = ("",),
) -> PurgeResult:
    """Rewrite the table, or only ``folders``, from ``df``, excluding rows whose ``row_id`` is in ``deleted_ids``."""
    rows_before = table.read().count()
    with cached(df.select(*table.schema.names, "row_id")) as keyed_df:
        counts_by_id = keyed_df.groupBy("row_id").count().join(deleted_ids, "row_id")
        rows_removed, ids_removed = counts_by_id.agg(total("count"), count("*")).first()
        if rows_removed:
            table.rewrite(
                salted_lookup_join(keyed_df, deleted_ids, "row_id", how="anti"),
                folders=folders,
            )
    return PurgeResult(
        name, rows_before, rows_removed, table.read().count(), ids_removed
    )


@job
def bronze_retention(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: datetime = utc("2024-10-01"),
) -> DataFrame:
    """Load the log into Bronze, compact history before ``cutoff``, and list the retained records with reasons."""
    lake = Lake.unfilled(spark, lake_dir)
    lake.append_bronze(read_log(spark, data_dir))
    apply_retention(lake, cutoff)
    retained_df = lake.records().withColumn("reason", retention_reason(cutoff))
    return retained_df.selectExpr(
        *RECORD_IDENTITY, "reason", "bigint(length(record_value)) as value_bytes"
    )


@job
def deleted_customer_purge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the tables that hold customer data, purge deleted customers from them, and report the counts."""
    lake = Lake.unfilled(spark, lake_dir)
    lake.append_bronze(read_log(spark, data_dir, spread=False))
    run_concurrently(
        spark,
        lambda table: lake.append_layer(table, lake.records()),
        [SILVER_CUSTOMER, DIM_CUSTOMER],
    )
    schema = "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint, customers_removed bigint"
    return create_small_dataframe(
        spark, [astuple(result) for result in purge_deleted(lake)], schema
    )
