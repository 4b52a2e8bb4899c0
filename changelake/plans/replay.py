"""Rebuild Silver and Gold from raw Bronze records, either in full or by backfilling failed batches."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from changelake.concurrency import run_concurrently
from changelake.functions.times import utc
from changelake.jobs import job
from changelake.operators.counts import count_table_rows
from changelake.operators.layers import LayerTable, parse_typed_images
from changelake.records import split_by_arrival
from changelake.scratch import materialize
from changelake.sinks.lake import (
    LINEAGE_COLUMNS,
    REWRITTEN_ERA,
    Lake,
    Segment,
    in_batches,
)
from changelake.sources.datasets import read_log


def replay(lake: Lake, processed_at: datetime | None = None) -> None:
    """Rebuild all Silver and Gold tables from Bronze, parsing the records only once.

    All tables are staged before any is replaced. Stop the stream while this runs; its checkpoint stays valid.
    """
    lake.recover()
    bronze_df = lake.regrouped(
        lake.bronze.read(), era=lit(REWRITTEN_ERA), segment=lit("replayed")
    )
    images = materialize(
        parse_typed_images(bronze_df, lake.layout, keep=LINEAGE_COLUMNS)
    )

    with ExitStack() as stack:
        staging_tables = {
            table.name: stack.enter_context(lake.layer(table).rewriting())
            for table in lake.layout
        }

        def rebuild_table(table: LayerTable) -> None:
            staging_tables[table.name].append(
                table.project(images, processed_at, keep=LINEAGE_COLUMNS)
            )

        run_concurrently(lake.spark, rebuild_table, lake.layout)
    lake.batches.mark_restored(lake.restorable_gaps())


def restore_gaps(lake: Lake, processed_at: datetime | None = None) -> list[int]:
    """Backfill batch writes that failed or were skipped while the stream continued, and return the batch IDs.

    Only those batches' Bronze segments are read and only the missing segments are written, so the cost
    does not grow with the size of the lake and the stream can keep running.
    """
    gaps = lake.restorable_gaps()
    incomplete_tables = [
        table
        for table in lake.layout
        if any(table.name in missing_tables for missing_tables in gaps.values())
    ]
    if not incomplete_tables:
        return []
    records = lake.bronze.read().where(in_batches(gaps))
    images = materialize(
        parse_typed_images(records, incomplete_tables, keep=LINEAGE_COLUMNS)
    )

    def backfill_table(table: LayerTable) -> None:
        for batch_id, missing_tables in gaps.items():
            batch_df = table.project(
                images.where(col("batch_id") == batch_id), processed_at
            )
            if table.name in missing_tables and not batch_df.isEmpty():
                Segment.of_batch(batch_id).write(lake.layer(table), batch_df)

    run_concurrently(lake.spark, backfill_table, incomplete_tables)
    lake.batches.mark_restored(gaps)
    return list(gaps)


@job
def bronze_replay(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    stale_since: datetime = utc("2024-04-01"),
) -> DataFrame:
    """Replay Bronze into Silver and Gold tables last updated at ``stale_since``, and compare the row counts."""
    lake = Lake.unfilled(spark, lake_dir)
    earlier_records, later_records = split_by_arrival(
        read_log(spark, data_dir), stale_since
    )
    lake.append_bronze(earlier_records)
    replay(lake)
    lake.append_bronze(later_records)
    stale_counts = materialize(
        count_table_rows(lake.layer_ids()).withColumnRenamed("row_count", "rows_before")
    )
    replay(lake)
    id_aggregates = (
        "count(distinct row_id) as distinct_ids",
        "min(row_id) as min_id",
        "max(row_id) as max_id",
    )
    return stale_counts.join(
        count_table_rows(lake.layer_ids(), *map(expr, id_aggregates)), "table_name"
    )
