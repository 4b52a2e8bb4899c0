"""End-to-end pipeline: CSV exports to source tables, snapshot messages, and the lake."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, from_json, lit

from changelake.entities import ENTITIES, topic_name
from changelake.frames import create_small_dataframe, union_all
from changelake.jobs import job
from changelake.operators.layers import FACT_SALES
from changelake.plans.ingest import load_exports, source_database
from changelake.plans.publish import publish_snapshot
from changelake.sinks.database import Database
from changelake.sinks.lake import Lake
from changelake.sources.csv_archive import unpack_exports
from changelake.sources.csv_files import EXTENSION, list_exports
from changelake.streaming.medallion import Medallion


def deploy(csv_folder: str, database: Database, lake: Lake) -> None:
    """Load each entity's CSV export into ``database``, publish a snapshot, and stream it into the lake.

    Rerunning overwrites the source tables and appends another snapshot.
    """
    _capture(
        csv_folder,
        [entity.name + EXTENSION for entity in ENTITIES],
        database,
        lake,
        inferred=False,
    )


def deploy_all_tables(
    csv_folder: str, database: Database, lake: Lake
) -> dict[str, DataFrame]:
    """Deploy every export in the folder like :func:`deploy`, with inferred schemas. Return the tables by name.

    All tables are written to Bronze; those declared in the lake's layout also go to Silver and Gold. The lake's
    topic prefix applies to publishing, subscription and routing. Nothing is written if there are no exports.
    """
    file_names = list_exports(lake.spark, csv_folder)
    return (
        _capture(csv_folder, file_names, database, lake, inferred=True)
        if file_names
        else {}
    )


def _capture(
    csv_folder: str,
    file_names: Sequence[str],
    database: Database,
    lake: Lake,
    inferred: bool,
) -> dict[str, DataFrame]:
    messages_path = lake.path("messages")
    quarantine_path = lake.path("quarantine/csv")
    load_report = load_exports(
        lake.spark,
        csv_folder,
        file_names,
        database,
        quarantine_path,
        ENTITIES,
        inferred,
    )
    tables = {
        row.table_name: database.read(row.table_name) for row in load_report.collect()
    }
    publish_snapshot(tables, messages_path, datetime.now(UTC), lake.topic_prefix)
    Medallion(lake).start(messages_path, availableNow=True).awaitTermination()
    return tables


def summarize_captured_columns(
    lake: Lake, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each source column's non-null value count in Bronze and its table's row count in each layer."""
    snapshot = lake.snapshot()
    records = snapshot.records()
    after_image = from_json(
        col("record_value").cast("string"), "after map<string, string>"
    )["after"]
    fields = records.select("topic", explode(after_image).alias("column_name", "value"))
    value_counts = fields.groupBy("topic", "column_name").agg(
        count("value").alias("value_count")
    )

    layer_dfs = [
        snapshot.read(table).select(
            lit(table.entity.topic), lit("silver" if table.is_silver else "gold")
        )
        for table in lake.layout
    ]
    rows = union_all(
        df.toDF("topic", "layer")
        for df in (records.select("topic", lit("bronze")), *layer_dfs)
    )
    count_exprs = [
        count_if(col("layer") == layer).alias(f"{layer}_rows")
        for layer in ("bronze", "silver", "gold")
    ]
    row_counts = rows.groupBy("topic").agg(*count_exprs)

    topic_columns = [
        (topic_name(name, lake.topic_prefix), column)
        for name, table in tables.items()
        for column in table.columns
    ]
    columns_df = create_small_dataframe(
        lake.spark, topic_columns, "topic string, column_name string"
    )
    return (
        columns_df.join(value_counts, columns_df.columns, "left")
        .join(row_counts, "topic", "left")
        .fillna(0)
    )


@job
def csv_to_gold_run(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from the CSV exports to Gold and return the sales fact table."""
    lake = Lake.at(spark, lake_dir)
    deploy(unpack_exports(spark, data_dir), source_database(lake), lake)
    return lake.snapshot().read(FACT_SALES)


@job
def all_tables_capture_run(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    topic_prefix: str = "shop",
) -> DataFrame:
    """Capture every CSV export under ``topic_prefix`` and return the counts for each layer."""
    lake = Lake.at(spark, lake_dir, topic_prefix)
    return summarize_captured_columns(
        lake,
        deploy_all_tables(unpack_exports(spark, data_dir), source_database(lake), lake),
    )
