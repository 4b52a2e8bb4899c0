"""Loads a folder of CSV exports into the source database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit

from changelake.concurrency import run_concurrently
from changelake.entities import CUSTOMER, Entity, FieldType
from changelake.frames import create_small_dataframe, union_all
from changelake.functions.names import (
    normalize_columns,
    sanitize_name,
    sanitize_unique_names,
)
from changelake.jobs import job
from changelake.operators.counts import count_table_rows
from changelake.operators.inference import (
    infer_column_types,
    infer_kinds,
    cast_to_kinds,
)
from changelake.sinks.database import Database, FolderDatabase
from changelake.sinks.lake import Lake
from changelake.sinks.tables import Table
from changelake.sources.csv_archive import unpack_exports
from changelake.sources.csv_files import EXTENSION, CsvExport, list_exports, read_export
from changelake.sources.datasets import read_table

# A complete export has one file each for customers, products and order lines.
FILES_PER_EXPORT = 3


def source_database(lake: Lake) -> FolderDatabase:
    """Return the source database stored alongside the lake's tables."""
    return FolderDatabase(lake.spark, lake.path("source"))


def select_exports(
    spark: SparkSession, folder: str, file_count: int = FILES_PER_EXPORT
) -> list[str]:
    """Return the first ``file_count`` CSV file names in sorted order. Raise if the export has fewer files."""
    file_names = list_exports(spark, folder)
    if len(file_names) < file_count:
        raise ValueError(
            f"{folder} holds {len(file_names)} CSV files, but a complete export has {file_count}"
        )
    return file_names[:file_count]


def cast_export_rows(
    export: CsvExport, entity: Entity | None = None, infer_schema: bool = False
) -> DataFrame:
    """Return an export's valid records with sanitized column names and types inferred from all those records.

    If ``entity`` is given, its fields use their declared types instead and other columns stay strings.
    This protects large ids, which a single ``2.0`` would otherwise turn into doubles, losing precision.
    With ``infer_schema``, all types are still inferred, but an integer field inferred as a double stays a string.
    """
    raw_rows = export.good_rows()
    declared_types = (
        {name: field.kind for field in entity.fields for name in field.spellings}
        if entity
        else {}
    )
    column_types = [
        declared_types.get(sanitize_name(name), FieldType.TEXT)
        for name in export.header
    ]
    if infer_schema or entity is None:
        column_types = [
            (
                FieldType.TEXT
                if inferred is FieldType.NUMBER
                and declared in (FieldType.LONG, FieldType.INT)
                else inferred
            )
            for inferred, declared in zip(
                infer_kinds(raw_rows), column_types, strict=True
            )
        ]
    return normalize_columns(cast_to_kinds(raw_rows, column_types).toDF(*export.header))


def load_exports(
    spark: SparkSession,
    folder: str,
    file_names: Sequence[str],
    database: Database,
    rejects_dir: str,
    entities: Sequence[Entity] = (),
    infer_schema: bool = False,
) -> DataFrame:
    """Overwrite one table per export, quarantine its bad records under ``rejects_dir``, and report the counts.

    All names are validated before anything is written. Tables matching one of ``entities`` by name use its
    declared types unless ``infer_schema`` is set. All others use inferred types; see :func:`cast_export_rows`.
    """
    sanitize_unique_names(name.removesuffix(EXTENSION) for name in file_names)
    exports = run_concurrently(
        spark, lambda name: read_export(spark, folder, name), file_names
    )
    column_names = {
        export.file_name: ",".join(sanitize_unique_names(export.header))
        for export in exports
    }
    entities_by_name = {entity.name: entity for entity in entities}

    def load_export(export: CsvExport) -> tuple:
        table_name = export.table_name
        database.replace(
            table_name,
            cast_export_rows(export, entities_by_name.get(table_name), infer_schema),
        )
        rejects = Table(spark, f"{rejects_dir}/{table_name}").replace(
            export.bad_records()
        )
        counts = dict(
            count_table_rows(
                {"loaded": database.read(table_name), "rejected": rejects}
            ).collect()
        )
        return (
            table_name,
            export.file_name,
            column_names[export.file_name],
            counts["loaded"],
            counts["rejected"],
        )

    report_schema = "table_name string, file_name string, column_names string, row_count bigint, bad_records bigint"
    return create_small_dataframe(
        spark, run_concurrently(spark, load_export, exports), report_schema
    )


def load_csv_folder(
    spark: SparkSession,
    folder: str,
    database: Database,
    rejects_dir: str,
    file_count: int = FILES_PER_EXPORT,
    entities: Sequence[Entity] = (),
) -> DataFrame:
    """Load the first ``file_count`` CSV exports in ``folder``; see :func:`load_exports`."""
    return load_exports(
        spark,
        folder,
        select_exports(spark, folder, file_count),
        database,
        rejects_dir,
        entities,
    )


def describe_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the table, sanitized name, type and missing-value count of each column in the folder's CSV exports."""

    def describe_export(file_name: str) -> DataFrame:
        export = read_export(spark, folder, file_name)
        column_names = lit([sanitize_name(name) for name in export.header])
        return infer_column_types(export.good_rows()).select(
            lit(file_name).alias("file_name"),
            "column_no",
            lit(export.table_name).alias("table_name"),
            element_at(column_names, col("column_no")).alias("column_name"),
            "data_type",
            "missing_count",
        )

    file_names = list_exports(spark, folder)
    if not file_names:
        raise ValueError(f"{folder} holds no CSV files")
    return union_all(run_concurrently(spark, describe_export, file_names))


@job
def csv_folder_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the CSV exports into source tables and report the loaded and rejected record counts."""
    lake = Lake.at(spark, lake_dir)
    return load_csv_folder(
        spark,
        unpack_exports(spark, data_dir),
        source_database(lake),
        lake.path("quarantine/csv"),
    )


@job
def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred schema of each CSV export without loading it."""
    return describe_exports(spark, unpack_exports(spark, data_dir))


@job
def customer_table_replace(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Restore the customer table from its dump, then overwrite its schema and rows with the newer CSV export."""
    database = source_database(Lake.at(spark, lake_dir))
    database.replace(CUSTOMER.name, read_table(spark, data_dir, "src_customer"))
    file_name = CUSTOMER.name + EXTENSION
    export = read_export(
        spark, unpack_exports(spark, data_dir, only=file_name), file_name
    )
    database.replace(CUSTOMER.name, cast_export_rows(export, CUSTOMER))
    return database.read(CUSTOMER.name)
