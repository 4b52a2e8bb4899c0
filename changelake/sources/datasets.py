"""Readers for a dataset: a folder containing a stored change log, database dumps and an archive of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.types import StructType

from changelake.entities import ENTITIES, TOPIC_PREFIX, Entity
from changelake.files import Folder, escape_glob_path
from changelake.functions.times import utc
from changelake.operators.capture import normalize_floats
from changelake.records import RECORD_SCHEMA
from changelake.settings import source_prefix
from changelake.sinks.lake import Lake

# Snapshot time of the newer of a dataset's two dumps.
DUMP_TIME = utc("2024-10-01")

_LOG_TABLE = "change_records"

# Spark's minimum file split is 4 MB, which takes seconds to parse when it holds compressed JSON or CSV.
_MIN_SPLIT_BYTES = 4 << 20
_SMALL_TABLE_BYTES = 64 << 20
_REPARTITION_BYTES = 256 << 10


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | None = None,
    spread: bool = False,
) -> DataFrame:
    """Read the named table from a dataset.

    If ``spread`` is set, a table too small to use all cores is repartitioned across them, which helps
    callers with expensive per-row work. Larger tables are never shuffled.
    """
    folder = Folder(spark, data_dir)
    file_name = f"{name}.parquet"
    df = spark.read.load(
        escape_glob_path(f"{folder.path}/{file_name}"), "parquet", schema
    )
    if spread:
        size_bytes = folder.size(file_name)
        parallelism = spark.sparkContext.defaultParallelism
        if (
            _REPARTITION_BYTES
            < size_bytes
            < min(parallelism * _MIN_SPLIT_BYTES, _SMALL_TABLE_BYTES)
        ):
            return df.repartition(
                min(parallelism, 1 + size_bytes // _REPARTITION_BYTES)
            )
    return df


def read_log(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    """Read the raw records from a dataset, or from the Bronze table if ``data_dir`` is a lake root.

    Callers that do no parsing can disable ``spread`` to skip repartitioning a small log; see :func:`read_table`.
    The session's topic prefix is replaced with the prefix used in the entity definitions.
    """
    records = _read_stored_log(spark, data_dir, spread)
    prefix = source_prefix(spark)
    if prefix == TOPIC_PREFIX:
        return records
    return records.withColumn(
        "topic", regexp_replace("topic", rf"\A\Q{prefix}.\E", f"{TOPIC_PREFIX}.")
    )


def _read_stored_log(spark: SparkSession, data_dir: str, spread: bool) -> DataFrame:
    if Folder(spark, data_dir).exists(f"{_LOG_TABLE}.parquet"):
        return read_table(spark, data_dir, _LOG_TABLE, RECORD_SCHEMA, spread)
    lake = Lake(spark, data_dir)
    if not lake.bronze.exists():
        raise FileNotFoundError(
            f"{data_dir} holds neither a {_LOG_TABLE} table nor a Bronze table"
        )
    return lake.records()


def read_dump(
    spark: SparkSession, data_dir: str, prefix: str = "src"
) -> dict[str, DataFrame]:
    """Read the tables of a database dump, keyed by entity name and with their source column names."""
    return {
        entity.name: read_table(spark, data_dir, f"{prefix}_{entity.name}")
        for entity in ENTITIES
    }


def map_to_lake_columns(df: DataFrame, entity: Entity) -> DataFrame:
    """Select a source table's mapped columns and rename them to their lake names, preserving column order."""
    column_mapping = {}
    for field in entity.fields:
        name = next((name for name in field.spellings if name in df.columns), None)
        if name is None:
            raise ValueError(f"The {entity.name} table has no column {field.name}")
        column_mapping[name] = field.column
    mapped_columns = [
        col(name).alias(column_mapping[name])
        for name in df.columns
        if name in column_mapping
    ]
    return normalize_floats(df.select(mapped_columns))


def read_source_rows(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity from the newer dump, using the lake's column names."""
    return map_to_lake_columns(
        read_table(spark, data_dir, f"src_{entity.name}"), entity
    )
