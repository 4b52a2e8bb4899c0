"""Data quality checks for source tables: profiling, primary key audits and reconciliation with the lake."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    length,
    lit,
    struct,
    trim,
)
from pyspark.sql.types import NumericType, StringType, StructField

from changelake.entities import ENTITIES, Entity
from changelake.frames import union_all
from changelake.functions.values import total
from changelake.jobs import job
from changelake.operators.capture import normalize_floats
from changelake.operators.changes import row_line, get_state_as_of
from changelake.sources.datasets import DUMP_TIME, read_dump, read_log, read_source_rows


def _column_profile(field: StructField) -> Column:
    value = col(field.name)
    is_string = isinstance(field.dataType, StringType)
    numeric_value = (
        value if isinstance(field.dataType, NumericType) else lit(None)
    ).cast("double")
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("null_count"),
        count_distinct(value).alias("distinct_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        (count_if(trim(value) == "") if is_string else lit(None))
        .cast("bigint")
        .alias("blank_count"),
        (F.max(length(value)) if is_string else lit(None))
        .cast("int")
        .alias("max_length"),
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Profile every column in a single scan: exact counts, numeric ranges and maximum string lengths."""
    profiles = array(*[_column_profile(field) for field in df.schema])
    return (
        normalize_floats(df).agg(profiles.alias("profiles")).select(inline("profiles"))
    )


def _row_key_columns(entity: Entity) -> list[Column]:
    return [
        lit(entity.name).alias("entity"),
        col(entity.key[0]).alias("row_id"),
        row_line(entity).alias("line_item"),
    ]


def find_key_violations(df: DataFrame, entity: Entity) -> DataFrame:
    """Return primary key violations, labelled ``null_key``, ``conflicting`` or ``repeated``."""
    row_counts = df.groupBy(*df.columns).count()
    key_counts = row_counts.groupBy(*entity.key).agg(
        F.sum("count").alias("row_count"), count("*").alias("distinct_rows")
    )
    violation_expr = f"""case
        when {" or ".join(f"{column} is null" for column in entity.key)} then 'null_key'
        when distinct_rows > 1 then 'conflicting'
        when row_count > 1 then 'repeated'
    end as problem"""
    return key_counts.select(
        *_row_key_columns(entity), expr(violation_expr), "row_count", "distinct_rows"
    ).where("problem is not null")


def reconcile(source_df: DataFrame, lake_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the keys with mismatches between a source table and the lake's current state, with a ``status``.

    Both sides are unioned and aggregated by full row, then by key. This avoids a join, so a key with any
    number of source rows is reduced in parallel.
    """
    tagged_df = union_all(
        [
            source_df.selectExpr(*entity.columns, "1 as in_source"),
            lake_df.selectExpr(*entity.columns, "1 as in_lake"),
        ]
    )
    row_counts = (
        tagged_df.dropna(subset=entity.key)
        .groupBy(*entity.columns)
        .agg(total("in_source").alias("in_source"), total("in_lake").alias("in_lake"))
    )
    status_expr = """case
        when sum(in_source) = 0 then 'lake_only'
        when sum(in_lake) = 0 then 'source_only'
        when sum(in_source * in_lake) = 0 then 'differs'
        when sum(in_source) > 1 then 'repeated'
    end as status"""
    key_statuses = row_counts.groupBy(*entity.key).agg(
        expr(status_expr), F.sum("in_source").alias("source_rows")
    )
    return key_statuses.where("status is not null").select(
        *_row_key_columns(entity), "status", "source_rows"
    )


@job
def source_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the source tables before CDC starts."""
    return union_all(
        profile_table(df).select(lit(f"src_{name}").alias("table_name"), "*")
        for name, df in read_dump(spark, data_dir).items()
    )


@job
def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source tables' null and duplicate keys, since updates and deletes require a valid primary key."""
    return union_all(
        find_key_violations(read_source_rows(spark, data_dir, entity), entity)
        for entity in ENTITIES
    )


@job
def source_lake_reconciliation(
    spark: SparkSession, data_dir: str, dumped_at: datetime = DUMP_TIME
) -> DataFrame:
    """Find mismatches between the database dump and the log replayed up to ``dumped_at``."""
    records = read_log(spark, data_dir)
    return union_all(
        reconcile(
            read_source_rows(spark, data_dir, entity),
            get_state_as_of(records, entity, dumped_at),
            entity,
        )
        for entity in ENTITIES
    )
