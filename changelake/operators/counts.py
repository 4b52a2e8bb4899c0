"""Count the rows of multiple tables in a single Spark job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode, lit

from changelake.frames import union_all


def count_table_rows(tables: Mapping[str, DataFrame], *measures: Column) -> DataFrame:
    """Return ``table_name``, ``row_count`` and any additional aggregates per table, including empty tables.

    If ``measures`` are given, columns shared between tables must have matching types.
    """
    spark = next(iter(tables.values())).sparkSession
    table_names = spark.range(1, numPartitions=1).select(
        explode(lit(list(tables))).alias("table_name")
    )
    labelled = [
        df.select(
            *(["*"] if measures else []),
            lit(name).alias("table_name"),
            lit(True).alias("_is_row"),
        )
        for name, df in tables.items()
    ]
    return (
        union_all([table_names, *labelled])
        .groupBy("table_name")
        .agg(count("_is_row").alias("row_count"), *measures)
    )
