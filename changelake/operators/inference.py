"""Infers column types from all values of a string-typed DataFrame in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    inline,
    lit,
    struct,
    when,
)

from changelake.entities import FieldType
from changelake.functions.values import read_as, parse_integer, parse_double

# Ordered from narrowest to widest. A column gets the narrowest type that fits all its values.
_KINDS = (FieldType.LONG, FieldType.NUMBER, FieldType.TEXT)
_KIND_OF_TYPE = {kind.data_type.simpleString(): kind for kind in _KINDS}


def _narrowest_kind_index(text: Column) -> Column:
    """Return the index in :data:`_KINDS` of the narrowest type that fits the value, or null for a null value."""
    is_integer = ~text.contains(".") & parse_integer(text).isNotNull()
    return (
        when(is_integer, 0)
        .when(parse_double(text).isNotNull(), 1)
        .when(text.isNotNull(), 2)
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Return ``column_no`` (1-based), ``data_type`` and ``missing_count`` for each column.

    Date columns and all-null columns are inferred as strings.
    """
    type_names = lit(list(_KIND_OF_TYPE))
    column_stats = [
        struct(
            lit(column_no).alias("column_no"),
            coalesce(
                get(type_names, F.max(_narrowest_kind_index(col(name)))), lit("string")
            ).alias("data_type"),
            count_if(col(name).isNull()).alias("missing_count"),
        )
        for column_no, name in enumerate(df.columns, 1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def infer_kinds(df: DataFrame) -> list[FieldType]:
    """Return the inferred :class:`FieldType` of each column, in column order."""
    return [
        _KIND_OF_TYPE[column.data_type]
        for column in sorted(infer_column_types(df).collect())
    ]


def cast_to_kinds(df: DataFrame, kinds: Sequence[FieldType]) -> DataFrame:
    """Cast each string column to the corresponding type in ``kinds``."""
    columns = zip(df.columns, kinds, strict=True)
    return df.withColumns(
        {name: read_as(col(name), kind.data_type) for name, kind in columns}
    )
