"""JSON parsing with strict syntax validation and lenient type coercion, the opposite of ``from_json``.

Nearly all messages match their declared field types and need only one typed parse. The rest take a
fallback path that reparses all values as strings and converts them field by field.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    size,
    struct,
    transform_values,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from changelake.functions.evaluation import with_value
from changelake.functions.values import read_as

_CORRUPT_RECORD_COLUMN = "error"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Randomly generated per process and never persisted, so it cannot collide with a field name in a message.
_SENTINEL = f"mark{secrets.token_hex(8)}"

# For string fields, ``from_json`` round-trips decimals through a double: 4100000001.0 becomes 4.100000001E9,
# 1e400 becomes "Infinity" and -0 becomes 0. In the concatenated strings, this matches such a value or a nested
# value that may contain one. A match only matters if the raw message also has a reformattable number.
_SEPARATOR = "\x1f"
_MAYBE_REFORMATTED = r'\x1f(?:(?:-?+\d++\.\d++(?:E-?\d++)?+|0|"-?Infinity")\x1f|[\[{])'
_REFORMATTABLE_NUMBER = r"\d[.eE]|-0(?!\d)"

# Starting at the previous match, group 1 captures everything up to the next -0 or number with a fraction or
# exponent, skipping string literals and other integers. Group 2 captures that number.
_NEXT_DECIMAL = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?+\d++(?![.eE]))*+)'
    r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?=\s*+[,\]}])"
)
_DECIMAL_MARKER = f"{_SENTINEL}:"


def quote_decimals(text: Column) -> Column:
    """Quote JSON numbers with a fraction or exponent as marker-prefixed strings to preserve their formatting."""
    return regexp_replace(text, _NEXT_DECIMAL, f'$1"{_DECIMAL_MARKER}$2"')


def unquote_decimals(text: Column) -> Column:
    """Reverse :func:`quote_decimals` in a JSON string or in a single value parsed from it."""
    return regexp_replace(
        text, rf'\A{_DECIMAL_MARKER}|"{_DECIMAL_MARKER}([-+.\deE]++)"', "$1"
    )


def json_object_reader(
    column: str, schema: StructType, exact_maps: bool = True
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that parses the bytes in ``column`` into two new struct columns, ``typed`` and ``sent``.

    Both are null unless the input is exactly one UTF-8 JSON object. ``typed`` has the fields of ``schema``,
    which may be structs, string maps or any type supported by :func:`read_as`. ``sent`` holds the same fields
    as raw strings and is populated only on the fallback path. Strings keep their original formatting; callers
    that ignore map values can disable ``exact_maps`` for better performance.
    """
    schema = StructType([*schema, StructField(_SENTINEL, LongType())])
    text = try_validate_utf8(col(column).cast("string"))
    string_schema = _to_string_schema(schema)
    typed_parse = _parse_with_sentinel(text, schema)
    parsed = col("_parsed")

    def build_result(typed: Column, raw: Column) -> Column:
        return struct(typed.alias("typed"), raw.alias("sent"))

    lossy_conditions = _lossy_parse_conditions(
        text, get(parsed[_SENTINEL], 0), schema, exact_maps
    )
    needs_fallback = reduce(
        or_, lossy_conditions, parsed[_CORRUPT_RECORD_COLUMN].isNotNull()
    )
    fallback = with_value(
        _parse_raw_values(text, string_schema),
        lambda raw: build_result(_convert_leaves(raw, schema, read_as), raw),
    )
    result = when(needs_fallback, fallback).otherwise(
        build_result(_extract_single_value(parsed), lit(None).cast(string_schema))
    )

    def parse_json(df: DataFrame) -> DataFrame:
        parsed_df = df.withColumn("_parsed", typed_parse).withColumn("_parsed", result)
        # The generator blocks predicate pushdown, which would repeat the parse for each filter.
        return parsed_df.select("*", inline(array(parsed))).drop("_parsed")

    return parse_json


def _parse_with_sentinel(text: Column, schema: StructType) -> Column:
    """Parse ``text`` as the first element of an array, since ``from_json`` otherwise ignores trailing content.

    The sentinel is the array's key and last element, which detects input that closes it early or opens another.
    """
    wrapper_schema = StructType(
        [
            StructField(_SENTINEL, ArrayType(schema)),
            StructField(_CORRUPT_RECORD_COLUMN, StringType()),
        ]
    )
    return from_json(
        concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":1}}]}}')),
        wrapper_schema,
        _STRICT_JSON_OPTIONS,
    )


def _extract_single_value(parsed: Column) -> Column:
    """Return the first element of the parsed array if only the sentinel follows it, otherwise null."""
    values = parsed[_SENTINEL]
    return when(
        (size(values) == 2) & get(values, 1)[_SENTINEL].isNotNull(), get(values, 0)
    )


def _parse_raw_values(text: Column, string_schema: StructType) -> Column:
    """Parse a JSON object with all values as strings in their original formatting.

    Spark returns partial results for both a malformed string and a type mismatch, such as a number in place of
    a struct. Parsing with an empty schema distinguishes them, since only the malformed string fails.
    """

    def null_if_malformed(parsed: Column) -> Column:
        return when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            | _parse_with_sentinel(text, StructType())[_CORRUPT_RECORD_COLUMN].isNull(),
            _extract_single_value(parsed),
        )

    marked_struct = with_value(
        _parse_with_sentinel(quote_decimals(text), string_schema), null_if_malformed
    )
    return with_value(
        marked_struct,
        lambda value: _convert_leaves(
            value, string_schema, lambda leaf, _: unquote_decimals(leaf)
        ),
    )


def _lossy_parse_conditions(
    text: Column, value: Column, schema: StructType, exact_maps: bool
) -> list[Column]:
    """Return conditions indicating that the typed parse may have silently changed a value.

    All strings are checked together, because per-field checks generate code that is slow to compile.
    """
    map_values = (
        map(F.map_values, _fields_of_type(value, schema, MapType)) if exact_maps else ()
    )
    joined_strings = concat_ws(
        _SEPARATOR,
        lit(""),
        *_fields_of_type(value, schema, StringType),
        *map_values,
        lit(""),
    )
    overflows = [
        F.abs(number) == float("inf")
        for number in _fields_of_type(value, schema, DoubleType)
    ]
    return [
        *overflows,
        joined_strings.rlike(_MAYBE_REFORMATTED) & text.rlike(_REFORMATTABLE_NUMBER),
    ]


def _fields_of_type(
    value: Column, data_type: DataType, target_type: type[DataType]
) -> Iterator[Column]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _fields_of_type(value[field.name], field.dataType, target_type)
    elif isinstance(data_type, target_type):
        yield value


def _to_string_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_string_schema(field.dataType))
                for field in data_type
            ]
        )
    return data_type if isinstance(data_type, MapType) else StringType()


def _convert_leaves(
    value: Column, data_type: DataType, convert: Callable[[Column, DataType], Column]
) -> Column:
    """Recursively apply ``convert`` to each string leaf of ``value`` and its corresponding type in ``data_type``."""
    if isinstance(data_type, MapType):
        return transform_values(
            value, lambda _, text: convert(text, data_type.valueType)
        )
    if not isinstance(data_type, StructType):
        return convert(value, data_type)
    fields = [
        _convert_leaves(value[field.name], field.dataType, convert).alias(field.name)
        for field in data_type
    ]
    return when(value.isNotNull(), struct(*fields))
