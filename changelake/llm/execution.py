"""Run vectorised UDFs over texts in size-bounded chunks, and join the results back to the documents."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    zeroifnull,
)

import changelake
from changelake.files import Folder
from changelake.operators.joins import salted_lookup_join
from changelake.scratch import get_shared_folder

# Config key for the maximum size of a broadcast table in bytes. It affects query plans, never results.
BROADCAST_BYTES_KEY = "spark.changelake.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 16 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHUNK_BYTES = 1 << 20

# IDs of the Spark applications whose executors have already received this package.
_shipped: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and limit Arrow batches to 8 MB, unless a limit is already set."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors as a zip file, so it does not need to be installed there."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = Path(changelake.__file__).resolve().parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in sorted(root.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, f"{get_shared_folder(spark)}/changelake")
    archive_path = f"{folder.new_subfolder('package-')}/changelake-modules.zip"
    folder.create(archive_path, archive.getvalue())
    context.addPyFile(f"{folder.path}/{archive_path}")
    _shipped.add(context.applicationId)


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices of about ``target_size``.

    A slice may exceed the target by less than the size of its last item. Empty input yields one empty slice.
    """
    start_offsets = np.cumsum(sizes) - sizes
    boundaries = np.flatnonzero(np.diff(start_offsets // target_size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def utf8_text() -> Column:
    """Return the ``text`` column as valid UTF-8 bytes, treating null as empty."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).cast("binary")


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], dict],
    schema: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF and return a struct column with ``schema``.

    ``func`` receives complete UTF-8 texts of similar length, about ``chunk_bytes`` at a time, with nulls
    replaced by empty texts. It returns a dict of arrays keyed by field name. Its memory usage scales with
    the longest text rather than the partition size.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        order = np.argsort(sizes, kind="stable")
        # Add a per-row overhead, because fixed-size results dominate memory usage for short texts.
        results = (
            func(texts.take(order[chunk]))
            for chunk in chunk_slices(sizes[order] + 256, chunk_bytes)
        )
        structs = [pa.record_batch(result).to_struct_array() for result in results]
        return pa.concat_arrays(structs).take(np.argsort(order))

    prepare_workers(spark)
    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return arrow_udf(apply_in_chunks, schema).asNondeterministic()(utf8_text())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a top-level column."""
    name = unique_column_name(df, "_fields")
    struct_df = df.withColumn(name, struct)
    return struct_df.withColumns(
        {field: col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame of scalars and scalar arrays fits within the broadcast threshold."""
    sizes = [
        octet_length(name)
        for name, data_type in df.dtypes
        if data_type in ("string", "binary")
    ]
    sizes += [
        8 * array_size(name)
        for name, data_type in df.dtypes
        if data_type.startswith("array")
    ]
    # The 16-byte separator accounts for each string's padding and header.
    string_array_columns = [
        name for name, data_type in df.dtypes if data_type == "array<string>"
    ]
    sizes += [octet_length(array_join(name, " " * 16)) for name in string_array_columns]
    row_bytes = sum(map(zeroifnull, sizes), lit(16 + 8 * len(df.columns)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_threshold(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small, so joins do not shuffle document texts."""
    return broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup table with unique keys, broadcasting it if small and salting hot keys otherwise."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_lookup_join(df, lookup_df, *join_keys, how=how)


def with_lookup_struct(
    df: DataFrame, name: str, lookup_df: DataFrame, join_key: Column, spread_by: Column
) -> DataFrame:
    """Add the matching row of the materialized ``lookup_df`` as the struct column ``name``, or null if unmatched.

    ``join_key`` is matched against the first column of ``lookup_df``. Unlike in :func:`join_lookup`, ``df``
    may have columns of any name and type. If the lookup table is too large to broadcast, hot keys are
    salted by ``spread_by`` to distribute their rows across tasks.
    """
    entries = lookup_df.select(F.struct("*").alias(name))
    entry_key = col(name)[lookup_df.columns[0]]
    if fits_broadcast(lookup_df):
        return df.join(broadcast(entries), join_key == entry_key, "left")
    aliases = [f"column_{i}" for i in range(len(df.columns))]
    keyed_df = df.select("*", join_key, spread_by).toDF(*aliases, "key", "spread")
    entries = entries.select(entry_key, name).toDF("key", "entry")
    return (
        salted_lookup_join(keyed_df, entries, "key", spread_by=["spread"])
        .select(*aliases, "entry")
        .toDF(*df.columns, name)
    )
