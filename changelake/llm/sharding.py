"""Partition documents into shards of nearly equal byte size using a histogram sort."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    get,
    monotonically_increasing_id,
    octet_length,
    row_number,
    xxhash64,
    zeroifnull,
)

from changelake.llm.execution import unique_column_name
from changelake.llm.splitters import (
    MAX_RANGES,
    string_array_literal,
    find_splitters,
    find_range_index,
    sort_key,
)
from changelake.scratch import materialize

_DOCUMENT_OVERHEAD_BYTES = 16


def document_size() -> Column:
    """Return a document's size in a shard: its UTF-8 text bytes plus 16 bytes for its id and length."""
    return zeroifnull(octet_length("text")).cast("long") + _DOCUMENT_OVERHEAD_BYTES


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.002,
    task_bytes: int = 256 << 20,
) -> DataFrame:
    """Add each document's ``size``, ``shard`` and ``slot`` (its zero-based position within the shard).

    Documents are sorted by text hash, which randomizes their order and keeps duplicates adjacent. Ties are
    broken by id and then input position, so heavily duplicated texts can be split like any other rows. Each
    boundary is within ``tolerance`` times the shard size, or half a document, of its ideal position.

    Every row gets exactly one slot, even with nulls or duplicates; with too few rows some shards are empty.
    Rows are shuffled once, and a large shard is sorted in partitions of about ``task_bytes``. ``docs`` is
    read twice and must return the same rows in the same partitions, as a materialized table does.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    key = sort_key(
        xxhash64("text"), xxhash64("doc_id"), xxhash64(monotonically_increasing_id())
    )
    keys = materialize(docs.select(key.alias("key"), document_size().alias("weight")))
    total_bytes = keys.agg(F.sum("weight")).first()[0] or 0
    partitions_per_shard = max(
        min(ceil(total_bytes / num_shards / task_bytes), MAX_RANGES // num_shards), 1
    )
    splitters = find_splitters(keys, num_shards * partitions_per_shard, tolerance)
    slot_offsets = [
        s.rows_below - splitters[i - i % partitions_per_shard].rows_below
        for i, s in enumerate(splitters)
    ]

    key_col = unique_column_name(docs, "_key")
    partition_col = unique_column_name(docs, "_part")
    partition_id = col(partition_col)
    keyed_docs = docs.withColumn(key_col, key)
    keyed_docs = keyed_docs.withColumn(
        partition_col, find_range_index(col(key_col), [s.key for s in splitters])
    )
    row_index = row_number().over(Window.partitionBy(partition_id).orderBy(key_col)) - 1
    columns = {
        "size": document_size(),
        "shard": floor(partition_id / partitions_per_shard).cast("int"),
        "slot": get(string_array_literal(slot_offsets), partition_id).cast("long")
        + row_index,
    }
    return (
        keyed_docs.repartitionById(num_shards * partitions_per_shard, partition_id)
        .withColumns(columns)
        .drop(key_col, partition_col)
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the result of :func:`shard_documents` to a new directory as Parquet, partitioned by shard."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
