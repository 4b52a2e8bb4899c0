"""Write a corpus as compact binary files of token ids, and read them back.

Ids are replaced by their frequency rank in the corpus, most frequent first, so that most take a single
byte in the :mod:`changelake.llm.varbyte` encoding. A corpus directory contains:

- ``ranking.u32``: the token id of each rank.
- ``*.tokens``: a header, an index entry per document, all control bytes, then all data bytes. Each
  document is padded to whole control bytes, so it can be decoded independently.
- ``manifest``: a Parquet table listing the token files. It is written last; any unlisted file is an
  orphan from a failed task.

All numbers are little-endian.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from changelake.files import Folder, escape_glob_path
from changelake.llm import varbyte
from changelake.llm.execution import (
    chunk_slices,
    apply_text_udf,
    prepare_workers,
    expand_struct,
)
from changelake.llm.splitters import (
    MAX_RANGES,
    find_splitters,
    find_range_index,
    sort_key,
)
from changelake.llm.tokenizing import Encoder, shared_encoder
from changelake.llm.words import (
    binary_array,
    binary_buffers,
    counts_to_offsets,
    concat_ranges,
)
from changelake.scratch import materialize

_MAGIC = b"TOKENS01"
_HEADER_DTYPE = np.dtype([("magic", "S8"), ("start", "<i8"), ("documents", "<i8")])
_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("data_bytes", "<u4")]
)

_TEXT_BYTES_PER_CHUNK = 2 << 20
_TOKENS_PER_CHUNK = 1 << 17


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    tokens_per_task: int = 1 << 24,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write a new corpus to ``path`` and return its manifest.

    Documents are sorted by ascending ``doc_id``, nulls first. Each row is a separate document, and rows
    with the same id are ordered by content hash. A null or empty text is encoded as just ``end_id``.
    ``path`` must be on a file system accessible to both Spark and PyArrow.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    if any(folder.names()):
        raise FileExistsError(f"{path} is not empty")
    definition = Path(tokenizer_path).read_text("utf-8")
    vocabulary_size = max(Encoder(definition).size, end_id + 1)
    id_type = np.min_scalar_type(vocabulary_size - 1).newbyteorder("<")

    tokenize = partial(
        _tokenize, spark.sparkContext.broadcast(definition), end_id, id_type
    )
    tokens = apply_text_udf(
        spark, tokenize, "n_tokens long, ids binary", _TEXT_BYTES_PER_CHUNK
    )
    tokens = expand_struct(
        docs.select(col("doc_id").cast("long"), "text"), tokens
    ).drop("text")
    # Include the row position in the key so that heavily duplicated rows can be split across partitions.
    key = sort_key(col("doc_id"), xxhash64("ids"), monotonically_increasing_id())
    tokens = materialize(tokens.withColumn("key", key), "zstd")
    counts = _count_token_frequencies(tokens, id_type, vocabulary_size)
    ranking = np.argsort(-counts, kind="stable").astype("<u4")
    folder.create("ranking.u32", ranking.tobytes())

    num_partitions = min(1 + int(counts.sum()) // tokens_per_task, MAX_RANGES)
    splitters = find_splitters(
        tokens.select("key", col("n_tokens").alias("weight")),
        num_partitions,
        tolerance=0.1,
    )
    pack = partial(_pack_tokens, np.argsort(ranking).astype("<u4"), id_type)
    packed = tokens.mapInArrow(
        pack, "doc_id long, n_tokens long, key string, control binary, data binary"
    )
    packed = packed.withColumn(
        "part", find_range_index(col("key"), [s.key for s in splitters])
    )
    sorted_df = packed.repartitionById(num_partitions, "part").sortWithinPartitions(
        "key"
    )
    write = partial(_write_files, folder.uri, [s.weight_below for s in splitters])
    sorted_df.mapInArrow(write, "file string, start long, n_tokens long").write.parquet(
        f"{folder.path}/manifest"
    )
    return _read_manifest(spark, folder)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus as one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` holds unsigned 32-bit integers.
    """
    prepare_workers(spark)
    folder = Folder(spark, path)
    files = _read_manifest(spark, folder).select("file")
    uri = folder.uri

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["file"].to_pylist():
                yield from read_token_file(uri, name)

    repartitioned = files.repartition(min(1 + files.count(), MAX_RANGES), "file")
    return repartitioned.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_file(corpus_uri: str, name: str) -> Iterator[pa.RecordBatch]:
    """Yield one file's documents with the :func:`read_tokens` schema. A data loader can call this without Spark."""
    ranking = _read_bytes(corpus_uri, "ranking.u32").view("<u4")
    content = _read_bytes(corpus_uri, name)
    if content[: len(_MAGIC)].tobytes() != _MAGIC:
        raise ValueError(f"{name} is not a token file")
    header = np.frombuffer(content, _HEADER_DTYPE, 1)[0]
    index = np.frombuffer(
        content, _ENTRY_DTYPE, header["documents"], _HEADER_DTYPE.itemsize
    )
    counts = index["n_tokens"].astype(np.int64)
    starts = header["start"] + counts_to_offsets(counts)
    control_offsets = (
        _HEADER_DTYPE.itemsize + index.nbytes + counts_to_offsets(_group_counts(counts))
    )
    data_offsets = control_offsets[-1] + counts_to_offsets(
        index["data_bytes"].astype(np.int64)
    )
    if data_offsets[-1] != len(content):
        raise ValueError(
            f"{name} has {len(content)} bytes instead of {data_offsets[-1]}"
        )

    for chunk in chunk_slices(counts, _TOKENS_PER_CHUNK):
        control, data = (
            content[offsets[chunk.start] : offsets[chunk.stop]]
            for offsets in (control_offsets, data_offsets)
        )
        padded_counts = varbyte.GROUP_SIZE * _group_counts(counts[chunk])
        pad_indices = concat_ranges(
            counts_to_offsets(padded_counts)[:-1] + counts[chunk],
            padded_counts - counts[chunk],
        )
        ids = ranking.take(np.delete(varbyte.decode(control, data), pad_indices))
        doc_ids = pa.array(index["doc_id"][chunk].copy(), mask=~index["has_id"][chunk])
        columns = [
            doc_ids,
            starts[chunk],
            counts[chunk],
            binary_array(ids, counts_to_offsets(counts[chunk])),
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])


def _read_manifest(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.parquet(escape_glob_path(f"{folder.path}/manifest"))


def _read_bytes(uri: str, name: str) -> np.ndarray:
    file_system, folder = FileSystem.from_uri(uri)
    with file_system.open_input_file(f"{folder}/{name}") as file:
        return np.frombuffer(file.read(), np.uint8)


def _group_counts(counts: np.ndarray) -> np.ndarray:
    return -(-counts // varbyte.GROUP_SIZE)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["n_tokens"].to_numpy(), _TOKENS_PER_CHUNK)
    )


def _tokenize(
    definition: Broadcast, end_id: int, id_type: np.dtype, texts: pa.Array
) -> dict:
    ids, offsets = shared_encoder(definition.value).encode(texts)
    offsets_with_eos = offsets + np.arange(len(offsets))
    ids_with_eos = np.insert(ids.astype(id_type), offsets[1:], end_id)
    return {
        "n_tokens": np.diff(offsets_with_eos),
        "ids": binary_array(ids_with_eos, offsets_with_eos),
    }


def _count_token_frequencies(
    tokens: DataFrame, id_type: np.dtype, vocabulary_size: int
) -> np.ndarray:
    """Count the occurrences of each token id in the corpus. Each task emits one partial count per id it sees."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in _split_batches(batches):
            counts += np.bincount(
                binary_buffers(batch["ids"])[0].view(id_type), minlength=vocabulary_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokens.select("n_tokens", "ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _pack_tokens(
    ranks: np.ndarray, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        counts = batch["n_tokens"].to_numpy()
        ids = binary_buffers(batch["ids"])[0].view(id_type)
        padded_ranks = np.insert(
            ranks.take(ids),
            np.repeat(np.cumsum(counts), -counts % varbyte.GROUP_SIZE),
            0,
        )
        control, data = varbyte.encode(padded_ranks)
        control_offsets = counts_to_offsets(_group_counts(counts))
        data_offsets = counts_to_offsets(varbyte.data_bytes(control))[control_offsets]
        packed = batch.drop_columns("ids").append_column(
            "control", binary_array(control, control_offsets)
        )
        yield packed.append_column("data", binary_array(data, data_offsets))


def _write_files(
    uri: str, part_starts: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each batch of a partition to a file. File names are unique, so task retries never collide."""
    file_system, folder = FileSystem.from_uri(uri)
    tokens_written = 0
    for batch in batches:
        (control, _), (data, data_offsets) = binary_buffers(
            batch["control"]
        ), binary_buffers(batch["data"])
        index = np.zeros(len(batch), _ENTRY_DTYPE)
        index["doc_id"], index["has_id"] = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_valid(),
        )
        index["n_tokens"], index["data_bytes"] = batch["n_tokens"], np.diff(
            data_offsets
        )
        start = part_starts[batch["part"][0].as_py()] + tokens_written
        num_tokens = int(index["n_tokens"].sum())
        name = f"{start:016d}-{uuid.uuid4().hex}.tokens"
        with file_system.open_output_stream(f"{folder}/{name}") as file:
            for section in (
                np.array([(_MAGIC, start, len(batch))], _HEADER_DTYPE),
                index,
                control,
                data,
            ):
                file.write(section.view(np.uint8))
        tokens_written += num_tokens
        yield pa.record_batch(
            {"file": [name], "start": [start], "n_tokens": [num_tokens]}
        )
