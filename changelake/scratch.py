"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from changelake.files import Folder, escape_glob_path

# Stack of folders for the active `scratch_scope` blocks, innermost last.
_scopes: list[str] = []


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session, where all executors share one disk, may leave the setting unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_folder().name


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="changelake-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    parent = _scopes[-1] if _scopes else f"{get_shared_folder(spark)}/changelake"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a new folder and delete it on exit.

    DataFrames created in the block may depend on those results, so consume them before it exits.
    """
    parent = Folder(spark, f"{get_shared_folder(spark)}/changelake")
    name = parent.new_subfolder("run-")
    _scopes.append(f"{parent.path}/{name}")
    try:
        yield
    finally:
        _scopes.pop()
        parent.discard(name)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back to truncate their lineage.

    Unlike a checkpoint, the result is columnar and has a known size, so counting or sampling it is
    cheap and Spark can tell whether it is small enough to broadcast.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob_path(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory and on disk for the duration of the block, preserving their lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
