"""Default SparkSession setup. Jobs also run on any caller-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ROCKSDB_STATE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default encoding, this one has statistics that enable data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column expression costs more than running a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile larger methods, so fall back from whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The stages of one micro-batch overflow the default codegen cache and would be recompiled for every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A week of deduplication keys does not fit in the executor heap, where Spark keeps state by default.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with :data:`DEFAULT_SETTINGS`. ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("changelake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
