"""Versioned Parquet tables, where each write commits a new version instead of overwriting data."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, pmod
from pyspark.sql.types import StructType

from changelake.files import Folder, find_last_index, escape_glob_path
from changelake.frames import as_schema, empty_dataframe
from changelake.functions.times import floor_div
from changelake.settings import max_splits, neighbouring_ids

# Streams need the previous version to replay a batch, and readers may still be using it.
STREAM_RETAINED_VERSIONS = 2

_BUCKETING_FILE = "_bucketing.json"
_INDEX_FOLDER = "_versions"
_DATA_FOLDER_PATTERN = re.compile(r"v(\d+)-[0-9a-f]{32}")


class VersionStore:
    """Stores numbered versions of a table, writing each version's new rows to new folders.

    A version is committed by writing a small index file that lists its folders. As this is the last step,
    a job can read one version while writing the next, failed writes are invisible to readers, and a stream
    can use its batch ID as the version to detect a replayed batch.

    ``partition_expr`` computes a row's partition value (letters, digits and hyphens only) and must not change
    over the table's lifetime. If ``keep_versions`` is set, files written by this instance are deleted once
    none of the latest ``keep_versions`` versions references them. Use :func:`find_expired_folders` to find
    those left by earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_expr: Column | None = None,
        partition_column: str = "part",
        keep_versions: int | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = as_schema(schema)
        self._part = (lit(0) if partition_expr is None else partition_expr).cast(
            "string"
        )
        self._part_name = partition_column
        self._keep_versions = keep_versions

    def has(self, version: int) -> bool:
        return self._folder.exists(_index_name(version))

    def latest(self) -> int:
        """Return the latest version number (zero-based), or -1 if nothing has been committed."""
        return find_last_index(self.has)

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``."""
        return [
            partition for (partition,) in df.select(self._part).distinct().collect()
        ]

    def _new_folder(self, version: int) -> str:
        return self._folder.new_subfolder(f"v{version}-")

    def _store_in_parts(self, df: DataFrame, version: int) -> str:
        folder = self._new_folder(version)
        partitioned = df.select(
            *self._schema.names, self._part.alias(self._part_name)
        ).hint("rebalance", self._part_name)
        partitioned.write.partitionBy(self._part_name).mode("append").parquet(
            f"{self._folder.path}/{folder}"
        )
        return folder

    def _parts_in(self, folder: str) -> dict[str, str]:
        return {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in self._folder.names(folder)
            if "=" in name
        }

    def _commit(self, version: int, index: dict[str, str]) -> None:
        oldest_retained = (
            max(version - self._keep_versions + 1, 0) if self._keep_versions else 0
        )
        self._folder.create(
            _index_name(version),
            json.dumps({"folders": index, "oldest_kept": oldest_retained}),
        )
        if oldest_retained:
            for name in set(self._index(oldest_retained - 1).values()) - set(
                self._index(oldest_retained).values()
            ):
                self._folder.discard(name)

    def _load(self, folder_names: Iterable[str]) -> DataFrame:
        paths = [
            escape_glob_path(f"{self._folder.path}/{name}")
            for name in sorted(folder_names)
        ]
        if not paths:
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _index(self, version: int) -> dict[str, str]:
        return _read_index(self._folder, version)["folders"] if version >= 0 else {}


class VersionedTable(VersionStore):
    """A copy-on-write table in which each version fully rewrites the changed partitions."""

    def read(
        self, version: int | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), scanning only the partitions in ``parts`` if given."""
        index = self._index(self.latest() if version is None else version)
        return self._load(
            index.values()
            if parts is None
            else (index[part] for part in parts if part in index)
        )

    def write(
        self, df: DataFrame, version: int, parts: Collection[str] | None = None
    ) -> None:
        """Commit a version that replaces the partitions in ``parts``, or the whole table, with ``df``.

        A listed partition with no rows in ``df`` is dropped.
        """
        index = {} if parts is None else self._index(version - 1)
        for part in parts or ():
            index.pop(part, None)
        if parts is None or parts:
            index |= self._parts_in(self._store_in_parts(df, version))
        self._commit(version, index)


class BucketedVersionStore(VersionStore):
    """A version store bucketed by an ID column.

    Consecutive IDs share a bucket. New and recently updated rows have nearby IDs, so a batch of
    changes touches few buckets. The bucketing config is fixed by the session that first writes the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        id_column: str,
        **options,
    ) -> None:
        stored_config = json.loads(Folder(spark, path).text(_BUCKETING_FILE) or "{}")
        self._bucketing = stored_config or {
            "buckets": max_splits(spark),
            "neighbouring_ids": neighbouring_ids(spark),
        }
        id_range = floor_div(
            coalesce(id_column, lit(0)), self._bucketing["neighbouring_ids"]
        )
        super().__init__(
            spark,
            path,
            schema,
            pmod(id_range, lit(self._bucketing["buckets"])),
            "bucket",
            **options,
        )

    def _commit(self, version: int, index: dict[str, str]) -> None:
        if not self._folder.exists(_BUCKETING_FILE):
            self._folder.create(_BUCKETING_FILE, json.dumps(self._bucketing))
        super()._commit(version, index)


class BucketedTable(BucketedVersionStore, VersionedTable):
    """A versioned table bucketed by an ID column."""


def find_expired_folders(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield the data folders of versioned tables under ``root`` that no retained version references.

    A stream only deletes files from its current run, so each restart leaves some for the lake's owner to clean up.
    """
    folder = Folder(spark, root)
    latest = find_last_index(lambda version: folder.exists(_index_name(version)))
    if latest < 0:
        for name in sorted(folder.names()):
            if "=" not in name and folder.is_folder(name):
                yield from find_expired_folders(spark, f"{folder.path}/{name}")
        return
    retained = range(_read_index(folder, latest)["oldest_kept"], latest + 1)
    referenced = {
        name.partition("/")[0]
        for version in retained
        for name in _read_index(folder, version)["folders"].values()
    }
    for name in sorted(set(folder.names()) - referenced):
        if (match := _DATA_FOLDER_PATTERN.fullmatch(name)) and int(match[1]) <= latest:
            yield f"{folder.path}/{name}"


def _index_name(version: int) -> str:
    return f"{_INDEX_FOLDER}/{version}.json"


def _read_index(folder: Folder, version: int) -> dict:
    text = folder.text(_index_name(version))
    if text is None:
        raise LookupError(f"{folder.path} has no version {version}")
    return json.loads(text)
