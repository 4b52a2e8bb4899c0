"""File-based tables that any query engine can read."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from posixpath import join
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from changelake.concurrency import run_concurrently
from changelake.files import Folder, escape_glob_path
from changelake.frames import empty_dataframe

# Matches the data files and hidden metadata files that Spark writes alongside partition folders.
_TABLE_FILE_PATTERN = re.compile(r"part-|[_.]")

# Marker file names before and after a staged rewrite is applied. The marker lists the folders to replace.
_PENDING = "_PENDING"
_APPLIED = "_APPLIED"

# Set the split size and file open cost above any real file size, so Spark neither splits nor combines files.
_FILE_PER_TASK_CONF = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"),
    str(1 << 40),
)

_OPEN_FILES_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32


class InterruptedRewriteError(RuntimeError):
    """Raised when an interrupted rewrite has left the table's files incomplete and in need of recovery."""


def _partition_values(folder: str) -> tuple[str, ...]:
    return tuple(unquote(name.partition("=")[2]) for name in folder.split("/"))


def _file_per_task_session(spark: SparkSession) -> SparkSession:
    """Return a session like ``spark`` that reads one whole file per task, so copies preserve the file layout."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _FILE_PER_TASK_CONF
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


@contextmanager
def file_per_folder(session: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers, so a task keeps one file open per partition instead of sorting its rows.

    The setting is session-wide, so concurrent writes must share one ``with`` block.
    """
    previous_value = session.conf.get(_OPEN_FILES_CONF_KEY)
    session.conf.set(_OPEN_FILES_CONF_KEY, int(previous_value) or _MAX_OPEN_FILES)
    try:
        yield
    finally:
        session.conf.set(_OPEN_FILES_CONF_KEY, previous_value)


@dataclass(frozen=True)
class Table:
    """A table stored as a folder of data files. If ``schema`` is set, a missing table reads as empty."""

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"

    def exists(self) -> bool:
        return Folder(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        """Read all rows, using the staged copy while a full table rewrite is being applied."""
        for rewrite_id in self._pending():
            staging = self._staging()
            if staging.text(f"{rewrite_id}/{_PENDING}") == json.dumps([""]):
                return replace(self, path=f"{staging.path}/{rewrite_id}").read()
            self._require_whole()
        reader = self.spark.read.format(self.format)
        if self.schema is None:
            return reader.load(escape_glob_path(self.path))
        if not self.exists():
            return empty_dataframe(self.spark, self.schema)
        return reader.schema(self.schema).load(escape_glob_path(self.path))

    def append(self, df: DataFrame) -> None:
        self._require_whole()
        self._writer(self._own_columns(df)).mode("append").save(self.path)

    def replace(
        self, df: DataFrame, before_commit: Callable[[], None] | None = None
    ) -> DataFrame:
        """Overwrite the table's schema and data, and return the stored rows.

        If the job crashes at any point, a new reader sees all the old rows or all the new ones; see :meth:`rewriting`.
        """
        self.recover()
        new_table = replace(self, schema=df.schema)
        if self.exists():
            with new_table.rewriting(before_commit=before_commit) as staged_table:
                staged_table.append(df)
        else:
            new_table.append(df)
        return new_table.read()

    def write_partition(self, folder: str, df: DataFrame) -> None:
        """Overwrite the folder of one :meth:`partition` directly with ``df``, so retries are idempotent."""
        self._require_whole()
        partition = self.partition(folder)
        partition._overwrite(partition._own_columns(df))

    def partition(self, folder: str) -> Table:
        """Return a partition folder, such as ``topic=orders/era=0``, as a standalone table."""
        fixed = self.partition_by[: folder.count("=")]
        schema = self.schema and StructType(
            [field for field in self.schema if field.name not in fixed]
        )
        return replace(
            self,
            path=f"{self.path}/{folder}",
            schema=schema,
            partition_by=self.partition_by[len(fixed) :],
        )

    def folders(self, column: str, values: Iterable[object]) -> list[str]:
        """List the partition folders where ``column`` has one of ``values``."""
        target_values = set(map(str, values))
        return [
            folder
            for folder in self._folders_down_to(column)
            if _partition_values(folder)[-1] in target_values
        ]

    def folders_of(self, df: DataFrame) -> list[str]:
        """List the leaf partition folders that contain the stored rows in ``df``."""
        target_partitions = {
            tuple(map(str, values))
            for values in df.select(*self.partition_by).distinct().collect()
        }
        leaf_folders = self._folders_down_to(self.partition_by[-1])
        return [
            folder
            for folder in leaf_folders
            if _partition_values(folder) in target_partitions
        ]

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the rows from one or more of the table's partition :meth:`folders`."""
        reader = (
            self.spark.read.format(self.format)
            .schema(self.schema)
            .option("basePath", self.path)
        )
        return reader.load(
            [escape_glob_path(f"{self.path}/{folder}") for folder in folders]
        )

    def rewrite(
        self,
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        folders: Sequence[str] = ("",),
    ) -> None:
        """Overwrite the table, or some of its :meth:`folders`, with ``df``, which may be derived from the table.

        The data is first staged next to the table and passed to ``validate``, which can raise to keep the old
        files. If the job crashes after that, writes fail until :meth:`recover` completes the rewrite from the
        staged copy. Reads also fail if only some folders were staged. Concurrent writes are not supported.
        """
        with self.rewriting(folders) as staged_table:
            staged_table.append(df)
            if validate:
                validate(staged_table.read())

    @contextmanager
    def rewriting(
        self,
        folders: Sequence[str] = ("",),
        before_commit: Callable[[], None] | None = None,
    ) -> Iterator[Table]:
        """Yield an empty staging table whose files replace ``folders`` if the block succeeds.

        A marker file commits the rewrite. ``before_commit`` runs just before it is written and can raise to
        simulate a crash, leaving an uncommitted staged copy that readers and later rewrites ignore.
        """
        self._require_whole()
        for folder in folders:
            self.partition(folder)._require_only_table_files()
        staging = self._staging()
        rewrite_id = staging.new_subfolder()
        try:
            yield replace(self, path=f"{staging.path}/{rewrite_id}")
        except BaseException:
            staging.discard(rewrite_id)
            raise
        if before_commit:
            before_commit()
        staging.create(f"{rewrite_id}/{_PENDING}", json.dumps(folders))
        self._apply(staging, rewrite_id)
        staging.discard(rewrite_id)

    def recover(self) -> None:
        """Complete an interrupted :meth:`rewrite`, if there is one. Its staged copy is left in place."""
        for rewrite_id in self._pending():
            self._apply(self._staging(), rewrite_id)

    def _apply(self, staging: Folder, rewrite_id: str) -> None:
        staged_table = replace(
            self,
            spark=_file_per_task_session(self.spark),
            path=f"{staging.path}/{rewrite_id}",
        )

        def copy_partition(folder: str) -> None:
            self.partition(folder)._overwrite(staged_table.partition(folder).read())

        run_concurrently(
            self.spark,
            copy_partition,
            json.loads(staging.text(f"{rewrite_id}/{_PENDING}")),
        )
        staging.move(f"{rewrite_id}/{_PENDING}", f"{rewrite_id}/{_APPLIED}")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.format).partitionBy(*self.partition_by)

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.schema is None or df.columns == self.schema.names
            else df.select(self.schema.names)
        )

    def _folders_down_to(self, column: str) -> list[str]:
        root, paths = Folder(self.spark, self.path), [""]
        for level in self.partition_by[: self.partition_by.index(column) + 1]:
            paths = [
                join(parent, name)
                for parent in paths
                for name in root.names(parent)
                if name.startswith(level)
            ]
        return paths

    def _overwrite(self, df: DataFrame) -> None:
        self._require_only_table_files()
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save(self.path)

    def _require_only_table_files(self) -> None:
        root = Folder(self.spark, self.path)
        to_visit = [""]
        while to_visit:
            folder = to_visit.pop()
            for name in root.names(folder):
                if _TABLE_FILE_PATTERN.match(name):
                    continue
                if "=" not in name or not root.is_folder(join(folder, name)):
                    raise FileExistsError(
                        f"{self.path} holds {name}, so it is not a table and will not be replaced"
                    )
                to_visit.append(join(folder, name))

    def _staging(self) -> Folder:
        parent, _, name = self.path.rstrip("/").rpartition("/")
        return Folder(self.spark, f"{parent or '.'}/.rewrite-{name}")

    def _pending(self) -> list[str]:
        staging = self._staging()
        return [
            rewrite_id
            for rewrite_id in staging.names()
            if staging.exists(f"{rewrite_id}/{_PENDING}")
        ]

    def _require_whole(self) -> None:
        if self._pending():
            raise InterruptedRewriteError(
                f"A rewrite of {self.path} did not finish; run the same job again"
            )
