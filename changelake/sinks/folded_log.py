"""Merge-on-read tables, where each micro-batch appends its changes instead of rewriting the table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from changelake.frames import as_schema
from changelake.sinks.versions import (
    STREAM_RETAINED_VERSIONS,
    BucketedVersionStore,
    VersionStore,
)

# Number of delta runs appended between compactions.
FOLD_EVERY = 8

_FRESH, _FOLDED = "fresh-", "folded-"


class MergeOnReadLog(VersionStore):
    """Log-structured table where each version appends one delta run and reads merge all runs with ``fold``.

    ``fold`` must give the same result when part of its input is already merged. Delta runs are periodically
    compacted into one partitioned run, so that a lookup opens few files. Compaction is size-tiered: an older
    run is included only if it is no larger than the newer ones combined, which keeps both the number of
    rewrites per row and the number of runs logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        part: Column | None = None,
        part_name: str = "part",
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        super().__init__(spark, path, schema, part, part_name, STREAM_RETAINED_VERSIONS)
        self._fold = fold

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Append ``df`` as ``version`` unless that version exists, and return the version's stored rows."""
        if not self.has(version):
            runs = self._folded_if_due(version)
            folder = self._new_folder(version)
            rebalanced_df = df.select(self._schema.names).hint("rebalance")
            rebalanced_df.write.mode("append").parquet(f"{self._folder.path}/{folder}")
            self._commit(version, {**runs, f"{_FRESH}{version}": folder})
        return self.added(version)

    def added(self, version: int) -> DataFrame:
        """Return the rows appended by ``version``."""
        return self._load([self._index(version)[f"{_FRESH}{version}"]])

    def read(self, version: int | None = None) -> DataFrame:
        """Read the merged table as of ``version``, which defaults to the latest."""
        return self._fold(
            self._load(
                self._index(self.latest() if version is None else version).values()
            )
        )

    def near(self, df: DataFrame, version: int) -> DataFrame:
        """Read the unmerged rows as of ``version``, pruned to the partitions that ``df`` maps to."""
        runs = self._index(version)
        partitions = set(self.parts_of(df) if runs else ())
        folders = []
        for run, folder in runs.items():
            if run.startswith(_FRESH):
                folders.append(folder)
            else:
                folders += [
                    name
                    for partition, name in self._parts_in(folder).items()
                    if partition in partitions
                ]
        return self._load(folders).where(self._part.isin(partitions))

    def about(self, df: DataFrame, key: Sequence[str], version: int) -> DataFrame:
        """Look up the keys in ``df`` as of ``version``, including nulls. The key must determine the partition."""
        keys_df = df.select([col(name).alias(f"_{name}") for name in key])
        join_condition = [col(name).eqNullSafe(col(f"_{name}")) for name in key]
        return self._fold(
            self.near(df, version).join(keys_df.distinct(), join_condition, "semi")
        )

    def effect(self, key: Sequence[str], version: int) -> tuple[DataFrame, DataFrame]:
        """Return the merged rows before and after ``version`` for the keys it affected."""
        added_df = self.added(version)
        before_df = self.about(added_df, key, version - 1)
        return before_df, self._fold(before_df.unionByName(added_df))

    def _folded_if_due(self, version: int) -> dict[str, str]:
        """Run compaction if it is due and return the runs that ``version`` builds on, oldest first."""
        runs = self._index(version - 1)
        delta_runs = [run for run in runs if run.startswith(_FRESH)]
        if len(delta_runs) < FOLD_EVERY:
            return runs
        folders = [runs.pop(run) for run in delta_runs]
        while runs and self._folder.size(list(runs.values())[-1]) <= sum(
            map(self._folder.size, folders)
        ):
            folders.append(runs.popitem()[1])
        return {
            **runs,
            f"{_FOLDED}{version}": self._store_in_parts(
                self._fold(self._load(folders)), version
            ),
        }


class BucketedLog(BucketedVersionStore, MergeOnReadLog):
    """A merge-on-read log bucketed by an id column."""


class RetractableTable:
    """A set of rows where a later version can retract a row by appending it again with a negative weight."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, id_column: str
    ) -> None:
        self._columns = as_schema(schema).names
        self._id_column = id_column
        weighted_schema = StructType(
            [*as_schema(schema), StructField("weight", LongType())]
        )
        self._log = BucketedLog(spark, path, weighted_schema, id_column, fold=self._net)

    def has(self, version: int) -> bool:
        return self._log.has(version)

    def read(self) -> DataFrame:
        return self._log.read().drop("weight")

    def about(self, df: DataFrame, version: int) -> DataFrame:
        """Return the rows as of ``version`` whose id appears in ``df``."""
        return self._log.about(df, [self._id_column], version).drop("weight")

    def correct(self, old: DataFrame, new: DataFrame, version: int) -> None:
        """Append a version that retracts the stored rows ``old`` and adds ``new``. Only net changes are written."""
        weighted_dfs = [
            df.select(*self._columns, lit(sign).alias("weight"))
            for df, sign in ((old, -1), (new, 1))
        ]
        self._log.append(self._net(weighted_dfs[0].union(weighted_dfs[1])), version)

    def _net(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(self._columns)
            .agg(F.sum("weight").alias("weight"))
            .where("weight != 0")
        )
