"""An append-only output table partitioned by micro-batch, and a state store for cross-batch deduplication."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import LongType, StructField, StructType

from changelake.frames import as_schema
from changelake.functions.times import DAY, subtract_duration, period_no
from changelake.sinks.folded_log import MergeOnReadLog
from changelake.sinks.tables import Table

# Day partitions wrap around after this many days, so outlier timestamps cannot create unbounded partitions.
_DAYS_IN_CYCLE = 512


class OutputJournal:
    """Idempotent sink for stream output. A retried batch overwrites its own partition."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        table_schema = StructType(
            [*as_schema(schema), StructField("batch_id", LongType())]
        )
        self._table = Table(spark, path, table_schema, ("batch_id",))

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and return the stored rows."""
        self._table.write_partition(f"batch_id={batch_id}", df)
        return self._table.partition(f"batch_id={batch_id}").read()

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")


class SeenRowStore(MergeOnReadLog):
    """Persistent deduplication state, partitioned by the day of ``ts_col``. A batch reads only the days it contains.

    If ``horizon`` is set, merging runs evicts rows that are more than that duration behind the latest timestamp.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        ts_col: str,
        horizon: timedelta | None = None,
    ) -> None:
        def evict(df: DataFrame) -> DataFrame:
            return (
                df.where(
                    col(ts_col)
                    >= df.agg(subtract_duration(F.max(ts_col), horizon)).scalar()
                )
                if horizon
                else df
            )

        super().__init__(
            spark,
            path,
            schema,
            pmod(period_no(ts_col, DAY), lit(_DAYS_IN_CYCLE)),
            "day",
            evict,
        )

    def unseen(
        self, df: DataFrame, batch_id: int, lookup_filter: Column | str = "true"
    ) -> DataFrame:
        """Deduplicate ``df`` on the store's columns and drop rows seen in earlier batches.

        Only rows matching ``lookup_filter`` are looked up. It must use those columns and match all rows seen before.
        """
        columns = self._schema.names
        seen_df = self.near(df.where(lookup_filter), batch_id - 1).where(lookup_filter)
        return df.dropDuplicates(columns).join(seen_df, columns, "anti")

    def pass_on(
        self,
        df: DataFrame,
        journal: OutputJournal,
        batch_id: int,
        lookup_filter: Column | str = "true",
        may_recur: Column | str = "true",
    ) -> None:
        """Write the :meth:`unseen` rows to ``journal`` and store those matching ``may_recur``. Idempotent per batch."""
        if not self.has(batch_id):
            written_df = journal.write(
                self.unseen(df, batch_id, lookup_filter), batch_id
            )
            self.append(written_df.where(may_recur), batch_id)
