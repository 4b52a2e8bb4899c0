"""Source database backends, loaded from CSV exports and read by change data capture (CDC)."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from changelake.entities import SOURCE_SCHEMA
from changelake.files import Folder
from changelake.scratch import materialize
from changelake.sinks.tables import Table

# Column types eligible for range-partitioned JDBC reads, in order of preference.
_RANGE_TYPES = (
    ("int", "bigint"),
    ("string",),
    ("decimal", "smallint", "tinyint", "date"),
)


class Database(Protocol):
    """Interface for reading and overwriting tables by name."""

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table's schema and data, creating the table if needed."""

    def read(self, table: str) -> DataFrame:
        """Read all rows of the table."""

    def table_names(self) -> list[str]:
        """Return all table names in sorted order."""


@dataclass(frozen=True)
class FolderDatabase:
    """Source tables stored as Parquet, one subfolder per table."""

    spark: SparkSession
    path: str

    def replace(self, table: str, df: DataFrame) -> None:
        Table(self.spark, f"{self.path}/{table}").replace(df)

    def read(self, table: str) -> DataFrame:
        return Table(self.spark, f"{self.path}/{table}").read()

    def table_names(self) -> list[str]:
        folder = Folder(self.spark, self.path)
        return sorted(
            name
            for name in folder.names()
            if not name.startswith((".", "_")) and folder.is_folder(name)
        )


@dataclass(frozen=True)
class JdbcDatabase:
    """Source tables in a relational database, such as PostgreSQL, that all executors can reach.

    ``options`` are passed through to Spark's JDBC source. ``connections`` limits concurrent connections per table.
    """

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table, materializing ``df`` before the drop. The write is not a single transaction."""
        writer = (
            materialize(df).write.format("jdbc").options(url=self.url, **self.options)
        )
        writer.options(
            dbtable=_quote_identifier(table), numPartitions=self.connections
        ).mode("overwrite").save()

    def read(self, table: str) -> DataFrame:
        """Read the table in parallel, partitioned on the first integer column, or else a string, decimal or date one.

        The database computes ranges with equal row counts, so an outlier id does not skew the partitions.
        """
        name = _quote_identifier(table)
        table_df = self._reader().load(dbtable=name)
        dtypes = {
            _quote_identifier(column): data_type.partition("(")[0]
            for column, data_type in table_df.dtypes
        }
        column = next(
            (
                column
                for group in _RANGE_TYPES
                for column in dtypes
                if dtypes[column] in group
            ),
            None,
        )
        if column is None:
            return table_df
        ntile_expr = f"ntile({self.connections}) over (order by {column})"
        tiled = f"select {column} as id, {ntile_expr} as tile from {name} where {column} is not null"
        starts = (
            self._reader()
            .load(
                query=f"select tile, min(id) as id from ({tiled}) tiled group by tile"
            )
            .collect()
        )
        bounds = list(
            dict.fromkeys(_boundary_literal(start) for _, start in sorted(starts))
        )[1:]
        if not bounds:
            return table_df
        # Each predicate excludes all earlier ranges, so every row is read once however the database sorts the bounds.
        lower_bounds = [f"{column} >= {bound}" for bound in bounds]
        predicates = [
            " and ".join([*lower_bounds[:i], f"{column} < {bound}"])
            for i, bound in enumerate(bounds)
        ]
        predicates = [
            f"{predicates[0]} or {column} is null",
            *predicates[1:],
            " and ".join(lower_bounds),
        ]
        return self.spark.read.jdbc(
            self.url, name, predicates=predicates, properties=dict(self.options)
        )

    def table_names(self) -> list[str]:
        predicate = (
            f"lower(table_schema) = '{SOURCE_SCHEMA}' and table_type = 'BASE TABLE'"
        )
        tables_df = self._reader().load(
            query=f"select table_name from information_schema.tables where {predicate}"
        )
        return sorted(name for (name,) in tables_df.collect())

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(url=self.url, **self.options)


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _boundary_literal(value: int | Decimal | date | str) -> str:
    """Format a range boundary as a SQL literal, truncating text at the first character that could need escaping."""
    if isinstance(value, int | Decimal):
        return str(value)
    return "'" + re.match(r"[\w .,:/@+-]*", str(value))[0] + "'"
