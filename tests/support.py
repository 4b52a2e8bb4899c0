"""Shared test data builders and assertion helpers."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from changelake.crosscheck import with_shared_ctes
from changelake.entities import topic_name
from changelake.frames import create_small_dataframe
from changelake.records import RECORD_SCHEMA
from changelake.settings import ROWS_PER_TASK

START = datetime(2024, 1, 1, tzinfo=UTC)

# Force small inputs through the large-data code paths: sliced windows and salted shuffle joins.
LARGE_DATA_SETTINGS = {ROWS_PER_TASK: "8", "spark.sql.autoBroadcastJoinThreshold": "-1"}


class Dataset:
    """A dataset directory with its tables registered as DuckDB views, plus the Spark settings used to read it."""

    def __init__(self, folder: Path, settings: Mapping[str, str] | None = None) -> None:
        self.path = str(folder)
        self.settings = settings or {}
        self._database = duckdb.connect()
        for file in folder.glob("*.parquet"):
            self._database.read_parquet(str(file)).create_view(file.stem)

    def run(self, statement: str) -> pa.Table:
        return self._database.sql(statement).to_arrow_table()

    def query(self, query: str) -> list[tuple]:
        """Run a query that may reference the shared CTEs and return its rows."""
        return collect_rows(self.run(with_shared_ctes(query)))


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return tuple(value.values()) if isinstance(value, dict) else value


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, converting structs to tuples and timestamps to UTC."""
    arrow = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in arrow.columns))
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs have exactly the same rows, including duplicate counts, in any order."""
    actual_counts, expected_counts = (
        Counter(collect_rows(side) if isinstance(side, DataFrame) else side)
        for side in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    extra = sorted(extra, key=repr)
    missing = sorted(missing, key=repr)
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected: {extra[:4]}\n{len(missing)} missing: {missing[:4]}"


def at(minute: float) -> datetime:
    return START + timedelta(minutes=minute)


def message(
    op: str | None, minute: float, after: dict | None = None, before: dict | None = None
) -> dict:
    """Build a CDC envelope for a change made ``minute`` minutes after ``START``."""
    return {
        "before": before,
        "after": after,
        "op": op,
        "ts_ms": int(at(minute).timestamp() * 1000),
    }


def line(order_id: int, item: int = 1, **fields: object) -> dict:
    """Build the CDC row image of an order line."""
    return {"salesorderid": order_id, "lineitem": item, **fields}


def record(
    table: str,
    offset: int,
    value: dict | str | bytes | None,
    arrived: float | None = None,
) -> tuple:
    """Build a Kafka record in partition 0 of a table's topic, by default arriving ``offset`` minutes after ``START``."""
    text = json.dumps(value) if isinstance(value, dict) else value
    payload = text.encode() if isinstance(text, str) else text
    return (
        None,
        payload,
        topic_name(table),
        0,
        offset,
        at(offset if arrived is None else arrived),
        0,
    )


def make_records_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, list(records), RECORD_SCHEMA)


def make_change_log(
    spark: SparkSession, table: str, values: Iterable[dict | str | bytes | None]
) -> DataFrame:
    """Build a DataFrame of one table's records from ``values``, with consecutive offsets."""
    return make_records_df(
        spark, (record(table, offset, value) for offset, value in enumerate(values))
    )


def list_data_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of the rows in ``df`` produced by the largest task of its final stage."""
    with spark_settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = Counter(
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
        )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
