"""Fault injection for source table reloads: simulate two failure modes and report what readers see."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, count_if, greatest, lit, struct

from changelake.concurrency import run_concurrently
from changelake.frames import create_small_dataframe, union_all
from changelake.functions.values import total
from changelake.jobs import job
from changelake.operators.capture import normalize_floats
from changelake.scratch import new_scratch_path
from changelake.sinks.tables import Table
from changelake.sources.datasets import read_dump

_INJECTED_FAULT_MESSAGE = "The drill broke this reload"
_REPORT_DDL = """attempt_no int, table_name string, outcome string,
    row_count bigint, rows_not_in_prior bigint, rows_not_in_src bigint"""

log = logging.getLogger(__name__)


def count_extra_rows(df: DataFrame, *dumps: DataFrame) -> tuple[int, ...]:
    """Return the row count of ``df``, then the number of its rows missing from each dump, in one query.

    Duplicates count as in ``EXCEPT ALL``: a row that appears three times in ``df`` and once in a dump
    counts as two extra rows.
    """
    tagged_df = union_all(
        normalize_floats(side_df).select(
            struct(*df.columns).alias("row"), lit(index).alias("side")
        )
        for index, side_df in enumerate((df, *dumps))
    )
    count_columns = [f"side_{index}" for index in range(1 + len(dumps))]
    counts = tagged_df.groupBy("row").agg(
        *[
            count_if(col("side") == index).alias(name)
            for index, name in enumerate(count_columns)
        ]
    )
    row_count, *dump_counts = map(col, count_columns)
    return tuple(
        counts.agg(
            total(row_count),
            *[total(greatest(row_count - count, lit(0))) for count in dump_counts],
        ).first()
    )


def _with_failing_task(df: DataFrame) -> DataFrame:
    """Return ``df`` with an extra partition whose task fails during the write."""
    failing_df = df.sparkSession.range(1, numPartitions=1).where(
        assert_true(col("id") < 0, _INJECTED_FAULT_MESSAGE).isNull()
    )
    return union_all([df, failing_df.select()])


def _raise_injected_fault() -> None:
    raise RuntimeError(_INJECTED_FAULT_MESSAGE)


def _run_attempt(table_name: str, attempt: Callable[[], object]) -> str:
    """Run one reload attempt and return its outcome. Injected faults are logged; other errors are re-raised."""
    try:
        attempt()
    except Exception as error:
        if _INJECTED_FAULT_MESSAGE not in str(error):
            raise
        log.error("Reloading %s failed: %s", table_name, str(error).partition("\n")[0])
        return "kept"
    return "replaced"


@job
def staged_table_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload each source table three times: with a write failure, with a pre-commit failure, and successfully."""
    old_dump = read_dump(spark, data_dir, "prior")
    new_dump = read_dump(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "source")

    def run_reload_scenarios(name: str) -> list[tuple]:
        table = Table(spark, f"{scratch_dir}/{name}")
        report = []
        table.replace(old_dump[name])
        attempts = (
            lambda: table.replace(_with_failing_task(new_dump[name])),
            lambda: table.replace(new_dump[name], before_commit=_raise_injected_fault),
            lambda: table.replace(new_dump[name]),
        )
        for attempt_no, attempt in enumerate(attempts, 1):
            outcome = _run_attempt(name, attempt)
            report.append(
                (
                    attempt_no,
                    name,
                    outcome,
                    *count_extra_rows(table.read(), old_dump[name], new_dump[name]),
                )
            )
        return report

    return create_small_dataframe(
        spark,
        [
            row
            for report in run_concurrently(spark, run_reload_scenarios, new_dump)
            for row in report
        ],
        _REPORT_DDL,
    )
