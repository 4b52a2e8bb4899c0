"""Window functions that stay parallel when the partition key is skewed.

A standard window sends all rows of a key to one task. :class:`OrderedRows` instead splits hot keys into
slices at sampled boundaries, evaluates the window within each slice, and adjusts the result using
one summary row per slice. Sampling only affects the boundaries; results are always exact.
Without hot keys, the query plan is the same as for a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from changelake.operators.slices import SliceBoundaries

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so it can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the function within a single slice."""
    summarize: Callable[[Column], Column]
    """Aggregates a slice into the summary other slices need, given each row's sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-over value from the summaries of other slices with the same key."""
    combine: Callable[[Column, Column], Column]
    """Merges the slice-local value and the carry-over value into the final result."""


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def previous_row(*columns: Column | str) -> SlicedWindowFunction:
    """Return a struct of ``columns`` from the previous row (lag), or null for a key's first row."""
    row = struct(*columns)
    return SlicedWindowFunction(
        within=lag(row).over,
        summarize=lambda sort_key: max_by(row, sort_key),
        carry=lambda summary, window: lag(summary).over(window),
        combine=coalesce,
    )


def next_row(*columns: Column | str) -> SlicedWindowFunction:
    """Return a struct of ``columns`` from the next row (lead), or null for a key's last row."""
    row = struct(*columns)
    return SlicedWindowFunction(
        within=lead(row).over,
        summarize=lambda sort_key: min_by(row, sort_key),
        carry=lambda summary, window: lead(summary).over(window),
        combine=coalesce,
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Sum ``value`` up to and including the current row. ``value`` must not be null."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summarize=lambda _: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda local_sum, carry_over: local_sum + coalesce(carry_over, lit(0)),
    )


def running_count(condition: Column | None = None) -> SlicedWindowFunction:
    """Count rows up to and including the current row, optionally only those matching ``condition``."""
    return running_sum(lit(1) if condition is None else when(condition, 1).otherwise(0))


def preceding_max(value: Column) -> SlicedWindowFunction:
    """Return the maximum ``value`` over all preceding rows."""
    return SlicedWindowFunction(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summarize=lambda _: F.max(value),
        carry=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=greatest,
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Return the last non-null ``value`` up to and including the current row (forward fill)."""
    return SlicedWindowFunction(
        within=lambda window: last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summarize=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=coalesce,
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned by ``keys`` and sorted ascending by ``order``, nulls first."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_sliced: bool
    tasks: int | None = None

    @classmethod
    def by(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        num_tasks: int | None = None,
    ) -> OrderedRows:
        """Build an instance from ``df``, slicing any hot keys. Without keys, all rows form one sequence.

        ``df`` is read more than once, so it should be materialized or cached. Rows that tie on ``order``
        share a slice, so the sort key should be unique within each key. If set, ``num_tasks`` overrides
        the session's number of shuffle partitions for the sort.
        """
        boundaries = SliceBoundaries.find(df, keys, order, num_tasks)
        if boundaries is None:
            return cls(
                df.withColumn(_SLICE_COLUMN, lit(0)),
                keys,
                order,
                is_sliced=False,
                tasks=num_tasks,
            )
        return cls(
            boundaries.number(df, _SLICE_COLUMN),
            keys,
            order,
            is_sliced=True,
            tasks=num_tasks,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE_COLUMN)

    def where(self, condition: Column | str) -> OrderedRows:
        return replace(self, _rows=self._rows.where(condition))

    def annotate(self, **window_funcs: SlicedWindowFunction) -> OrderedRows:
        """Add one column per window function, named after its keyword argument."""
        slice_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            *self.order
        )
        df = self._dealt().withColumns(
            {name: func.within(slice_window) for name, func in window_funcs.items()}
        )
        if self.is_sliced:
            # There are at most two slices per boundary, so the broadcast is bounded regardless of data size.
            df = df.join(broadcast(self._carried(window_funcs)), _SLICE_COLUMN, "left")
            combined = {
                name: func.combine(col(name), col("_carried")[name])
                for name, func in window_funcs.items()
            }
            df = df.withColumns(combined).drop("_carried")
        return replace(self, _rows=df)

    def _dealt(self) -> DataFrame:
        partition_columns = [*self.keys, _SLICE_COLUMN] if self.is_sliced else self.keys
        return (
            self._rows.repartition(self.tasks, *partition_columns)
            if self.tasks and partition_columns
            else self._rows
        )

    def _carried(self, window_funcs: dict[str, SlicedWindowFunction]) -> DataFrame:
        sort_key = struct(*self.order)
        summaries = [
            func.summarize(sort_key).alias(name) for name, func in window_funcs.items()
        ]
        keys = [first(key).alias(key) for key in self.keys]
        slices = (
            self._rows.where(col(_SLICE_COLUMN) >= 0)
            .groupBy(_SLICE_COLUMN)
            .agg(*keys, *summaries)
        )
        key_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carry_overs = [
            func.carry(col(name), key_window).alias(name)
            for name, func in window_funcs.items()
        ]
        return slices.select(_SLICE_COLUMN, struct(*carry_overs).alias("_carried"))
