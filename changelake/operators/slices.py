"""Splits hot keys (those with too many rows for one task) into ordered slices at sampled boundaries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from changelake.functions.evaluation import with_pushdown_barrier, with_value
from changelake.settings import max_splits, rows_per_task

_SAMPLES_PER_SLICE = 16
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def _keys_match(left: Column, right: Column, keys: Sequence[str]) -> Column:
    """Return whether ``left`` is non-null and matches ``right`` on all ``keys``, using null-safe equality."""
    return reduce(
        and_, (left[key].eqNullSafe(right[key]) for key in keys), left.isNotNull()
    )


def _key_hash(sort_key: Column, keys: Sequence[str]) -> Column:
    return F.hash(struct(*[sort_key[key] for key in keys]))


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries for splitting hot keys. Their count is capped by :func:`max_splits`, up to sampling error."""

    keys: Sequence[str]
    order: Sequence[str]
    places: Column
    """A sorted, constant array of ``count`` boundary structs: the key columns followed by the order columns."""
    count: int
    key_hashes: Sequence[int]
    """Hashes of the hot keys, used to skip the boundary search for all other keys."""

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        num_tasks: int | None = None,
    ) -> SliceBoundaries | None:
        """Compute boundaries from a bounded-size sample of ``df``, or return None if there are no hot keys."""
        row_count = df.count()
        num_slices = min(
            row_count // rows_per_task(df.sparkSession),
            max_splits(df.sparkSession, num_tasks),
        )
        if num_slices < 2:
            return None
        step = min(_SAMPLES_PER_SLICE, row_count // num_slices)
        sample = df.select(struct(*keys, *order).alias("place")).sample(
            step * num_slices / row_count, seed=0
        )
        sorted_sample = sample.agg(sort_array(collect_list("place")).alias("all"))
        # Use every step-th sample as a boundary, but only if its key spans the entire preceding step.
        boundaries = F.filter(
            "all",
            lambda sort_key, index: (index % step == 0)
            & _keys_match(get("all", index - step), sort_key, keys),
        )
        hashes = transform(boundaries, lambda boundary: _key_hash(boundary, keys))
        boundaries_json, key_hashes = sorted_sample.select(
            to_json(boundaries, _TIMESTAMP_OPTIONS), hashes
        ).first()
        if not key_hashes:
            return None
        boundary_array = from_json(
            lit(boundaries_json),
            ArrayType(sample.schema["place"].dataType),
            _TIMESTAMP_OPTIONS,
        )
        return cls(
            keys, order, boundary_array, len(key_hashes), sorted(set(key_hashes))
        )

    def number(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add a slice ID column that increases in sort order for hot keys. Rows of other keys get -1."""
        sort_key = struct(*self.keys, *self.order)
        boundary_index = col(output_column)
        search = when(
            _key_hash(sort_key, self.keys).isin(self.key_hashes),
            with_value(sort_key, self._count_up_to),
        )
        # The range between two boundaries may contain the end of one hot key and the start of the next.
        slice_id = (
            when(
                _keys_match(get(self.places, boundary_index - 1), sort_key, self.keys),
                2 * boundary_index,
            )
            .when(
                _keys_match(get(self.places, boundary_index), sort_key, self.keys),
                2 * boundary_index + 1,
            )
            .otherwise(-1)
        )
        return (
            df.withColumn(output_column, search)
            .withColumn(output_column, with_pushdown_barrier(boundary_index))
            .withColumn(output_column, slice_id)
        )

    def _count_up_to(self, sort_key: Column) -> Column:
        """Count the boundaries at or before ``sort_key`` using binary search."""

        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(self.places, index + stride - 1) <= sort_key, index + stride
            ).otherwise(index)

        strides = [1 << bit for bit in reversed(range(self.count.bit_length()))]
        return aggregate(lit(strides), lit(0), advance)
