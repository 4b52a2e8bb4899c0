"""Histogram sort: find keys that partition a table into ranges of equal weight (Kale and Krishnan, 1993).

Each pass computes the exact weight between probe keys, using partial aggregation before the shuffle.
Intervals that still contain a target boundary are probed more finely in the next pass. The rows
themselves are shuffled only once, when the caller repartitions them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    get,
    lit,
    lpad,
    split,
    when,
    zeroifnull,
)

from changelake.functions.evaluation import with_value

# Each pass embeds its probes in the query plan as a literal, so both probe and range counts are capped.
MAX_RANGES = 16_384
_PROBES_PER_PASS = 4 * MAX_RANGES
_PROBES_PER_CUT = 64

_MIN_LONG = -(1 << 63)
_KEY_UPPER_BOUND = "G"


@dataclass(frozen=True)
class Splitter:
    """A range's inclusive lower bound ``key``, with the exact weight and count of the rows below it."""

    key: str
    weight_below: int
    rows_below: int


def sort_key(*columns: Column) -> Column:
    """Encode integer columns as one fixed-width, order-preserving hexadecimal key, with nulls first."""
    unsigned = [
        zeroifnull(column.cast("long").bitwiseXOR(lit(_MIN_LONG))) for column in columns
    ]
    return concat(*[lpad(F.hex(column), 16, "0") for column in unsigned])


def string_array_literal(values: Sequence[object]) -> Column:
    """Build a string array literal. Unlike ``lit``, this sends any number of values to the JVM in one call."""
    return split(lit(",".join(map(str, values))), ",")


def find_range_index(key: Column, lower_bounds: Sequence[str]) -> Column:
    """Return the index of the last range whose lower bound is at most ``key``, using binary search."""
    bounds_array = string_array_literal(lower_bounds)
    steps = lit([1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))])

    def binary_search(key: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(get(bounds_array, index + step) <= key, index + step).otherwise(
                index
            )

        return aggregate(steps, lit(0), advance)

    return with_value(key, binary_search)


def find_splitters(df: DataFrame, num_ranges: int, tolerance: float) -> list[Splitter]:
    """Find each range's lower bound in a materialized ``df`` with a :func:`sort_key` ``key`` and positive ``weight``.

    Each boundary deviates from its ideal position by at most ``tolerance`` times the weight of a range, or
    else by at most half the weight of one key. With too few keys, some ranges are empty.
    """
    probes_per_cut = max(min(_PROBES_PER_CUT, _PROBES_PER_PASS // num_ranges), 2)
    probes = {""}
    while True:
        bins = _build_histogram(df, sorted(probes))
        cum_weights = list(accumulate((row.weight for row in bins), initial=0))
        cum_counts = list(accumulate((row.rows for row in bins), initial=0))
        edges = [*(row.least for row in bins), _KEY_UPPER_BOUND]

        splitters = [Splitter("", 0, 0)]
        probes = {""}
        bins_to_refine = Counter()
        for cut in range(1, num_ranges):
            target = cum_weights[-1] * cut / num_ranges
            bin_index = bisect_right(cum_weights, target) - 1
            nearest = min(
                range(bin_index, min(bin_index + 2, len(edges))),
                key=lambda i: abs(cum_weights[i] - target),
            )
            splitters.append(
                Splitter(edges[nearest], cum_weights[nearest], cum_counts[nearest])
            )
            probes.update(edges[bin_index : bin_index + 2])
            within_tolerance = (
                abs(cum_weights[nearest] - target)
                <= tolerance * cum_weights[-1] / num_ranges
            )
            if (
                not within_tolerance
                and bins[bin_index].least != bins[bin_index].greatest
            ):
                bins_to_refine[bin_index] += 1
        if not bins_to_refine:
            return splitters
        for i, num_cuts in bins_to_refine.items():
            probes.update(
                _evenly_spaced_keys(
                    bins[i].least, bins[i].greatest, num_cuts * probes_per_cut
                )
            )


def _build_histogram(df: DataFrame, probes: list[str]) -> list:
    """Return the non-empty bins between the probes. Their min and max keys let the search skip empty key space."""
    bins = df.groupBy(find_range_index(col("key"), probes).alias("bin")).agg(
        F.sum("weight").alias("weight"),
        F.count("*").alias("rows"),
        F.min("key").alias("least"),
        F.max("key").alias("greatest"),
    )
    return sorted(bins.collect())


def _evenly_spaced_keys(min_key: str, max_key: str, count: int) -> set[str]:
    low, high = int(min_key, 16), int(max_key, 16)
    return {
        f"{low + (high - low) * step // count:0{len(min_key)}X}"
        for step in range(1, count + 1)
    }
