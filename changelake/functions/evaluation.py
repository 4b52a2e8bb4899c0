"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer, get, transform


def with_value(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once regardless of how often it is referenced."""
    return get(transform(array(expr), func), 0)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters reference its result instead of inlining the expression.

    Spark cannot push a predicate on a generator's output below the generator. Only one is allowed per projection.
    """
    return explode_outer(array(expr))
