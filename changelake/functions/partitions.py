"""Helpers for indexing rows within a Spark partition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import monotonically_increasing_id

# ``monotonically_increasing_id`` stores the partition ID in the upper bits and the row index in the lower 33.
_ROW_INDEX_BITS = 33


def row_index_in_partition() -> Column:
    """Return each row's 0-based index within its partition, without a shuffle or a sort."""
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
