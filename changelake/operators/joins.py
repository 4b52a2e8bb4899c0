"""Joins that keep partitions balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from changelake.frames import union_all
from changelake.operators.changes import CHANGE_ORDER
from changelake.operators.ordered import OrderedRows, last_non_null
from changelake.scratch import materialize
from changelake.settings import max_splits, rows_per_task


def find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the keys (including null) with too many rows for one task, and the number of ``_salts`` each needs.

    Only the few thousand most frequent keys are returned, which bounds the broadcast size. Any key
    beyond that limit has fewer rows than an average task and is joined without salting.
    """
    row_threshold = rows_per_task(df.sparkSession)
    split_limit = max_splits(df.sparkSession)
    hot_keys = (
        df.groupBy(*join_keys)
        .count()
        .where(col("count") > row_threshold)
        .orderBy(desc("count"), *join_keys)
        .limit(split_limit)
    )
    num_salts = least(ceil(col("count") / row_threshold), lit(split_limit)).cast("int")
    return hot_keys.select(
        struct(*join_keys).alias("_hot_key"), num_salts.alias("_salts")
    )


def salted_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    *join_keys: str,
    how: str = "left",
    counted_in: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``facts`` to a dimension with one row per key, salting hot keys to avoid skew.

    Only the dimension rows of hot keys are replicated. Adaptive query execution cannot handle this skew,
    since it does not split a join whose dimension comes directly from an aggregation; it still broadcasts
    the dimension if it is small enough. When chaining joins, pass the first join's facts as
    ``counted_in`` so that hot key detection does not recompute the earlier joins. The salt is
    hashed from the ``spread_by`` columns, which default to all fact columns.
    """
    hot_keys = broadcast(
        find_hot_keys(facts if counted_in is None else counted_in, join_keys)
    )
    is_hot = struct(*join_keys) == col("_hot_key")
    num_salts = coalesce("_salts", lit(1))
    # Include the partition ID to distribute duplicate rows too. Unlike a random salt, it is stable across task retries.
    row_hash = F.hash(*(spread_by or facts.columns), spark_partition_id())
    salt = when(num_salts == 1, 0).otherwise(pmod(row_hash, num_salts))
    salted_facts = facts.join(hot_keys, is_hot, "left").withColumn("_salt", salt)
    replicated_dim = dimension.join(hot_keys, is_hot, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_dim, [*join_keys, "_salt"], how).drop(
        "_hot_key", "_salts", "_salt"
    )


def as_of_join(
    facts: DataFrame,
    changes: DataFrame,
    join_key: str,
    time_column: str,
    fact_key: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Add to each fact the ``value_columns`` of the row matching ``join_key``, as of the fact's ``time_column``.

    A change at exactly that time is included. The values are null if the row was unknown or deleted then.
    Facts and changes are sorted into one timeline per key and the latest change is forward-filled, so
    the work is linear, whereas a range join would pair every fact with every version.
    """
    state = struct(
        *[when(~col("is_delete"), col(name)).alias(name) for name in value_columns]
    )
    versions = changes.select(join_key, *CHANGE_ORDER, state.alias("_state")).distinct()
    timeline = union_all([facts.withColumn("event_time", col(time_column)), versions])
    # Changes have a null fact key, so they sort before facts with the same timestamp.
    ordered = OrderedRows.by(
        materialize(timeline), [join_key], ["event_time", *fact_key, *CHANGE_ORDER[1:]]
    )
    forward_filled = ordered.annotate(_then=last_non_null(col("_state"))).rows
    return forward_filled.where(col("_state").isNull()).select(
        *facts.columns, "_then.*"
    )
