"""Operators that split hot keys match the results of plain windows and joins while avoiding task skew."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, lag, last, lead, struct

from changelake.entities import PRODUCT
from changelake.frames import create_small_dataframe
from changelake.operators.changes import get_current_state
from changelake.operators.joins import salted_lookup_join
from changelake.operators.ordered import (
    OrderedRows,
    last_non_null,
    preceding_max,
    next_row,
    previous_row,
    running_count,
)
from changelake.records import RECORD_METADATA_DDL
from changelake.scratch import materialize
from changelake.sinks.journal import SeenRowStore
from tests.support import (
    assert_same_rows,
    at,
    get_final_plan,
    largest_task_share,
    message,
    record,
    make_records_df,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which about half of the rows share one hot key and a sixth have a null key."""
    rng = Random(0)
    keys = ["hot"] * 60 + [None] * 20 + [f"key {number}" for number in range(40)]
    timestamps = [None] * 50 + [at(step / 7) for step in range(50)]
    rows = [
        (rng.choice(keys), rng.choice(timestamps), n, rng.choice([None] * 9 + [n % 97]))
        for n in range(4000)
    ]
    return materialize(
        create_small_dataframe(
            spark, rows, "key string, time timestamp, id bigint, value int"
        ).repartition(8)
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_skew_aware_windows_match_plain_windows(skewed, keys):
    window = Window.partitionBy(*keys).orderBy("time", "id")
    value = col("value")
    expected = skewed.select(
        "*",
        lag(struct(value)).over(window),
        lead(struct(value)).over(window),
        count(value).over(window),
        F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        last(value, ignorenulls=True).over(window),
    )

    ordered = OrderedRows.by(skewed, keys, ["time", "id"]).annotate(
        before=previous_row("value"),
        after=next_row("value"),
        count=running_count(value.isNotNull()),
        highest=preceding_max(value),
        known=last_non_null(value),
    )

    assert_same_rows(ordered.rows, expected)
    assert largest_task_share(expected) > 0.5
    assert largest_task_share(ordered.rows) < 0.3


def test_previous_row_skips_slices_emptied_by_filter(skewed):
    selective_filter = col("id") % 400 == 0
    expected_lag = lag(struct("id")).over(Window.partitionBy("key").orderBy("id"))

    ordered = (
        OrderedRows.by(skewed, ["key"], ["id"])
        .where(selective_filter)
        .annotate(earlier=previous_row("id"))
    )

    assert_same_rows(
        ordered.rows, skewed.where(selective_filter).select("*", expected_lag)
    )


@pytest.mark.parametrize("how", ["left", "inner", "anti"])
def test_salted_join_matches_plain_join(skewed, how):
    dim_df = skewed.where("key is null or key < 'key 3'").groupBy("key").count()

    assert_same_rows(
        salted_lookup_join(skewed, dim_df, "key", how=how),
        skewed.join(dim_df, "key", how),
    )


@pytest.mark.parametrize("input_partitions", [1, 8])
def test_salted_join_distributes_hot_key_across_tasks(skewed, input_partitions):
    fact_df = skewed.repartition(input_partitions, "id")
    dim_df = skewed.groupBy("key").count()

    assert largest_task_share(fact_df.join(dim_df, "key", "left")) > 0.5
    assert largest_task_share(salted_lookup_join(fact_df, dim_df, "key")) < 0.3


def test_salted_join_distributes_facts_with_unhashable_column(skewed):
    fact_df = skewed.withColumn("tags", create_map("id", "value"))

    assert (
        largest_task_share(
            salted_lookup_join(
                fact_df, skewed.groupBy("key").count(), "key", spread_by=["id"]
            )
        )
        < 0.3
    )


def test_current_state_uses_partial_aggregation_before_single_shuffle(spark):
    changes_df = make_records_df(
        spark,
        [record("product", n, message("u", n, {"productid": 1})) for n in range(50)],
    )

    _, map_side_plan = get_final_plan(get_current_state(changes_df, PRODUCT)).split(
        "Exchange hashpartitioning"
    )

    assert "partial_max" in map_side_plan


def test_deduplication_uses_map_side_aggregation(spark, tmp_path):
    unique_records = [
        record("product", 0, "{}"),
        record("product", 1, None),
        record("customer", 0, ""),
    ]
    input_df = make_records_df(spark, unique_records + unique_records[:1] * 3000)

    deduped_df = (
        SeenRowStore(spark, str(tmp_path), RECORD_METADATA_DDL, "record_ts")
        .unseen(input_df, 0)
        .select(input_df.columns)
    )

    _, map_side_plan = get_final_plan(deduped_df).split("Exchange hashpartitioning")
    assert "partial_first" in map_side_plan and "Arrow" not in map_side_plan
    assert_same_rows(deduped_df, unique_records)
