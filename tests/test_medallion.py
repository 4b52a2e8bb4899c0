"""Tests for the medallion streaming pipeline: output, metrics, and read consistency after failures."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from changelake.entities import SHIPMENT
from changelake.operators.layers import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    SILVER_CUSTOMER,
    SILVER_PRODUCT,
    SILVER_SALESORDER,
    LayerTable,
)
from changelake.plans.compaction import compact_bronze, compact_layers
from changelake.plans.replay import replay, restore_gaps
from changelake.sinks.lake import BRONZE
from changelake.sources.change_stream import from_kafka_columns
from changelake.sources.playback import Playback
from changelake.streaming.drills import (
    make_fault_hook,
    layer_file_compaction,
    stream_consistent_star_reads,
)
from changelake.streaming.medallion import Medallion, layer_row_counts
from tests.support import (
    assert_same_rows,
    at,
    line,
    make_change_log,
    message,
    record,
    make_records_df,
    collect_rows,
)

ROW_COUNTS_QUERY = "select table_name, count(*) from lake_rows group by table_name"


@pytest.fixture
def playback(spark):
    """Return a playback of three batches, each with one new customer and their order."""
    customers = [
        record("customer", n, message("c", n, {"customerid": n})) for n in range(3)
    ]
    orders = [
        record("salesorder", n, message("c", n, line(n, customerid=n)))
        for n in range(3)
    ]
    return Playback(
        make_records_df(spark, customers + orders), col("record_offset"), [1, 2]
    )


def get_visible_ids(snapshot, table):
    return sorted(
        row_id
        for (row_id,) in collect_rows(snapshot.read(table).select(table.id_column))
    )


def test_partial_batch_is_invisible_until_restart_completes_it(lake, playback):
    with pytest.raises(StreamingQueryException):
        Medallion(lake, before_write=make_fault_hook(FACT_SALES.name, batch_id=1)).play(
            playback
        )
    snapshot_after_crash = lake.snapshot()
    assert lake.layer(DIM_CUSTOMER).read().count() == 2

    compact_layers(lake)
    Medallion(lake).play(playback)

    for table in (SILVER_CUSTOMER, DIM_CUSTOMER, FACT_SALES):
        assert get_visible_ids(snapshot_after_crash, table) == [0]
        assert get_visible_ids(lake.snapshot(), table) == [0, 1, 2]
    assert (
        not lake.layer(SILVER_PRODUCT).exists() and not lake.layer(DIM_PRODUCT).exists()
    )


def test_concurrent_reader_sees_consistent_orders_and_customers(lake, playback):
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(Medallion(lake, keep_going=True).play, playback)
        while not stream_future.done():
            snapshot = lake.snapshot()
            published_ids = list(range(snapshot.batch_id + 1))
            assert (
                get_visible_ids(snapshot, DIM_CUSTOMER)
                == get_visible_ids(snapshot, FACT_SALES)
                == published_ids
            )

    stream_future.result()


@pytest.mark.parametrize("restore", [restore_gaps, replay])
def test_skipped_writes_are_backfilled_exactly_once_after_compaction(
    lake, playback, restore
):
    Medallion(
        lake,
        keep_going=True,
        before_write=make_fault_hook(SILVER_PRODUCT.name, batch_id=1),
    ).play(playback)
    assert lake.batches.gaps() == {1: [SILVER_PRODUCT.name, SILVER_SALESORDER.name]}
    assert lake.batches.read().where("error like 'DrillFault%'").count() == 1
    assert get_visible_ids(lake.snapshot(), SILVER_CUSTOMER) == [0, 2]
    assert get_visible_ids(lake.snapshot(), FACT_SALES) == [0, 1, 2]
    compact_bronze(lake)
    compact_layers(lake)

    restore(lake)

    assert restore_gaps(lake) == []
    for table in (SILVER_CUSTOMER, SILVER_SALESORDER, FACT_SALES):
        assert get_visible_ids(lake.snapshot(), table) == [0, 1, 2]


def test_failed_bronze_write_remains_logged_as_gap(lake, playback):
    Medallion(
        lake, keep_going=True, before_write=make_fault_hook(BRONZE, batch_id=0)
    ).play(playback, deliveries=2)

    assert restore_gaps(lake) == []
    assert list(lake.batches.gaps()) == [0]


def test_rejects_mismatched_lake_and_checkpoint(lake, playback, tmp_path):
    Medallion(lake).play(playback, deliveries=1)
    other_lake = replace(lake, root=str(tmp_path / "other"))

    with pytest.raises(ValueError, match="does not belong"):
        Medallion(lake).start(playback.inbox, str(tmp_path / "fresh"))
    with pytest.raises(ValueError, match="does not belong"):
        Medallion(other_lake).start(playback.inbox, lake.path("checkpoints/medallion"))


def test_supports_custom_table_and_file_format(spark, lake):
    shipment_table = LayerTable("silver/shipment", SHIPMENT, SHIPMENT.columns)
    lake = replace(lake, format="orc", layout=(*lake.layout, shipment_table))
    log = make_change_log(
        spark, "shipment", [message("c", 0, {"shipmentid": 5, "status": "packed"})]
    )

    Medallion(lake, processed_at=at(7)).play(Playback.by_arrival(log, 1))

    assert collect_rows(lake.snapshot().read(shipment_table)) == [
        (5, None, None, "packed", at(7))
    ]
    assert spark.read.orc(lake.path(BRONZE)).count() == 1


def test_maps_kafka_columns_to_record_schema(spark):
    records_df = make_change_log(spark, "customer", ["{}", None])
    kafka_df = records_df.toDF(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
    )

    converted_df = from_kafka_columns(kafka_df.select(sorted(kafka_df.columns)))

    assert converted_df.columns == records_df.columns
    assert_same_rows(converted_df, records_df)


def test_batch_row_counts_sum_to_table_totals(spark, small_shop):
    totals = Counter()
    for _, table_name, row_count in collect_rows(
        layer_row_counts(spark, small_shop.path)
    ):
        totals[table_name] += row_count

    assert_same_rows(totals.items(), small_shop.query(ROW_COUNTS_QUERY))


def test_layer_compaction_preserves_rows_and_reduces_file_count(spark, small_shop):
    report = collect_rows(layer_file_compaction(spark, small_shop.path))

    assert_same_rows(
        [row[:2] for row in report],
        [row for row in small_shop.query(ROW_COUNTS_QUERY) if row[0] != BRONZE],
    )
    assert all(
        files_before > files_after == 1 for *_, files_before, files_after in report
    )


def test_consistency_drill_reports_uncommitted_rows_only_before_recovery(
    spark, small_shop
):
    report = stream_consistent_star_reads(spark, small_shop.path).collect()

    tables_with_uncommitted_rows = {
        (row.moment, row.table_name)
        for row in report
        if row.stored_rows != row.visible_rows
    }
    recovered_counts = {
        (row.table_name, row.visible_rows)
        for row in report
        if row.moment == "after_recovery"
    }
    assert all(row.visible_rows == row.published_rows for row in report)
    assert tables_with_uncommitted_rows == {
        ("after_crash", DIM_CUSTOMER.name),
        ("after_crash", DIM_PRODUCT.name),
    }
    assert recovered_counts == {
        row for row in small_shop.query(ROW_COUNTS_QUERY) if row[0].startswith("gold/")
    }
