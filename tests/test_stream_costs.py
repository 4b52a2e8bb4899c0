"""Verify that no streaming task reads or buffers its partition of the messages uncompressed."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from changelake.operators.layers import DIM_CUSTOMER, DIM_PRODUCT, SILVER_PRODUCT
from changelake.plans.replay import restore_gaps
from changelake.sinks.lake import BRONZE
from changelake.sources.playback import Playback
from changelake.streaming.category_sales import CategorySales
from changelake.streaming.drills import make_fault_hook
from changelake.streaming.medallion import Medallion
from changelake.streaming.signup_orders import SignupOrders
from tests.costs import MESSAGE_BYTES, make_padded_change_log, measured
from tests.support import collect_rows

MESSAGE_COUNT = 400
FIFTH_OF_LOG_BYTES = MESSAGE_COUNT * MESSAGE_BYTES // 5


@pytest.fixture
def log(spark):
    return make_padded_change_log(
        spark,
        MESSAGE_COUNT,
        {"customer": '{"customerid":%1$d}', "product": '{"productid":%1$d}'},
    )


def test_takeover_reads_only_compressed_messages(spark, lake, log, tmp_path):
    Medallion(lake).play(
        Playback.by_offset(log.where("record_offset < 10"), 1),
        checkpoint=str(tmp_path / "lost"),
    )

    with measured(spark) as metrics:
        Medallion(lake).take_over().play(Playback.by_offset(log, 1))

    assert lake.snapshot().read(DIM_CUSTOMER).count() == MESSAGE_COUNT // 2
    assert 0 < metrics.most_read < FIFTH_OF_LOG_BYTES


def test_failed_write_and_gap_backfill_read_compressed_messages(spark, lake, log):
    with measured(spark) as metrics:
        Medallion(
            lake, keep_going=True, before_write=make_fault_hook(SILVER_PRODUCT.name)
        ).play(Playback.by_offset(log, 1))
        assert restore_gaps(lake) == [0]

    assert lake.snapshot().read(SILVER_PRODUCT).count() == MESSAGE_COUNT // 2
    assert 0 < metrics.most_read < FIFTH_OF_LOG_BYTES


def test_bronze_is_partitioned_by_topic_without_buffering_messages(spark, lake, log):
    playback, lake.layout = Playback.by_offset(log, 1), ()

    with measured(spark) as metrics:
        Medallion(lake).play(playback)

    assert lake.records().count() == MESSAGE_COUNT
    assert metrics.most_held < FIFTH_OF_LOG_BYTES


def test_writes_after_failed_table_read_compressed_messages(spark, lake, log):
    with measured(spark) as metrics:
        Medallion(
            lake, keep_going=True, before_write=make_fault_hook(DIM_CUSTOMER.name)
        ).play(Playback.by_offset(log, 1))

    assert [
        lake.layer(table).read().count() for table in (DIM_CUSTOMER, DIM_PRODUCT)
    ] == [0, MESSAGE_COUNT // 2]
    assert 0 < metrics.most_read < FIFTH_OF_LOG_BYTES


def test_retried_append_is_parsed_once_from_compressed_messages(spark, lake, log):
    playback = Playback.by_offset(log, 1)
    with pytest.raises(StreamingQueryException):
        Medallion(lake, after_write=make_fault_hook(BRONZE)).play(playback)

    with measured(spark) as metrics:
        Medallion(lake).play(playback)

    assert lake.snapshot().read(DIM_CUSTOMER).count() == MESSAGE_COUNT // 2
    assert 0 < metrics.most_read < FIFTH_OF_LOG_BYTES


def test_restart_parses_only_backlog_from_compressed_messages(spark, lake, log):
    playback = Playback(log, col("record_offset"), [10])
    Medallion(lake).play(playback, deliveries=1)

    with measured(spark) as metrics:
        Medallion(lake).play(playback)

    assert lake.snapshot().read(DIM_CUSTOMER).count() == MESSAGE_COUNT // 2
    assert 0 < metrics.most_read < FIFTH_OF_LOG_BYTES


def test_log_is_split_into_batches_without_buffering_messages(spark, lake):
    order_template = '{"salesorderid":%1$d,"lineitem":1,"customerid":%1$d}'
    log_df = make_padded_change_log(
        spark,
        MESSAGE_COUNT,
        {"customer": '{"customerid":%1$d}', "salesorder": order_template},
    )
    table = SignupOrders(lake)

    with measured(spark) as metrics:
        playback = Playback.by_arrival(log_df)
    table.play(playback)

    assert table.read().count() == MESSAGE_COUNT // 2
    assert metrics.most_held < FIFTH_OF_LOG_BYTES


def test_unsorted_boundaries_and_empty_batches_do_not_drop_sales_or_buffer_messages(
    spark, lake
):
    product_template = '{"productid":%1$d}'
    order_template = '{"salesorderid":%1$d,"lineitem":1,"productid":%1$d,"orderqty":2}'
    log_df = make_padded_change_log(
        spark,
        MESSAGE_COUNT,
        {"product": product_template, "salesorder": order_template},
    )
    table = CategorySales(lake)

    with measured(spark) as metrics:
        playback = Playback(log_df, col("record_offset"), [300, 101, 101])
    assert [batch_df.count() for batch_df in playback.deliveries()] == [
        101,
        0,
        199,
        100,
    ]
    table.play(playback)

    assert collect_rows(table.read().select("line_count", "units")) == [
        (MESSAGE_COUNT // 2, MESSAGE_COUNT)
    ]
    assert metrics.most_held < FIFTH_OF_LOG_BYTES
