"""Guarantees shared by all streams: late data is processed, and restarts and batch replays are idempotent."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from changelake.crosscheck import cross_check_statements
from changelake.entities import topic_name
from changelake.functions.times import utc
from changelake.records import filter_by_subscription
from changelake.sinks import folded_log
from changelake.sources.datasets import read_log
from changelake.sources.playback import Playback
from changelake.streaming.category_sales import CategorySales
from changelake.streaming.change_rate import ChangeRate
from changelake.streaming.dedup import DistinctRecords
from changelake.streaming.late_changes import LateChanges
from changelake.streaming.medallion import Medallion
from changelake.streaming.product_history import ProductHistory
from changelake.streaming.rejects import RejectedRecords
from changelake.streaming.schema_evolution import WideningTable
from changelake.streaming.sessions import OrderSessions
from changelake.streaming.signup_orders import SignupOrders
from changelake.streaming.upsert import LiveTable
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    line,
    message,
    record,
    make_records_df,
    collect_rows,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture(autouse=True)
def folding_in_every_batch(monkeypatch):
    """Compact on every batch so that a few batches exercise both uncompacted and compacted state."""
    monkeypatch.setattr(folded_log, "FOLD_EVERY", 1)


class StreamHarness:
    """Run a stream one batch at a time, restarting it and replaying the previous batch each time."""

    def __init__(self, lake, stream_type):
        self._lake, self._stream_type = lake, stream_type
        self.progress = None

    def deliver(self, *records):
        """Process the records and return the stream's output table."""
        stream = self._stream_type(self._lake)
        input_path = self._lake.path("inbox")
        make_records_df(self._lake.spark, records).write.mode("append").parquet(
            input_path
        )
        self._forget_last_commit(
            Path(self._lake.path(f"checkpoints/{stream.name}/commits"))
        )
        query = stream.start(input_path, availableNow=True)
        query.awaitTermination()
        self.progress = query.lastProgress
        return stream.read()

    @staticmethod
    def _forget_last_commit(commits_dir):
        """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
        for batch_id in sorted(int(file.name) for file in commits_dir.glob("[0-9]*"))[
            -1:
        ]:
            for name in (str(batch_id), f".{batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)


def product(offset, minute, op="u", **fields):
    image = {"productid": 1, **fields}
    return record(
        "product", offset, message(op, minute, None if op == "d" else image, image)
    )


def make_sales_order_record(offset, minute, item=1, op="u", **fields):
    image = line(1, item, productid=1, **fields)
    return record(
        "salesorder", offset, message(op, minute, None if op == "d" else image, image)
    )


def test_replayed_batch_is_stored_exactly_once(lake):
    harness = StreamHarness(lake, Medallion)
    harness.deliver(make_sales_order_record(0, 0))

    log_df = harness.deliver(make_sales_order_record(1, 1))

    assert log_df.count() == 2 * 7
    assert lake.records().count() == lake.layer_ids()["gold/fact_sales"].count() == 2


def test_late_upserts_do_not_overwrite_newer_rows_or_restore_deleted_rows(lake):
    harness = StreamHarness(lake, LiveTable)
    harness.deliver(
        make_sales_order_record(0, 10, item=1, orderqty=2),
        make_sales_order_record(1, 10, item=2, op="d"),
    )

    result_df = harness.deliver(
        *(make_sales_order_record(1 + item, 5, item, orderqty=9) for item in (1, 2, 3))
    )

    assert_same_rows(result_df.select("line_item", "quantity"), [(1, 2), (3, 9)])


def test_category_totals_reflect_order_line_and_product_changes_after_each_batch(lake):
    harness = StreamHarness(lake, CategorySales)

    assert collect_rows(
        harness.deliver(make_sales_order_record(0, 0, orderqty=2, lineitemtotal=5))
    ) == [(None, 1, 2, 0, 5)]
    assert collect_rows(harness.deliver(product(0, 1, category="Kites", price=3))) == [
        ("Kites", 1, 2, 6, 5)
    ]
    recategorised_df = harness.deliver(
        product(1, 2, category="Pans", price=4),
        make_sales_order_record(1, 2, orderqty=3, lineitemtotal=7),
    )
    assert collect_rows(recategorised_df) == [("Pans", 1, 3, 12, 7)]
    assert collect_rows(harness.deliver(make_sales_order_record(2, 3, op="d"))) == []


def test_late_changes_split_and_extend_product_versions(lake):
    harness = StreamHarness(lake, ProductHistory)
    harness.deliver(
        product(0, 0, name="A"),
        product(1, 20, name="A", price=2),
        product(2, 40, name="C"),
    )

    result_df = harness.deliver(
        product(3, 10, name="B"), product(4, 30, name="C"), product(5, 50, op="d")
    )

    versions = [(1, "A", 0, 10), (2, "B", 10, 20), (3, "A", 20, 30), (4, "C", 30, 50)]
    expected = [
        (version_no, name, at(start), at(end))
        for version_no, name, start, end in versions
    ]
    assert_same_rows(
        result_df.select("version_no", "product_name", "valid_from", "valid_to"),
        expected,
    )


def test_late_change_merges_sessions_and_duplicate_is_ignored(lake):
    harness = StreamHarness(lake, OrderSessions)
    assert (
        harness.deliver(
            make_sales_order_record(0, 0), make_sales_order_record(1, 60, op="d")
        ).count()
        == 2
    )

    result_df = harness.deliver(
        make_sales_order_record(2, 30, item=2), make_sales_order_record(0, 0)
    )

    assert collect_rows(result_df) == [(1, at(0), at(60), 3, 2, 1)]


def test_signup_joins_orders_that_arrive_before_and_after_it(lake):
    harness = StreamHarness(lake, SignupOrders)
    signup = record("customer", 0, message("c", 10, {"customerid": 7}))
    minute_by_item = {1: 9, 2: 10, 3: 10 + MINUTES_PER_DAY, 4: 11 + MINUTES_PER_DAY}
    orders = [
        make_sales_order_record(item, minute, item, "c", customerid=7)
        for item, minute in minute_by_item.items()
    ]
    harness.deliver(*orders[:2])
    harness.deliver(signup)

    result_df = harness.deliver(signup, *orders)

    assert_same_rows(
        result_df.select("line_item", "wait_ms"), [(2, 0), (3, 86_400_000)]
    )


def test_high_watermarks_survive_restarts_and_duplicates_are_not_flagged(lake):
    harness = StreamHarness(lake, LateChanges)
    harness.deliver(make_sales_order_record(0, 0), make_sales_order_record(1, 100))
    harness.deliver(
        make_sales_order_record(0, 0),
        make_sales_order_record(2, 40),
        make_sales_order_record(3, 39),
    )

    result_df = harness.deliver(make_sales_order_record(3, 39))

    assert collect_rows(
        result_df.select("record_offset", "high_mark", "behind_ms")
    ) == [(3, at(100), 61 * 60_000)]


def test_new_fields_evolve_schema_without_rewriting_files(spark, lake):
    images = [{"customerid": 1}, {"customerid": 2, "tier": 1.5, "Tier": True}]
    records = [
        record("customer", n, message("c", n, image)) for n, image in enumerate(images)
    ]
    table = WideningTable(lake)
    playback = Playback(make_records_df(spark, records), col("record_offset"), [1])
    table.play(playback, deliveries=1)
    initial_files = list_data_files(table.path)

    table.play(playback)

    assert initial_files < list_data_files(table.path)
    assert_same_rows(
        table.read().select("customer_id", "tier"), [(1, None), (2, "1.5")]
    )
    assert_same_rows(
        table.added_values().select("column_name", "column_value"),
        [("tier", "1.5"), ("Tier", "true")],
    )


@pytest.mark.parametrize(
    "stream_type", [DistinctRecords, RejectedRecords, WideningTable]
)
def test_deduplicates_week_old_records_after_restart(lake, stream_type):
    def make_record_pair(offset, day):
        values = [message("c", 0, {"customerid": 1}), "made-up garbage"]
        return [
            record("customer", offset + n, value, day * MINUTES_PER_DAY)
            for n, value in enumerate(values)
        ]

    harness = StreamHarness(lake, stream_type)
    rows_per_pair = (
        harness.deliver(
            *make_record_pair(0, day=0), *make_record_pair(2, day=7)
        ).count()
        // 2
    )

    result_df = harness.deliver(
        *make_record_pair(0, day=0), *make_record_pair(4, day=0)
    )

    assert (
        result_df.count()
        == result_df.select("record_offset").distinct().count()
        == 3 * rows_per_pair
        > 0
    )


@pytest.mark.parametrize("stream_type", [DistinctRecords, ChangeRate])
def test_uses_no_state_store_and_keeps_records_without_timestamps(lake, stream_type):
    no_timestamp_sentinel = utc("1970-01-01") - timedelta(milliseconds=1)
    timestamps = [
        no_timestamp_sentinel,
        utc("1970-01-01"),
        at(0),
        at(30 * MINUTES_PER_DAY),
    ]
    harness = StreamHarness(lake, stream_type)

    result_df = harness.deliver(
        *[
            (None, None, topic_name("customer"), 0, n, timestamp, 0)
            for n, timestamp in enumerate(timestamps)
        ]
    )

    assert result_df.count() == 4
    assert harness.progress.stateOperators == []


def test_backlog_read_by_offset_preserves_rejects_counts_and_records(spark, lake, shop):
    log_df = filter_by_subscription(read_log(spark, shop.path, spread=False))
    dedup = DistinctRecords(lake)

    for stream in (RejectedRecords(lake), ChangeRate(lake), dedup):
        stream.play(Playback.by_offset(log_df))

    assert RejectedRecords(lake).read().count() == len(
        shop.run(cross_check_statements()["stream_quarantine"])
    )
    assert (
        ChangeRate(lake).read().agg(F.sum("record_count")).first()[0] == log_df.count()
    )
    assert not dedup.overdue().isEmpty()
    assert_same_rows(dedup.read().union(dedup.overdue().distinct()), log_df.distinct())


def test_schema_evolution_handles_thousands_of_new_fields(lake):
    harness = StreamHarness(lake, WideningTable)
    fields = {f"extra{n}": str(n) for n in range(2001)}
    harness.deliver(record("customer", 0, message("c", 0, {"customerid": 1, **fields})))

    result_df = harness.deliver(
        record("customer", 1, message("c", 1, {"customerid": 2, "tier": "gold"}))
    )

    assert set(result_df.columns) > {*fields, "tier"}
    added_values_df = (
        WideningTable(lake).added_values().select("column_name", "column_value")
    )
    assert_same_rows(added_values_df, [*fields.items(), ("tier", "gold")])


def test_parquet_only_stream_rejects_other_formats(lake):
    with pytest.raises(ValueError, match="only as Parquet"):
        LiveTable(replace(lake, format="orc"))
