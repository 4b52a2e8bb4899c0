"""Streaming deduplication limits its scans of the batch and the state, and handles edge-case records consistently."""

import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from changelake.sinks.versions import VersionedTable
from changelake.streaming.dedup import DistinctRecords
from tests.costs import measured
from tests.support import assert_same_rows, record, make_records_df

MINUTES_PER_DAY = 24 * 60


def on_day(day, value="{}"):
    return record("customer", day, value, day * MINUTES_PER_DAY)


def test_only_state_within_watermark_is_retained_and_read(spark, lake):
    DistinctRecords(lake).apply(make_records_df(spark, map(on_day, range(101))), 0)
    restarted = DistinctRecords(lake)

    with measured(spark) as metrics:
        restarted.apply(make_records_df(spark, map(on_day, [92, 93, 100, 101])), 1)

    assert_same_rows(restarted.read(), map(on_day, range(102)))
    assert_same_rows(restarted.overdue(), [on_day(92)])
    assert metrics.rows_read < 50


def test_single_scan_finds_max_timestamp_and_detects_late_rows(spark, lake):
    stream = DistinctRecords(lake)
    stream.apply(make_records_df(spark, [on_day(0)]), 0)

    with measured(spark) as metrics:
        stream.apply(make_records_df(spark, [on_day(0), on_day(1)]), 1)

    # Three batch scans (timestamps, days, records), plus one each for the state, the output and the new watermark row.
    assert len(metrics.scanning_stages) == 6


def test_batch_is_joined_only_with_state_in_its_time_range(spark, lake, as_if_large):
    records = [record("customer", minute, "{}") for minute in range(501)]
    stream = DistinctRecords(lake)
    stream.apply(make_records_df(spark, records[:500]), 0)

    with measured(spark) as metrics:
        stream.apply(make_records_df(spark, records[498:]), 1)

    assert_same_rows(stream.read(), records)
    assert metrics.rows_moved < 50


def test_watermark_handles_empty_batches_nulls_and_duplicates(spark, lake):
    tombstone = on_day(10, None)
    null_ts = (*on_day(11)[:5], None, 0)
    null_offset = (*on_day(9)[:3], None, None, *on_day(9)[5:])
    stream = DistinctRecords(lake)
    batches = [
        [],
        [null_ts] * 2,
        [tombstone, null_offset] * 2,
        [],
        [on_day(2)] * 2,
        [tombstone, null_ts, null_offset],
    ]

    for batch_id, records in enumerate(batches):
        stream.apply(make_records_df(spark, records), batch_id)

    assert_same_rows(stream.read(), [tombstone, *[null_ts, null_offset] * 2])
    assert_same_rows(stream.overdue(), [on_day(2)] * 2)


def test_timestamp_beyond_datetime_range_advances_watermark(spark, lake):
    normal_df = make_records_df(spark, [on_day(0)])
    stream = DistinctRecords(lake)
    far_future_df = normal_df.withColumn("record_ts", timestamp_seconds(lit(10**12)))

    stream.apply(far_future_df, 0)
    stream.apply(far_future_df.union(normal_df), 1)

    assert stream.read().count() == 1
    assert_same_rows(stream.overdue(), normal_df)


def test_retry_is_idempotent_when_batch_fails_before_watermark_update(
    spark, lake, monkeypatch
):
    def fail_write(*_):
        raise OSError("disk full")

    stream = DistinctRecords(lake)
    batch_df = make_records_df(spark, map(on_day, [0, 10, 20]))
    stream.apply(make_records_df(spark, [on_day(10)]), 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(VersionedTable, "write", fail_write)
        stream.apply(batch_df, 1)

    stream.apply(batch_df, 1)
    stream.apply(make_records_df(spark, map(on_day, [10, 20])), 2)

    assert_same_rows(stream.read(), map(on_day, [10, 20]))
    assert_same_rows(stream.overdue(), map(on_day, [0, 10]))
