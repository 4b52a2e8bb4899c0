"""Tests for taking over an existing lake with a new checkpoint, and for how readers handle a failed batch's files."""

import pytest
from pyspark.errors import StreamingQueryException

from changelake.cli import main
from changelake.operators.layers import DIM_CUSTOMER, FACT_SALES
from changelake.sinks.lake import BRONZE
from changelake.sources.playback import Playback
from changelake.streaming import takeover
from changelake.streaming.drills import make_fault_hook
from changelake.streaming.medallion import Medallion
from tests.support import (
    list_data_files,
    line,
    message,
    record,
    make_records_df,
    collect_rows,
)


def customers(spark, offsets, deliveries=1):
    """Build a playback with one customer insert per offset, using the offset as the customer ID."""
    records = [
        record("customer", offset, message("c", 0, {"customerid": offset}))
        for offset in offsets
    ]
    return Playback.by_offset(make_records_df(spark, records), deliveries)


def get_published_ids(lake, table):
    return sorted(
        row_id for (row_id,) in collect_rows(lake.snapshot().ids()[table.name])
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_only_stored_records_are_skipped(
    spark, lake, tmp_path, monkeypatch, most_broadcast
):
    monkeypatch.setattr(takeover, "MOST_BROADCAST_BITMAPS", most_broadcast)
    stored_offsets = [0, 2, 2, 63, 64, 200]
    new_offsets = [1, 1, 62, 127, 128, *[201] * 30]
    Medallion(lake).play(
        customers(spark, stored_offsets), checkpoint=str(tmp_path / "lost")
    )
    initial_files = list_data_files(lake.root)

    Medallion(lake).take_over().play(customers(spark, stored_offsets[1:] + new_offsets))

    assert get_published_ids(lake, DIM_CUSTOMER) == sorted(stored_offsets + new_offsets)
    assert lake.records().count() == len(stored_offsets + new_offsets)
    assert initial_files <= list_data_files(lake.root)


def test_restart_resumes_from_new_checkpoint_and_rejects_old_checkpoint(
    spark, lake, tmp_path
):
    new_checkpoint = str(tmp_path / "new")
    playback = customers(spark, range(6), deliveries=3)
    Medallion(lake).play(customers(spark, range(3)))

    main(["take-over", "--lake", lake.root, "--checkpoint", new_checkpoint])
    Medallion(lake).play(playback, deliveries=1, checkpoint=new_checkpoint)
    Medallion(lake).take_over(new_checkpoint).play(playback, checkpoint=new_checkpoint)

    assert get_published_ids(lake, DIM_CUSTOMER) == list(range(6))
    with pytest.raises(ValueError, match="does not belong"):
        Medallion(lake).start(playback.inbox)


def test_failed_batch_is_reprocessed_exactly_once_after_checkpoint_loss(
    spark, lake, tmp_path
):
    orders = Playback.by_offset(
        make_records_df(spark, [record("salesorder", 0, message("c", 0, line(7)))]), 1
    )
    with pytest.raises(StreamingQueryException):
        Medallion(lake, after_write=make_fault_hook(DIM_CUSTOMER.name)).play(
            customers(spark, [1])
        )

    for name, playback in (("second", orders), ("third", customers(spark, [1]))):
        checkpoint = str(tmp_path / name)
        Medallion(lake).take_over(checkpoint).play(playback, checkpoint=checkpoint)

    assert (
        get_published_ids(lake, DIM_CUSTOMER),
        get_published_ids(lake, FACT_SALES),
        lake.records().count(),
    ) == ([1], [7], 2)


@pytest.mark.parametrize("table_name", [BRONZE, DIM_CUSTOMER.name])
def test_files_from_uncommitted_append_are_never_opened(spark, lake, table_name):
    playback = customers(spark, range(4), deliveries=2)
    Medallion(lake).play(playback, deliveries=1)
    committed_files = list_data_files(lake.path(table_name))
    row_count = lake.records().count()
    with pytest.raises(StreamingQueryException):
        Medallion(lake, after_write=make_fault_hook(table_name)).play(playback)
    uncommitted_files = list_data_files(lake.path(table_name)) - committed_files
    for file in uncommitted_files:
        # Corrupt the file so that any reader that opens it fails.
        file.write_bytes(b"cut off")

    assert uncommitted_files and lake.snapshot().ids()[table_name].count() == row_count
    Medallion(lake).play(playback)
    assert lake.snapshot().ids()[table_name].count() == 4
