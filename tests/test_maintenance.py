"""Tests that maintenance jobs only change the Bronze file layout or remove the intended rows."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import explode, lit, sequence

from changelake.entities import CUSTOMER, ENTITIES, PRODUCT
from changelake.functions.times import utc
from changelake.operators.changes import get_current_state
from changelake.operators.layers import DIM_CUSTOMER
from changelake.plans.compaction import (
    bronze_file_compaction,
    bronze_inventory,
    compact_bronze,
    compact_layers,
)
from changelake.plans.replay import replay
from changelake.plans.retention import apply_retention, purge_deleted
from changelake.records import filter_by_subscription
from changelake.sinks.lake import BATCHES_PER_ERA
from changelake.sinks.tables import Table
from changelake.sources.datasets import read_log
from changelake.sources.playback import Playback
from changelake.streaming.medallion import Medallion
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    line,
    make_change_log,
    message,
    record,
    make_records_df,
    collect_rows,
)


@pytest.fixture
def log(spark, awkward):
    return filter_by_subscription(read_log(spark, awkward.path))


def test_compaction_preserves_records_in_one_file_per_topic_and_month(
    spark, lake, awkward, log
):
    inventory_df = bronze_file_compaction(spark, awkward.path, lake.root)

    expected = awkward.query(
        """select topic, date_trunc('month', arrived_at)::date, count(*),
            sum(coalesce(octet_length(record_value), 0))::bigint, min(arrived_at), max(arrived_at), 1
        from records where is_subscribed group by all"""
    )
    assert_same_rows(inventory_df, expected)
    assert_same_rows(lake.records(), log)
    assert len(list_data_files(lake.root)) == len(expected)


def test_compaction_does_not_rewrite_earlier_eras(spark, lake):
    files_after_batch = []
    for batch_id in (0, BATCHES_PER_ERA, BATCHES_PER_ERA + 1):
        Medallion(lake).apply(
            make_change_log(
                spark, "customer", [message("c", 0, {"customerid": batch_id})]
            ),
            batch_id,
        )
        compact_bronze(lake)
        compact_layers(lake)
        files_after_batch.append(list_data_files(lake.root))

    assert (
        files_after_batch[0] < files_after_batch[1]
        and files_after_batch[0] < files_after_batch[2]
    )
    assert list(map(len, files_after_batch)) == [3, 6, 6]
    assert lake.records().count() == lake.layer(DIM_CUSTOMER).read().count() == 3


def test_job_that_loads_bronze_rejects_non_empty_lake(spark, lake):
    lake.append_bronze(make_records_df(spark, [record("customer", 0, None)]))

    with pytest.raises(FileExistsError):
        bronze_file_compaction(spark, lake.root, lake.root)

    assert lake.records().count() == 1


def test_compaction_splits_large_partition_of_duplicates_into_multiple_files(
    spark, lake
):
    single_record_df = make_records_df(spark, [record("customer", 0, "x" * 100)])
    for _ in range(4):
        lake.append_bronze(
            single_record_df.withColumn(
                "copy", explode(sequence(lit(1), lit(250)))
            ).drop("copy")
        )

    compact_bronze(lake, file_bytes=10_000)

    [(row_count, file_count)] = collect_rows(
        bronze_inventory(lake).select("row_count", "file_count")
    )
    assert row_count == 1000
    assert 1 < file_count <= 11


def test_replay_is_idempotent_and_matches_streaming_output(lake, log):
    Medallion(lake, processed_at=at(0)).play(Playback.by_arrival(log, 2))
    streaming_output = [
        collect_rows(lake.snapshot().read(table)) for table in lake.layout
    ]
    bronze_files = list_data_files(lake.bronze.path)

    replay(lake)
    replay(lake, processed_at=at(0))

    assert list_data_files(lake.bronze.path) == bronze_files
    for table, expected in zip(lake.layout, streaming_output, strict=True):
        assert_same_rows(lake.snapshot().read(table), expected)


def test_replay_replaces_no_tables_if_one_write_fails(spark, lake, monkeypatch):
    Medallion(lake).apply(
        make_change_log(spark, "customer", [message("c", 0, {"customerid": 1})]), 0
    )
    files_before = list_data_files(lake.root)
    original_append = Table.append

    def fail_on_fact_table(table, df):
        if "fact_sales" in table.path:
            raise OSError("disk full")
        original_append(table, df)

    monkeypatch.setattr(Table, "append", fail_on_fact_table)
    with pytest.raises(OSError, match="disk full"):
        replay(lake)

    assert list_data_files(lake.root) == files_before
    assert lake.snapshot().read(DIM_CUSTOMER).count() == 1


def test_snapshots_are_stable_after_compaction_and_replay(spark, lake):
    snapshots = []
    for batch_id in range(3):
        Medallion(lake).apply(
            make_change_log(
                spark, "customer", [message("c", 0, {"customerid": batch_id})]
            ),
            batch_id,
        )
        snapshots.append(lake.snapshot())

    for maintenance_job in (compact_layers, compact_bronze, replay):
        maintenance_job(lake)
        assert [snapshot.read(DIM_CUSTOMER).count() for snapshot in snapshots] == [
            1,
            2,
            3,
        ]


def test_retention_rewrites_only_affected_partitions(spark, lake):
    def make_update_record(table, offset, row_id):
        return record(table, offset, message("u", offset, {f"{table}id": row_id}))

    first_batch = [
        make_update_record("customer", 0, 1),
        make_update_record("product", 0, 1),
        (None, b"undated", PRODUCT.topic, 0, 1, None, 0),
    ]
    second_batch = [
        make_update_record("customer", 1, 1),
        make_update_record("product", 20, 1),
        make_update_record("product", 20, 1),
    ]
    for batch_id, records in enumerate([first_batch, second_batch]):
        Medallion(replace(lake, layout=())).apply(
            make_records_df(spark, records), batch_id
        )
    files_before = list_data_files(lake.root)

    apply_retention(lake, at(10))
    files_after = list_data_files(lake.root)
    apply_retention(lake, at(10))

    unchanged_partitions = {
        (file.parents[1].name[-1], file.parent.suffix)
        for file in files_before & files_after
    }
    assert unchanged_partitions == {("0", ".product"), ("1", ".customer")}
    assert list_data_files(lake.root) == files_after
    assert_same_rows(lake.records(), [*first_batch[1:], *second_batch[:2]])


def test_retention_preserves_current_state(lake, log):
    lake.append_bronze(log)

    apply_retention(lake, utc("2024-10-01"))

    assert lake.records().count() < log.distinct().count()
    for entity in ENTITIES:
        assert_same_rows(
            get_current_state(lake.records(), entity), get_current_state(log, entity)
        )


def test_purge_erases_deleted_customers_without_rewriting_other_topics(spark, lake):
    # Both customers are synthetic.
    deleted_customer = {"customerid": 1, "lastname": "Forgotten"}
    recreated_customer = {"customerid": 2, "lastname": "Returned"}
    changes = [
        message("c", 0, deleted_customer),
        message("d", 1, before=deleted_customer),
        message("d", 1, before=recreated_customer),
        message("c", 2, recreated_customer),
    ]
    customer_records = [
        record("customer", offset, value)
        for offset, value in enumerate([*changes, None])
    ]
    lake.append_bronze(
        make_records_df(
            spark,
            [
                *customer_records,
                record("salesorder", 0, message("c", 0, line(1, customerid=1))),
            ],
        )
    )
    replay(lake)
    order_files = {
        file
        for file in list_data_files(lake.root)
        if "sales" in str(file.relative_to(lake.root))
    }

    first_purge = purge_deleted(lake)
    second_purge = purge_deleted(lake)

    assert [erasure.rows_removed for erasure in first_purge + second_purge] == [
        2,
        1,
        1,
        0,
        0,
        0,
    ]
    assert order_files < list_data_files(lake.root)
    assert not any(
        "Forgotten" in str(collect_rows(spark.read.parquet(str(file))))
        for file in list_data_files(lake.root)
    )
    assert collect_rows(lake.snapshot().read(DIM_CUSTOMER)) == [
        (2, None, "Returned", None)
    ]
    assert collect_rows(
        get_current_state(lake.records(), CUSTOMER).select("customer_id")
    ) == [(2,)]
