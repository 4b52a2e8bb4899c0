"""Bronze ingestion and compaction do not buffer messages in memory, regardless of their content."""

import pytest

from changelake.plans.compaction import bronze_file_compaction, compact_bronze
from changelake.records import filter_by_subscription
from changelake.sinks.tables import Table
from tests.costs import MESSAGE_BYTES, make_padded_change_log, measured
from tests.support import (
    assert_same_rows,
    list_data_files,
    record,
    make_records_df,
    collect_rows,
)

MESSAGE_COUNT = 400
MINUTES_PER_MONTH = 31 * 24 * 60
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_append_compaction_and_copy_do_not_buffer_messages(spark, lake, tmp_path):
    log = make_padded_change_log(
        spark,
        MESSAGE_COUNT,
        {"customer": '{"customerid":%1$d}', "product": '{"productid":%1$d}'},
    )
    log.write.parquet(str(tmp_path / "change_records.parquet"))

    with measured(spark) as metrics:
        inventory = bronze_file_compaction(spark, str(tmp_path), lake.root, appends=2)

    assert (
        collect_rows(inventory.select("row_count", "file_count"))
        == [(MESSAGE_COUNT // 2, 1)] * 2
    )
    assert metrics.most_held_by_bulk_writer < MESSAGE_BYTES
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"


def test_each_compacted_file_is_written_by_a_separate_task(spark, lake, monkeypatch):
    lake.append_bronze(
        make_records_df(
            spark,
            [record("customer", n, "{}", n * MINUTES_PER_MONTH) for n in range(12)],
        )
    )
    task_ids, original_append = [], Table.append

    def append_and_track_tasks(table, df):
        original_append(table, df)
        task_ids.extend(file.name.split("-")[1] for file in list_data_files(table.path))

    monkeypatch.setattr(Table, "append", append_and_track_tasks)
    compact_bronze(lake)

    assert len(task_ids) == len(set(task_ids)) == 12


def test_preserves_duplicates_and_malformed_values_with_more_topics_than_file_writers(
    spark, lake, tmp_path
):
    # The invalid bytes are synthetic test data.
    values = [None, "", b"\xff\x00"]
    records = [
        record(f"table{n}", offset, value)
        for offset, value in enumerate(values)
        for n in range(40)
    ]
    log = make_records_df(
        spark, [*records, *records, (None, b"{}", None, *records[0][3:])]
    )
    log.coalesce(1).write.parquet(str(tmp_path / "change_records.parquet"))

    inventory = bronze_file_compaction(spark, str(tmp_path), lake.root, appends=1)

    assert (
        collect_rows(inventory.select("row_count", "value_bytes", "file_count"))
        == [(6, 4, 1)] * 40
    )
    assert_same_rows(lake.records(), filter_by_subscription(log))


def test_null_timestamp_aborts_compaction_and_leaves_files_and_session_unchanged(
    spark, lake
):
    valid_record = record("customer", 0, "{}")
    lake.append_bronze(
        make_records_df(spark, [valid_record, (*valid_record[:4], 1, None, 0)])
    )
    files_before = list_data_files(lake.root)

    with pytest.raises(RuntimeError, match="left as it was"):
        compact_bronze(lake)

    assert list_data_files(lake.root) == files_before
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"
