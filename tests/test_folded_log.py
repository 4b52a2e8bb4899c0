"""Micro-batch cost scales with batch size, not with table size or the number of previous batches."""

from datetime import timedelta

import pyarrow.parquet as pq
from pyspark.sql.functions import explode, lit

from changelake.entities import CUSTOMER
from changelake.settings import NEIGHBOURING_IDS
from changelake.sinks import folded_log
from changelake.sinks.journal import SeenRowStore
from changelake.sinks.mirror import Mirror
from tests.support import list_data_files, collect_rows, spark_settings

TABLE_ROWS = 100_000
BATCH_ROWS = 10


def make_upserts(ids_df, epoch_seconds):
    return ids_df.selectExpr(
        "id as customer_id",
        f"timestamp_seconds({epoch_seconds}) as event_time",
        "id as record_offset",
        "0 as partition_no",
        "false as is_delete",
    )


def test_small_batches_on_large_table_limit_read_and_write_amplification(
    spark, tmp_path
):
    with spark_settings(spark, {NEIGHBOURING_IDS: "1000"}):
        mirror = Mirror(spark, str(tmp_path), CUSTOMER.only())
    mirror.merge(make_upserts(spark.range(TABLE_ROWS), 0), 0)
    rows_written = {}

    for version in range(1, 31):
        old_files = list_data_files(tmp_path)
        mirror.merge(
            make_upserts(
                spark.range(version, TABLE_ROWS, TABLE_ROWS // BATCH_ROWS), version
            ),
            version,
        )
        rows_written[version] = sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(tmp_path) - old_files
        )

    compactions = {
        version: count - BATCH_ROWS
        for version, count in rows_written.items()
        if count != BATCH_ROWS
    }
    # The first compaction splits the initial load into buckets. Later compactions do not rewrite it.
    assert (
        compactions.keys() == {8, 16, 24}
        and compactions[8] == TABLE_ROWS
        and compactions[16] <= compactions[24] <= 16 * BATCH_ROWS
    )
    lookup_df = mirror.versions.about(
        make_upserts(spark.range(30, 31), 0), CUSTOMER.key, 30
    )
    assert collect_rows(lookup_df.selectExpr("unix_seconds(event_time)")) == [(30,)]
    assert len(lookup_df.inputFiles()) <= 10 < 40 < len(mirror.read().inputFiles())
    assert mirror.read().count() == TABLE_ROWS


def test_seen_row_store_prunes_to_batch_days_and_expires_old_rows(
    spark, tmp_path, monkeypatch
):
    def make_days_df(*days):
        return (
            spark.range(1)
            .select(explode(lit(list(days))))
            .selectExpr("timestamp_seconds(86400 * col) at")
        )

    monkeypatch.setattr(folded_log, "FOLD_EVERY", 1)
    store = SeenRowStore(
        spark, str(tmp_path), "at timestamp", "at", horizon=timedelta(days=7)
    )
    store.append(make_days_df(*range(30)), 0)
    store.append(make_days_df(30), 1)

    assert store.near(make_days_df(*range(31)), 1).count() == 9
    assert len(store.near(make_days_df(22), 1).inputFiles()) == 2
    assert collect_rows(store.unseen(make_days_df(22, 30, 31, 31), 2)) == collect_rows(
        make_days_df(31)
    )
