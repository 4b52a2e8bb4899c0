"""The feed sizes its sort partitions by message bytes, and heavily duplicated records do not cause task skew."""

from changelake.plans.feed import broker_feed_publish, publish_feed
from changelake.settings import BYTES_PER_TASK, ROWS_PER_TASK
from tests.costs import MESSAGE_BYTES, make_padded_change_log, measured
from tests.support import spark_settings

CUSTOMER_IMAGES = {"customer": '{"customerid":%1$d}'}


def test_sort_of_highly_compressed_file_is_split_across_tasks(spark, tmp_path):
    count = 16_000
    make_padded_change_log(spark, count, CUSTOMER_IMAGES).write.parquet(
        str(tmp_path / "change_records.parquet")
    )
    settings = {
        BYTES_PER_TASK: str(8 << 20),
        ROWS_PER_TASK: "100",
        "spark.sql.shuffle.partitions": "1",
    }

    with spark_settings(spark, settings), measured(spark) as metrics:
        broker_feed_publish(spark, str(tmp_path), partitions=1).write.parquet(
            str(tmp_path / "listed")
        )

    feed_df = spark.read.parquet(str(tmp_path / "listed"))
    assert (
        feed_df.where(
            "string(record_key) = concat('{\"customerid\":', record_offset, '}')"
        ).count()
        == count
    )
    assert 0 < metrics.most_held < count * MESSAGE_BYTES // 2


def test_duplicates_are_reduced_before_shuffle(spark, tmp_path):
    duplicate_count = 2000
    log = make_padded_change_log(spark, 3, CUSTOMER_IMAGES)
    duplicates_df = (
        spark.range(duplicate_count, numPartitions=2)
        .crossJoin(log.where("record_offset = 1").hint("broadcast"))
        .drop("id")
    )

    with spark_settings(spark, {ROWS_PER_TASK: "100"}), measured(spark) as metrics:
        publish_feed(log.union(duplicates_df), str(tmp_path / "feed"))

    assert spark.read.parquet(str(tmp_path / "feed")).count() == 3
    assert metrics.rows_moved < duplicate_count // 10
