"""The clean feed publishes each change once, in order, keyed by primary key, with a tombstone after each delete."""

import json
from collections import defaultdict

from changelake.cli import main
from changelake.operators.layers import FACT_SALES
from changelake.plans.feed import broker_feed_publish, publish_feed
from changelake.sinks.lake import Lake
from changelake.streaming.medallion import Medallion
from tests.support import assert_same_rows, line, make_change_log, message, collect_rows

CHANGES_QUERY = "select entity, row_id, line_item, is_delete, record_value, arrived_at from changes order by change_no"


def test_feed_contains_all_changes_in_order(spark, dataset):
    expected = defaultdict(list)
    for entity, row_id, line_item, is_delete, value, arrived_at in dataset.query(
        CHANGES_QUERY
    ):
        key = {f"{entity}id": row_id} | (
            {} if line_item is None else {"lineitem": line_item}
        )
        messages = expected[
            f"clean.public.{entity}", json.dumps(key, separators=(",", ":")).encode()
        ]
        messages += (
            [(value, arrived_at), (None, arrived_at)]
            if is_delete
            else [(value, arrived_at)]
        )

    feed = sorted(
        collect_rows(broker_feed_publish(spark, dataset.path, partitions=3)),
        key=lambda row: row[:3],
    )

    expected_rows = [
        (*key, seq, *msg)
        for key, messages in expected.items()
        for seq, msg in enumerate(messages, 1)
    ]
    assert_same_rows([row[:5] for row in feed], expected_rows)
    assert len(
        {(topic, partition, offset) for topic, *_, partition, offset in feed}
    ) == len(feed)
    last_positions = {}
    for topic, key, *_, partition, offset in feed:
        last_partition, last_offset = last_positions.get((topic, key), (partition, -1))
        assert 0 <= partition == last_partition < 3 and offset > last_offset
        last_positions[topic, key] = partition, offset


def test_downstream_lake_consumes_feed_published_across_multiple_runs(
    spark, lake, tmp_path
):
    target = str(tmp_path / "feed")
    downstream_lake = Lake(spark, str(tmp_path / "follower"), topic_prefix="tidy")
    lake.append_bronze(
        make_change_log(
            spark, "salesorder", [message("c", 0, line(7, 2)), "not JSON", None]
        )
    )

    main(["feed", "--lake", lake.root, "--target", target, "--feed-prefix", "tidy"])
    publish_feed(
        make_change_log(spark, "salesorder", [message("d", 1, before=line(7, 2))]),
        target,
        "tidy",
    )
    Medallion(downstream_lake).start(target, availableNow=True).awaitTermination()

    key = '{"salesorderid":7,"lineitem":2}'
    consumed_df = downstream_lake.records().selectExpr(
        "record_offset", "string(record_key)", "record_value is null"
    )
    assert_same_rows(consumed_df, [(0, key, False), (1, key, False), (2, key, True)])
    assert downstream_lake.snapshot().read(FACT_SALES).count() == 1
