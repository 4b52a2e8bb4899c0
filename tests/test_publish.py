"""Tests that published messages reproduce the source rows when parsed with `json` or applied to a change log."""

import json

from changelake.entities import CUSTOMER, ENTITIES
from changelake.frames import create_small_dataframe
from changelake.operators.capture import build_diff_events
from changelake.operators.changes import get_current_state, get_state_as_of
from changelake.plans import publish
from changelake.records import RECORD_IDENTITY
from changelake.sources.datasets import DUMP_TIME, read_dump, read_log
from tests.support import assert_same_rows, at, make_change_log, message, collect_rows

DUMP_MILLIS = 1_727_740_800_000


def dumped_rows(dataset, view, dump, table, columns):
    rows = dataset.query(
        f"select {', '.join(columns)} from {view} where dump = '{dump}' and entity = '{table}'"
    )
    return [dict(zip(columns, row, strict=True)) for row in rows]


def get_row_key(row):
    return next(iter(row.values())), row.get("lineitem")


def test_snapshot_messages_contain_all_source_rows(spark, dataset):
    published_rows = collect_rows(publish.source_snapshot_publish(spark, dataset.path))

    for table_name, dump_df in read_dump(spark, dataset.path).items():
        after_images = []
        for _, op, *key, message_json in (
            row for row in published_rows if row[0] == f"dbserver1.public.{table_name}"
        ):
            envelope = json.loads(message_json)
            after_images.append(envelope.pop("after"))
            assert (op, *key) == ("r", *get_row_key(after_images[-1]))
            assert envelope.pop("source").items() >= {
                ("schema", "public"),
                ("table", table_name),
            }
            assert envelope == {
                "before": None,
                "op": "r",
                "ts_ms": DUMP_MILLIS,
                "transaction": None,
            }
        expected = dumped_rows(
            dataset, "dumped_rows", "src", table_name, dump_df.columns
        )
        assert_same_rows(
            [tuple(row.items()) for row in after_images],
            [tuple(row.items()) for row in expected],
        )


def test_applying_change_messages_to_old_dump_yields_new_dump(spark, dataset):
    published_rows = collect_rows(publish.source_change_publish(spark, dataset.path))

    for table_name, dump_df in read_dump(spark, dataset.path).items():
        state, expected_state = (
            {
                get_row_key(row): row
                for row in dumped_rows(
                    dataset, "greatest_dumped_rows", dump, table_name, dump_df.columns
                )
            }
            for dump in ("prior", "src")
        )
        assert state != expected_state
        for _, row_id, line_item, op, changed_columns, message_json in (
            row for row in published_rows if row[0].endswith(table_name)
        ):
            envelope = json.loads(message_json)
            before = envelope["before"]
            after = envelope["after"]
            assert state.pop((row_id, line_item), None) == before != after
            if after:
                state[row_id, line_item] = after
            assert (
                op
                == envelope["op"]
                == ("u" if before and after else "c" if after else "d")
            )
            assert changed_columns == (
                ",".join(sorted(dict(before.items() ^ after.items())))
                if op == "u"
                else None
            )
            assert envelope["ts_ms"] == DUMP_MILLIS
        assert state == expected_state


def test_dump_diff_handles_schema_evolution(spark):
    old_df = create_small_dataframe(
        spark,
        [(n, 7, 2.0 + (n == 2) / 2) for n in range(5)],
        "id bigint, buyer bigint, price double",
    )
    rows = [
        (0, "7", 2, None),
        (1, "guest", 2, None),
        (2, "7", 2, None),
        (3, "7", 2, "fragile"),
    ]
    new_df = create_small_dataframe(
        spark, rows, "id bigint, buyer string, price bigint, note string"
    )

    events_df = build_diff_events(old_df, new_df, ["id"])

    assert_same_rows(
        events_df.select("before.id", "op"), [(1, "u"), (2, "u"), (3, "u"), (4, "d")]
    )


def test_corrections_reconcile_log_with_dump(spark, dataset, lake):
    publish.source_correction_publish(spark, dataset.path, lake.root)

    corrected_log = read_log(spark, dataset.path).unionByName(
        lake.table("messages").read()
    )
    for entity in ENTITIES:
        columns = [field.spellings[-1] for field in entity.fields]
        expected = dumped_rows(
            dataset, "greatest_dumped_rows", "src", entity.name, columns
        )
        state_df = get_state_as_of(corrected_log, entity, DUMP_TIME).drop("changed_at")
        assert_same_rows(state_df, [tuple(row.values()) for row in expected])


def test_corrections_target_only_mismatches_and_preserve_later_changes(spark, tmp_path):
    name_updates = [
        (1, 0, "same"),
        (2, 0, "stale"),
        (3, 0, "stale"),
        (3, 9, "newest"),
        (4, 0, "gone"),
    ]
    log = make_change_log(
        spark,
        "customer",
        [
            message("u", minute, {"customerid": customer_id, "firstname": name})
            for customer_id, minute, name in name_updates
        ],
    )
    rows = [
        (1, "same", None, None),
        (2, "edited", None, None),
        (3, "edited", None, None),
    ]
    dump_df = create_small_dataframe(
        spark,
        rows,
        "customerid bigint, firstname string, lastname string, emailaddress string",
    )

    corrections_df = publish.publish_corrections(
        log, {"customer": dump_df}, str(tmp_path / "out"), at(5), [CUSTOMER]
    )

    state_df = get_current_state(log.unionByName(corrections_df), CUSTOMER)
    assert (
        corrections_df.count() == corrections_df.where("partition_no < 0").count() == 3
    )
    assert_same_rows(
        state_df.select("customer_id", "first_name"),
        [(1, "same"), (2, "edited"), (3, "newest")],
    )


def test_republishing_does_not_reuse_offsets(spark, tmp_path):
    output_path = str(tmp_path / "out")
    tables = {"customer": spark.range(20, numPartitions=3).toDF("customerid")}

    counts = [
        publish.publish_snapshot(tables, output_path, at(minute), "shop").count()
        for minute in (0, 1)
    ]

    record_ids_df = (
        spark.read.parquet(output_path)
        .where("topic = 'shop.public.customer'")
        .select(*RECORD_IDENTITY)
    )
    assert counts == [20, 20]
    assert record_ids_df.distinct().count() == 40
