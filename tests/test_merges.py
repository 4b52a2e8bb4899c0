import pytest

from changelake.entities import ORDER_LINE, PRODUCT
from changelake.frames import create_small_dataframe
from changelake.operators.changes import get_current_state
from changelake.plans.merges import (
    MonthlyFacts,
    bootstrap_from_dump,
    dim_customer_surrogate_merge,
    restore,
)
from changelake.sinks.mirror import Mirror
from changelake.sinks.versions import VersionedTable
from tests.support import (
    assert_same_rows,
    at,
    line,
    make_change_log,
    message,
    collect_rows,
)


def make_order_date_update(order_id, minute, order_date):
    return message("u", minute, line(order_id, orderdate=order_date))


def test_surrogate_keys_are_unique_and_stable_across_status_changes(spark, dataset):
    dimension_rows = collect_rows(dim_customer_surrogate_merge(spark, dataset.path))

    expected = dataset.query("""select load_no, customer_id,
            case arg_max(is_delete, change_no) filter (entity = 'customer')
                when true then 'deleted' when false then 'live' else 'inferred' end,
            last(email order by change_no) filter (entity = 'customer' and not is_delete)
        from changes join (values (1), (2)) as loads(load_no) on load_no = 2 or arrived_at < '2024-07-01'
        where customer_id is not null and (entity = 'customer' or not is_delete)
        group by load_no, customer_id""")
    assert_same_rows(
        [
            (load_no, customer_id, status, email)
            for load_no, customer_id, _, status, email in dimension_rows
        ],
        expected,
    )
    customer_ids, surrogate_keys = zip(
        *{(customer_id, key) for _, customer_id, key, *_ in dimension_rows}, strict=True
    )
    assert sorted(surrogate_keys) == list(range(1, len(set(customer_ids)) + 1))


def test_refresh_rewrites_only_changed_partitions_and_drops_empty_ones(spark, lake):
    facts = MonthlyFacts(lake)
    facts.refresh(
        make_change_log(
            spark,
            "salesorder",
            [
                make_order_date_update(1, 5, "2024-01-09"),
                make_order_date_update(2, 5, "2024-02-09"),
            ],
        )
    )
    january_files = facts.table.read(parts=["2024-01-01"]).inputFiles()
    noop_update = make_order_date_update(1, 6, "2024-01-09")
    stale_update = make_order_date_update(1, 4, "2024-06-09")
    cross_partition_update = make_order_date_update(2, 6, "someday")

    rewritten_partitions = facts.refresh(
        make_change_log(
            spark, "salesorder", [noop_update, stale_update, cross_partition_update]
        )
    )

    assert rewritten_partitions == ["2024-02-01", "undated"]
    assert (
        facts.table.read(parts=["2024-01-01", "2024-02-01"]).inputFiles()
        == january_files
    )
    assert_same_rows(
        facts.table.read().select("order_id", "order_date"),
        [(1, "2024-01-09"), (2, "someday")],
    )


def test_next_refresh_completes_interrupted_refresh(spark, lake, monkeypatch):
    def fail_write(*_):
        raise OSError("power cut")

    failing_facts = MonthlyFacts(lake)
    monkeypatch.setattr(failing_facts.table, "write", fail_write)
    with pytest.raises(OSError, match="power cut"):
        failing_facts.refresh(
            make_change_log(
                spark, "salesorder", [make_order_date_update(1, 0, "2024-01-09")]
            )
        )

    facts = MonthlyFacts(lake)

    assert facts.refresh(
        make_change_log(
            spark, "salesorder", [make_order_date_update(2, 0, "2024-02-09")]
        )
    ) == ["2024-01-01", "2024-02-01"]
    assert facts.table.read().count() == 2


def test_bootstrap_is_idempotent_and_ignores_changes_up_to_dump_time(spark, lake):
    dump_df = create_small_dataframe(
        spark,
        [(order_id, 1, None, None, 1, None, None) for order_id in (1, 2, 3)],
        ORDER_LINE.schema,
    )
    changes = [
        message("d", 5, before=line(1)),
        message("u", 6, line(2, orderqty=4)),
        message("d", 6, before=line(3)),
    ]
    mirror = Mirror(spark, lake.path("lines"), ORDER_LINE)

    for _ in range(2):
        merged_df = bootstrap_from_dump(
            mirror, dump_df, at(5), make_change_log(spark, "salesorder", changes)
        )
        assert_same_rows(
            merged_df.select("order_id", "quantity", "origin"),
            [(1, 1, "dump"), (2, 4, "log")],
        )


def test_restore_keeps_previous_version_readable(spark, lake):
    log = make_change_log(
        spark,
        "product",
        [message("u", minute, {"productid": 1, "price": minute}) for minute in (1, 9)],
    )
    table = VersionedTable(spark, lake.path("products"), PRODUCT.schema)
    table.write(get_current_state(log, PRODUCT), 0)

    report_df = restore(table, log, PRODUCT, at(5))

    assert collect_rows(report_df.select("action", "price")) == [("reverted", 1.0)]
    assert [
        collect_rows(table.read(version).select("price")) for version in (0, 1)
    ] == [[(9.0,)], [(1.0,)]]
