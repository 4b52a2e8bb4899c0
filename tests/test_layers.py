import pytest

from changelake.crosscheck import cross_check_statements
from changelake.entities import ENTITIES
from changelake.operators.layers import SILVER_CUSTOMER
from changelake.plans import layers
from changelake.plans.quarantine import (
    QUARANTINE_TABLE,
    repair_quarantined_records,
    validate_and_quarantine,
)
from tests.support import assert_same_rows, at, make_change_log, message, collect_rows


@pytest.mark.parametrize(
    ("silver_job", "gold_table"),
    [
        (layers.silver_customer, "gold_dim_customer"),
        (layers.silver_product, "gold_dim_product"),
        (layers.silver_salesorder, "gold_fact_sales"),
    ],
)
def test_silver_matches_gold_and_adds_processed_at(
    spark, dataset, silver_job, gold_table
):
    silver_df = silver_job(spark, dataset.path)

    assert silver_df.where("processed_at is null").isEmpty()
    assert_same_rows(
        silver_df.drop("processed_at"),
        collect_rows(dataset.run(cross_check_statements()[gold_table])),
    )


def test_append_layer_returns_only_appended_rows(spark, lake):
    log = make_change_log(spark, "customer", [message("c", 0, {"customerid": 1})])

    rows_per_load = [
        collect_rows(lake.append_layer(SILVER_CUSTOMER, log, processed_at=at(minute)))
        for minute in (1, 2)
    ]

    assert rows_per_load == [
        [(1, None, None, None, at(1))],
        [(1, None, None, None, at(2))],
    ]
    assert lake.snapshot().read(SILVER_CUSTOMER).count() == 2


def test_empty_append_does_not_create_table(spark, lake):
    log = make_change_log(
        spark, "customer", [message("d", 0, before={"customerid": 1}), None]
    )

    assert lake.append_layer(SILVER_CUSTOMER, log).isEmpty()
    assert not lake.layer(SILVER_CUSTOMER).exists()


def test_only_repairable_records_are_released_from_quarantine(spark, lake):
    # Synthetic messages: valid, payload-wrapped, wrong field case, invalid ID, truncated JSON, and a tombstone.
    valid_message = message("c", 0, {"customerid": 1})
    messages = [
        valid_message,
        {"payload": valid_message},
        message("c", 0, {"CustomerID": 2}),
        message("c", 0, {"customerid": "x"}),
    ]
    validate_and_quarantine(
        make_change_log(spark, "customer", [*messages, '{"op":', None]), lake
    )

    repaired_per_run = [
        sorted(
            collect_rows(
                repair_quarantined_records(lake).select("record_offset", "repair")
            )
        )
        for _ in range(2)
    ]

    assert [
        lake.table(f"silver/valid_{entity.name}").read().count() for entity in ENTITIES
    ] == [1, 0, 0]
    assert (
        repaired_per_run[0] == repaired_per_run[1] == [(1, "unwrapped"), (2, "renamed")]
    )
    quarantined_df = lake.table(QUARANTINE_TABLE).read()
    assert_same_rows(
        quarantined_df.select("record_offset", "reason"),
        [(3, "bad_key"), (4, "malformed")],
    )
    assert collect_rows(
        quarantined_df.where("reason = 'malformed'").select("record_value")
    ) == [(b'{"op":',)]
