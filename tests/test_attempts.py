"""A restart reuses the completed appends of a failed batch, unless they can no longer be verified."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from changelake.operators.layers import (
    DIM_CUSTOMER,
    FACT_SALES,
    SILVER_CUSTOMER,
    SILVER_PRODUCT,
)
from changelake.sinks.lake import BRONZE, Segment
from changelake.streaming.drills import make_fault_hook
from changelake.streaming.medallion import Medallion
from tests.costs import measured
from tests.support import (
    assert_same_rows,
    list_data_files,
    line,
    message,
    record,
    make_records_df,
)

CUSTOMERS = [
    record("customer", n, message("c", n, {"customerid": n})) for n in range(100)
]
# The malformed message is synthetic test data.
ORDERS = [
    record("salesorder", n, value)
    for n, value in enumerate([message("c", 0, line(1)), None, "{broken"])
] * 2


def run(lake, **hooks):
    Medallion(lake, **hooks).start(
        lake.path("inbox"), availableNow=True
    ).awaitTermination()


def deliver(lake, records):
    make_records_df(lake.spark, records).coalesce(1).write.mode("append").parquet(
        lake.path("inbox")
    )


@pytest.fixture(autouse=True)
def dead_append_of_facts(lake):
    lake.layout = (SILVER_CUSTOMER, SILVER_PRODUCT, DIM_CUSTOMER, FACT_SALES)
    deliver(lake, CUSTOMERS + ORDERS)
    with pytest.raises(StreamingQueryException):
        run(lake, after_write=make_fault_hook(FACT_SALES.name))


def test_restart_retries_only_the_failed_append(spark, lake):
    files_before = list_data_files(lake.root)
    failed_append_files = list_data_files(lake.layer(FACT_SALES).path)
    assert lake.snapshot().read(DIM_CUSTOMER).isEmpty()

    with measured(spark) as costs:
        run(lake)

    counts = {
        BRONZE: 106,
        SILVER_CUSTOMER.name: 100,
        SILVER_PRODUCT.name: 0,
        DIM_CUSTOMER.name: 100,
    }
    assert_same_rows(
        lake.batches.read().select("table_name", "row_count"),
        [*counts.items(), (FACT_SALES.name, 2)],
    )
    assert [lake.snapshot().read(table).count() for table in lake.layout] == [
        100,
        0,
        100,
        2,
    ]
    assert_same_rows(lake.records(), CUSTOMERS + ORDERS)
    assert costs.rows_read < len(CUSTOMERS)
    assert (
        failed_append_files
        and files_before - list_data_files(lake.root) == failed_append_files
    )


def test_batch_is_rewritten_when_replanned_with_different_records(lake):
    for name in ("0", ".0.crc"):
        Path(lake.path(f"checkpoints/medallion/offsets/{name}")).unlink()
    deliver(lake, CUSTOMERS[:1])

    run(lake)

    assert lake.snapshot().read(DIM_CUSTOMER).count() == 101
    assert_same_rows(lake.records(), CUSTOMERS + ORDERS + CUSTOMERS[:1])


def test_append_is_rewritten_when_its_files_have_changed(spark, lake):
    Segment.of_batch(0).write(lake.bronze, make_records_df(spark, CUSTOMERS))

    run(lake)

    assert lake.snapshot().read(FACT_SALES).count() == 2
    assert_same_rows(lake.records(), CUSTOMERS + ORDERS)
