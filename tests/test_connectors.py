"""Tests for requests to Spark's JDBC and Kafka connectors. The connectors are mocked and all addresses are fake."""

import json
from datetime import date
from decimal import Decimal
from unittest.mock import MagicMock

import duckdb
import pyarrow as pa
import pytest

from changelake.plans.feed import publish_feed
from changelake.plans.publish import publish_snapshot
from changelake.sinks import database
from changelake.sinks.database import JdbcDatabase
from changelake.sources.change_stream import read_change_stream
from tests.support import at, make_change_log, message

URL = "jdbc:postgresql://database.test/shop"


class RecordingConnector:
    """Fake Spark reader or writer that records the options of each request."""

    def __init__(self):
        self.rows = MagicMock()
        self.requests = []
        self._settings = {}

    def format(self, name):
        self._settings = {"format": name}
        return self

    def mode(self, name):
        return self.options(mode=name)

    def options(self, **options):
        self._settings |= options
        return self

    def save(self):
        self.load()

    def jdbc(self, url, table, **options):
        return self.load(url=url, dbtable=table, **options)

    def load(self, **options):
        self.requests.append(self._settings | options)
        return self.rows


@pytest.fixture
def connector():
    return RecordingConnector()


def test_jdbc_overwrite_limits_connection_count(connector, monkeypatch):
    monkeypatch.setattr(database, "materialize", lambda df: df)

    JdbcDatabase(MagicMock(), URL, {"user": "loader"}, connections=4).replace(
        'or"der', MagicMock(write=connector)
    )

    base_options = {"format": "jdbc", "url": URL, "user": "loader", "mode": "overwrite"}
    assert connector.requests == [
        {**base_options, "dbtable": '"or""der"', "numPartitions": 4}
    ]


@pytest.mark.parametrize(
    ("ids", "rows_per_task"),
    [([*range(99), 2**62, None], [26, 25, 25, 25]), ([None], [1])],
)
def test_jdbc_read_partitions_evenly_unless_all_ids_are_null(
    connector, ids, rows_per_task
):
    conn = duckdb.connect()
    conn.register("customer", pa.table({"id": pa.array(ids, pa.int64())}))
    connector.rows.dtypes = [("name", "string"), ("id", "bigint")]
    connector.rows.collect = lambda: conn.sql(
        connector.requests[-1]["query"]
    ).fetchall()

    JdbcDatabase(MagicMock(read=connector), URL, connections=4).read("customer")

    predicates = connector.requests[-1].get("predicates", ["true"])
    assert [
        len(conn.sql(f"select * from customer where {pred}").fetchall())
        for pred in predicates
    ] == rows_per_task


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        (
            "string",
            [
                f"{letter}{number}' or 1=1 --\\"
                for letter in "aBcÉ"
                for number in range(25)
            ],
        ),
        ("decimal(22,0)", [Decimal(10**21 + number) for number in range(100)]),
        ("date", [date(1950 + number, 1, 1) for number in range(100)]),
    ],
)
def test_jdbc_read_falls_back_to_non_integer_partition_column(
    connector, data_type, values
):
    conn = duckdb.connect()
    conn.execute("set default_collation = 'nocase'")
    conn.register("customer", pa.table({"code": [*values, None]}))
    connector.rows.dtypes = [("photo", "binary"), ("code", data_type)]
    connector.rows.collect = lambda: conn.sql(
        connector.requests[-1]["query"]
    ).fetchall()

    JdbcDatabase(MagicMock(read=connector), URL, connections=4).read("customer")

    predicates = connector.requests[-1]["predicates"]
    partitions = [
        conn.sql(f"select code from customer where {pred}").fetchall()
        for pred in predicates
    ]
    assert list(map(len, partitions)) == [26, 25, 25, 25]
    assert {code for partition in partitions for (code,) in partition} == {
        *values,
        None,
    }


def test_kafka_source_subscribes_by_pattern_from_earliest_offset(connector):
    read_change_stream(
        MagicMock(readStream=connector),
        "kafka://a.test:9092",
        options={"maxOffsetsPerTrigger": "5"},
    )

    assert connector.requests == [
        {
            "format": "kafka",
            "kafka.bootstrap.servers": "a.test:9092",
            "subscribePattern": "dbserver1.public.*",
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": "5",
        }
    ]


def test_snapshot_is_published_to_one_kafka_topic_per_table(
    spark, connector, monkeypatch
):
    store_df, published = spark.range(1), []
    monkeypatch.setattr(
        type(store_df),
        "write",
        property(lambda df: published.extend(df.collect()) or connector),
    )

    publish_snapshot({"store": store_df}, "kafka://a.test:9092", at(0), "shop")

    assert connector.requests == [
        {"format": "kafka", "kafka.bootstrap.servers": "a.test:9092"}
    ]
    assert [(row.topic, b'"after":{"id":0}' in row.value) for row in published] == [
        ("shop.public.store", True)
    ]


def test_feed_is_published_to_kafka_in_change_order(spark, connector, monkeypatch):
    row, published = {"customerid": 7}, []
    log = make_change_log(
        spark,
        "customer",
        [message("u", 3, row), message("d", 2, before=row), message("c", 1, row)],
    )
    monkeypatch.setattr(
        type(log),
        "write",
        property(lambda df: published.extend(df.collect()) or connector),
    )

    publish_feed(log, "kafka://a.test:9092", partitions=1)

    assert [request["kafka.enable.idempotence"] for request in connector.requests] == [
        "true"
    ]
    assert [msg.value and json.loads(msg.value)["op"] for msg in published] == [
        "c",
        "d",
        None,
        "u",
    ]
    assert {(msg.topic, msg.partition, msg.key) for msg in published} == {
        ("clean.public.customer", 0, b'{"customerid":7}')
    }
