"""A small edge-case dataset: ties, boundary values, hot keys, heavy duplication and invalid values.

All names, addresses and corrupt messages are synthetic test data.
"""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from changelake.functions.times import utc

LARGE_ID = 9_007_199_254_740_993
CUSTOMER_IDS = [1] * 8 + list(range(2, 16)) + [0, -4097, LARGE_ID]
PRODUCT_IDS = [1] * 10 + list(range(2, 14)) + [-1, LARGE_ID]
ORDER_IDS = [1] * 12 + list(range(2, 26)) + [-7, 5000, LARGE_ID]
NAMES = [
    "Ada",
    "ada",
    "Ada ",
    "",
    "Zoë",
    "森",
    'say "hi", then',
    "back\\slash",
    "📦",
    None,
]
EDGE_CASE_EMAILS = [" A1@X.test ", "É@x.test", "é@x.test"] + [
    "no@x.invalid",
    "plain",
    "",
    None,
] * 50
EMAILS = [f"a{n}@x.test" for n in range(30)] + EDGE_CASE_EMAILS
CATEGORIES = ["Kites", "Kites", "kites", "Kites ", "Pots, Pans", "", None]
AMOUNTS = [
    1.5,
    1.5,
    1.5,
    2.00005,
    -2.00005,
    0.0,
    19.99,
    1e14,
    99999999999.5,
    1e-7,
    None,
]
DATES = [f"2024-{month:02}-{day:02}" for month in range(1, 13) for day in (1, 28)] + [
    "2023-12-31",
    "2025-01-02",
]
BAD_DATES = ["2024-02-30", "2024-1-5", "2024-03-01 00:00:00", " 2024-03-01", "", None]

# Cutoff timestamps used by the jobs.
TIME_BOUNDARIES = [
    utc(f"2024-{day}")
    for day in ("01-01", "04-01", "05-15 12:00", "06-01", "07-01", "10-01", "12-01")
]
TIME_STEPS = [
    timedelta(milliseconds=n)
    for n in (0, 0, 0, 1, -1, 1_800_000, 3_600_000, 3_600_001, 86_400_000, 86_400_001)
]
LAGS = [timedelta(microseconds=n) for n in (0, 0, 0, 1, -1500, 100_999, 101_000)] + [
    timedelta(3),
    timedelta(100),
]

COLUMN_TYPES = {
    "change_records": {
        "record_key": pa.binary(),
        "record_value": pa.binary(),
        "topic": pa.string(),
        "partition_no": pa.int32(),
        "record_offset": pa.int64(),
        "record_ts": pa.timestamp("us", "UTC"),
        "timestamp_type": pa.int32(),
    },
    "customer": {
        "customerid": pa.int64(),
        "firstname": pa.string(),
        "lastname": pa.string(),
        "emailaddress": pa.string(),
    },
    "product": {
        "productid": pa.int64(),
        "productname": pa.string(),
        "category": pa.string(),
        "listprice": pa.float64(),
    },
    "salesorder": {
        "salesorderid": pa.int64(),
        "orderdate": pa.string(),
        "customerid": pa.int64(),
        "lineitem": pa.int32(),
        "productid": pa.int64(),
        "orderqty": pa.int32(),
        "lineitemtotal": pa.float64(),
    },
    "csv_files": {"file_name": pa.string(), "header_text": pa.string()},
    "csv_records": {
        "record_no": pa.int64(),
        "file_name": pa.string(),
        "record_text": pa.string(),
    },
}

EXPORTS = {
    "customer.csv": [
        "CustomerID,FirstName,LastName,EmailAddress,Delivery Note (free-text)",
        '1,Ada,"Lo, Jr.",a@x.test,"two\n\nbreaks, ""quoted""\n"',
        '2.0, Bo ,"NA","",back\\',
        '3,"never closed,Cy,c@x.test,',
        "x,Zoë,森",
        '4,12" pan,null,N/A,"\r\nwindows"',
        "5,a,b,c,d,",
        "",
        "  ",
        ",,,,",
        '""',
        "#6,not,a,comment,1",
        '7,"""",""""""," ",' + "long " * 30_000,
        "CustomerID,FirstName,LastName,EmailAddress,Delivery Note (free-text)",
    ],
    "product.csv": [
        "ProductID,ProductName,Category,ListPrice",
        '1,"Kite, 12""",Kites,1e3',
        "2,Pan",
        "3,a,b,4.5,too,many",
        "4,a,b,4.5,",
        '"5","NA","",  6 ',
        "",
        ",,,",
    ],
    "salesorder.csv": [
        "SalesOrderID,OrderDate,CustomerID,LineItem,ProductID,OrderQty,LineItemTotal",
        f"{LARGE_ID},2024-01-01,{LARGE_ID},1,1,2.0,3.5",
        f"{LARGE_ID}.0,19723,guest,1,1,3000000000,",
        "1000000000000000000001,2024-01-01,1,1,1,1,1",
        "5e0,2024-01-01,1,1,1,1,1",
        " 7 ,007,-1.9,NA,+2,-2.7,NaN",
        " 7 ,007,-1.9,NA,+2,-2.7,NaN",
        "8",
        "9,2024-01-01,1,1,1,1,1,memo",
    ],
    "zz [Größe]-2.v1.csv": [
        'a b,a-b,"Net, ($)",###,Code,Empty',
        "1,1.0,1e2,2024-01-01,1000000000000000000001,NA",
        "-2, 2,.5,x,1",
    ],
    "zzz.csv": ["only,a,header"],
    "NOTES.CSV": ["ignored", "because of its case"],
}


def _random_integer(rng: Random, choices: list[int]) -> object:
    value = rng.choice(choices)
    edge_cases = [f" {value} ", f"{value}.9", f"{value}e0", "x", "", None, 10**20, True]
    return rng.choice(edge_cases) if rng.random() < 0.08 else value


def _random_amount(rng: Random) -> object:
    return rng.choice(
        ["12,50", " 1.5 ", "1e400", "NaN", "2E1"] if rng.random() < 0.08 else AMOUNTS
    )


def _random_row_image(rng: Random, table: str) -> dict:
    choice = rng.choice
    if table == "customer":
        image = {
            "customerid": _random_integer(rng, CUSTOMER_IDS),
            "firstname": choice(NAMES),
        }
        extra_column = choice(
            ["tier", "Tier", "email", "batch_id", "a.b `c`", "größe", "productid"]
        )
        return image | {
            "lastname": choice([*NAMES, 5, True]),
            "emailaddress": choice(EMAILS),
            extra_column: choice([*NAMES, False]),
        }
    if table == "product":
        image = {
            "productid": _random_integer(rng, PRODUCT_IDS),
            "category": choice(CATEGORIES),
            "name": None,
            "price": None,
        }
        image[choice(["name", "productname"])] = choice(["Kite"] * 5 + NAMES[-2:])
        return image | {choice(["price", "listprice"]): _random_amount(rng)}
    if table == "shipment":
        return {
            "shipmentid": _random_integer(rng, ORDER_IDS),
            "salesorderid": _random_integer(rng, ORDER_IDS),
            "status": choice(NAMES),
        }
    return {
        "salesorderid": _random_integer(rng, ORDER_IDS),
        "lineitem": _random_integer(rng, [1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 0, 2**31]),
        "customerid": _random_integer(rng, [*CUSTOMER_IDS, 99]),
        "productid": _random_integer(rng, [*PRODUCT_IDS, 99]),
        "orderqty": _random_integer(rng, [1, 2, 0, -3, 2**31 - 1, -(2**31), 2**31]),
        "orderdate": choice([*DATES, *BAD_DATES, 19723]),
        "lineitemtotal": _random_amount(rng),
    }


def _random_record_value(rng: Random, table: str, event_time: datetime) -> bytes | None:
    choice = rng.choice
    op = choice(["r", "c", "c", "c", "u", "u", "u", "d", "d", "D", None])
    ts_ms = int(event_time.timestamp() * 1000 + 0.5)
    has_before = op in ("u", "d") and rng.random() < 0.9
    envelope = {
        "before": (
            _random_row_image(rng, table)
            if has_before
            else choice([None, None, 5, "text", [1]])
        ),
        "after": (
            _random_row_image(rng, table) if op != "d" or rng.random() < 0.1 else None
        ),
        "source": choice(
            [{"table": table, "txId": _random_integer(rng, [1] * 10 + list(range(20)))}]
            * 9
            + ["text"]
        ),
        "op": op,
        "ts_ms": choice([ts_ms] * 25 + [str(ts_ms), None, "unknown", -1, 10**17]),
    }
    text = json.dumps(envelope, ensure_ascii=False)
    if rng.random() < 0.85:
        return text.encode()
    uppercase_image = {
        name.upper(): value for name, value in _random_row_image(rng, table).items()
    }
    titlecase_image = {
        name.title(): value for name, value in _random_row_image(rng, table).items()
    }
    edge_cases = [
        json.dumps(envelope, indent=2),
        json.dumps({"schema": {}, "payload": envelope}),
        json.dumps({"payload": text}),
        json.dumps(
            {
                "payload": envelope
                | {"after": uppercase_image, "before": titlecase_image}
            }
        ),
        json.dumps(
            envelope
            | {"after": uppercase_image | titlecase_image, "before": uppercase_image}
        ),
        json.dumps(envelope | {"after": {}}),
        *(
            text[:-1],
            text[:40],
            text + "}",
            text + text,
            f"[{text}]",
            "",
            " ",
            "null",
            "5",
            "ping",
            "{}",
        ),
    ]
    return choice(
        [
            *(text.encode() for text in edge_cases),
            None,
            None,
            None,
            text.encode().replace(b"op", b"\xff"),
        ]
    )


def _generate_change_records(rng: Random, count: int) -> list[tuple]:
    tables = ["salesorder"] * 10 + ["product"] * 6 + ["customer"] * 4 + ["shipment"]
    similar_topics = [
        "dbserver1_public_product",
        "dbserver1.public.Customer",
        "mirror.dbserver1.public.product",
    ]
    other_topics = [*similar_topics, "beat", "dbserver1.public.a/b:c=%41 {x}*[y] "]
    records, offsets = [], Counter()
    for _ in range(count):
        table = rng.choice(tables)
        topic = (
            rng.choice(other_topics)
            if rng.random() < 0.03
            else f"dbserver1.public.{table}"
        )
        event_time = rng.choice(TIME_BOUNDARIES) + rng.choice(TIME_STEPS)
        value = _random_record_value(rng, table, event_time)
        for _ in range(rng.choice([1] * 15 + [2])):
            topic_partition = (topic, rng.choice([0, 0, 1, 7]))
            offsets[topic_partition] += rng.choice([1] * 20 + [2, 1000])
            key = rng.choice([None, b"", b"{}"])
            arrival_time = event_time + rng.choice(LAGS)
            record = (
                key,
                value,
                *topic_partition,
                offsets[topic_partition],
                arrival_time,
                0,
            )
            records += [record] * rng.choice([1] * 15 + [2, 3])
    records += records[:1] * (count // 2)
    rng.shuffle(records)
    return records


def _generate_dump_rows(rng: Random, table: str, count: int) -> list[tuple]:
    amounts = [*AMOUNTS, float("nan"), float("inf")]
    choices = {
        "customer": [
            [*CUSTOMER_IDS, None],
            NAMES,
            ["Lo", None],
            ["a1@x.test", "  ", None],
        ],
        "product": [[*PRODUCT_IDS, None], ["Kite", None], CATEGORIES, amounts],
        "salesorder": [
            [*ORDER_IDS, None],
            DATES + BAD_DATES,
            [*CUSTOMER_IDS, None],
            [1, 2, 3, None],
            [*PRODUCT_IDS, *range(20, 50), None],
            [1, -3, None],
            amounts,
        ],
    }
    rows = [tuple(map(rng.choice, choices[table])) for _ in range(count)]
    return rows + rows[: count // 3]


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    """Write one dataset table as Parquet."""
    column_types = COLUMN_TYPES[name.removeprefix("src_").removeprefix("prior_")]
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    pq.write_table(table, folder / f"{name}.parquet")


def write_edge_case_dataset(folder: Path, seed: int = 0, messages: int = 1500) -> None:
    """Write all dataset tables. With ``messages=0``, every table except ``csv_files`` is empty."""
    rng = Random(seed)
    write_table(folder, "change_records", _generate_change_records(rng, messages))
    for table, count in (
        ("customer", messages // 100),
        ("product", messages // 100),
        ("salesorder", messages // 15),
    ):
        unchanged_rows = _generate_dump_rows(rng, table, count)
        for prefix in ("src", "prior"):
            write_table(
                folder,
                f"{prefix}_{table}",
                unchanged_rows + _generate_dump_rows(rng, table, count),
            )
    write_table(
        folder, "csv_files", [(name, lines[0]) for name, lines in EXPORTS.items()]
    )
    csv_records = [
        (name, text) for name, lines in EXPORTS.items() for text in lines[1:] * 3
    ] + [("unlisted.csv", "1")]
    write_table(
        folder,
        "csv_records",
        [(2 * i, *record) for i, record in enumerate(csv_records)] if messages else [],
    )
