"""Tests for CDC envelope parsing. All messages, including the deliberately corrupted ones, are synthetic."""

import json
import math
import re
from random import Random

import pytest

from changelake.entities import (
    CUSTOMER,
    ENTITIES,
    ORDER_LINE,
    PRODUCT,
    Entity,
    Field,
    FieldType,
    topic_name,
)
from changelake.operators.changes import (
    get_current_state,
    read_changes,
    get_state_as_of,
)
from changelake.operators.envelope import (
    extract_after_images,
    project_mapped_fields,
    parse_envelopes,
)
from changelake.operators.validation import rejected, repair, validate
from changelake.plans.inspection import count_coercions
from changelake.sources.datasets import read_log
from tests.awkward import LARGE_ID
from tests.support import (
    assert_same_rows,
    at,
    get_final_plan,
    line,
    make_change_log,
    message,
    record,
    make_records_df,
    collect_rows,
)

WELL_FORMED = (
    b'{"before":null,"after":{"productid":41000000017,"name":"K\\"\xc3\xa9","price":12.5,"tags":[1,true]},'
    b'"source":{"txId":7},"op":"u","ts_ms":1704067200000}'
)


def generate_corrupted_messages(count):
    rng = Random(0)
    for _ in range(count):
        position = rng.randrange(len(WELL_FORMED) + 1)
        inserted = bytes(
            rng.choices(b"{}[]\",:'\\.eE-+0 \n\x00\xffN", k=rng.randrange(3))
        )
        yield WELL_FORMED[:position] + inserted + WELL_FORMED[
            position + rng.choice([0, 0, 1, 1, 2, 9, 1000]) :
        ]


def parse_in_python(value):
    """Parse a message with Python's JSON parser and return ``(is_json_object, product_id, price)``."""
    try:
        envelope = json.loads(value.decode(), parse_int=str, parse_float=str)
    except ValueError:
        return False, None, None
    if not isinstance(envelope, dict) or not isinstance(envelope.get("after"), dict):
        return isinstance(envelope, dict), None, None
    id_match = re.fullmatch(
        r" *([+-]?\d+)(\.\d*)? *", str(envelope["after"].get("productid"))
    )
    price = float(envelope["after"].get("price", "inf"))
    return True, id_match and int(id_match[1]), price if math.isfinite(price) else None


def test_parsing_corrupted_messages_matches_strict_parser(spark):
    values = list(dict.fromkeys(generate_corrupted_messages(30_000)))

    parsed_df = parse_envelopes(
        make_change_log(spark, "product", values).repartition(4),
        project_mapped_fields(PRODUCT),
    )

    actual = parsed_df.select(
        "record_value", "has_envelope", "after.productid", "after.price"
    )
    assert_same_rows(actual, [(value, *parse_in_python(value)) for value in values])


def test_large_ids_keep_full_precision_across_formats(spark):
    literals = [
        f"{LARGE_ID}",
        f"{LARGE_ID}.0",
        f"{LARGE_ID}.9",
        f'" {LARGE_ID} "',
        "5e0",
        '"x"',
        "true",
        "[5]",
    ]
    log = make_change_log(
        spark,
        "customer",
        [f'{{"after": {{"customerid": {text}}}}}' for text in literals],
    )

    assert (
        collect_rows(extract_after_images(log, CUSTOMER).select("customer_id"))
        == [(LARGE_ID,)] * 4
    )


@pytest.mark.parametrize(
    "other_field", ['"customerid":1', '"customerid":"1"', '"customerid":1.0']
)
def test_string_fields_preserve_raw_json_literals(spark, other_field):
    literals = ["19723", "true", "1.50", "1e3", "4100000001.0", '{"rate":[1.50,"2.5"]}']
    literals += ["1e400", "-1e400", "-0", "0", "[-0,1e400]"]
    log = make_change_log(
        spark,
        "customer",
        [f'{{"after":{{{other_field},"lastname":{text}}}}}' for text in literals],
    )

    assert_same_rows(
        extract_after_images(log, CUSTOMER).select("last_name"), zip(literals)
    )
    assert_same_rows(parse_envelopes(log).select("after.lastname"), zip(literals))


def test_values_cannot_escape_or_spoof_parser_wrappers(spark):
    valid_json = '{"after":{"customerid":1}}'
    injections = [
        valid_json + suffix
        for suffix in (
            ",null]} junk",
            ',null],"x":[1',
            ",{}]}",
            "]}",
            f'],"values":[{valid_json}',
        )
    ]
    spoofed_marker = {
        "after": {"customerid": "2", "lastname": "changelake-decimal:Bob"}
    }

    images_df = extract_after_images(
        make_change_log(spark, "customer", [*injections, spoofed_marker]), CUSTOMER
    )

    assert collect_rows(images_df.select("customer_id", "last_name")) == [
        (2, "changelake-decimal:Bob")
    ]


def test_legacy_field_is_used_only_when_current_field_is_missing_or_null(spark):
    images = [{}, {"price": None}, {"price": 1}, {"price": "12,50"}]
    log = make_change_log(
        spark,
        "product",
        [
            message("c", 0, {"productid": 1, "listprice": 9, **image})
            for image in images
        ],
    )

    assert collect_rows(extract_after_images(log, PRODUCT).select("price")) == [
        (9.0,),
        (9.0,),
        (1.0,),
        (None,),
    ]


def test_event_time_falls_back_to_arrival_time(spark):
    ts_values = [60_000 + 1_704_067_200_000, "1704067320000", None, -1, 10**17, "soon"]
    log = make_records_df(
        spark,
        [
            record("customer", n, {"ts_ms": value}, arrived=9)
            for n, value in enumerate(ts_values)
        ],
    )

    assert collect_rows(parse_envelopes(log).select("event_time")) == [
        (at(minute),) for minute in (1, 2, 9, 9, 9, 9)
    ]


def test_entities_can_declare_same_field_name_with_different_types(spark):
    fields = (
        Field("storeid", "store_id", FieldType.LONG),
        Field("category", "size_class", FieldType.INT),
    )
    store = Entity("store", topic_name("store"), ("store_id",), fields)
    records = [
        record("store", 0, message("c", 0, {"storeid": 1, "category": 3.0})),
        record("product", 0, message("c", 0, {"productid": 2, "category": "Kites"})),
    ]

    changes_df = read_changes(make_records_df(spark, records), store, PRODUCT)

    assert collect_rows(changes_df.select("row_id", "size_class", "category")) == [
        (1, 3, None),
        (2, None, "Kites"),
    ]


def test_changes_are_applied_by_event_time_per_order_line(spark):
    log = make_change_log(
        spark,
        "salesorder",
        [
            message("c", 1, line(1, 1, orderqty=1)),
            message("c", 1, line(1, 2, orderqty=2)),
            message("d", 5, before=line(1, 1)),
            message("u", 3, line(1, 1, orderqty=7)),
            None,
        ],
    )

    assert_same_rows(
        get_current_state(log, ORDER_LINE).select("line_item", "quantity"), [(2, 2)]
    )
    assert_same_rows(
        get_state_as_of(log, ORDER_LINE, at(3)).select("line_item", "quantity"),
        [(1, 7), (2, 2)],
    )


def test_repair_normalizes_field_names_and_preserves_values(spark):
    wrapped = f'{{"payload":{{"op":"c","after":{{"CustomerID":{LARGE_ID}.0,"NOTE":"A 1.5,","Note":1.50}}}}}}'

    [(value,)] = collect_rows(
        repair(make_change_log(spark, "customer", [wrapped])).select("record_value")
    )

    assert json.loads(value, parse_float=str) == {
        "op": "c",
        "after": {"customerid": f"{LARGE_ID}.0", "note": "1.50"},
    }


def test_coercions_are_counted_by_outcome(spark):
    images = [line(1, orderqty=qty) for qty in (2, None, 2.0, " 2", 2.75, "two")] + [
        line(1, orderdate="2024-1-5")
    ]

    report = count_coercions(
        make_change_log(
            spark, "salesorder", [message("c", 0, image) for image in images]
        )
    )

    expected = [
        ("orderqty", "respelled", 2, " 2"),
        ("orderqty", "truncated", 1, "2.75"),
        ("orderqty", "unreadable", 1, "two"),
        ("orderdate", "unreadable", 1, "2024-1-5"),
    ]
    assert_same_rows(report.drop("entity"), expected)


def test_filters_are_pushed_down_without_duplicating_json_parsing(spark, small_shop):
    log = read_log(spark, small_shop.path, spread=False)

    plan = get_final_plan(rejected(validate(log, ENTITIES)))

    assert "PushedFilters: [In(topic" in plan
    # Every message is parsed once. The other two parses are in the fallback branch for irregular messages.
    assert [
        node.count("from_json(") for node in plan.splitlines() if "from_json(" in node
    ] == [2, 1]
    assert "Exchange" not in plan
