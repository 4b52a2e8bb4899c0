from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from changelake.frames import create_small_dataframe
from changelake.functions.names import normalize_columns, sanitize_name
from changelake.functions.times import millis_between, utc, utc_day, utc_hour
from changelake.functions.values import (
    to_money,
    parse_date,
    parse_integer,
    parse_double,
)
from tests.support import collect_rows, spark_settings


def assert_column_results(spark, column, cases, data_type="string"):
    """Assert that an expression on ``value`` gives the results in ``cases``, with ANSI mode on and off."""
    for ansi in ("true", "false"):
        with spark_settings(spark, {"spark.sql.ansi.enabled": ansi}):
            df = create_small_dataframe(
                spark, [(value,) for value in cases], f"value {data_type}"
            )
            assert dict(collect_rows(df.select("value", column))) == cases


def test_parse_integer_truncates_fractional_part(spark):
    valid = {
        "12": 12,
        " +12 ": 12,
        "12.0": 12,
        "-2.7": -2,
        "007": 7,
        f"{2**63 - 1}.9": 2**63 - 1,
    }
    invalid = ["", "x", "1e3", "1,5", "\t1", "1\n", "0x1F", "١٢", str(2**63), None]
    assert_column_results(
        spark, parse_integer(col("value")), valid | dict.fromkeys(invalid)
    )


def test_parse_integer_returns_null_on_int32_overflow(spark):
    assert_column_results(
        spark,
        parse_integer(col("value"), "int"),
        {str(-(2**31)): -(2**31), str(2**31): None},
    )


def test_parse_double_accepts_only_finite_decimals(spark):
    valid = {"1.5": 1.5, " -2E1 ": -20.0, ".5": 0.5, "3": 3.0}
    invalid = ["12,50", "NaN", "Infinity", "1e400", "1.5d", "0x1p3", ""]
    assert_column_results(
        spark, parse_double(col("value")), valid | dict.fromkeys(invalid)
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-1-5",
        "19723",
        "2024-01-05 00:00:00",
        " 2024-01-05",
        "0000-01-01",
    ]
    assert_column_results(
        spark,
        parse_date(col("value")),
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_to_money_rounds_half_away_from_zero(spark):
    cases = {
        2.00005: Decimal("2.0001"),
        -2.00005: Decimal("-2.0001"),
        1e-7: Decimal(0),
        1e14: None,
    }
    assert_column_results(spark, to_money("value"), cases, "double")


def test_time_functions_ignore_session_time_zone_and_handle_pre_epoch_timestamps(spark):
    timestamp = utc("1969-12-31 23:59:59.9995")
    with spark_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_column_results(
            spark, utc_day("value"), {timestamp: date(1969, 12, 31)}, "timestamp"
        )
        assert_column_results(
            spark, utc_hour("value"), {timestamp: utc("1969-12-31 23:00")}, "timestamp"
        )
        assert_column_results(
            spark,
            millis_between(lit(utc("1970-01-01")), "value"),
            {timestamp: -1},
            "timestamp",
        )


@pytest.mark.parametrize(
    ("name", "safe"),
    [
        ("SalesOrderID", "salesorderid"),
        ("Unit Price ($)", "unit_price"),
        ("a - b.c", "a___b_c"),
        ("_2024 Größe_", "2024_größe"),
        ("%%%", "table"),
    ],
)
def test_sanitize_name(name, safe):
    assert sanitize_name(name) == safe


def test_normalize_columns_rejects_colliding_names(spark):
    with pytest.raises(ValueError, match="a_b"):
        normalize_columns(spark.sql("select 1 as `a b`, 2 as `A-B`"))
