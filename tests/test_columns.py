"""Tests for column functions. All malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit, map_keys

from meterbook.functions import documents, money, text, times


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, settings):
    """Return a helper that asserts an expression on the string column ``value`` maps inputs to expected results."""
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_results(expression, expected):
        input_df = spark.createDataFrame(
            pa.table({"value": pa.array(expected, pa.string())})
        )
        results = (
            input_df.select("value", expression.alias("result")).toArrow().to_pydict()
        )
        assert dict(zip(results["value"], results["result"])) == expected

    return assert_results


def test_is_flag_set(check):
    check(
        text.is_flag_set("value"),
        {"on": True, "1": True, "ON": False, " 1": False, "": False, None: False},
    )


def test_day_count_parsing(check):
    invalid = dict.fromkeys([" 7", "7\n", "-1", "12345", "٧", "", None])
    check(text.day_count("value"), {"0": 0, "0010": 10, "9999": 9999} | invalid)


def test_date_parsing(check):
    invalid = dict.fromkeys(
        ["2023-02-29", "0000-00-00", "2024-2-9", "2024-02-09 ", "2024-02-09T00", None]
    )
    check(text.date_text("value"), {"2024-02-29": date(2024, 2, 29)} | invalid)


def test_trim_name_strips_only_ascii_padding(check):
    check(
        text.trim_name("value"),
        {"\x00\t Acme\x0b\r\n": "Acme", "\xa0Acme\f": "\xa0Acme\f"},
    )


def test_parse_minute_timestamp(check):
    invalid = dict.fromkeys(
        [
            "2024-01-10 24:00",
            "2024-02-30 00:00",
            "2024-01-10 00:00:00",
            "17/01/2024",
            "",
        ]
    )
    check(
        times.parse_minute_timestamp("value"),
        {"2024-03-10 02:30": datetime.fromisoformat("2024-03-10 02:30Z")} | invalid,
    )


def test_windows_and_billing_months_are_end_exclusive(check):
    timestamp = col("value").cast("timestamp")
    windows = {
        "2024-01-01 00:09:59.999999Z": "12-31 23:10",
        "2024-01-01 00:10:00Z": "01-01 00:10",
    }
    check(
        times.format_utc(times.window_start(timestamp), "MM-dd HH:mm"),
        windows | {"1969-12-31 23:59:59.5Z": "12-31 23:10"},
    )
    months = {
        "2024-02-01 00:29:59Z": date(2024, 1, 1),
        "2024-02-01 00:30:00Z": date(2024, 2, 1),
    }
    check(times.billing_month(timestamp), months)


def test_format_money_rounds_half_away_from_zero_without_negative_zero(check):
    amount = col("value").cast(money.CONVERTED_DECIMAL)
    expected = {
        "1234567.125": "$1 234 567,13",
        "-1234.5": "$-1 234,50",
        "-0.004": "$0,00",
        "999.995": "$1 000,00",
    }
    check(money.format_money(amount, lit("$")), expected | {"-123.005": "$-123,01"})


def test_format_money_with_custom_formats(check):
    amount = col("value").cast(money.CONVERTED_DECIMAL)
    integer_format = money.MoneyStyle(
        decimals=0, thousands_mark="$", symbol_first=False
    )
    check(
        money.format_money(amount, lit(" kr"), integer_format), {"1234.5": "1$235 kr"}
    )
    check(
        money.format_money(amount, lit(None), money.MoneyStyle(8, ".", "")),
        {"0": "0.00000000"},
    )


def test_format_plain_decimal(check):
    expected = {
        "0.50": "0.5",
        "100": "100",
        "100.010": "100.01",
        "1e-17": "0.00000000000000001",
        "0": "0",
    }
    check(
        money.format_plain_decimal(col("value").cast(money.CONVERTED_DECIMAL)), expected
    )


def test_parse_json_strict_accepts_only_valid_json_matching_schema(check):
    trailing_content = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]}']
    malformed = ["{'a':1}", '{"a":NaN}', '{"a":1,}', '{"a":1']
    non_objects = ['[{"a":1}]', '"{}"', '""', "null", "", None]
    keys = map_keys(documents.parse_json_strict("value", documents.JSON_OBJECT_TYPE))
    check(
        keys,
        {' {"b":1,"a":null}\n': ["b", "a"], "{}": []}
        | dict.fromkeys(trailing_content + malformed + non_objects),
    )


def test_json_numbers_preserve_full_precision(check):
    document = documents.parse_json_strict(
        concat(lit('{"x":'), "value", lit("}")), documents.JSON_OBJECT_TYPE
    )
    precise = "12345678901234.123456789012"
    valid = {
        precise: Decimal(precise),
        f'"{precise}"': Decimal(precise),
        "1.5e-3": Decimal("0.0015"),
        "-7": -7,
    }
    invalid = dict.fromkeys(['"n/a"', '" 1"', "true", "null", "[1]", "1e999", "1e15"])
    check(documents.figure(documents.get_json_field(document, "x")), valid | invalid)


def test_effective_total_prefers_discounted_total_when_key_exists(check):
    expected = {
        '{"total_cost":100,"total_cost_with_discount":90}': 90,
        '{"total_cost":100}': 100,
        '{"total_cost":100,"total_cost_with_discount":null}': 0,
        '{"total_cost":null,"total_cost_with_discount":90}': 90,
        '{"total_cost_with_discount":90}': 0,
    }
    check(
        documents.effective_total(
            documents.parse_json_strict("value", documents.JSON_OBJECT_TYPE)
        ),
        expected,
    )
