"""Test column expressions with ANSI mode enabled and disabled."""

import math
from datetime import datetime
from decimal import Decimal

import pytest

from storelake.functions.money import to_decimal_amount
from storelake.functions.parsing import parse_integer, parse_double, parse_timestamp
from storelake.functions.retail import anomaly_flag, product_category, store_number
from storelake.sources.device_files import count_fields
from tests.support import create_df, temporary_conf

TEXT_CASES = {
    parse_timestamp: {
        "2024-03-10": datetime(2024, 3, 10),
        " 2024-03-10 02:30 ": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:01.25Z": datetime(2024, 3, 10, 2, 30, 1, 250_000),
        "2024-03-01T02:00:00+05:30": datetime(2024, 2, 29, 20, 30),
        "2024-12-31 20:00:00-08:00": datetime(2025, 1, 1, 4),
        **dict.fromkeys(
            ["2024-02-30", "2024-03-10 24:00:00", "10/03/2024", "now", "", None]
        ),
        **dict.fromkeys(["2024-03-10T02:30:00+25:00", "2024-03-10T02:30:00+01:75"]),
    },
    parse_double: {
        "01": 1.0,
        " -1.5 ": -1.5,
        "1.2e3": 1200.0,
        ".5": 0.5,
        **dict.fromkeys(
            ["NaN", "Infinity", "1e999", "31,5", "88.2F", "1d", "0x1p3", "", None]
        ),
    },
    parse_integer: {
        " +007 ": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(["2147483648", "2.5", "1e3", "٣", "", None]),
    },
    store_number: {
        **dict.fromkeys(
            ["Store-007", "7", " Store-7 ", "Store-Store-007", "0Store-7"], 7
        ),
        **dict.fromkeys(["store-7", "Store-", "Store-1.5", "Store‐7", "Booth-7", None]),
    },
    product_category: {
        "Tablet": "Electronics",
        "Printer": "Peripherals",
        "Smartwatch": "Wearables",
        **dict.fromkeys(["tablet", "Tablet ", "Unknown", "", None]),
    },
    anomaly_flag: {
        **dict.fromkeys(["1", "01", " 1 ", "1.0", "1e0"], 1),
        **dict.fromkeys(["0", "2", "-1", "1.9", "true", "", None], 0),
    },
    count_fields: {"a": 1, ",,": 3, 'a,"b,c",d': 3, r'"a\",b",c': 2},
}


@pytest.fixture(params=["true", "false"], autouse=True)
def ansi_mode(spark, request):
    with temporary_conf(spark, "spark.sql.ansi.enabled", request.param):
        yield


@pytest.mark.parametrize("function", TEXT_CASES)
def test_parses_string_inputs(spark, function):
    df = create_df(spark, "text string", [(text,) for text in TEXT_CASES[function]])
    assert dict(df.select("text", function("text")).collect()) == TEXT_CASES[function]


def test_amounts_are_rounded_and_non_finite_values_are_null(spark):
    amounts_df = create_df(
        spark, "amount double", [(0.1,), (-0.1234567,), (math.nan,), (-math.inf,)]
    )
    actual = [
        value for (value,) in amounts_df.select(to_decimal_amount("amount")).collect()
    ]
    assert actual == [Decimal("0.1"), Decimal("-0.123457"), None, None]
