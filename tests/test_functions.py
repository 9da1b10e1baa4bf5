"""Tests for casts, string formatting and UTC arithmetic. Malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from dealhouse.functions import casts
from dealhouse.functions.deals import open_measures
from dealhouse.functions.instants import (
    subtract_duration,
    instant,
    utc_day,
    format_utc_timestamp,
)
from dealhouse.functions.sql_text import to_sql_literal
from dealhouse.functions.text import column_as_text
from dealhouse.session import create_small_df
from tests.helpers import collect_tuples, utc

TEN_AM = utc("2024-01-05 10:00")
CAST_CASES = {
    "money": (
        casts.MONEY,
        {
            "12": 12,
            "-0.50": Decimal("-0.5"),
            "007": 7,
            "-1.005": Decimal("-1.01"),
            "-0.004": 0,
        },
        [
            "1e3",
            "+5",
            ".5",
            "5.",
            "1,000",
            " 5",
            "5\n",
            "１２",
            "9999999999999999.995",
            "9" * 60,
        ],
    ),
    "percent": (
        casts.PERCENT,
        {"250": 250, "999.994": Decimal("999.99")},
        ["1000", "50%"],
    ),
    "wide decimal": (
        casts.decimal(),
        {"0.1234567895": Decimal("0.123456790")},
        ["NaN"],
    ),
    "integer": (
        casts.INTEGER,
        {"-3": -3, "2147483647": 2**31 - 1},
        ["12.0", "2147483648", "-"],
    ),
    "flag": (
        casts.BOOLEAN,
        {"YES": True, "t": True, "1": True, "0": False, "N": False, "False": False},
        ["on", " true", "2"],
    ),
    "date": (
        casts.DATE,
        {"2024-02-29": date(2024, 2, 29), "2026-2-3": date(2026, 2, 3)},
        [
            "2026-02-30",
            "2026",
            "2026-02",
            "26-02-03",
            "2026-02-03T00:00:00Z",
            "0000-01-01",
        ],
    ),
    "instant": (
        casts.TIMESTAMP,
        {
            "2024-01-05T10:00:00Z": TEN_AM,
            "2024-01-05T10:00:00.000+0000": TEN_AM,
            "2024-01-05 10:00:00": TEN_AM,
            "2024-01-05T12:00:00+02:00": TEN_AM,
            "2024-01-05T04:30:00.000001-0530": TEN_AM + timedelta(microseconds=1),
            "2024-03-10T02:30:00": utc("2024-03-10 02:30"),
            "1969-12-31T23:59:59.5+0000": utc("1969-12-31 23:59:59.5"),
        },
        [
            "2024",
            "2024-01-05",
            "2024-01-05T10:00Z",
            "2024-01-05T24:00:00",
            "2024-02-30T10:00:00Z",
            "2024-01-05T10:00:00.1234567Z",
            "2024-01-05T10:00:00+02",
            "2024-01-05T10:00:00+0260",
            "2024-01-05T10:00:00Z ",
        ],
    ),
}


@pytest.mark.parametrize(
    ("text_type", "readable", "unreadable"), CAST_CASES.values(), ids=CAST_CASES
)
def test_cast_parses_valid_strings_and_returns_null_otherwise(
    spark, text_type, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    input_df = create_small_df(
        spark, [(text,) for text in expected], "`odd.name` string"
    )
    assert dict(collect_tuples(input_df.select("*", text_type("odd.name")))) == expected


def test_strict_cast_accepts_blanks_and_reports_invalid_value(spark):
    def cast_strict(*values):
        input_df = create_small_df(spark, [(text,) for text in values], "n string")
        return casts.cast_columns(input_df, {"n": casts.INTEGER}, strict=True).collect()

    assert cast_strict("4", "", None) == [(4,), (None,), (None,)]
    with pytest.raises(SparkRuntimeException, match="not readable as int: 2147483648"):
        cast_strict("2147483648")


def test_column_as_text_formats_any_type_as_plain_string(spark):
    expected = {
        "12.0D": "12",
        "3.5E8": "350000000",
        "12345678.9D": "12345678.9",
        "1E-7": "0.0000001",
        "1E40": "1" + "0" * 40,
        "0D": "0",
        "float(0.1)": "0.1",
        "1200.50": "1200.5",
        "decimal(1200)": "1200",
        "true": "true",
        "' 12.0 '": " 12.0 ",
        "DATE'2024-02-03'": "2024-02-03",
        "TIMESTAMP'2024-01-05 12:00:00.25+02:00'": "2024-01-05T10:00:00.25Z",
        "named_struct('a', int(NULL), 'b', array(1))": '{"a":null,"b":[1]}',
        "parse_json('12.0')": "12",
        "parse_json('\"12.0\"')": "12.0",
        "double(NULL)": None,
    }
    input_df = spark.range(1).selectExpr(
        *(f"{sql} AS v{n}" for n, sql in enumerate(expected))
    )
    assert list(input_df.select(*map(column_as_text, input_df.schema)).first()) == [
        *expected.values()
    ]


def test_utc_arithmetic_ignores_session_timezone_dst(spark):
    after_dst_start = instant(utc("2024-03-11 02:30:00.999"))
    before_epoch = instant(utc("1969-12-31 23:59:59.5"))
    result_df = spark.range(1).select(
        utc_day(after_dst_start),
        format_utc_timestamp(subtract_duration(after_dst_start, timedelta(days=1))),
        utc_day(before_epoch),
        format_utc_timestamp(before_epoch),
    )
    assert collect_tuples(result_df) == [
        (
            date(2024, 3, 11),
            "2024-03-10T02:30:00Z",
            date(1969, 12, 31),
            "1969-12-31T23:59:59Z",
        )
    ]


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\n\\", "${system:user.name}", "%_\n--é"]
)
def test_sql_literal_round_trips_special_characters(spark, text):
    assert spark.sql(f"SELECT {to_sql_literal(text)}").first()[0] == text


def test_instant_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        instant(datetime(2024, 1, 1))


def test_weighted_amounts_are_exact_and_skip_nulls(spark):
    rows = [(200, 25), (Decimal("0.01"), Decimal("0.01")), (None, 50), (-7, None)]
    deals_df = create_small_df(
        spark, rows, "amount decimal(18,2), probability decimal(5,2)"
    )
    assert collect_tuples(deals_df.agg(*open_measures())) == [
        (4, Decimal("193.01"), Decimal("50.000001"))
    ]
    assert collect_tuples(deals_df.filter("false").agg(*open_measures())) == [(0, 0, 0)]
