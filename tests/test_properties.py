"""Property-based tests on generated inputs, including deliberately malformed strings."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st

from dealhouse.functions.casts import TIMESTAMP, INTEGER, MONEY
from dealhouse.functions.instants import format_utc_timestamp
from dealhouse.functions.text import column_as_text
from dealhouse.operators.increments import is_text_after
from dealhouse.operators.merge import upsert
from dealhouse.operators.versions import latest_batch_per_key
from dealhouse.session import create_small_df
from tests.helpers import assert_rows, collect_tuples

property_test_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)

TIMEZONES = st.integers(-18 * 60, 18 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)


def _datetime_lists(
    start: datetime, end: datetime
) -> st.SearchStrategy[list[datetime]]:
    return st.lists(st.datetimes(start, end, timezones=TIMEZONES), min_size=30)


def _make_text_df(spark, values):
    return create_small_df(spark, [(value,) for value in values], "text string")


def _parse_numbers(text: str) -> tuple[Decimal | None, int | None]:
    parts = text.removeprefix("-").split(".")
    if len(parts) > 2 or not all(part.isascii() and part.isdigit() for part in parts):
        return None, None
    with localcontext(prec=100):
        money = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    fits_int = len(parts) == 1 and -(2**31) <= int(text) < 2**31
    return money if abs(money) < 10**16 else None, int(text) if fits_int else None


@property_test_settings
@given(
    st.lists(
        st.text("0123459.-", max_size=22) | st.text("19.-+e ٣\n", max_size=4),
        min_size=60,
    )
)
def test_numeric_casts_match_reference_parser(spark, texts):
    typed_df = _make_text_df(spark, texts).select(
        "text", MONEY("text"), INTEGER("text")
    )
    assert_rows(typed_df, [(text, *_parse_numbers(text)) for text in texts])


@property_test_settings
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=30))
def test_double_round_trips_through_plain_decimal_text(spark, numbers):
    df = create_small_df(spark, [(number,) for number in numbers], "number double")
    for number, text in collect_tuples(
        df.select("number", column_as_text(df.schema["number"]))
    ):
        assert float(text) == number
        assert set(text) <= set("-0123456789.")
        assert "." not in text or text[-1] not in "0."


@property_test_settings
@given(_datetime_lists(datetime(1, 1, 3), datetime(9999, 12, 29)))
def test_timestamp_cast_preserves_instant_for_any_utc_offset(spark, timestamps):
    df = _make_text_df(spark, [ts.isoformat() for ts in timestamps])
    utc_timestamps = [ts.astimezone(UTC) for ts in timestamps]
    assert_rows(
        df.select(TIMESTAMP("text"), format_utc_timestamp(TIMESTAMP("text"))),
        [
            (ts, ts.isoformat(timespec="seconds").replace("+00:00", "Z"))
            for ts in utc_timestamps
        ],
    )


@property_test_settings
@given(_datetime_lists(datetime(2024, 2, 27), datetime(2024, 3, 3)))
def test_is_text_after_matches_timestamp_comparison(spark, timestamps):
    df = _make_text_df(spark, [ts.isoformat() for ts in timestamps])
    newer_df = df.filter(is_text_after("text", timestamps[0]))
    assert_rows(
        newer_df, [(ts.isoformat(),) for ts in timestamps if ts > timestamps[0]]
    )


@property_test_settings
@given(
    st.lists(st.lists(st.sampled_from(["a", "A", "", None]), max_size=5), max_size=4)
)
def test_latest_batch_per_key_matches_sequential_upserts(spark, batches):
    schema = "id string, batch int"
    upserted_df = backlog_df = create_small_df(spark, [], schema)
    for batch_id, ids in enumerate(batches):
        batch_df = create_small_df(
            spark, [(record_id, batch_id) for record_id in ids], schema
        )
        upserted_df = upsert(upserted_df, batch_df, ["id"])
        backlog_df = backlog_df.union(batch_df)
    assert_rows(
        latest_batch_per_key(backlog_df, "id", "batch"), collect_tuples(upserted_df)
    )
