"""Tests for data quality check edge cases and the composition of the check suite."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from unittest.mock import Mock

import pytest

from dealhouse.entities import ENTITIES, OPPORTUNITY
from dealhouse.functions.casts import MONEY
from dealhouse.functions.instants import instant
from dealhouse.models import catalog
from dealhouse.models.current import current_state
from dealhouse.plans.screening import quarantine_invalid_rows
from dealhouse.quality import checks, queries
from dealhouse.quality.suite import SUITE, QualityReport, run_checks, select_checks
from dealhouse.session import create_small_df
from dealhouse.storage.scratch import materialize
from dealhouse.storage.warehouse import Layer
from tests.helpers import (
    assert_rows,
    january,
    get_physical_plan,
    create_raw_df,
    raw_row,
    count_rows_read,
)


def test_select_checks_filters_by_tag():
    assert Counter(check.severity for check in SUITE) == {
        "error": 21,
        "warn": 5,
        "info": 1,
    }
    assert len(select_checks("warn", "info")) == 6
    assert [
        len(select_checks(layer)) for layer in ("staging", "intermediate", "marts")
    ] == [8, 8, 11]
    with pytest.raises(ValueError, match="no check is tagged warning"):
        select_checks("warning")


def test_report_fails_only_on_error_severity():
    assert QualityReport(dict.fromkeys(select_checks("warn", "info"), 1)).passed
    assert not QualityReport(dict.fromkeys(select_checks("non_negative"), 1)).passed


def test_every_check_fails_when_all_rules_are_violated(spark):
    invalid_df = spark.range(3).selectExpr(
        *(f"if(id > 0, 'x', NULL) AS {entity.key}" for entity in ENTITIES),
        *(f"'?' AS {name}" for name in ("account_type", "stage_name", "annualrevenue")),
        "-1 AS amount",
        "date(NULL) AS snapshot_date",
        "timestamp(NULL) AS systemmodstamp",
        "timestamp_seconds(0) AS extracted_at",
        "date_from_unix_date(int(2 * id)) AS close_date",
    )
    orphan_df = invalid_df.replace("x", "y", "account_id")
    report = run_checks(
        spark,
        lambda model: orphan_df if "opportunit" in model else invalid_df,
        january(1),
    )
    assert all(report.failures[check] for check in SUITE)


def _make_model_df(spark, rows):
    """Materialize (key, label, day) rows as a DataFrame with every model's grouping columns."""
    model_df = create_small_df(
        spark, rows, "key string, label string, day int"
    ).selectExpr(
        *(f"key AS {entity.key}" for entity in ENTITIES),
        *(f"label AS {name}" for name in ("account_type", "stage_name")),
        *(
            f"timestamp_seconds(day) AS {name}"
            for name in ("systemmodstamp", "extracted_at")
        ),
        "date_from_unix_date(day) AS snapshot_date",
    )
    return materialize(model_df.coalesce(2))


@pytest.mark.parametrize(
    ("model", "name"),
    [
        ("stage_opportunities", "accepted_values"),
        ("current_opportunities", "unique"),
        (catalog.HISTORY, "snapshot_grain"),
    ],
)
def test_null_keys_are_counted_without_extra_scan(spark, model, name):
    df = _make_model_df(spark, [(str(n), "?", 1) for n in range(50)])
    selected = [
        check for check in select_checks(name, "not_null") if check.model == model
    ]
    assert (
        count_rows_read(
            spark, lambda: run_checks(spark, lambda _: df, january(1), selected)
        )
        == 50
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, "Closed Won", 1), ("a", None, None), ("", "?", 1)],
        [(None, "?", None), (None, None, 1), (None, "Partner", 2), ("a", "", 1)] * 2,
    ],
    ids=["empty", "single nulls", "copies"],
)
def test_shared_scan_counts_match_individual_checks(spark, rows):
    model_df = _make_model_df(spark, rows)
    check_names = ("not_null", "unique", "accepted_values", "snapshot_grain")
    model_names = ("stage_accounts", "current_accounts", catalog.HISTORY)
    selected = [
        check for check in select_checks(*check_names) if check.model in model_names
    ]
    expected = {
        check: check.violations(lambda _: model_df, january(1)).count()
        for check in selected
    }
    assert (
        run_checks(spark, lambda _: model_df, january(1), selected).failures == expected
    )


@pytest.mark.parametrize(
    ("good", "bad", "fires"), [(95, 5, False), (94, 6, True), (0, 0, False)]
)
def test_cast_failure_check_fails_only_above_threshold(spark, good, bad, fires):
    rows = [("1",)] * good + [(" ",)] * bad + [("",), (None,)]
    result_df = checks.cast_failure_ratio(
        create_small_df(spark, rows, "n string"), "n", MONEY
    )
    assert_rows(result_df, [(good + bad, good, bad / 100, fires)])


def test_freshness_fails_when_load_is_missing_or_over_a_week_old(spark):
    check_times = [instant(january(9)), instant(january(9) + timedelta.resolution)]

    def get_stale_flags(*rows) -> list[bool]:
        result_df = checks.evaluate_freshness(
            create_raw_df(spark, OPPORTUNITY, *rows), check_times
        )
        return [row.fires for row in result_df.orderBy("checked_at").collect()]

    assert get_stale_flags(raw_row("o", pulled=2)) == [False, True]
    assert get_stale_flags() == [True, True]


def test_null_keys_count_as_duplicates_for_grain_but_not_uniqueness(spark):
    df = create_small_df(
        spark, [(None,), (None,), ("a",), ("A",), ("",), ("",)], "k string"
    )
    assert_rows(checks.find_duplicate_keys(df, ["k"]), [(None, 2), ("", 2)])
    assert_rows(checks.find_duplicate_values(df, "k"), [("", 2)])


def test_null_parent_key_does_not_mask_orphans(spark):
    child_df = create_small_df(spark, [("a",), ("",), (None,)], "link string")
    parent_df = create_small_df(spark, [("a",), (None,)], "k string")
    assert_rows(checks.find_orphans(child_df, "link", parent_df, "k"), [("",)])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("links", "accounts", "orphaned"),
    [
        (["a", "gone", None] * 20 + [""], ["a", "a", None], 21),
        (["a", None], ["a"], 0),
        (["a", "a", None], [], 2),
        ([], ["a"], 0),
    ],
)
def test_orphans_are_counted_from_one_scan_of_each_model(
    spark, links, accounts, orphaned
):
    child_df, parent_df = (
        _make_model_df(spark, [(k, None, 1) for k in keys])
        for keys in (links, accounts)
    )
    check = select_checks("relationships")[0]

    def get_model(name):
        return parent_df if "accounts" in name else child_df

    def assert_orphan_count() -> None:
        assert run_checks(spark, get_model, january(1), [check]).failures == {
            check: orphaned
        }

    assert count_rows_read(spark, assert_orphan_count) <= len(links) + len(accounts)


def test_find_missing_days_with_null_dates_counted_as_today(spark):
    df = create_small_df(
        spark, [(date(2024, 3, 9),), (date(2024, 3, 12),), (None,)], "day date"
    )
    counts_df = checks.count_by_day(df, "day", date(2024, 3, 14), "deals")
    assert_rows(
        checks.find_missing_days(counts_df, "deals"),
        [(date(2024, 3, d), 0) for d in (10, 11, 13)],
    )


@pytest.mark.parametrize(
    ("query", "objects"),
    [
        (queries.check_not_null, 3),
        (queries.check_unique, 3),
        (queries.check_relationships, 2),
    ],
)
def test_checks_rank_each_object_once(spark, sample, monkeypatch, query, objects):
    monkeypatch.setattr(
        catalog, "materialize", materialize_spy := Mock(wraps=catalog.materialize)
    )
    assert "Window" not in get_physical_plan(query(spark, sample))
    assert materialize_spy.call_count == objects
    assert all(
        len(call.args[0].columns) <= 2 for call in materialize_spy.call_args_list
    )


@pytest.mark.usefixtures("as_if_large")
def test_current_state_is_built_from_accepted_rows_without_a_shuffle(spark, warehouse):
    for entity in ENTITIES:
        raw_df = create_raw_df(
            spark, entity, raw_row("a", 1), raw_row("a", 2), raw_row(None)
        )
        warehouse.table(Layer.RAW, entity.table).replace(raw_df, "id")
    for entity, accepted_table in quarantine_invalid_rows(warehouse).items():
        current_df = current_state(spark.table(accepted_table), entity)
        assert_rows(
            current_df.select(entity.key, "systemmodstamp"), [("a", january(2))]
        )
        assert "Exchange" not in get_physical_plan(current_df)
