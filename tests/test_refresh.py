"""Tests for the refresh job: load detection, per-layer checks, quarantine and history maintenance."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from dealhouse.entities import ACCOUNT, CONTACT, ENTITIES, OPPORTUNITY
from dealhouse.expected import build_expected_sql
from dealhouse.functions.instants import instant
from dealhouse.models.catalog import (
    FACT,
    HISTORY,
    LAYERS,
    get_history_table,
    load_stored_models,
)
from dealhouse.models.history import get_expired_days, reconstruct_history
from dealhouse.operators.increments import has_unprocessed_load
from dealhouse.plans import history, queries, restore
from dealhouse.plans.merges import upsert_raw
from dealhouse.plans.refresh import MAIN_JOB, Outcome, Refresh, check_results_table
from dealhouse.quality.suite import SUITE
from dealhouse.sources.archive import RUN_TIMES, Archive
from dealhouse.storage.progress import markers_table
from dealhouse.storage.tables import PublishedTable
from dealhouse.storage.warehouse import Layer
from tests.awkward import write_archive
from tests.helpers import (
    assert_rows,
    january,
    largest_partition_fraction,
    create_raw_df,
    raw_row,
    run_sql,
    collect_tuples,
)

OPPORTUNITY_MODEL = OPPORTUNITY.current_model


def _upsert_raw_rows(warehouse, entity, *rows):
    upsert_raw(
        warehouse.table(Layer.RAW, entity.table),
        create_raw_df(warehouse.spark, entity, *rows),
    )


def _get_failed_checks(result) -> set[str]:
    return {check.name for check, count in result.report.failures.items() if count}


@pytest.mark.parametrize(
    ("latest", "processed", "expected"),
    [
        (None, None, False),
        (None, 1, False),
        (2, None, True),
        (2, 1, True),
        (2, 2, False),
    ],
)
def test_has_unprocessed_load_requires_strictly_newer_load(
    spark, latest, processed, expected
):
    timestamps = (instant(day and january(day)) for day in (latest, processed))
    assert (
        spark.range(1).select(has_unprocessed_load(*timestamps)).first()[0] is expected
    )


def test_refresh_publishes_all_layers_despite_warnings_and_skips_rerun(
    spark, warehouse
):
    assert Refresh(warehouse, january(1)).run().outcome is Outcome.SKIPPED
    _upsert_raw_rows(
        warehouse, ACCOUNT, raw_row("a", name="Acme", annualrevenue="lots")
    )
    _upsert_raw_rows(
        warehouse, OPPORTUNITY, raw_row("o", accountid="a", stagename="Dreaming")
    )

    result = Refresh(warehouse, january(20)).run()
    assert (result.outcome, result.marker) == (Outcome.SUCCEEDED, january(2))
    assert set(result.report.failures) == set(SUITE)
    assert _get_failed_checks(result) == {
        "accepted_values",
        "stage_drift",
        "cast_failure_ratio",
        "freshness",
    }
    for model, layer in LAYERS.items():
        published_table = spark.catalog.getTable(warehouse.name_of(layer, model))
        assert published_table.tableType == (
            "VIEW" if layer is Layer.STAGING else "EXTERNAL"
        )

    assert Refresh(warehouse.reopened(), january(21)).run().outcome is Outcome.SKIPPED
    assert get_history_table(warehouse).days() == [date(2024, 1, 20)]
    markers_table(warehouse).clear(MAIN_JOB)
    assert Refresh(warehouse.reopened(), january(21)).run().outcome is Outcome.SUCCEEDED
    assert get_history_table(warehouse).days() == [date(2024, 1, 20), date(2024, 1, 21)]


@pytest.mark.parametrize(
    ("deal", "layer", "check", "built"),
    [
        (raw_row(None), Layer.STAGING, "not_null", []),
        (
            raw_row("o", accountid="?"),
            Layer.INTERMEDIATE,
            "relationships",
            [OPPORTUNITY_MODEL],
        ),
        (
            raw_row("o", amount="-1"),
            Layer.MARTS,
            "non_negative",
            [OPPORTUNITY_MODEL, FACT],
        ),
    ],
)
def test_check_error_stops_refresh_after_failing_layer(
    warehouse, deal, layer, check, built
):
    _upsert_raw_rows(warehouse, OPPORTUNITY, deal)
    result = Refresh(warehouse, january(3)).run()
    assert (result.outcome, result.failed_layer, _get_failed_checks(result)) == (
        Outcome.FAILED,
        layer,
        {check},
    )
    assert markers_table(warehouse).get(MAIN_JOB) is None
    errors_df = check_results_table(warehouse).read().filter("status = 'error'")
    assert_rows(errors_df.select("run_time", "check_name"), [(january(3), check)])
    tables = [OPPORTUNITY_MODEL, FACT]
    assert [
        name for name in tables if warehouse.table(LAYERS[name], name).exists()
    ] == built


def test_next_refresh_recovers_from_crash_before_marts(warehouse, monkeypatch):
    def raise_executor_lost(_):
        raise OSError("executor lost")

    warehouse.buckets = 2
    _upsert_raw_rows(
        warehouse, OPPORTUNITY, raw_row("o", amount="1"), raw_row("p", amount="5")
    )
    Refresh(warehouse, january(3)).run()
    _upsert_raw_rows(warehouse, OPPORTUNITY, raw_row("o", 3, 4, amount="2"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Refresh, "build_marts", raise_executor_lost)
        Refresh(warehouse, january(5)).run()
    assert markers_table(warehouse).get(MAIN_JOB) == january(2)
    assert_rows(load_stored_models(warehouse)(FACT).select("amount"), [(1,), (5,)])

    assert Refresh(warehouse.reopened(), january(5)).run().marker == january(4)
    assert_rows(
        load_stored_models(warehouse)(HISTORY).selectExpr(
            "day(snapshot_date)", "amount"
        ),
        [(3, 1), (3, 5), (5, 2), (5, 5)],
    )


def test_load_during_refresh_is_deferred_to_next_run(warehouse, monkeypatch):
    original_build_marts = Refresh.build_marts

    def load_then_build_marts(job):
        _upsert_raw_rows(warehouse, CONTACT, raw_row("late", 3, 4))
        original_build_marts(job)

    _upsert_raw_rows(warehouse, CONTACT, raw_row("c"))
    monkeypatch.setattr(Refresh, "build_marts", load_then_build_marts)
    assert Refresh(warehouse, january(5)).run().marker == january(2)


def test_invalid_rows_are_quarantined_with_first_matching_reason(warehouse):
    cases_by_entity = {
        ACCOUNT: [
            (raw_row("a", 1), None),
            (raw_row("a", 1), "repeated_id"),
            (raw_row("a", 2, isdeleted="true"), "repeated_id"),
            (raw_row("undated", None), "null_stamp"),
            (raw_row("deleted", None, isdeleted="y"), None),
        ],
        CONTACT: [(raw_row(None), "null_id")] * 2 + [(raw_row("c", None), None)],
        OPPORTUNITY: [
            (raw_row("fine", accountid="a"), None),
            (raw_row("loose"), None),
            (raw_row("both", accountid="?", amount="-1"), "negative_amount"),
            (raw_row("of undated", accountid="undated"), "orphan"),
            (raw_row("of deleted", accountid="deleted"), "orphan"),
            (raw_row("deleted", amount="-1", isdeleted="1"), None),
        ],
    }
    for entity, cases in cases_by_entity.items():
        _upsert_raw_rows(warehouse, entity, *(row for row, _ in cases))

    assert (
        Refresh(warehouse, january(3), quarantine=True).run().outcome
        is Outcome.SUCCEEDED
    )
    get_model = load_stored_models(warehouse)
    for entity, cases in cases_by_entity.items():
        rejected_df = warehouse.table(
            Layer.QUARANTINE, f"rejected_{entity.table}"
        ).read()
        assert_rows(
            rejected_df.select("id", "systemmodstamp", "quarantine_reason"),
            [
                (row["id"], row["systemmodstamp"], reason)
                for row, reason in cases
                if reason
            ],
        )
        staged_df = get_model(entity.staging_model).select(entity.key)
        assert_rows(staged_df, [(row["id"],) for row, reason in cases if not reason])
    assert_rows(get_model(FACT).select("opportunity_id"), [("fine",), ("loose",)])


def test_quarantine_removes_invalid_row_merged_by_failed_run(warehouse):
    _upsert_raw_rows(
        warehouse, OPPORTUNITY, raw_row("good", amount="1"), raw_row("bad", amount="-1")
    )
    assert Refresh(warehouse, january(3)).run().failed_layer is Layer.MARTS
    assert (
        Refresh(warehouse, january(3), quarantine=True).run().outcome
        is Outcome.SUCCEEDED
    )
    assert_rows(
        load_stored_models(warehouse)(FACT).select("opportunity_id"), [("good",)]
    )


def test_scheduled_refreshes_match_a_row_by_row_replay(spark, sample):
    source_rows = run_sql(sample, build_expected_sql("delivered_rows")).to_pylist()
    states = {entity.source_object: {} for entity in ENTITIES}
    expected, marker, history_rows = [], None, 0
    for run_number, run_time in enumerate([RUN_TIMES[0], *RUN_TIMES], start=1):
        extracted_rows = sorted(
            (row for row in source_rows if row["extracted_at"] < run_time),
            key=lambda row: row["extracted_at"],
        )
        last_extracted_at = {
            (row["sf_object"], row["id"]): row["extracted_at"] for row in extracted_rows
        }
        if extracted_rows[-1]["extracted_at"] == marker:
            outcome = ("skipped", None)
        elif any(row["id"] is None for row in extracted_rows):
            outcome = ("failed", "staging")
        else:
            watermarks = {
                n: max(filter(None, s.values()), default=None)
                for n, s in states.items()
            }
            for row in extracted_rows:
                name, changed_at = row["sf_object"], row["changed_at"]
                is_current = (
                    row["is_live"]
                    and row["extracted_at"] == last_extracted_at[name, row["id"]]
                )
                if is_current and (
                    marker is None or (changed_at and changed_at >= watermarks[name])
                ):
                    prev_changed_at = states[name].get(row["id"])
                    states[name][row["id"]] = max(
                        filter(None, [changed_at, prev_changed_at]), default=None
                    )
            outcome = ("succeeded", None)
            marker = extracted_rows[-1]["extracted_at"]
            history_rows += len(states["Opportunity"])
        row_counts = (
            len(states[name]) for name in ("Contact", "Account", "Opportunity")
        )
        expected.append((run_number, *outcome, marker, *row_counts, history_rows))
    assert {row[1] for row in expected} == {"succeeded", "skipped", "failed"}
    assert collect_tuples(queries.refresh_warehouse(spark, sample)) == expected


def test_unchanged_tables_are_not_recounted(spark, tmp_path, monkeypatch):
    original_row_count = PublishedTable.row_count
    counted_tables = []

    def row_count_spy(table):
        counted_tables.append(table.name)
        return original_row_count(table)

    monkeypatch.setattr(PublishedTable, "row_count", row_count_spy)
    archive_dir = write_archive(
        tmp_path, landed_opportunities=[raw_row("o"), raw_row(None, pulled=4)]
    )
    runs_df = queries.refresh_warehouse(
        spark, archive_dir, [january(3), january(3), january(5)]
    )
    assert_rows(
        runs_df.select(
            "outcome", "dim_accounts_rows", "fact_opportunities_rows", "history_rows"
        ),
        [(outcome, 0, 1, 1) for outcome in ("succeeded", "skipped", "failed")],
    )
    assert len(counted_tables) == 4


def test_backfill_is_idempotent_and_point_in_time_correct(spark, warehouse):
    rows = [
        raw_row("o", 5, 6, amount="5"),
        raw_row("o", 1, 8, amount="1"),
        raw_row("p", 1, 8),
    ]
    for _ in range(2):
        history.backfill(warehouse, create_raw_df(spark, OPPORTUNITY, *rows))
    history_df = history.read_history(warehouse)
    assert_rows(
        history_df.selectExpr("opportunity_id", "day(snapshot_date)", "amount"),
        [("o", 6, 5), ("o", 8, 5), ("p", 8, None)],
    )


def test_retention_keeps_last_seven_days_and_last_snapshot_of_each_week():
    days = {date(2024, 12, 27) + timedelta(n) for n in range(19)} - {date(2025, 1, 5)}
    retained_days = days - set(get_expired_days(days))
    recent_days = {date(2025, 1, day) for day in range(8, 15)}
    assert retained_days == {date(2024, 12, 29), date(2025, 1, 4)} | recent_days
    assert get_expired_days(retained_days) == get_expired_days([]) == []


def test_duplicate_snapshot_row_before_marker_fails_refresh(spark, warehouse, sample):
    restore.restore_history(Archive(spark, sample), warehouse)
    markers_table(warehouse).put(MAIN_JOB, january(1), january(1))
    _upsert_raw_rows(warehouse, OPPORTUNITY, raw_row("o"))
    result = Refresh(warehouse, january(3)).run()
    assert (result.failed_layer, _get_failed_checks(result)) == (
        Layer.MARTS,
        {"snapshot_grain"},
    )
    assert markers_table(warehouse).get(MAIN_JOB) == january(1)


def test_refresh_processes_later_load_with_same_timestamp(warehouse):
    _upsert_raw_rows(warehouse, ACCOUNT, raw_row("a"))
    assert Refresh(warehouse, january(3)).run().outcome is Outcome.SUCCEEDED
    _upsert_raw_rows(warehouse, OPPORTUNITY, raw_row("o"))
    outcomes = [
        Refresh(warehouse.reopened(), january(3)).run().outcome for _ in range(2)
    ]
    assert outcomes == [Outcome.SUCCEEDED, Outcome.SKIPPED]
    assert_rows(load_stored_models(warehouse)(FACT).select("opportunity_id"), [("o",)])


def test_backfill_is_partitioned_by_output_row_count(spark):
    rows = [raw_row(str(opportunity_id), pulled=1) for opportunity_id in range(1_000)]
    rows += [raw_row("0", day, day) for day in range(2, 21)]
    history_df = reconstruct_history(
        create_raw_df(spark, OPPORTUNITY, *rows), rows_per_task=500
    )
    daily_counts_df = history_df.groupBy("snapshot_date").count()
    assert_rows(daily_counts_df, [(january(day).date(), 1_000) for day in range(1, 21)])
    assert largest_partition_fraction(history_df) < 1 / 20
