"""Test reports with no exact SQL equivalent, optional filters, and the main reports' query plans."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import pytest

from dealhouse.analytics import accounts, queries
from dealhouse.expected import build_expected_sql
from dealhouse.models.catalog import DIMENSION, FACT, derive_models
from dealhouse.sources.archive import Archive
from tests.helpers import assert_rows, get_physical_plan, run_sql, collect_tuples


@pytest.mark.parametrize(
    ("filters", "condition"),
    [
        (accounts.DealFilters(), "true"),
        (
            accounts.DealFilters(closing_until=date(2024, 1, 31)),
            "close_date <= '2024-01-31'",
        ),
        (accounts.DealFilters(active=False), "NOT is_active"),
        (accounts.DealFilters(stages=[]), "false"),
    ],
)
def test_each_filter_is_optional(spark, awkward, filters, condition):
    models = derive_models(Archive(spark, awkward))
    actual_df = accounts.filter_open_deals(models(FACT), models(DIMENSION), filters)
    expected_sql = f"SELECT opportunity_id FROM ({build_expected_sql('open_deals')}) WHERE {condition}"
    assert_rows(
        actual_df.select("opportunity_id"),
        collect_tuples(run_sql(awkward, expected_sql)),
    )


def test_report_prunes_columns_and_reduces_rows_before_shuffle(spark, awkward):
    plan = get_physical_plan(queries.open_deals_by_industry(spark, awkward))
    assert (
        "struct<id:string,industry:string,isdeleted:string,systemmodstamp:string,"
        in plan
    )
    assert "nextstep" not in plan
    assert plan.count("row_number(), 1, Partial") == 2


def test_win_probabilities_match_fixed_point_iteration(spark, sample):
    rows = run_sql(sample, build_expected_sql("history_rows")).select(
        ["previous_stage", "stage_name"]
    )
    transitions = defaultdict(Counter)
    for source, target in collect_tuples(rows):
        if None not in (source, target) and source != target:
            transitions[source][target] += 1
    win_probs = {
        name: float(name == "Closed Won")
        for _, name in collect_tuples(rows)
        if name is not None
    }
    for _ in range(2_000):
        for stage in transitions.keys() - {"Closed Won", "Closed Lost"}:
            win_probs[stage] = fmean(
                [win_probs[next_stage] for next_stage in transitions[stage]],
                transitions[stage].values(),
            )
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(queries.stage_win_chances(spark, sample))
    }
    assert actual == {
        s: (transitions[s].total(), pytest.approx(p, abs=1e-12))
        for s, p in win_probs.items()
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.contact_duplicate_groups,
        queries.open_deals_by_geography,
        queries.owner_scorecard,
        queries.stage_dwell_times,
        queries.stage_win_chances,
    ],
)
def test_empty_input_returns_empty_report(spark, empty, query):
    assert query(spark, empty).collect() == []
