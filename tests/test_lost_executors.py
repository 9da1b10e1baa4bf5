"""Check that results stay correct when shuffle output is lost mid-query and stages are recomputed."""

from __future__ import annotations

import pytest

from dealhouse.analytics import queries as analytics
from dealhouse.expected import build_expected_sql
from dealhouse.plans import queries as plans
from dealhouse.sources import queries as sources
from tests.helpers import assert_same_table, run_sql


@pytest.mark.usefixtures("as_if_large", "losing_shuffle_output")
@pytest.mark.parametrize(
    "query",
    [
        sources.ordered_changes,
        plans.extract_all_objects,
        analytics.account_hierarchy_rollup,
        analytics.stage_dwell_times,
    ],
)
def test_salts_row_positions_and_counts_are_correct_after_stage_retry(
    spark, awkward, query
):
    expected = run_sql(awkward, build_expected_sql(query.__name__))
    assert_same_table(query(spark, awkward).toArrow(), expected)
