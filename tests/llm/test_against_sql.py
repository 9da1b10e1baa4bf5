"""Test the corpus queries against their reference SQL, where available."""

from __future__ import annotations

import duckdb
import pytest

from dealhouse.expected import build_expected_sql
from dealhouse.llm import queries
from tests.helpers import assert_same_table

QUERIES_WITH_REFERENCE_SQL = (
    queries.url_verdicts,
    queries.exact_duplicates,
    queries.deduplicated_lines,
    queries.benchmark_leaks,
)


def assert_matches_sql(spark, folder, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = connection.sql(build_expected_sql(query.__name__)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(query(spark, folder).toArrow(), expected)


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample, query):
    assert_matches_sql(spark, sample, query)


@pytest.mark.usefixtures("as_if_large", "losing_shuffle_output")
@pytest.mark.parametrize(
    "query", [queries.exact_duplicates, queries.deduplicated_lines]
)
def test_query_matches_reference_sql_after_shuffle_output_loss(spark, sample, query):
    assert_matches_sql(spark, sample, query)
