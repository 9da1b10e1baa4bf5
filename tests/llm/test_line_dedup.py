"""Test deduplication of repeated line windows against hand-computed results."""

from __future__ import annotations

import pytest

from dealhouse.llm.line_dedup import remove_repeated_lines
from tests.helpers import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df

# (doc_id, input lines, expected lines), with "|" as the line separator.
CASES = [
    (1, "a|b|c|d", "a|b|c|d"),
    (2, "x|a|b|c|d|y", "x|y"),
    (3, "a|b|z|c|d", "a|b|z|c|d"),
    (4, " b\r||c\t|d|end", "|end"),
    (5, "a|b|c|d", ""),
    (6, "s|s|s|s|s", "s"),
    (7, "p|q|r|-|p|q|r", "p|q|r|-"),
    (8, "||||", "||||"),
    (9, "ab|c|d", "ab|c|d"),
    (None, "p|q|r|t", "t"),
    *((doc_id, f"own {doc_id}|a|b|c", f"own {doc_id}") for doc_id in range(100, 160)),
]


@pytest.mark.usefixtures("as_if_large")
def test_removes_later_occurrences_and_preserves_edge_case_rows(spark):
    rows = [(doc_id, before.replace("|", "\n")) for doc_id, before, _ in CASES]
    expected = [
        (
            doc_id,
            after.replace("|", "\n"),
            line_count,
            line_count - after.count("|") - bool(after),
        )
        for doc_id, before, after in CASES
        for line_count in [before.count("|") + 1]
    ]
    expected += [
        (doc_id, text, text.count("\n") + 1 if text else 0, 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(
        remove_repeated_lines(create_documents_df(spark, rows + EDGE_CASE_ROWS)).drop(
            "row"
        ),
        expected,
    )


def test_handles_long_document_and_empty_input(spark):
    lines = [str(n) for n in range(30_000)]
    result_df = remove_repeated_lines(
        create_documents_df(spark, [(1, "\n".join(lines * 2))])
    )
    assert_rows(result_df.drop("row"), [(1, "\n".join(lines), 60_000, 30_000)])
    assert_rows(remove_repeated_lines(create_documents_df(spark, [])).drop("row"), [])
