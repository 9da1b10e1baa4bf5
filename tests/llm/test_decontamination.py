"""Test benchmark decontamination against a brute-force comparison of all items and documents."""

from __future__ import annotations

import random
import re

import pytest

from dealhouse.llm.decontamination import drop_contaminated, find_contamination
from dealhouse.session import create_small_df
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    generate_words,
)


def create_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id long, text string").selectExpr(
        "*", "1 AS words"
    )


def find_leaks_brute_force(rows, items):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def shingles(tokens, width):
        return set(zip(*(tokens[offset:] for offset in range(width))))

    for doc_id, text in set(rows):
        doc_shingles = set().union(
            *(shingles(tokenize(text), width) for width in range(1, 6))
        )
        for item_id, item in set(items):
            item_shingles = shingles(tokenize(item), min(5, len(tokenize(item))))
            if item_shingles and 5 * len(item_shingles & doc_shingles) >= 4 * len(
                item_shingles
            ):
                yield doc_id, item_id, len(item_shingles & doc_shingles) / len(
                    item_shingles
                )


@pytest.mark.usefixtures("as_if_large")
def test_find_contamination_matches_brute_force(spark):
    rng = random.Random(4)
    boilerplate = "which of the following is true".split()
    texts = [
        boilerplate * (size % 2) + generate_words(size, size)
        for size in (3, 5, 8, 9, 14, 20, 36, 37, 150)
    ]
    items = [(n, " ".join(text)) for n, text in enumerate(texts)]
    items += [
        items[4],
        (None, items[5][1]),
        (50, None),
        (51, "?!"),
        (52, EDGE_CASE_ROWS[5][1][-200:]),
    ]
    rows = list(EDGE_CASE_ROWS)
    for n in range(180):
        text = texts[n % len(texts)]
        excerpt = ", ".join(text[: round(len(text) * rng.uniform(0.7, 1.1))]).upper()
        rows.append(
            (
                n or None,
                f"{generate_text(-n, 60)}\n{excerpt}\n{generate_text(n + 0.5, 30)}",
            )
        )
    rows += rows[-9:]
    expected = list(find_leaks_brute_force(rows, items))
    assert {0.8, 1.0} < {containment for *_, containment in expected} and len(
        expected
    ) < 200
    assert_rows(
        find_contamination(
            create_documents_df(spark, rows), create_benchmark_df(spark, items)
        ),
        expected,
    )


def test_drops_only_contaminated_text_when_id_is_shared(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    leaked = [generate_text("one id", 120), generate_text("no id", 120)]
    clean_df = drop_contaminated(docs, create_benchmark_df(spark, enumerate(leaked)))
    assert clean_df.columns == docs.columns
    assert_rows(
        clean_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if row[1] not in leaked],
    )


def test_empty_tables_have_no_contamination(spark):
    assert_rows(
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a b")])
        ),
        [],
    )
    assert_rows(
        find_contamination(
            create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
        ),
        [],
    )
