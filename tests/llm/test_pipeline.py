"""Test each stage of the corpus pipeline on typical and edge-case rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dealhouse.session import create_small_df
from dealhouse.storage.scratch import materialize
from tests.helpers import collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text

BENCHMARK_ITEM = generate_text("item", 18)
FOOTER = "\nFirst footer line.\nSecond footer line.\nThird footer line."
CLEAN_DOCS = [(n, generate_text(n, 150) + FOOTER * (n < 2)) for n in range(40)]
LOW_QUALITY_DOCS = [
    (100 + n, generate_text(-n - 1, 150).replace(" ", "### ")) for n in range(10)
]
DUPLICATE_AND_LEAKED_DOCS = [
    (200, CLEAN_DOCS[5][1]),
    (201, CLEAN_DOCS[6][1].replace("\n", " ")),
    (202, f"{generate_text(202, 90)} {BENCHMARK_ITEM}"),
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_small_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    rows = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        *DUPLICATE_AND_LEAKED_DOCS,
        *(row for row in EDGE_CASE_ROWS if row[0] not in (9_004, 9_005)),
    ]
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, folder))
        assert output_df.dtypes == docs_df.dtypes
        before, after = (
            Counter(doc_id for doc_id, in collect_tuples(df.select("doc_id")))
            for df in (docs_df, output_df)
        )
        dropped_ids.append(set(before - after))
        docs_df = output_df
    assert dropped_ids == [
        {*range(100, 110), 9_001, 9_002, 9_003, None},
        {200},
        {201, 9_007},
        {202},
    ]
    texts = {
        doc_id: (text, size)
        for doc_id, text, size in collect_tuples(
            docs_df.select("doc_id", "text", "n_chars")
        )
    }
    assert texts[0][0].endswith(FOOTER) and texts[1] == (
        generate_text(1, 150),
        len(generate_text(1, 150)),
    )
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert {
        doc_id for doc_id, in collect_tuples(pieces_df.select("doc_id"))
    } == texts.keys()


def test_line_deduplication_preserves_blank_texts(spark, folder):
    deduplicated_df = corpus_pipeline.deduplicate_lines(
        spark, create_documents_df(spark, EDGE_CASE_ROWS), folder
    )
    assert Counter(collect_tuples(deduplicated_df.select("doc_id", "text"))) == Counter(
        EDGE_CASE_ROWS
    )


def test_empty_corpus_passes_through_all_stages(spark, folder):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
