"""Test that documents with duplicate or null ids remain distinct at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dealhouse.llm.documents import with_document_key
from dealhouse.llm.line_dedup import remove_repeated_lines
from dealhouse.llm.simhash import drop_near_duplicates
from tests.helpers import assert_rows
from tests.llm.corpus import create_documents_df

LARGE_COUNT = 400_000


@pytest.fixture(scope="module")
def texts(spark):
    """Unrelated texts of three lines each."""
    lines = (F.md5(F.concat(F.lit(prefix), "id")) for prefix in "abc")
    return spark.range(LARGE_COUNT).select(F.concat_ws("\n", *lines).alias("text"))


@pytest.fixture(scope="module")
def twins(texts):
    """Two distinct texts whose 32-bit hashes collide."""
    by_hash = texts.groupBy(F.hash("text")).agg(
        F.min("text").alias("a"), F.max("text").alias("b")
    )
    return by_hash.filter("a <> b").select("a", "b").first()


@pytest.mark.parametrize("doc_id", [None, 7])
def test_document_keys_are_unique_for_many_texts_with_same_id(texts, doc_id):
    docs = texts.withColumn("doc_id", F.lit(doc_id).cast("long"))
    assert with_document_key(docs).select("doc").distinct().count() == LARGE_COUNT


def test_line_dedup_handles_hash_collision_with_null_ids(spark, twins):
    docs = create_documents_df(spark, [(1, twins.a), (None, twins.a), (None, twins.b)])
    deduplicated_df = remove_repeated_lines(docs).select("doc_id", "text")
    assert_rows(deduplicated_df, [(1, twins.a), (None, ""), (None, twins.b)])


def test_near_dedup_handles_hash_collision_with_null_ids(spark, twins):
    rows = [(None, twins.a), (None, twins.b)]
    assert_rows(
        drop_near_duplicates(create_documents_df(spark, rows)).select("doc_id", "text"),
        rows,
    )
