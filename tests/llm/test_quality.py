"""Test the label model on simulated votes, and the classifier against labels not used in training."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from dealhouse.llm.documents import read_table
from dealhouse.llm.quality import drop_low_quality, score_quality, train_quality_model
from dealhouse.llm.weak_labels import fit_label_model
from dealhouse.llm.word_features import Words
from dealhouse.session import create_small_df
from tests.helpers import assert_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text


@pytest.fixture(scope="module")
def model(spark, sample):
    return train_quality_model(read_table(spark, sample, "documents"))


def test_label_model_recovers_accuracies_from_vote_agreement(spark):
    rng = random.Random(5)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.7, "d": 0.5}
    votes = [
        [
            rng.choices((0, true_label, -true_label), (0.5, p, 1 - p))[0]
            for p in accuracies.values()
        ]
        for true_label in rng.choices((1, -1), (3, 1), k=20_000)
    ]
    label_model = fit_label_model(
        create_small_df(spark, votes, "a int, b int, c int, d int")
    )
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert label_model.good_share == pytest.approx(0.75, abs=0.02)


def test_word_features_do_not_cross_document_boundaries():
    features = Words(
        pa.array(["so so | LOUD!! end.", "", "end.", "a b c " * 3])
    ).measures()
    assert {name: values[:3].tolist() for name, values in features.items()} == {
        "words": [5, 0, 1],
        "symbolic": [0.4, 0, 0],
        "shouted": [0.2, 0, 0],
        "letterless": [0.2, 0, 0],
        "closing": [0.2, 0, 1],
        "echoed": [0.2, 0, 0],
        "stale": [0, 0, 0],
        "plain": [0.4, 0, 1],
    }
    assert features["stale"][3] == pytest.approx(3 / 9)


def test_scores_agree_with_unseen_labels(spark, sample, model):
    scored_df = score_quality(read_table(spark, sample, "documents"), model)
    rows = scored_df.join(read_table(spark, sample, "labels"), "doc_id").collect()

    def match_rate(predicate, row_filter):
        matches = [predicate(row) for row in rows if row_filter(row)]
        return sum(matches) / len(matches)

    assert match_rate(lambda row: row.score < 0.5, lambda row: not row.quality) >= 0.9
    assert (
        match_rate(lambda row: row.keep, lambda row: row.quality and not row.toxic)
        >= 0.98
    )
    assert match_rate(lambda row: not row.keep, lambda row: row.toxic) >= 0.7


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    # Synthetic spam after a clean prefix, and synthetic abusive text.
    rows = [
        (1, generate_text(1, 200) + " buy### now$$$" * 2_000),
        (2, generate_text(2, 80) + " Stupid idiot!"),
    ]
    docs_df = create_documents_df(spark, [*rows, *EDGE_CASE_ROWS])
    scored_rows = collect_tuples(score_quality(docs_df, model))
    assert [(score > 0.5, abusive) for _, score, abusive, _ in scored_rows[:2]] == [
        (0, 0),
        (1, 1),
    ]
    for (doc_id, text), (actual_id, score, _, keep) in zip(
        EDGE_CASE_ROWS, scored_rows[2:], strict=True
    ):
        assert actual_id == doc_id and 0 <= score <= 1
        assert keep or len(text or "") < 100
        assert (text or "").strip() or (score, keep) == (0, False)
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id"), [(row[0],) for row in scored_rows if row[3]]
    )


def test_empty_training_set_produces_neutral_model(spark):
    empty_model = train_quality_model(create_documents_df(spark, []))
    assert_rows(score_quality(create_documents_df(spark, []), empty_model), [])
    assert_rows(
        score_quality(create_documents_df(spark, [(1, "a")]), empty_model),
        [(1, 0.5, False, True)],
    )
