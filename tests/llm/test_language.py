"""Test code lengths against a reference PPM implementation, and accuracy on held-out documents."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log2

import pyarrow as pa
import pytest

from dealhouse.llm import language
from dealhouse.llm.documents import read_table
from dealhouse.llm.language import identify_language, train_language_model
from dealhouse.llm.queries import languages
from dealhouse.session import create_small_df
from tests.helpers import assert_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text

ORDER = 3
TRAINING_TEXTS = {
    "ka": [generate_text(1, 300), generate_text(2, 40), "k"],
    "th": ["the thing that they think", "th"],
}


def reference_ppm_bits(training_texts, text):
    """Return the code length of ``text`` in bits, using PPM method C with exclusion on escape."""
    context_counts = defaultdict(Counter)
    for training_bytes in map(str.encode, training_texts):
        for pos, byte in enumerate(training_bytes):
            for start in range(max(0, pos - ORDER), pos + 1):
                context_counts[training_bytes[start:pos]][byte] += 1
    bits, data = 0.0, text.encode()
    for pos, byte in enumerate(data):
        excluded = set()
        for start in range(max(0, pos - ORDER), pos + 1):
            if counts := context_counts[data[start:pos]]:
                total = len(counts) + sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                )
                bits += log2(total / counts.get(byte, len(counts)))
                if byte in counts:
                    break
                excluded |= counts.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


def create_labelled_df(spark, rows):
    return create_small_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, text) for lang, texts in TRAINING_TEXTS.items() for text in texts * 2
    ]
    rows += [(None, "unlabelled"), ("xx", None), ("xx", "")]
    return train_language_model(create_labelled_df(spark, rows), ORDER)


@pytest.mark.parametrize("at_once", [2, 7, 2**20])
def test_code_lengths_match_reference_for_any_chunk_size(model, monkeypatch, at_once):
    monkeypatch.setattr(language, "_BYTES_AT_ONCE", at_once)
    texts = ["", "k", "", "th", generate_text(3, 25), "they think 漢 ka", "\0\0"]
    expected = [
        reference_ppm_bits(training_texts, text)
        for text in texts
        for training_texts in TRAINING_TEXTS.values()
    ]
    assert list(model.code_lengths(pa.array(texts)).ravel()) == pytest.approx(expected)


def test_returns_one_prediction_per_edge_case_row(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "12 + 3"),
        (2, "that thing"),
        (3, "that thing " + generate_text(4, 500)),
    ]
    predictions = collect_tuples(
        identify_language(create_documents_df(spark, rows), model)
    )
    assert [row[0] for row in predictions] == [doc_id for doc_id, _ in rows]
    for (_, text), (_, lang, score, bits) in zip(rows, predictions):
        if any(map(str.isalpha, text or "")):
            assert lang in TRAINING_TEXTS and 0.5 <= score <= 1 and bits > 0
        else:
            assert (lang, score, bits) == ("und", 0, None)
    assert [row[1] for row in predictions[-2:]] == ["th", "ka"]
    assert_rows(identify_language(create_documents_df(spark, []), model), [])


def test_empty_model_predicts_undetermined_and_max_grams_is_enforced(spark):
    empty_model = train_language_model(create_labelled_df(spark, []))
    assert_rows(
        identify_language(create_documents_df(spark, [(1, "a")]), empty_model),
        [(1, "und", 0, None)],
    )
    with pytest.raises(ValueError, match="too many"):
        train_language_model(create_labelled_df(spark, [("ka", "kalomi")]), max_grams=5)


def test_frequent_language_is_prefiltered_before_ranking(spark):
    hashes_df = spark.range(30_000).selectExpr(
        "if(id < 7, 'th', 'ka') AS lang", "xxhash64(id) AS draw"
    )
    hashes = {
        lang: sorted(h for row_lang, h in collect_tuples(hashes_df) if row_lang == lang)
        for lang in TRAINING_TEXTS
    }
    assert language._prefilter_sample_hashes(hashes_df, 50).count() < 300
    expected = [("ka", hashes["ka"][49]), ("th", hashes["th"][6])]
    assert_rows(language._compute_sample_cutoffs(hashes_df, 50), expected)


def test_accuracy_on_held_out_documents(spark, sample):
    predictions_df = languages(spark, sample).join(
        read_table(spark, sample, "documents"), "doc_id"
    )
    correct = [
        row[0]
        for row in collect_tuples(
            predictions_df.filter("held_out").selectExpr("lang = lang_pred")
        )
    ]
    assert len(correct) > 100 and sum(correct) / len(correct) >= 0.97
