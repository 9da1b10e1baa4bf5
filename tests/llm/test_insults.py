"""Test insult lexicon matching, learning and held-out accuracy."""

from __future__ import annotations

import pyarrow as pa
import pytest

from dealhouse.llm.documents import read_table
from dealhouse.llm.insults import INSULTS, are_abusive, learn_insults
from dealhouse.session import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


def test_requires_whole_word_matches_and_minimum_density():
    # Synthetic abusive text.
    cases = {
        "Stupid,idiot!": True,
        "grué (Grué)": True,
        "stupidity of idiots, gruéê": False,
        "one idiot": False,
        "stupid idiot" + " word" * 2_000: False,
        "": False,
        None: False,
    }
    texts = pa.array(["skipped", *cases])[1:]
    assert are_abusive(texts, [*INSULTS, "Grué"]).tolist() == list(cases.values())
    assert not are_abusive(texts, []).any()


def test_learns_frequent_toxic_words_and_counts_duplicates_once(spark):
    # Synthetic insults: "grué" appears in six distinct texts, "blat" only in duplicates of one.
    toxic = [(n, f"{generate_text(0, 40)} Grué {n}") for n in range(6)]
    toxic += [(n, "blat") for n in range(10, 20)]
    clean = [(n, f"{generate_text(0, 40)} {n}") for n in range(20, 30)]
    docs = create_documents_df(spark, [*toxic, *clean, *EDGE_CASE_ROWS])
    labels = [
        *((n, 1) for n, _ in toxic),
        *((n, 0) for n, _ in clean + EDGE_CASE_ROWS),
        (0, 0),
        (1, None),
    ]
    assert learn_insults(docs, create_labels_df(spark, labels)) == sorted(
        [*INSULTS, "grué"]
    )
    assert learn_insults(
        docs, create_labels_df(spark, labels), sample_size=4
    ) == sorted(INSULTS)
    with pytest.raises(ValueError, match="too many"):
        learn_insults(docs, create_labels_df(spark, labels), max_words=0)


def test_learns_no_words_from_empty_tables_or_null_text(spark):
    for rows, labels in [([], [(1, 1)]), ([(1, "a")], []), ([(1, None)], [(1, 1)])]:
        assert learn_insults(
            create_documents_df(spark, rows), create_labels_df(spark, labels)
        ) == sorted(INSULTS)


def test_detects_toxic_documents_in_held_out_set(spark, data_dir):
    docs, labels = (
        read_table(spark, str(data_dir / "sf0.1"), n) for n in ("documents", "labels")
    )
    insults = learn_insults(docs, labels.filter("doc_id % 4 <> 0"))
    held_out = docs.join(labels.filter("doc_id % 4 = 0"), "doc_id").toArrow()
    flagged = are_abusive(held_out["text"].combine_chunks(), insults)
    is_toxic = held_out["toxic"].to_numpy() == 1
    assert flagged[is_toxic].mean() >= 0.85 and flagged[~is_toxic].mean() <= 0.005
