"""Test that sequence packing preserves the tokenizer's token IDs exactly."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dealhouse.llm.packing import (
    Piece,
    assemble_sequences,
    pack_harmonic,
    pack_documents,
)
from dealhouse.llm.queries import packed_pieces
from dealhouse.llm.tokens import Encoder, get_default_tokenizer_path, ids_to_bytes
from tests.helpers import assert_rows, get_physical_plan, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df

# Fragments whose boundaries exercise tokenizer rules for case, combining marks and whitespace.
FRAGMENTS = [
    *"aJsZ9.,!'#-<|> \t\n\x0b\x1c\x00éÉßΣİ漢\u030c\u0301\u0338\u00a0\u2003",
    *("the", "The", "'ll", "'S", "<|endoftext|>", "<|ENDOFTEXT|>"),
]


@cache
def both(filename):
    tokenizer_json = (
        Path(get_default_tokenizer_path()).with_name(filename).read_text("utf-8")
    )
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def reference_token_ids(text, filename="word_bpe_49k.json"):
    return both(filename)[0].encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_word_cache_does_not_change_token_ids(texts):
    for filename in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        expected = [ids_to_bytes(reference_token_ids(text, filename)) for text in texts]
        assert both(filename)[1].encode(pa.array(texts)) == expected


def test_harmonic_packing_uses_fixed_piece_count_per_size_class():
    lengths = [51, 34, 26, 50, 33, 100, 30, 40, *[9] * 12]
    sequences = pack_harmonic((Piece(0, 0, n, n, b"") for n in lengths), 100, classes=4)
    actual = [[piece.length for piece in pieces] for pieces in sequences]
    assert actual == [[51], [34, 50], [100], [26, 33, 30], [9] * 11, [9, 40]]


def assert_contiguous_offsets(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity, and return pieces by sequence ID."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and total <= capacity
    return sequences


def test_packs_each_token_of_edge_case_rows_exactly_once(spark):
    packed_df = pack_documents(
        create_documents_df(spark, EDGE_CASE_ROWS),
        get_default_tokenizer_path(),
        capacity=128,
    )
    pieces = packed_df.collect()
    assert "Exchange" not in get_physical_plan(packed_df)
    actual = Counter(
        (p.doc_id, p.doc_tokens, p.start + pos, bytes(p.ids[4 * pos : 4 * pos + 4]))
        for p in pieces
        for pos in range(p.length)
    )
    encoded = [
        (doc_id, [*reference_token_ids(text), 1]) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert actual == Counter(
        (doc_id, len(ids), pos, ids_to_bytes([token]))
        for doc_id, ids in encoded
        for pos, token in enumerate(ids)
    )
    expected = {
        sequence_id: (
            [p.length for p in sequence],
            b"".join(p.ids for p in sequence).ljust(512, b"\0"),
        )
        for sequence_id, sequence in assert_contiguous_offsets(pieces, 128).items()
    }
    assert {
        row[0]: row[1:] for row in collect_tuples(assemble_sequences(packed_df, 128))
    } == expected


def test_packs_entire_corpus_with_little_padding(spark, sample):
    rows = collect_tuples(
        pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
    )
    ids_by_doc = {doc_id: [*reference_token_ids(text), 1] for doc_id, text in rows}
    pieces = packed_pieces(spark, sample).collect()
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(
            ids_to_bytes(ids_by_doc[p.doc_id][p.start : p.start + p.length])
        )
    token_count = sum(piece.length for piece in pieces)
    assert token_count == sum(map(len, ids_by_doc.values()))
    assert token_count > 0.985 * 2048 * len(assert_contiguous_offsets(pieces, 2048))


def test_empty_input_returns_no_pieces(spark):
    assert_rows(
        pack_documents(create_documents_df(spark, []), get_default_tokenizer_path()), []
    )
