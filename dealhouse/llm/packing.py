"""Pack tokenized documents into training sequences using harmonic bin packing.

A piece longer than 1/(k+1) and at most 1/k of a sequence belongs to size class k, and a sequence of
that class holds exactly k pieces (Lee and Lee, "A Simple On-Line Bin-Packing Algorithm", 1985).
Pieces are classified independently, so each task packs its own documents without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.llm.blocks import Batches, map_batches, split_batches
from dealhouse.llm.documents import text_or_empty
from dealhouse.llm.tokens import ID_BYTES, encoder, ids_to_bytes

_INTEGER_COLUMNS = ("sequence_id", "offset", "doc_id", "start", "length", "doc_tokens")
_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)
# Low bits of a sequence id that hold a per-partition counter. The high bits hold the partition id.
_SEQUENCE_BITS = 33
_TOKENS_PER_BATCH = 2**20


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def compute_piece_lengths(
    n_tokens: int, capacity: int, classes: int, max_waste: float
) -> Iterator[int]:
    """Yield piece lengths for a document so that none wastes more than ``max_waste`` of its slot.

    A piece that would is split at the next size class boundary, where it fills its slot exactly.
    """
    while n_tokens:
        size_class = capacity // n_tokens
        keep_whole = (
            size_class >= classes or size_class * n_tokens >= (1 - max_waste) * capacity
        )
        length = n_tokens if keep_whole else max(1, capacity // (size_class + 1))
        yield length
        n_tokens -= length


def pack_harmonic(
    pieces: Iterable[Piece], capacity: int, classes: int
) -> Iterator[list[Piece]]:
    """Group pieces into sequences, with one open sequence per size class.

    The last class holds all short pieces and is packed with next-fit. At the end it also takes the
    leftovers from the other classes, so each task emits few partially filled sequences.
    """
    open_sequences: dict[int, list[Piece]] = defaultdict(list)
    next_fit_sequence: list[Piece] = []
    remaining_capacity = capacity

    def pack_next_fit(piece: Piece) -> Iterator[list[Piece]]:
        nonlocal next_fit_sequence, remaining_capacity
        if piece.length > remaining_capacity:
            yield next_fit_sequence
            next_fit_sequence, remaining_capacity = [], capacity
        next_fit_sequence.append(piece)
        remaining_capacity -= piece.length

    for piece in pieces:
        size_class = capacity // piece.length
        if size_class >= classes:
            yield from pack_next_fit(piece)
            continue
        open_sequences[size_class].append(piece)
        if len(open_sequences[size_class]) == size_class:
            yield open_sequences.pop(size_class)
    for size_class in sorted(open_sequences):
        for piece in open_sequences[size_class]:
            yield from pack_next_fit(piece)
    if next_fit_sequence:
        yield next_fit_sequence


def _sequences_to_rows(sequences: Iterable[tuple[int, list[Piece]]]) -> Iterator[tuple]:
    for sequence_id, pieces in sequences:
        offset = 0
        for piece in pieces:
            yield sequence_id, offset, *piece
            offset += piece.length


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    classes: int = 20,
    max_waste: float = 0.02,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and pack them into sequences of ``capacity`` tokens.

    Returns one row per piece: ``sequence_id``, ``offset`` in the sequence, ``doc_id``, ``start`` in
    the document, ``length``, ``doc_tokens`` and ``ids`` as little-endian uint32 values. Each token
    belongs to exactly one piece. The padding fraction is about half of ``max_waste``. A higher
    value splits fewer documents, and 1 splits only those longer than a sequence.

    A null or empty text produces only ``end_id``. Every input row is packed, including duplicates
    and rows with null ids. Sequence ids are unique but not consecutive. Documents are sorted by id
    within each partition, so packing is deterministic across task retries. ``tokenizer_file``, a
    JSON file in the ``tokenizers`` package's format, is read on the driver and broadcast.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    eos_bytes = ids_to_bytes([end_id])

    def tokenize_and_split(batches: Batches) -> Iterator[Piece]:
        encode = encoder(broadcast_tokenizer.value).encode
        for batch in split_batches(batches, 2**22):
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"])
            ):
                ids = encoded + eos_bytes
                start, n_tokens = 0, len(ids) // ID_BYTES
                for length in compute_piece_lengths(
                    n_tokens, capacity, classes, max_waste
                ):
                    piece_bytes = ids[ID_BYTES * start : ID_BYTES * (start + length)]
                    yield Piece(doc_id, start, length, n_tokens, piece_bytes)
                    start += length

    def pack_partition(batches: Batches) -> Batches:
        sequences = enumerate(
            pack_harmonic(tokenize_and_split(batches), capacity, classes)
        )
        for chunk in batched(sequences, max(1, _TOKENS_PER_BATCH // capacity)):
            yield pa.record_batch(
                list(map(list, zip(*_sequences_to_rows(chunk)))), schema=_SCHEMA
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    schema = ", ".join([*(f"{name} long" for name in _INTEGER_COLUMNS), "ids binary"])
    packed = map_batches(
        texts.sortWithinPartitions("doc_id", "text"), pack_partition, schema
    )
    partition_offset = F.shiftleft(F.spark_partition_id().cast("long"), _SEQUENCE_BITS)
    return packed.withColumn("sequence_id", partition_offset + F.col("sequence_id"))


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its piece ``lengths`` and padded token ``ids``."""
    return pieces.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, length))).length AS lengths"),
        F.rpad(
            F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)"),
            F.lit(ID_BYTES * capacity),
            F.lit(ids_to_bytes([pad_id])),
        ).alias("ids"),
    )
