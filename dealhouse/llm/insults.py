"""The blocklist that the quality classifier uses to reject abusive text, even if well formed."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.llm.blocks import Batches, TextBlock, map_batches, split_batches
from dealhouse.llm.documents import read_table, text_or_empty
from dealhouse.storage.files import Files
from dealhouse.storage.scratch import held

# Common English insults. ``learn_insults`` extends the list to a corpus's own languages.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumb",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)
_MIN_INSULTS = 2
_WORDS_PER_INSULT = 500
# A word is learned if at least this count and fraction of the texts containing it are toxic.
_MIN_TOXIC_TEXTS = 5
_MIN_TOXIC_SHARE = 0.8

_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split on non-alphanumeric ASCII, lowercase A-Z and return each word's row index and bytes."""
    block = TextBlock.of(texts)
    normalized = block.data.tobytes().translate(_NORMALIZATION_TABLE)
    buffers = [None, pa.py_buffer(block.bounds), pa.py_buffer(normalized)]
    tokens = pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(block), buffers)
    )
    return pc.list_parent_indices(tokens).to_numpy(), tokens.flatten().view(
        pa.large_binary()
    )


def are_abusive(texts: pa.Array, insults: Sequence[str]) -> np.ndarray:
    """Flag texts where single-word ``insults`` occur at least twice and at least once per 500 words."""
    rows, words = _words(texts)
    blocklist = pa.array([word.encode().lower() for word in insults], pa.large_binary())
    is_insult = pc.is_in(words, blocklist).to_numpy(zero_copy_only=False)
    hits, word_counts = (
        np.bincount(indices, minlength=len(texts))
        for indices in (rows[is_insult], rows)
    )
    return hits >= np.maximum(_MIN_INSULTS, word_counts / _WORDS_PER_INSULT)


def _count_document_frequencies(batches: Batches) -> Batches:
    """Count, per block, how many ``texts`` contain each word and how many of those are ``toxic``."""
    for batch in split_batches(batches):
        rows, words = _words(batch["text"])
        encoded = words.dictionary_encode()
        word_row_pairs = np.unique(
            encoded.indices.to_numpy().astype(np.int64) * len(batch) + rows
        )
        word_ids, row_ids = np.divmod(word_row_pairs, len(batch))
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_ids]
        doc_counts = np.bincount(word_ids)
        toxic_counts = np.bincount(word_ids[is_toxic], minlength=len(doc_counts))
        yield pa.record_batch(
            {"word": encoded.dictionary, "texts": doc_counts, "toxic": toxic_counts}
        )


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    max_words: int = 100_000,
) -> list[str]:
    """Return ``INSULTS`` plus the words that occur predominantly in documents labelled toxic.

    ``labels`` has ``doc_id`` and a ``toxic`` flag. Up to ``sample_size`` labelled ids are sampled
    by hash and their texts read in full. Label rows with a null are ignored, an id is toxic if any
    of its labels is, and identical texts with the same label count once. The list is sent to every
    task. It is never truncated; learning more than ``max_words`` words raises ``ValueError``.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = examples.drop("doc_id").distinct()
    toxic_words = (
        map_batches(
            examples, _count_document_frequencies, "word binary, texts long, toxic long"
        )
        .groupBy(F.col("word").cast("string").alias("word"))
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter(f"toxic >= greatest({_MIN_TOXIC_TEXTS}, {_MIN_TOXIC_SHARE} * texts)")
        .filter("word <> '' AND is_valid_utf8(word)")
    )
    with held(toxic_words.select("word"), size=F.count("*")) as (words, stats):
        if stats["size"] > max_words:
            raise ValueError(f"{stats['size']} insults are too many; check the labels")
        return sorted({*INSULTS, *(row.word for row in words.collect())})


def get_corpus_insults(
    spark: SparkSession, docs: DataFrame, folder: str
) -> Sequence[str]:
    """Return the default insults, plus any learned from the folder's ``labels`` table if present."""
    if "labels.parquet" not in Files(spark).names(folder):
        return INSULTS
    return learn_insults(docs, read_table(spark, folder, "labels"))
