"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is predicted in the longest context that has seen
it, after an escape from every longer one, and a text is assigned the language that would compress
it best. Escapes follow method C with exclusions (Moffat, "Implementing the PPM Data Compression
Scheme", 1990). The statistics are frozen after training, so texts can be scored in any order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.llm.blocks import Batches, TextBlock, map_batches
from dealhouse.llm.documents import text_or_empty
from dealhouse.operators.skew import lookup_join
from dealhouse.storage.scratch import held, materialize

UNDETERMINED = "und"
_BYTES_AT_ONCE = 2**21
_SAMPLE_MARGIN = 100

# An n-gram (a byte and its preceding context) is packed into an integer: a leading 1 that marks
# its length, followed by the bytes from oldest to newest.
_LENGTH_MARKERS = 1 << 8 * np.arange(8)


def _ngram_suffix(grams: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    return grams & _LENGTH_MARKERS[count] - 1 | _LENGTH_MARKERS[count]


def _shorten_context(grams: np.ndarray) -> np.ndarray:
    """Drop the oldest context byte from each n-gram."""
    return _ngram_suffix(
        grams, np.searchsorted(_LENGTH_MARKERS, grams, side="right") - 2
    )


def _has_context(grams: np.ndarray) -> np.ndarray:
    return grams >= _LENGTH_MARKERS[2]


def _grams(block: TextBlock, order: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each chunk of the block, yield its offset and the longest n-gram ending at each byte."""
    for start in range(0, len(block.data), _BYTES_AT_ONCE):
        end = min(start + _BYTES_AT_ONCE, len(block.data))
        data = np.pad(
            block.data[max(0, start - order) : end], (max(0, order - start), 0)
        )
        grams = np.ones(end - start, np.int64)
        for offset in range(order + 1):
            grams <<= 8
            grams |= data[offset : offset + len(grams)]
        for context_length in reversed(range(order)):
            positions = block.bounds[:-1] + context_length - start
            positions = positions[(positions >= 0) & (positions < len(grams))]
            grams[positions] = _ngram_suffix(grams[positions], context_length + 1)
        yield start, grams


def _lookup_sorted(
    known: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Search the sorted ``known`` for ``values``; return a match mask and indices in ``known``."""
    indices = np.minimum(np.searchsorted(known, values), len(known) - 1)
    found = known[indices] == values
    return found, indices[found]


class ContextTree:
    """Frozen PPM statistics for one language, from sorted n-grams of all orders and their counts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        self._grams = grams
        self._contexts, context_ids, n_symbols = np.unique(
            grams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_ids, counts) + n_symbols
        self._bits = np.log2(totals[context_ids] / counts)

        # After an escape, the bytes seen in this context are excluded from the next shorter one.
        # That shortens every code there by the same amount, which is subtracted from the escape
        # cost. The empty context falls back to a uniform distribution over all 256 bytes.
        has_context = _has_context(grams)
        backoff_indices = np.searchsorted(grams, _shorten_context(grams[has_context]))
        excluded = np.full(len(grams), 1 / 256)
        excluded[has_context] = (
            counts[backoff_indices] / totals[context_ids[backoff_indices]]
        )
        self._escape_bits = np.log2(
            totals / n_symbols * (1 - np.bincount(context_ids, excluded))
        )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        while len(pending):
            found, indices = _lookup_sorted(self._grams, grams)
            bits[pending[found]] += self._bits[indices]
            pending, grams = pending[~found], grams[~found]
            found, indices = _lookup_sorted(self._contexts, grams >> 8)
            bits[pending[found]] += self._escape_bits[indices]
            has_context = _has_context(grams)
            bits[pending[~has_context]] += 8
            pending = pending[has_context]
            grams = _shorten_context(grams[has_context])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the exact code length in bits of each full text (rows) per language (columns)."""
        block = TextBlock.of(texts)
        lengths = np.zeros((len(block), len(self.trees)))
        for start, grams in _grams(block, self.order):
            encoded = pa.array(grams).dictionary_encode()
            distinct_grams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            sort_order = np.argsort(distinct_grams)
            bounds = np.clip(block.bounds - start, 0, len(grams))
            rows = np.flatnonzero(np.diff(bounds))
            bits = np.empty(len(distinct_grams))
            for column, tree in enumerate(self.trees.values()):
                bits[sort_order] = tree.bits(distinct_grams[sort_order])
                lengths[rows, column] += np.add.reduceat(bits[indices], bounds[rows])
        return lengths

    def predict(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return the ``lang_pred``, ``score`` and ``bits`` columns for ``identify_language``."""
        is_scorable = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        is_scorable = is_scorable & bool(self.trees)
        lengths = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        lang_indices = np.where(is_scorable, lengths.argmin(axis=1), len(self.trees))
        min_lengths = lengths.min(axis=1)
        return {
            "lang_pred": pa.array([*self.trees, UNDETERMINED]).take(lang_indices),
            "score": pa.array(
                is_scorable / np.exp2(min_lengths[:, None] - lengths).sum(axis=1)
            ),
            "bits": pa.array(min_lengths, mask=~is_scorable),
        }


def _count_ngrams(batches: Batches, order: int) -> Batches:
    for batch in batches:
        for lang in batch["lang"].unique():
            block = TextBlock.of(batch["text"].filter(pc.equal(batch["lang"], lang)))
            for _, longest_grams in _grams(block, order):
                grams, counts = np.unique(longest_grams, return_counts=True)
                while len(grams):
                    langs = pa.repeat(lang, len(grams))
                    yield pa.record_batch(
                        {"lang": langs, "gram": grams, "count": counts}
                    )
                    has_context = _has_context(grams)
                    grams, inverse = np.unique(
                        _shorten_context(grams[has_context]), return_inverse=True
                    )
                    counts = np.bincount(inverse, counts[has_context]).astype(np.int64)


def _prefilter_sample_hashes(hashes: DataFrame, sample_size: int) -> DataFrame:
    """Keep slightly over ``2 * sample_size`` of the smallest hashes per language, whatever its size.

    Hashes are uniformly distributed, so the cutoff can be estimated from the language's row count.
    """
    fraction = (2 * sample_size + _SAMPLE_MARGIN) / F.col("count")
    with_counts = lookup_join(
        hashes, materialize(hashes.groupBy("lang").count()), ["lang"], row_key="draw"
    )
    return with_counts.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction).drop("count")


def _compute_sample_cutoffs(hashes: DataFrame, sample_size: int) -> DataFrame:
    """Return each language's cutoff as ``last``: the largest of its ``sample_size`` smallest hashes.

    Hashes are prefiltered so that no single task has to process an entire language.
    """
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled = (
        _prefilter_sample_hashes(hashes, sample_size)
        .withColumn("place", rank)
        .filter(F.col("place") <= sample_size)
    )
    return sampled.groupBy("lang").agg(F.max("draw").alias("last"))


def train_language_model(
    labelled: DataFrame,
    order: int = 4,
    texts_per_language: int = 2_000,
    max_grams: int = 20_000_000,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, ignoring rows where either is null or the text is empty.

    Each language is trained on at most ``texts_per_language`` full, distinct texts. Those with the
    smallest hashes are sampled, so duplicates count once and row order does not matter.
    ``order`` must be at most 6. The model is broadcast, at up to 32 bytes per n-gram. It is never
    pruned, and exceeding ``max_grams`` raises ``ValueError``.
    """
    if not 0 <= order <= 6:
        raise ValueError("a context has between 0 and 6 bytes")
    valid = labelled.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    valid = valid.filter("lang IS NOT NULL AND text <> ''").withColumn(
        "draw", F.xxhash64("text")
    )
    with (
        held(valid.select("lang", "draw").distinct()) as (hashes, _),
        held(_compute_sample_cutoffs(hashes, texts_per_language)) as (cutoffs, _),
    ):
        within_cutoff = lookup_join(valid, cutoffs, ["lang"], "inner").filter(
            "draw <= last"
        )
        sample = within_cutoff.select("lang", "text").distinct()
        count_fn = partial(_count_ngrams, order=order)
        counts = map_batches(sample, count_fn, "lang string, gram long, count long")
        totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        with held(totals, grams=F.count("*")) as (totals, metrics):
            if metrics["grams"] > max_grams:
                raise ValueError(
                    f"{metrics['grams']} grams are too many; lower the order or sample"
                )
            table = totals.toArrow().sort_by("gram")
    trees = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_counts = table.filter(pc.equal(table["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy()
        )
    return LanguageModel(order, trees)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits`` per input row, without a shuffle.

    ``bits`` is the shortest code length of the full text, and ``score`` is that language's
    posterior probability under a uniform prior. Ties are broken by language name. A text that is
    null or has no letters is labelled ``und`` with score 0 and null bits, as is every text if the
    model has no languages. Rows are scored independently, so duplicates and null ids are allowed.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Batches) -> Batches:
        for batch in batches:
            predictions = broadcast_model.value.predict(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], **predictions})

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_batches(
        texts, predict, "doc_id long, lang_pred string, score double, bits double"
    )
