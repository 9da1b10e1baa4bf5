"""Word-level metrics for labeling functions and hashed features, computed per block of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from dealhouse.llm.blocks import TextBlock, sliding_uint64

FEATURE_BITS = 18
TEXT_METRICS = (
    "symbolic",
    "shouted",
    "letterless",
    "closing",
    "echoed",
    "stale",
    "plain",
)

_SPACE, _LETTER, _CAPITAL, _DIGIT, _STOP, _MARK, _SYMBOL = range(7)
# Treat non-ASCII bytes as letters so that non-Latin scripts are not classified as noise.
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[:128] = _SYMBOL
for _members, _class in (
    (string.whitespace, _SPACE),
    (string.ascii_lowercase, _LETTER),
    (string.ascii_uppercase, _CAPITAL),
    (string.digits, _DIGIT),
    (".!?", _STOP),
    (",;:'\"()-", _MARK),
):
    _BYTE_CLASSES[list(_members.encode())] = _class


def _hash_arrays(*arrays: np.ndarray) -> np.ndarray:
    """Compute an element-wise 64-bit hash across integer arrays of equal length."""
    hashes = np.zeros(len(arrays[0]), np.uint64)
    for array in arrays:
        hashes += array.astype(np.uint64, copy=False) + np.uint64(1)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


class Words:
    """Texts split on ASCII whitespace, stored as arrays with one entry per word."""

    def __init__(self, texts: pa.Array) -> None:
        block = TextBlock.of(texts)
        # Insert a space before each text and after the last so that words never span two texts.
        data = np.insert(block.data, block.bounds, ord(" "))
        classes = _BYTE_CLASSES.take(data)
        boundaries = np.flatnonzero(np.diff(classes == _SPACE)) + 1
        start, end = boundaries[::2], boundaries[1::2]
        self.counts = np.diff(
            np.searchsorted(start, block.bounds + np.arange(len(block) + 1))
        )
        self.row = np.repeat(np.arange(len(block)), self.counts)

        # Fingerprint each word by its length and its first and last eight bytes.
        length, packed = end - start, sliding_uint64(data)
        shift = (8 * np.maximum(8 - length, 0)).astype(np.uint64)
        self._word = _hash_arrays(
            packed[start] << shift, packed[np.maximum(start, end - 8)] << shift, length
        )
        self._shape = [classes[pos] for pos in (start, start + 1, end - 2, end - 1)]
        self._doubled = data[end - 2] == data[end - 1]

        word_keys = _hash_arrays(self.row, self._word)
        self._echoed = np.zeros(len(word_keys), bool)
        self._echoed[1:] = word_keys[1:] == word_keys[:-1]
        self._stale = np.zeros(len(word_keys), bool)
        trigrams = _hash_arrays(word_keys[:-2], word_keys[1:-1], word_keys[2:])
        _, inverse, trigram_counts = np.unique(
            trigrams, return_inverse=True, return_counts=True
        )
        self._stale[2:] = trigram_counts[inverse] > 2

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-word values for each text, returning 0 for texts with no words."""
        return np.bincount(self.row, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def measures(self) -> dict[str, np.ndarray]:
        """Return each text's word count (``words``) and the fraction of words in each category.

        - ``symbolic``: starts or ends with a symbol, or ends with doubled punctuation like ``!!``;
        - ``shouted``: starts with two uppercase letters;
        - ``letterless``: has no letter at either end;
        - ``closing``: ends a sentence;
        - ``echoed``: repeats the previous word;
        - ``stale``: ends a trigram that occurs more than twice in the text;
        - ``plain``: none of the above, except possibly ``closing``.
        """
        first, second, _, last = self._shape
        symbolic = (
            (first == _SYMBOL) | (last == _SYMBOL) | self._doubled & (last >= _STOP)
        )
        uppercase = (first == _CAPITAL) & (second == _CAPITAL)
        non_alpha = ~np.any(
            [(c == _LETTER) | (c == _CAPITAL) for c in self._shape], axis=0
        )
        sentence_end = (last == _STOP) & ~symbolic
        plain = ~(symbolic | uppercase | non_alpha | self._echoed | self._stale)
        flags = (
            symbolic,
            uppercase,
            non_alpha,
            sentence_end,
            self._echoed,
            self._stale,
            plain,
        )
        return {"words": self.counts, **dict(zip(TEXT_METRICS, map(self.mean, flags)))}

    def features(self) -> list[np.ndarray]:
        """Return three hashed features per word: identity, word shape and repetition flags."""
        hashes = (
            self._word,
            _hash_arrays(*self._shape, self._doubled),
            _hash_arrays(self._echoed, self._stale),
        )
        return [
            (hashed >> np.uint64(64 - FEATURE_BITS)).view(np.int64) for hashed in hashes
        ]
