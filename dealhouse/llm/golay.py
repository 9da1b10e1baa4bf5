"""Fuzzy keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the code's 4,096 codewords.
Decoding a word and its 23 neighbours gives one or six codewords, and two words within distance 2
share a neighbour, and therefore a codeword (Berkovich and El-Qawasmeh, "Reversing the
Error-Correction Scheme for a Fault-Tolerant Indexing", 2000).
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# Bit offset and width of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


@cache
def _build_correction_table() -> np.ndarray:
    """Map each syndrome to XOR masks for a word's nearest codeword and its neighbours' other five.

    If the neighbours decode to no other codewords, the first mask is repeated.
    """
    bits = [1 << bit for bit in range(_WORD_BITS)]
    patterns = np.array(
        [sum(flips) for weight in range(4) for flips in combinations(bits, weight)]
    )
    errors = patterns[np.argsort(_compute_syndromes(patterns))]
    neighbour_masks = errors[_compute_syndromes(errors[:, None] ^ bits)] ^ bits
    other_masks = [
        sorted({*row} - {error}) or [error] * 5
        for error, row in zip(errors, neighbour_masks)
    ]
    return np.column_stack([errors, other_masks])


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six 12-bit codeword indices for each 23-bit word, nearest first."""
    return (
        words[:, None] ^ _build_correction_table()[_compute_syndromes(words)]
    ) >> _CHECK_BITS


def compute_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return up to 33 keys per fingerprint, as parallel arrays of row indices and keys.

    Fingerprints within Hamming distance 2 always share a key. Two bit errors leave one of the three
    segments unchanged, and a key combines that exact segment with a codeword index for each of the
    other two. Such fingerprints share a neighbour, and one bit flip changes only one segment, so
    only one index at a time needs to differ from the segment's nearest codeword. Keys have about
    45 bits, so unrelated fingerprints rarely collide even among billions.
    """
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    codewords = [find_nearby_codewords(segment) for segment in segments]
    keys = []
    for exact_index, segment in enumerate(segments):
        first, second = (
            indices for i, indices in enumerate(codewords) if i != exact_index
        )
        prefix = (segment[:, None] << 2 | exact_index) << 2 * _INDEX_BITS
        keys.append(prefix | first << _INDEX_BITS | second[:, :1])
        keys.append(prefix | first[:, :1] << _INDEX_BITS | second[:, 1:])
    sorted_keys = np.sort(np.hstack(keys), axis=1)
    is_distinct = np.diff(sorted_keys, axis=1, prepend=-1) != 0
    return np.nonzero(is_distinct)[0], sorted_keys[is_distinct]
