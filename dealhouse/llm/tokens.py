"""Text tokenization with a word-level cache, so each distinct word is tokenized only once."""

from __future__ import annotations

import os
import string
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dealhouse.llm.blocks import TextBlock

ID_BYTES = 4
_MAX_CACHE_BYTES = 40 * 2**20
_WORDS_PER_CHUNK = 500
# Synthetic text that detects whether whitespace, case or attached punctuation affect token IDs.
_PROBE_TEXT = "It's  a Test,\tisn't it?!\n\nCafé 12.5%  (x-ray)... Done. \r\n<|endoftext|> THE end.### "

_SPACE = 1
_SMALL = 2
_CAPITAL = 3
_PUNCTUATION = 4
_BYTE_CLASSES = np.zeros(256, np.uint8)
for _members, _class in (
    (string.whitespace, _SPACE),
    (string.ascii_lowercase, _SMALL),
    (string.ascii_uppercase, _CAPITAL),
    ('!"#$%&()*+,-./:;?', _PUNCTUATION),
):
    _BYTE_CLASSES[list(_members.encode())] = _class


def get_default_tokenizer_path() -> str:
    """Return the path of the word-level BPE file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    """Serialize token IDs as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


def _to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _split_normalized_words(texts: pa.Array) -> pa.ListArray:
    """Split texts into words, lowercasing initial capitals and splitting off punctuation.

    This normalization reduces the number of distinct word forms.
    """
    block = TextBlock.of(texts)
    data = np.insert(block.data, block.bounds[:-1], ord(" "))
    offsets = block.bounds + np.arange(len(block) + 1)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    capitals = np.flatnonzero(classes[:-1] == _CAPITAL)
    data[
        capitals[(classes[capitals - 1] == _SPACE) & (classes[capitals + 1] == _SMALL)]
    ] += 32
    punct_idx = np.flatnonzero(classes == _PUNCTUATION)
    punct_idx = punct_idx[classes[punct_idx - 1] == _SMALL]
    normalized = _to_binary_array(
        np.insert(data, punct_idx, ord(" ")),
        offsets + np.searchsorted(punct_idx, offsets),
    )
    return pc.ascii_split_whitespace(normalized.view(pa.large_string()))


class Encoder:
    """Encodes texts as token IDs in ``ids_to_bytes`` format, without adding special tokens.

    If the tokenizer drops whitespace, ignores case and splits off punctuation, a text can be
    encoded word by word. Words are then looked up in a size-limited cache, which is several times
    faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        probe = pa.array([_PROBE_TEXT])
        self._by_word = self._encode_words(probe) == self._encode_whole(probe)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the serialized token IDs of each UTF-8 text. Texts must not be null."""
        return self._encode_words(texts) if self._by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> list[bytes]:
        encode = self._tokenizer.encode
        return [
            ids_to_bytes(encode(text, add_special_tokens=False).ids)
            for text in _decode_texts(texts)
        ]

    def _encode_words(self, texts: pa.Array) -> list[bytes]:
        words = _split_normalized_words(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = TextBlock.of(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return _to_binary_array(
            ids.data, ids.bounds[words.offsets.to_numpy()]
        ).to_pylist()

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return token IDs for distinct words, caching new words if they fit the size limit."""
        hits = pc.index_in(self._words, distinct_words)
        indices = np.full(len(distinct_words), -1)
        indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        chunks = (
            new_words[i : i + _WORDS_PER_CHUNK]
            for i in range(0, len(new_words), _WORDS_PER_CHUNK)
        )
        ids = pa.concat_arrays([self._ids, *map(self._tokenize, chunks)])
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        encoding = encode(
            _decode_texts(words), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return _to_binary_array(ids_to_bytes(encoding.ids), ID_BYTES * offsets)


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    return Encoder(tokenizer_json)
