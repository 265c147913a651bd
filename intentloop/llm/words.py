"""Vectorised tokenization of text batches into word hashes, with no per-word Python objects."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from intentloop.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    mix64,
    to_utf8_buffers,
)

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
).view(np.int64)

_LOWERCASE_TABLE = bytes(range(256)).lower()
_WHITESPACE_TO_SPACE_TABLE = bytes(
    _SPACE if chr(b) in string.whitespace else b for b in _LOWERCASE_TABLE
)
_PUNCTUATION_TO_SPACE_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in _LOWERCASE_TABLE
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The 64-bit hash and the byte span of every word, and the offsets of each text's words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lowercasing A-Z."""
    data, offsets = to_utf8_buffers(texts)
    return _split_on_spaces(
        _translate_and_pad(data, _WHITESPACE_TO_SPACE_TABLE), offsets
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Extract alphanumeric words, lowercasing A-Z. Common Unicode punctuation also splits words."""
    data, offsets = to_utf8_buffers(texts)
    data = _translate_and_pad(data, _PUNCTUATION_TO_SPACE_TABLE)
    # In UTF-8, Latin-1 symbols start with C2; general and CJK punctuation with E2 80 and E3 80.
    symbol_idx = np.flatnonzero(data == 0xC2)
    punct_idx = np.flatnonzero(data | 1 == 0xE3)
    punct_idx = punct_idx[data[punct_idx + 1] == 0x80]
    data[
        np.concatenate(
            [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = _SPACE
    return _split_on_spaces(data, offsets)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full sliding window of `ngram_size` consecutive words."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:n_ngrams]
    for shift in range(1, ngram_size):
        combined = combined * _HASH_MULTIPLIER + hashes[shift : shift + n_ngrams]
    return mix64(combined)


def _translate_and_pad(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a writable, translated copy, padded so 8-byte reads from any word stay in bounds."""
    return np.frombuffer(bytearray(data).translate(table) + b" " * 8, np.uint8)


def _split_on_spaces(data: np.ndarray, offsets: np.ndarray) -> TokenizedTexts:
    in_word = data != _SPACE
    continues_word = np.concatenate([[False], in_word[:-1] & in_word[1:], [False]])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return TokenizedTexts(
        _hash_words(data, starts, ends), starts, ends, np.searchsorted(starts, offsets)
    )


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by summing its 8-byte chunk hashes, each salted with the remaining length."""
    int64_view = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (int64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining * _HASH_MULTIPLIER
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_idx] - 1) // 8
    positions = np.repeat(starts[long_word_idx], n_extra_chunks) + 8 * concat_ranges(
        1, n_extra_chunks
    )
    extra_hashes = hash_chunks(
        positions, np.repeat(ends[long_word_idx], n_extra_chunks) - positions
    )
    hashes[long_word_idx] += np.add.reduceat(
        extra_hashes, counts_to_offsets(n_extra_chunks)[:-1]
    )
    return hashes
