"""Split texts into passages and extract a fixed-length feature vector for each."""

import string

import numpy as np
import pyarrow as pa

from intentloop.llm.arrays import (
    from_utf8_buffers,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    to_utf8_buffers,
)
from intentloop.llm.words import ngram_hashes, tokenize_whitespace

PASSAGE_BYTES = 256

_BYTE_GROUPS = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    "\t\r",
]
_BYTE_GROUPS += [*string.punctuation, "".join(map(chr, range(128, 256)))]
_BYTE_CLASS = np.array(
    [
        next((i for i, g in enumerate(_BYTE_GROUPS, 1) if chr(b) in g), 0)
        for b in range(256)
    ],
    np.uint8,
)
_CLASSES = len(_BYTE_GROUPS) + 1
_WORD_LENGTHS = 14
_WORD_BUCKETS = 64

N_FEATURES = _CLASSES + _WORD_LENGTHS + _WORD_BUCKETS + 3


def split_passages(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text evenly into passages and return them with the offsets of each text's bag.

    An empty or null text produces one empty passage, so that no bag is empty.
    """
    data, offsets = to_utf8_buffers(texts)
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    text_ids = offsets_to_row_indices(bag_offsets := counts_to_offsets(counts))
    passage_offsets = np.append(
        offsets[text_ids]
        + concat_ranges(0, counts) * sizes[text_ids] // counts[text_ids],
        len(data),
    )
    return from_utf8_buffers(data, passage_offsets), bag_offsets


def extract_features(passages: pa.Array) -> np.ndarray:
    """Return one feature vector per passage.

    Features cover character class, word length and hashed word frequencies, word and trigram
    repetition rates, and passage length. Each is quantised to one byte to keep the training data
    smaller than the source texts.
    """
    n_passages = len(passages)
    words = tokenize_whitespace(passages)
    data, offsets = to_utf8_buffers(passages)
    passage_ids = offsets_to_row_indices(words.offsets)
    lengths = np.minimum(words.ends - words.starts, _WORD_LENGTHS)

    def sqrt_frequencies(rows: np.ndarray, bins: np.ndarray, n_bins: int) -> np.ndarray:
        counts = np.bincount(
            rows * n_bins + bins, minlength=n_passages * n_bins
        ).reshape(n_passages, n_bins)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    def repetition_rate(ngram_size: int) -> np.ndarray:
        ngrams = ngram_hashes(words.hashes, ngram_size)
        rows = passage_ids[: len(ngrams)]
        keys = np.sort(
            (rows << 32 | ngrams & 0xFFFFFFFF)[rows == passage_ids[ngram_size - 1 :]]
        )
        runs = run_offsets(keys)
        repeats = np.bincount(keys[runs[:-1]] >> 32, np.diff(runs) - 1, n_passages)
        return repeats / np.maximum(np.diff(words.offsets), 1)

    features = np.column_stack(
        [
            sqrt_frequencies(
                offsets_to_row_indices(offsets), _BYTE_CLASS[data], _CLASSES
            ),
            sqrt_frequencies(passage_ids, lengths - 1, _WORD_LENGTHS),
            sqrt_frequencies(passage_ids, words.hashes % _WORD_BUCKETS, _WORD_BUCKETS),
            repetition_rate(1),
            repetition_rate(3),
            np.diff(offsets) / PASSAGE_BYTES,
        ]
    )
    return (255 * features).round().astype(np.uint8)
