"""Split texts into overlapping passages of hashed terms and compute corpus-wide IDF weights.

Each text is split into half-passages of `HALF_PASSAGE_WORDS` words, and each adjacent pair forms a
passage. A term's frequency in a passage is the number of its halves that contain the term.
"""

import unicodedata
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from intentloop.llm.arrays import counts_to_offsets, concat_ranges, split_batches
from intentloop.llm.words import TokenizedTexts, tokenize_alphanumeric

HALF_PASSAGE_WORDS = 16

# Feature hashing keeps all term statistics at a fixed size. Term 0 is reserved for padding.
N_TERM_BUCKETS = 1 << 20

# Text with only ASCII, accented Latin letters, dashes and quotation marks is already normalised.
_NON_PLAIN_LATIN_PATTERN = r"[^\x00-\x7F\xC0-\x{131}\x{2012}-\x{2015}\x{2018}-\x{201F}]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"

_SEGMENT_BYTES = 1 << 17
_TASKS_PER_REDUCE_GROUP = 1024


def extract_normalised_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts, ignoring case, punctuation, spacing, Unicode form and invisible characters.

    Chinese and Japanese are written without spaces, so each character is treated as a word.
    """
    needs_normalising = pc.match_substring_regex(
        texts, _NON_PLAIN_LATIN_PATTERN
    ).fill_null(False)
    if needs_normalising.true_count:
        stripped = pc.replace_substring_regex(
            texts.filter(needs_normalising), r"\p{Cf}", ""
        ).to_pylist()
        normalised = pa.array(
            [unicodedata.normalize("NFKC", text) for text in stripped], texts.type
        )
        spaced = pc.replace_substring_regex(normalised, _UNSPACED_SCRIPTS, r" \0 ")
        texts = pc.replace_with_mask(texts, needs_normalising, spaced)
    return tokenize_alphanumeric(pc.utf8_lower(texts))


@dataclass(frozen=True)
class Passages:
    """Overlapping passages for a batch of texts.

    `halves` holds the term ids of each half-passage. For each passage, `first` is the index of its
    first half, `text` is the index of its source text and `start` is its word offset in that text.
    """

    halves: np.ndarray
    first: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def cut(cls, hashes: np.ndarray, offsets: np.ndarray) -> "Passages":
        """Split each row of word hashes into passages. A short or empty row yields one passage."""
        word_counts = np.diff(offsets)
        n_halves = np.maximum(2, -(-word_counts // HALF_PASSAGE_WORDS))
        half_offsets = counts_to_offsets(n_halves)
        padded_terms = np.zeros(half_offsets[-1] * HALF_PASSAGE_WORDS, np.int32)
        padded_terms[
            concat_ranges(half_offsets[:-1] * HALF_PASSAGE_WORDS, word_counts)
        ] = hashes_to_term_ids(hashes)
        halves = np.sort(padded_terms.reshape(-1, HALF_PASSAGE_WORDS), axis=1)
        halves[:, 1:] *= halves[:, 1:] != halves[:, :-1]
        text_idx = np.repeat(np.arange(len(word_counts)), n_halves - 1)
        passage_idx = concat_ranges(0, n_halves - 1)
        return cls(
            halves,
            half_offsets[text_idx] + passage_idx,
            text_idx,
            passage_idx * HALF_PASSAGE_WORDS,
        )

    def terms(self) -> np.ndarray:
        """Return one row of term ids per passage, each repeated according to its term frequency."""
        return np.hstack([self.halves[self.first], self.halves[self.first + 1]])

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector, or 1 for an empty passage."""
        terms = np.sort(self.terms(), axis=1)
        squared_idf = idf[terms] ** 2
        repeated_squared_idf = squared_idf[:, 1:] * (terms[:, 1:] == terms[:, :-1])
        return np.sqrt(
            np.maximum(
                squared_idf.sum(axis=1) + 2 * repeated_squared_idf.sum(axis=1), 1
            )
        )


def hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to a nonzero term id."""
    return np.maximum(hashes & (N_TERM_BUCKETS - 1), 1)


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the IDF of every term, treating each half-passage as a document.

    Smoothing flattens the IDF for terms in fewer than one in 1,000 halves. This keeps an item that
    has leaked into many documents from losing weight relative to the surrounding words.
    """

    def count_terms(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(N_TERM_BUCKETS, np.int64)
        for batch in split_batches(batches):
            words = extract_normalised_words(batch["text"])
            np.add.at(
                counts, Passages.cut(words.hashes, words.offsets).halves.ravel(), 1
            )
        return counts

    counts = sum_over_tasks(
        texts.select("text"), count_terms, np.zeros(N_TERM_BUCKETS, np.int64)
    )
    n_halves = int(counts.sum()) / HALF_PASSAGE_WORDS
    idf = 1 + np.log(
        (1.001 * n_halves + 1) / (counts.astype(np.float32) + (n_halves / 1000 + 1))
    )
    idf[0] = 0
    return idf


def sum_over_tasks(
    df: DataFrame,
    partition_fn: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    zero_value: np.ndarray,
) -> np.ndarray:
    """Apply `partition_fn` to each partition and sum the results, each shaped like `zero_value`.

    Segments are summed in a two-level tree aggregation, so only the total reaches the driver.
    """
    dtype = zero_value.dtype
    segment_size = _SEGMENT_BYTES // zero_value.itemsize

    def emit_segments(batches):
        partial_sum = partition_fn(batches).ravel()
        reduce_group = TaskContext.get().partitionId() // _TASKS_PER_REDUCE_GROUP
        starts = range(0, len(partial_sum), segment_size)
        segments = [
            partial_sum[start : start + segment_size].tobytes() for start in starts
        ]
        yield pa.record_batch(
            {"start": starts, "lane": [reduce_group] * len(segments), "sum": segments}
        )

    def sum_segments(group: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(segment.as_buffer(), dtype) for segment in group["sum"]
        )
        return group[:1].set_column(2, "sum", [[total.tobytes()]])

    schema = "start long, lane long, sum binary"
    group_sums = (
        df.mapInArrow(emit_segments, schema)
        .groupBy("start", "lane")
        .applyInArrow(sum_segments, schema)
    )
    total = zero_value.flatten()
    for start, _, segment in (
        group_sums.groupBy("start").applyInArrow(sum_segments, schema).collect()
    ):
        total[start : start + segment_size] += np.frombuffer(segment, dtype)
    return total.reshape(zero_value.shape)
