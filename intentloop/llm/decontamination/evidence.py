"""Word-level checks for whether a document region leaks a benchmark item."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from intentloop.llm.decontamination.passages import hashes_to_term_ids
from intentloop.llm.words import ngram_hashes

# Shorter overlaps occur by chance, unless they cover a whole item, or an item and its answer.
MIN_ITEM_WORDS = 8
MIN_COMMON_WORDS = 10

# Minimum fraction of item words in order for a copy, and minimum consecutive words for an excerpt.
COPY_THRESHOLD = 0.6
EXCERPT_WORDS = 13

# A paraphrase needs fewer words in order, but high IDF-weighted coverage of the item's vocabulary.
# The coverage threshold is lower when the answer is present.
PARAPHRASE_THRESHOLD = 0.35
VOCABULARY_THRESHOLD = 0.8
VOCABULARY_THRESHOLD_WITH_ANSWER = 0.5

# Clauses may be reordered, so word order is also scored within chunks of about this many words.
CLAUSE_WORDS = 6

# If an item has no answer, this many trailing words are used as the completion target.
CLOSING_WORDS = 3


class Evidence(NamedTuple):
    """The fraction of the item matched in order, the leak type and whether the answer was found."""

    lcs_share: float
    kind: str
    has_answer: bool


def lcs_length(pattern: Sequence[int], words: Sequence[int]) -> int:
    """Return the length of the longest common subsequence (LCS).

    Uses the bit-parallel algorithm of Crochemore et al. (2001).
    """
    position_masks = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(pattern)) - 1
    for word in words:
        if matched := unmatched & position_masks.get(word, 0):
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(pattern) - unmatched.bit_count()


def min_match_length(item: np.ndarray, answer: np.ndarray) -> int:
    """Return the n-gram match length that forces evaluation, or 0 if the item is too short."""
    return (
        min(len(item), EXCERPT_WORDS)
        if len(item) + len(answer) >= MIN_ITEM_WORDS
        else 0
    )


def evaluate_evidence(
    item: np.ndarray, answer: np.ndarray, region: np.ndarray, idf: np.ndarray
) -> Evidence | None:
    """Return evidence that `region` copies, excerpts or paraphrases the item, otherwise None."""
    if len(item) < MIN_ITEM_WORDS:
        is_copy = min_match_length(item, answer) and _contains_item_and_answer(
            item, answer, region
        )
        return Evidence(1.0, "copy", True) if is_copy else None
    words = region.tolist()
    min_overlap = min(MIN_COMMON_WORDS, len(item))
    if sum(map(set(words).__contains__, item.tolist())) < min_overlap:
        return None

    def meets_threshold(count: int, threshold: float) -> bool:
        return count >= min_overlap and count / len(item) >= threshold

    max_lcs = _max_windowed_lcs(item.tolist(), words)
    lcs_share = max_lcs / len(item)
    answer = answer if len(answer) else item[-CLOSING_WORDS:]
    has_answer = _has_common_ngram(answer, region, len(answer))
    if meets_threshold(max_lcs, COPY_THRESHOLD):
        return Evidence(lcs_share, "copy", has_answer)
    if _has_common_ngram(item, region, EXCERPT_WORDS):
        return Evidence(lcs_share, "excerpt", has_answer)
    vocabulary = np.unique(item)
    coverage = np.average(
        np.isin(vocabulary, region), weights=idf[hashes_to_term_ids(vocabulary)]
    )
    if coverage < (
        VOCABULARY_THRESHOLD_WITH_ANSWER if has_answer else VOCABULARY_THRESHOLD
    ):
        return None
    if meets_threshold(max_lcs, PARAPHRASE_THRESHOLD) or meets_threshold(
        _lcs_by_clause(item, words), COPY_THRESHOLD
    ):
        return Evidence(lcs_share, "paraphrase", has_answer)
    return None


def _max_windowed_lcs(item: list[int], region: list[int]) -> int:
    """Return the maximum LCS length over sliding windows of 1.5 times the item's length.

    Windowing limits the contribution of incidental matches scattered across the region.
    """
    width, step = len(item) * 3 // 2, len(item) // 4
    starts = range(0, max(len(region) - width, 0) + step, step)
    return max(lcs_length(item, region[start : start + width]) for start in starts)


def _lcs_by_clause(item: np.ndarray, region: list[int]) -> int:
    """Sum the maximum LCS length of each clause of the item, matched anywhere in the region."""
    bigram_positions, total = defaultdict(list), 0
    for position, bigram in enumerate(pairwise(region)):
        bigram_positions[bigram].append(position)
    for clause in map(
        np.ndarray.tolist, np.array_split(item, len(item) // CLAUSE_WORDS)
    ):
        # Search only around positions where the region shares a bigram with the clause.
        starts = {
            pos - i
            for i, bigram in enumerate(pairwise(clause))
            for pos in bigram_positions.get(bigram, ())
        }
        windows = (
            region[max(start - 2, 0) : start + len(clause) + 2] for start in starts
        )
        total += max((lcs_length(clause, window) for window in windows), default=0)
    return total


def _contains_item_and_answer(
    item: np.ndarray, answer: np.ndarray, region: np.ndarray
) -> bool:
    """Return whether the region contains the item and a separate occurrence of the answer."""
    item_starts, answer_starts = (
        np.flatnonzero(ngram_hashes(region, len(part)) == ngram_hashes(part, len(part)))
        for part in (item, answer)
    )
    starts_within_item = item_starts[:, None] + np.arange(len(item) - len(answer) + 1)
    return len(item_starts) > 0 and not np.isin(answer_starts, starts_within_item).all()


def _has_common_ngram(left: np.ndarray, right: np.ndarray, n: int) -> bool:
    return bool(np.isin(ngram_hashes(left, n), ngram_hashes(right, n)).any())
