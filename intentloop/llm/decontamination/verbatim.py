"""An exact-match index of word n-grams that are sufficient evidence of a leak on their own.

Cosine similarity misses these n-grams when their words have low IDF, as in widely quoted text.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np

from intentloop.llm.arrays import HashLookup, concat_ranges, run_offsets
from intentloop.llm.decontamination.latent import LatentIndex
from intentloop.llm.decontamination.passages import Passages
from intentloop.llm.words import TokenizedTexts, ngram_hashes


@dataclass(frozen=True)
class RunIndex:
    """Maps each n-gram width to its sorted hashes, probes and per-hash offsets into the probes."""

    by_width: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(
        cls, items: TokenizedTexts, widths: np.ndarray, index: LatentIndex
    ) -> "RunIndex":
        """Index every n-gram of `widths[i]` words in item i, skipping items with width 0."""
        probe_starts = items.offsets[index.probe_item] + index.probe_start
        by_width = {}
        for width in np.unique(widths[widths > 0]).tolist():
            ngram_counts = (np.diff(items.offsets) - width + 1) * (widths == width)
            starts = concat_ranges(items.offsets[:-1], ngram_counts)
            probes = _find_floor_indices(probe_starts, starts)
            hash_item_pairs = np.stack(
                [ngram_hashes(items.hashes, width)[starts], index.probe_item[probes]]
            )
            (hashes, _), first_indices = np.unique(
                hash_item_pairs, axis=1, return_index=True
            )
            offsets = run_offsets(hashes)
            by_width[width] = hashes[offsets[:-1]], probes[first_indices], offsets
        return cls(by_width)

    def matches(
        self, words: TokenizedTexts, passages: Passages
    ) -> dict[int, list[np.ndarray]]:
        """Return the probes of each matching n-gram, keyed by the passage where it starts."""
        passage_starts = words.offsets[passages.text] + passages.start
        probes_by_passage = defaultdict(list)
        for width, (hashes, probes, offsets) in self.by_width.items():
            positions, hash_idx = HashLookup(hashes).find(
                ngram_hashes(words.hashes, width)
            )
            in_one_text = (
                positions + width
                <= words.offsets[_find_floor_indices(words.offsets, positions) + 1]
            )
            hits = np.stack(
                [
                    _find_floor_indices(passage_starts, positions),
                    offsets[hash_idx],
                    offsets[hash_idx + 1],
                ]
            )
            for passage, start, stop in hits.T[in_one_text].tolist():
                probes_by_passage[passage].append(probes[start:stop])
        return probes_by_passage


def _find_floor_indices(starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(starts, positions, "right") - 1
