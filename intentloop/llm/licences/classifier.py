"""Multinomial logistic regression on the word n-grams of a paragraph.

Features are binary and not length-normalised, so a notice counts the same inside a long paragraph.
Class 0 is `UNKNOWN`. Its logit offset and a temperature are calibrated on held-out examples.
"""

import random
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa

from intentloop.llm.arrays import (
    HashLookup,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from intentloop.llm.descent import Weights, adam
from intentloop.llm.licences.notices import UNKNOWN
from intentloop.llm.words import tokenize_alphanumeric, ngram_hashes
from intentloop.settings import SEED

_NGRAM_SIZES = (1, 2, 3)
_EXAMPLES_PER_FAMILY, _CALIBRATION_ONE_IN = 400, 5
_STEPS = 400
_EXAMPLES_PER_STEP = 256
_RATE = 0.1
_DECAY = 2e-5
_COPYRIGHT_LINES = [
    "",
    "",
    "Copyright (c) {} The Authors.",
    "Copyright {}. All rights reserved.",
]


@dataclass(frozen=True)
class ParagraphClassifier:
    """A linear classifier with one weight per vocabulary n-gram and licence family."""

    families: list[str]
    ngrams: HashLookup
    weights: Weights

    def features(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each paragraph's distinct known n-grams, and the row offsets."""
        hashes, paragraph_indices = _hash_ngrams(paragraphs)
        in_vocabulary, feature_indices = self.ngrams.find(hashes)
        keys = np.sort(paragraph_indices[in_vocabulary] << 32 | feature_indices)
        keys = keys[run_offsets(keys)[:-1]]
        return keys & 0xFFFFFFFF, np.searchsorted(
            keys >> 32, np.arange(len(paragraphs) + 1)
        )

    def logits(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of class logits per paragraph."""
        logits = np.tile(self.weights["bias"], (len(offsets) - 1, 1))
        non_empty = np.flatnonzero(np.diff(offsets))
        logits[non_empty] += np.add.reduceat(
            self.weights["ngrams"][features], offsets[non_empty]
        )
        return logits

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return one row of class probabilities per paragraph."""
        return _softmax(self.logits(*self.features(paragraphs)))


def build_training_examples(
    templates: dict[str, list[str]], negatives: list[str]
) -> list[tuple[str, str]]:
    """Build (paragraph, family) examples from the templates, labelling `negatives` as unknown.

    To mimic real notices, long templates get random word dropout, and any template may be prefixed
    with a copyright line.
    """
    rng = random.Random(SEED)
    examples = [(text, UNKNOWN) for text in negatives]
    fragments = [" ".join(text.split()[: rng.randrange(4)]) for text in negatives]
    examples += [(fragment, UNKNOWN) for fragment in fragments[:_EXAMPLES_PER_FAMILY]]
    examples += [
        (_COPYRIGHT_LINES[2].format(year), UNKNOWN) for year in range(1990, 2030)
    ]
    for family, family_templates in templates.items():
        for i in range(max(_EXAMPLES_PER_FAMILY, len(family_templates))):
            words = family_templates[i % len(family_templates)].split()
            sampled_words = [
                word for word in words if len(words) < 20 or rng.random() > 0.05
            ]
            copyright_line = rng.choice(_COPYRIGHT_LINES).format(
                rng.randrange(1990, 2030)
            )
            examples.append((" ".join([copyright_line, *sampled_words]), family))
    return examples


def augment_with_prose(
    examples: list[tuple[str, str]], prose: list[str]
) -> list[tuple[str, str]]:
    """Prepend a random paragraph of `prose` to about half of the examples."""
    rng = random.Random(SEED)
    prefixes = [""] * max(len(prose), 1) + prose
    return [(f"{rng.choice(prefixes)} {text}", family) for text, family in examples]


def fit_classifier(
    examples: list[tuple[str, str]], notices: list[str]
) -> ParagraphClassifier:
    """Train on (paragraph, family) examples, using the n-grams of `notices` as the vocabulary."""
    families = [UNKNOWN, *sorted({family for _, family in examples} - {UNKNOWN})]
    labels = np.array([families.index(family) for _, family in examples])
    ngrams = np.unique(_hash_ngrams(pa.array(notices, pa.string()))[0])
    initial_weights = {
        "ngrams": np.zeros((len(ngrams), len(families))),
        "bias": np.zeros(len(families)),
    }
    model = ParagraphClassifier(families, HashLookup(ngrams), initial_weights)
    features, offsets = model.features(
        pa.array([text for text, _ in examples], pa.string())
    )
    rng = np.random.default_rng(SEED)
    sizes = np.diff(offsets)
    holdout, train = np.split(
        rng.permutation(len(labels)), [len(labels) // _CALIBRATION_ONE_IN]
    )

    def select_rows(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return features[
            concat_ranges(offsets[indices], sizes[indices])
        ], counts_to_offsets(sizes[indices])

    def compute_gradient(weights: Weights) -> Weights:
        batch_features, batch_offsets = select_rows(
            batch := rng.choice(train, _EXAMPLES_PER_STEP)
        )
        errors = _softmax(
            replace(model, weights=weights).logits(batch_features, batch_offsets)
        )
        errors[np.arange(len(batch)), labels[batch]] -= 1
        ngram_grads = [
            np.bincount(batch_features, e, len(ngrams))
            for e in errors[offsets_to_row_indices(batch_offsets)].T / len(batch)
        ]
        return {"ngrams": np.column_stack(ngram_grads), "bias": errors.mean(axis=0)}

    model = replace(
        model, weights=adam(initial_weights, compute_gradient, _STEPS, _RATE, _DECAY)
    )
    logit_scale, unknown_offset = _fit_calibration(
        model.logits(*select_rows(holdout)), labels[holdout]
    )
    weights = {
        name: (w * logit_scale).astype(np.float32) for name, w in model.weights.items()
    }
    weights["bias"][0] += unknown_offset
    return replace(model, weights=weights)


def _fit_calibration(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the inverse temperature and unknown-class offset that minimise log loss."""
    is_unknown = np.arange(logits.shape[1]) == 0

    def log_loss(params: tuple[float, float]) -> float:
        probabilities = _softmax(logits * params[0] + is_unknown * params[1])
        return -np.log(probabilities[np.arange(len(labels)), labels] + 1e-12).sum()

    return min(product(np.geomspace(0.5, 2, 9), np.linspace(-2, 2, 9)), key=log_loss)


def _hash_ngrams(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and paragraph index of every n-gram."""
    words = tokenize_alphanumeric(paragraphs)
    paragraph_indices = offsets_to_row_indices(words.offsets)
    results = []
    for width in _NGRAM_SIZES:
        hashes = ngram_hashes(words.hashes, width)
        same_paragraph = (
            paragraph_indices[: len(hashes)] == paragraph_indices[width - 1 :]
        )
        results.append(
            (hashes[same_paragraph], paragraph_indices[: len(hashes)][same_paragraph])
        )
    return tuple(map(np.concatenate, zip(*results)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
