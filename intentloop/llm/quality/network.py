"""Gated attention pooling for multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A passage x is encoded as h = tanh(xE). Its attention is the softmax, within its document, of
(tanh(hV) * sigmoid(hU)) . w, and the document is scored from the attention-weighted sum of the h.
"""

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from intentloop.llm.arrays import (
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from intentloop.llm.descent import Weights, adam

_HIDDEN, _GATES = 24, 12
_STEPS = 600
_BAGS_PER_STEP = 64
_RATE = 0.01
_DECAY = 1e-3

# Added to each standard deviation so features that are rare in training cannot dominate inference.
_MIN_FEATURE_STD = 25


class Pooling(NamedTuple):
    """Forward pass outputs. The first three have one row per passage, the rest one per document."""

    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    """Network weights, with the mean (`centre`) and scale (`spread`) that standardise features."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray

    def flat_weights(self) -> np.ndarray:
        """Flatten all weights into one vector."""
        return np.concatenate([weight.ravel() for weight in self.weights.values()])

    def with_flat_weights(self, vector: np.ndarray) -> "AttentionNetwork":
        """Return a copy with weights unpacked from `vector`; the inverse of `flat_weights`."""
        chunks = np.split(
            vector, np.cumsum([weight.size for weight in self.weights.values()])
        )
        pairs = zip(self.weights.items(), chunks)
        return replace(
            self, weights={name: new.reshape(old.shape) for (name, old), new in pairs}
        )

    def encode(self, features: np.ndarray) -> np.ndarray:
        """Return the hidden representation of each passage."""
        standardised = (features - self.centre) / self.spread
        return np.tanh(
            standardised @ self.weights["encoder"] + self.weights["encoder_bias"]
        )

    def pool(self, encoded: np.ndarray, bag_offsets: np.ndarray) -> Pooling:
        """Compute attention over each bag's passages and score their weighted sum."""
        w = self.weights
        bag_ids = offsets_to_row_indices(bag_offsets)
        bag_starts = bag_offsets[:-1]
        content = np.tanh(encoded @ w["content"] + w["content_bias"])
        gate = _sigmoid(encoded @ w["gate"] + w["gate_bias"])
        attn_logits = (content * gate) @ w["attention"]
        attention = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, bag_starts)[bag_ids]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        score = _sigmoid(pooled @ w["output"] + w["output_bias"])
        return Pooling(content, gate, attention, pooled, score)

    def gradient(
        self, features: np.ndarray, bag_offsets: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        w = self.weights
        bag_ids = offsets_to_row_indices(bag_offsets)
        encoded = self.encode(features)
        content, gate, attention, pooled, score = self.pool(encoded, bag_offsets)
        d_logit = (score - labels) / len(labels)
        d_passage_logit = attention * d_logit[bag_ids]
        d_attn_logits = d_passage_logit * ((encoded - pooled[bag_ids]) @ w["output"])
        d_product = np.outer(d_attn_logits, w["attention"])
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded = np.outer(d_passage_logit, w["output"]) + d_content @ w["content"].T
        d_encoded = (d_encoded + d_gate @ w["gate"].T) * (1 - encoded**2)
        return {
            "encoder": ((features - self.centre) / self.spread).T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "content_bias": d_content.sum(axis=0),
            "gate": encoded.T @ d_gate,
            "gate_bias": d_gate.sum(axis=0),
            "attention": (content * gate).T @ d_attn_logits,
            "output": pooled.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }


def fit_network(
    features: np.ndarray,
    bag_offsets: np.ndarray,
    labels: np.ndarray,
    seed: int | np.random.Generator,
    initial: AttentionNetwork | None = None,
    step_scale: float = 1.0,
) -> AttentionNetwork:
    """Train on uint8 features and bag labels, sampling every bag at least once.

    Warm-starts from `initial`, if given. A `step_scale` below 1 fine-tunes that network with fewer
    steps, a lower learning rate and regularisation towards its weights. With no bags and no initial
    network, every score is 0.5.
    """
    rng = np.random.default_rng(seed)
    sizes = np.diff(bag_offsets)
    initial = initial or init_network(feature_sums(features), rng)
    if not len(labels):
        return initial
    order = rng.integers(len(labels), size=round(step_scale * _STEPS) * _BAGS_PER_STEP)
    unsampled = np.setdiff1d(np.arange(len(labels)), order)
    order = np.insert(order, rng.integers(len(order), size=len(unsampled)), unsampled)
    steps = math.ceil(len(order) / _BAGS_PER_STEP)
    batches = iter(np.array_split(order, steps))
    proximal_coef = _DECAY if step_scale < 1 else 0

    def compute_gradient(weights: Weights) -> Weights:
        bag_ids = next(batches)
        batch = (
            features[concat_ranges(bag_offsets[bag_ids], sizes[bag_ids])],
            counts_to_offsets(sizes[bag_ids]),
            labels[bag_ids],
        )
        grads = replace(initial, weights=weights).gradient(*batch)
        return {
            name: grad - proximal_coef * initial.weights[name]
            for name, grad in grads.items()
        }

    return replace(
        initial,
        weights=adam(
            initial.weights, compute_gradient, steps, step_scale * _RATE, _DECAY
        ),
    )


def feature_sums(features: np.ndarray) -> np.ndarray:
    """Return count, sum and sum of squares per feature. These are additive across partitions."""
    columns = (column.astype(np.int64) for column in features.T)
    return np.array(
        [(len(column), column.sum(), column @ column) for column in columns], float
    )


def init_network(sums: np.ndarray, rng: np.random.Generator) -> AttentionNetwork:
    """Initialise a network from `feature_sums` statistics. It scores 0.5 until trained."""
    mean, mean_square = sums[:, 1:].T / np.maximum(sums[:, 0], 1)
    scale = np.sqrt(np.maximum(mean_square - mean**2, 0)) + _MIN_FEATURE_STD
    return AttentionNetwork(_init_weights(len(sums), rng), mean, scale)


def _init_weights(n_features: int, rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return {
        "encoder": sample_normal(n_features, _HIDDEN),
        "encoder_bias": np.zeros(_HIDDEN),
        "content": sample_normal(_HIDDEN, _GATES),
        "content_bias": np.zeros(_GATES),
        "gate": sample_normal(_HIDDEN, _GATES),
        "gate_bias": np.zeros(_GATES),
        "attention": sample_normal(_GATES),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.zeros(1),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
