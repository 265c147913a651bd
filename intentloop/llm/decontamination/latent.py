"""Latent semantic indexing of benchmark passages and cosine similarity search over a corpus.

Only terms that occur in the benchmark contribute to a dot product with it, so the SVD is restricted
to those columns. All other terms still contribute to a passage's norm.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from intentloop.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    split_batches,
)
from intentloop.llm.decontamination.passages import (
    HALF_PASSAGE_WORDS,
    N_TERM_BUCKETS,
    Passages,
    extract_normalised_words,
    sum_over_tasks,
)
from intentloop.llm.words import TokenizedTexts
from intentloop.settings import SEED

_MATRIX_SCHEMA = "terms array<int>, weights array<float>"
_OVERSAMPLING, _POWER_ITERATIONS = 16, 1
_ROWS_PER_TASK, _ROWS_AT_ONCE = 2048, 256

# An item shorter than a passage is a candidate at this fraction of an exact copy's similarity.
_COPY_THRESHOLD = 0.6

# Each word appears in two overlapping passages, which alone can produce this singular value.
_BASELINE_SINGULAR_VALUE = 2**0.5


@dataclass(frozen=True)
class LatentIndex:
    """Latent vectors for the benchmark's terms and its passages, which are called *probes*."""

    vocabulary: np.ndarray
    term_vectors: np.ndarray
    probes: np.ndarray
    probe_norms: np.ndarray
    probe_item: np.ndarray
    probe_start: np.ndarray

    def candidates(
        self,
        passages: Passages,
        idf: np.ndarray,
        min_cosine: float,
        forced_probes: dict[int, list[np.ndarray]] | None = None,
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (passage index, probe index, low-rank cosine estimate) for each similar pair.

        Probes listed for a passage in `forced_probes` are included regardless of similarity.
        """
        term_indices = _build_column_index(self.vocabulary)[passages.halves]
        norms = passages.norms(idf)
        for offset in range(0, len(norms), _ROWS_AT_ONCE):
            first_halves, batch_norms = (
                a[offset : offset + _ROWS_AT_ONCE] for a in (passages.first, norms)
            )
            columns = term_indices[first_halves[0] : first_halves[-1] + 2].T
            half_vectors = self.term_vectors.take(columns[0], axis=0)
            for column in columns[1:]:
                half_vectors += self.term_vectors.take(column, axis=0)
            dot_products = (half_vectors[:-1] + half_vectors[1:])[
                first_halves - first_halves[0]
            ] @ self.probes.T
            is_candidate = dot_products >= min_cosine * batch_norms[:, None]
            is_candidate |= dot_products >= _COPY_THRESHOLD * self.probe_norms
            for row in range(len(is_candidate)) if forced_probes else ():
                for probes in forced_probes.get(offset + row, ()):
                    is_candidate[row, probes] = True
            for row, probe in zip(
                *np.divmod(np.flatnonzero(is_candidate), len(self.probes))
            ):
                yield offset + int(row), int(probe), min(
                    float(dot_products[row, probe] / batch_norms[row]), 1.0
                )


def build_passage_matrix(texts_df: DataFrame, idf: Broadcast) -> DataFrame:
    """Build a sparse matrix with one L2-normalised TF-IDF row per passage."""

    def vectorise_batches(batches):
        for batch in split_batches(batches):
            words = extract_normalised_words(batch["text"])
            yield _to_normalised_rows(
                Passages.cut(words.hashes, words.offsets), idf.value
            )

    return texts_df.mapInArrow(vectorise_batches, _MATRIX_SCHEMA)


def split_into_probes(items: TokenizedTexts) -> tuple[Passages, np.ndarray, np.ndarray]:
    """Split each item into equal-length probes, returned with their item indices and word offsets.

    Probes overlap by half so that an excerpt spanning a probe boundary is not missed.
    """
    word_counts = np.diff(items.offsets)
    n_halves = 2 * -(-word_counts // (2 * HALF_PASSAGE_WORDS))
    n_probes = np.maximum(n_halves - 1, 0)
    item_idx = offsets_to_row_indices(counts_to_offsets(n_probes))
    probe_idx = concat_ranges(0, n_probes)
    start, stop = (
        half * word_counts[item_idx] // n_halves[item_idx]
        for half in (probe_idx, probe_idx + 2)
    )
    words = items.hashes[concat_ranges(items.offsets[item_idx] + start, stop - start)]
    return Passages.cut(words, counts_to_offsets(stop - start)), item_idx, start


def build_index(
    items: TokenizedTexts, background_df: DataFrame, idf: np.ndarray, rank: int
) -> LatentIndex:
    """Index the items in a latent space fitted to their probes and to background corpus passages.

    `background_df` comes from `build_passage_matrix` and is downweighted, if larger, to the same
    total weight as the probes. Dominant components, such as a language's common words, are damped
    by their singular values. Each probe is scaled so that its cosine similarity with itself is 1.
    """
    probes, item_idx, start = split_into_probes(items)
    terms, norms = probes.terms(), probes.norms(idf)
    vocabulary = np.union1d(terms, [0])

    n_background = background_df.count()
    scale = (len(terms) / max(n_background, len(terms))) ** 0.5
    probes_df = background_df.sparkSession.createDataFrame(
        pa.table(_to_normalised_rows(probes, idf))
    )
    scaled_df = background_df.selectExpr(
        "terms", f"transform(weights, w -> float(w * {scale}D))"
    )
    matrix_df = probes_df.union(scaled_df).repartition(
        -(-(len(terms) + n_background) // _ROWS_PER_TASK)
    )
    singular_values, basis = randomised_svd(matrix_df, vocabulary, rank)

    damped_basis = basis / np.maximum(singular_values, _BASELINE_SINGULAR_VALUE)
    term_vectors = (idf[vocabulary, None] * damped_basis).astype(np.float32, "C")
    probe_vectors = (
        sum(term_vectors[column] for column in _build_column_index(vocabulary)[terms].T)
        / norms[:, None]
    )
    probe_vectors /= np.maximum((probe_vectors**2).sum(axis=1, keepdims=True), 1e-12)
    return LatentIndex(vocabulary, term_vectors, probe_vectors, norms, item_idx, start)


def randomised_svd(
    matrix_df: DataFrame, vocabulary: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the leading singular values and right singular vectors.

    Follows Halko, Martinsson and Tropp (2011). Each multiplication by the matrix runs as a Spark
    job whose tasks return only arrays with one row per term.
    """
    shape = len(vocabulary), min(rank + _OVERSAMPLING, len(vocabulary))
    basis = np.random.default_rng(SEED).standard_normal(shape, np.float32)
    for _ in range(1 + _POWER_ITERATIONS):
        basis = np.linalg.qr(_gram_product(matrix_df, vocabulary, basis))[0]
    eigvals, eigvecs = np.linalg.eigh(
        basis.T @ _gram_product(matrix_df, vocabulary, basis)
    )
    return (
        np.sqrt(np.maximum(eigvals[::-1][:rank], 0)),
        basis @ eigvecs[:, ::-1][:, :rank],
    )


def _gram_product(
    matrix_df: DataFrame, vocabulary: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ basis`, where A is the matrix restricted to the vocabulary's columns."""
    broadcast_basis = matrix_df.sparkSession.sparkContext.broadcast(basis)

    def compute_partial_product(batches) -> np.ndarray:
        product = np.zeros(broadcast_basis.value.shape, np.float32)
        column_index = _build_column_index(vocabulary)
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_AT_ONCE):
                terms, weights = (
                    c.flatten().to_numpy()
                    for c in batch[offset : offset + _ROWS_AT_ONCE]
                )
                in_vocab_idx = np.flatnonzero(column_index[terms])
                active_cols, local_cols = np.unique(
                    column_index[terms[in_vocab_idx]], return_inverse=True
                )
                dense = np.zeros(
                    (len(terms) // (2 * HALF_PASSAGE_WORDS), len(active_cols)),
                    np.float32,
                )
                np.add.at(
                    dense,
                    (in_vocab_idx // (2 * HALF_PASSAGE_WORDS), local_cols),
                    weights[in_vocab_idx],
                )
                product[active_cols] += dense.T @ (
                    dense @ broadcast_basis.value[active_cols]
                )
        return product

    product = sum_over_tasks(
        matrix_df, compute_partial_product, np.zeros(basis.shape, np.float32)
    )
    broadcast_basis.unpersist()
    return product


def _build_column_index(vocabulary: np.ndarray) -> np.ndarray:
    """Map term IDs to vocabulary indices. Out-of-vocabulary terms map to the empty term, 0."""
    column_index = np.zeros(N_TERM_BUCKETS, np.int32)
    column_index[vocabulary] = np.arange(len(vocabulary))
    return column_index


def _to_normalised_rows(passages: Passages, idf: np.ndarray) -> pa.RecordBatch:
    terms = passages.terms()
    weights = idf[terms] / passages.norms(idf)[:, None]
    offsets = np.arange(len(terms) + 1) * 2 * HALF_PASSAGE_WORDS
    return pa.record_batch(
        {
            "terms": to_list_array(terms.ravel(), offsets),
            "weights": to_list_array(weights.ravel(), offsets),
        }
    )
