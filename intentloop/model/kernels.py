"""Numerical kernels that run on executors, one Arrow batch of documents at a time.

This module is pickled by value with each task, so it must not import from the rest of the library.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that the dense rows gathered for one multiplication fit in the CPU cache.
_ENTRIES_PER_BAND = 2048


def compute_tfidf(documents: pa.Array, vocabulary: pa.Array, idf: np.ndarray) -> tuple:
    """Return L2-normalised TF-IDF as arrays of document index, term index, count and weight.

    Each document is a space-separated string of terms, which is cheaper to transfer than a list.
    """
    terms = pc.split_pattern(documents, " ")
    term_ids = (
        pc.index_in(terms.flatten(), value_set=vocabulary).fill_null(-1).to_numpy()
    )
    doc_idx = pc.list_parent_indices(terms).to_numpy()
    n_columns = max(len(vocabulary), 1)
    flat_idx, counts = np.unique(
        (doc_idx * n_columns + term_ids)[term_ids >= 0], return_counts=True
    )
    rows, columns = np.divmod(flat_idx, n_columns)
    tfidf = counts * idf[columns]
    return (
        rows,
        columns,
        counts,
        tfidf / np.sqrt(np.bincount(rows, tfidf * tfidf))[rows],
    )


def known_terms(documents: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Remove out-of-vocabulary terms, which `compute_tfidf` would ignore, from each document."""
    terms = pc.split_pattern(documents, " ")
    is_known = pc.is_in(terms.flatten(), value_set=vocabulary)
    cumulative_known = np.append(0, np.cumsum(is_known.to_numpy(zero_copy_only=False)))
    offsets = pa.array(cumulative_known[terms.offsets.to_numpy()], pa.int32())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, terms.flatten().filter(is_known)), " "
    )


def to_banded_matrix(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> list:
    """Group a COO matrix's rows into bands of equal nonzero count, for one matmul call per band."""
    order = np.argsort(rows, kind="stable")
    row_ids, starts, row_nnz = np.unique(
        rows[order], return_index=True, return_counts=True
    )
    columns = columns[order].astype(np.int32)
    values = values[order].astype(np.float32)
    bands = []
    for nnz in np.unique(row_nnz):
        matching_rows = np.flatnonzero(row_nnz == nnz)
        rows_per_band = max(_ENTRIES_PER_BAND // nnz, 1)
        for band in np.split(
            matching_rows, range(rows_per_band, len(matching_rows), rows_per_band)
        ):
            entry_idx = starts[band, None] + np.arange(nnz)
            bands.append(
                (row_ids[band], columns[entry_idx], values[entry_idx][:, None, :])
            )
    return bands


def add_banded_matmul(bands: list, dense: np.ndarray, out: np.ndarray) -> None:
    """Multiply a `to_banded_matrix` result by a dense matrix and add the product to `out`."""
    for rows, columns, values in bands:
        out[rows] += (values @ dense.take(columns, axis=0))[:, 0]


def compute_class_scores(
    by_document: list, n_documents: int, parameters: np.ndarray
) -> np.ndarray:
    """Compute logits per document and class. `parameters` has one row per term, then intercepts."""
    scores = np.tile(parameters[-1], (n_documents, 1))
    add_banded_matmul(by_document, parameters, scores)
    return scores


def build_training_block(
    features: tuple, labels: np.ndarray, weights: np.ndarray, n_terms: int
) -> dict:
    """Pack `compute_tfidf` features for iterative training, indexing only the terms present."""
    rows, columns, _, values = features
    term_ids, columns = np.unique(columns, return_inverse=True)
    return {
        "parameter_rows": np.append(term_ids, n_terms),
        "by_document": to_banded_matrix(rows, columns, values),
        "by_term": to_banded_matrix(columns, rows, values),
        "labels": labels,
        "weights": weights.astype(np.float32),
    }


def compute_derivatives(
    block: dict, parameters: np.ndarray, with_curvature: bool
) -> tuple:
    """Return a block's weighted log loss, the parameter rows it uses, and their derivative sums.

    `sums[:, 0]` is the gradient. If `with_curvature` is true, `sums[:, 1]` accumulates p(1 - p)
    in the same way.
    """
    labels = block["labels"]
    weights = block["weights"]
    rows = block["parameter_rows"]
    true_class_idx = np.arange(len(labels)), labels
    scores = compute_class_scores(block["by_document"], len(labels), parameters[rows])
    scores -= scores.max(axis=1, keepdims=True)
    true_class_scores = scores[true_class_idx]
    exp_scores = np.exp(scores, out=scores)
    sum_exp = exp_scores.sum(axis=1)
    loss = float(
        np.sum(weights * (np.log(sum_exp) - true_class_scores), dtype=np.float64)
    )

    complement = 1 - exp_scores / sum_exp[:, None] if with_curvature else None
    residuals = np.multiply(exp_scores, (weights / sum_exp)[:, None], out=exp_scores)
    derivatives = [residuals, residuals * complement] if with_curvature else [residuals]
    residuals[true_class_idx] -= weights
    sums = np.zeros((len(rows), len(derivatives), parameters.shape[1]), np.float32)
    for index, per_document in enumerate(derivatives):
        add_banded_matmul(block["by_term"], per_document, sums[:, index])
        sums[-1, index] = per_document.sum(axis=0)
    return loss, rows, sums


def merge_derivatives(left: tuple, right: tuple) -> tuple:
    """Sum two `compute_derivatives` results. May modify `left` in place."""
    (loss, rows, sums), (right_loss, right_rows, right_sums) = left, right
    all_rows = np.union1d(rows, right_rows)
    if len(all_rows) > len(rows):
        expanded_sums = np.zeros((len(all_rows), *sums.shape[1:]), np.float32)
        expanded_sums[np.searchsorted(all_rows, rows)] = sums
        sums = expanded_sums
    sums[np.searchsorted(all_rows, right_rows)] += right_sums
    return loss + right_loss, all_rows, sums
