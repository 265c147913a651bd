"""Vocabulary fitting and TF-IDF feature extraction."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentloop.functions.text import terms
from intentloop.model import kernels
from intentloop.operators.sizing import get_broadcast_budget, ensure_parallelism
from intentloop.operators.vocabulary import get_top_terms, sorted_terms


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent training terms in rank order, capped at the requested size.

    `table` has the columns `term`, `term_rank`, `term_count`, `doc_count` and `idf`.
    """

    table: pa.Table

    @classmethod
    def fit(cls, examples: DataFrame, size: int) -> "Vocabulary":
        """Fit a vocabulary of the `size` most frequent terms in the `text` column."""
        columns = {"terms": sorted_terms("text"), "copies": F.lit(1)}
        documents = ensure_parallelism(examples).withColumns(columns)
        return cls.of_documents(documents, size)

    @classmethod
    def of_documents(cls, documents: DataFrame, size: int) -> "Vocabulary":
        """Fit on tokenized documents with sorted `terms` and an occurrence count in `copies`."""
        table = get_top_terms(documents, size).toArrow().combine_chunks()
        n_documents = sum(table["doc_count"][:1].to_pylist())
        table = table[1:]
        idf = np.log((1 + n_documents) / (1 + table["doc_count"].to_numpy())) + 1
        ranks = pa.array(np.arange(1, len(table) + 1), pa.int32())
        return cls(
            table.add_column(1, "term_rank", ranks).append_column("idf", pa.array(idf))
        )

    def __len__(self) -> int:
        return len(self.table)

    @property
    def terms(self) -> pa.Array:
        """The vocabulary terms, ordered by feature index."""
        return self.table["term"].combine_chunks()

    @property
    def idf(self) -> np.ndarray:
        """The smoothed inverse document frequency of each term."""
        return self.table["idf"].to_numpy()

    def head(self, size: int) -> "Vocabulary":
        """Return the vocabulary truncated to its top `size` terms, as if fitted with that size."""
        return Vocabulary(self.table.slice(0, size))

    def weights(self, examples: DataFrame, key_col: str) -> DataFrame:
        """Return TF-IDF vectors in long format: `key_col`, `term`, `term_count` and `weight`.

        Each vector depends only on its own text, so no shuffle is needed.
        """
        if self.table.nbytes > get_broadcast_budget(examples.sparkSession):
            raise ValueError(
                f"{len(self)} terms need more than spark.executor.memory allows"
            )
        vocab_broadcast = examples.sparkSession.sparkContext.broadcast(
            (self.terms, self.idf)
        )

        def compute_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocab_terms, idf = vocab_broadcast.value
            for batch in batches:
                rows, columns, counts, weights = kernels.compute_tfidf(
                    batch["terms"], vocab_terms, idf
                )
                yield pa.record_batch(
                    [
                        batch[key_col].take(rows),
                        vocab_terms.take(columns),
                        counts,
                        weights,
                    ],
                    names=[key_col, "term", "term_count", "weight"],
                )

        key_type = examples.schema[key_col].dataType.simpleString()
        schema = f"{key_col} {key_type}, term string, term_count bigint, weight double"
        joined_terms = F.concat_ws(" ", terms("text")).alias("terms")
        return (
            ensure_parallelism(examples)
            .select(key_col, joined_terms)
            .mapInArrow(compute_weights, schema)
        )
