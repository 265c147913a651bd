"""Vocabulary selection and coverage metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloop.functions.text import terms
from intentloop.operators.sizing import ensure_parallelism, get_shuffle_partitions

# Each partition sends its top terms to the final ranking; this caps the total across partitions.
_MOST_FINALISTS = 10_000_000


def sorted_terms(text: Column | str) -> Column:
    """Return a text's terms sorted so duplicates are adjacent, as `get_top_terms` requires."""
    return F.sort_array(terms(text))


def get_top_terms(documents: DataFrame, vocab_size: int) -> DataFrame:
    """Return the `vocab_size` most frequent terms in order, with `term_count` and `doc_count`.

    An extra first row holds the empty term, a sentinel added once per document to count documents.
    `documents` must have `terms` (from `sorted_terms`) and a `copies` count. Only a term's first
    occurrence in a document adds to `doc_count`, so both counts come from one aggregation that
    shuffles each term once per task. Ties are broken by term in ascending order.
    """
    documents = documents.withColumn("terms", F.array_prepend("terms", ""))
    occurrences = documents.select(
        "terms", "copies", F.posexplode("terms").alias("index", "term")
    )
    is_first = ~F.get("terms", F.col("index") - 1).eqNullSafe(F.col("term"))
    counts = occurrences.groupBy("term").agg(
        F.sum("copies").alias("term_count"),
        F.sum(F.when(is_first, F.col("copies"))).alias("doc_count"),
    )
    if get_shuffle_partitions(documents) * vocab_size > _MOST_FINALISTS:
        counts = counts.repartition(max(_MOST_FINALISTS // vocab_size, 1), "term")
    return counts.orderBy(F.col("term") != "", F.desc("term_count"), "term").limit(
        vocab_size + 1
    )


def coverage(
    df: DataFrame, group_cols: Sequence[str], text_col: str, vocabulary: Sequence[str]
) -> DataFrame:
    """Count out-of-vocabulary term occurrences and texts with no known terms, per group."""
    # Terms contain only letters, numbers and underscores, so they are safe to quote. A SQL IN list
    # is sent to Spark in one call and optimized into a hash set.
    in_list = ", ".join(f"'{term}'" for term in vocabulary) or "''"
    tokenised = ensure_parallelism(df).withColumn("terms", terms(text_col))
    term_counts = tokenised.select(
        *group_cols,
        F.size("terms").alias("all_terms"),
        F.expr(f"size(filter(terms, term -> term IN ({in_list})))").alias(
            "known_terms"
        ),
    )
    unknown_count = F.sum("all_terms") - F.sum("known_terms")
    return term_counts.groupBy(*group_cols).agg(
        F.count("*").alias("n_requests"),
        F.sum("all_terms").alias("n_terms"),
        unknown_count.alias("unknown_terms"),
        F.try_divide(unknown_count, F.sum("all_terms")).alias("unknown_share"),
        F.count_if(F.col("known_terms") == 0).alias("featureless_requests"),
    )
