"""Vocabulary and TF-IDF feature jobs for the classifiers."""

from pyspark.sql import DataFrame, SparkSession

from intentloop.model.features import Vocabulary
from intentloop.model.recipes import BASELINE, WIDE
from intentloop.operators import traffic, vocabulary
from intentloop.sources.tables import read_golden_split, read_table


def vocabulary_with_idf(
    spark: SparkSession, source: str, max_features: int = BASELINE.max_features
) -> DataFrame:
    """Return the most frequent training terms with counts and inverse document frequencies."""
    fitted_vocab = Vocabulary.fit(
        read_golden_split(spark, source, "train"), max_features
    )
    return spark.createDataFrame(fitted_vocab.table)


def tfidf_training_weights(
    spark: SparkSession, source: str, max_features: int = WIDE.max_features
) -> DataFrame:
    """Return each training text's L2-normalized TF-IDF vector, as one row per text and term."""
    train_df = read_golden_split(spark, source, "train")
    return Vocabulary.fit(train_df, max_features).weights(train_df, "row_id")


def vocabulary_coverage_daily(
    spark: SparkSession, source: str, max_features: int = BASELINE.max_features
) -> DataFrame:
    """Compute the out-of-vocabulary rate of live traffic per model and day."""
    vocab_terms = Vocabulary.fit(
        read_golden_split(spark, source, "train"), max_features
    ).terms.to_pylist()
    inference_log = traffic.with_periods(read_table(spark, source, "inference_log"))
    return vocabulary.coverage(
        inference_log, traffic.MODEL_DAY, "input_text", vocab_terms
    )
