"""Label usage, feedback coverage and drop-off, and sampling of requests for labelling."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop.files import unique_name
from intentloop.operators import examples, feedback
from intentloop.operators.splitting import split_with_fallback
from intentloop.scratch import get_or_create_store
from intentloop.settings import SEED
from intentloop.sources.formats import read_csv, read_label_list, write_csv
from intentloop.sources.tables import read_log_and_corrections, read_table

logger = logging.getLogger(__name__)

LABELLING_SAMPLE_SIZE = 200


def audit_label_usage(
    spark: SparkSession, source: str, label_list: str | None = None
) -> DataFrame:
    """Compare labels in use with the known labels to find unlisted, unused and untrained ones.

    `label_list` is the path of a JSON array file to use instead of the known labels table.
    """
    if label_list:
        known_labels = read_label_list(spark, label_list)
    else:
        known_labels = read_table(spark, source, "intent_labels")
    golden = read_table(spark, source, "golden_texts")
    return examples.summarize_label_usage(
        known_labels, golden, *read_log_and_corrections(spark, source)
    )


def export_request_history(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Export each labelled request with its prediction and correctness as CSV; read it back."""
    log, corrections = read_log_and_corrections(spark, source)
    text = F.col("input_text").alias("text")
    requests = log.select("request_id", "logged_at", text, "predicted_category")
    history = feedback.join_corrections(requests, corrections).withColumn(
        "is_correct", feedback.is_correct()
    )
    path = (
        f"{get_or_create_store(spark, store)}/exports/request_history/{unique_name()}"
    )
    write_csv(history, path)
    logger.info("exported the request history to %s", path)
    return read_csv(spark, path, history.schema.toDDL())


def feedback_latest_correction(spark: SparkSession, source: str) -> DataFrame:
    """Return one weighted example per request, deduplicating retries and repeated corrections."""
    return feedback.get_latest_example_per_request(
        *read_log_and_corrections(spark, source)
    ).select(
        "request_id",
        F.col("input_text").alias("text"),
        F.col("true_category").alias("category"),
        "is_misclassified",
        "sample_weight",
        "n_corrections",
        "n_labels",
    )


def feedback_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count the log rows and corrections that are loaded, unmatched, merged, dropped and kept."""
    return feedback.compute_funnel(*read_log_and_corrections(spark, source))


def feedback_coverage_daily(spark: SparkSession, source: str) -> DataFrame:
    """Compute the labelled share of traffic and the labelling delay per model and day."""
    return feedback.compute_daily_coverage(*read_log_and_corrections(spark, source))


def split_feedback_per_model(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Split each served model's feedback 80/20: stratified given enough data, otherwise random."""
    log, corrections = read_log_and_corrections(spark, source)
    text = F.col("input_text").alias("text")
    category = F.col("true_category").alias("category")
    requests = feedback.filter_usable_requests(log).select(
        "model_name", "request_id", text
    )
    corrected = feedback.join_corrections(requests, corrections).select(
        *requests.columns, category
    )
    return split_with_fallback(corrected, "model_name", seed)


def sample_requests_to_label(
    spark: SparkSession,
    source: str,
    size: int = LABELLING_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return a reproducible random sample of each model's unlabelled requests for labelling."""
    return feedback.sample_unlabelled(
        *read_log_and_corrections(spark, source), size, seed
    )
