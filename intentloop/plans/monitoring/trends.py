"""Daily and weekly trends in each model's logged traffic."""

from pyspark.sql import DataFrame, SparkSession

from intentloop.operators import drift, examples, feedback, traffic
from intentloop.settings import QUALITY_GATE, WINDOW_DAYS
from intentloop.sources.tables import read_drift_reference, read_table, read_tables


def drift_ks_daily(
    spark: SparkSession, source: str, reference: str | None = None
) -> DataFrame:
    """Run a Kolmogorov-Smirnov test of each model's daily text lengths against training data."""
    return _compute_daily_drift(spark, source, reference).select(
        *traffic.MODEL_DAY,
        "n_reference",
        "n_current",
        "ks_statistic",
        "p_value",
        drift.ks_drifted().alias("drifted"),
    )


def drift_wasserstein_daily(
    spark: SparkSession, source: str, reference: str | None = None
) -> DataFrame:
    """Compute the Wasserstein distance between live and training text lengths per model and day."""
    return _compute_daily_drift(spark, source, reference).select(
        *traffic.MODEL_DAY,
        "n_current",
        "distance",
        "normed_distance",
        drift.distance_drifted().alias("drifted"),
    )


def approx_length_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate weekly text-length percentiles per model, to help diagnose input drift."""
    return traffic.weekly_length_percentiles(read_table(spark, source, "inference_log"))


def approx_distinct_traffic(
    spark: SparkSession, source: str, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct texts and IDs in each day's training window, to size the rebuild."""
    return traffic.sliding_distinct_counts(
        read_table(spark, source, "inference_log"), window_days
    )


def class_share_vs_training(spark: SparkSession, source: str) -> DataFrame:
    """Compare each model's weekly predicted class distribution with the training distribution."""
    inference_log, golden = read_tables(spark, source, "inference_log", "golden_texts")
    return traffic.weekly_class_mix(inference_log, examples.labelled(golden, "train"))


def feedback_loop_decision(
    spark: SparkSession,
    source: str,
    reference: str | None = None,
    min_accuracy: float = QUALITY_GATE,
) -> DataFrame:
    """Recommend labelling, class changes or retraining per model and week.

    The recommendation is based on drift and live accuracy.
    """
    inference_log, corrections = read_tables(
        spark, source, "inference_log", "corrections"
    )
    weekly_drift = traffic.weekly_drift(
        inference_log, read_drift_reference(spark, source, reference)
    )
    columns = ["request_id", "predicted_category", *traffic.MODEL_WEEK]
    pair_counts = feedback.count_pairs(
        traffic.with_periods(inference_log).select(*columns), corrections
    )
    return traffic.loop_decisions(weekly_drift, pair_counts, min_accuracy)


def _compute_daily_drift(
    spark: SparkSession, source: str, reference: str | None
) -> DataFrame:
    inference_log = read_table(spark, source, "inference_log")
    return traffic.length_drift(
        inference_log, read_drift_reference(spark, source, reference), traffic.MODEL_DAY
    )
