"""Quality metrics for served models, computed on the requests that operators corrected.

A missing prediction or model version is treated as 'unknown'.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intentloop.functions.records import coalesce_unknown
from intentloop.functions.times import utc_date
from intentloop.operators import feedback, registry, scoring
from intentloop.operators.ordering import first_per_group
from intentloop.settings import QUALITY_GATE
from intentloop.sources.tables import read_log_and_corrections, read_tables

MAX_MISTAKES_PER_VERSION = 5
TEXT_PREVIEW_LENGTH = 50

_MODEL_VERSION_KEY = ["model_name", "model_version"]


def confusion_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each model's confusion matrix as counts and as shares of the true intent."""
    class_total = F.sum("n").over(Window.partitionBy("model_name", "truth"))
    return _compute_confusion_matrix(spark, source, ["model_name"]).select(
        "model_name",
        F.col("truth").alias("true_category"),
        F.col("prediction").alias("predicted_category"),
        F.col("n").alias("n_pairs"),
        (F.col("n") / class_total).alias("share_of_true"),
    )


def class_report(spark: SparkSession, source: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and intent.

    Includes macro and weighted averages.
    """
    return scoring.class_report(
        _compute_confusion_matrix(spark, source, ["model_name"]), ["model_name"]
    )


def live_slice_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute accuracy, macro F1 and weighted F1 overall, per model and per model version."""

    def build_slice_key(scope: str, *group_cols: str) -> Column:
        keys = [
            F.col(name) if name in group_cols else F.lit("*").alias(name)
            for name in _MODEL_VERSION_KEY
        ]
        return F.struct(F.lit(scope).alias("scope"), *keys)

    slices = F.array(
        build_slice_key("overall"),
        build_slice_key("model", "model_name"),
        build_slice_key("version", *_MODEL_VERSION_KEY),
    )
    confusion = _compute_confusion_matrix(spark, source, _MODEL_VERSION_KEY)
    sliced = confusion.select(F.inline(slices), "truth", "prediction", "n")
    return scoring.summary(sliced, ["scope", *_MODEL_VERSION_KEY]).withColumnRenamed(
        "n", "n_pairs"
    )


def daily_live_quality(
    spark: SparkSession, source: str, gate: float = QUALITY_GATE
) -> DataFrame:
    """Compute accuracy and weighted F1 per model and request date, flagging F1 below `gate`."""
    group_cols = ["model_name", "dt"]
    # Round so that floating-point error cannot fail a score that is exactly at the threshold.
    below_gate = F.round("f1_weighted", 9) < gate
    return scoring.summary(
        _compute_confusion_matrix(spark, source, group_cols), group_cols
    ).select(
        *group_cols,
        F.col("n").alias("n_pairs"),
        "accuracy",
        "f1_weighted",
        below_gate.alias("below_gate"),
    )


def first_mistakes(
    spark: SparkSession, source: str, count: int = MAX_MISTAKES_PER_VERSION
) -> DataFrame:
    """Return each model version's earliest misclassifications, with a text preview."""
    order_cols = [
        "logged_at",
        "request_id",
        "true_category",
        "predicted_category",
        "text_start",
    ]
    pairs = _load_pair_counts(
        spark, source, [*_MODEL_VERSION_KEY, "logged_at", "text_start"]
    )
    mistakes = pairs.filter(F.col("predicted_category") != F.col("true_category"))
    # Each row aggregates duplicate pairs; explode it so that each pair gets its own rank.
    copies = F.explode(F.sequence(F.lit(1), F.least("n_pairs", F.lit(count))))
    earliest = first_per_group(
        mistakes.withColumn("copy", copies), _MODEL_VERSION_KEY, order_cols, count
    )
    return earliest.select(
        *_MODEL_VERSION_KEY,
        F.col("position").alias("mistake_no"),
        "request_id",
        "logged_at",
        "text_start",
        "true_category",
        "predicted_category",
    )


def offline_vs_live_quality(spark: SparkSession, source: str) -> DataFrame:
    """Compare each served version's scores on corrected live traffic with its training run's."""
    versions, runs = read_tables(spark, source, "model_versions", "tracking_runs")
    live = scoring.summary(
        _compute_confusion_matrix(spark, source, _MODEL_VERSION_KEY), _MODEL_VERSION_KEY
    )
    entries = versions.select("model_name", "version", "stage", "run_id")
    offline = registry.with_run_metrics(
        entries, runs, "f1_macro", "f1_weighted"
    ).withColumn("model_version", F.col("version").cast("string"))
    scores = [
        F.col(f"{side}.{metric}").alias(f"{side}_{metric}")
        for side in ("live", "offline")
        for metric in ("f1_macro", "f1_weighted")
    ]
    joined = live.alias("live").join(offline.alias("offline"), _MODEL_VERSION_KEY)
    return joined.select(
        "model_name", "version", "stage", F.col("n").alias("n_pairs"), *scores
    )


def _load_pair_counts(
    spark: SparkSession, source: str, columns: list[str]
) -> DataFrame:
    log, corrections = read_log_and_corrections(spark, source)
    derived = {
        "model_version": coalesce_unknown("model_version"),
        "predicted_category": coalesce_unknown("predicted_category"),
        "dt": utc_date("logged_at"),
        "text_start": F.coalesce(
            F.substring("input_text", 1, TEXT_PREVIEW_LENGTH), F.lit("")
        ),
    }
    requests = log.withColumns(derived).select(
        "request_id", "predicted_category", *columns
    )
    return feedback.count_pairs(requests, corrections)


def _compute_confusion_matrix(
    spark: SparkSession, source: str, group_cols: list[str]
) -> DataFrame:
    label = F.col("true_category")
    prediction = F.col("predicted_category")
    pairs = _load_pair_counts(spark, source, group_cols)
    return scoring.confusion(pairs, group_cols, label, prediction, F.col("n_pairs"))
