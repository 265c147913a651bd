"""Build, weight and profile labelled examples."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloop.functions.records import true_label
from intentloop.functions.text import has_content
from intentloop.functions.times import as_utc
from intentloop.operators import feedback
from intentloop.operators.joins import join_summary, skew_join
from intentloop.operators.ordering import last_per_key
from intentloop.operators.splitting import split_with_fallback
from intentloop.schemas import validate_examples
from intentloop.settings import UNKNOWN


def filter_recent(log: DataFrame, run_time: datetime, days: int) -> DataFrame:
    """Keep log rows from `days` before `run_time` onwards, pruning date partitions if present."""
    cutoff = as_utc(run_time) - timedelta(days=days)
    if "dt" in log.columns:
        log = log.filter(F.col("dt") >= cutoff.date())
    return log.filter(F.col("logged_at") >= cutoff)


def labelled(examples: DataFrame, split: str | None = None) -> DataFrame:
    """Return the examples with a non-null category, optionally filtered to one split."""
    if split:
        examples = examples.filter(F.col("split") == split)
    return examples.filter(F.col("category").isNotNull())


def training_weight(examples: DataFrame) -> Column:
    """Return `sample_weight`, defaulting to `NORMAL_WEIGHT` if it is null or the column is missing."""
    default_weight = F.lit(feedback.NORMAL_WEIGHT)
    if "sample_weight" not in validate_examples(examples).columns:
        return default_weight
    return F.coalesce(F.col("sample_weight").cast("double"), default_weight)


def build_golden_examples(golden: DataFrame) -> DataFrame:
    """Convert hand-labelled rows to examples with the default weight."""
    return golden.withColumns(
        {
            "source": F.lit("golden"),
            "sample_weight": F.lit(feedback.NORMAL_WEIGHT),
            "is_misclassified": F.lit(False),
        }
    )


def build_feedback_examples(pairs: DataFrame) -> DataFrame:
    """Convert pairs to weighted examples, keeping the log columns to trace each to its request."""
    return feedback.with_sample_weights(pairs).withColumns(
        {
            "source": F.lit("feedback"),
            "text": F.col("input_text"),
            "category": F.col("true_category"),
        }
    )


def build_weighted_feedback_examples(pair_counts: DataFrame) -> DataFrame:
    """Convert pair counts to training examples, multiplying each row's weight by `n_pairs`."""
    weight = F.col("sample_weight") * F.col("n_pairs")
    feedback_examples = build_feedback_examples(
        pair_counts.filter(has_content("input_text"))
    )
    return feedback_examples.select("text", "category", weight.alias("sample_weight"))


def combine_golden_and_feedback(
    golden: DataFrame, log: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Union golden rows, which keep their existing split, with all usable feedback, split 80/20."""
    feedback_examples = build_feedback_examples(
        feedback.join_corrections(feedback.filter_usable_requests(log), corrections)
    )
    # Drop `text` during the split to avoid carrying a second copy of `input_text`.
    split_examples = split_with_fallback(
        feedback_examples.drop("text"), within="source"
    ).drop("method")
    return build_golden_examples(
        golden.filter(F.col("split").isin("train", "test"))
    ).unionByName(
        split_examples.withColumn("text", F.col("input_text")), allowMissingColumns=True
    )


def build_prediction_candidates(golden: DataFrame, log: DataFrame) -> DataFrame:
    """Union golden rows and logged predictions as candidates for `deduplicate_by_text`.

    `arrival` orders golden train rows first, then other golden rows, then log rows by timestamp.
    """
    golden_candidates = golden.select(
        "text",
        "category",
        F.lit("golden").alias("source"),
        F.when(F.col("split") == "train", 0).otherwise(1).alias("tier"),
        F.col("row_id").alias("position"),
    )
    log_candidates = log.select(
        F.col("input_text").alias("text"),
        F.col("predicted_category").alias("category"),
        F.lit("log").alias("source"),
        F.lit(2).alias("tier"),
        F.unix_micros("logged_at").alias("position"),
    )
    return (
        golden_candidates.unionByName(log_candidates)
        .filter((F.col("text") != "") & (F.col("category") != ""))
        .select(
            "text", "category", "source", F.struct("tier", "position").alias("arrival")
        )
    )


def build_correction_candidates(
    golden: DataFrame, log: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Union golden rows and corrected requests as candidates for `deduplicate_by_text`.

    `arrival` orders golden rows first, then feedback by correction time and request time. Only a
    request's latest correction can survive deduplication, so the rest are dropped before the join.
    """
    requests = feedback.filter_usable_requests(log).select(
        "request_id", "logged_at", "input_text", "predicted_category"
    )
    corrected_requests = skew_join(
        requests, feedback.get_latest_labels(corrections), ["request_id"]
    )
    columns = ["text", "category", "source", "sample_weight"]
    golden_candidates = build_golden_examples(
        labelled(golden).filter(has_content("text"))
    ).select(*columns, F.lit(0).alias("tier"), F.col("row_id").alias("position"))
    feedback_candidates = build_feedback_examples(corrected_requests).select(
        *columns,
        F.lit(1).alias("tier"),
        F.unix_micros("ingested_at").alias("position"),
        "logged_at",
    )
    candidates = golden_candidates.unionByName(
        feedback_candidates, allowMissingColumns=True
    )
    return candidates.select(
        *columns, F.struct("tier", "position", "logged_at").alias("arrival")
    )


def deduplicate_by_text(candidates: DataFrame) -> DataFrame:
    """Keep the last candidate per text by `arrival`; ties go to the greatest remaining columns."""
    tiebreak_columns = candidates.drop("text", "arrival").columns
    return last_per_key(candidates, ["text"], ["arrival", *tiebreak_columns]).drop(
        "arrival"
    )


def with_class_weights(examples: DataFrame) -> DataFrame:
    """Add `class_rows` and a balanced `class_weight` that gives each category equal total weight."""
    class_sizes = examples.groupBy("category").agg(F.count("*").alias("class_rows"))
    mean_size = class_sizes.agg(F.avg("class_rows")).scalar()
    weights = class_sizes.withColumn("class_weight", mean_size / F.col("class_rows"))
    return join_summary(examples, weights, ["category"])


def profile_examples(examples: DataFrame) -> DataFrame:
    """Profile a training set by source and weight, filling missing columns with defaults."""
    defaults = {
        "source": UNKNOWN,
        "is_misclassified": False,
        "sample_weight": feedback.NORMAL_WEIGHT,
    }
    missing_columns = defaults.keys() - validate_examples(examples).columns
    examples = examples.withColumns(
        {name: F.lit(defaults[name]) for name in missing_columns}
    )
    total_weight = examples.agg(F.sum("sample_weight")).scalar()
    group_stats = examples.groupBy("source", "is_misclassified", "sample_weight").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("category").alias("n_classes"),
        F.count_distinct("text").alias("n_texts"),
        F.count_if(F.isnull("text")).alias("null_text_rows"),
        F.count_if(F.isnull("category")).alias("null_category_rows"),
    )
    group_weight = F.col("sample_weight") * F.col("n_rows")
    return group_stats.withColumn("weight_share", group_weight / total_weight)


def summarize_label_usage(
    known_labels: DataFrame, golden: DataFrame, log: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Count each label's occurrences by source.

    A label is `unlearnable` if it occurs in golden test rows or corrections but has no golden
    train rows.
    """
    sources = [
        (known_labels, F.col("category"), F.lit("list")),
        (golden, F.col("category"), F.concat(F.lit("golden_"), "split")),
        (corrections, true_label(corrections), F.lit("correction")),
        (log, F.col("predicted_category"), F.lit("predicted")),
    ]
    occurrences = [
        df.select(label.alias("label"), source.alias("place"))
        for df, label, source in sources
    ]
    counts = [
        F.count_if(F.col("place") == source).alias(f"{source}_rows")
        for source in ("golden_train", "golden_test", "correction", "predicted")
    ]
    in_test_or_corrections = F.col("golden_test_rows") + F.col("correction_rows") > 0
    return (
        reduce(DataFrame.unionByName, occurrences)
        .filter(F.col("label").isNotNull())
        .groupBy("label")
        .agg((F.count_if(F.col("place") == "list") > 0).alias("is_listed"), *counts)
        .withColumn(
            "unlearnable", (F.col("golden_train_rows") == 0) & in_test_or_corrections
        )
    )
