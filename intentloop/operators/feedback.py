"""Join logged predictions with operators' corrections.

A *pair* is a log row joined to a labelled correction on request id. The join is many-to-many:
ids repeat on both sides, and every combination is a pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intentloop.functions.records import seeded_hash, true_label
from intentloop.functions.text import has_content
from intentloop.functions.times import hours_between, utc_date
from intentloop.operators.joins import skew_join, match
from intentloop.operators.ordering import first_per_group, last_per_key
from intentloop.operators.sizing import materialize_if_large
from intentloop.operators.splitting import can_stratify

# Training weights: examples that the served model misclassified get double weight.
NORMAL_WEIGHT = 1.0
MISCLASSIFIED_WEIGHT = 2.0


def labels(corrections: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Select `request_id`, `true_category` and `extra_columns` where id and label are non-null."""
    true_category = true_label(corrections).alias("true_category")
    return corrections.select("request_id", true_category, *extra_columns).filter(
        F.col("request_id").isNotNull() & F.col("true_category").isNotNull()
    )


def join_corrections(log: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return one row per pair, with the log columns and `true_category`."""
    return match(_drop_null_request_ids(log), labels(corrections), ["request_id"])


def count_pairs(
    log: DataFrame, corrections: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Join like `join_corrections`, collapsing duplicates on each side into an `n_pairs` count.

    The result feeds aggregations, so pass only the log columns they need. An id that is frequent
    on both sides then yields only its distinct log rows times its distinct labels.
    """
    correction_labels = labels(corrections, extra_columns)
    return join_counts(
        count_corrected_requests(log, correction_labels),
        count_label_votes(correction_labels),
    )


def count_corrected_requests(log: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the distinct log rows whose id has a correction, with their count as `n_requests`."""
    corrected_ids = _drop_null_request_ids(corrections).select("request_id").distinct()
    corrected_requests = skew_join(
        _drop_null_request_ids(log), corrected_ids, ["request_id"], "left_semi"
    )
    return materialize_if_large(
        corrected_requests.groupBy(*log.columns).agg(F.count("*").alias("n_requests"))
    )


def count_label_votes(correction_labels: DataFrame) -> DataFrame:
    """Return the distinct rows, with their count as `votes`."""
    return correction_labels.groupBy(*correction_labels.columns).agg(
        F.count("*").alias("votes")
    )


def join_counts(request_counts: DataFrame, label_counts: DataFrame) -> DataFrame:
    """Join request counts with label counts; `n_pairs` is their product."""
    joined = skew_join(request_counts, label_counts, ["request_id"])
    return joined.withColumn("n_pairs", F.expr("n_requests * votes")).drop(
        "n_requests", "votes"
    )


def is_correct() -> Column:
    """Return whether a pair's prediction equals its label; a null prediction is incorrect."""
    return F.col("predicted_category").eqNullSafe(F.col("true_category"))


def with_sample_weights(pairs: DataFrame) -> DataFrame:
    """Add `is_misclassified` and `sample_weight`.

    If there is no `predicted_category` column, no row is marked as misclassified.
    """
    is_misclassified = (
        ~is_correct() if "predicted_category" in pairs.columns else F.lit(False)
    )
    weight = F.when(is_misclassified, MISCLASSIFIED_WEIGHT).otherwise(NORMAL_WEIGHT)
    return pairs.withColumns(
        {"is_misclassified": is_misclassified, "sample_weight": weight}
    )


def filter_usable_requests(log: DataFrame) -> DataFrame:
    """Keep the log rows usable as examples: those with a request id and non-blank text."""
    return _drop_null_request_ids(log).filter(has_content("input_text"))


def get_latest_labels(corrections: DataFrame) -> DataFrame:
    """Return each request's latest label and its `ingested_at`; ties go to the greatest label."""
    timestamped_labels = labels(corrections, ["ingested_at"])
    return last_per_key(
        timestamped_labels, ["request_id"], ["ingested_at", "true_category"]
    )


def get_latest_example_per_request(log: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each request's latest usable log row and label, with correction and label counts."""
    label_votes = (
        labels(corrections, ["ingested_at"])
        .groupBy("request_id", "true_category")
        .agg(F.count("*").alias("votes"), F.max("ingested_at").alias("ingested_at"))
    )
    latest_labels = label_votes.groupBy("request_id").agg(
        F.max_by("true_category", F.struct("ingested_at", "true_category")).alias(
            "true_category"
        ),
        F.sum("votes").alias("n_corrections"),
        F.count("*").alias("n_labels"),
    )
    order_by = ["logged_at", "input_text", "predicted_category"]
    corrected_requests = skew_join(
        filter_usable_requests(log).select("request_id", *order_by),
        latest_labels,
        ["request_id"],
    )
    return with_sample_weights(
        last_per_key(corrected_requests, ["request_id"], order_by)
    )


def compute_funnel(log: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return a single row of counts covering each stage from log rows and corrections to examples.

    Combinations are counted by multiplying per-side counts to avoid the full many-to-many join.
    """
    correction_labels = _drop_null_request_ids(corrections).select(
        "request_id", true_label(corrections).alias("label")
    )
    requests = log.select(
        "request_id",
        "predicted_category",
        has_content("input_text").alias("has_content"),
    )
    matched = skew_join(
        count_corrected_requests(requests, correction_labels),
        count_label_votes(correction_labels),
        ["request_id"],
    )

    def count_requests_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_requests")).otherwise(0))

    is_complete = F.col("label").isNotNull() & F.col("has_content").isNotNull()
    is_usable = is_complete & F.col("has_content")
    per_label = matched.groupBy("request_id", "label", "votes").agg(
        F.sum("n_requests").alias("requests"),
        count_requests_if(~is_complete).alias("incomplete"),
        count_requests_if(is_complete & ~F.col("has_content")).alias("blank"),
        count_requests_if(is_usable).alias("kept"),
        count_requests_if(
            is_usable & ~F.col("predicted_category").eqNullSafe(F.col("label"))
        ).alias("wrong"),
    )
    # An id's log rows appear under each of its labels but must be counted as matched only once.
    is_first_label = (
        F.row_number().over(Window.partitionBy("request_id").orderBy("label")) == 1
    )
    metrics = {
        "matched_log_rows": F.when(F.col("first_label"), F.col("requests")),
        "matched_corrections": F.col("votes"),
        "merged_rows": F.col("votes") * F.col("requests"),
        "dropped_null": F.col("votes") * F.col("incomplete"),
        "dropped_blank": F.col("votes") * F.col("blank"),
        "kept_rows": F.col("votes") * F.col("kept"),
        "misclassified_rows": F.col("votes") * F.col("wrong"),
    }
    totals = per_label.withColumn("first_label", is_first_label).agg(
        *[
            F.coalesce(F.sum(value), F.lit(0)).alias(name)
            for name, value in metrics.items()
        ],
        F.count_distinct(F.when(F.col("kept") > 0, F.col("label"))).alias("n_classes"),
    )
    input_counts = {
        "log_rows": log.agg(F.count("*")).scalar(),
        "correction_rows": corrections.agg(F.count("*")).scalar(),
    }
    return totals.withColumns(input_counts).select(
        *input_counts,
        (F.col("log_rows") - F.col("matched_log_rows")).alias("unmatched_log_rows"),
        (F.col("correction_rows") - F.col("matched_corrections")).alias(
            "unmatched_corrections"
        ),
        "merged_rows",
        "dropped_null",
        "dropped_blank",
        "kept_rows",
        "misclassified_rows",
        "n_classes",
        can_stratify(F.col("kept_rows"), F.col("n_classes")).alias("can_stratify"),
    )


def compute_daily_coverage(log: DataFrame, corrections: DataFrame) -> DataFrame:
    """Compute label coverage and time to first label for each model and request date."""
    first_labels = (
        labels(corrections, ["ingested_at"])
        .groupBy("request_id")
        .agg(F.min("ingested_at").alias("labelled_at"))
    )
    requests = log.select("request_id", "model_name", "logged_at")
    delay_hours = hours_between("logged_at", "labelled_at")
    return (
        skew_join(requests, first_labels, ["request_id"], "left")
        .groupBy("model_name", utc_date("logged_at").alias("dt"))
        .agg(
            F.count("*").alias("n_requests"),
            F.count("labelled_at").alias("n_labelled"),
            (F.count("labelled_at") / F.count("*")).alias("coverage"),
            F.avg(delay_hours).alias("mean_delay_hours"),
            F.max(delay_hours).alias("max_delay_hours"),
        )
    )


def sample_unlabelled(
    log: DataFrame, corrections: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to `sample_size` distinct uncorrected requests per model and add `pool_size`."""
    request_columns = ["model_name", "request_id", "logged_at", "input_text"]
    corrected_ids = _drop_null_request_ids(corrections).select("request_id").distinct()
    pool = skew_join(
        filter_usable_requests(log).select(*request_columns),
        corrected_ids,
        ["request_id"],
        "left_anti",
    ).distinct()
    pool_sizes = pool.groupBy("model_name").agg(F.count("*").alias("pool_size"))
    sampled = first_per_group(
        pool, ["model_name"], [seeded_hash(seed, *request_columns)], sample_size
    )
    return sampled.join(pool_sizes, "model_name").select(*request_columns, "pool_size")


def _drop_null_request_ids(df: DataFrame) -> DataFrame:
    return df.filter(F.col("request_id").isNotNull())
