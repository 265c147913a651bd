"""Traffic quality metrics that do not require ground-truth labels.

Metrics are stored as additive counts, which can be summed across hours, labels or batches, and are
converted to ratios only in the final step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloop.settings import UNKNOWN

# Texts below this length, including empty ones, count as short.
SHORT_TEXT_LENGTH = 5

# Maps each ratio to its numerator column; the denominator is the record count.
RATIOS = {
    "empty_text_ratio": "empty_texts",
    "short_text_ratio": "short_texts",
    "text_length_mean": "characters",
    "unknown_ratio": "unknown_labels",
}


def count_aggregates(
    condition: Column | None = None, unknown_label: str = UNKNOWN
) -> list[Column]:
    """Return count aggregates over `text_len` and `pred_label`, optionally filtered by `condition`."""
    length = F.col("text_len")
    metrics = {
        "n": F.lit(1),
        "empty_texts": length == 0,
        "short_texts": length < SHORT_TEXT_LENGTH,
        "characters": length,
        "unknown_labels": F.col("pred_label") == unknown_label,
    }
    condition = F.lit(True) if condition is None else condition
    return [
        F.sum(F.when(condition, value.cast("bigint")).otherwise(0)).alias(name)
        for name, value in metrics.items()
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregates that sum pre-aggregated counts."""
    return [F.sum(name).alias(name) for name in ("n", *RATIOS.values())]


def with_ratios(counts: DataFrame) -> DataFrame:
    """Replace the counts other than `n` with their ratios, which are null if there are no records."""
    ratios = {
        ratio: F.try_divide(numerator, "n") for ratio, numerator in RATIOS.items()
    }
    return counts.withColumns(ratios).drop(*RATIOS.values())


def with_shares(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add `share`, each row's fraction of its group's total `n`.

    A failing endpoint can return a different "label" for every request. The totals are therefore
    joined back, since a window would shuffle all of a group's labels into one task.
    """
    totals = counts.groupBy(*group_by).agg(F.sum("n").alias("total"))
    shares = counts.join(totals, list(group_by)).withColumn(
        "share", F.col("n") / F.col("total")
    )
    return shares.drop("total")


def metric_points(report: DataFrame, class_shares: DataFrame) -> DataFrame:
    """Unpivot an endpoint report to one row per metric and per predicted class, with its unit."""
    metric_names = [*RATIOS, "failed_tests_count", "drift_share"]
    endpoint_metrics = report.filter("n > 0").unpivot(
        "endpoint_name", metric_names, "metric_name", "metric_value"
    )
    class_metrics = class_shares.select(
        "endpoint_name",
        F.lit("pred_class_share").alias("metric_name"),
        F.col("pred_label").alias("class_label"),
        F.col("share").alias("metric_value"),
    )
    unit = F.when(F.col("metric_name") == "failed_tests_count", "Count").otherwise(
        "None"
    )
    points = class_metrics.unionByName(
        endpoint_metrics.withColumn("class_label", F.lit(""))
    )
    return points.withColumn("unit", unit)
