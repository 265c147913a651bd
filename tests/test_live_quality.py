"""Test live quality metrics on synthetic requests against hand-calculated results."""

import pytest

from intentloop.operators import feedback
from intentloop.plans.feedback import labels, live_quality
from intentloop.sources.formats import create_df
from tests.support import at, append_rows, collect_rows

REQUEST = {"model_name": "m", "input_text": "help", "logged_at": at("2025-06-30 12:00")}
CORRECTION = {"ingested_at": at("2025-06-30 11:30")}


def write_feedback_pairs(source, label_pairs):
    """Write one request and its correction for each (true label, prediction) pair."""
    log_rows, corrections = [], []
    for i, (true_label, prediction) in enumerate(label_pairs):
        log_rows.append(
            REQUEST | {"request_id": str(i), "predicted_category": prediction}
        )
        corrections.append(CORRECTION | {"request_id": str(i), "category": true_label})
    append_rows(source, "inference_log", log_rows)
    append_rows(source, "corrections", corrections)


def test_class_report_includes_union_of_true_and_predicted_labels(spark, source):
    write_feedback_pairs(source, [("a", "a"), ("a", "a"), ("a", None), ("b", "a")])
    report_df = live_quality.class_report(spark, str(source))
    f1 = {row["label"] or row["row_type"]: row["f1"] for row in collect_rows(report_df)}
    assert f1 == pytest.approx(
        {"a": 2 / 3, "b": 0, "unknown": 0, "macro": 2 / 9, "weighted": 0.5}
    )


def test_daily_f1_at_threshold_passes_quality_gate(spark, source):
    write_feedback_pairs(
        source, [("a", "a"), ("b", "b")] * 12 + [("a", "b"), ("b", "a")] * 3
    )
    daily_metrics = live_quality.daily_live_quality(spark, str(source)).first()
    assert (daily_metrics.f1_weighted, daily_metrics.below_gate) == (
        pytest.approx(0.8),
        False,
    )


def test_skewed_many_to_many_key_is_counted_without_join_explosion(
    spark, source, as_on_a_cluster
):
    n, hot_key = 100_000, {"request_id": "shared"}
    append_rows(
        source, "inference_log", [REQUEST | hot_key | {"predicted_category": "a"}] * n
    )
    corrections = [CORRECTION | hot_key | {"category": label} for label in "aaab"]
    append_rows(source, "corrections", corrections * (n // 4))

    overall = live_quality.live_slice_metrics(spark, str(source)).first()
    assert (overall.n_pairs, overall.accuracy) == (n * n, 0.75)
    funnel = labels.feedback_funnel(spark, str(source)).first()
    assert (funnel.kept_rows, funnel.misclassified_rows) == (n * n, n * n // 4)
    assert live_quality.first_mistakes(spark, str(source)).count() == 5
    example = labels.feedback_latest_correction(spark, str(source)).first()
    assert (example.category, example.n_corrections, example.n_labels) == ("b", n, 2)
    coverage = labels.feedback_coverage_daily(spark, str(source)).first()
    assert (coverage.n_labelled, coverage.mean_delay_hours) == (n, -0.5)


def test_rows_are_not_flagged_misclassified_without_prediction_column(spark):
    matched_df = create_df(spark, [{"true_category": "a"}], "true_category string")
    assert feedback.with_sample_weights(matched_df).first() == ("a", False, 1.0)
