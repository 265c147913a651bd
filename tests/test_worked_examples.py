"""Small test cases with hand-computed expected results. All data is synthetic."""

import math
from datetime import date, timedelta

import pytest

from intentloop.plans.datasets import locations
from intentloop.plans.feedback import labels, live_quality
from intentloop.plans.logs.consoles import request_latency_summary
from intentloop.plans.monitoring.captures import recent_capture_objects
from intentloop.plans.monitoring.trends import approx_length_quantiles
from intentloop.plans.training.features import (
    tfidf_training_weights,
    vocabulary_coverage_daily,
)
from tests.support import assert_same_rows, at, append_rows, collect_rows

NOON = at("2025-06-30 12:00:00.000007")


def table(source, table_name, columns, *rows):
    append_rows(
        source,
        table_name,
        [dict(zip(columns.split(), row, strict=True)) for row in rows],
    )


def assert_rows(df, columns, *rows):
    assert_same_rows(
        collect_rows(df), [dict(zip(columns.split(), row, strict=True)) for row in rows]
    )


@pytest.fixture
def golden(source):
    rows = [
        ("train", "Card card, fee", "a"),
        ("train", "fee x", "a"),
        ("train", None, "a"),
    ]
    rows += [("train", "?", "A"), ("train", "card", None), ("test", "card", "b")]
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    table(source, "golden_texts", "row_id split text category", *rows_with_ids)
    return str(source)


@pytest.fixture
def corrected(source):
    """Write requests and corrections: version 1 predicts (a, a, a, null) for labels (a, a, b, b)."""
    requests = [
        ("007", "1", 'say "hi",\n', "a"),
        ("s", "1", "", "a"),
        ("s", "1", None, None),
    ]
    requests += [
        ("t", "01", " x ", "a"),
        (None, "1", "no id", "a"),
        ("u", "1", "no truth", "a"),
    ]
    columns = (
        "request_id model_version input_text predicted_category model_name logged_at"
    )
    table(source, "inference_log", columns, *((*row, "m", NOON) for row in requests))
    corrections = [
        ("007", "a", None),
        ("007", "b", "a"),
        ("s", "b", None),
        ("t", "b", None),
    ]
    corrections += [(None, "a", None), ("u", None, None)]
    table(source, "corrections", "request_id category corrected_category", *corrections)
    return str(source)


@pytest.fixture
def objects(source):
    runs_uri = "s3://x.example/data/processed/runs"
    uris = [f"{runs_uri}/intent-prep-10/{split}.parquet" for split in ("train", "test")]
    uris += [
        f"{runs_uri}/intent-prep-9/train.parquet",
        f"{runs_uri}/intent-prep-99",
        f"{runs_uri}/other/",
    ]
    uris += [
        f"s3://x.example/data/processed/latest/{s}_latest.parquet"
        for s in ("train", "test")
    ]
    table(source, "store_objects", "size_bytes object_uri", *enumerate(uris, 1))
    return runs_uri


def test_tfidf_weights(spark, golden):
    card_tfidf = 2 * (math.log(5 / 2) + 1)
    fee_tfidf = math.log(5 / 3) + 1
    assert_rows(
        tfidf_training_weights(spark, golden),
        "row_id term term_count weight",
        (0, "card", 2, card_tfidf / math.hypot(card_tfidf, fee_tfidf)),
        (0, "fee", 1, fee_tfidf / math.hypot(card_tfidf, fee_tfidf)),
        (1, "fee", 1, 1.0),
    )


def test_vocabulary_coverage(spark, golden, source):
    texts = [
        ("CARD fee, a pin", NOON),
        ("fee", NOON),
        (None, NOON + timedelta(hours=12)),
    ]
    table(
        source,
        "inference_log",
        "input_text logged_at model_name",
        *((*r, "m") for r in texts),
    )
    assert_rows(
        vocabulary_coverage_daily(spark, golden, max_features=1),
        "model_name dt n_requests n_terms unknown_terms unknown_share featureless_requests",
        ("m", date(2025, 6, 30), 2, 4, 3, 0.75, 1),
        ("m", date(2025, 7, 1), 1, 0, 0, None, 1),
    )


def test_latest_data_version(spark, source, objects):
    uris = [f"{objects}/intent-prep-9/{split}.parquet" for split in ("train", "test")]
    assert_rows(
        locations.latest_data_version(spark, str(source)),
        "bucket n_versions data_version train_uri test_uri is_complete",
        ("x.example", 2, "intent-prep-9", *uris, False),
    )


def test_resolve_data_versions(spark, source, objects):
    version_9 = {"data_version": "intent-prep-9"}
    empty_version = {"data_version": ""}
    runs = [
        ("x", version_9, empty_version),
        ("x", None, version_9),
        ("x", empty_version, version_9),
    ]
    table(source, "tracking_runs", "experiment params tags", *runs)
    root = objects.removesuffix("runs")
    splits = ("train", "test")
    uris = [f"{objects}/intent-prep-9/{split}.parquet" for split in splits]
    assert_rows(
        locations.resolve_data_versions(spark, str(source)).drop("experiment"),
        "data_version n_runs train_uri test_uri train_bytes test_bytes is_available",
        ("intent-prep-9", 2, *uris, 3, None, False),
        (
            "latest",
            1,
            *(f"{root}latest/{s}_latest.parquet" for s in splits),
            6,
            7,
            True,
        ),
    )


def test_recent_capture_files(spark, source):
    cutoff = at("2025-06-30")
    keys = ["data/captured/e/ é 1%.jsonl", "data/captured/e/", "data/x"]
    rows = [(f"s3://b/{key}", NOON) for key in keys] + [
        ("s3://b/data/captured/z", cutoff)
    ]
    rows += [("s3://b/data/captured/old", cutoff - timedelta(microseconds=1))]
    table(source, "store_objects", "object_uri modified_at", *rows)
    assert_rows(
        recent_capture_objects(spark, str(source)),
        "bucket object_key modified_at file_no safe_name",
        ("b", "data/captured/z", cutoff, 1, "z"),
        ("b", keys[1], NOON, 2, "file"),
        ("b", keys[0], NOON, 3, "_1_.jsonl"),
    )


def test_request_history(spark, corrected):
    assert_rows(
        labels.export_request_history(spark, corrected),
        "request_id logged_at text predicted_category true_category is_correct",
        *[("007", NOON, 'say "hi",\n', "a", "a", True)] * 2,
        ("s", NOON, None, "a", "b", False),
        ("s", NOON, None, None, "b", False),
        ("t", NOON, " x ", "a", "b", False),
    )


def test_confusion_counts(spark, corrected):
    assert_rows(
        live_quality.confusion_counts(spark, corrected),
        "model_name true_category predicted_category n_pairs share_of_true",
        ("m", "a", "a", 2, 1.0),
        ("m", "b", "a", 2, 2 / 3),
        ("m", "b", "unknown", 1, 1 / 3),
    )


def test_offline_vs_live_quality(spark, corrected, source):
    table(
        source,
        "model_versions",
        "model_name version run_id stage",
        ("m", 1, "run", "Prod"),
    )
    metrics = {"f1_macro": 0.9, "f1_weighted": math.nan}
    table(source, "tracking_runs", "run_id metrics", ("run", metrics))
    assert_rows(
        live_quality.offline_vs_live_quality(spark, corrected).drop("model_name"),
        "version stage n_pairs live_f1_macro live_f1_weighted offline_f1_macro offline_f1_weighted",
        (1, "Prod", 4, 0.8 / 3, 0.4, 0.9, None),
    )


def test_latency_summary(spark, source):
    success_template = "[{0}/22] ✅ OK ({0}.00s) | ID: x | Pred: {1}"
    lines = [("job", success_template.format(n, "aA"[n % 2])) for n in range(1, 22)]
    lines += [
        ("job", "[22/22] refused"),
        ("idle", "[1/1] timeout"),
        ("chatty", "hello"),
    ]
    table(source, "console_lines", "job_name raw_line", *lines)
    assert_rows(
        request_latency_summary(spark, str(source)),
        "job_name n_succeeded n_failed n_labels mean_s min_s p50_s p95_s max_s",
        ("job", 21, 1, 2, 11.0, 1.0, 11.0, 20.0, 21.0),
        ("idle", 0, 1, 0, *[None] * 5),
    )


def test_length_percentiles(spark, source):
    rows = [("m", NOON, "😐" * n) for n in range(1, 41)] + [
        ("m", at("2025-06-29 23:59"), None)
    ]
    table(source, "inference_log", "model_name logged_at input_text", *rows)
    assert_rows(
        approx_length_quantiles(spark, str(source)),
        "model_name week_start n max_len p50_len p95_len p99_len",
        ("m", date(2025, 6, 30), 40, 40, 20, 38, 40),
        ("m", date(2025, 6, 23), 1, 0, 0, 0, 0),
    )
