"""Test streaming jobs with incremental input, restarts between runs and micro-batch replay."""

import json
import threading
import uuid
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from intentloop.model.recipes import BALANCED, BASELINE
from intentloop.sources import journal
from intentloop.streaming import corrections, intake, matching, monitoring, serving
from tests.exact_model import ReferenceModel, compute_metrics
from tests.support import (
    assert_matches_reference_sql,
    at,
    run_reference_sql,
    append_rows,
    collect_rows,
    run_sql,
)

NOON = at("2025-06-30 12:00")

# Synthetic prediction call shared by the tests.
CALL = {
    "call_id": 1,
    "received_at": NOON,
    "model_name": "m",
    "header_id": "r",
    "body": '{"text": "caf\\u00e9"}',
    "response": '{"category": "a"}',
}


def run_incrementally(
    spark, job, dataset_dir, source, store, streaming_tables, static_tables=()
):
    """Append the shuffled test tables to the source in three parts, running the job after each."""
    for name in static_tables:
        append_rows(source, name, pq.read_table(f"{dataset_dir}/{name}.parquet"))
    for part in range(3):
        for name in streaming_tables:
            append_rows(
                source,
                name,
                pq.read_table(f"{dataset_dir}/{name}.parquet/part-{part}.parquet"),
            )
        result_df = job(spark, str(source), store)
        if part == 1:
            # Simulate a crash between writing a batch and committing it to the checkpoint.
            for commits_dir in Path(store).glob("checkpoints/*/commits"):
                latest_commit = max(commits_dir.glob("[0-9]"))
                latest_commit.unlink()
                latest_commit.with_name(f".{latest_commit.name}.crc").unlink(
                    missing_ok=True
                )
    return result_df


@pytest.mark.parametrize(
    "job, streamed, at_rest",
    [
        (intake.stream_ingest_corrections, ["correction_posts"], []),
        (intake.stream_drop_replays, ["inference_log"], []),
        (matching.stream_feedback_join, ["inference_log", "corrections"], []),
        (corrections.stream_live_accuracy, ["corrections"], ["inference_log"]),
        (corrections.stream_training_set_upsert, ["corrections"], ["golden_texts"]),
        (monitoring.stream_quality_windows, ["inference_log"], []),
        (monitoring.stream_daily_traffic, ["inference_log"], []),
        (monitoring.stream_capture_class_share, ["capture_lines"], []),
        (monitoring.stream_length_drift, ["capture_lines"], ["golden_texts"]),
    ],
)
def test_results_are_independent_of_batching_order_and_restarts(
    spark, rough, source, store, job, streamed, at_rest
):
    result_df = run_incrementally(spark, job, rough, source, store, streamed, at_rest)
    assert_matches_reference_sql(result_df, rough, job.__name__)


def test_each_call_is_logged_or_rejected_exactly_once(spark, rough, source, store):
    log_df = run_incrementally(
        spark, intake.stream_prediction_log, rough, source, store, ["predict_calls"]
    )
    assert_matches_reference_sql(log_df.drop("request_id"), rough, "successful_calls")
    generated_ids = [
        uuid.UUID(row["request_id"])
        for row in collect_rows(log_df)
        if row["id_generated"]
    ]
    assert len(set(generated_ids)) == len(generated_ids) > 0
    rejected_df = journal.Journal(spark, store, journal.PREDICTIONS).read(
        "call_id bigint, model_name string, reason string, detail string", "rejected"
    )
    assert_matches_reference_sql(rejected_df, rough, "failed_predict_calls")


def test_non_string_label_is_logged_as_json(spark, source):
    labels = ["22", "1.0", "false", "[]", '{"b":1,"a":2}']
    responses = [f'{{"predictions": [{label}]}}' for label in labels]
    append_rows(
        source,
        "predict_calls",
        [CALL | {"response": response} for response in responses],
    )
    log_rows = collect_rows(intake.stream_prediction_log(spark, str(source)))
    assert sorted(row["predicted_category"] for row in log_rows) == sorted(labels)


def test_empty_batch_writes_no_files(spark, source, store):
    append_rows(source, "predict_calls", [])
    assert intake.stream_prediction_log(spark, str(source), store).isEmpty()
    assert not list(Path(store, "data").rglob("*.json"))


def test_live_stream_flushes_on_shutdown(spark, source, store):
    append_rows(source, "predict_calls", [CALL])
    stop_event = threading.Event()

    def append_and_stop_after_first_commit():
        if (
            list(Path(store).glob("checkpoints/*/commits/0"))
            and not stop_event.is_set()
        ):
            append_rows(source, "predict_calls", [CALL | {"call_id": 2}])
            stop_event.set()
        return stop_event.is_set()

    log_df = intake.stream_prediction_log(
        spark, str(source), store, until=append_and_stop_after_first_commit
    )
    assert sorted(row["call_id"] for row in collect_rows(log_df)) == [1, 2]
    assert all(
        "café" in path.read_text() for path in Path(store).rglob("dt=2025-06-30/*.json")
    )


def test_stateful_join_retains_all_on_time_records(spark, rough, source, store):
    job = partial(
        matching.stream_timely_feedback, max_disorder_hours=9000, busy_ids=["shared-id"]
    )
    result_df = run_incrementally(
        spark, job, rough, source, store, ["inference_log", "corrections"]
    )
    assert_matches_reference_sql(result_df, rough, "timely_and_late_feedback")
    assert result_df.select("status").distinct().count() == 2


def test_stateful_join_evicts_expired_requests(spark, source, store):
    for day in ("2025-03-01", "2025-06-01"):
        request = {"request_id": day}
        timestamps = {"logged_at": at(day), "flushed_at": at(day)}
        append_rows(
            source, "inference_log", [request | timestamps | {"input_text": "help"}]
        )
        append_rows(
            source, "corrections", [request | {"category": "a", "ingested_at": at(day)}]
        )
    assert matching.stream_timely_feedback(spark, str(source), store).count() == 2
    checkpoint_dir = f"{store}/checkpoints/timely_feedback_matched"
    state_df = spark.read.load(checkpoint_dir, "statestore", joinSide="left")
    assert state_df.select("value.request_id").collect() == [("2025-06-01",)]


def test_request_is_late_only_beyond_threshold(spark, source, store):
    request = {"request_id": "r", "input_text": "help", "logged_at": at("2025-06-02")}
    flush_times = ["2025-06-03", "2025-06-03 00:00:00.000001", "2025-05-31"]
    append_rows(
        source,
        "inference_log",
        [request | {"flushed_at": at(time)} for time in flush_times],
    )
    label = {"request_id": "r", "category": "a", "ingested_at": at("2025-06-01 23:00")}
    append_rows(source, "corrections", [label])
    result_df = matching.stream_timely_feedback(spark, str(source), store).select(
        "status", "category"
    )
    assert sorted(result_df.collect()) == [
        ("late", None),
        ("late", None),
        ("matched", "a"),
    ]


@pytest.mark.parametrize(
    "job", [matching.stream_feedback_join, matching.stream_timely_feedback]
)
def test_correction_matches_only_within_join_window(spark, source, store, job):
    ingest_times = {
        "too early": "2025-06-01 23:29:59.999999",
        "earliest": "2025-06-01 23:30",
        "latest": "2025-06-09 00:30",
        "too late": "2025-06-09 00:30:00.000001",
    }
    request = {
        "request_id": "r",
        "input_text": "help",
        "logged_at": at("2025-06-02 00:30"),
    }
    append_rows(
        source, "inference_log", [request | {"flushed_at": request["logged_at"]}]
    )
    labels = [
        {"request_id": "r", "category": name, "ingested_at": at(t)}
        for name, t in ingest_times.items()
    ]
    append_rows(source, "corrections", labels)
    examples = collect_rows(job(spark, str(source), store))
    assert sorted(row["category"] for row in examples) == ["earliest", "latest"]


@pytest.mark.parametrize(
    "job, table, count",
    [
        (monitoring.stream_quality_windows, "inference_log", "n"),
        (monitoring.stream_capture_class_share, "capture_lines", "n"),
        (monitoring.stream_length_drift, "capture_lines", "n_current"),
    ],
)
def test_records_beyond_allowed_lateness_are_dropped(
    spark, source, store, job, table, count
):
    def make_record(day):
        defaults = {"model_name": "m", "endpoint_name": "m", "raw_line": "{}"}
        return defaults | {"logged_at": at(day), "modified_at": at(day)}

    append_rows(source, "golden_texts", [{"row_id": 1, "split": "train", "text": "x"}])
    for days in (["2025-06-30"], ["2025-06-28", "2025-06-28", *["2025-06-01"] * 3]):
        append_rows(source, table, [make_record(day) for day in days])
        report_df = job(spark, str(source), store, max_late_days=2)
    assert {row[count] for row in collect_rows(report_df)} == {1, 2}


def test_serving_requires_registered_model(spark, tiny, store):
    with pytest.raises(LookupError):
        serving.serve_newest_model(spark, tiny, store)


def get_expected_ticket_texts(source):
    calls = run_reference_sql(source, "parsed_calls")
    return sorted(
        (row["call_id"], row["input_text"])
        for row in calls
        if row["input_text"] is not None
    )


def test_rollout_scores_each_call_once_with_active_model_version(spark, tiny):
    log_df = serving.stream_model_rollout(spark, tiny)
    assert sorted(
        log_df.select("call_id", "input_text").collect()
    ) == get_expected_ticket_texts(tiny)
    received_at = {
        row["call_id"]: row["received_at"]
        for row in run_reference_sql(tiny, "parsed_calls")
    }
    served_versions = {
        (received_at[row["call_id"]] < at("2025-06-30"), row["model_version"])
        for row in collect_rows(log_df)
    }
    assert served_versions == {(True, "1"), (False, "2")}
    train_rows = run_sql(
        tiny, "FROM golden_texts WHERE split = 'train' AND category IS NOT NULL"
    )
    for version, recipe, other_recipe in (
        ("1", BASELINE, BALANCED),
        ("2", BALANCED, BASELINE),
    ):
        rows = collect_rows(log_df.filter(f"model_version = '{version}'"))
        texts, predictions = (
            [row[col] for row in rows] for col in ("input_text", "predicted_category")
        )
        assert (
            compute_metrics(
                ReferenceModel(train_rows, recipe).predict(texts), predictions
            )["accuracy"]
            >= 0.95
        )
        assert (
            compute_metrics(
                ReferenceModel(train_rows, other_recipe).predict(texts), predictions
            )["accuracy"]
            < 0.9
        )
