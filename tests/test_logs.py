"""Test log parsing and maintenance. All lines and payloads are synthetic; many are malformed."""

import base64
import json
from pathlib import Path

import pytest

from intentloop.operators.examples import filter_recent
from intentloop.plans.feedback.labels import audit_label_usage
from intentloop.plans.logs import consoles, landed, services
from intentloop.plans.monitoring.captures import capture_flatten
from intentloop.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    run_reference_sql,
    append_rows,
    collect_rows,
)

NOON = at("2025-06-30 12:00")


def node(payload, encoding="BASE64"):
    data = payload if isinstance(payload, bytes) else json.dumps(payload).encode()
    return {"data": base64.b64encode(data).decode(), "encoding": encoding}


def nested(request=None, response=None, **extra_fields):
    return {
        "captureData": {"endpointInput": request, "endpointOutput": response},
        **extra_fields,
    }


def results(df, key, *columns):
    return {row[key]: tuple(row[name] for name in columns) for row in collect_rows(df)}


def test_capture_flatten_handles_layout_and_payload_variants(spark, source):
    request = node({"inputs": [" hi "]})
    response = node({"predictions": ["x"]}, "base64")
    metadata = {"inferenceTime": "", "eventTime": "second"}
    cases = [
        (
            nested(request, response, eventMetadata={"inferenceTime": "first"}),
            ("first", " hi ", "x"),
        ),
        (
            nested(request, {}, endpointOutput=response, eventMetadata=metadata),
            ("second", " hi ", "x"),
        ),
        (
            {"endpointInput": request, "eventTime": "third"},
            ("third", " hi ", "unknown"),
        ),
        (nested({"mode": "INPUT"}, endpointInput=request), ("", "", "unknown")),
        (
            nested({"data": None}, {"data": 5}, endpointInput=request),
            ("", "", "unknown"),
        ),
        (nested({"data": " plain\u00a0"}, {"data": " \n"}), ("", "plain", "unknown")),
        (nested(node({"inputs": []}), node(["x"])), ("", '{"inputs": []}', '["x"]')),
        (nested(node({"inputs": [5]}), node({"predictions": [""]})), ("", "5", "")),
        (
            nested(node({"inputs": [1.0]}), node({"predictions": [True]})),
            ("", "1.0", "true"),
        ),
        (
            nested(node({"inputs": [{"b": 1, "a": 2}]})),
            ("", '{"b":1,"a":2}', "unknown"),
        ),
        (
            nested(node({"inputs": [None]}), node({"predictions": [None]})),
            ("", "", "unknown"),
        ),
        (
            nested(node(b"\xffA"), {"data": "YW%Jj", "encoding": "Base64"}),
            ("", "\ufffdA", "abc"),
        ),
        (nested({"data": "YWJ", "encoding": "BASE64"}), ("", "", "unknown")),
        ({"captureData": 5, "eventMetadata": []}, ("", "", "unknown")),
    ]
    lines = [json.dumps(record) for record, _ in cases] + [
        "",
        "[{}]",
        "null",
        '{"captureData": {',
    ]
    append_rows(
        source,
        "capture_lines",
        [{"line_id": i, "raw_line": line} for i, line in enumerate(lines)],
    )
    decoded = results(
        capture_flatten(spark, str(source)),
        "line_id",
        "event_time",
        "text",
        "pred_label",
    )
    assert decoded == dict(enumerate(expected for _, expected in cases))


def test_failed_predict_calls_report_reason_and_detail(spark, source):
    valid_body = '{"text": ""}'
    cases = [
        (
            valid_body,
            '{"predictions": [null], "category": null, "prediction": 7}',
            None,
        ),
        (valid_body, '{"predictions": "no list", "category": "c"}', None),
        ('{"text": 42}', "<html>", ("bad_request", '{"text": 42}')),
        ('{"Text": "x"}', None, ("bad_request", '{"Text": "x"}')),
        (None, "{}", ("bad_request", None)),
        (valid_body, None, ("non_json_response", None)),
        (valid_body, "é" * 400, ("non_json_response", "é" * 300)),
        (
            valid_body,
            '{"category": "c"} and more',
            ("non_json_response", '{"category": "c"} and more'),
        ),
        (valid_body, "null", ("unexpected_response", "null")),
        (
            valid_body,
            '{"predictions": []}',
            ("unexpected_response", '{"predictions": []}'),
        ),
    ]
    calls = [
        {"call_id": i, "body": case[0], "response": case[1]}
        for i, case in enumerate(cases)
    ]
    append_rows(source, "predict_calls", calls)
    failures = results(
        services.failed_predict_calls(spark, str(source)), "call_id", "reason", "detail"
    )
    assert failures == {i: case[2] for i, case in enumerate(cases) if case[2]}


def test_correction_post_validation_reports_status_and_counts(spark, source):
    item = {"request_id": "r", "text": "", "category": "c"}
    invalid = [
        item | {"model_version": None},
        item | {"category": 3},
        {"text": "t"},
        "item",
        None,
    ]
    cases = [
        (
            {"items": [item, item | {"model_version": "3", "note": 1}]},
            ("accepted", 2, 0, 2),
        ),
        ({"items": [item, *invalid]}, ("invalid_item", 6, 5, 0)),
        ({"items": []}, ("empty", 0, 0, 0)),
        ({"items": item}, ("malformed", None, None, 0)),
        ({"items": json.dumps([item])}, ("malformed", None, None, 0)),
        ([item], ("malformed", None, None, 0)),
    ]
    posts = [
        {"post_id": i, "body": json.dumps(body)} for i, (body, _) in enumerate(cases)
    ]
    append_rows(source, "correction_posts", posts)
    validation_df = services.validate_correction_posts(spark, str(source))
    assert results(validation_df, *validation_df.columns) == dict(
        enumerate(expected for _, expected in cases)
    )


def test_upsert_updates_label_only_when_post_is_strictly_newer(spark, source, store):
    ingested_at = {"older": at("2025-06-01"), "tied": NOON, "newer": at("2025-07-01")}
    existing_rows = [
        {"request_id": key, "category": "a", "ingested_at": ts}
        for key, ts in ingested_at.items()
    ]
    items = [
        {"request_id": key, "text": "", "category": "z"}
        for key in (*ingested_at, "fresh")
    ]
    append_rows(source, "corrections", existing_rows)
    append_rows(
        source,
        "correction_posts",
        [{"received_at": NOON, "body": json.dumps({"items": items})}],
    )
    for _ in range(2):
        upserted_df = services.upsert_posted_corrections(spark, str(source), store)
        assert results(upserted_df, "request_id", "true_category", "action") == {
            "older": ("z", "updated"),
            "tied": ("a", "kept"),
            "newer": ("a", "kept"),
            "fresh": ("z", "inserted"),
        }


def test_loaders_return_empty_df_when_no_files_exist(spark, source):
    assert landed.load_inference_logs(spark, str(source)).isEmpty()
    assert landed.load_correction_logs(spark, str(source)).isEmpty()


def test_merge_inserts_only_new_rows_and_quarantines_invalid_lines(
    spark, source, store
):
    existing_row = {"model_name": "m", "logged_at": NOON, "flushed_at": NOON}
    append_rows(
        source,
        "inference_log",
        [existing_row, existing_row, existing_row | {"logged_at": at("2025-06-01")}],
    )
    record = {"model_name": "m", "timestamp": "2025-06-30T14:00:00+02:00"}
    new_record = record | {"input_text": ""}
    lines = [
        *map(
            json.dumps, [record, new_record, new_record, record | {"timestamp": "soon"}]
        ),
        "{cut",
        " ",
    ]
    path = "data/raw/logs/inference/a.jsonl"
    append_rows(
        source,
        "landing_lines",
        [{"file_path": path, "raw_line": line} for line in lines],
    )

    def run_merge():
        counts_df = landed.merge_landed_logs(spark, str(source), store)
        return sorted(
            results(
                counts_df, "dt", "rows_before", "rows_inserted", "rows_after"
            ).values()
        )

    assert run_merge() == [(1, 0, 1), (2, 1, 3)]
    files = set(Path(store).glob("tables/inference_log.parquet/dt=*/*.parquet"))
    assert run_merge() == [(1, 0, 1), (3, 0, 3)]
    assert set(Path(store).glob("tables/inference_log.parquet/dt=*/*.parquet")) == files
    loaded_df = spark.read.parquet(f"{store}/data/loaded/inference")
    quarantined_df = loaded_df.filter("status = 'quarantined'")
    assert {row.problem for row in quarantined_df.collect()} == {
        "no_logged_at",
        "not_an_object",
    }


def test_compaction_is_idempotent(spark, source, store):
    for minute in range(3):
        row = {
            "logged_at": NOON,
            "flushed_at": at(f"2025-07-01 00:0{minute}"),
            "input_text": "é",
        }
        append_rows(source, "inference_log", [row])
    for _ in range(2):
        stats = landed.compact_inference_log(spark, str(source), store).first()
        assert (
            stats.n_rows,
            stats.source_batches,
            stats.moved_rows,
            stats.text_chars,
        ) == (3, 3, 3, 3)
    assert (
        len(
            list(
                Path(store).glob("tables/inference_log.parquet/dt=2025-06-30/*.parquet")
            )
        )
        == 1
    )


def test_alternating_merge_and_compaction_does_not_drop_or_duplicate_rows(
    spark, rough, store
):
    expected_count = sum(
        row["rows_after"] for row in run_reference_sql(rough, "merge_landed_logs")
    )
    landed.merge_landed_logs(spark, rough, store)
    expected = collect_rows(landed.get_inference_log_table(spark, store).read())
    assert (
        len(expected)
        == expected_count
        > read_table(spark, rough, "inference_log").count()
    )
    compact = landed.compact_inference_log
    for job in (compact, landed.merge_landed_logs, compact):
        job(spark, rough, store)
        assert_same_rows(
            collect_rows(landed.get_inference_log_table(spark, store).read()), expected
        )


def test_time_filter_prunes_old_partitions_of_compacted_log(spark, source, store):
    append_rows(
        source, "inference_log", [{"logged_at": ts} for ts in (NOON, at("2025-01-01"))]
    )
    landed.compact_inference_log(spark, str(source), store)
    [old_file] = Path(store).glob("tables/*/dt=2025-01-01/*.parquet")
    old_file.write_text("unreadable")
    log_df = read_table(spark, f"{store}/tables", "inference_log")
    assert [
        row["logged_at"] for row in collect_rows(filter_recent(log_df, NOON, days=90))
    ] == [NOON]


def test_parses_requests_and_metrics_from_console_lines(spark, source):
    lines = [
        "[1/9] ✅ OK (0.31s) | ID: a | Pred: x?",
        "[2/9] OK (1.50s) ID: | Pred: y",
        "[3/9] ✅ OK (0.31s) ID: a | Pred: x",
        "[4/9] OK (2.00s) ID: b | Pred: z",
        "[5/9] ✅ (0.31s) ID: a | Pred: x\n",
        " [6/9] ✅ (0.31s) ID: a | Pred: x",
        "[1234567890/9] too long",
        "[METRIC] f1=nan [METRIC]\tf1: .5 [METRIC] other=1",
        "note [METRIC] f1=7.e3",
        "[METRIC] f1=-1",
        None,
    ]
    rows = [
        {"line_id": i, "job_name": "job", "raw_line": line}
        for i, line in enumerate(lines)
    ]
    append_rows(source, "console_lines", rows)
    parsed_df = consoles.parse_request_log(spark, str(source))
    assert results(
        parsed_df, "request_no", "latency_s", "request_id", "predicted_category"
    ) == {
        1: (0.31, "a", "x?"),
        2: (None, None, None),
        3: (None, None, None),
        4: (2.0, "b", "z"),
        5: (None, None, None),
    }
    metrics_df = consoles.extract_job_metrics(spark, str(source))
    assert results(metrics_df, "metric_name", "n_reports", "final_value") == {
        "f1": (2, 7.0)
    }


def test_approx_latency_percentiles_are_within_rank_tolerance(spark, sample):
    successful_requests = [
        row
        for row in run_reference_sql(sample, "parse_request_log")
        if row["succeeded"]
    ]
    estimates = collect_rows(consoles.approx_latency_percentiles(spark, sample))
    categories = {row["predicted_category"] for row in successful_requests}
    assert sorted(row["predicted_category"] for row in estimates) == sorted(
        {"*", *categories}
    )
    for estimate in estimates:
        label = estimate["predicted_category"]
        latencies = [
            row["latency_s"]
            for row in successful_requests
            if label in ("*", row["predicted_category"])
        ]
        assert estimate["scope"] == ("overall" if label == "*" else "label")
        assert estimate["n"] == len(latencies)
        assert estimate["mean_s"] == pytest.approx(sum(latencies) / len(latencies))
        for percentile in (50, 95, 99):
            value = estimate[f"p{percentile}_s"]
            assert sum(latency < value for latency in latencies) <= (
                percentile + 0.5
            ) / 100 * len(latencies)
            assert sum(latency <= value for latency in latencies) >= (
                percentile - 0.5
            ) / 100 * len(latencies)


def test_label_audit_reads_known_labels_from_json_file(spark, tiny, tmp_path):
    expected = run_reference_sql(tiny, "audit_label_usage")
    path = tmp_path / "labels.json"
    path.write_text(
        json.dumps([row["label"] for row in expected if row["is_listed"]], indent=2)
    )
    assert_same_rows(collect_rows(audit_label_usage(spark, tiny, str(path))), expected)
