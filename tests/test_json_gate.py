"""Check that every JSON reader accepts the same inputs as Python's parser, using synthetic data."""

import json
import random

from pyspark.sql import functions as F

from intentloop.functions import payloads
from intentloop.plans.logs.landed import (
    audit_log_files,
    load_correction_logs,
    load_inference_logs,
)
from intentloop.plans.logs.services import (
    failed_predict_calls,
    validate_correction_posts,
)
from intentloop.plans.monitoring.captures import capture_flatten
from intentloop.sources.formats import create_df
from tests.support import append_rows, collect_rows

# Suffixes that would close a JSON array or object wrapped around the line.
JSON_SUFFIXES = ['],"x":[1', ',{"last":true}]}', '],"values":[{}', "]}"]


def test_parser_matches_python_json_on_fuzzed_lines(spark):
    rng = random.Random(1)
    valid_lines = [
        '{"a": {"k": 1, "k": [null, "x|", -0.5]}, "b": "q\\"|\\\\"}',
        '{"b": [true, {"a": 1}], "a": "|null|", "last": true}',
        '{"a": "{\\"a\\": 1}", "\\u0061": 10}',
        '["last", null]',
    ]
    lines = list(valid_lines)
    for _ in range(4000):
        offset = rng.randrange(len(line := rng.choice(valid_lines)) + 1)
        insertion = rng.choice([*'"\\{}[],:|-.e01 ', "", "null", *JSON_SUFFIXES])
        lines.append(
            line[:offset] + insertion + line[offset + rng.choice([0, 0, 1, 3, 99]) :]
        )
    record = payloads.parse_object(F.col("line"), "a")
    parsed_cols = {
        "is_json": payloads.is_json(F.col("line")),
        "is_object": record.isNotNull(),
        "text": payloads.as_text(record["a"]),
        "string": payloads.string_or_null(record["a"]),
    }
    df = create_df(spark, [{"line": line} for line in lines], "line string")
    for row in collect_rows(df.withColumns(parsed_cols)):
        try:
            value, is_json = json.loads(row["line"]), True
        except ValueError:
            value, is_json = None, False
        assert (row["is_json"], row["is_object"]) == (
            is_json,
            isinstance(value, dict),
        ), row
        field = value.get("a") if row["is_object"] else None
        if field is None or isinstance(field, str):
            assert row["text"] == row["string"] == field
        else:
            assert (json.loads(row["text"]), row["string"]) == (field, None)


def test_log_loaders_validate_json(spark, source):
    valid_line = (
        '{"request_id":1e5,"model_version":1.10,"category":"c","x":{"k":1,"k":2}}'
    )
    lines = [
        valid_line,
        *('{"request_id":"a","category":"c"}' + suffix for suffix in JSON_SUFFIXES),
    ]
    paths = [
        f"data/raw/logs/{log_type}/1.jsonl" for log_type in ("inference", "corrections")
    ]
    append_rows(
        source,
        "landing_lines",
        [{"file_path": p, "raw_line": x} for p in paths for x in lines],
    )
    for loader in (load_inference_logs, load_correction_logs):
        loaded_df = loader(spark, str(source)).select("request_id", "model_version")
        assert loaded_df.collect() == [("1e5", "1.10")]
    audit_df = audit_log_files(spark, str(source)).select("record_lines", "bad_lines")
    assert audit_df.collect() == [(1, len(JSON_SUFFIXES))] * 2


def test_capture_flatten_validates_json(spark, source):
    payload = json.dumps('{"inputs":[{"k":1.0,"k":"|"}],"x":{"k":1,"k":2}}')
    lines = [
        '{"eventMetadata":{"eventId":"a","eventId":"a"},"endpointInput":{"data":"hi"}}',
        '{"captureData":{"endpointInput":{"data":"old","data":' + payload + "}}}",
        json.dumps(
            {"captureData": json.dumps({"endpointInput": {"data": "only a string"}})}
        ),
        *('{"endpointInput":{"data":"hi"}}' + suffix for suffix in JSON_SUFFIXES),
    ]
    append_rows(
        source,
        "capture_lines",
        [{"line_id": i, "raw_line": x} for i, x in enumerate(lines)],
    )
    texts_df = capture_flatten(spark, str(source)).sort("line_id").select("text")
    assert texts_df.collect() == [("hi",), ('{"k":1.0,"k":"|"}',), ("",)]


def test_correction_posts_require_valid_json(spark, source):
    item = '{"request_id":"r","text":"t","category":"c","note":1,"note":2}'
    status_by_body = {
        '{"items":[' + item + "]}": "accepted",
        json.dumps({"items": [item]}): "invalid_item",
        json.dumps({"items": f"[{item}]"}): "malformed",
    }
    status_by_body |= {
        '{"items":[' + item + "]}" + suffix: "malformed" for suffix in JSON_SUFFIXES
    }
    append_rows(
        source,
        "correction_posts",
        [{"post_id": i, "body": x} for i, x in enumerate(status_by_body)],
    )
    validation_df = validate_correction_posts(spark, str(source)).sort("post_id")
    assert [row["status"] for row in collect_rows(validation_df)] == list(
        status_by_body.values()
    )


def test_predict_calls_require_valid_json(spark, source):
    body = '{"text":"t"}'
    response = '{"predictions":["a",{"k":1,"k":2}]}'
    calls = [
        (body, response),
        (body + JSON_SUFFIXES[0], response),
        (body, response + JSON_SUFFIXES[0]),
    ]
    calls += [(body, '[{"k":1,"k":2}]'), (body, json.dumps({"predictions": '["a"]'}))]
    rows = [{"call_id": i, "body": b, "response": r} for i, (b, r) in enumerate(calls)]
    append_rows(source, "predict_calls", rows)
    assert dict(
        failed_predict_calls(spark, str(source)).select("call_id", "reason").collect()
    ) == {
        1: "bad_request",
        2: "non_json_response",
        3: "unexpected_response",
        4: "unexpected_response",
    }
