import base64
import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from intentloop.functions import payloads, text, times
from intentloop.functions.records import true_label, with_tags
from intentloop.schemas import validate_examples
from intentloop.sources.formats import create_df, create_empty_df
from tests.support import at, collect_rows


def evaluate_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, [{"value": value} for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in collect_rows(df.select(function(F.col("value")).alias("result")))
    ]


def assert_function_results(spark, function, expected, data_type="string"):
    assert (
        dict(
            zip(
                expected, evaluate_column_function(spark, function, expected, data_type)
            )
        )
        == expected
    )


def test_strip_and_has_content_handle_unicode_whitespace(spark):
    assert_function_results(
        spark,
        text.strip,
        {"\t a  b\u00a0\n": "a  b", "\u2003\u3000": "", "": "", None: None},
    )
    assert_function_results(
        spark,
        text.has_content,
        {"\t\n\u00a0\x85": False, "": False, " x": True, None: None},
    )


def test_length_counts_code_points(spark):
    assert_function_results(
        spark, text.text_length, {"a😐b": 3, " ": 1, "": 0, None: 0}
    )


def test_terms_extracts_lowercase_tokens(spark):
    expected = {
        "Über-Karte: I’ve a_b 7 42!": ["über", "karte", "ve", "a_b", "42"],
        "СПАСИБО 谢谢 😐": ["спасибо", "谢谢"],
        "": [],
        None: [],
    }
    assert_function_results(spark, text.terms, expected)


def test_truthy_flags(spark):
    truthy = dict.fromkeys([" Yes ", "TRUE", "1", "y", "\u00a0t\n"], True)
    assert_function_results(
        spark,
        text.is_truthy,
        truthy | dict.fromkeys(["no", "", "yes!", "10", None], False),
    )


def test_whole_number_truncates_and_defaults_to_zero(spark):
    assert_function_results(
        spark, text.whole_number, {"3.7": 3, "12": 12, "x": 0, "NaN": 0, "": 0, None: 0}
    )


def test_parse_iso_ignores_session_time_zone(spark, as_on_a_cluster):
    valid = {
        "2025-06-30T23:59:01.000007": at("2025-06-30 23:59:01.000007"),
        "2025-06-30T23:59:01Z": at("2025-06-30 23:59:01"),
        "2025-06-30T23:59+02:00": at("2025-06-30 21:59"),
        "2025-06-30T23:59:01.5-0130": at("2025-07-01 01:29:01.5"),
        "2025-03-09T02:30:00": at("2025-03-09 02:30"),
    }
    invalid = [
        "2025-13-40T25:00:00",
        "2025-02-30T00:00:00",
        "2025",
        "10:00",
        "yesterday",
        "",
        None,
    ]
    assert_function_results(spark, times.parse_iso, valid | dict.fromkeys(invalid))


def test_timestamp_truncation_ignores_session_time_zone(spark, as_on_a_cluster):
    sunday = at("2025-03-09 23:59:59.999999")
    monday = at("2025-03-10")
    pre_epoch = at("1969-12-31 23:00")
    dates = {
        sunday: date(2025, 3, 9),
        monday: date(2025, 3, 10),
        pre_epoch: date(1969, 12, 31),
    }
    assert_function_results(spark, times.utc_date, dates, "timestamp")
    assert_function_results(
        spark,
        times.week_start,
        {sunday: date(2025, 3, 3), monday: monday.date()},
        "timestamp",
    )
    six_hour_buckets = {sunday: at("2025-03-09 18:00"), monday: monday}
    assert_function_results(
        spark, lambda ts: times.floor_hours(ts, 6), six_hour_buckets, "timestamp"
    )


def test_parse_object_requires_exactly_one_json_object(spark):
    # Synthetic invalid inputs.
    invalid = [
        '{"a": 1}{"a": 2}',
        '{"a": 1}, {"a": 2}',
        '{"a": 1} trailing',
        '{"a": 1}]',
        '{"a": 1,}',
        '{"a": "cut',
        '{"a": "bad \\x escape", "b": 1}',
        '{"a": NaN}',
        "{'a': 1}",
        '[{"a": 1}]',
        '"text"',
        '""',
        "null",
        "5",
        "",
        None,
    ]
    valid = {
        ' {"a": "00200"}\r': {"a": "00200"},
        '{"a": 3, "extra": [1]}': {"a": "3"},
        '{"a": 1, "a": 2}': {"a": "2"},
        '{"A": "x"}': {"a": None},
        "{}": {"a": None},
    }

    def parse_line(line):
        record = payloads.parse_object(line, "a")
        return record.withField("a", payloads.as_text(record["a"]))

    assert_function_results(spark, parse_line, valid | dict.fromkeys(invalid))
    expected_is_json = {
        "null": True,
        "[1]": True,
        '"x"': True,
        "1 2": False,
        "": False,
        None: False,
    }
    assert_function_results(spark, payloads.is_json, expected_is_json)


def test_decode_base64(spark):
    expected = {
        "YWJj": "abc",
        "YW%J j": "abc",
        "/0E=": "\ufffdA",
        "": "",
        "YWJ": None,
        "Y===": None,
    }
    assert_function_results(spark, payloads.decode_base64, expected)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(max_size=12), min_size=30, max_size=60))
def test_json_and_base64_round_trip_preserves_text(spark, texts):
    encoded = [
        base64.b64encode(json.dumps({"t": item}).encode()).decode() for item in texts
    ]

    def decode_payload(data):
        record = payloads.parse_object(payloads.decode_base64(data), "t")
        return payloads.string_or_null(record["t"])

    assert evaluate_column_function(spark, decode_payload, encoded) == texts


def test_with_tags_preserves_other_tags(spark):
    rows = [{"tags": {"role": "old", "owner": "a"}}, {"tags": None}]
    tagged_df = create_df(spark, rows, "tags map<string,string>").select(
        with_tags(role="new")
    )
    assert [row[0] for row in tagged_df.collect()] == [
        {"role": "new", "owner": "a"},
        {"role": "new"},
    ]


def test_schema_validation(spark):
    validate_examples(
        create_empty_df(spark, "text string, category string, sample_weight int")
    )
    with pytest.raises(ValueError, match="category"):
        validate_examples(create_empty_df(spark, "text string"))
    with pytest.raises(ValueError, match="numeric"):
        validate_examples(
            create_empty_df(spark, "text string, category string, sample_weight string")
        )
    with pytest.raises(ValueError, match="corrected_category"):
        true_label(create_empty_df(spark, "request_id string"))
