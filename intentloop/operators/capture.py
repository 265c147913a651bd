"""Decode the request and response records captured by model endpoints."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloop.functions.payloads import (
    as_text,
    decode_base64,
    parse_array,
    is_unset,
    members,
    string_or_null,
    parse_object,
)
from intentloop.functions.text import null_if_empty, strip
from intentloop.functions.times import as_utc
from intentloop.operators.rows import with_columns_evaluated_once
from intentloop.operators.sizing import ensure_parallelism
from intentloop.settings import UNKNOWN, resolve_run_time

# Maps the request and response nodes to the array field in each node's payload.
_NODE_PAYLOAD_FIELDS = {"endpointInput": "inputs", "endpointOutput": "predictions"}

# The current schema nests both nodes and the timestamps; the legacy schema has them at top level.
_RECORD_FIELDS = ("captureData", "eventMetadata", *_NODE_PAYLOAD_FIELDS, "eventTime")


def lookback_cutoff(run_time: datetime | None, hours: int) -> datetime:
    """Return the earliest file modification time in a run's lookback window."""
    return as_utc(resolve_run_time(run_time)) - timedelta(hours=hours)


def decode_lines(lines: DataFrame, unknown_label: str = UNKNOWN) -> DataFrame:
    """Replace `raw_line` with `is_record`, `event_time`, `text`, `text_len` and `pred_label`.

    No lines are dropped. The decoded columns are only meaningful where `is_record` is true.
    """
    record = F.col("record")
    timestamps = F.col("times")
    nested_columns = {
        "nested": members(record["captureData"], *_NODE_PAYLOAD_FIELDS),
        "times": members(record["eventMetadata"], "inferenceTime", "eventTime"),
    }
    decoded = (
        with_columns_evaluated_once(
            ensure_parallelism(lines),
            record=parse_object(F.col("raw_line"), *_RECORD_FIELDS),
        )
        .withColumns(nested_columns)
        .withColumns({name: _get_capture_node(name) for name in _NODE_PAYLOAD_FIELDS})
        .withColumns(
            {
                field: _decode_payload(F.col(name))
                for name, field in _NODE_PAYLOAD_FIELDS.items()
            }
        )
        .withColumns(
            {
                f"first_of_{field}": _first_element(field)
                for field in _NODE_PAYLOAD_FIELDS.values()
            }
        )
    )
    event_time = F.coalesce(
        null_if_empty(as_text(timestamps["inferenceTime"])),
        null_if_empty(as_text(timestamps["eventTime"])),
        as_text(record["eventTime"]),
        F.lit(""),
    )
    return decoded.select(
        *lines.drop("raw_line").columns,
        record.isNotNull().alias("is_record"),
        event_time.alias("event_time"),
        _extract_content("inputs", "").alias("text"),
        _extract_content("predictions", unknown_label).alias("pred_label"),
    ).withColumn("text_len", F.length("text"))


def parse_records(lines: DataFrame, unknown_label: str = UNKNOWN) -> DataFrame:
    """Decode the lines and keep only those that are JSON objects."""
    return decode_lines(lines, unknown_label).filter("is_record").drop("is_record")


def parse_recent_records(
    lines: DataFrame,
    run_time: datetime | None,
    lookback_hours: int,
    unknown_label: str = UNKNOWN,
) -> DataFrame:
    """Parse records from files modified within the lookback window. Older lines are never parsed."""
    recent_lines = lines.filter(
        F.col("modified_at") >= lookback_cutoff(run_time, lookback_hours)
    )
    return parse_records(recent_lines, unknown_label)


def _get_capture_node(name: str) -> Column:
    """Return the named nested node, falling back to the top-level one if missing, null or empty."""
    nested = F.col("nested")[name]
    node = F.when(is_unset(nested), F.col("record")[name]).otherwise(nested)
    return members(node, "data", "encoding")


def _decode_payload(node: Column) -> Column:
    data = string_or_null(node["data"])
    is_base64 = as_text(node["encoding"]).rlike(r"(?i)\Abase64\z")
    return F.when(is_base64, decode_base64(data)).otherwise(data)


def _first_element(field: str) -> Column:
    return F.get(parse_array(parse_object(F.col(field), field)[field]), 0)


def _extract_content(field: str, default: str) -> Column:
    """Return the array's first element, falling back to the stripped payload, then `default`."""
    first_element = F.col(f"first_of_{field}")
    content = F.when(first_element.isNull(), null_if_empty(strip(field))).otherwise(
        as_text(first_element)
    )
    return F.coalesce(content, F.lit(default))
