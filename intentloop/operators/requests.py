"""Validation of service payloads: prediction calls and posted correction batches.

All transformations are row-wise, so they work on both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloop.functions.payloads import (
    as_text,
    parse_array,
    is_json,
    members,
    string_or_null,
    parse_object,
)
from intentloop.operators.rows import with_columns_evaluated_once
from intentloop.operators.sizing import ensure_parallelism
from intentloop.settings import UNKNOWN

MAX_DETAIL_LENGTH = 300
_REQUIRED_FIELDS = ("request_id", "text", "category")


def with_ticket_text(calls: DataFrame) -> DataFrame:
    """Add `input_text`, null unless the body is a JSON object with a string `text`."""
    parsed = with_columns_evaluated_once(
        ensure_parallelism(calls), ticket=parse_object(F.col("body"), "text")
    )
    return parsed.withColumn("input_text", string_or_null(F.col("ticket.text"))).drop(
        "ticket"
    )


def validate_calls(calls: DataFrame) -> DataFrame:
    """Add `input_text` and `predicted_category`, and for a failed call `reason` and `detail`."""
    response = F.col("reply")
    parsed = with_columns_evaluated_once(
        with_ticket_text(calls),
        reply=parse_object(F.col("response"), "predictions", "category", "prediction"),
    )
    candidates = (
        F.get(parse_array(response["predictions"]), 0),
        response["category"],
        response["prediction"],
    )
    prediction = F.get(F.array_compact(F.transform(F.array(*candidates), as_text)), 0)
    with_prediction = parsed.withColumn("predicted_category", prediction)
    label = F.col("predicted_category")
    reason = (
        F.when(F.isnull("input_text"), "bad_request")
        .when(label.isNotNull(), None)
        .when(response.isNotNull() | is_json(F.col("response")), "unexpected_response")
        .otherwise("non_json_response")
    )
    bad_payload = F.when(F.isnull("input_text"), F.col("body")).when(
        label.isNull(), F.col("response")
    )
    error_columns = {
        "reason": reason,
        "detail": F.substring(bad_payload, 1, MAX_DETAIL_LENGTH),
    }
    return with_prediction.withColumns(error_columns).drop("reply")


def validate_posts(posts: DataFrame) -> DataFrame:
    """Add each post's parsed `items` (invalid items become null), item counts and `status`.

    The status is 'malformed', 'empty', 'invalid_item' or 'accepted'.
    """
    raw_items = parse_array(parse_object(F.col("body"), "items")["items"])
    parsed = F.transform(
        raw_items, lambda item: members(item, *_REQUIRED_FIELDS, "model_version")
    )
    items = F.transform(parsed, _parse_item)
    status = (
        F.when(F.isnull("items"), "malformed")
        .when(F.col("item_count") == 0, "empty")
        .when(F.col("bad_items") > 0, "invalid_item")
        .otherwise("accepted")
    )
    return (
        with_columns_evaluated_once(ensure_parallelism(posts), items=items)
        .withColumn("item_count", F.array_size("items"))
        .withColumn(
            "bad_items", F.col("item_count") - F.array_size(F.array_compact("items"))
        )
        .withColumn("status", status)
    )


def explode_post_items(posts: DataFrame) -> DataFrame:
    """Return one row per accepted item, and one with `reason` and `body` per rejected post."""
    is_accepted = F.col("status") == "accepted"
    validated = validate_posts(posts).select(
        "post_id",
        F.col("received_at").alias("ingested_at"),
        F.when(is_accepted, F.col("items")).alias("items"),
        F.when(~is_accepted, F.col("status")).alias("reason"),
        F.when(~is_accepted, F.col("body")).alias("body"),
    )
    return validated.select(
        "*", F.posexplode_outer("items").alias("index", "item")
    ).select(
        "post_id",
        (F.col("index") + 1).alias("item_no"),
        "item.*",
        "ingested_at",
        "reason",
        "body",
    )


def _parse_item(item: Column) -> Column:
    version = item["model_version"]
    fields = {name: string_or_null(item[name]) for name in _REQUIRED_FIELDS}
    fields["model_version"] = F.when(version.isNull(), UNKNOWN).otherwise(
        string_or_null(version)
    )
    all_present = F.concat(*fields.values()).isNotNull()
    return F.when(
        all_present, F.struct(*[value.alias(name) for name, value in fields.items()])
    )
