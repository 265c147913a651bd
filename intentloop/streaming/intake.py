"""Streaming jobs that ingest service requests into logs.

None of them uses a watermark, so late-arriving rows are never dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop import schemas
from intentloop.functions.text import null_if_empty
from intentloop.functions.times import utc_date
from intentloop.operators import requests
from intentloop.scratch import get_or_create_store
from intentloop.sources import journal
from intentloop.sources.dated import DatePartitionedTable
from intentloop.sources.tables import stream_payloads, stream_table
from intentloop.streaming.runner import run

# Logged as the model version for predictions served by an endpoint, not a registered version.
ENDPOINT_VERSION = "endpoint"


def stream_prediction_log(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    until: Callable[[], bool] | None = None,
) -> DataFrame:
    """Append successful prediction calls to a date-partitioned log and return it.

    Failed calls go to the rejected partition. Calls without a request ID are assigned a UUID.
    """
    store = get_or_create_store(spark, store)
    header_id = null_if_empty(F.col("header_id"))
    entries = requests.validate_calls(
        stream_payloads(spark, source, "predict_calls")
    ).select(
        "call_id",
        F.coalesce(header_id, F.expr("uuid()")).alias("request_id"),
        header_id.isNull().alias("id_generated"),
        F.col("received_at").alias("logged_at"),
        "model_name",
        F.lit(ENDPOINT_VERSION).alias("model_version"),
        "input_text",
        "predicted_category",
        "reason",
        "detail",
    )
    log = journal.Journal(spark, store, journal.PREDICTIONS)
    run(
        spark,
        log.writer(entries, utc_date("logged_at")),
        store,
        journal.PREDICTIONS,
        until,
    )
    return log.read(
        "call_id bigint, request_id string, id_generated boolean, logged_at timestamp, dt date, "
        "model_name string, model_version string, input_text string, predicted_category string"
    )


def stream_ingest_corrections(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    until: Callable[[], bool] | None = None,
) -> DataFrame:
    """Append the items of valid correction posts to a date-partitioned log and return it.

    The entire post is rejected if it is malformed, is empty or contains any invalid item.
    """
    store = get_or_create_store(spark, store)
    entries = requests.explode_post_items(
        stream_payloads(spark, source, "correction_posts")
    )
    log = journal.Journal(spark, store, journal.CORRECTIONS)
    run(
        spark,
        log.writer(entries, utc_date("ingested_at")),
        store,
        journal.CORRECTIONS,
        until,
    )
    return log.read(
        "post_id bigint, item_no int, request_id string, text string, category string, "
        "model_version string, ingested_at timestamp, dt date"
    )


def stream_drop_replays(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    until: Callable[[], bool] | None = None,
) -> DataFrame:
    """Write a deduplicated copy of the inference log and return it.

    Duplicates can arrive arbitrarily far apart, so streaming state could never be evicted. Instead,
    each micro-batch is deduplicated against the output table. Duplicates share a request date, so
    only the batch's own date partitions are read.
    """
    store = get_or_create_store(spark, store)
    target = DatePartitionedTable(
        spark, f"{store}/data/clean_log", f"{schemas.PREDICTION_SCHEMA}, dt date"
    )

    def insert_new_rows(batch_df: DataFrame, _: int) -> None:
        target.insert_missing(
            batch_df.withColumn("dt", utc_date("logged_at")), "logged_at"
        )

    predictions = stream_table(spark, source, "inference_log").select(
        *schemas.PREDICTION_COLUMNS
    )
    run(
        spark,
        predictions.writeStream.foreachBatch(insert_new_rows),
        store,
        "clean_log",
        until,
    )
    return target.read().drop("dt")
