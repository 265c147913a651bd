"""Classify incoming tickets with the latest registered model."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop.functions.times import timestamp_literal, utc_date
from intentloop.model.classifier import Classifier
from intentloop.model.recipes import BALANCED, BASELINE
from intentloop.operators import requests
from intentloop.plans.training.trainers import register_golden_model
from intentloop.scratch import get_or_create_store
from intentloop.settings import MODEL_NAME, resolve_run_time
from intentloop.sources import journal
from intentloop.sources.tables import read_table, stream_payloads
from intentloop.sources.tracking import Tracker
from intentloop.streaming.runner import run


def serve_newest_model(
    spark: SparkSession,
    source: str,
    store: str,
    model_name: str = MODEL_NAME,
    until: Callable[[], bool] | None = None,
) -> DataFrame:
    """Score unprocessed calls with the latest model version and return the full scoring log.

    The model is loaded at startup, so a restart rolls out a new version. Calls without ticket
    text are flagged as bad requests.
    """
    tracker = Tracker(spark, store)
    latest_version = tracker.highest_version(model_name)
    if latest_version is None:
        raise LookupError(f"{store} has no registered version of {model_name}")
    model = Classifier.load(spark, tracker.artifact(latest_version.run_id, "model"))
    tickets_df = requests.with_ticket_text(
        stream_payloads(spark, source, "predict_calls")
    )
    is_invalid = F.isnull("input_text")
    scored_df = model.transform(tickets_df, "input_text").select(
        "call_id",
        F.expr("uuid()").alias("request_id"),
        F.col("received_at").alias("logged_at"),
        F.lit(model_name).alias("model_name"),
        F.lit(str(latest_version.version)).alias("model_version"),
        "input_text",
        F.when(~is_invalid, F.col("prediction")).alias("predicted_category"),
        F.when(is_invalid, "bad_request").alias("reason"),
        F.when(is_invalid, F.col("body")).alias("body"),
    )
    scoring_log = journal.Journal(spark, store, journal.SCORED_TICKETS)
    run(
        spark,
        scoring_log.writer(scored_df, utc_date("logged_at")),
        store,
        journal.SCORED_TICKETS,
        until,
    )
    return scoring_log.read(
        "call_id bigint, request_id string, logged_at timestamp, dt date, model_version string, "
        "input_text string, predicted_category string"
    )


def stream_score_tickets(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Score and log incoming tickets, first registering the baseline model if there is none."""
    store = get_or_create_store(spark, store)
    tracker = Tracker(spark, store)
    if tracker.highest_version(MODEL_NAME) is None:
        register_golden_model(spark, source, tracker, BASELINE)
    return serve_newest_model(spark, source, store)


def stream_model_rollout(
    spark: SparkSession, source: str, switch_time: datetime | None = None
) -> DataFrame:
    """Simulate a rollout in a new store and return each call's model version and prediction.

    The baseline model scores the calls recorded before `switch_time` (default: one day ago). The
    class-balanced model is then registered and the stream restarts on the remaining calls.
    """
    switch_time = switch_time or resolve_run_time(None) - timedelta(days=1)
    store = get_or_create_store(spark, None)
    tracker = Tracker(spark, store)
    landing_dir = f"{store}/inbox"
    calls_df = read_table(spark, source, "predict_calls")
    is_before_switch = F.col("received_at") < timestamp_literal(switch_time)
    for training_config, batch_filter in (
        (BASELINE, is_before_switch),
        (BALANCED, ~is_before_switch),
    ):
        register_golden_model(spark, source, tracker, training_config)
        calls_df.filter(batch_filter).write.mode("append").parquet(
            f"{landing_dir}/predict_calls.parquet"
        )
        log_df = serve_newest_model(spark, landing_dir, store)
    return log_df.select("call_id", "input_text", "model_version", "predicted_category")
