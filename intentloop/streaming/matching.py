"""Streaming joins of predictions and corrections that produce weighted training examples."""

import math
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop.functions.times import add_hours, hours_between, utc_date, week_start
from intentloop.operators import feedback
from intentloop.operators.joins import match
from intentloop.operators.salting import explode_salts, assign_salt
from intentloop.parallel import run_concurrently
from intentloop.scratch import get_or_create_store
from intentloop.sources.batches import AppendTable
from intentloop.sources.tables import stream_table
from intentloop.streaming.runner import ROCKSDB_STATE_CONF, run

# A correction matches a request if it is ingested between one hour before the request (to allow
# for clock skew) and seven days after it.
MIN_CORRECTION_DELAY_HOURS = -1
MAX_CORRECTION_DELAY_HOURS = 7 * 24

# Maximum delay between a request and its log flush before the row is considered late.
MAX_LATE_HOURS = 24

# Placeholder values that some clients send instead of a unique request ID.
PLACEHOLDER_IDS = ("00000000-0000-0000-0000-000000000000",)

_SALT_BUCKETS_PER_HOT_ID = 256
_EXAMPLE_SCHEMA = (
    "request_id string, logged_at timestamp, ingested_at timestamp, text string, category string, "
    "is_misclassified boolean, sample_weight double, model_name string"
)


def get_feedback_table(spark: SparkSession, store: str) -> AppendTable:
    """Return the examples table written by `stream_feedback_join`, including `model_name`."""
    return AppendTable(spark, f"{store}/data/feedback/examples", _EXAMPLE_SCHEMA)


def stream_feedback_join(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    until: Callable[[], bool] | None = None,
) -> DataFrame:
    """Join predictions to corrections with no limit on late arrival, and return the examples.

    Results must not depend on arrival order, so a stream-stream join could never evict its state.
    Instead, input rows are stored in a table partitioned by join side and date and sorted by ID.
    Each micro-batch reads only the partitions that could match its rows. A match is emitted by the
    batch in which its second row arrives.
    """
    store = get_or_create_store(spark, store)
    requests = _select_usable_requests(stream_table(spark, source, "inference_log"))
    labels = _stream_labels(spark, source)
    events = requests.unionByName(labels, allowMissingColumns=True).withColumns(
        {
            "side": F.when(F.isnull("true_category"), "request").otherwise("label"),
            "dt": utc_date(F.coalesce("logged_at", "ingested_at")),
        }
    )
    layout = {"filed_by": ["side", "dt"], "sorted_by": ["request_id"]}
    history = AppendTable(
        spark, f"{store}/data/feedback/arrivals", events.schema.toDDL(), **layout
    )
    examples = get_feedback_table(spark, store)

    def join_sides(request_side: DataFrame, label_side: DataFrame) -> DataFrame:
        return _join_by_week(
            request_side.filter(F.col("side") == "request").select(*requests.columns),
            label_side.filter(F.col("side") == "label").select(*labels.columns),
        )

    def append_matches(new_df: DataFrame, batch_id: int) -> None:
        join_inputs = [(new_df, new_df)]
        if batch_id > 0:
            prior_df = history.read(
                before=batch_id, only=_get_candidate_partitions(new_df)
            )
            # Request rows contain the text payload, so pass each one through only one join.
            join_inputs = [(new_df, new_df.unionByName(prior_df)), (prior_df, new_df)]
        matches = run_concurrently(spark, lambda sides: join_sides(*sides), join_inputs)
        examples.add(reduce(DataFrame.union, matches), batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.dropna(subset="dt").persist()
        try:
            # Run this write on its own to populate the cache: concurrent jobs on a cold cache
            # each read the source if their tasks are scheduled on different executors.
            history.add(new_df, batch_id)
            append_matches(new_df, batch_id)
        finally:
            new_df.unpersist()

    run(spark, events.writeStream.foreachBatch(process_batch), store, "feedback", until)
    return examples.read().drop("model_name")


def stream_timely_feedback(
    spark: SparkSession,
    source: str,
    store: str,
    max_late_hours: int = MAX_LATE_HOURS,
    max_disorder_hours: int = 1,
    busy_ids: Sequence[str] = PLACEHOLDER_IDS,
    until: Callable[[], bool] | None = None,
) -> DataFrame:
    """Join on-time predictions to corrections, and return the matches and the late requests.

    Cheaper than `stream_feedback_join` for live use: each micro-batch looks up only its own IDs in
    the stream-stream join state, and rows that can no longer match are evicted. Requests whose
    `flushed_at` is more than `max_late_hours` from `logged_at` go to a separate output.

    Files must arrive in `flushed_at` and `ingested_at` order, within `max_disorder_hours`; rows
    behind that watermark may go unmatched. The hot keys in `busy_ids` are salted to spread their
    state across tasks; keep that list the same across restarts.
    """
    log = stream_table(spark, source, "inference_log")
    is_on_time = F.abs(hours_between("logged_at", "flushed_at")) <= max_late_hours
    late = log.filter(~is_on_time).selectExpr(
        "request_id", "logged_at", "input_text AS text"
    )
    requests = _select_usable_requests(log.filter(is_on_time), "flushed_at")
    num_salts = F.when(
        F.col("request_id").isin(*busy_ids), _SALT_BUCKETS_PER_HOT_ID
    ).otherwise(1)
    requests = requests.withColumn("lane", assign_salt(requests, num_salts))
    labels = _stream_labels(spark, source).withColumn("lane", explode_salts(num_salts))
    # Spark derives state eviction only from interval conditions. Intervals are affected by DST in
    # the session time zone, so these bounds are an hour wider than the exact filter applied later.
    in_time_range = F.col("ingested_at").between(
        F.col("flushed_at")
        + timedelta(hours=MIN_CORRECTION_DELAY_HOURS - max_late_hours - 1),
        F.col("flushed_at")
        + timedelta(hours=MAX_CORRECTION_DELAY_HOURS + max_late_hours + 1),
    )
    requests = _prepare_join_side(requests, "flushed_at", max_disorder_hours)
    labels = _prepare_join_side(labels, "ingested_at", max_disorder_hours)
    joined = requests.join(labels, ["request_id", "lane"])
    streams = {"matched": _build_examples(joined.filter(in_time_range)), "late": late}

    def run_stream(status: str) -> DataFrame:
        path = f"{store}/data/feedback/timely/{status}"
        writer = streams[status].writeStream.format("parquet").option("path", path)
        run(
            spark, writer, store, f"timely_feedback_{status}", until, ROCKSDB_STATE_CONF
        )
        return (
            spark.read.schema(_EXAMPLE_SCHEMA)
            .parquet(path)
            .select(F.lit(status).alias("status"), "*")
        )

    matched_output, late_output = run_concurrently(spark, run_stream, list(streams))
    return matched_output.union(late_output).drop("model_name")


def _select_usable_requests(log: DataFrame, *extra_cols: str) -> DataFrame:
    columns = (
        "request_id",
        "logged_at",
        "model_name",
        "input_text",
        "predicted_category",
    )
    return feedback.filter_usable_requests(log).select(*columns, *extra_cols)


def _stream_labels(spark: SparkSession, source: str) -> DataFrame:
    return feedback.labels(stream_table(spark, source, "corrections"), ["ingested_at"])


def _prepare_join_side(df: DataFrame, time_col: str, hours: int) -> DataFrame:
    """Make the salt and time columns of a join input non-nullable and add a watermark.

    Otherwise the nullability inferred by the optimizer would depend on whether a batch has rows,
    and restarting on an empty batch would fail the state schema compatibility check.
    """
    defaults = {"lane": F.lit(0), time_col: F.timestamp_seconds(F.lit(0))}
    filled = df.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )
    return filled.withWatermark(time_col, f"{hours} hours")


def _get_candidate_partitions(new_df: DataFrame) -> set[tuple[str, date]]:
    """Return the (side, date) partitions that may contain a match for the new rows."""
    delays = range(
        MIN_CORRECTION_DELAY_HOURS // 24, math.ceil(MAX_CORRECTION_DELAY_HOURS / 24) + 1
    )
    return {
        (
            ("label", dt + timedelta(days))
            if side == "request"
            else ("request", dt - timedelta(days))
        )
        for side, dt in new_df.select("side", "dt").distinct().collect()
        for days in delays
    }


def _request_time_bounds() -> list[Column]:
    """Return the earliest and latest request timestamps that a correction can match."""
    delays = (MAX_CORRECTION_DELAY_HOURS, MIN_CORRECTION_DELAY_HOURS)
    return [add_hours("ingested_at", -hours) for hours in delays]


def _join_by_week(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Join requests to labels, with the request week in the join key to limit hot-key fan-out."""
    weeks = F.sequence(
        *map(week_start, _request_time_bounds()), F.expr("interval 7 days")
    )
    requests = requests.withColumn("week", week_start("logged_at"))
    labels = labels.withColumn("week", F.explode(weeks))
    return _build_examples(match(requests, labels, ["request_id", "week"]))


def _build_examples(joined: DataFrame) -> DataFrame:
    matches = joined.filter(F.col("logged_at").between(*_request_time_bounds()))
    return feedback.with_sample_weights(matches).select(
        "request_id",
        "logged_at",
        "ingested_at",
        F.col("input_text").alias("text"),
        F.col("true_category").alias("category"),
        "is_misclassified",
        "sample_weight",
        "model_name",
    )
