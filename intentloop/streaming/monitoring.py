"""Streaming aggregations that incrementally update monitoring tables.

State holds only counts, never input rows, and is stored on disk. This makes it affordable to
include all late data, which is the default. With `max_late_days`, a watermark evicts the state of
older periods, and rows that arrive later than that may be dropped.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop.functions.records import coalesce_unknown
from intentloop.functions.text import text_length
from intentloop.functions.times import (
    add_hours,
    floor_hours,
    parse_iso,
    utc_date,
    week_start,
)
from intentloop.operators import capture, drift, quality
from intentloop.scratch import materialize, get_or_create_store
from intentloop.settings import LOOKBACK_HOURS
from intentloop.sources.batches import KeyedTable
from intentloop.sources.formats import create_empty_df
from intentloop.sources.tables import (
    read_drift_reference,
    stream_payloads,
    stream_table,
)
from intentloop.streaming.runner import ROCKSDB_STATE_CONF, run

DRIFT_WINDOW_HOURS = 6


def stream_quality_windows(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    max_late_days: int | None = None,
    until: Callable[[], bool] | None = None,
) -> DataFrame:
    """Update each model's label-free quality metrics over 24-hour windows that slide hourly.

    Rows are pre-aggregated by hour, and only the hourly counts are exploded into windows.
    """
    hour_key = ["model_name", "hour"]
    window_key = ["model_name", "window_start"]
    log = _stream_log_with_metrics(spark, source).withColumn(
        "hour", floor_hours("logged_at")
    )

    def explode_windows(hourly_counts: DataFrame) -> DataFrame:
        offsets = F.explode(F.sequence(F.lit(0), F.lit(LOOKBACK_HOURS - 1)))
        start = add_hours("hour", -F.col("age"))
        return hourly_counts.withColumn("age", offsets).withColumn(
            "window_start", start
        )

    def compute_ratios(all_counts: DataFrame, changed: DataFrame) -> DataFrame:
        affected = explode_windows(all_counts).join(
            explode_windows(changed), window_key, "left_semi"
        )
        return quality.with_ratios(
            affected.groupBy(*window_key).agg(*quality.rollup_aggregates())
        )

    counts = (
        _with_period_watermark(log, "hour", max_late_days)
        .groupBy(*hour_key)
        .agg(*quality.count_aggregates())
    )
    return _run_streaming_aggregation(
        "quality_windows", counts, hour_key, compute_ratios, window_key, store, until
    )


def stream_daily_traffic(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    max_late_days: int | None = None,
    until: Callable[[], bool] | None = None,
) -> DataFrame:
    """Update each model's label-free quality metrics per UTC request date."""
    day_key = ["model_name", "day_start"]
    report_key = ["model_name", "dt"]
    log = _stream_log_with_metrics(spark, source).withColumn(
        "day_start", floor_hours("logged_at", 24)
    )

    def compute_ratios(_: DataFrame, changed: DataFrame) -> DataFrame:
        daily = quality.with_ratios(changed).withColumn("dt", utc_date("day_start"))
        return daily.select(*report_key, "n", *quality.RATIOS)

    counts = (
        _with_period_watermark(log, "day_start", max_late_days)
        .groupBy(*day_key)
        .agg(*quality.count_aggregates())
    )
    return _run_streaming_aggregation(
        "daily_traffic", counts, day_key, compute_ratios, report_key, store, until
    )


def stream_capture_class_share(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    max_late_days: int | None = None,
    until: Callable[[], bool] | None = None,
) -> DataFrame:
    """Update each endpoint's daily predicted class distribution as capture files arrive.

    Records are dated by event time, or by file modification time if that is missing or invalid.
    """
    day_key = ["endpoint_name", "day_start"]
    key = [*day_key, "pred_label"]
    report_key = ["endpoint_name", "dt", "pred_label"]
    event_time = F.coalesce(parse_iso(F.col("event_time")), "modified_at")
    records = capture.parse_records(stream_payloads(spark, source, "capture_lines"))
    counts = (
        records.withColumn("happened_at", event_time)
        .withColumn("day_start", floor_hours("happened_at", 24))
        .transform(_with_period_watermark, "day_start", max_late_days)
        .groupBy(*key)
        .agg(F.count("*").alias("n"))
    )

    def compute_shares(all_counts: DataFrame, changed: DataFrame) -> DataFrame:
        affected = all_counts.join(
            changed.select(*day_key).distinct(), day_key, "left_semi"
        )
        daily = quality.with_shares(affected, day_key).withColumn(
            "dt", utc_date("day_start")
        )
        return daily.select(*report_key, "n", "share")

    return _run_streaming_aggregation(
        "class_shares", counts, key, compute_shares, report_key, store, until
    )


def stream_length_drift(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    reference: str | None = None,
    max_late_days: int | None = None,
    until: Callable[[], bool] | None = None,
) -> DataFrame:
    """Update each endpoint's text-length drift over six-hour windows of file modification time."""
    window_key = ["endpoint_name", "window_start"]
    baseline = materialize(
        drift.reference_histogram(read_drift_reference(spark, source, reference))
    )
    records = capture.parse_records(stream_payloads(spark, source, "capture_lines"))
    records = records.withColumn(
        "window_start", floor_hours("modified_at", DRIFT_WINDOW_HOURS)
    )

    def compute_drift(all_counts: DataFrame, changed: DataFrame) -> DataFrame:
        affected = all_counts.join(changed, window_key, "left_semi")
        return drift.compare(affected, baseline, window_key).select(
            *window_key,
            "n_current",
            "normed_distance",
            drift.distance_drifted().alias("drifted"),
        )

    watermarked = _with_period_watermark(records, "window_start", max_late_days)
    counts = drift.histogram(watermarked, window_key, F.col("text_len"))
    key = [*window_key, "text_len"]
    return _run_streaming_aggregation(
        "length_drift", counts, key, compute_drift, window_key, store, until
    )


def _stream_log_with_metrics(spark: SparkSession, source: str) -> DataFrame:
    return stream_table(spark, source, "inference_log").withColumns(
        {
            "text_len": text_length("input_text"),
            "pred_label": coalesce_unknown("predicted_category"),
        }
    )


def _with_period_watermark(
    rows: DataFrame, period_start: str, max_late_days: int | None
) -> DataFrame:
    if max_late_days is None:
        return rows
    # Add a day because the watermark is on the period start and a period lasts up to a day.
    return rows.withWatermark(period_start, f"{max_late_days + 1} days")


def _run_streaming_aggregation(
    name: str,
    counts: DataFrame,
    counts_key: list[str],
    build_report: Callable[[DataFrame, DataFrame], DataFrame],
    report_key: list[str],
    store: str | None,
    until: Callable[[], bool] | None,
) -> DataFrame:
    """Run a streaming aggregation, upserting into a counts table and a derived report.

    The second column of `counts_key` must be the period start. `build_report` receives the stored
    counts within a day of any change, plus the changed counts, and returns the report rows to
    upsert. Both writes use the batch ID, so retrying a failed batch is idempotent.
    """
    spark = counts.sparkSession
    period_col = counts_key[1]
    store = get_or_create_store(spark, store)
    folder = f"{store}/monitoring/{name}"
    counts = counts.withColumn("week", week_start(period_col))
    schema = counts.schema.toDDL()
    key = [*counts_key, "week"]
    counts_table = KeyedTable(spark, f"{folder}/counts", schema, key, filed_by=["week"])
    empty_df = create_empty_df(spark, schema).drop("week")
    report_schema = build_report(empty_df, empty_df).schema.toDDL()
    report = KeyedTable(spark, f"{folder}/report", report_schema, report_key)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        nearby_counts = changed = counts_table.write(batch_df, batch_id).drop("week")
        if batch_id > 0:
            changed_dates = (
                changed.select(utc_date(period_col)).distinct().dropna().collect()
            )
            days = {
                day + timedelta(offset)
                for (day,) in changed_dates
                for offset in (-1, 0, 1)
            }
            weeks = {(day - timedelta(day.weekday()),) for day in days}
            nearby_counts = (
                counts_table.read(only=weeks)
                .filter(utc_date(period_col).isin(days))
                .drop("week")
            )
        report.write(build_report(nearby_counts, changed), batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_batch)
    run(spark, writer, store, name, until, ROCKSDB_STATE_CONF)
    return report.read()
