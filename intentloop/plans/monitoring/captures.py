"""Reports on the endpoints' captured requests and responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop.functions.records import seeded_hash
from intentloop.functions.times import floor_hours, timestamp_literal, utc_date
from intentloop.operators import capture, drift, listings, quality
from intentloop.operators.sizing import materialize_if_large
from intentloop.scratch import materialize, get_or_create_store
from intentloop.settings import LOOKBACK_HOURS, SEED
from intentloop.sources.dated import DatePartitionedTable
from intentloop.sources.tables import read_drift_reference, read_table

SAMPLE_RATE = 0.2

ENDPOINT_KEY = ["endpoint_name"]


def recent_capture_objects(
    spark: SparkSession,
    source: str,
    run_time: datetime | None = None,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """List capture files modified in the lookback window, oldest first, with sanitized names."""
    objects = read_table(spark, source, "store_objects")
    return listings.list_capture_files_since(
        objects, capture.lookback_cutoff(run_time, lookback_hours)
    )


def capture_flatten(spark: SparkSession, source: str) -> DataFrame:
    """Decode captured records of either format into event time, text, length and label."""
    records = capture.parse_records(read_table(spark, source, "capture_lines"))
    return records.select(
        "line_id", *ENDPOINT_KEY, "event_time", "text", "text_len", "pred_label"
    )


def length_histogram(
    spark: SparkSession,
    source: str,
    reference: str | None = None,
    run_time: datetime | None = None,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Return the training and current length distributions used by each endpoint's drift tests."""
    current = materialize(
        _compute_recent_length_histogram(spark, source, run_time, lookback_hours)
    )
    reference_df = read_drift_reference(spark, source, reference)
    return drift.distributions(
        current, drift.reference_histogram(reference_df, True), ENDPOINT_KEY
    )


def drift_test_suite(
    spark: SparkSession,
    source: str,
    reference: str | None = None,
    run_time: datetime | None = None,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Run the monitor's drift tests per endpoint; the reference size determines the method."""
    current = _compute_recent_length_histogram(spark, source, run_time, lookback_hours)
    expected = drift.reference_histogram(read_drift_reference(spark, source, reference))
    tests = drift.verdicts(drift.compare(current, expected, ENDPOINT_KEY))
    return tests.select(
        *ENDPOINT_KEY, "test_name", "method", "score", "threshold", "passed"
    )


def backfill_monitor_metrics(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    first_day: datetime | None = None,
    last_day: datetime | None = None,
) -> DataFrame:
    """Backfill label-free quality metrics per endpoint and file date; return the full history.

    Only partitions from `first_day` to `last_day` inclusive (by default, all) are overwritten.
    """
    lines = read_table(spark, source, "capture_lines").withColumn(
        "dt", utc_date("modified_at")
    )
    if first_day:
        lines = lines.filter(
            F.col("modified_at") >= floor_hours(timestamp_literal(first_day), 24)
        )
    if last_day:
        lines = lines.filter(F.col("dt") <= utc_date(timestamp_literal(last_day)))
    group_cols = [*ENDPOINT_KEY, "dt"]
    is_record = F.col("is_record")
    per_label = (
        capture.decode_lines(lines)
        .groupBy(*group_cols, F.when(is_record, F.col("pred_label")).alias("label"))
        .agg(
            F.count_if(~is_record).alias("skipped_lines"),
            *quality.count_aggregates(is_record),
        )
    )
    per_day = per_label.groupBy(*group_cols).agg(
        *quality.rollup_aggregates(),
        F.sum("skipped_lines").alias("skipped_lines"),
        F.min_by("label", F.struct(-F.col("n"), "label")).alias("top_label"),
        F.try_divide(F.max("n"), F.sum("n")).alias("top_share"),
    )
    metrics = quality.with_ratios(per_day).select(
        *group_cols, "n", "skipped_lines", *quality.RATIOS, "top_label", "top_share"
    )
    path = f"{get_or_create_store(spark, store)}/monitoring/history"
    history = DatePartitionedTable(spark, path, metrics.schema.toDDL())
    history.replace_dates(materialize_if_large(metrics))
    return history.read().select(*metrics.columns)


def sampled_quality_metrics(
    spark: SparkSession, source: str, rate: float = SAMPLE_RATE, seed: int = SEED
) -> DataFrame:
    """Estimate label-free quality metrics per endpoint by decoding only a reproducible sample."""
    is_sampled = seeded_hash(seed, "line_id") / 2.0**64 + 0.5 < rate
    # Null out unsampled lines instead of dropping them, so the same pass also counts all lines.
    lines = read_table(spark, source, "capture_lines").select(
        *ENDPOINT_KEY,
        is_sampled.alias("kept"),
        F.when(is_sampled, F.col("raw_line")).alias("raw_line"),
    )
    by_endpoint = capture.decode_lines(lines).groupBy(*ENDPOINT_KEY)
    counts = by_endpoint.agg(
        F.count("*").alias("n_lines"),
        F.count_if("kept").alias("sampled_lines"),
        *quality.count_aggregates(F.col("is_record")),
    )
    estimates = quality.with_ratios(counts).drop("text_length_mean")
    return estimates.withColumnRenamed("n", "sampled_records")


def _compute_recent_length_histogram(
    spark: SparkSession, source: str, run_time: datetime, lookback_hours: int
) -> DataFrame:
    lines = read_table(spark, source, "capture_lines")
    records = capture.parse_recent_records(lines, run_time, lookback_hours)
    return drift.histogram(records, ENDPOINT_KEY, F.col("text_len"))
