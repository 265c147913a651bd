"""Offline monitoring of input quality and drift in each endpoint's recent, unlabelled traffic.

Outputs are written to `<store>/monitoring/<name>`, partitioned by `endpoint`, `version` and `run`.
Each run ID is a timestamp plus a unique suffix, so a run only ever appends new partitions.
"""

from collections.abc import Sequence
from datetime import datetime
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop import files
from intentloop.functions.times import as_utc, timestamp_literal
from intentloop.operators import capture, drift, quality
from intentloop.parallel import run_concurrently
from intentloop.plans.monitoring.captures import ENDPOINT_KEY
from intentloop.scratch import materialize, get_or_create_store
from intentloop.settings import LOOKBACK_HOURS, UNKNOWN, resolve_run_time
from intentloop.sources.formats import CSV_OPTIONS, JSON_OPTIONS
from intentloop.sources.tables import (
    list_capture_endpoints,
    read_drift_reference,
    read_table,
)

_FORMAT_OPTIONS = {"csv": CSV_OPTIONS, "json": JSON_OPTIONS, "parquet": {}}


def offline_monitor_report(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    reference: str | None = None,
    model_version: str = "latest",
    run_time: datetime | None = None,
    lookback_hours: int = LOOKBACK_HOURS,
    unknown_label: str = UNKNOWN,
) -> DataFrame:
    """Run quality and drift checks, write the results and return one row per endpoint.

    Writes the decoded records (`snapshots`, CSV), the drift statistics and tests (`drift`, JSON),
    the metrics with a row for each predicted class (`metrics`, JSON) and `metric_points`.
    """
    run_time = resolve_run_time(run_time)
    outputs = _MonitorOutputs(
        get_or_create_store(spark, store), model_version, run_time
    )
    reference_hist = drift.reference_histogram(
        read_drift_reference(spark, source, reference)
    )
    lines = read_table(spark, source, "capture_lines")
    recent = capture.parse_recent_records(
        lines, run_time, lookback_hours, unknown_label
    )
    records = materialize(
        recent.select(*ENDPOINT_KEY, "event_time", "text", "text_len", "pred_label")
    )

    aggregates = [
        _aggregate_label_counts(records, unknown_label),
        _run_drift_tests(records, reference_hist),
    ]
    label_counts, drift_results = run_concurrently(spark, materialize, aggregates)
    endpoint_metrics = list_capture_endpoints(spark, source).join(
        _compute_quality_metrics(label_counts), ENDPOINT_KEY, "left"
    )
    report = drift.with_test_counts(
        endpoint_metrics.fillna(0, ["n"]), drift_results, ENDPOINT_KEY
    ).withColumns(
        {
            "lookback_hours": F.lit(lookback_hours),
            "cutoff_utc": F.lit(capture.lookback_cutoff(run_time, lookback_hours)),
        }
    )
    report, class_shares = materialize(report), _compute_class_shares(label_counts)
    metrics = report.unionByName(class_shares, allowMissingColumns=True)
    write_tasks = [
        lambda: outputs.write("snapshots", "csv", records, omit=ENDPOINT_KEY),
        lambda: outputs.write("drift", "json", drift_results),
        lambda: outputs.write("metrics", "json", metrics),
        lambda: outputs.write_points(quality.metric_points(report, class_shares)),
    ]
    run_concurrently(spark, call, write_tasks)
    return report


def monitor_metric_points(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    reference: str | None = None,
    model_version: str = "latest",
    run_time: datetime | None = None,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Write and return only the long-format metric points used by dashboards."""
    run_time = resolve_run_time(run_time)
    outputs = _MonitorOutputs(
        get_or_create_store(spark, store), model_version, run_time
    )
    reference_hist = drift.reference_histogram(
        read_drift_reference(spark, source, reference)
    )
    lines = read_table(spark, source, "capture_lines")
    recent = capture.parse_recent_records(lines, run_time, lookback_hours)
    records = materialize(recent.select(*ENDPOINT_KEY, "text_len", "pred_label"))
    label_counts = _aggregate_label_counts(records, UNKNOWN)
    report = drift.with_test_counts(
        _compute_quality_metrics(label_counts),
        _run_drift_tests(records, reference_hist),
        ENDPOINT_KEY,
    )
    return outputs.write_points(
        materialize(quality.metric_points(report, _compute_class_shares(label_counts)))
    )


def _aggregate_label_counts(records: DataFrame, unknown_label: str) -> DataFrame:
    per_label = records.groupBy(*ENDPOINT_KEY, "pred_label")
    return per_label.agg(*quality.count_aggregates(unknown_label=unknown_label))


def _compute_quality_metrics(label_counts: DataFrame) -> DataFrame:
    return quality.with_ratios(
        label_counts.groupBy(*ENDPOINT_KEY).agg(*quality.rollup_aggregates())
    )


def _compute_class_shares(label_counts: DataFrame) -> DataFrame:
    return quality.with_shares(
        label_counts.select(*ENDPOINT_KEY, "pred_label", "n"), ENDPOINT_KEY
    )


def _run_drift_tests(records: DataFrame, reference_hist: DataFrame) -> DataFrame:
    current_hist = drift.histogram(records, ENDPOINT_KEY, F.col("text_len"))
    return drift.verdicts(drift.compare(current_hist, reference_hist, ENDPOINT_KEY))


class _MonitorOutputs:
    """Writer for the outputs of a single monitoring run."""

    def __init__(self, store: str, model_version: str, run_time: datetime):
        self.store = store
        self.model_version = model_version
        self.run_time = run_time
        self.run = f"{as_utc(run_time):%Y%m%d-%H%M%S}-{files.unique_name()[:8]}"

    def write(
        self, name: str, file_format: str, df: DataFrame, omit: Sequence[str] = ()
    ) -> None:
        """Append `df` to the named output, partitioned by endpoint, model version and run."""
        path = f"{self.store}/monitoring/{name}"
        options = _FORMAT_OPTIONS[file_format]
        partition_cols = {
            "endpoint": F.col("endpoint_name"),
            "version": F.lit(self.model_version),
            "run": F.lit(self.run),
        }
        output_df = df.withColumns(partition_cols).drop(*omit)
        output_df.write.save(
            path, file_format, "append", list(partition_cols), **options
        )

    def write_points(self, points: DataFrame) -> DataFrame:
        """Add `measured_at` to the points, append them to `metric_points` and return them."""
        timestamped_points = points.withColumn(
            "measured_at", timestamp_literal(self.run_time)
        )
        self.write("metric_points", "parquet", timestamped_points)
        return timestamped_points
