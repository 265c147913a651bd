import math
from pathlib import Path

import numpy as np
import pytest

from intentloop.definitions import build_definition_sql
from intentloop.plans.monitoring import captures, monitor, trends
from intentloop.sources.formats import read_csv
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    append_rows,
    collect_rows,
    run_sql,
)


def make_capture_row(text, modified_at="2025-06-30", endpoint="shop"):
    line = f'{{"endpointInput": {{"data": "{text}"}}}}'
    return {
        "line_id": 0,
        "endpoint_name": endpoint,
        "modified_at": at(modified_at),
        "raw_line": line,
    }


def test_reports_handle_missing_reference_data(spark, source):
    append_rows(
        source,
        "golden_texts",
        [{"row_id": 1, "split": "test", "text": "x", "category": "a"}],
    )
    append_rows(source, "capture_lines", [make_capture_row("abc")])
    append_rows(
        source, "inference_log", [{"model_name": "m", "logged_at": at("2025-06-30")}]
    )
    append_rows(source, "corrections", [])
    for job in (
        captures.length_histogram,
        captures.drift_test_suite,
        monitor.offline_monitor_report,
        trends.drift_ks_daily,
        trends.class_share_vs_training,
        trends.feedback_loop_decision,
    ):
        assert_matches_reference_sql(job(spark, str(source)), source, job.__name__)


def test_monitor_without_recent_traffic(spark, source):
    append_rows(source, "golden_texts", [{"row_id": 1, "split": "train", "text": "x"}])
    append_rows(
        source, "capture_lines", [make_capture_row("abc", "2025-06-29 23:59:59.999999")]
    )
    report = monitor.offline_monitor_report(spark, str(source)).first()
    assert (report.n, report.unknown_ratio, report.total_tests_count) == (0, None, 0)
    assert monitor.monitor_metric_points(spark, str(source)).isEmpty()


def test_monitor_partitions_outputs_by_endpoint_version_and_run(
    spark, source, store, tmp_path
):
    append_rows(
        source,
        "capture_lines",
        [
            make_capture_row(""),
            make_capture_row("four"),
            make_capture_row("fives", endpoint="007"),
        ],
    )
    reference_path = tmp_path / "lengths.csv"
    reference_path.write_text("text_len\n3.7\nx\n")

    def run_monitor(run_time):
        options = {"run_time": at(run_time), "lookback_hours": 48, "unknown_label": "?"}
        return monitor.offline_monitor_report(
            spark, str(source), store, str(reference_path), "v3", **options
        )

    run_monitor("2025-06-30 12:00")
    report = {
        row["endpoint_name"]: row for row in collect_rows(run_monitor("2025-07-01"))
    }
    shop = report["shop"]
    assert (shop["n"], shop["empty_text_ratio"], shop["unknown_ratio"]) == (2, 0.5, 1)
    assert (shop["short_text_ratio"], report["007"]["short_text_ratio"]) == (1, 0)

    def get_output_path(name):
        [output_dir] = Path(store).glob(
            f"monitoring/{name}/endpoint=007/version=v3/run=20250701-000000-*"
        )
        return str(output_dir)

    header = (
        next(Path(get_output_path("snapshots")).glob("*.csv"))
        .read_text()
        .splitlines()[0]
    )
    assert header.replace('"', "") == "event_time,text,text_len,pred_label"
    snapshot_df = read_csv(
        spark, get_output_path("snapshots"), "a string, b string, c int, d string"
    )
    assert snapshot_df.first() == (None, "fives", 5, "?")
    assert (
        spark.read.json(get_output_path("metrics"))
        .filter("pred_label = '?'")
        .first()
        .share
        == 1
    )
    assert spark.read.json(get_output_path("drift")).first().distance == 3.5
    points_df = spark.read.parquet(f"{store}/monitoring/metric_points")
    assert sorted(
        row["count"] for row in points_df.groupBy("run").count().collect()
    ) == [14, 14]


def test_monitor_rejects_invalid_reference_files(spark, tiny, tmp_path):
    (tmp_path / "other.csv").write_text("words\nhello\n")
    with pytest.raises(ValueError, match="text or text_len"):
        monitor.offline_monitor_report(
            spark, tiny, reference=str(tmp_path / "other.csv")
        )
    with pytest.raises(ValueError, match="neither"):
        monitor.offline_monitor_report(
            spark, tiny, reference=str(tmp_path / "other.json")
        )


def test_single_day_backfill_preserves_other_partitions(spark, source, store):
    days = ["2025-06-28", "2025-06-29", "2025-06-30"]
    append_rows(
        source,
        "capture_lines",
        [make_capture_row("x", day) | {"raw_line": "cut"} for day in days],
    )
    captures.backfill_monitor_metrics(spark, str(source), store)
    append_rows(source, "capture_lines", [make_capture_row("x", day) for day in days])
    noon = at("2025-06-29 12:00")
    history_df = captures.backfill_monitor_metrics(
        spark, str(source), store, noon, noon
    ).orderBy("dt")
    assert history_df.select(
        "n", "skipped_lines", "top_label", "top_share"
    ).collect() == [
        (0, 1, None, None),
        (1, 1, "unknown", 1.0),
        (0, 1, None, None),
    ]


def test_approx_distinct_traffic_is_within_tolerance(spark, rough):
    exact_rows = run_sql(
        rough,
        """SELECT dt, count(*) AS window_rows, count(DISTINCT input_text) AS distinct_texts,
                  count(DISTINCT request_id) AS distinct_requests
           FROM (SELECT DISTINCT logged_at::DATE AS dt FROM inference_log)
           JOIN inference_log ON logged_at::DATE BETWEEN dt - 89 AND dt
           GROUP BY dt ORDER BY dt""",
    )
    estimates = collect_rows(trends.approx_distinct_traffic(spark, rough).orderBy("dt"))
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert (estimate["dt"], estimate["window_rows"]) == (
            exact["dt"],
            exact["window_rows"],
        )
        for metric in ("distinct_texts", "distinct_requests"):
            assert estimate[metric] == pytest.approx(exact[metric], rel=0.05, abs=2)


def test_sampled_quality_metrics_are_within_tolerance(spark, sample):
    exact_rows = run_sql(
        sample,
        f"""SELECT l.endpoint_name, count(*) AS n_lines, count(*) AS sampled_lines,
                   count(text) AS sampled_records, avg((text_len = 0)::INT) AS empty_text_ratio,
                   avg((text_len < 5)::INT) AS short_text_ratio,
                   avg((pred_label = 'unknown')::INT) AS unknown_ratio
            FROM capture_lines l LEFT JOIN ({build_definition_sql("capture_flatten")}) USING (line_id)
            GROUP BY 1 ORDER BY 1""",
    )
    assert_same_rows(
        collect_rows(captures.sampled_quality_metrics(spark, sample, rate=1.0)),
        exact_rows,
    )
    estimates = collect_rows(
        captures.sampled_quality_metrics(spark, sample).orderBy("endpoint_name")
    )
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        n_lines = exact["n_lines"]
        n_sampled = estimate["sampled_records"]
        assert estimate["n_lines"] == n_lines
        assert (
            abs(estimate["sampled_lines"] - n_lines / 5) <= 2 * math.sqrt(n_lines) + 1
        )
        for metric in ("empty_text_ratio", "short_text_ratio", "unknown_ratio"):
            p = exact[metric]
            assert (
                abs(estimate[metric] - p)
                <= 5 * math.sqrt(p * (1 - p) / n_sampled) + 5 / n_sampled
            )
