"""Test that a small micro-batch reads only the relevant files, even after a long history.

Unrelated files are corrupted for the duration of the batch, so reading one fails the test.
"""

import os
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

from intentloop import files
from intentloop.sources import batches
from intentloop.sources.batches import AppendTable
from intentloop.streaming import corrections, intake, matching, monitoring, runner
from tests.support import assert_matches_reference_sql, at, append_rows

START = at("2025-03-03 12:00")


def request(day, request_id=None):
    defaults = {"model_name": "m", "input_text": "help", "predicted_category": "a"}
    return defaults | {
        "request_id": request_id or f"r{day}",
        "logged_at": START + timedelta(day),
    }


def correction(day, request_id):
    return {
        "request_id": request_id,
        "category": "b",
        "ingested_at": START + timedelta(day),
    }


def list_partition_files(store, partition_col, days):
    partition_dirs = [
        f"{partition_col}={(START + timedelta(day)).date()}" for day in days
    ]
    return [
        path
        for path in Path(store).rglob("*.parquet")
        if path.parent.name in partition_dirs
    ]


@contextmanager
def unreadable(paths):
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def test_feedback_join_prunes_partitions_after_compaction_with_late_data(
    spark, source, store, monkeypatch
):
    monkeypatch.setattr(AppendTable.__init__, "__defaults__", (2, (), ()))
    for batch_id in range(4):
        days = range(batch_id, 100, 16)
        append_rows(source, "inference_log", [request(day) for day in days])
        append_rows(
            source, "corrections", [correction(day, f"awaited{day}") for day in days]
        )
        matching.stream_feedback_join(spark, str(source), store)
    append_rows(source, "inference_log", [request(100), request(-5, "awaited2")])
    append_rows(source, "corrections", [correction(100, "r98"), correction(8, "r1")])
    unrelated_files = list_partition_files(store, "dt", range(10, 90))
    assert any("0000000001-0000000002" in str(path) for path in unrelated_files)
    with unreadable(unrelated_files):
        examples_df = matching.stream_feedback_join(spark, str(source), store)
    assert examples_df.count() == 3
    assert_matches_reference_sql(examples_df, source, "stream_feedback_join")


def test_incremental_batch_joins_new_requests_only_once(
    spark, source, store, as_on_a_cluster, monkeypatch
):
    plans, original_add = [], AppendTable.add

    def spy_add(table, df, batch_id):
        if table.path.endswith("examples"):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_add(table, df, batch_id)

    monkeypatch.setattr(AppendTable, "add", spy_add)
    base_request = request(0, "r")
    base_label = correction(1, "r")
    request_overrides = [
        {"request_id": None},
        {"input_text": None},
        {"input_text": " "},
    ]
    label_overrides = [{"request_id": None}, {"category": None}, {"ingested_at": None}]
    requests = [
        base_request | override
        for override in [{}, {}, {"logged_at": None}, *request_overrides]
    ]
    labels = [base_label | override for override in [{}, {}, *label_overrides]]
    for log_rows, correction_rows in [(requests, labels), (requests, labels), ([], [])]:
        append_rows(source, "inference_log", log_rows)
        append_rows(source, "corrections", correction_rows)
        examples_df = matching.stream_feedback_join(spark, str(source), store)
    assert examples_df.count() == 16
    assert_matches_reference_sql(examples_df, source, "stream_feedback_join")
    assert [plan.count("Join Inner") for plan in plans[:2]] == [1, 2]


def test_batch_is_fully_cached_before_join(
    spark, rough, store, as_on_a_cluster, monkeypatch
):
    context = spark._jsc.sc()
    existing_rdd_ids = set(spark._jsc.getPersistentRDDs())
    uncached_counts = []
    original_match = matching.match

    def spy_match(*args):
        context.listenerBus().waitUntilEmpty()
        rdd_infos = [
            info
            for info in context.getRDDStorageInfo()
            if info.id() not in existing_rdd_ids
        ]
        uncached_counts.append(
            [info.numPartitions() - info.numCachedPartitions() for info in rdd_infos]
        )
        return original_match(*args)

    monkeypatch.setattr(matching, "match", spy_match)
    examples_df = matching.stream_feedback_join(spark, rough, store)
    assert_matches_reference_sql(examples_df, rough, "stream_feedback_join")
    assert uncached_counts == [[0]]
    assert set(spark._jsc.getPersistentRDDs()) <= existing_rdd_ids


def test_replay_deduplication_prunes_partitions(spark, source, store, as_on_a_cluster):
    append_rows(source, "inference_log", [request(day) for day in range(0, 100, 10)])
    intake.stream_drop_replays(spark, str(source), store)
    append_rows(
        source,
        "inference_log",
        [request(0), request(0, "other"), request(90), request(91)],
    )
    with unreadable(list_partition_files(store, "dt", range(1, 90))):
        deduplicated_df = intake.stream_drop_replays(spark, str(source), store)
    assert_matches_reference_sql(deduplicated_df, source, "stream_drop_replays")


def test_quality_windows_prune_partitions(spark, source, store):
    append_rows(source, "inference_log", [request(day) for day in range(0, 100, 3)])
    monitoring.stream_quality_windows(spark, str(source), store)
    monday_request = request(7) | {"logged_at": START + timedelta(days=7, hours=-11)}
    append_rows(source, "inference_log", [monday_request, request(99)])
    with unreadable(list_partition_files(store, "week", range(14, 98))):
        report_df = monitoring.stream_quality_windows(spark, str(source), store)
    assert_matches_reference_sql(report_df, source, "stream_quality_windows")


def test_live_accuracy_reads_inference_log_only_once(spark, source, store, monkeypatch):
    monkeypatch.setattr(corrections, "_BYTES_PER_BUCKET", 300)
    monkeypatch.setattr(runner, "FLUSH_INTERVAL", "1 second")
    append_rows(source, "inference_log", [request(day) for day in range(20)])
    append_rows(source, "corrections", [correction(1, "r1")])
    commits_dir = Path(store, "checkpoints/live_accuracy/commits")

    def feed_and_await_second_batch():
        while not (commits_dir / "0").exists():
            yield False
        with unreadable(source.glob("inference_log.parquet/*")):
            append_rows(
                source / "pending",
                "corrections",
                [correction(2, "r2"), correction(3, "r17")],
            )
            [staged_file] = (source / "pending").glob("*/*.parquet")
            os.link(staged_file, source / "corrections.parquet/second.parquet")
            while not (commits_dir / "1").exists():
                yield False
        yield True

    should_stop = feed_and_await_second_batch().__next__
    report_df = corrections.stream_live_accuracy(spark, str(source), store, should_stop)
    assert_matches_reference_sql(report_df, source, "stream_live_accuracy")


def test_table_read_skips_listing_compacted_batches(spark, store, monkeypatch):
    monkeypatch.setattr(batches, "_SHELF_SIZES", (4, 2))
    table = AppendTable(spark, store, "id bigint", 2)
    listed_paths = []
    original_matching = files.matching
    for batch_id in range(18):
        table.write(spark.range(batch_id, batch_id + 1, numPartitions=1))

    def spy_matching(*args):
        listed_paths.extend(paths := original_matching(*args))
        return paths

    monkeypatch.setattr(files, "matching", spy_matching)
    assert sorted(row.id for row in table.read().collect()) == list(range(18))
    assert sum("-" in Path(path).name for path in listed_paths) == 5
