import json
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from intentloop import schemas, scratch
from intentloop.plans.logs.consoles import extract_job_metrics
from intentloop.plans.logs.landed import audit_log_files
from intentloop.plans.monitoring.monitor import offline_monitor_report
from intentloop.sources import formats
from intentloop.sources.batches import AppendTable, KeyedTable
from intentloop.sources.datasets import DatasetStore
from intentloop.sources.dated import DatePartitionedTable
from intentloop.sources.formats import create_df, create_empty_df
from intentloop.sources.tables import read_table
from tests.support import assert_same_rows, at, collect_rows

CSV_EDGE_CASE_TEXTS = [
    'say "hi", then',
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    " pad\t",
    "NA",
    "null",
    "#x",
    '"',
]


def assert_csv_round_trip(spark, texts):
    rows = [{"text": text, "time": at("2025-01-02 03:04:05.000006")} for text in texts]
    path = scratch.get_or_create_store(spark, None)
    schema = "text string, time timestamp"
    formats.write_csv(create_df(spark, rows, schema), path)
    expected = [row | {"text": row["text"] or None} for row in rows]
    assert_same_rows(collect_rows(formats.read_csv(spark, path, schema)), expected)


def test_csv_preserves_edge_case_texts_and_microseconds(spark, as_on_a_cluster):
    assert_csv_round_trip(
        spark, [*CSV_EDGE_CASE_TEXTS, '""', "text", "\ufeffx", "x" * 20_000, "", None]
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text('",\\\r\n\t #aé😐\x00', max_size=6), min_size=40, max_size=80))
def test_csv_preserves_special_character_combinations(spark, texts):
    assert_csv_round_trip(spark, texts)


def test_materialize_uses_configured_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)


def test_local_mode_creates_default_checkpoint_dir():
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        scratch.get_checkpoint_dir(session)
        == scratch.get_checkpoint_dir(session)
        == dirs[1]
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_batch_writes_are_idempotent_and_atomic(spark, store):
    table = AppendTable(spark, store, "id bigint")
    assert table.is_new() and table.read().isEmpty()
    table.write(spark.range(2), 0)
    table.write(spark.range(2), 0)
    with pytest.raises(Exception, match="lost"):
        table.write(
            spark.range(1).select(F.raise_error("lost").cast("bigint").alias("id")), 1
        )
    assert table.read().count() == 2


def test_compaction_preserves_data_and_reduces_directories_read(spark, store):
    table = KeyedTable(spark, store, "key int, value int", ["key"], fold_every=2)
    for batch_id in range(6):
        rows = [{"key": 0, "value": batch_id}, {"key": batch_id + 1, "value": batch_id}]
        table.write(create_df(spark, rows, table.schema))
    assert dict(table.read().collect()) == {0: 5, 1: 0, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5}
    assert dict(table.read(before=2).collect()) == {0: 1, 1: 0, 2: 1}
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 3


def test_date_partitions_are_overwritten_or_appended_independently(spark, store):
    table = DatePartitionedTable(spark, store, "value string, time timestamp, dt date")
    day1, day2 = at("2025-01-01"), at("2025-01-02")

    def make_df(*entries):
        rows = [
            {"value": value, "time": time, "dt": time.date()} for value, time in entries
        ]
        return create_df(spark, rows, table.schema)

    table.replace_dates(make_df(("a", day1), ("a", day1), ("b", day2)))
    table.replace_dates(make_df((None, day2)))
    table.insert_missing(make_df((None, day2), ("a", day2), ("a", day2)), "time")
    table.insert_missing(make_df(), "time")
    expected_df = make_df(("a", day1), ("a", day1), (None, day2), ("a", day2))
    assert_same_rows(collect_rows(table.read()), collect_rows(expected_df))


def test_latest_resolves_only_to_published_versions(spark, store):
    datasets = DatasetStore(spark, store)
    row = {"text": "t", "category": "c", "source": "golden", "split": "train"}
    df = create_df(
        spark, [row], "text string, category string, source string, split string"
    )

    def interrupt_publish(_):
        raise InterruptedError

    assert datasets.find() is None
    first_version = datasets.save("z-first", lambda: df)
    with pytest.raises(InterruptedError):
        datasets.save("a-second", lambda: df, interrupt_publish)
    assert datasets.resolve() == first_version and datasets.find("a-second") is None

    second_version = datasets.save("a-second", lambda: df.union(df))
    assert (
        datasets.resolve(None) == second_version
        and second_version.rows_in("train") == 2
    )
    assert datasets.save("z-first", pytest.fail) == first_version
    assert collect_rows(datasets.read(first_version)) == [row]
    with pytest.raises(FileNotFoundError, match="no test set"):
        datasets.read_split(first_version, "test")
    with pytest.raises(ValueError):
        datasets.save("../elsewhere", lambda: df)


@pytest.fixture
def raw_store(spark, tmp_path):
    """Create a store of synthetic raw files and return its path."""
    request = {
        "timestamp": "2025-06-30T10:00:00",
        "model_name": "m",
        "predicted_category": "a",
    }
    capture_line = json.dumps(
        {"endpointInput": {"data": "hello"}, "endpointOutput": {"data": "a"}}
    )
    contents = {
        "raw/historical/train.csv": (
            'category,note,text\r\na,x,"two\nlines, ""quoted"""\r\nb,y,hi\r\n'
        ),
        "raw/historical/test.csv": "text,category\nbye,b\n",
        "raw/labels.json": '[\n"a",\n"B?"\n]',
        "raw/logs/inference/2025-06-30/deep/1.jsonl": (
            json.dumps(request | {"request_id": "1e5", "input_text": "help"})
            + "\n\n{cut"
        ),
        "raw/logs/inference/ignored.json": json.dumps(request | {"request_id": "1e5"}),
        "raw/logs/inference/empty.jsonl": "",
        "raw/logs/corrections/1.jsonl": '{"request_id": "1e5", "corrected_category": "b"}',
        "captured/shop/2025/new.jsonl": capture_line,
        "captured/shop/2025/old.jsonl": capture_line,
        "console/train.log": "[METRIC] accuracy=0.1\n[METRIC] accuracy=0.2\n",
    }
    for relative_path, content in contents.items():
        path = tmp_path / "data" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
        mtime = at(
            "2025-06-01" if "old" in path.name else "2025-06-30 12:00"
        ).timestamp()
        os.utime(path, (mtime, mtime))
    return str(tmp_path)


def test_raw_files_match_declared_schemas(spark, raw_store):
    for name in set(schemas.TABLE_SCHEMAS) - {"correction_posts", "predict_calls"}:
        df = read_table(
            spark, raw_store, name, optional=name in ("tracking_runs", "model_versions")
        )
        expected_schema = schemas.TABLE_SCHEMAS[name] + ", dt date" * (
            name == "inference_log"
        )
        assert sorted(df.dtypes) == sorted(
            create_empty_df(spark, expected_schema).dtypes
        )
    assert read_table(spark, raw_store, "intent_labels").collect() == [("a",), ("B?",)]
    with pytest.raises(FileNotFoundError):
        read_table(spark, raw_store, "predict_calls")
