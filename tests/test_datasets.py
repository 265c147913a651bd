import math
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from intentloop.plans.feedback import labels
from intentloop.sources.tables import read_table
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    run_reference_sql,
    collect_rows,
)

GOLDEN_ROWS = [
    {"row_id": 1, "split": "train", "text": "shared", "category": "a"},
    {"row_id": 2, "split": "test", "text": "held out", "category": "b"},
]


def assert_stratified_split(rows, *stratify_cols):
    total_counts = Counter(tuple(row[name] for name in stratify_cols) for row in rows)
    test_counts = Counter(
        tuple(row[name] for name in stratify_cols)
        for row in rows
        if row["split"] == "test"
    )
    assert {row["split"] for row in rows} == {"train", "test"}
    assert {key: test_counts[key] for key in total_counts} == {
        key: round(n / 5) for key, n in total_counts.items()
    }


def make_log_row(text, category="a"):
    timestamps = {"logged_at": at("2025-06-30"), "flushed_at": at("2025-06-30")}
    return timestamps | {"input_text": text, "predicted_category": category}


def test_feedback_split_method_is_selected_per_model(spark, sample):
    split_df = labels.split_feedback_per_model(spark, sample)
    assert_matches_reference_sql(
        split_df.drop("split"), sample, "feedback_with_split_method"
    )
    rows = collect_rows(split_df)
    assert_stratified_split(
        [row for row in rows if row["method"] != "random"], "model_name", "category"
    )
    random_split_rows = [row for row in rows if row["method"] == "random"]
    total_counts = Counter(row["model_name"] for row in random_split_rows)
    test_counts = Counter(
        row["model_name"] for row in random_split_rows if row["split"] == "test"
    )
    assert total_counts and test_counts == {
        model: math.ceil(n / 5) for model, n in total_counts.items()
    }


def test_requests_to_label_are_sampled_deterministically_from_pool(spark, rough):
    def to_row_set(rows):
        return {tuple(sorted(row.items())) for row in rows}

    pool = run_reference_sql(rough, "unlabelled_requests")
    sampled = collect_rows(labels.sample_requests_to_label(spark, rough, size=40))
    assert len(to_row_set(sampled)) == len(sampled) and to_row_set(
        sampled
    ) < to_row_set(pool)
    expected_counts = {row["model_name"]: min(row["pool_size"], 40) for row in pool}
    assert Counter(row["model_name"] for row in sampled) == expected_counts
    assert_same_rows(
        collect_rows(labels.sample_requests_to_label(spark, rough, size=40)), sampled
    )
