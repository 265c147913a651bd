"""Test that skew-safe operators match their standard Spark equivalents and distribute hot keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from intentloop.operators import feedback, joins, ordering, salting
from intentloop.operators.rows import replicate_rows
from intentloop.session import configured
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_skewed_df(spark, num_rows, num_partitions=16):
    """Create a DataFrame in which 50% of the keys are 'hot', 10% are null and the rest are unique."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, "hot").when(row_id % 10 != 1, row_id.cast("string"))
    return spark.range(num_rows, numPartitions=num_partitions).select(
        "id", key.alias("key")
    )


def count_rows_per_partition(df):
    return Counter(
        row["task"]
        for row in collect_rows(df.select(F.spark_partition_id().alias("task")))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_equals_standard_join(spark, how):
    df = create_skewed_df(spark, 2000)
    lookup_df = create_skewed_df(spark, 8).withColumnRenamed("id", "other")
    assert_same_rows(
        collect_rows(joins.skew_join(df, lookup_df, ["key"], how)),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_match_equals_standard_join_when_both_sides_are_skewed(spark):
    left = create_skewed_df(spark, 200)
    right = create_skewed_df(spark, 100).withColumnRenamed("id", "other")
    assert_same_rows(
        collect_rows(joins.match(left, right, ["key"])),
        collect_rows(left.join(right, "key")),
    )


def test_duplicate_hot_key_rows_are_distributed_across_partitions(spark):
    duplicates_df = create_skewed_df(spark, 8000).drop("id")
    with configured(spark, NO_COALESCE_CONF):
        joined_df = joins.skew_join(duplicates_df, create_skewed_df(spark, 1), ["key"])
        partition_sizes = count_rows_per_partition(joined_df)
    assert sum(partition_sizes.values()) == 4000
    assert max(partition_sizes.values()) <= 2000


def test_hot_key_from_single_partition_is_distributed_evenly(spark):
    with configured(spark, NO_COALESCE_CONF):
        partition_sizes = count_rows_per_partition(
            joins.skew_join(
                create_skewed_df(spark, 8000, 1),
                create_skewed_df(spark, 1),
                ["key"],
                "left",
            )
        )
    assert max(partition_sizes.values()) <= 1.5 * 8000 / 4


def test_partitioning_is_deterministic_when_task_retry_reorders_rows(spark):
    def get_partition_assignments(sort_order):
        df = create_skewed_df(spark, 2000).sortWithinPartitions(sort_order)
        joined_df = joins.skew_join(df, create_skewed_df(spark, 1), ["key"])
        return collect_rows(
            joined_df.select(df["id"], F.spark_partition_id().alias("task"))
        )

    with configured(spark, NO_COALESCE_CONF):
        assert_same_rows(
            get_partition_assignments(F.asc("id")),
            get_partition_assignments(F.desc("id")),
        )


def test_empty_input_has_no_hot_keys(spark):
    assert salting.find_hot_keys(create_skewed_df(spark, 0), ["key"], lanes=8) == {}


def test_range_partitioned_running_total_equals_window_sum(spark):
    df = (
        create_skewed_df(spark, 3000).fillna("none").withColumn("time", F.col("id") % 7)
    )
    args = (["key"], ["time", "id"], F.col("id") % 5)
    assert_same_rows(
        collect_rows(ordering.with_running_total(df, *args)),
        collect_rows(ordering.with_window_running_total(df, *args)),
    )


def test_group_limit_is_applied_before_shuffle(spark):
    top_df = ordering.first_per_group(
        create_skewed_df(spark, 10_000), ["key"], ["id"], 200
    )
    assert "200, Partial" in top_df._jdf.queryExecution().executedPlan().toString()


def test_replicate_rows_splits_large_counts_across_tasks(spark):
    counts_df = spark.range(1, 4, numPartitions=1).withColumn(
        "times", F.col("id") * 10 + F.col("id") - 1
    )
    replicated_df = replicate_rows(counts_df, "times", per_task=10)
    expected = [{"id": i, "copy_no": n} for i in (1, 2, 3) for n in range(1, 11 * i)]
    assert_same_rows(collect_rows(replicated_df), expected)
    assert len(count_rows_per_partition(replicated_df.filter("id = 3"))) > 1


def test_hot_key_on_both_sides_is_aggregated_before_join(spark):
    log_df = spark.range(100_000).selectExpr(
        "'hot' AS request_id", "'0' AS predicted_category"
    )
    corrections_df = spark.range(154).selectExpr(
        "'hot' AS request_id", "string(id % 77) AS category"
    )
    pair_counts = collect_rows(feedback.count_pairs(log_df, corrections_df))
    assert [row["n_pairs"] for row in pair_counts] == [200_000] * 77


def test_report_grid_is_complete_when_split_across_arrays(spark, monkeypatch):
    monkeypatch.setattr(joins, "_BYTES_PER_ARRAY", 500)
    grid_df = joins.build_report_grid(
        spark.range(3).toDF("group"), spark.range(50).toDF("entry")
    )
    assert sorted(grid_df.collect()) == [
        (group, entry) for group in range(3) for entry in range(50)
    ]
