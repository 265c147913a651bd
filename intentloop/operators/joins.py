"""Joins that handle skewed keys by salting.

Adaptive query execution cannot split a skewed join if one side is aggregated right before it, and
it detects skew by compressed size, which underestimates heavily duplicated data. These joins salt
hot keys explicitly. They use no broadcast hints: Spark applies the same size check and broadcasts
a small side automatically.

The salt is computed from every column of a row, so select only the columns you need before joining.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloop.operators.salting import (
    explode_salts,
    salt_buckets_per_key,
    assign_salt,
)
from intentloop.operators.sizing import (
    estimate_size_bytes,
    is_broadcastable,
    materialize_if_large,
    get_shuffle_partitions,
)

# Salt buckets are hash-partitioned across tasks, so an even distribution needs many per task.
_SALT_BUCKETS_PER_TASK = 64
_BYTES_PER_ARRAY = 4 << 20


def skew_join(
    df: DataFrame, lookup_table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `lookup_table` of any size with few rows per key.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    if is_broadcastable(lookup_table):
        return df.join(lookup_table, list(on), how)
    df, lookup_table = _salt_join_inputs(
        df, lookup_table, _salt_bucket_count(df, on), "_lane"
    )
    return df.join(lookup_table, [*on, "_lane"], how).drop("_lane")


def join_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply `skew_join` to a summary that is usually tiny, such as one row per class.

    The optimizer cannot estimate how much an aggregation shrinks its input, and would shuffle `df`
    before the size is known. Materializing the summary first lets the join use its actual size.
    """
    return skew_join(df, materialize_if_large(summary), on, how)


def match(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on either or both sides."""
    if is_broadcastable(left) or is_broadcastable(right):
        return left.join(right, list(on))
    left_buckets = _salt_bucket_count(left, on)
    right_buckets = _salt_bucket_count(right, on)
    left, right = _salt_join_inputs(left, right, left_buckets, "_left_lane")
    right, left = _salt_join_inputs(right, left, right_buckets, "_right_lane")
    return left.join(right, [*on, "_left_lane", "_right_lane"]).drop(
        "_left_lane", "_right_lane"
    )


def build_report_grid(groups: DataFrame, entries: DataFrame) -> DataFrame:
    """Build the Cartesian product of groups and entries, so a report can include zero counts.

    Both inputs are aggregates. The entries are collected into one array, or several if they are
    too large for one, and exploded for each group.
    """
    entries = materialize_if_large(entries)
    n_arrays = 1 + estimate_size_bytes(entries) // _BYTES_PER_ARRAY
    entry = F.struct(*entries.columns)
    chunks = [
        entries.filter(F.pmod(F.hash(entry), F.lit(n_arrays)) == i)
        for i in range(n_arrays)
    ]
    groups_with_entries = [
        groups.withColumn("_all", chunk.agg(F.collect_list(entry)).scalar())
        for chunk in chunks
    ]
    return reduce(DataFrame.union, groups_with_entries).select(
        *groups.columns, F.inline("_all")
    )


def _salt_bucket_count(df: DataFrame, on: Sequence[str]) -> Column:
    return salt_buckets_per_key(
        df, on, _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df)
    )


def _salt_join_inputs(
    skewed_side: DataFrame, replicated_side: DataFrame, lanes: Column, salt_column: str
) -> tuple[DataFrame, DataFrame]:
    salted = skewed_side.withColumn(salt_column, assign_salt(skewed_side, lanes))
    return salted, replicated_side.withColumn(salt_column, explode_salts(lanes))
