"""Per-group row selection, row numbers and running totals without sorting a group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intentloop.operators.sizing import is_broadcastable, get_shuffle_partitions
from intentloop.scratch import materialize


def last_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key according to `order_by`, with nulls sorting first.

    Using an aggregation shuffles only one row per key and task. If `order_by` covers all non-key
    columns, they are shuffled once rather than as both sort key and value.
    """
    value_columns = [name for name in df.columns if name not in key_columns]
    if set(value_columns) <= {name for name in order_by if isinstance(name, str)}:
        last_row = F.max(F.struct(*order_by))
    else:
        last_row = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return (
        df.groupBy(*key_columns)
        .agg(last_row.alias("_last"))
        .select(*key_columns, "_last.*")
        .select(*df.columns)
    )


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `position`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, 1000 by default, Spark applies
    the per-group limit within each task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def with_running_total(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add `running`, the inclusive cumulative sum of `value` per group, and the group's `total`.

    Large inputs are range-partitioned evenly, so a large group spans many partitions. Each one
    computes a local running total, offset by the totals of the preceding partitions. Group columns
    must not be null.
    """
    if is_broadcastable(df):
        return with_window_running_total(df, group_by, order_by, value)
    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df), *group_by, *order_by
    )
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    partition_keys = [*group_by, "_range"]
    subtotals = partitioned.groupBy(*partition_keys).agg(F.sum(value).alias("_sum"))
    offsets = with_window_running_total(
        subtotals, group_by, ["_range"], F.col("_sum")
    ).select(
        *partition_keys, (F.col("running") - F.col("_sum")).alias("_before"), "total"
    )
    local_totals = (
        with_window_running_total(partitioned, partition_keys, order_by, value)
        .drop("total")
        .join(offsets, partition_keys)
    )
    running_total = F.col("_before") + F.col("running")
    return local_totals.select(*df.columns, running_total.alias("running"), "total")


def with_window_running_total(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Compute `with_running_total` using a plain window, for groups known to be bounded in size."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "running": F.sum(value).over(cumulative_window),
            "total": F.sum(value).over(full_window),
        }
    )


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group. Scales to groups of any size."""
    numbered = with_running_total(df, group_by, order_by, F.lit(1))
    return numbered.withColumnRenamed("running", output_column).drop("total")


def nearest_rank_percentile(value_column: str, percentile: int) -> Column:
    """Return an aggregate for the exact nearest-rank percentile of value counts with running totals."""
    return F.min(
        F.when(
            F.col("running") * 100 >= F.col("total") * percentile, F.col(value_column)
        )
    )
