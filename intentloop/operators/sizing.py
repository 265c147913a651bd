"""Size estimates for choosing between small-data and scalable execution plans."""

from pyspark.sql import DataFrame, SparkSession

from intentloop.scratch import materialize

# Compressed input size that justifies a separate task when per-row processing is expensive.
_BYTES_PER_BUSY_TASK = 128 << 10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. Runs no job; overestimates after joins and filters."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` unless it is broadcastable, so it is cheap to reread and of known size."""
    return df if is_broadcastable(df) else materialize(df)


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast model in bytes: a quarter of executor memory."""
    return (spark._jsc.sc().executorMemory() << 20) // 4


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Repartition ahead of expensive work if the input has too few files to use the cores.

    Input that is large enough to occupy every core is never shuffled. A stream has no size
    estimate, so `source_df`, the data already in its source, is used instead if provided.
    """
    source_df = df if source_df is None else source_df
    if source_df.isStreaming:
        return df
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(source_df)
    num_cores = spark.sparkContext.defaultParallelism
    if size_bytes >= num_cores * spark._jconf.filesMaxPartitionBytes():
        return df
    num_tasks = min(num_cores, size_bytes // _BYTES_PER_BUSY_TASK)
    if not 0 < len(source_df._jdf.inputFiles()) * 2 <= num_tasks:
        return df
    return df.repartition(num_cores if df.isStreaming else num_tasks)
