"""General-purpose row transformations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloop.operators.sizing import get_shuffle_partitions


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it. It
    cannot do that with the output of a generator.
    """
    fields = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(fields)))


def replicate_rows(df: DataFrame, count_col: str, per_task: int = 10_000) -> DataFrame:
    """Replicate each row `count_col` times, numbering the copies from 1 in `copy_no`.

    Counts must be positive. Rows with more than `per_task` copies are first split into ranges of
    copy numbers and repartitioned across tasks.
    """
    count, start = F.col(count_col), F.col("_start")
    low_fanout = df.filter(count <= per_task).withColumn("_start", F.lit(1))
    high_fanout = (
        df.filter(count > per_task)
        .withColumn("_start", F.explode(F.sequence(F.lit(1), count, F.lit(per_task))))
        .repartition(get_shuffle_partitions(df), *df.columns, "_start")
    )
    copy_no = F.explode(F.sequence(start, F.least(start + per_task - 1, count)))
    return (
        low_fanout.unionByName(high_fanout)
        .withColumn("copy_no", copy_no)
        .drop(count_col, "_start")
    )
