"""Parquet tables partitioned by UTC date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop import files
from intentloop.operators.joins import skew_join
from intentloop.operators.salting import salt_buckets_per_key, assign_salt
from intentloop.operators.sizing import estimate_size_bytes, get_shuffle_partitions
from intentloop.sources.formats import create_empty_df

_MIN_FILE_BYTES = 8 << 20


class DatePartitionedTable:
    """A table partitioned by the date column `dt`, with a few large files per partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def is_empty(self) -> bool:
        """Return True if no partition has been written yet."""
        return not files.has_data(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table. Filters on `dt` benefit from partition pruning."""
        if self.is_empty():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in `df`, leaving the others unchanged.

        Rebalancing coalesces small partitions and splits large ones based on compressed size.
        Skewed dates are also salted, because many duplicate rows can compress to very few bytes.
        """
        max_files = min(
            2 * get_shuffle_partitions(df), estimate_size_bytes(df) // _MIN_FILE_BYTES
        )
        salted_df = df.withColumn(
            "_lane", assign_salt(df, salt_buckets_per_key(df, ["dt"], max_files))
        )
        rebalanced_df = salted_df.hint("rebalance", "dt", "_lane").drop("_lane")
        writer = rebalanced_df.write.partitionBy("dt").mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def insert_missing(
        self, df: DataFrame, time_col: str, **audit_cols: Column
    ) -> None:
        """Deduplicate `df` on all its columns and append the rows not already in the table.

        Existing files are never modified, so retrying after a failure is safe. A single aggregation
        over both sides replaces a null-safe anti join; partial aggregation collapses any number of
        duplicates before the shuffle. `time_col` is the timestamp column that `dt` derives from.
        `audit_cols` are added to the inserted rows and excluded from the comparison.
        """
        flagged_df = df.withColumn("stored", F.lit(False))
        if not self.is_empty():
            existing_df = self._contemporaries(df, time_col).select(*df.columns)
            flagged_df = flagged_df.unionByName(
                existing_df.withColumn("stored", F.lit(True))
            )
        deduped_df = flagged_df.groupBy(*df.columns).agg(
            F.max("stored").alias("stored")
        )
        new_df = (
            deduped_df.filter(~F.col("stored")).drop("stored").withColumns(audit_cols)
        )
        sorted_df = new_df.hint("rebalance", "dt").sortWithinPartitions("dt", time_col)
        sorted_df.write.partitionBy("dt").mode("append").parquet(self.path)

    def _contemporaries(self, df: DataFrame, time_col: str) -> DataFrame:
        """Return the existing rows whose timestamp matches a row in `df`.

        For each date in `df`, only the range between its min and max timestamps is scanned.
        """
        micros = F.unix_micros(time_col)
        range_predicates = [
            f"dt = DATE '{dt}' AND {time_col} BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
            for dt, start, end in df.groupBy("dt")
            .agg(F.min(micros), F.max(micros))
            .dropna()
            .collect()
        ]
        existing_df = self.read().filter(" OR ".join(range_predicates) or "false")
        return skew_join(
            existing_df, df.select(time_col).distinct(), [time_col], "left_semi"
        )
