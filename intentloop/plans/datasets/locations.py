"""Data version discovery in a dataset store and in object store listings of team buckets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop.operators import listings
from intentloop.sources.datasets import SPLITS, DatasetStore
from intentloop.sources.formats import create_df
from intentloop.sources.tables import read_table, read_tables


def list_store_versions(spark: SparkSession, store: str) -> DataFrame:
    """List every data version in a store with its completion status and actual row counts.

    The newest version sorts last by name and may be partially written. The latest is the most
    recently published. Incomplete versions have null counts. The store is not modified.
    """
    datasets = DatasetStore(spark, store)
    names, latest = datasets.begun(), datasets.find()
    complete = {
        v.name: v for v in map(datasets.find, names) if v and datasets.is_complete(v)
    }
    statuses = [
        {
            "data_version": name,
            "is_complete": name in complete,
            "is_newest": name == names[-1],
            "is_latest": latest is not None and name == latest.name,
        }
        for name in names
    ]
    schema = (
        "data_version string, is_complete boolean, is_newest boolean, is_latest boolean"
    )
    paths = [
        datasets.location(version, s) for version in complete.values() for s in SPLITS
    ]
    df = spark.read.schema("source string").parquet(*paths, recursiveFileLookup=True)
    path_parts = F.split(F.col("_metadata.file_path"), "/")
    count_conditions = {
        "n_rows": F.lit(True),
        "feedback_rows": F.col("source") == "feedback",
        "test_rows": F.element_at(path_parts, -2) == "split=test",
    }
    counts = df.groupBy(F.element_at(path_parts, -4).alias("data_version")).agg(
        *[
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ]
    )
    versions = create_df(spark, statuses, schema).join(counts, "data_version", "left")
    default_count = F.when(F.col("is_complete"), 0)
    return versions.withColumns(
        {name: F.coalesce(name, default_count) for name in count_conditions}
    )


def latest_data_version(
    spark: SparkSession, source: str, prefix: str = listings.VERSION_PREFIX
) -> DataFrame:
    """Return each bucket's newest prepared data version and whether both of its files exist."""
    return listings.get_latest_versions(
        read_table(spark, source, "store_objects"), prefix
    )


def resolve_data_versions(
    spark: SparkSession, source: str, bucket_suffix: str = listings.BUCKET_SUFFIX
) -> DataFrame:
    """Resolve the data versions requested by runs to files and check whether they still exist."""
    runs, objects = read_tables(spark, source, "tracking_runs", "store_objects")
    return listings.resolve_requested_versions(runs, objects, bucket_suffix)
