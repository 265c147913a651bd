"""Query an object store listing for data versions and capture files."""

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloop.functions.names import file_safe, uri_bucket, uri_key
from intentloop.functions.records import run_data_version
from intentloop.functions.text import null_if_empty
from intentloop.operators.ordering import with_row_number

VERSION_PREFIX = "intent-prep-"
PROCESSED_FOLDER = "data/processed"
CAPTURE_FOLDER = "data/captured"

# An experiment's data bucket is named after the experiment, plus this suffix.
BUCKET_SUFFIX = ".example"


def get_latest_versions(objects: DataFrame, prefix: str = VERSION_PREFIX) -> DataFrame:
    """Return each bucket's latest version by folder name, and whether both split files exist."""
    pattern = rf"(?s)\A{PROCESSED_FOLDER}/runs/({re.escape(prefix)}[^/]*)/(.*)"
    relative_path = F.regexp_extract("object_key", pattern, 2)
    versions = (
        _with_bucket_and_key(objects)
        .filter(F.col("object_key").rlike(pattern))
        .groupBy(
            "bucket", F.regexp_extract("object_key", pattern, 1).alias("data_version")
        )
        .agg(
            (
                F.max(relative_path == "train.parquet")
                & F.max(relative_path == "test.parquet")
            ).alias("is_complete")
        )
    )
    latest_versions = versions.groupBy("bucket").agg(
        F.count("*").alias("n_versions"),
        F.max("data_version").alias("data_version"),
        F.max_by("is_complete", "data_version").alias("is_complete"),
    )
    uris = [_split_uri(F.col("bucket"), split) for split in ("train", "test")]
    return latest_versions.select(
        "bucket", "n_versions", "data_version", *uris, "is_complete"
    )


def resolve_requested_versions(
    runs: DataFrame, objects: DataFrame, bucket_suffix: str = BUCKET_SUFFIX
) -> DataFrame:
    """Resolve file URIs, and sizes if listed, for each experiment and data version runs requested."""
    version = F.coalesce(null_if_empty(run_data_version()), F.lit("latest"))
    bucket = F.concat("experiment", F.lit(bucket_suffix))
    requested = (
        runs.groupBy("experiment", version.alias("data_version"))
        .agg(F.count("*").alias("n_runs"))
        .select("*", _split_uri(bucket, "train"), _split_uri(bucket, "test"))
    )
    requested_with_sizes = requested
    for split in ("train", "test"):
        file_sizes = objects.select("object_uri", "size_bytes").toDF(
            f"{split}_uri", f"{split}_bytes"
        )
        requested_with_sizes = requested_with_sizes.join(
            file_sizes, f"{split}_uri", "left"
        )
    is_available = F.col("train_bytes").isNotNull() & F.col("test_bytes").isNotNull()
    return requested_with_sizes.select(
        *requested.columns,
        "train_bytes",
        "test_bytes",
        is_available.alias("is_available"),
    )


def list_capture_files_since(objects: DataFrame, cutoff: datetime) -> DataFrame:
    """List all capture files modified since `cutoff`, numbered per bucket, oldest first."""
    recent_files = (
        _with_bucket_and_key(objects.filter(F.col("modified_at") >= cutoff))
        .filter(F.col("object_key").startswith(f"{CAPTURE_FOLDER}/"))
        .select("bucket", "object_key", "modified_at")
    )
    safe_name = file_safe(F.substring_index("object_key", "/", -1))
    numbered_files = with_row_number(
        recent_files, ["bucket"], ["modified_at", "object_key"], "file_no"
    )
    return numbered_files.withColumn("safe_name", safe_name)


def _with_bucket_and_key(objects: DataFrame) -> DataFrame:
    return objects.withColumns(
        {"bucket": uri_bucket("object_uri"), "object_key": uri_key("object_uri")}
    )


def _split_uri(bucket: Column, split: str) -> Column:
    version = F.col("data_version")
    relative_path = F.when(
        version == "latest", f"latest/{split}_latest.parquet"
    ).otherwise(F.concat(F.lit("runs/"), version, F.lit(f"/{split}.parquet")))
    uri = F.concat(
        F.lit("s3://"), bucket, F.lit(f"/{PROCESSED_FOLDER}/"), relative_path
    )
    return uri.alias(f"{split}_uri")
