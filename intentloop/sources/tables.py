"""Batch and streaming readers for a source's input tables.

A source is a directory. Each table is either stored as `<name>.parquet` (a file or a directory) or
derived from raw files as described in `intentloop.sources.raw`.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop import files, schemas
from intentloop.functions.records import true_label
from intentloop.operators.examples import labelled
from intentloop.operators.sizing import ensure_parallelism
from intentloop.sources.formats import create_empty_df, read_data_file
from intentloop.sources.raw import RawFiles
from intentloop.sources.tracking import Tracker

logger = logging.getLogger(__name__)

# Split larger payload backlogs into micro-batches so that a failure does not lose all progress.
_BYTES_PER_BATCH = 1 << 40


def read_table(
    spark: SparkSession, source: str, name: str, optional: bool = False
) -> DataFrame:
    """Read a table with its declared schema. A missing table raises, or is empty if `optional`.

    Date-partitioned logs also have a `dt` column, which can be used for partition pruning.
    """
    path = f"{source}/{name}.parquet"
    if files.exists(spark, path):
        return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(path)
    if (derived := RawFiles(spark, source).table(name)) is not None:
        return derived
    tracker = Tracker(spark, source)
    tracking_tables = {
        "tracking_runs": tracker.runs,
        "model_versions": tracker.versions,
    }
    if name in tracking_tables and not tracker.runs.is_new():
        return tracking_tables[name].read()
    if not optional:
        raise FileNotFoundError(f"{source} has no table {name}")
    logger.warning("%s has no table %s; going on without it", source, name)
    return create_empty_df(spark, schemas.TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read several tables, all of which must exist."""
    return [read_table(spark, source, name) for name in names]


def read_golden_split(spark: SparkSession, source: str, split: str) -> DataFrame:
    """Read the labelled rows of one split of the golden dataset."""
    return labelled(read_table(spark, source, "golden_texts"), split).drop("split")


def read_drift_reference(
    spark: SparkSession, source: str, path: str | None = None
) -> DataFrame:
    """Read the drift baseline: CSV or Parquet at `path`, or by default the golden train split."""
    if path:
        return read_data_file(spark, path)
    return read_table(spark, source, "golden_texts").filter(F.col("split") == "train")


def list_capture_endpoints(spark: SparkSession, source: str) -> DataFrame:
    """Return each `endpoint_name` with captured traffic, without reading the payloads."""
    if not files.exists(spark, f"{source}/capture_lines.parquet"):
        return RawFiles(spark, source).endpoints()
    return read_table(spark, source, "capture_lines").select("endpoint_name").distinct()


def read_log_and_corrections(spark: SparkSession, source: str) -> list[DataFrame]:
    """Read the feedback inputs: the inference log and the corrections."""
    return read_tables(spark, source, "inference_log", "corrections")


def read_optional_feedback(spark: SparkSession, source: str) -> list[DataFrame]:
    """Read the inference log and the corrections, treating a missing table as empty.

    Raises if the corrections have no label column. With the declared schema they would be read
    as unlabelled rows, and the training set would silently lose all of its feedback.
    """
    if files.has_data(spark, path := f"{source}/corrections.parquet"):
        true_label(spark.read.parquet(path))
    return [
        read_table(spark, source, name, True)
        for name in ("inference_log", "corrections")
    ]


def stream_table(
    spark: SparkSession, source: str, name: str, **options: object
) -> DataFrame:
    """Stream a table's existing and new files with its declared schema."""
    path = f"{source}/{name}.parquet"
    if not files.exists(spark, path):
        if (raw_stream := RawFiles(spark, source, options).table(name)) is None:
            raise FileNotFoundError(f"{source} has no table {name}")
        return raw_stream
    if files.is_file(spark, path):
        # The file source rejects a single file path but accepts a glob matching only that file.
        path = f"{source}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
        .options(**options)
        .parquet(path)
    )


def stream_payloads(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Stream rows that are expensive to parse, repartitioning if needed to use all cores."""
    payloads = stream_table(spark, source, name, maxBytesPerTrigger=_BYTES_PER_BATCH)
    return ensure_parallelism(payloads, read_table(spark, source, name))


def get_or_bootstrap_tracker(spark: SparkSession, source: str, store: str) -> Tracker:
    """Return the store's tracker, seeding a new one from the source's runs and model registry."""
    tracker = Tracker(spark, store)
    for table, name in (
        (tracker.runs, "tracking_runs"),
        (tracker.versions, "model_versions"),
    ):
        if table.is_new():
            table.write(read_table(spark, source, name, optional=True))
    return tracker
