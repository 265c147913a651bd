"""Ingestion of landed JSON Lines files into typed tables, and inference log maintenance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop import schemas
from intentloop.files import unique_name
from intentloop.functions.text import text_length
from intentloop.functions.times import timestamp_literal, utc_date
from intentloop.operators import landing
from intentloop.scratch import materialize, get_or_create_store
from intentloop.settings import resolve_run_time
from intentloop.sources.dated import DatePartitionedTable
from intentloop.sources.tables import read_table


def load_inference_logs(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Recursively load all landed inference files as typed rows; quarantine malformed lines."""
    lines = read_table(spark, source, "landing_lines", optional=True)
    return _write_records_and_quarantine(
        landing.parse_inference(lines), get_or_create_store(spark, store), "inference"
    )


def load_correction_logs(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Load all landed correction files as typed rows; quarantine malformed and unlabelled lines."""
    lines = read_table(spark, source, "landing_lines", optional=True)
    return _write_records_and_quarantine(
        landing.parse_corrections(lines),
        get_or_create_store(spark, store),
        "corrections",
    )


def audit_log_files(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each landed file is loaded, and its valid, blank and malformed line counts."""
    return landing.audit_files(read_table(spark, source, "landing_lines"))


def merge_landed_logs(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Insert new landed predictions into the stored log; return row counts per date and model.

    An empty store is initialized from the source's inference log. The merge is idempotent and
    leaves partitions without new records untouched.
    """
    store = get_or_create_store(spark, store)
    log = get_inference_log_table(spark, store)
    if log.is_empty():
        before = _with_partition_date(
            read_table(spark, source, "inference_log", optional=True)
        )
        log.replace_dates(before)
    else:
        # This is a snapshot: a DataFrame keeps its initial file listing and a merge only adds files.
        before = log.read()
    parsed = landing.parse_inference(
        read_table(spark, source, "landing_lines", optional=True)
    )
    incoming = _write_records_and_quarantine(
        landing.flag_missing_fields(parsed, "logged_at", "model_name"),
        store,
        "inference",
    )
    log.insert_missing(
        _with_partition_date(incoming),
        "logged_at",
        flushed_at=timestamp_literal(resolve_run_time(run_time)),
    )

    rows_before = F.count_if(~F.col("is_after"))
    rows_after = F.count_if("is_after")
    return (
        before.withColumn("is_after", F.lit(False))
        .unionByName(log.read().withColumn("is_after", F.lit(True)))
        .groupBy("dt", "model_name")
        .agg(
            rows_before.alias("rows_before"),
            (rows_after - rows_before).alias("rows_inserted"),
            rows_after.alias("rows_after"),
        )
    )


def compact_inference_log(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compact the log into a few large files per request date and summarize each partition.

    Stored rows that are missing from the source, such as merged records, are included.
    """
    log = get_inference_log_table(spark, get_or_create_store(spark, store))
    df = _with_partition_date(read_table(spark, source, "inference_log"))
    if not log.is_empty():
        df = df.union(materialize(log.read().select(*df.columns).exceptAll(df)))
    log.replace_dates(df)
    by_date = log.read().groupBy("dt")
    return by_date.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("flushed_at").alias("source_batches"),
        F.count_if(utc_date("flushed_at") != F.col("dt")).alias("moved_rows"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
        F.sum(text_length("input_text")).alias("text_chars"),
    )


def get_inference_log_table(spark: SparkSession, store: str) -> DatePartitionedTable:
    """Return the store's inference log table, partitioned by request date.

    Other jobs read it from `<store>/tables`.
    """
    schema = f"{schemas.TABLE_SCHEMAS['inference_log']}, dt date"
    return DatePartitionedTable(spark, f"{store}/tables/inference_log.parquet", schema)


def _with_partition_date(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("dt", utc_date("logged_at"))


def _write_records_and_quarantine(
    parsed: DataFrame, store: str, log_type: str
) -> DataFrame:
    """Write valid and quarantined rows to a per-load directory in one pass; return valid rows."""
    path = f"{store}/data/loaded/{log_type}/load={unique_name()}"
    is_quarantined = F.col("problem").isNotNull()
    with_status = parsed.withColumns(
        {
            "raw_line": F.when(is_quarantined, F.col("raw_line")),
            "status": F.when(is_quarantined, "quarantined").otherwise("loaded"),
        }
    )
    with_status.write.partitionBy("status").parquet(path)
    written = parsed.sparkSession.read.schema(with_status.schema).parquet(path)
    return written.filter(F.col("status") == "loaded").drop(
        "status", *landing.LINE_COLUMNS
    )
