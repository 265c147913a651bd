"""Parse JSON Lines log files from the landing zone.

The parsers keep every non-blank line and add a `problem` column, which is null for valid records
and otherwise holds the quarantine reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloop.functions.payloads import as_text, parse_object
from intentloop.functions.records import LABEL_COLUMNS, coalesce_unknown
from intentloop.functions.text import has_content, null_if_empty
from intentloop.functions.times import parse_iso
from intentloop.operators.rows import with_columns_evaluated_once
from intentloop.operators.sizing import ensure_parallelism

LOGS_FOLDER = "data/raw/logs"
LOG_KINDS = ("inference", "corrections")
LOG_EXTENSION = ".jsonl"

LINE_COLUMNS = ("line_id", "file_path", "raw_line", "problem")

_SERVED_FIELDS = ("model_name", "model_version", "input_text", "predicted_category")
_INFERENCE_FIELDS = ("request_id", "timestamp", *_SERVED_FIELDS)
_CORRECTION_FIELDS = (
    "request_id",
    "text",
    *LABEL_COLUMNS,
    "model_version",
    "ingested_at",
)


def parse_inference(lines: DataFrame) -> DataFrame:
    """Parse inference log lines into typed prediction records."""
    return _parse_log_lines(lines, "inference", _INFERENCE_FIELDS).select(
        _extract_field("request_id"),
        parse_iso(_extract_field("timestamp")).alias("logged_at"),
        *map(_extract_field, _SERVED_FIELDS),
        *LINE_COLUMNS,
    )


def parse_corrections(lines: DataFrame) -> DataFrame:
    """Parse correction log lines, coalescing the label fields into `true_category`."""
    parsed = _parse_log_lines(lines, "corrections", _CORRECTION_FIELDS).select(
        _extract_field("request_id"),
        _extract_field("text"),
        F.coalesce(*map(_extract_field, LABEL_COLUMNS)).alias("true_category"),
        coalesce_unknown(_extract_field("model_version")).alias("model_version"),
        parse_iso(_extract_field("ingested_at")).alias("ingested_at"),
        *LINE_COLUMNS,
    )
    return flag_missing_fields(parsed, "true_category")


def flag_missing_fields(parsed: DataFrame, *required_columns: str) -> DataFrame:
    """Set `problem` where any of `required_columns` is null, unless it is already set."""
    missing_field_errors = [
        F.when(F.isnull(name), f"no_{name}") for name in required_columns
    ]
    return parsed.withColumn("problem", F.coalesce("problem", *missing_field_errors))


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Keep the records whose `problem` is null and drop the line metadata columns."""
    return parsed.filter(F.isnull("problem")).drop(*LINE_COLUMNS)


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's path metadata, whether it is loaded, and its line counts by type."""
    is_record = parse_object(F.col("raw_line"), "request_id").isNotNull()
    per_file = ensure_parallelism(lines).groupBy("file_path")
    counts = per_file.agg(
        F.count("*").alias("n_lines"),
        F.sum(is_record.cast("int")).alias("record_lines"),
        F.sum((~has_content("raw_line")).cast("int")).alias("blank_lines"),
    )
    path = F.col("file_path")
    log_kind = F.regexp_extract(path, rf"\A{LOGS_FOLDER}/([^/]+)/", 1)
    folder_date = F.regexp_extract(
        path, rf"\A{LOGS_FOLDER}/[^/]+/(\d{{4}}-\d\d-\d\d)/", 1
    )
    return counts.select(
        "file_path",
        null_if_empty(log_kind).alias("log_kind"),
        folder_date.try_cast("date").alias("folder_date"),
        (log_kind.isin(*LOG_KINDS) & path.endswith(LOG_EXTENSION)).alias("is_read"),
        "n_lines",
        "record_lines",
        "blank_lines",
        (F.col("n_lines") - F.col("record_lines") - F.col("blank_lines")).alias(
            "bad_lines"
        ),
    )


def _parse_log_lines(
    lines: DataFrame, log_kind: str, fields: tuple[str, ...]
) -> DataFrame:
    log_lines = ensure_parallelism(
        lines.filter(_is_log_file(log_kind) & has_content("raw_line"))
    )
    parsed = with_columns_evaluated_once(
        log_lines, record=parse_object(F.col("raw_line"), *fields)
    )
    return parsed.withColumn("problem", F.when(F.isnull("record"), "not_an_object"))


def _extract_field(name: str) -> Column:
    return as_text(F.col("record")[name]).alias(name)


def _is_log_file(log_kind: str) -> Column:
    path = F.col("file_path")
    return path.startswith(f"{LOGS_FOLDER}/{log_kind}/") & path.endswith(LOG_EXTENSION)
