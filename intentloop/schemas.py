"""Input table schemas and schema validation for caller-supplied DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

# Deduplication key: log rows that match on all of these columns are the same prediction.
PREDICTION_COLUMNS = [
    "request_id",
    "logged_at",
    "model_name",
    "model_version",
    "input_text",
    "predicted_category",
]

PREDICTION_SCHEMA = (
    "request_id string, logged_at timestamp, model_name string, model_version string, "
    "input_text string, predicted_category string"
)

TABLE_SCHEMAS = {
    "intent_labels": "category string",
    "golden_texts": "row_id bigint, split string, text string, category string",
    "inference_log": f"{PREDICTION_SCHEMA}, flushed_at timestamp",
    "corrections": (
        "request_id string, text string, category string, corrected_category string, "
        "model_version string, ingested_at timestamp"
    ),
    "correction_posts": "post_id bigint, received_at timestamp, body string",
    "predict_calls": (
        "call_id bigint, received_at timestamp, model_name string, header_id string, "
        "body string, response string"
    ),
    "landing_lines": "line_id bigint, file_path string, raw_line string",
    "capture_lines": (
        "line_id bigint, endpoint_name string, object_uri string, modified_at timestamp, "
        "raw_line string"
    ),
    "tracking_runs": (
        "run_id string, experiment string, run_name string, start_time timestamp, "
        "params map<string,string>, tags map<string,string>, metrics map<string,double>"
    ),
    "model_versions": (
        "model_name string, version bigint, run_id string, stage string, aliases array<string>, "
        "tags map<string,string>, created_at timestamp"
    ),
    "store_objects": "object_uri string, modified_at timestamp, size_bytes bigint",
    "console_lines": "line_id bigint, job_name string, raw_line string",
}


def validate_examples(examples: DataFrame) -> DataFrame:
    """Validate the schema of `examples` and return it unchanged.

    `text` and `category` are required. `sample_weight` must be numeric if present.
    """
    missing_cols = [
        name for name in ("text", "category") if name not in examples.columns
    ]
    if missing_cols:
        raise ValueError(
            f"labelled examples lack the column(s): {', '.join(missing_cols)}"
        )
    if "sample_weight" in examples.columns:
        weight_type = examples.schema["sample_weight"].dataType
        if not isinstance(weight_type, NumericType):
            raise ValueError(
                f"sample_weight must be numeric, not {weight_type.simpleString()}"
            )
    return examples
