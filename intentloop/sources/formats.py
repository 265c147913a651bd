"""File readers and writers, with format options that preserve values on a round trip."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Spark's default format would truncate timestamps to milliseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

# Quotes are escaped by doubling them, and no other character is special inside quotes.
_QUOTED_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# An explicit line separator prevents carriage returns inside values from being normalized.
CSV_OPTIONS = {
    **JSON_OPTIONS,
    **_QUOTED_CSV_OPTIONS,
    "lineSep": "\n",
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Multiline CSV is not splittable, so each file is read by a single task.
    "maxRecordsPerFile": "500000",
}


def create_df(spark: SparkSession, records: Sequence[dict], schema: str) -> DataFrame:
    """Create a DataFrame from a few records, such as a single run. Missing fields are null."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_df(spark, [], schema)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV with a header."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by `write_csv`. Nulls and empty strings are both read as null."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def read_data_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV or Parquet dataset from any producer, inferring the format from its extension."""
    extension = path.rstrip("/").rpartition(".")[2].lower()
    if extension == "csv":
        return spark.read.options(**_QUOTED_CSV_OPTIONS).csv(path)
    if extension in ("parquet", "pq"):
        return spark.read.parquet(path)
    raise ValueError(f"{path} is neither .csv, .parquet nor .pq")


def read_label_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a file containing a JSON array of labels into a `category` column."""
    labels = F.from_json("value", "array<string>", {"mode": "FAILFAST"})
    return spark.read.text(path, wholetext=True).select(
        F.explode(labels).alias("category")
    )
