"""Input tables derived from the raw files that services and streaming jobs write to a store.

data/raw/historical/{train,test}.csv          golden_texts
data/raw/labels.json                          intent_labels
data/raw/logs/{inference,corrections}/**      landing_lines, inference_log, corrections
data/journals/*                               inference_log, corrections
data/captured/<endpoint>/**                   capture_lines
data/console/**/<job>                         console_lines
data/**                                       store_objects
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop import files, schemas
from intentloop.functions.times import utc_date
from intentloop.operators import landing
from intentloop.operators.listings import CAPTURE_FOLDER
from intentloop.sources import journal
from intentloop.sources.formats import create_df, create_empty_df, read_label_list
from intentloop.sources.golden import GOLDEN_FOLDER, read_golden

LABEL_LIST_PATH = "data/raw/labels.json"
CONSOLE_FOLDER = "data/console"

# Source paths per table (at least one must exist), and the tables that support streaming reads.
_TABLE_PATHS = {
    "golden_texts": [GOLDEN_FOLDER],
    "intent_labels": [LABEL_LIST_PATH],
    "landing_lines": [landing.LOGS_FOLDER],
    "inference_log": [landing.LOGS_FOLDER, journal.JOURNALS_FOLDER],
    "corrections": [landing.LOGS_FOLDER, journal.JOURNALS_FOLDER],
    "capture_lines": [CAPTURE_FOLDER],
    "console_lines": [CONSOLE_FOLDER],
    "store_objects": ["data"],
}
_STREAMABLE_TABLES = ("inference_log", "corrections", "capture_lines")
_LINES_SCHEMA = (
    "line_id bigint, object_uri string, modified_at timestamp, raw_line string"
)


class RawFiles:
    """Reads a store's raw files in batch mode, or as a stream if `stream_options` is given.

    A stream cannot start on a missing directory, so streaming reads create their directories.
    """

    def __init__(
        self, spark: SparkSession, store: str, stream_options: dict | None = None
    ):
        self.spark = spark
        self.store = store
        self.stream_options = stream_options

    def table(self, name: str) -> DataFrame | None:
        """Return the named table, or None if it cannot be derived from the store's files."""
        if self.stream_options is not None and name not in _STREAMABLE_TABLES:
            return None
        paths = [f"{self.store}/{path}" for path in _TABLE_PATHS.get(name, ())]
        if any(files.exists(self.spark, path) for path in paths):
            return getattr(self, f"_{name}")()
        return None

    def parsed_log(self, kind: str) -> DataFrame:
        """Parse the 'inference' or 'corrections' log, recording validation errors in `problem`."""
        lines = self._landing_lines(kind)
        if kind == "inference":
            return landing.flag_missing_fields(
                landing.parse_inference(lines), "logged_at", "model_name"
            )
        # Streaming jobs need the timestamp; batch training sets do not.
        required = ["ingested_at"] if lines.isStreaming else []
        return landing.flag_missing_fields(landing.parse_corrections(lines), *required)

    def endpoints(self) -> DataFrame:
        """Return the endpoints with a capture directory, without listing or reading its files."""
        folders = files.matching(self.spark, f"{self.store}/{CAPTURE_FOLDER}/[!_.]*")
        names = [{"endpoint_name": path.rpartition("/")[2]} for path in folders]
        return create_df(self.spark, names, "endpoint_name string")

    def _lines(self, subdir: str) -> DataFrame:
        """Read text lines recursively from a directory. Filters on `modified_at` prune files."""
        folder = f"{self.store}/{subdir}"
        if self.stream_options is not None:
            files.make_directory(self.spark, folder)
            reader = self.spark.readStream.options(**self.stream_options)
            line_id = F.lit(None)
        elif files.exists(self.spark, folder):
            reader = self.spark.read
            line_id = F.monotonically_increasing_id()
        else:
            return create_empty_df(self.spark, _LINES_SCHEMA)
        return reader.text(folder, recursiveFileLookup=True).select(
            line_id.cast("bigint").alias("line_id"),
            F.col("_metadata.file_path").alias("object_uri"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("value").alias("raw_line"),
        )

    def _journal(self, name: str, schema: str) -> DataFrame:
        log = journal.Journal(self.spark, self.store, name)
        if self.stream_options is None:
            return log.read(schema)
        return log.follow(schema, **self.stream_options)

    def _golden_texts(self) -> DataFrame:
        return read_golden(self.spark, self.store)

    def _intent_labels(self) -> DataFrame:
        return read_label_list(self.spark, f"{self.store}/{LABEL_LIST_PATH}")

    def _landing_lines(self, kind: str = "") -> DataFrame:
        lines = self._lines(f"{landing.LOGS_FOLDER}/{kind}")
        path = F.concat(
            F.lit(f"{landing.LOGS_FOLDER}/"), _relative_path(landing.LOGS_FOLDER)
        )
        return lines.select("line_id", path.alias("file_path"), "raw_line")

    def _inference_log(self) -> DataFrame:
        log = landing.filter_valid_records(self.parsed_log("inference"))
        log = log.withColumn("dt", utc_date("logged_at"))
        for name in (journal.PREDICTIONS, journal.SCORED_TICKETS):
            log = log.unionByName(
                self._journal(name, f"{schemas.PREDICTION_SCHEMA}, dt date")
            )
        return log.withColumn("flushed_at", F.col("logged_at"))

    def _corrections(self) -> DataFrame:
        parsed = self.parsed_log("corrections")
        valid = landing.filter_valid_records(parsed).withColumnRenamed(
            "true_category", "category"
        )
        unlabelled = parsed.filter(F.col("problem") == "no_true_category")
        if not parsed.isStreaming and valid.isEmpty() and not unlabelled.isEmpty():
            raise ValueError(
                "the corrections have neither corrected_category nor category"
            )
        journal_df = self._journal(
            journal.CORRECTIONS, schemas.TABLE_SCHEMAS["corrections"]
        )
        return journal_df.unionByName(valid, allowMissingColumns=True)

    def _capture_lines(self) -> DataFrame:
        folder = F.substring_index(_relative_path(CAPTURE_FOLDER), "/", 1)
        endpoint = F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))
        return self._lines(CAPTURE_FOLDER).withColumn("endpoint_name", endpoint)

    def _console_lines(self) -> DataFrame:
        job = F.substring_index("object_uri", "/", -1).alias("job_name")
        return self._lines(CONSOLE_FOLDER).select("line_id", job, "raw_line")

    def _store_objects(self) -> DataFrame:
        listing = self.spark.read.load(
            f"{self.store}/data", "binaryFile", recursiveFileLookup=True
        )
        return listing.select(
            F.regexp_replace("path", "^s3[an]:", "s3:").alias("object_uri"),
            F.col("modificationTime").alias("modified_at"),
            F.col("length").alias("size_bytes"),
        )


def _relative_path(folder: str) -> Column:
    return F.substring_index("object_uri", f"/{folder}/", -1)
