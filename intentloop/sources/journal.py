"""Append-only JSON Lines logs written by streaming jobs."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from intentloop import files
from intentloop.sources.formats import JSON_OPTIONS, create_empty_df

JOURNALS_FOLDER = "data/journals"
PREDICTIONS = "predictions"
SCORED_TICKETS = "scored_tickets"
CORRECTIONS = "corrections"


class Journal:
    """A JSON Lines log partitioned by `status` (accepted or rejected) and date.

    Both statuses share one file sink, so the input is read once and rows are written exactly once.
    """

    def __init__(self, spark: SparkSession, store: str, name: str):
        self.spark = spark
        self.path = f"{store}/{JOURNALS_FOLDER}/{name}"

    def writer(self, df: DataFrame, date: Column) -> DataStreamWriter:
        """Build a stream writer that marks rows with a non-null `reason` as rejected."""
        status = F.when(F.isnull("reason"), "accepted").otherwise("rejected")
        writer = df.withColumns({"status": status, "dt": date}).writeStream.format(
            "json"
        )
        return writer.options(path=self.path, **JSON_OPTIONS).partitionBy(
            "status", "dt"
        )

    def read(self, schema: str, status: str = "accepted") -> DataFrame:
        """Read the rows with the given status, selecting the columns in `schema`."""
        if not files.has_data(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        return self._opened(self.spark.read, schema, status)

    def follow(self, schema: str, **options: object) -> DataFrame:
        """Stream existing and new accepted rows, creating the directory if it is missing."""
        files.make_directory(self.spark, self.path)
        return self._opened(
            self.spark.readStream.options(**options), schema, "accepted"
        )

    def _opened(
        self, reader: DataFrameReader | DataStreamReader, schema: str, status: str
    ):
        fields = StructType.fromDDL(schema)
        # Partition columns go last, in partition order, even when no partitions exist yet.
        read_schema = StructType([field for field in fields if field.name != "dt"])
        read_schema = read_schema.add("status", "string").add("dt", "date")
        df = reader.schema(read_schema).options(**JSON_OPTIONS).json(self.path)
        return df.filter(F.col("status") == status).select(*fields.names)
