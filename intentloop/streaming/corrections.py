"""Streaming jobs that incrementally update tables from corrections."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intentloop.functions.records import coalesce_unknown, true_label
from intentloop.functions.text import has_content
from intentloop.functions.times import utc_date
from intentloop.operators import feedback
from intentloop.operators.examples import labelled
from intentloop.operators.ordering import last_per_key
from intentloop.operators.sizing import estimate_size_bytes
from intentloop.scratch import create_scratch_dir, get_or_create_store
from intentloop.sources.batches import AppendTable, KeyedTable
from intentloop.sources.tables import read_table, stream_table
from intentloop.streaming.runner import run

_BYTES_PER_BUCKET = 32 << 20
_MODEL_VERSION_KEY = ["model_name", "model_version"]
_MODEL_VERSION_DAY_KEY = [*_MODEL_VERSION_KEY, "dt"]
_ACCURACY_SCHEMA = (
    "model_name string, model_version string, dt date, n_pairs bigint, n_correct bigint, "
    "accuracy double, running_accuracy double"
)


def stream_live_accuracy(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    until: Callable[[], bool] | None = None,
) -> DataFrame:
    """Update each model version's daily and running accuracy as corrections arrive.

    Corrections are joined to the stored inference log and attributed to their ingestion date.
    The log is read once per job start and aggregated into counts bucketed by a hash of the request
    ID, so each micro-batch reads only the buckets for its own IDs.
    """
    store = get_or_create_store(spark, store)
    report = KeyedTable(
        spark,
        f"{store}/monitoring/live_accuracy",
        _ACCURACY_SCHEMA,
        _MODEL_VERSION_DAY_KEY,
    )
    get_counts = cache(
        lambda: _PredictionCountsById(read_table(spark, source, "inference_log"))
    )

    def update_accuracy(batch_df: DataFrame, batch_id: int) -> None:
        votes = feedback.count_label_votes(batch_df).persist()
        try:
            pairs = feedback.join_counts(get_counts().of(votes), votes)
            report.write(
                _compute_accuracy_updates(report.read(before=batch_id), pairs), batch_id
            )
        finally:
            votes.unpersist()

    corrections = stream_table(spark, source, "corrections")
    labels = feedback.labels(
        corrections.withColumn("dt", utc_date("ingested_at")), ["dt"]
    )
    run(
        spark,
        labels.writeStream.foreachBatch(update_accuracy),
        store,
        "live_accuracy",
        until,
    )
    return report.read()


def stream_training_set_upsert(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    until: Callable[[], bool] | None = None,
) -> DataFrame:
    """Upsert corrections into a training set seeded from the golden dataset, and return it.

    Each text has one label, taken from its latest correction regardless of arrival order. Each
    micro-batch writes only its own texts rather than rebuilding the table.
    """
    store = get_or_create_store(spark, store)
    order_cols = ["updated_at", "category"]
    table = KeyedTable(
        spark,
        f"{store}/data/current_training_set",
        "text string, category string, source string, updated_at timestamp",
        key=["text"],
        order=order_cols,
    )
    if table.is_new():
        golden = labelled(read_table(spark, source, "golden_texts")).filter(
            has_content("text")
        )
        seed_df = last_per_key(
            golden.select("text", "category", "row_id"), ["text"], ["row_id"]
        )
        table.write(
            seed_df.select("text", "category", F.lit("golden").alias("source")), 0
        )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        table.write(last_per_key(batch_df, ["text"], order_cols), batch_id + 1)

    corrections = stream_table(spark, source, "corrections")
    changes = corrections.filter(has_content("text")).select(
        "text",
        true_label(corrections).alias("category"),
        F.lit("feedback").alias("source"),
        F.col("ingested_at").alias("updated_at"),
    )
    writer = labelled(changes).writeStream.foreachBatch(upsert)
    run(spark, writer, store, "current_training_set", until)
    return table.read()


class _PredictionCountsById:
    """Prediction counts per request ID, model version and category, bucketed by request ID."""

    def __init__(self, log: DataFrame):
        version = coalesce_unknown("model_version").alias("model_version")
        predictions = log.select(
            "request_id", "model_name", version, "predicted_category"
        )
        num_buckets = 1 + estimate_size_bytes(predictions) // _BYTES_PER_BUCKET
        self.bucket = F.pmod(F.hash("request_id"), F.lit(num_buckets))
        counts = (
            predictions.dropna(subset="request_id")
            .groupBy(*predictions.columns)
            .count()
        )
        counts = counts.withColumnRenamed("count", "n_requests").withColumn(
            "bucket", self.bucket
        )
        self.table = AppendTable(
            log.sparkSession,
            create_scratch_dir(log.sparkSession),
            counts.schema.toDDL(),
            filed_by=["bucket"],
            sorted_by=["request_id"],
        )
        self.table.add(counts)

    def of(self, ids: DataFrame) -> DataFrame:
        """Read the counts from the buckets that may contain a `request_id` in `ids`."""
        return self.table.read(only=ids.select(self.bucket).distinct().collect()).drop(
            "bucket"
        )


def _compute_accuracy_updates(report: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Recompute each model version's report rows for the days in `new_pairs` and all later days."""
    increments = new_pairs.select(
        *_MODEL_VERSION_DAY_KEY,
        "n_pairs",
        (F.col("n_pairs") * feedback.is_correct().cast("int")).alias("n_correct"),
        F.lit(True).alias("changed"),
    )
    n_pairs = F.sum("n_pairs")
    n_correct = F.sum("n_correct")
    changed = F.max("changed")
    daily_counts = (
        report.unionByName(increments, allowMissingColumns=True)
        .groupBy(*_MODEL_VERSION_DAY_KEY)
        .agg(
            n_pairs.alias("n_pairs"),
            n_correct.alias("n_correct"),
            changed.alias("changed"),
        )
    )
    running_window = Window.partitionBy(*_MODEL_VERSION_KEY).orderBy("dt")
    derived_cols = {
        "accuracy": F.col("n_correct") / F.col("n_pairs"),
        "running_accuracy": n_correct.over(running_window)
        / n_pairs.over(running_window),
        "changed": changed.over(running_window),
    }
    return daily_counts.withColumns(derived_cols).filter("changed").drop("changed")
