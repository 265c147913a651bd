"""Validation of service calls and posts, and upserts of posted corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop.operators import feedback, requests
from intentloop.scratch import get_or_create_store
from intentloop.sources.batches import KeyedTable
from intentloop.sources.tables import read_table


def failed_predict_calls(spark: SparkSession, source: str) -> DataFrame:
    """Return prediction calls with an invalid request or response, and the failure reason."""
    calls = requests.validate_calls(read_table(spark, source, "predict_calls"))
    failed = calls.filter(F.col("reason").isNotNull())
    return failed.select("call_id", "model_name", "reason", "detail")


def validate_correction_posts(spark: SparkSession, source: str) -> DataFrame:
    """Return the validation status and ingested item count of each posted correction batch."""
    posts = requests.validate_posts(read_table(spark, source, "correction_posts"))
    ingested_count = F.when(
        F.col("status") == "accepted", F.col("item_count")
    ).otherwise(0)
    return posts.select(
        "post_id",
        "status",
        "item_count",
        "bad_items",
        ingested_count.alias("ingested_count"),
    )


def upsert_posted_corrections(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Upsert accepted posts into the table of current labels per request, and return the table.

    A new table is initialized from the stored corrections. A post replaces only a strictly older
    label, so the upsert is idempotent. `action` records the last operation on each row.
    """
    table = KeyedTable(
        spark,
        f"{get_or_create_store(spark, store)}/data/current_labels",
        "request_id string, true_category string, labelled_at timestamp, action string",
        ["request_id"],
    )
    if table.is_new():
        corrections = read_table(spark, source, "corrections", optional=True)
        table.write(
            _get_current_labels(corrections).withColumn("action", F.lit("kept"))
        )

    items = requests.explode_post_items(read_table(spark, source, "correction_posts"))
    existing = table.read().select(
        "request_id", F.col("labelled_at").alias("stored_at")
    )
    is_new = F.isnull("stored_at")
    table.write(
        _get_current_labels(items.filter(F.isnull("reason")))
        .join(existing, "request_id", "left")
        .filter(is_new | (F.col("labelled_at") > F.col("stored_at")))
        .withColumn("action", F.when(is_new, "inserted").otherwise("updated"))
        .drop("stored_at")
    )
    return table.read()


def _get_current_labels(corrections: DataFrame) -> DataFrame:
    return feedback.get_latest_labels(corrections).withColumnRenamed(
        "ingested_at", "labelled_at"
    )
