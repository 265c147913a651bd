"""Streaming jobs that consume a store's own JSON Lines logs: landing files and intake journals."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop.functions.times import utc_date
from intentloop.operators.landing import LOG_KINDS
from intentloop.parallel import run_concurrently
from intentloop.sources.raw import RawFiles
from intentloop.streaming.matching import get_feedback_table, stream_feedback_join
from intentloop.streaming.monitoring import stream_daily_traffic
from intentloop.streaming.runner import run


def follow_logs(
    spark: SparkSession, store: str, until: Callable[[], bool] | None = None
) -> DataFrame:
    """Process a store's logs and return traffic metrics and example counts per model and day.

    The quarantine, daily metrics and feedback join jobs run concurrently with separate checkpoints.
    """
    jobs = [stream_daily_traffic, stream_feedback_join, stream_quarantine]
    traffic, *_ = run_concurrently(
        spark, lambda job: job(spark, store, store, until=until), jobs
    )
    examples = get_feedback_table(spark, store).read()
    counts = examples.groupBy("model_name", utc_date("logged_at").alias("dt")).agg(
        F.count("*").alias("n_examples"),
        F.count_if("is_misclassified").alias("n_misclassified"),
    )
    daily_traffic = traffic.select(
        "model_name",
        "dt",
        F.col("n").alias("n_requests"),
        "text_length_mean",
        "unknown_ratio",
    )
    return daily_traffic.join(counts, ["model_name", "dt"], "left").fillna(
        0, counts.columns[2:]
    )


def stream_quarantine(
    spark: SparkSession,
    source: str,
    store: str,
    until: Callable[[], bool] | None = None,
) -> DataFrame:
    """Quarantine the invalid log lines that other jobs skip, with the reason, and return them."""
    inference, corrections = (
        RawFiles(spark, source, {})
        .parsed_log(kind)
        .select("file_path", "raw_line", "problem")
        for kind in LOG_KINDS
    )
    invalid_lines = inference.union(corrections).dropna()
    path = f"{store}/data/quarantine"
    writer = invalid_lines.writeStream.format("parquet").option("path", path)
    run(spark, writer, store, "quarantine", until)
    return spark.read.schema(invalid_lines.schema).parquet(path)
