"""Reports from the console output of request clients and of untracked jobs."""

from pyspark.sql import DataFrame, SparkSession

from intentloop.operators import console
from intentloop.sources.tables import read_table


def parse_request_log(spark: SparkSession, source: str) -> DataFrame:
    """Parse each client request's outcome, latency, ID and predicted label."""
    return console.parse_requests(read_table(spark, source, "console_lines"))


def request_latency_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize successes, failures, labels and exact latency statistics per client session."""
    return console.session_summary(parse_request_log(spark, source))


def approx_latency_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate median and tail latency per predicted intent and across all sessions."""
    return console.latency_percentiles(parse_request_log(spark, source))


def extract_job_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Extract the final value of each metric that a job printed."""
    return console.final_metrics(read_table(spark, source, "console_lines"))
