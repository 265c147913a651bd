"""Run a streaming query from its checkpoint, either on available data or continuously."""

import logging
import threading
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from intentloop.session import configured

logger = logging.getLogger(__name__)

FLUSH_INTERVAL = "60 seconds"

# Spark configuration for queries whose state may not fit in the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = threading.Lock()


def run(
    spark: SparkSession,
    writer: DataStreamWriter,
    store: str,
    name: str,
    until: Callable[[], bool] | None,
    settings: dict[str, str] | None = None,
) -> None:
    """Process all data that arrived since the named query's last checkpoint in the store.

    If `until` is given, the query first runs with a one-minute trigger until `until()` returns
    true. Data that arrived after the last micro-batch is written before returning.
    `settings` apply only to this query, which copies the session configuration when it starts.
    """

    def start_query(**trigger_options: object) -> StreamingQuery:
        with _QUERY_START_LOCK, configured(spark, settings or {}):
            return writer.trigger(**trigger_options).start(
                checkpointLocation=f"{store}/checkpoints/{name}"
            )

    if until:
        query = start_query(processingTime=FLUSH_INTERVAL)
        try:
            while not until() and not query.awaitTermination(1):
                logger.debug("%s: %s", name, query.status["message"])
        finally:
            query.stop()
    start_query(availableNow=True).awaitTermination()
