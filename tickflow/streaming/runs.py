"""How a streaming query is started, and how a finite run ends."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_PARTITIONS = "spark.tickflow.statePartitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Finite runs process everything available, in as many micro-batches as the
# source limits allow, then stop.
AVAILABLE_NOW = {"availableNow": True}
# Runs without an end start the next micro-batch as soon as there is new data.
CONTINUOUS = {"processingTime": "0 seconds"}


@contextmanager
def started_with(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Start queries inside this block with some session settings changed.

    A query copies the session's settings when it starts. They are therefore
    changed only around the start and restored right after.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def state_partitions(spark: SparkSession, partitions: int | None) -> AbstractContextManager[None]:
    """Start stateful queries inside this block with ``partitions`` state-store partitions.

    The first run of a query records the number in its checkpoint for good.
    ``None`` keeps the session's own shuffle partitions. State is kept in RocksDB, which
    outgrows memory, unless the session names another store.
    """
    settings = {} if partitions is None else {SHUFFLE_PARTITIONS: str(partitions)}
    if spark.conf.get(STATE_STORE, None) is None:
        settings[STATE_STORE] = ROCKSDB
    return started_with(spark, settings)


def state_partition_count(spark: SparkSession) -> int | None:
    """How many partitions the state of a new query gets.

    The session setting ``spark.tickflow.statePartitions``, or else the cluster's default
    parallelism. Set it where executors come and go, since few may be there at the start.
    """
    chosen = spark.conf.get(STATE_PARTITIONS, None)
    if chosen is not None:
        return int(chosen)
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return None


def start(writer: DataStreamWriter, trigger: dict | None = None, path: str | None = None) -> StreamingQuery:
    """Start a streaming query with ``trigger`` (default: process what is available, then stop)."""
    writer = writer.trigger(**(trigger or AVAILABLE_NOW))
    return writer.start(path) if path else writer.start()


def finish(query: StreamingQuery, trigger: dict | None = None) -> StreamingQuery:
    """Wait for a finite run to stop; a failed query raises here. Continuous runs are returned as they are."""
    if (trigger or AVAILABLE_NOW) == AVAILABLE_NOW:
        query.awaitTermination()
    return query


def run(writer: DataStreamWriter, trigger: dict | None = None, path: str | None = None) -> StreamingQuery:
    """Start a streaming query; with the default trigger, wait until it has caught up and stopped.

    With a continuous trigger (such as ``{"processingTime": "1 minute"}``)
    the running query is returned.
    """
    return finish(start(writer, trigger, path), trigger)


def stop_cleanly(query: StreamingQuery) -> None:
    """Let the query finish the data it has, then stop; offsets stay committed in its checkpoint."""
    query.processAllAvailable()
    query.stop()
