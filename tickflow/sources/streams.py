"""Streaming sources: Kafka topics and folders of landed files.

Every stream is read with a declared schema. A folder source picks up new
files as they land; ``table`` narrows it to one table of the folder and
``max_files_per_trigger`` or else ``BATCH_BYTES`` bounds each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickflow.schema import MESSAGE_SCHEMA, NESTED_TICK_SCHEMA, TICK_SCHEMA
from tickflow.sources.tables import table_path

#: How many bytes of files a micro-batch reads, unless a number of files is given.
BATCH_BYTES = 64 << 30


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    group_id: str | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for one topic.

    Offsets are tracked in the query checkpoint, so no deserializer, offset
    reset or auto-commit settings are passed; ``group_id`` only names the
    consumer group for broker-side quotas and monitoring. ``min_partitions``
    splits large Kafka partitions into more Spark tasks, so decoding uses
    every core even when the topic has fewer partitions than the cluster.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger is not None:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if group_id is not None:
        options["kafka.group.id"] = group_id
    if min_partitions is not None:
        options["minPartitions"] = str(min_partitions)
    return options


def read_kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str, **options) -> DataFrame:
    """Subscribe to a Kafka topic (needs the spark-sql-kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic, **options)).load()


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    table: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A folder of Parquet files, or one table of it, as a stream with a declared schema.

    A table is a Parquet file or a folder of part files named ``<table>.parquet``;
    one that does not exist is an error rather than an empty stream.
    """
    reader = spark.readStream.schema(schema)
    if table is not None:
        spark.read.schema(schema).parquet(table_path(folder, table))
        # A stream takes no single file, but a pattern that matches one.
        folder = table_path(folder, f"{{{table}}}")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(folder)


def read_landed_message_stream(spark: SparkSession, folder: str, table: str | None = None, **options) -> DataFrame:
    """Kafka records landed as Parquet files, read as a stream of the same shape."""
    return read_folder_stream(spark, folder, MESSAGE_SCHEMA, table, **options)


def read_landed_tick_stream(spark: SparkSession, folder: str, table: str | None = None, **options) -> DataFrame:
    """Nested tick records landed as Parquet files, as a stream."""
    return read_folder_stream(spark, folder, NESTED_TICK_SCHEMA, table, **options)


def read_tick_stream(spark: SparkSession, folder: str, table: str | None = None, **options) -> DataFrame:
    """Flat tick files as a stream."""
    return read_folder_stream(spark, folder, TICK_SCHEMA, table, **options)
