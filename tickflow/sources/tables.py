"""Tables stored as Parquet files named ``<table>.parquet`` in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickflow.schema import MESSAGE_SCHEMA, NESTED_TICK_SCHEMA, TICK_SCHEMA


def table_path(folder: str, table: str) -> str:
    """Where ``table`` is stored in ``folder``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str, schema: StructType | None = None) -> DataFrame:
    """A table of the folder, read with ``schema`` when one is given.

    Tick times are UTC, so the session is set to show and read them as such.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, table))


def read_ticks(spark: SparkSession, folder: str, table: str = "ticks") -> DataFrame:
    """The flat tick table."""
    return read_table(spark, folder, table, TICK_SCHEMA)


def read_messages(spark: SparkSession, folder: str, table: str = "tick_messages") -> DataFrame:
    """Kafka records landed as a table, in the shape of Spark's Kafka source."""
    return read_table(spark, folder, table, MESSAGE_SCHEMA)


def read_landed_ticks(spark: SparkSession, folder: str, table: str = "landed_ticks") -> DataFrame:
    """Nested tick records landed as files."""
    return read_table(spark, folder, table, NESTED_TICK_SCHEMA)


def _spread_width(table: DataFrame) -> int | None:
    """The core count when a scan of ``table`` yields fewer splits than that, else None."""
    try:
        cores = table.sparkSession.sparkContext.defaultParallelism
        splits = table.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) keep the scan's own splits.
        return None
    return cores if splits < cores else None


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every core when the scan yields fewer splits than the cluster has.

    A table stored as a few large row groups is read by as many tasks as it
    has row groups; CPU-heavy work after the scan (JSON decoding) would then
    run on a handful of cores. When the split count is already at least the
    default parallelism, as for any large table, the DataFrame is returned
    unchanged and no shuffle is added.
    """
    width = _spread_width(df)
    return df if width is None else df.repartition(width)


def spread_stream(stream: DataFrame, table: DataFrame) -> DataFrame:
    """``spread`` for a stream over the files of ``table``: judged on a static scan of the same files."""
    width = _spread_width(table)
    return stream if width is None else stream.repartition(width)
