"""Count a tick once, however often producers stored its message, without remembering messages for ever."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickflow.operators.decode import classify_messages
from tickflow.operators.flatten import flat_ticks
from tickflow.operators.windows import windowed
from tickflow.streaming.ingest import CLASSIFIED_SCHEMA
from tickflow.streaming.runs import run, started_with, state_partition_count, state_partitions

#: Messages stored longer than this after their event time never count.
TOO_LATE = "48 hours"
#: How far a message may come behind the latest arrival time seen, as when one topic partition lags.
ARRIVAL_LAG = "24 hours"

DIGEST_SCHEMA = T.StructType([*CLASSIFIED_SCHEMA.fields, T.StructField("digest", T.StringType())])


def start_digest_landing(spark: SparkSession, messages: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Decode a topic once into a classified table whose rows also hold a ``digest`` of their message's bytes."""
    classified = classify_messages(messages.withColumn("digest", F.sha2("value", 256)), "digest")
    rows = flat_ticks(classified, "partition", "offset", "reason", "value", "arrival_time", "digest")
    rows = rows.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).select(*DIGEST_SCHEMA.fieldNames())
    return run(rows.writeStream.format("parquet").option("checkpointLocation", checkpoint), path=path)


def in_time(rows: DataFrame) -> DataFrame:
    """The valid ticks that were stored early enough, with the ``deadline`` until which a copy of them counts."""
    ticks = rows.filter(F.col("reason").isNull() & F.col("event_time").isNotNull())
    return ticks.withColumn("deadline", F.col("event_time") + F.expr(f"interval {TOO_LATE}")).filter("arrival_time <= deadline")


def start_first_copies(spark: SparkSession, rows: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Write the first copy of every tick that is in time.

    Copies have the same digest and so the same deadline. State is kept by both, and Spark drops it
    when its clock passes the deadline. The clock is the lower of two watermarks: that of the deadlines
    and that of the arrival times. So a tick stamped in the far future cannot move it on too early.
    """
    clocked = in_time(rows.withWatermark("arrival_time", ARRIVAL_LAG)).withWatermark("deadline", "0 seconds")
    first = clocked.dropDuplicates(["digest", "deadline"]).select("symbol", "event_time", "volume")
    writer = first.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    # Spark takes a second watermark only in queries that are limited to one stateful operator.
    one_operator = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
    with state_partitions(spark, state_partition_count(spark)), started_with(spark, one_operator):
        query = writer.trigger(availableNow=True).start(path)
    query.awaitTermination()
    return query


def once_only_volume(rows: DataFrame, first_copies: DataFrame) -> DataFrame:
    """Per symbol and 10-minute window: all messages in time, different ticks and their volume."""
    every = in_time(rows).select("symbol", "event_time", F.lit(0.0).alias("volume"), F.lit(1).alias("message"), F.lit(0).alias("tick"))
    once = first_copies.select("symbol", "event_time", "volume", F.lit(0).alias("message"), F.lit(1).alias("tick"))
    sums = {"messages": F.sum("message"), "tick_count": F.sum("tick"), "total_volume": F.sum("volume")}
    return windowed(every.unionByName(once), sums)
