"""Land raw topics and files as flat tick tables, with bad input quarantined.

Each micro-batch is classified once and persisted for the two writes it feeds:
valid ticks to the tick table, invalid input with a reason to the
quarantine table. Both writes replace their ``batch_id`` partition, and the
query checkpoint records which offsets or files each batch covered, so a
restarted job neither drops nor duplicates a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.operators.decode import classify_array_messages, classify_messages
from tickflow.operators.flatten import flat_ticks, landed_rejects_and_ticks
from tickflow.plans.quality import outcome_counts
from tickflow.schema import NESTED_TICK_SCHEMA, PRICE_FIELDS
from tickflow.sources.tables import spread
from tickflow.streaming.runs import run, start
from tickflow.streaming.sinks import BATCH_ID, ensure_table, with_batch_id, write_batch

_PRICES = [T.StructField(f, T.DoubleType()) for f in PRICE_FIELDS]

MESSAGE_TICK_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
    + [T.StructField("symbol", T.StringType()), T.StructField("event_time", T.TimestampType())]
    + _PRICES
    + [T.StructField("arrival_time", T.TimestampType())]
)
ARRAY_TICK_SCHEMA = T.StructType(
    MESSAGE_TICK_SCHEMA.fields[:2] + [T.StructField("element_index", T.IntegerType())] + MESSAGE_TICK_SCHEMA.fields[2:]
)
MESSAGE_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
ARRAY_REJECT_SCHEMA = T.StructType(
    MESSAGE_REJECT_SCHEMA.fields[:2] + [T.StructField("element_index", T.IntegerType())] + MESSAGE_REJECT_SCHEMA.fields[2:]
)
LANDED_TICK_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("event_time", T.TimestampType())] + _PRICES
)
LANDED_REJECT_SCHEMA = T.StructType(
    [T.StructField("reason", T.StringType())] + list(NESTED_TICK_SCHEMA.fields)
)
OUTCOME_SCHEMA = T.StructType([T.StructField("outcome", T.StringType()), T.StructField("messages", T.LongType())])


def _classify(batch: DataFrame, arrays: bool) -> DataFrame:
    batch = spread(batch)
    return classify_array_messages(batch) if arrays else classify_messages(batch)


def valid_message_ticks(classified: DataFrame, arrays: bool = False) -> DataFrame:
    """Flat ticks of the valid classified rows, keyed by partition and offset (and element)."""
    schema = ARRAY_TICK_SCHEMA if arrays else MESSAGE_TICK_SCHEMA
    keys = ("partition", "offset", "element_index") if arrays else ("partition", "offset")
    ticks = flat_ticks(classified.where(F.col("reason").isNull()), *keys, "arrival_time")
    return ticks.select(*schema.fieldNames())


def rejected_messages(classified: DataFrame, arrays: bool = False) -> DataFrame:
    """The rejected rows of classified input: key, reason and text."""
    schema = ARRAY_REJECT_SCHEMA if arrays else MESSAGE_REJECT_SCHEMA
    return classified.where(F.col("reason").isNotNull()).select(*schema.fieldNames())


class MessageIngest:
    """``foreachBatch`` sink landing valid ticks and quarantining the rest."""

    def __init__(self, ticks_path: str, quarantine_path: str, arrays: bool = False):
        self.ticks_path = ticks_path
        self.quarantine_path = quarantine_path
        self.arrays = arrays

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        classified = _classify(batch, self.arrays).persist()
        try:
            write_batch(valid_message_ticks(classified, self.arrays), self.ticks_path, batch_id)
            write_batch(rejected_messages(classified, self.arrays), self.quarantine_path, batch_id)
        finally:
            classified.unpersist()


class Quarantine:
    """``foreachBatch`` sink that only sets invalid messages aside.

    For one-object topics it also records each batch's decode outcome counts,
    among them the ticks that are valid but have no event time.
    """

    def __init__(self, quarantine_path: str, outcomes_path: str | None = None, arrays: bool = False):
        self.quarantine_path = quarantine_path
        self.outcomes_path = outcomes_path
        self.arrays = arrays

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        classified = _classify(batch, self.arrays).persist()
        try:
            write_batch(rejected_messages(classified, self.arrays), self.quarantine_path, batch_id)
            if self.outcomes_path is not None and not self.arrays:
                write_batch(outcome_counts(classified), self.outcomes_path, batch_id)
        finally:
            classified.unpersist()


class LandedIngest:
    """``foreachBatch`` sink flattening landed nested records, rejects set aside.

    Without ``ticks_path`` only the rejects are written (beside an analysis
    query that reads the same files).
    """

    def __init__(self, ticks_path: str | None, rejects_path: str):
        self.ticks_path = ticks_path
        self.rejects_path = rejects_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ticks, rejects = landed_rejects_and_ticks(batch)
            if self.ticks_path is not None:
                write_batch(ticks, self.ticks_path, batch_id)
            write_batch(rejects, self.rejects_path, batch_id)
        finally:
            batch.unpersist()


def _create(spark: SparkSession, path: str, schema: T.StructType) -> None:
    ensure_table(spark, path, with_batch_id(schema), [BATCH_ID])


def start_message_ingest(
    spark: SparkSession,
    messages: DataFrame,
    ticks_path: str,
    quarantine_path: str,
    checkpoint: str,
    arrays: bool = False,
    trigger: dict | None = None,
):
    """Run the ingest of a message stream into a tick table and a quarantine table."""
    _create(spark, ticks_path, ARRAY_TICK_SCHEMA if arrays else MESSAGE_TICK_SCHEMA)
    _create(spark, quarantine_path, ARRAY_REJECT_SCHEMA if arrays else MESSAGE_REJECT_SCHEMA)
    writer = (
        messages.writeStream.foreachBatch(MessageIngest(ticks_path, quarantine_path, arrays))
        .option("checkpointLocation", checkpoint)
    )
    return run(writer, trigger)


def start_quarantine(
    spark: SparkSession,
    messages: DataFrame,
    quarantine_path: str,
    checkpoint: str,
    outcomes_path: str | None = None,
    arrays: bool = False,
    trigger: dict | None = None,
    wait: bool = True,
):
    """Run a query that only quarantines invalid messages (beside an analysis query).

    With ``wait=False`` the started query is returned at once, so it can run
    alongside the analysis queries reading the same source.
    """
    _create(spark, quarantine_path, ARRAY_REJECT_SCHEMA if arrays else MESSAGE_REJECT_SCHEMA)
    if outcomes_path is not None:
        _create(spark, outcomes_path, OUTCOME_SCHEMA)
    writer = (
        messages.writeStream.foreachBatch(Quarantine(quarantine_path, outcomes_path, arrays))
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, trigger) if not wait else run(writer, trigger)


def start_landed_ingest(
    spark: SparkSession,
    landed: DataFrame,
    ticks_path: str | None,
    rejects_path: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Run the flattening of a landed-file stream into a flat tick table (or only its rejects)."""
    if ticks_path is not None:
        _create(spark, ticks_path, LANDED_TICK_SCHEMA)
    _create(spark, rejects_path, LANDED_REJECT_SCHEMA)
    writer = landed.writeStream.foreachBatch(LandedIngest(ticks_path, rejects_path)).option(
        "checkpointLocation", checkpoint
    )
    return run(writer, trigger)


CLASSIFIED_SCHEMA = T.StructType(
    MESSAGE_TICK_SCHEMA.fields[:2]
    + [T.StructField("reason", T.StringType()), T.StructField("value", T.StringType())]
    + MESSAGE_TICK_SCHEMA.fields[2:]
)
ARRAY_CLASSIFIED_SCHEMA = T.StructType(
    ARRAY_TICK_SCHEMA.fields[:3]
    + [T.StructField("reason", T.StringType()), T.StructField("value", T.StringType())]
    + ARRAY_TICK_SCHEMA.fields[3:]
)


def classified_rows(messages: DataFrame, arrays: bool = False) -> DataFrame:
    """Every message (or array element) once: flat tick fields, the reject reason, and
    the message text only where it was rejected."""
    classified = classify_array_messages(messages) if arrays else classify_messages(messages)
    schema = ARRAY_CLASSIFIED_SCHEMA if arrays else CLASSIFIED_SCHEMA
    keys = ("partition", "offset", "element_index") if arrays else ("partition", "offset")
    rows = flat_ticks(classified, *keys, "reason", "value", "arrival_time").withColumn(
        "value", F.when(F.col("reason").isNotNull(), F.col("value"))
    )
    return rows.select(*schema.fieldNames())


def start_classified_landing(
    spark: SparkSession,
    messages: DataFrame,
    path: str,
    checkpoint: str,
    arrays: bool = False,
    trigger: dict | None = None,
    wait: bool = True,
):
    """Decode a topic once into a classified table that other streams read.

    The table holds valid ticks (``reason`` null) and rejects (with reason
    and text) side by side. It is written by Spark's file sink, whose
    metadata log makes the output exactly-once: a stream reading the folder
    sees only committed files, each once, across retries and restarts.
    """
    writer = classified_rows(messages, arrays).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return run(writer, trigger, path) if wait else start(writer, trigger, path)


def read_classified(spark: SparkSession, path: str, arrays: bool = False, stream: bool = True) -> DataFrame:
    """The classified table as a stream (default) or as a table."""
    schema = ARRAY_CLASSIFIED_SCHEMA if arrays else CLASSIFIED_SCHEMA
    reader = spark.readStream if stream else spark.read
    return reader.schema(schema).parquet(path)


def valid_ticks(classified: DataFrame) -> DataFrame:
    """The valid ticks of a classified table, without the reason and text columns."""
    return classified.where(F.col("reason").isNull()).drop("reason", "value")


def quarantined(classified: DataFrame) -> DataFrame:
    """The rejects of a classified table with their reasons."""
    keys = [c for c in ("partition", "offset", "element_index") if c in classified.columns]
    return classified.where(F.col("reason").isNotNull()).select(*keys, "reason", "value")
