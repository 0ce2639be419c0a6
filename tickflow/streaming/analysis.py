"""Analyses as streaming queries.

Update mode without a watermark keeps every window open, so a late tick
revises its window and the last update per window equals the batch result,
however the stream is split into micro-batches. Append mode with a
watermark emits each window once, when it closes, and drops ticks that
arrive after that.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.analyses import Analysis, event_time_volume, resolve_analysis
from tickflow.operators.decode import classify_array_messages, classify_messages
from tickflow.streaming.ingest import valid_message_ticks
from tickflow.streaming.runs import finish, start, state_partitions
from tickflow.streaming.sinks import BATCH_ID, ResultsTable, UpdateLog, ensure_table, with_batch_id

DEFAULT_WATERMARK = "1 minute"

log = logging.getLogger(__name__)


def event_time_coverage(ticks: DataFrame) -> dict[str, int]:
    """How many ticks a landed table holds, and how many of them have no event time, so that no window takes them."""
    counts = ticks.agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(F.col("event_time").isNull()).alias("ticks_without_event_time"),
    )
    return counts.first().asDict()


def message_ticks(messages: DataFrame, arrays: bool = False) -> DataFrame:
    """Valid flat ticks of a message stream, with ``arrival_time`` from the record timestamp."""
    classified = classify_array_messages(messages) if arrays else classify_messages(messages)
    return valid_message_ticks(classified, arrays)


def analysis_results(ticks: DataFrame, analysis: Analysis, time_col: str = "event_time") -> DataFrame:
    """window_start, window_end, symbol, the analysis value and its report line."""
    return analysis.with_line(analysis.compute(ticks, time_col))


def volume_updates(ticks: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Total absolute volume per symbol and 2-minute window."""
    return event_time_volume(ticks, time_col)


def start_updates(
    spark: SparkSession,
    results: DataFrame,
    log_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    print_rows: int = 0,
    query_name: str | None = None,
    wait: bool = True,
    partitions: int | None = None,
    sink: UpdateLog | None = None,
):
    """Run an aggregate in update mode, logging the changed rows of every batch.

    With ``wait=False`` the started query is returned at once. ``partitions``
    sets the state-store partition count of a new checkpoint (default: the
    session's shuffle partitions). ``sink`` may be a log that does more than write.
    """
    ensure_table(spark, log_path, with_batch_id(results.schema), [BATCH_ID])
    writer = (
        results.writeStream.outputMode("update")
        .foreachBatch(sink or UpdateLog(log_path, print_rows))
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    with state_partitions(spark, partitions):
        query = start(writer, trigger)
    return finish(query, trigger) if wait else query


def start_upserts(
    spark: SparkSession,
    results: DataFrame,
    table: ResultsTable,
    checkpoint: str,
    trigger: dict | None = None,
    partitions: int | None = None,
):
    """Run an aggregate in update mode, merging each batch's changed windows into a results table."""
    table.create(spark)
    writer = (
        results.writeStream.outputMode("update").foreachBatch(table).option("checkpointLocation", checkpoint)
    )
    with state_partitions(spark, partitions):
        query = start(writer, trigger)
    return finish(query, trigger)


def start_closed_windows(
    spark: SparkSession,
    results: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    print_rows: int = 0,
    partitions: int | None = None,
):
    """Run a watermarked aggregate in append mode: each window is written once, when it closes."""
    ensure_table(spark, table_path, with_batch_id(results.schema), [BATCH_ID])
    writer = (
        results.writeStream.outputMode("append")
        .foreachBatch(UpdateLog(table_path, print_rows))
        .option("checkpointLocation", checkpoint)
    )
    with state_partitions(spark, partitions):
        query = start(writer, trigger)
    return finish(query, trigger)


def watermarked(ticks: DataFrame, time_col: str = "event_time", delay: str = DEFAULT_WATERMARK) -> DataFrame:
    """Ticks with an event-time watermark: windows close ``delay`` after the latest time seen."""
    return ticks.withWatermark(time_col, delay)


def start_stream_report(
    spark: SparkSession,
    ticks: DataFrame,
    analysis_name: str,
    table_path: str,
    checkpoint: str,
    time_col: str = "event_time",
    watermark: str = DEFAULT_WATERMARK,
    print_rows: int = 10,
    trigger: dict | None = None,
    partitions: int | None = None,
):
    """Run an analysis chosen by name continuously, reporting each window once it closes.

    ``ticks`` is a streaming DataFrame of flat ticks (for a topic, the valid
    ticks of its landing table, or ``message_ticks`` of the raw stream). The
    name is checked before the query starts. Windows are closed by a
    ``watermark`` on ``time_col``; each closed window is appended to
    ``table_path`` and its first ``print_rows`` report lines are printed. A
    trigger such as ``{"processingTime": "5 minutes"}`` keeps it running.
    """
    analysis = resolve_analysis(analysis_name)
    results = analysis_results(watermarked(ticks, time_col, watermark), analysis, time_col)
    return start_closed_windows(spark, results, table_path, checkpoint, trigger, print_rows, partitions)
