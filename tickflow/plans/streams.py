"""Streaming jobs over a folder holding the tick tables.

The topics and landed files are read as file streams of the folder (the
table's file name selects the input), with declared schemas. Each job runs its
queries until the available input is processed and returns the resulting table
as a lazy DataFrame.

Checkpoints and output tables go to ``run_folder``, which every executor has to
reach. A job that is called again with the same one resumes: it reads only what
has arrived since and adds it to its results. Without one, the job starts
afresh in a new folder under the session's shared ``spark.checkpoint.dir``,
as do the jobs that replay a table in parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.operators.analyses import GAIN_LOSS, SMA, VOLUME, Analysis, resolve_analysis
from tickflow.operators.decode import message_text
from tickflow.operators.flatten import landed_rejects_and_ticks, project_volume
from tickflow.plans.backfill import read_report_lines, report_lines_by_date, write_report_lines
from tickflow.schema import MESSAGE_SCHEMA
from tickflow.session import new_run_folder, stable_folder
from tickflow.sources.streams import (
    read_landed_message_stream,
    read_landed_tick_stream,
    read_tick_stream,
)
from tickflow.sources.tables import read_messages, read_table, read_ticks, spread_stream
from tickflow.streaming import analysis as streams
from tickflow.streaming.ingest import (
    ARRAY_TICK_SCHEMA,
    LANDED_TICK_SCHEMA,
    MESSAGE_TICK_SCHEMA,
    OUTCOME_SCHEMA,
    read_classified,
    start_classified_landing,
    start_landed_ingest,
    start_message_ingest,
    start_quarantine,
    valid_ticks,
)
from tickflow.streaming.replay import deliveries
from tickflow.streaming.runs import CONTINUOUS, finish, run, state_partition_count, stop_cleanly
from tickflow.streaming.sinks import BATCH_ID, ResultsTable, SlideReports, ensure_table, latest_per_key, read_batches, with_batch_id

WINDOW_KEYS = ("window_start", "window_end", "symbol")

MESSAGE_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)


def _latest_report(spark: SparkSession, log: str, schema: T.StructType, analysis: Analysis) -> DataFrame:
    """The last value per window and symbol of an analysis log, with its report line."""
    numbers = T.StructType([field for field in schema.fields if field.name != "line"])
    return analysis.with_line(latest_per_key(spark, log, numbers, WINDOW_KEYS)).select(*schema.fieldNames())


def topic_stream(spark: SparkSession, folder: str, table: str = "tick_messages") -> DataFrame:
    """The topic's landed records as a stream, spread over the cores if its file is under-split."""
    stream = read_landed_message_stream(spark, folder, table)
    return spread_stream(stream, read_table(spark, folder, table, MESSAGE_SCHEMA))


def read_message_stream(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Every record of the tick topic with key and value as text, read as a stream from the start."""
    run_folder = run_folder or new_run_folder(spark, "read_message_stream")
    records = read_landed_message_stream(spark, folder, "tick_messages")
    writer = message_text(records).writeStream.format("parquet").option(
        "checkpointLocation", f"{run_folder}/checkpoint"
    )
    run(writer, path=f"{run_folder}/records")
    return spark.read.schema(MESSAGE_TEXT_SCHEMA).parquet(f"{run_folder}/records")


def ingest_tick_messages(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """The tick topic landed as a flat tick table keyed by partition and offset."""
    run_folder = run_folder or new_run_folder(spark, "ingest_tick_messages")
    ticks = f"{run_folder}/ticks"
    start_message_ingest(spark, topic_stream(spark, folder), ticks, f"{run_folder}/quarantine", f"{run_folder}/checkpoint")
    return read_batches(spark, ticks, MESSAGE_TICK_SCHEMA)


def ingest_array_messages(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """The array topic landed as a flat tick table, one row per valid element."""
    run_folder = run_folder or new_run_folder(spark, "ingest_array_messages")
    ticks = f"{run_folder}/ticks"
    start_message_ingest(
        spark,
        topic_stream(spark, folder, "tick_array_messages"),
        ticks,
        f"{run_folder}/quarantine",
        f"{run_folder}/checkpoint",
        arrays=True,
    )
    return read_batches(spark, ticks, ARRAY_TICK_SCHEMA)


def landed_ticks_to_flat(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Landed nested tick files flattened into a flat tick table, rejects set aside."""
    run_folder = run_folder or new_run_folder(spark, "landed_ticks_to_flat")
    ticks = f"{run_folder}/ticks"
    landed = read_landed_tick_stream(spark, folder, "landed_ticks")
    start_landed_ingest(spark, landed, ticks, f"{run_folder}/rejects", f"{run_folder}/checkpoint")
    return read_batches(spark, ticks, LANDED_TICK_SCHEMA)


def landed_sma_report(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Moving average with report lines over landed tick files read as a stream."""
    run_folder = run_folder or new_run_folder(spark, "landed_sma_report")
    landed = read_landed_tick_stream(spark, folder, "landed_ticks")
    start_landed_ingest(spark, landed, None, f"{run_folder}/rejects", f"{run_folder}/checkpoint-rejects")
    ticks, _ = landed_rejects_and_ticks(landed)
    results = streams.analysis_results(ticks, SMA)
    log = f"{run_folder}/updates"
    streams.start_updates(spark, results, log, f"{run_folder}/checkpoint", partitions=state_partition_count(spark))
    return _latest_report(spark, log, results.schema, SMA)


def land_topic(spark: SparkSession, messages: DataFrame, run_folder: str, arrays: bool = False) -> str:
    """Decode the topic once into the run's classified table; return its path."""
    path = f"{run_folder}/classified"
    start_classified_landing(spark, messages, path, f"{run_folder}/checkpoint-landing", arrays)
    return path


def _message_analysis(
    spark: SparkSession,
    folder: str,
    job: str,
    analysis: Analysis,
    time_col: str,
    table: str = "tick_messages",
    run_folder: str | None = None,
) -> DataFrame:
    """Land the topic decoded once, then run the analysis over the landed ticks as a stream.

    Over arrival time, the lines of each slide are also written to the run's ``reports`` once its window has ended.
    """
    arrays = table != "tick_messages"
    run_folder = run_folder or new_run_folder(spark, job)
    classified = land_topic(spark, topic_stream(spark, folder, table), run_folder, arrays)
    ticks = valid_ticks(read_classified(spark, classified, arrays))
    results = streams.analysis_results(ticks, analysis, time_col)
    log = f"{run_folder}/updates"
    sink = None
    if time_col == "arrival_time":
        sink = SlideReports(log, f"{run_folder}/reports", results.schema, WINDOW_KEYS)
        ensure_table(spark, sink.reports, with_batch_id(results.schema), [BATCH_ID])
    streams.start_updates(spark, results, log, f"{run_folder}/checkpoint", partitions=state_partition_count(spark), sink=sink)
    if time_col == "event_time":
        # Counted on the landed table, so that restarts and long runs miss nothing.
        coverage = streams.event_time_coverage(valid_ticks(read_classified(spark, classified, arrays, stream=False)))
        streams.log.warning("%s: %d of %d ticks have no event time", job, coverage["ticks_without_event_time"], coverage["ticks"])
    return _latest_report(spark, log, results.schema, analysis)


def sma_arrival_report(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Mean close per symbol over 10-minute arrival-time windows every 5 minutes, with report lines."""
    return _message_analysis(spark, folder, "sma_arrival_report", SMA, "arrival_time", run_folder=run_folder)


def gain_loss_arrival_report(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Mean close minus open per symbol over sliding arrival-time windows, with report lines."""
    return _message_analysis(spark, folder, "gain_loss_arrival_report", GAIN_LOSS, "arrival_time", run_folder=run_folder)


def volume_arrival_report(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Total absolute volume per symbol over disjoint 10-minute arrival-time windows, with report lines."""
    return _message_analysis(spark, folder, "volume_arrival_report", VOLUME, "arrival_time", run_folder=run_folder)


def sma_stream_report(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Mean close per symbol over sliding event-time windows, from the tick topic."""
    return _message_analysis(spark, folder, "sma_stream_report", SMA, "event_time", run_folder=run_folder)


def gain_loss_stream_report(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Mean close minus open per symbol over sliding event-time windows, from the tick topic."""
    return _message_analysis(spark, folder, "gain_loss_stream_report", GAIN_LOSS, "event_time", run_folder=run_folder)


def volume_stream_report(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Total absolute volume per symbol over disjoint event-time windows, from the tick topic."""
    return _message_analysis(spark, folder, "volume_stream_report", VOLUME, "event_time", run_folder=run_folder)


def array_volume_arrival_report(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Volume per symbol over 10-minute arrival-time windows, from the array topic."""
    return _message_analysis(
        spark, folder, "array_volume_arrival_report", VOLUME, "arrival_time", "tick_array_messages", run_folder
    )


def event_time_volume_job(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Total absolute volume per symbol and 2-minute event-time window, as updates from the tick topic."""
    run_folder = run_folder or new_run_folder(spark, "event_time_volume_job")
    classified = land_topic(spark, topic_stream(spark, folder), run_folder)
    results = streams.volume_updates(valid_ticks(read_classified(spark, classified)))
    log = f"{run_folder}/updates"
    streams.start_updates(spark, results, log, f"{run_folder}/checkpoint", partitions=state_partition_count(spark))
    return latest_per_key(spark, log, results.schema, WINDOW_KEYS)


def volume_updates_restart(spark: SparkSession, folder: str, parts: int = 2) -> DataFrame:
    """The event-time volume stream run in ``parts`` runs sharing one checkpoint.

    The topic is replayed into an input folder in arrival order; after each
    part lands the query is started from the checkpoint, processes the new
    files only and stops cleanly.
    """
    run_folder = new_run_folder(spark, "volume_updates_restart")
    inbox = f"{run_folder}/inbox"
    log = f"{run_folder}/updates"
    schema = None
    table = read_messages(spark, folder)
    for _ in deliveries(table, "timestamp", inbox, parts):
        classified = land_topic(spark, spread_stream(read_landed_message_stream(spark, inbox), table), run_folder)
        results = streams.volume_updates(valid_ticks(read_classified(spark, classified)))
        schema = results.schema
        query = streams.start_updates(
            spark, results, log, f"{run_folder}/checkpoint", CONTINUOUS, partitions=state_partition_count(spark)
        )
        stop_cleanly(query)
    return latest_per_key(spark, log, schema, WINDOW_KEYS)


def volume_results_upsert(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """A results table of 2-minute volume per symbol, kept current by upserting each batch's changes."""
    run_folder = run_folder or new_run_folder(spark, "volume_results_upsert")
    classified = land_topic(spark, topic_stream(spark, folder), run_folder)
    results = streams.volume_updates(valid_ticks(read_classified(spark, classified)))
    table = ResultsTable(f"{run_folder}/results", results.schema)
    streams.start_upserts(spark, results, table, f"{run_folder}/checkpoint", partitions=state_partition_count(spark))
    return table.read(spark)


def checkpointed_updates(spark: SparkSession, folder: str, watermark: str | None = None, run_folder: str | None = None) -> DataFrame:
    """Changed 2-minute volume windows of the tick table read as a stream; the final state per window.

    Without a watermark no window is ever closed, so a late tick always
    revises its window. With one (for example ``"1 hour"``), state of windows
    older than the watermark is dropped and later ticks for them are ignored.
    """
    run_folder = run_folder or new_run_folder(spark, "checkpointed_updates")
    ticks = project_volume(read_tick_stream(spark, folder, "ticks"))
    if watermark is not None:
        ticks = streams.watermarked(ticks, delay=watermark)
    results = streams.volume_updates(ticks)
    log = f"{run_folder}/updates"
    streams.start_updates(spark, results, log, f"{run_folder}/checkpoint", partitions=state_partition_count(spark))
    return latest_per_key(spark, log, results.schema, WINDOW_KEYS)


def replay_event_time_volume(spark: SparkSession, folder: str, parts: int = 3) -> DataFrame:
    """Replay the tick table as a file stream in arrival order; the final 2-minute volume per window."""
    run_folder = new_run_folder(spark, "replay_event_time_volume")
    inbox = f"{run_folder}/inbox"
    log = f"{run_folder}/updates"
    schema = None
    for _ in deliveries(read_ticks(spark, folder), "arrival_time", inbox, parts):
        results = streams.volume_updates(read_tick_stream(spark, inbox))
        schema = results.schema
        streams.start_updates(spark, results, log, f"{run_folder}/checkpoint", partitions=state_partition_count(spark))
    return latest_per_key(spark, log, schema, WINDOW_KEYS)


def three_analysis_streams(spark: SparkSession, folder: str, parts: int = 2) -> DataFrame:
    """Moving average, gain/loss and volume as three streaming queries with their own checkpoints.

    The topic is decoded once by a landing query; the three analyses read
    the landed ticks as streams, side by side. The topic is replayed in
    ``parts`` parts, and after each part every query is restarted from its
    own checkpoint.
    """
    run_folder = new_run_folder(spark, "three_analysis_streams")
    inbox = f"{run_folder}/inbox"
    analyses = (SMA, GAIN_LOSS, VOLUME)
    schemas = {}
    table = read_messages(spark, folder)
    for _ in deliveries(table, "timestamp", inbox, parts):
        classified = land_topic(spark, spread_stream(read_landed_message_stream(spark, inbox), table), run_folder)
        running = []
        for analysis in analyses:
            results = streams.analysis_results(valid_ticks(read_classified(spark, classified)), analysis)
            schemas[analysis.name] = results.schema
            running.append(
                streams.start_updates(
                    spark,
                    results,
                    f"{run_folder}/{analysis.name}/updates",
                    f"{run_folder}/{analysis.name}/checkpoint",
                    wait=False,
                    partitions=state_partition_count(spark),
                )
            )
        for query in running:
            finish(query)
    stacked = None
    for analysis in analyses:
        latest = _latest_report(spark, f"{run_folder}/{analysis.name}/updates", schemas[analysis.name], analysis)
        rows = latest.select(
            F.lit(analysis.name).alias("analysis"),
            "window_start",
            "window_end",
            "symbol",
            F.col(analysis.value_col).alias("value"),
            "line",
        )
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked


def stream_report(spark: SparkSession, folder: str, analysis: str = "simpleMovingAverage", run_folder: str | None = None) -> DataFrame:
    """A named analysis over the tick table read as a stream, in append mode with a 1-minute watermark.

    Each window is written (and its first lines printed) once, when the
    watermark passes its end; ticks later than that are dropped.
    """
    chosen = resolve_analysis(analysis)
    run_folder = run_folder or new_run_folder(spark, "stream_report")
    ticks = read_tick_stream(spark, folder, "ticks")
    table = f"{run_folder}/closed"
    streams.start_stream_report(
        spark, ticks, chosen.name, table, f"{run_folder}/checkpoint", partitions=state_partition_count(spark)
    )
    return read_batches(spark, table, streams.analysis_results(ticks, chosen).schema)


def watermarked_volume_append(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """2-minute event-time volume in append mode with a 1-minute watermark: closed windows only."""
    run_folder = run_folder or new_run_folder(spark, "watermarked_volume_append")
    ticks = streams.watermarked(project_volume(read_tick_stream(spark, folder, "ticks")))
    results = streams.volume_updates(ticks)
    table = f"{run_folder}/closed"
    streams.start_closed_windows(spark, results, table, f"{run_folder}/checkpoint", partitions=state_partition_count(spark))
    return read_batches(spark, table, results.schema)


def backfill_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines of the three analyses over the tick history, in a folder partitioned by window date.

    The folder is fixed for a given input folder, so a re-run replaces the
    dates it writes instead of adding to them.
    """
    path = stable_folder(spark, "backfill_report_lines", folder)
    write_report_lines(report_lines_by_date(read_ticks(spark, folder)), path)
    return read_report_lines(spark, path)


def stream_outcome_counts(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Decode outcomes of the tick topic accumulated by a streaming validation query.

    The quarantine query records each micro-batch's outcome counts; summed
    over the run they give messages per outcome (valid, valid without event
    time, and each reject reason), every outcome present.
    """
    run_folder = run_folder or new_run_folder(spark, "stream_outcome_counts")
    outcomes = f"{run_folder}/outcomes"
    start_quarantine(
        spark, topic_stream(spark, folder), f"{run_folder}/quarantine", f"{run_folder}/checkpoint", outcomes_path=outcomes
    )
    return (
        read_batches(spark, outcomes, OUTCOME_SCHEMA)
        .groupBy("outcome")
        .agg(F.sum("messages").cast("long").alias("messages"))
    )
