"""Market reports over a folder holding the tick tables: on the message topic as streams, on tick tables as batch jobs.

The streaming jobs follow the rules of ``tickflow.plans.streams``: with the same
``run_folder`` a further call resumes. Each decodes the topic once into
``run_folder/classified``, where rejected messages lie with their reason, and keeps small
aggregates per symbol and window, of which the report is made when it is read. No tick is
dropped for lateness, so the reports do not depend on how the topic was split into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import history, market
from tickflow.plans.streams import WINDOW_KEYS, land_topic, topic_stream
from tickflow.schema import MESSAGE_SCHEMA
from tickflow.session import new_run_folder
from tickflow.sources.tables import read_landed_ticks, read_messages, read_table, read_ticks, spread
from tickflow.streaming import once
from tickflow.streaming.analysis import start_updates
from tickflow.streaming.ingest import read_classified, valid_ticks
from tickflow.streaming.runs import state_partition_count
from tickflow.streaming.silence import SilenceLog
from tickflow.streaming.sinks import UpdateLog, latest_per_key


def _topic_aggregate(
    spark: SparkSession, folder: str, run_folder: str, aggregate: Callable[[DataFrame], DataFrame], sink: UpdateLog | None = None
) -> DataFrame:
    """The latest state of an aggregate, kept as a stream, over the classified rows of the tick topic."""
    classified = land_topic(spark, topic_stream(spark, folder), run_folder)
    results = aggregate(read_classified(spark, classified))
    log = f"{run_folder}/updates"
    start_updates(spark, results, log, f"{run_folder}/checkpoint", partitions=state_partition_count(spark), sink=sink)
    return latest_per_key(spark, log, results.schema, WINDOW_KEYS)


def price_candles_job(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Open, high, low and close price with volume per symbol and 10-minute event-time window, from the tick topic."""
    run_folder = run_folder or new_run_folder(spark, "price_candles_job")
    return _topic_aggregate(spark, folder, run_folder, lambda rows: market.price_candles(valid_ticks(rows)))


def trading_sessions_job(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Each symbol's trading sessions, ended by 10 minutes without a tick, from the tick topic."""
    run_folder = run_folder or new_run_folder(spark, "trading_sessions_job")
    return market.sessions(_topic_aggregate(spark, folder, run_folder, lambda rows: market.window_spans(valid_ticks(rows))))


def silent_symbol_alerts(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Every time a symbol on the tick topic sent nothing for 10 minutes, and when it resumed.

    While the stream runs, each micro-batch adds its new alerts to ``run_folder/alerts``.
    """
    run_folder = run_folder or new_run_folder(spark, "silent_symbol_alerts")
    sink = SilenceLog(f"{run_folder}/updates", f"{run_folder}/alerts")

    def arrivals(rows: DataFrame) -> DataFrame:
        # Messages that are no tick of a symbol still show how late it is.
        symbol = F.when(F.col("reason").isNull(), F.col("symbol"))
        return market.window_spans(rows.withColumn("symbol", symbol), "arrival_time").drop("tick_count", "sum_close", "total_volume")

    spans = _topic_aggregate(spark, folder, run_folder, arrivals, sink)
    return market.silences(spans, F.lit(spans.agg(F.max("last")).first()[0]))


def once_only_volume_job(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Volume per symbol and 10-minute event-time window, with messages that producers stored again counted once."""
    run_folder = run_folder or new_run_folder(spark, "once_only_volume_job")
    landed, first = f"{run_folder}/classified", f"{run_folder}/first"
    once.start_digest_landing(spark, topic_stream(spark, folder), landed, f"{run_folder}/checkpoint-landing")
    rows = spark.readStream.schema(once.DIGEST_SCHEMA).parquet(landed)
    once.start_first_copies(spark, rows, first, f"{run_folder}/checkpoint-first")
    copies = spark.readStream.schema("symbol string, event_time timestamp, volume double").parquet(first)
    results = once.once_only_volume(rows, copies)
    log = f"{run_folder}/updates"
    start_updates(spark, results, log, f"{run_folder}/checkpoint", partitions=state_partition_count(spark))
    latest = latest_per_key(spark, log, results.schema, WINDOW_KEYS)
    repeated = (F.col("messages") - F.col("tick_count")).alias("repeated_count")
    return latest.select(*WINDOW_KEYS, "tick_count", repeated, "total_volume")


def merged_tick_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every tick of both topics and the landed files once, with its number of copies by each way.

    The history is written as a table, and what is no tick is set aside beside it, with the reason.
    """
    run_folder = new_run_folder(spark, "merged_tick_history")
    arrays = read_table(spark, folder, "tick_array_messages", MESSAGE_SCHEMA)
    received = history.received_ticks(spread(read_messages(spark, folder)), spread(arrays), read_landed_ticks(spark, folder))
    received.write.parquet(f"{run_folder}/received")
    received = spark.read.schema(received.schema).parquet(f"{run_folder}/received")
    received.filter("reason is not null").select("source", "reason", "value").write.parquet(f"{run_folder}/rejects")
    history.merge_ticks(received).write.parquet(f"{run_folder}/history")
    return spark.read.parquet(f"{run_folder}/history")


def daily_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten symbols that gained most and the ten that lost most on each day."""
    return market.daily_top_movers(read_ticks(spark, folder))


def feed_price_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the closes of each feed lie from what the other feeds last reported."""
    return market.feed_price_differences(read_table(spark, folder, "feed_ticks"))


def active_symbol_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many different symbols traded per day, week and month, from stored summaries of the days."""
    summaries = f"{new_run_folder(spark, 'active_symbol_counts')}/days"
    market.daily_activity(read_ticks(spark, folder)).write.parquet(summaries)
    return market.active_symbol_counts(spark.read.parquet(summaries))


def moving_average_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """The moments at which a symbol's 10-minute moving average crosses its one-hour moving average."""
    return market.moving_average_crossings(read_ticks(spark, folder))


def filled_price_series(spark: SparkSession, folder: str) -> DataFrame:
    """One close per symbol and 10-minute window of each day, without gaps."""
    return market.filled_price_series(read_ticks(spark, folder))
