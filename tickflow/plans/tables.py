"""Batch jobs over a folder holding the tick tables.

Each job takes a SparkSession and the folder, reads whole tables with
declared schemas and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import analyses, decode, flatten, report, windows
from tickflow.plans import quality
from tickflow.sources.tables import read_landed_ticks, read_messages, read_table, read_ticks, spread
from tickflow.schema import MESSAGE_SCHEMA
from tickflow.session import new_run_folder


def _set_aside(spark: SparkSession, classified: DataFrame, job: str, run_folder: str | None, *keys: str) -> DataFrame:
    """Write classified messages once, valid ones apart from rejects with their reason, and return the valid ones."""
    path = f"{run_folder or new_run_folder(spark, job)}/decoded"
    rows = classified.withColumn("rejected", F.col("reason").isNotNull()).withColumn("value", F.when(F.col("rejected"), F.col("value")))
    rows = rows.select(*keys, "symbol", "timestamp", "price_data", "reason", "value", "rejected")
    rows.write.mode("overwrite").partitionBy("rejected").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).filter("not rejected").drop("reason", "value", "rejected")


def decode_ticks(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Valid tick messages decoded into nested rows keyed by partition and offset.

    The others are set aside in ``run_folder/decoded/rejected=true``, with the reason and their text.
    """
    classified = decode.classify_messages(spread(read_messages(spark, folder)))
    return _set_aside(spark, classified, "decode_ticks", run_folder, "partition", "offset")


def reject_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every undecodable tick message with the first reason that applies, from a new quarantine table."""
    quarantine = f"{new_run_folder(spark, 'reject_bad_messages')}/quarantine"
    decode.decode_ticks(spread(read_messages(spark, folder))).rejects.write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def strict_decode_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded ticks that fail the job at the first invalid message."""
    return decode.strict_decode_ticks(spread(read_messages(spark, folder)))


def decode_tick_arrays(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """One nested tick row per valid object element of the array topic; the rest is set aside as by ``decode_ticks``."""
    classified = decode.classify_array_messages(spread(read_table(spark, folder, "tick_array_messages", MESSAGE_SCHEMA)))
    return _set_aside(spark, classified, "decode_tick_arrays", run_folder, "partition", "offset", "element_index")


def decode_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tick messages decode, decode without event time, or fail for each reason."""
    return quality.outcome_counts(decode.classify_messages(spread(read_messages(spark, folder))))


def flatten_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Landed nested ticks with the price fields lifted to columns."""
    return flatten.flatten_ticks(read_landed_ticks(spark, folder))


def normalize_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The tick table with absolute volumes."""
    return flatten.normalize_volume(read_ticks(spark, folder))


def assign_event_time(spark: SparkSession, folder: str, counts: Observation | None = None) -> DataFrame:
    """Landed ticks with event_time parsed from their timestamp text.

    After an action on the result, ``counts.get`` has the number of ``rows`` and of those with ``null_event_time``.
    """
    return flatten.assign_event_time_counted(read_landed_ticks(spark, folder).select("symbol", "timestamp"), counts or Observation())


def project_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks narrowed to symbol, absolute volume and event time."""
    return flatten.project_volume(read_ticks(spark, folder))


def symbol_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All-time sums of open and close, total absolute volume and tick count per exact symbol."""
    return windows.symbol_totals(read_ticks(spark, folder))


def arrival_time_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol totals per UTC arrival minute, whatever the ticks' own timestamps say."""
    return windows.arrival_time_windows(read_ticks(spark, folder))


def sliding_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol totals over 10-minute event-time windows starting every 5 minutes."""
    return windows.sliding_totals(read_ticks(spark, folder))


def tumbling_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol totals over disjoint 10-minute event-time windows."""
    return windows.tumbling_totals(read_ticks(spark, folder))


def simple_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean close per symbol over 10-minute event-time windows sliding every 5 minutes."""
    return analyses.simple_moving_average(read_ticks(spark, folder))


def gain_loss_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of close minus open per symbol over sliding event-time windows."""
    return analyses.gain_loss_average(read_ticks(spark, folder))


def window_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Total absolute volume per symbol over disjoint 10-minute event-time windows."""
    return analyses.window_volume(read_ticks(spark, folder))


def event_time_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Total absolute volume per symbol over 2-minute event-time windows."""
    return analyses.event_time_volume(read_ticks(spark, folder))


def window_analysis_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Tick count, moving average, average gain/loss and volume per sliding window, in one aggregate."""
    return analyses.window_analysis_summary(read_ticks(spark, folder))


def daily_symbol_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol totals and mean close per UTC day."""
    return analyses.daily_symbol_totals(read_ticks(spark, folder))


def arrival_sliding_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol totals, mean close and gain/loss over sliding arrival-time windows."""
    return analyses.arrival_sliding_totals(read_ticks(spark, folder))


def arrival_tumbling_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Total absolute volume and tick count per symbol over disjoint arrival-time windows."""
    return analyses.arrival_tumbling_volume(read_ticks(spark, folder))


def format_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines of the 10-minute volume analysis over the tick table."""
    return report.format_report(analyses.window_volume(read_ticks(spark, folder)))


def null_event_time_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, ticks and the ticks that event-time windows leave out (null event time)."""
    return quality.null_event_time_count(read_ticks(spark, folder))


def late_tick_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, how late ticks arrive (arrival minus event time), to choose a watermark."""
    return quality.late_tick_counts(read_ticks(spark, folder))


def analysis_entry_by_name(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    """The analyses with the given names over event time, stacked; without a name, all three.

    An unknown name fails before any data is read, and the error lists the valid ones.
    """
    for name in names:
        analyses.resolve_analysis(name)
    return analyses.run_analyses(read_ticks(spark, folder), names or analyses.CLASSIC_NAMES)


def landed_flat_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Landed nested ticks as flat ticks (rejected rows left out)."""
    ticks, _ = flatten.landed_rejects_and_ticks(read_landed_ticks(spark, folder))
    return ticks


def repeated_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tick messages stored again, per partition, and the volume they add."""
    return quality.repeated_message_counts(spread(read_messages(spark, folder)))


def array_element_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many array messages, and how many of their elements, decode or fail for each reason."""
    return quality.array_outcome_counts(spread(read_table(spark, folder, "tick_array_messages", MESSAGE_SCHEMA)))


def symbol_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Instruments that feeds spell differently, with the ticks of each spelling; ``ticks`` counts as a feed."""
    own = read_ticks(spark, folder).select(F.lit("ticks").alias("feed"), "symbol")
    return quality.symbol_variant_groups(own.unionByName(read_table(spark, folder, "feed_ticks").select("feed", "symbol")))
