"""Data-quality summaries of the tick topic and tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.symbols import plain_symbol
from tickflow.functions.timestamps import parse_event_time
from tickflow.operators.decode import REJECT_REASONS, classify_array_messages, classify_objects

# Outcomes of decoding one message: two valid ones, then the reject reasons.
OUTCOMES = ("ok", "ok_null_event_time") + REJECT_REASONS

# Outcomes of an array message, and of an element of one.
ARRAY_OUTCOMES = {
    "message": ("null_value", "empty_value", "bad_json", "not_array", "empty_array", "ok"),
    "element": ("null_value", "not_object", "missing_timestamp", "missing_price_data", "bad_number", "ok_null_event_time", "ok"),
}

# The lag past which a tick is late for the default one-minute watermark.
DEFAULT_WATERMARK_SECONDS = 60


def message_outcomes(classified: DataFrame) -> DataFrame:
    """Add ``outcome`` to classified messages: the reject reason, or ok / ok_null_event_time."""
    event_time = parse_event_time(F.col("timestamp"))
    outcome = F.coalesce(
        F.col("reason"),
        F.when(event_time.isNull(), F.lit("ok_null_event_time")).otherwise(F.lit("ok")),
    )
    return classified.withColumn("outcome", outcome)


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Messages per outcome, one row for every outcome (0 when none).

    A single global aggregate of conditional counts, unpivoted: no shuffle
    beyond the one-row partial results, and no join to fill in zeros.
    """
    counts = message_outcomes(classified).agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]
    )
    stack = "stack({n}, {pairs}) as (outcome, messages)".format(
        n=len(OUTCOMES), pairs=", ".join(f"'{o}', `{o}`" for o in OUTCOMES)
    )
    return counts.selectExpr(stack)


def null_event_time_count(ticks: DataFrame) -> DataFrame:
    """Per symbol: tick_count and how many of those ticks have a null event time."""
    return ticks.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("tick_count"),
        F.count_if(F.col("event_time").isNull()).alias("null_event_time"),
    )


def late_tick_counts(ticks: DataFrame, watermark_seconds: int = DEFAULT_WATERMARK_SECONDS) -> DataFrame:
    """Per symbol: how late ticks arrive (arrival_time - event_time, in seconds).

    tick_count counts ticks with an event time, late_count those lagging more
    than ``watermark_seconds``; max and min lag help choose a watermark.
    """
    lag = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        ticks.where(F.col("event_time").isNotNull())
        .withColumn("lag", lag)
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("tick_count"),
            F.count_if(F.col("lag") > watermark_seconds).alias("late_count"),
            F.max("lag").alias("max_lag_seconds"),
            F.min("lag").alias("min_lag_seconds"),
        )
    )


def repeated_message_counts(messages: DataFrame) -> DataFrame:
    """Per Kafka partition: messages that producers stored again, and the volume they add to totals.

    A message is repeated if an earlier one, in any partition, has the same bytes.
    Earlier means the smaller timestamp, then partition, then offset. Null values are
    never repeated. Copies combine by partition and digest before they are compared,
    so a very common message costs one row per partition. Offsets need no comparison:
    they only tell which copy within a partition is the first, not in which partition it is.
    """
    # Nearly every message is moved as one row, so its digest is kept in bytes, half as long as in digits.
    rows = messages.select(
        "partition",
        F.coalesce(F.unix_micros("timestamp"), F.lit(-(2**63))).alias("time"),  # a missing time is the earliest
        F.unhex(F.sha2("value", 256)).alias("digest"),
        F.col("value").cast("string").alias("value"),
    )
    copies = (
        classify_objects(rows)
        .withColumn("valid", F.col("reason").isNull())
        .withColumn("volume", F.when(F.col("valid"), F.abs("price_data.volume")).otherwise(0.0))
        .groupBy("partition", "digest", "valid", "volume")
        .agg(F.count("*").alias("n"), F.min("time").alias("time"))
        .withColumn("first", F.min(F.struct("time", "partition")).over(Window.partitionBy("digest")))
    )
    again = F.col("n") - (F.struct("time", "partition") == F.col("first")).cast("long")
    repeated = copies.withColumn("again", F.when(F.col("digest").isNull(), 0).otherwise(again))
    return repeated.groupBy("partition").agg(
        F.sum("n").alias("messages"),
        F.sum("again").alias("repeated_messages"),
        F.sum(F.when(F.col("valid"), F.col("again")).otherwise(0)).alias("repeated_ticks"),
        F.sum(F.col("volume") * F.col("n")).alias("total_volume"),
        F.sum(F.col("volume") * F.col("again")).alias("repeated_volume"),
    )


def array_outcome_counts(messages: DataFrame) -> DataFrame:
    """``level, outcome, total`` for array messages and their elements, one row for every outcome (0 when none).

    Empty arrays yield no classified row: they are the messages that no other outcome counts.
    """
    rows = message_outcomes(classify_array_messages(messages))
    at, outcome = F.col("element_index"), F.col("outcome")
    element = F.when(outcome == "null_element", "null_value").otherwise(outcome)
    rejects = [o for o in ARRAY_OUTCOMES["message"] if o not in ("empty_array", "ok")]
    counts = rows.agg(
        *[F.count_if(at.isNull() & (outcome == o)).alias(f"message_{o}") for o in rejects],
        F.count_if(at == 0).alias("message_ok"),
        *[F.count_if(at.isNotNull() & (element == o)).alias(f"element_{o}") for o in ARRAY_OUTCOMES["element"]],
    ).join(messages.agg(F.count("*").alias("messages")), how="inner")
    others = sum((F.col(f"message_{o}") for o in [*rejects, "ok"]), F.lit(0))
    counts = counts.withColumn("message_empty_array", F.col("messages") - others)
    entries = [
        F.struct(F.lit(level).alias("level"), F.lit(o).alias("outcome"), F.col(f"{level}_{o}").cast("long").alias("total"))
        for level, outcomes in ARRAY_OUTCOMES.items()
        for o in outcomes
    ]
    return counts.select(F.inline(F.array(*entries)))


def symbol_variant_groups(ticks: DataFrame) -> DataFrame:
    """Symbols that differ only by case, accents or white space around them: ``main_symbol, feed, symbol, tick_count``.

    ``ticks`` has ``feed`` and ``symbol``. ``main_symbol`` is the spelling with the most ticks over
    all feeds, the first in code point order of several. Instruments with one spelling give no row.
    """
    counts = ticks.filter("symbol is not null").groupBy("feed", "symbol").agg(F.count("*").alias("tick_count"))
    groups = (
        counts.groupBy("symbol")
        .agg(F.sum("tick_count").alias("n"))
        .groupBy(plain_symbol(F.col("symbol")).alias("plain"))
        .agg(F.min(F.struct(-F.col("n"), "symbol"))["symbol"].alias("main_symbol"), F.collect_list("symbol").alias("symbols"))
        .filter(F.size("symbols") > 1)
        .select("main_symbol", F.explode("symbols").alias("symbol"))
    )
    return groups.join(counts, "symbol").select("main_symbol", "feed", "symbol", "tick_count")
