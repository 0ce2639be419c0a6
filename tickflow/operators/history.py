"""One history of ticks that arrive by several ways, with every tick once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.timestamps import parse_event_time
from tickflow.operators.decode import classify_array_messages, classify_messages
from tickflow.schema import PRICE_FIELDS

#: What makes two ticks copies of one.
TICK_IDENTITY = ("symbol", "event_time", "unparsed_timestamp", *PRICE_FIELDS)


def received_ticks(messages: DataFrame, arrays: DataFrame, landed: DataFrame) -> DataFrame:
    """Every tick received, and what is not one: ``source, reason, value`` and the columns of ``TICK_IDENTITY``.

    ``source`` is ``message``, ``array`` or ``landed``. ``reason`` says why a message, element or landed row
    is no tick, with its text in ``value``; both are null for ticks.
    """
    missing = F.when(F.col("timestamp").isNull(), "null_timestamp").when(F.col("priceData").isNull(), "null_price_data")
    landed = landed.select(
        "symbol", "timestamp", F.col("priceData").alias("price_data"), missing.alias("reason"), F.to_json(F.struct("*")).alias("value")
    )
    sources = {"message": classify_messages(messages), "array": classify_array_messages(arrays), "landed": landed}
    rows = reduce(
        DataFrame.unionByName,
        [
            rows.select(F.lit(source).alias("source"), "reason", "value", "symbol", "timestamp", "price_data")
            for source, rows in sources.items()
        ],
    )
    event_time = parse_event_time(F.col("timestamp"))
    prices = [(F.coalesce(F.col("price_data")[field], F.lit(0.0)) + F.lit(0.0)).alias(field) for field in PRICE_FIELDS]
    return rows.select(
        "source",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "symbol",
        event_time.alias("event_time"),
        F.when(event_time.isNull(), F.col("timestamp")).alias("unparsed_timestamp"),
        *prices,
    )


def merge_ticks(received: DataFrame) -> DataFrame:
    """Each different tick of ``received_ticks`` once, with the number of its copies by each way.

    Ticks are copies if all columns of ``TICK_IDENTITY`` are equal, null being equal to null. A tick that was
    stored very often costs one row per task.
    """
    copies = [
        F.count_if(F.col("source") == source).alias(f"{source}_copies") for source in ("message", "array", "landed")
    ]
    return received.filter("reason is null").groupBy(*TICK_IDENTITY).agg(*copies)
