"""Projections from nested tick records to the flat tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickflow.functions.timestamps import parse_event_time
from tickflow.schema import PRICE_FIELDS


def flatten_ticks(landed: DataFrame, price_col: str = "priceData") -> DataFrame:
    """Lift the nested price fields beside symbol and timestamp.

    Rows whose price struct is null give no row; a null price field becomes
    0.0. Volume keeps its sign. Other columns are dropped.
    """
    price = F.col(price_col)
    return landed.where(price.isNotNull()).select(
        "symbol",
        "timestamp",
        *[F.coalesce(price.getField(f), F.lit(0.0)).alias(f) for f in PRICE_FIELDS],
    )


def normalize_volume(ticks: DataFrame) -> DataFrame:
    """Replace volume with its magnitude (negative zero becomes 0.0); nulls stay null."""
    return ticks.withColumn("volume", F.abs(F.col("volume")) + F.lit(0.0))


def assign_event_time(ticks: DataFrame, text_col: str = "timestamp") -> DataFrame:
    """Add ``event_time`` parsed from the timestamp text; unparseable rows are kept with null."""
    return ticks.withColumn("event_time", parse_event_time(F.col(text_col)))


def assign_event_time_counted(ticks: DataFrame, counts: Observation, text_col: str = "timestamp") -> DataFrame:
    """``assign_event_time`` that also counts rows and null event times while the job runs.

    The counts are observed metrics of the same pass (no second scan); read them with
    ``counts.get`` after an action on the returned DataFrame: ``{"rows": ..., "null_event_time": ...}``.
    """
    return assign_event_time(ticks, text_col).observe(
        counts,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_time").isNull()).alias("null_event_time"),
    )


def stamp_arrival(ticks: DataFrame, col: str = "arrival_time") -> DataFrame:
    """Record processing time as the arrival time, for sources that carry no broker timestamp.

    In a streaming query ``current_timestamp()`` is the micro-batch time, so
    every tick of a batch gets the same arrival time: bucketing it by minute
    groups ticks by the batch that received them, whatever their own
    timestamps say.
    """
    return ticks.withColumn(col, F.current_timestamp())


def project_volume(ticks: DataFrame) -> DataFrame:
    """Narrow ticks to symbol, absolute volume and event time."""
    return ticks.select("symbol", (F.abs(F.col("volume")) + F.lit(0.0)).alias("volume"), "event_time")


def flat_ticks(decoded: DataFrame, *keep: str) -> DataFrame:
    """Flat ticks from decoded nested rows (``price_data`` struct, ``timestamp`` text).

    event_time is parsed from the text (null if it does not parse), volume is
    made absolute. ``keep`` names extra columns to carry, such as
    ``arrival_time`` or the record's partition and offset.
    """
    price = F.col("price_data")
    return decoded.select(
        *keep,
        "symbol",
        parse_event_time(F.col("timestamp")).alias("event_time"),
        *[price.getField(f).alias(f) for f in PRICE_FIELDS[:4]],
        (F.abs(price.getField("volume")) + F.lit(0.0)).alias("volume"),
    )


def landed_rejects_and_ticks(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed nested records into (flat ticks, rejects).

    A record is rejected when its timestamp or priceData is null (reason
    ``null_timestamp`` or ``null_price_data``); every other record gives one
    flat tick with event_time parsed, null price fields 0.0 and absolute volume.
    """
    reason = F.when(F.col("timestamp").isNull(), F.lit("null_timestamp")).when(
        F.col("priceData").isNull(), F.lit("null_price_data")
    )
    classified = landed.withColumn("reason", reason)
    price = F.col("priceData")
    ticks = classified.where(F.col("reason").isNull()).select(
        "symbol",
        parse_event_time(F.col("timestamp")).alias("event_time"),
        *[F.coalesce(price.getField(f), F.lit(0.0)).alias(f) for f in PRICE_FIELDS[:4]],
        (F.abs(F.coalesce(price.getField("volume"), F.lit(0.0))) + F.lit(0.0)).alias("volume"),
    )
    rejects = classified.where(F.col("reason").isNotNull()).select("reason", "symbol", "timestamp", "priceData")
    return ticks, rejects
