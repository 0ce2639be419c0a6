"""Declared schemas of every tick shape the library reads or writes.

Sources are always read with these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

PRICE_FIELDS = ("open", "close", "high", "low", "volume")

# One Kafka record, as Spark's Kafka source produces it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

PRICE_DATA_SCHEMA = T.StructType([T.StructField(f, T.DoubleType()) for f in PRICE_FIELDS])

# A nested tick record as landed in files: symbol, timestamp text, priceData.
NESTED_TICK_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("priceData", PRICE_DATA_SCHEMA),
    ]
)

# A decoded message keeps the nested layout under the name price_data.
DECODED_TICK_FIELDS = ("symbol", "timestamp", "price_data")

# The flat tick table every analysis reads.
TICK_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)

FLAT_TICK_COLUMNS = ("symbol", "event_time", "open", "close", "high", "low", "volume")
TOTALS_COLUMNS = ("sum_open", "sum_close", "total_volume", "tick_count")
