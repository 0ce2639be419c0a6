"""Streaming report jobs end in the same state as the batch analysis over the same ticks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.operators import analyses
from tickflow.operators.decode import decode_tick_arrays, decode_ticks
from tickflow.operators.flatten import flat_ticks, landed_rejects_and_ticks
from tickflow.plans import streams
from tickflow.sources.tables import read_landed_ticks, read_messages, read_table
from tickflow.schema import MESSAGE_SCHEMA
from tickflow.streaming.sinks import BATCH_ID, SlideReports, ensure_table, with_batch_id

KEYS = ["window_start", "symbol"]


def message_ticks(spark, folder):
    return flat_ticks(decode_ticks(read_messages(spark, folder)).ticks, "arrival_time")


def array_ticks(spark, folder):
    messages = read_table(spark, folder, "tick_array_messages", MESSAGE_SCHEMA)
    return flat_ticks(decode_tick_arrays(messages).ticks, "arrival_time")


def assert_same(streamed, batch, value_col):
    joined = streamed.alias("s").join(
        batch.alias("b"),
        (F.col("s.window_start") == F.col("b.window_start")) & F.col("s.symbol").eqNullSafe(F.col("b.symbol")),
        "full_outer",
    )
    assert joined.where(F.col("s.window_start").isNull() | F.col("b.window_start").isNull()).count() == 0
    close = F.abs(F.col(f"s.{value_col}") - F.col(f"b.{value_col}")) <= 1e-9 * F.greatest(F.abs(f"b.{value_col}"), F.lit(1.0))
    assert joined.where(~close).count() == 0
    assert joined.where(F.col("s.window_end") != F.col("b.window_end")).count() == 0
    exact_lines = joined.where(F.col("s.line") != F.col("b.line"))
    if value_col == "total_volume":
        assert exact_lines.count() == 0


CASES = [
    ("sma_arrival_report", analyses.SMA, "arrival_time", message_ticks),
    ("gain_loss_arrival_report", analyses.GAIN_LOSS, "arrival_time", message_ticks),
    ("volume_arrival_report", analyses.VOLUME, "arrival_time", message_ticks),
    ("sma_stream_report", analyses.SMA, "event_time", message_ticks),
    ("gain_loss_stream_report", analyses.GAIN_LOSS, "event_time", message_ticks),
    ("volume_stream_report", analyses.VOLUME, "event_time", message_ticks),
    ("array_volume_arrival_report", analyses.VOLUME, "arrival_time", array_ticks),
]


@pytest.mark.parametrize("job, analysis, time_col, ticks_of", CASES, ids=[c[0] for c in CASES])
def test_stream_report_equals_batch(spark, odd, job, analysis, time_col, ticks_of):
    streamed = getattr(streams, job)(spark, odd)
    batch = analysis.with_line(analysis.compute(ticks_of(spark, odd), time_col))
    assert streamed.columns == batch.columns
    assert_same(streamed, batch, analysis.value_col)


def test_landed_sma_report_equals_batch(spark, odd):
    streamed = streams.landed_sma_report(spark, odd)
    ticks, _ = landed_rejects_and_ticks(read_landed_ticks(spark, odd))
    assert_same(streamed, analyses.SMA.with_line(analyses.simple_moving_average(ticks)), "sma")


def test_backfill_rerun_replaces(spark, sf001):
    first = streams.backfill_report_lines(spark, sf001).count()
    again = streams.backfill_report_lines(spark, sf001)
    assert again.count() == first
    assert again.groupBy("analysis", "window_start", "symbol").count().where("count > 1").count() == 0
    assert again.where(F.col("window_date") != F.to_date(F.col("window_start"))).count() == 0


def test_each_slide_is_reported_once_when_its_window_has_ended(spark, scratch):
    schema = T.StructType.fromDDL("window_start timestamp, window_end timestamp, symbol string, sma double, line string")
    sink = SlideReports(f"{scratch}/log", f"{scratch}/reports", schema, ["window_start", "window_end", "symbol"])
    for path in (sink.path, sink.reports):
        ensure_table(spark, path, with_batch_id(schema), [BATCH_ID])
    # Made-up updates of 10-minute windows: batch, minute of the start, symbol, value.
    updates = [(0, 0, "A", 1.0), (0, 5, "A", 2.0), (0, 5, None, 3.0), (2, 5, "A", 4.0), (2, 10, "A", 5.0), (3, 30, "A", 6.0), (4, 0, "A", 7.0)]
    frame = spark.createDataFrame(updates, "batch int, minute int, symbol string, sma double")
    start = F.timestamp_seconds(F.col("minute") * 60)
    rows = frame.select("batch", start.alias("window_start"), (start + F.expr("interval 10 minutes")).alias("window_end"), "symbol", "sma")
    rows = rows.withColumn("line", F.col("sma").cast("string"))
    for batch in (0, 1, 2, 3, 3, 4):  # the second is empty, the fourth is tried again
        if batch == 4:  # a restarted query has a new sink
            sink = SlideReports(sink.path, sink.reports, schema, sink.keys)
        sink(rows.filter(F.col("batch") == batch).drop("batch"), batch)
    reports = spark.read.schema(with_batch_id(schema)).parquet(sink.reports)
    minute = (F.unix_seconds("window_start") / 60).cast("int").alias("minute")
    found = [tuple(row) for row in reports.select(BATCH_ID, minute, "symbol", "line").collect()]
    assert sorted(found, key=str) == [(2, 0, "A", "1.0"), (3, 10, "A", "5.0"), (3, 5, "A", "4.0"), (3, 5, None, "3.0"), (4, 0, "A", "7.0")]
