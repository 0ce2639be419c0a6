import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickflow.operators import analyses
from tickflow.operators.analyses import event_time_volume
from tickflow.operators.decode import decode_ticks, message_text
from tickflow.operators.flatten import flat_ticks, project_volume
from tickflow.schema import TICK_SCHEMA
from tickflow.sources.streams import read_landed_message_stream, read_tick_stream
from tickflow.sources.tables import read_messages, read_ticks
from tickflow.streaming import analysis as streams
from tickflow.streaming.ingest import MESSAGE_TICK_SCHEMA, start_message_ingest
from tickflow.streaming.replay import deliveries
from tickflow.streaming.runs import run
from tickflow.streaming.sinks import ResultsTable, UpdateLog, latest_per_key, read_batches
from tickflow.plans import streams as jobs


def t(h, m, s=0):
    return dt.datetime(2024, 1, 1, h, m, s)


def tick(time, volume):
    return ("AAA", time, 1.0, 1.0, 1.0, 1.0, volume, time)


# Late-data scenario: one symbol, four deliveries, 2-minute volume windows.
STEPS = [
    [tick(t(9, 0), 100.0), tick(t(9, 1), 50.0)],
    [tick(t(9, 5), 25.0)],
    [tick(t(9, 0, 30), 5.0)],
    [tick(t(9, 30), 1.0)],
]


def test_late_tick_revises_window_in_update_mode(spark, scratch):
    inbox, log, checkpoint = f"{scratch}/inbox", f"{scratch}/log", f"{scratch}/checkpoint"
    states = []
    for step in STEPS:
        spark.createDataFrame(step, TICK_SCHEMA).write.mode("append").parquet(inbox)
        results = streams.volume_updates(project_volume(read_tick_stream(spark, inbox)))
        streams.start_updates(spark, results, log, checkpoint)
        latest = latest_per_key(spark, log, results.schema, ["window_start", "symbol"])
        states.append({r["window_start"].strftime("%H:%M"): r["total_volume"] for r in latest.collect()})
    assert states[0] == {"09:00": 150.0}
    assert states[1] == {"09:00": 150.0, "09:04": 25.0}
    assert states[2] == {"09:00": 155.0, "09:04": 25.0}
    assert states[3] == {"09:00": 155.0, "09:04": 25.0, "09:30": 1.0}


def test_append_mode_emits_closed_windows_once_and_drops_late_ticks(spark, scratch):
    inbox, table, checkpoint = f"{scratch}/inbox", f"{scratch}/closed", f"{scratch}/checkpoint"
    seen = []
    for step in STEPS:
        spark.createDataFrame(step, TICK_SCHEMA).write.mode("append").parquet(inbox)
        ticks = streams.watermarked(project_volume(read_tick_stream(spark, inbox)))
        results = streams.volume_updates(ticks)
        streams.start_closed_windows(spark, results, table, checkpoint)
        rows = read_batches(spark, table, results.schema).collect()
        seen.append(sorted((r["window_start"].strftime("%H:%M"), r["total_volume"]) for r in rows))
    assert seen[0] == []
    assert seen[1] == [("09:00", 150.0)]
    assert seen[2] == [("09:00", 150.0)]
    assert seen[3] == [("09:00", 150.0), ("09:04", 25.0)]
    assert all(len(set(s)) == len(s) for s in seen)


def test_replay_in_parts_equals_batch(spark, scratch, sf001):
    ticks = read_ticks(spark, sf001)
    log, checkpoint = f"{scratch}/log", f"{scratch}/checkpoint"
    schema = None
    for _ in deliveries(ticks, "arrival_time", f"{scratch}/inbox", 4):
        results = streams.volume_updates(read_tick_stream(spark, f"{scratch}/inbox"))
        schema = results.schema
        streams.start_updates(spark, results, log, checkpoint)
    streamed = latest_per_key(spark, log, schema, ["window_start", "symbol"])
    batch = event_time_volume(ticks)
    assert spark.read.parquet(f"{scratch}/inbox").count() == ticks.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_ingest_restart_neither_drops_nor_duplicates(spark, scratch, sf001):
    messages = read_messages(spark, sf001)
    inbox, ticks_path = f"{scratch}/inbox", f"{scratch}/ticks"
    for _ in deliveries(messages, "timestamp", inbox, 3):
        start_message_ingest(
            spark, read_landed_message_stream(spark, inbox), ticks_path, f"{scratch}/quarantine", f"{scratch}/checkpoint"
        )
    landed = read_batches(spark, ticks_path, MESSAGE_TICK_SCHEMA)
    assert landed.count() == landed.select("partition", "offset").distinct().count()
    expected = decode_ticks(messages).ticks.select("partition", "offset")
    assert landed.select("partition", "offset").exceptAll(expected).count() == 0
    assert expected.exceptAll(landed.select("partition", "offset")).count() == 0


def test_batch_retry_is_idempotent(spark, scratch):
    rows = spark.createDataFrame([(t(9, 0), t(9, 2), None, 5.0), (t(9, 0), t(9, 2), "A", 1.0)],
                                 "window_start timestamp, window_end timestamp, symbol string, total_volume double")
    log = UpdateLog(f"{scratch}/log")
    log(rows, 0)
    log(rows, 0)
    assert spark.read.parquet(f"{scratch}/log").count() == 2
    table = ResultsTable(f"{scratch}/results", rows.schema)
    table.create(spark)
    table(rows, 0)
    table(rows, 0)
    assert table.read(spark).count() == 2
    revised = spark.createDataFrame([(t(9, 0), t(9, 2), None, 7.0), (t(10, 0), t(10, 2), "B", 2.0)], rows.schema)
    table(revised.filter("symbol is null"), 1)  # an attempt that wrote one hour of two
    assert table.read(spark).count() == 2
    table(revised, 1)
    table(revised, 1)
    got = {(r["symbol"], r["window_start"]): r["total_volume"] for r in table.read(spark).collect()}
    assert got == {(None, t(9, 0)): 7.0, ("A", t(9, 0)): 1.0, ("B", t(10, 0)): 2.0}


def test_message_stream_equals_table(spark, sf001):
    streamed = jobs.read_message_stream(spark, sf001)
    table = message_text(read_messages(spark, sf001))
    assert streamed.exceptAll(table).count() == 0 and table.exceptAll(streamed).count() == 0


def test_three_streams_equal_batch_analyses(spark, sf001):
    stacked = jobs.three_analysis_streams(spark, sf001)
    message_ticks = jobs.ingest_tick_messages(spark, sf001)
    batch = analyses.run_analyses(message_ticks)
    key = ["analysis", "window_start", "symbol"]
    joined = stacked.alias("s").join(
        batch.alias("b"),
        (F.col("s.analysis") == F.col("b.analysis"))
        & (F.col("s.window_start") == F.col("b.window_start"))
        & F.col("s.symbol").eqNullSafe(F.col("b.symbol")),
        "full_outer",
    )
    assert joined.where(F.col("s.analysis").isNull() | F.col("b.analysis").isNull()).count() == 0
    assert joined.where(F.abs(F.col("s.value") - F.col("b.value")) > 1e-9 * F.greatest(F.abs("b.value"), F.lit(1.0))).count() == 0
    assert stacked.groupBy(*key).count().where("count > 1").count() == 0


def test_unbounded_trigger_returns_running_query(spark, scratch, sf001):
    results = streams.volume_updates(project_volume(read_tick_stream(spark, sf001, "ticks")))
    query = run(
        results.writeStream.outputMode("update").foreachBatch(UpdateLog(f"{scratch}/log")).option(
            "checkpointLocation", f"{scratch}/checkpoint"
        ),
        trigger={"processingTime": "1 second"},
    )
    try:
        assert query.isActive
        query.processAllAvailable()
    finally:
        query.stop()


def test_arrival_minutes_from_processing_time(spark, scratch):
    from tickflow.operators.flatten import landed_rejects_and_ticks, stamp_arrival
    from tickflow.operators.windows import arrival_time_windows
    from tickflow.sources.streams import read_landed_tick_stream

    landed_rows = [("AAA", "2024-01-01 09:00:00", (1.0, 2.0, 2.0, 1.0, -5.0)), ("AAA", "junk", (1.0, 2.0, 2.0, 1.0, 3.0))]
    spark.createDataFrame(landed_rows, "symbol string, timestamp string, priceData struct<open:double,close:double,high:double,low:double,volume:double>").write.parquet(f"{scratch}/inbox")
    ticks, _ = landed_rejects_and_ticks(read_landed_tick_stream(spark, f"{scratch}/inbox"))
    minutes = arrival_time_windows(stamp_arrival(ticks))
    streams.start_updates(spark, minutes, f"{scratch}/log", f"{scratch}/checkpoint")
    rows = latest_per_key(spark, f"{scratch}/log", minutes.schema, ["window_start", "symbol"]).collect()
    assert [(r["symbol"], r["tick_count"], r["total_volume"]) for r in rows] == [("AAA", 2, 8.0)]


def test_update_mode_with_watermark_drops_expired_windows(spark, scratch):
    inbox, log, checkpoint = f"{scratch}/inbox", f"{scratch}/log", f"{scratch}/checkpoint"
    for step in STEPS:
        spark.createDataFrame(step, TICK_SCHEMA).write.mode("append").parquet(inbox)
        ticks = streams.watermarked(project_volume(read_tick_stream(spark, inbox)), delay="1 minute")
        results = streams.volume_updates(ticks)
        streams.start_updates(spark, results, log, checkpoint)
    latest = latest_per_key(spark, log, results.schema, ["window_start", "symbol"])
    state = {r["window_start"].strftime("%H:%M"): r["total_volume"] for r in latest.collect()}
    assert state == {"09:00": 150.0, "09:04": 25.0, "09:30": 1.0}


def test_rocksdb_state_store(spark, scratch, sf001):
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        results = streams.volume_updates(project_volume(read_tick_stream(spark, sf001, "ticks")))
        streams.start_updates(spark, results, f"{scratch}/log", f"{scratch}/checkpoint")
    finally:
        spark.conf.set(key, previous)
    streamed = latest_per_key(spark, f"{scratch}/log", results.schema, ["window_start", "symbol"])
    batch = event_time_volume(read_ticks(spark, sf001))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_classified_landing_holds_every_message_once(spark, scratch, odd):
    from tickflow.streaming.ingest import quarantined, read_classified, start_classified_landing, valid_ticks

    messages = read_messages(spark, odd)
    inbox, landed = f"{scratch}/inbox", f"{scratch}/classified"
    for _ in deliveries(messages, "timestamp", inbox, 3):
        start_classified_landing(spark, read_landed_message_stream(spark, inbox), landed, f"{scratch}/checkpoint")
    table = read_classified(spark, landed, stream=False)
    assert table.count() == messages.count()
    assert table.select("partition", "offset").distinct().count() == messages.select("partition", "offset").distinct().count()
    decoded = decode_ticks(messages)
    assert quarantined(table).exceptAll(decoded.rejects).count() == 0
    assert decoded.rejects.exceptAll(quarantined(table)).count() == 0
    assert valid_ticks(table).count() == decoded.ticks.count()
    assert valid_ticks(table).where(F.col("value").isNotNull()).count() == 0


def test_ticks_without_event_time_are_reported_over_all_runs(spark, sf001, scratch, caplog):
    ticks = flat_ticks(decode_ticks(read_messages(spark, sf001)).ticks)
    total, missing = ticks.count(), ticks.where("event_time is null").count()
    assert missing
    for _ in range(2):  # the second run resumes, finds nothing new and still counts all
        caplog.clear()
        jobs.sma_stream_report(spark, sf001, scratch)
        assert f"sma_stream_report: {missing} of {total} ticks have no event time" in caplog.messages


def test_stream_report_by_name(spark, scratch, sf001):
    ticks = read_tick_stream(spark, sf001, "ticks")
    with pytest.raises(ValueError):
        streams.start_stream_report(spark, ticks, "averageTicks", f"{scratch}/t", f"{scratch}/c")
    report = jobs.stream_report(spark, sf001, "gainLossAverage")
    assert report.columns == ["window_start", "window_end", "symbol", "avg_gain_loss", "line"]
    batch = analyses.gain_loss_average(read_ticks(spark, sf001))
    assert 0 < report.count() <= batch.count()
    assert report.groupBy("window_start", "symbol").count().where("count > 1").count() == 0


def test_three_queries_restart_independently(spark, scratch, sf001):
    from tickflow.streaming.ingest import read_classified, start_classified_landing, valid_ticks

    messages = read_messages(spark, sf001)
    inbox, landed = f"{scratch}/inbox", f"{scratch}/classified"
    trio = (analyses.SMA, analyses.GAIN_LOSS, analyses.VOLUME)

    def run_one(analysis):
        results = streams.analysis_results(valid_ticks(read_classified(spark, landed)), analysis)
        streams.start_updates(spark, results, f"{scratch}/{analysis.name}/log", f"{scratch}/{analysis.name}/checkpoint")
        return results.schema

    schemas = {}
    parts = deliveries(messages, "timestamp", inbox, 2)
    next(parts)
    start_classified_landing(spark, read_landed_message_stream(spark, inbox), landed, f"{scratch}/landing")
    for analysis in trio:
        schemas[analysis.name] = run_one(analysis)
    next(parts)
    start_classified_landing(spark, read_landed_message_stream(spark, inbox), landed, f"{scratch}/landing")
    run_one(analyses.SMA)
    run_one(analyses.SMA)
    run_one(analyses.GAIN_LOSS)
    run_one(analyses.VOLUME)
    run_one(analyses.GAIN_LOSS)

    ticks = jobs.ingest_tick_messages(spark, sf001)
    for analysis in trio:
        streamed = latest_per_key(spark, f"{scratch}/{analysis.name}/log", schemas[analysis.name], ["window_start", "symbol"])
        batch = analysis.with_line(analysis.compute(ticks))
        assert streamed.count() == batch.count()
        key = (F.col("s.window_start") == F.col("b.window_start")) & F.col("s.symbol").eqNullSafe(F.col("b.symbol"))
        joined = streamed.alias("s").join(batch.alias("b"), key)
        value = analysis.value_col
        assert joined.count() == batch.count()
        assert joined.where(F.abs(F.col(f"s.{value}") - F.col(f"b.{value}")) > 1e-9 * F.greatest(F.abs(f"b.{value}"), F.lit(1.0))).count() == 0


def test_state_partitions_apply_to_the_query_only(spark, scratch, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = streams.volume_updates(project_volume(read_tick_stream(spark, sf001, "ticks")))
    query = streams.start_updates(spark, results, f"{scratch}/log", f"{scratch}/checkpoint", partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    batches = spark.read.parquet(f"{scratch}/log").where("batch_id = 0")
    assert batches.inputFiles() and len(batches.inputFiles()) <= 3
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] > 0
