"""The results table stays current, and of bounded size, over many batches, failures and merges."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import Observation

from tickflow.plans import tables
from tickflow.streaming.sinks import ResultsTable

SCHEMA = "window_start timestamp, window_end timestamp, symbol string, total_volume double"


def test_results_are_the_latest_after_merges_and_retries(spark, scratch):
    choice, start, expected = random.Random(4), dt.datetime(2024, 3, 1), {}
    table = ResultsTable(scratch, spark.createDataFrame([], SCHEMA).schema, compact_every=2)
    table.create(spark)
    files = []
    for batch_id in range(14):
        rows = {}
        for _ in range(choice.randrange(5)):
            key = (start + dt.timedelta(hours=12 * choice.randrange(6)), choice.choice(["A", "B", None]))
            rows[key] = float(batch_id)
        batch = spark.createDataFrame([(at, at, symbol, volume) for (at, symbol), volume in rows.items()], SCHEMA)
        if batch_id % 3 == 1:
            table(batch.limit(1), batch_id)  # an attempt that failed half-way
        table(batch, batch_id)
        expected |= rows
        files.append(sum(1 for _ in Path(scratch).rglob("*.parquet")))
        assert {(r["window_start"], r["symbol"]): r["total_volume"] for r in table.read(spark).collect()} == expected
    # Four batches of changes and two merged copies, over three dates, beside the empty files of the new table.
    assert files[-1] <= 3 * (4 + 2) + 2 * spark.sparkContext.defaultParallelism


def test_a_failed_merge_leaves_the_results_whole(spark, scratch, monkeypatch):
    at = dt.datetime(2024, 3, 1)
    table = ResultsTable(scratch, spark.createDataFrame([], SCHEMA).schema, compact_every=1)
    table.create(spark)
    table(spark.createDataFrame([(at, at, "A", 1.0), (at, at, "B", 1.0)], SCHEMA), 0)
    second = spark.createDataFrame([(at, at, "A", 2.0)], SCHEMA)
    with monkeypatch.context() as patched:
        patched.setattr(ResultsTable, "_compact", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table(second, 1)
    for _ in range(2):
        assert {r["symbol"]: r["total_volume"] for r in table.read(spark).collect()} == {"A": 2.0, "B": 1.0}
        table(second, 1)


def test_decode_jobs_set_rejects_aside(spark, sf001, scratch):
    for job in (tables.decode_ticks, tables.decode_tick_arrays):
        folder = f"{scratch}/{job.__name__}"
        ticks = job(spark, sf001, folder)
        rejects = spark.read.parquet(f"{folder}/decoded/rejected=true")
        assert ticks.count() > 0 and rejects.count() > 0
        assert rejects.filter("reason is null").count() == 0


def test_the_caller_can_read_how_many_event_times_are_null(spark, sf001):
    counts = Observation()
    rows = tables.assign_event_time(spark, sf001, counts).collect()
    assert counts.get == {"rows": len(rows), "null_event_time": sum(row["event_time"] is None for row in rows)}
