"""Row-count laws the jobs keep on the given tables, including the odd copy."""

import os

import pytest
from pyspark.sql import functions as F

from tickflow.operators.flatten import landed_rejects_and_ticks
from tickflow.plans import streams, tables
from tickflow.sources.tables import read_landed_ticks, read_messages, read_ticks


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001):
    return os.path.join(os.path.dirname(sf001), request.param)


def test_landed_rows_are_flat_or_rejected(spark, folder):
    landed = read_landed_ticks(spark, folder)
    ticks, rejects = landed_rejects_and_ticks(landed)
    assert ticks.count() + rejects.count() == landed.count()
    streamed = streams.landed_ticks_to_flat(spark, folder)
    assert streamed.count() == ticks.count()
    assert tables.flatten_ticks(spark, folder).count() == landed.where(F.col("priceData").isNotNull()).count()


def test_outcomes_sum_to_messages(spark, folder):
    counts = {r["outcome"]: r["messages"] for r in tables.decode_outcome_counts(spark, folder).collect()}
    assert len(counts) == 9
    assert sum(counts.values()) == read_messages(spark, folder).count()
    assert counts["ok"] + counts["ok_null_event_time"] == tables.decode_ticks(spark, folder).count()


def test_null_event_times_sum_to_table(spark, folder):
    ticks = read_ticks(spark, folder)
    per_symbol = tables.null_event_time_count(spark, folder).agg(F.sum("null_event_time"), F.sum("tick_count")).first()
    assert per_symbol[0] == ticks.where(F.col("event_time").isNull()).count()
    assert per_symbol[1] == ticks.count()


def test_arrival_windows_count_every_row(spark, folder):
    n = read_ticks(spark, folder).count()
    assert tables.arrival_time_windows(spark, folder).agg(F.sum("tick_count")).first()[0] == n
    assert tables.arrival_sliding_totals(spark, folder).agg(F.sum("tick_count")).first()[0] == 2 * n
    total = read_ticks(spark, folder).agg(F.sum(F.abs("volume"))).first()[0]
    assert tables.arrival_tumbling_volume(spark, folder).agg(F.sum("total_volume")).first()[0] == pytest.approx(total, rel=1e-12)
