import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickflow.operators import analyses, windows
from tickflow.operators.flatten import normalize_volume, project_volume
from tickflow.operators.report import format_report
from tickflow.plans import quality
from tickflow.schema import TICK_SCHEMA
from tickflow.sources.tables import read_ticks


def t(h, m, s=0, day=1):
    return dt.datetime(2024, 1, day, h, m, s)


# Hand-computed input: four AAA ticks around window edges and one BBB tick.
EDGE_TICKS = [
    ("AAA", t(9, 0), 10.0, 12.0, 13.0, 9.0, 100.0, t(9, 0, 1)),
    ("AAA", t(9, 4, 59), 12.0, 11.0, 12.5, 10.5, -50.0, t(9, 5, 0)),
    ("AAA", t(9, 5), 11.0, 16.0, 16.5, 11.0, 25.0, t(9, 5, 1)),
    ("AAA", t(9, 10), 16.0, 15.0, 17.0, 14.0, -10.0, t(9, 10, 2)),
    ("BBB", t(9, 1), 100.0, 98.0, 101.0, 97.0, -7.5, t(9, 1, 1)),
]
# Odd rows: null event time, null symbol, case and space variants, a repeated row.
ODD = [
    ("AAA", None, 1.0, 2.0, 2.0, 1.0, 5.0, t(9, 3)),
    (None, t(9, 2), 1.0, 3.0, 3.0, 1.0, -4.0, t(9, 2, 1)),
    (None, t(9, 2), 1.0, 3.0, 3.0, 1.0, -4.0, t(9, 2, 1)),
    ("aaa", t(9, 2), 5.0, 6.0, 6.0, 5.0, 1.0, t(9, 2, 1)),
    ("AAA ", t(9, 2), 5.0, 6.0, 6.0, 5.0, 1.0, t(9, 2, 1)),
]


@pytest.fixture()
def edge_ticks(spark):
    return spark.createDataFrame(EDGE_TICKS, TICK_SCHEMA)


@pytest.fixture()
def edge_and_odd_ticks(spark):
    return spark.createDataFrame(EDGE_TICKS + ODD, TICK_SCHEMA)


def by_key(df, *cols):
    return {tuple(r[c] for c in ("symbol", "window_start") if c in r.asDict()): tuple(r[c] for c in cols) for r in df.collect()}


def test_symbol_totals(edge_ticks):
    got = by_key(windows.symbol_totals(edge_ticks), "sum_open", "sum_close", "total_volume", "tick_count")
    assert got == {("AAA",): (49.0, 54.0, 185.0, 4), ("BBB",): (100.0, 98.0, 7.5, 1)}


def test_sliding_analyses(edge_ticks):
    summary = by_key(analyses.window_analysis_summary(edge_ticks), "window_end", "tick_count", "sma", "avg_gain_loss")
    assert summary == {
        ("AAA", t(8, 55)): (t(9, 5), 2, 11.5, 0.5),
        ("AAA", t(9, 0)): (t(9, 10), 3, 13.0, 2.0),
        ("AAA", t(9, 5)): (t(9, 15), 2, 15.5, 2.0),
        ("AAA", t(9, 10)): (t(9, 20), 1, 15.0, -1.0),
        ("BBB", t(8, 55)): (t(9, 5), 1, 98.0, -2.0),
        ("BBB", t(9, 0)): (t(9, 10), 1, 98.0, -2.0),
    }
    sma = by_key(analyses.simple_moving_average(edge_ticks), "sma")
    gain = by_key(analyses.gain_loss_average(edge_ticks), "avg_gain_loss")
    assert sma == {k: (v[2],) for k, v in summary.items()}
    assert gain == {k: (v[3],) for k, v in summary.items()}


def test_tumbling_volume(edge_ticks):
    assert by_key(analyses.window_volume(edge_ticks), "window_end", "total_volume") == {
        ("AAA", t(9, 0)): (t(9, 10), 175.0),
        ("AAA", t(9, 10)): (t(9, 20), 10.0),
        ("BBB", t(9, 0)): (t(9, 10), 7.5),
    }


def test_two_minute_volume(edge_ticks):
    assert by_key(analyses.event_time_volume(edge_ticks), "window_end", "total_volume") == {
        ("AAA", t(9, 0)): (t(9, 2), 100.0),
        ("AAA", t(9, 4)): (t(9, 6), 75.0),
        ("AAA", t(9, 10)): (t(9, 12), 10.0),
        ("BBB", t(9, 0)): (t(9, 2), 7.5),
    }


def test_report_lines(edge_ticks):
    lines = {r["line"] for r in analyses.run_analyses(edge_ticks).where(F.col("symbol") == "AAA").collect()}
    assert "SimpleMovingAverage for last 10 mins window ==>AAA = 13.0" in lines
    assert "GainLossAverage for last 10 mins window ==>AAA = 2.0" in lines
    assert "Volume for last 10 mins window ==>AAA = 175.0" in lines
    report = {r["line"] for r in format_report(analyses.window_volume(edge_ticks)).collect()}
    assert "Volume for last 10 mins window ==>BBB = 7.5" in report


def test_odd_rows_group_exactly(edge_and_odd_ticks):
    totals = by_key(windows.symbol_totals(edge_and_odd_ticks), "tick_count")
    assert totals[("AAA",)] == (5,) and totals[(None,)] == (2,) and totals[("aaa",)] == (1,) and totals[("AAA ",)] == (1,)
    sliding = by_key(windows.sliding_totals(edge_and_odd_ticks), "tick_count", "total_volume")
    assert sliding[(None, t(9, 0))] == (2, 8.0)
    assert sliding[("AAA", t(9, 0))] == (3, 175.0)
    nulls = by_key(quality.null_event_time_count(edge_and_odd_ticks), "tick_count", "null_event_time")
    assert nulls[("AAA",)] == (5, 1) and nulls[(None,)] == (2, 0)


def test_arrival_windows_count_null_event_times(edge_and_odd_ticks):
    minutes = windows.arrival_time_windows(edge_and_odd_ticks)
    assert minutes.agg(F.sum("tick_count")).first()[0] == len(EDGE_TICKS + ODD)
    row = minutes.where((F.col("symbol") == "AAA") & (F.col("window_start") == t(9, 3))).first()
    assert row["tick_count"] == 1 and row["window_end"] == t(9, 4)
    sliding = analyses.arrival_sliding_totals(edge_and_odd_ticks)
    assert sliding.agg(F.sum("tick_count")).first()[0] == 2 * len(EDGE_TICKS + ODD)


def test_daily_totals(edge_and_odd_ticks):
    daily = by_key(analyses.daily_symbol_totals(edge_and_odd_ticks), "window_end", "tick_count", "sma")
    assert daily[("AAA", t(0, 0))] == (t(0, 0, day=2), 4, 13.5)


def test_late_tick_counts(spark):
    rows = [
        ("A", t(9, 0), 1.0, 1.0, 1.0, 1.0, 1.0, t(9, 0, 1)),
        ("A", t(9, 0), 1.0, 1.0, 1.0, 1.0, 1.0, t(9, 5)),
        ("A", t(9, 0, 3), 1.0, 1.0, 1.0, 1.0, 1.0, t(9, 0, 1)),
        ("A", None, 1.0, 1.0, 1.0, 1.0, 1.0, t(9, 0, 1)),
    ]
    late = quality.late_tick_counts(spark.createDataFrame(rows, TICK_SCHEMA)).first()
    assert (late["tick_count"], late["late_count"], late["max_lag_seconds"], late["min_lag_seconds"]) == (3, 1, 300.0, -2.0)


def test_unknown_analysis_name_is_rejected_before_reading(spark, scratch):
    missing = spark.read.schema(TICK_SCHEMA).parquet(scratch)
    with pytest.raises(ValueError) as error:
        analyses.run_analysis(missing, "movingAverage")
    for name in ("simpleMovingAverage", "gainLossAverage", "averageVolume", "window_volume"):
        assert name in str(error.value)


def test_aliases_resolve_to_the_same_analysis():
    assert analyses.resolve_analysis("simple_moving_average") is analyses.resolve_analysis("simpleMovingAverage")
    assert analyses.resolve_analysis("window_volume").label == "Volume"


def test_shared_aggregate_equals_separate_runs(spark, sf001):
    ticks = read_ticks(spark, sf001)
    stacked = analyses.run_analyses(ticks)
    separate = None
    for name in analyses.CLASSIC_NAMES:
        one = analyses.run_analysis(ticks, name)
        separate = one if separate is None else separate.unionByName(one)
    assert stacked.exceptAll(separate).count() == 0 and separate.exceptAll(stacked).count() == 0


def test_laws_on_tick_table(spark, sf001):
    ticks = read_ticks(spark, sf001)
    timed = ticks.where(F.col("event_time").isNotNull())
    n_timed = timed.count()
    assert windows.sliding_totals(ticks).agg(F.sum("tick_count")).first()[0] == 2 * n_timed
    tumbling = windows.tumbling_totals(ticks)
    assert tumbling.agg(F.sum("tick_count")).first()[0] == n_timed
    assert tumbling.agg(F.sum("total_volume")).first()[0] == timed.agg(F.sum(F.abs("volume"))).first()[0]
    assert windows.symbol_totals(ticks).agg(F.sum("tick_count")).first()[0] == ticks.count()
    two_minute = analyses.event_time_volume(ticks).withColumn(
        "ten", F.window("window_start", "10 minutes").start
    ).groupBy("ten", "symbol").agg(F.sum("total_volume").alias("v"))
    ten = analyses.window_volume(ticks).select(F.col("window_start").alias("ten"), "symbol", F.col("total_volume").alias("v"))
    assert two_minute.exceptAll(ten).count() == 0
    once = normalize_volume(ticks)
    assert once.where(F.col("volume") < 0).count() == 0
    assert normalize_volume(once).exceptAll(once).count() == 0
    assert project_volume(ticks).columns == ["symbol", "volume", "event_time"]
    sma = analyses.simple_moving_average(ticks)
    bounds = windows.windowed(ticks, {"lo": F.min("close"), "hi": F.max("close")}, "event_time", "10 minutes", "5 minutes")
    same_window = (F.col("a.window_start") == F.col("b.window_start")) & F.col("a.symbol").eqNullSafe(F.col("b.symbol"))
    checked = sma.alias("a").join(bounds.alias("b"), same_window)
    assert checked.where((F.col("sma") < F.col("lo") - 1e-9) | (F.col("sma") > F.col("hi") + 1e-9)).count() == 0
    assert checked.count() == sma.count()
