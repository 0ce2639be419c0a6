"""The market analyses: moving average, average gain/loss and traded volume.

Each analysis is a per-symbol window aggregate. Averages are true means: the
sum divided by the number of ticks in the window. All three work unchanged on
a batch table or a streaming DataFrame, on event time or arrival time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.report import GAIN_LOSS_LABEL, SMA_LABEL, VOLUME_LABEL, report_line
from tickflow.operators.windows import (
    SLIDING_LENGTH,
    SLIDING_SLIDE,
    TUMBLING_LENGTH,
    UPDATE_WINDOW_LENGTH,
    totals_aggregates,
    windowed,
)

WINDOW_MINUTES = 10


def simple_moving_average(ticks: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Mean close per symbol over 10-minute windows sliding every 5 minutes (column ``sma``)."""
    return windowed(ticks, {"sma": F.avg("close")}, time_col, SLIDING_LENGTH, SLIDING_SLIDE)


def gain_loss_average(ticks: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Mean of close minus open per symbol over sliding windows (``avg_gain_loss``).

    Gains and losses net off into one signed number; this is not a
    relative-strength index.
    """
    return windowed(
        ticks, {"avg_gain_loss": F.avg(F.col("close") - F.col("open"))}, time_col, SLIDING_LENGTH, SLIDING_SLIDE
    )


def window_volume(ticks: DataFrame, time_col: str = "event_time", length: str = TUMBLING_LENGTH) -> DataFrame:
    """Total absolute volume per symbol over disjoint windows (``total_volume``).

    A total, not an average, despite the analysis name ``averageVolume``.
    """
    return windowed(ticks, {"total_volume": F.sum(F.abs("volume"))}, time_col, length)


def event_time_volume(ticks: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Total absolute volume per symbol over 2-minute windows."""
    return window_volume(ticks, time_col, UPDATE_WINDOW_LENGTH)


def window_analysis_summary(ticks: DataFrame, time_col: str = "event_time") -> DataFrame:
    """tick_count, sma, avg_gain_loss and total_volume per sliding window, in one aggregate."""
    return windowed(
        ticks,
        {
            "tick_count": F.count(F.lit(1)),
            "sma": F.avg("close"),
            "avg_gain_loss": F.avg(F.col("close") - F.col("open")),
            "total_volume": F.sum(F.abs("volume")),
        },
        time_col,
        SLIDING_LENGTH,
        SLIDING_SLIDE,
    )


def daily_symbol_totals(ticks: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Totals per symbol and UTC day, with ``sma`` = sum_close / tick_count."""
    totals = windowed(ticks, totals_aggregates(), time_col, "1 day")
    return totals.withColumn("sma", F.col("sum_close") / F.col("tick_count"))


def arrival_sliding_totals(ticks: DataFrame) -> DataFrame:
    """Totals over 10-minute arrival-time windows every 5 minutes, with sma and avg_gain_loss."""
    totals = windowed(ticks, totals_aggregates(), "arrival_time", SLIDING_LENGTH, SLIDING_SLIDE)
    return totals.withColumns(
        {
            "sma": F.col("sum_close") / F.col("tick_count"),
            "avg_gain_loss": (F.col("sum_close") - F.col("sum_open")) / F.col("tick_count"),
        }
    )


def arrival_tumbling_volume(ticks: DataFrame) -> DataFrame:
    """Total absolute volume and tick count per symbol over disjoint 10-minute arrival windows."""
    return windowed(
        ticks,
        {"total_volume": F.sum(F.abs("volume")), "tick_count": F.count(F.lit(1))},
        "arrival_time",
        TUMBLING_LENGTH,
    )


@dataclass(frozen=True)
class Analysis:
    """One of the three named analyses."""

    name: str
    label: str
    value_col: str

    def compute(self, ticks: DataFrame, time_col: str = "event_time") -> DataFrame:
        if self.name == "simpleMovingAverage":
            return simple_moving_average(ticks, time_col)
        if self.name == "gainLossAverage":
            return gain_loss_average(ticks, time_col)
        return window_volume(ticks, time_col)

    def with_line(self, results: DataFrame) -> DataFrame:
        """Add the one-line text report of each result row."""
        return results.withColumn(
            "line", report_line(self.label, WINDOW_MINUTES, F.col("symbol"), F.col(self.value_col))
        )


SMA = Analysis("simpleMovingAverage", SMA_LABEL, "sma")
GAIN_LOSS = Analysis("gainLossAverage", GAIN_LOSS_LABEL, "avg_gain_loss")
VOLUME = Analysis("averageVolume", VOLUME_LABEL, "total_volume")

# Accepted analysis names: the classic camel-case name and the operator name.
ANALYSES = {
    "simpleMovingAverage": SMA,
    "simple_moving_average": SMA,
    "gainLossAverage": GAIN_LOSS,
    "gain_loss_average": GAIN_LOSS,
    "averageVolume": VOLUME,
    "window_volume": VOLUME,
}
CLASSIC_NAMES = ("simpleMovingAverage", "gainLossAverage", "averageVolume")


def resolve_analysis(name: str) -> Analysis:
    """The analysis for ``name``; an unknown name raises ValueError listing the valid ones."""
    try:
        return ANALYSES[name]
    except (KeyError, TypeError):
        valid = ", ".join(ANALYSES)
        raise ValueError(f"unknown analysis {name!r}; valid names are: {valid}") from None


def run_analysis(ticks: DataFrame, name: str, time_col: str = "event_time") -> DataFrame:
    """Run one analysis chosen by name.

    Columns: analysis (classic name), window_start, window_end, symbol, value, line.
    The name is checked before any data is read.
    """
    analysis = resolve_analysis(name)
    results = analysis.with_line(analysis.compute(ticks, time_col))
    return results.select(
        F.lit(analysis.name).alias("analysis"),
        "window_start",
        "window_end",
        "symbol",
        F.col(analysis.value_col).alias("value"),
        "line",
    )


_ENTRIES_TYPE = "array<struct<analysis:string,value:double,line:string>>"


def run_analyses(ticks: DataFrame, names: tuple[str, ...] = CLASSIC_NAMES, time_col: str = "event_time") -> DataFrame:
    """Run several analyses and stack their rows, from one aggregate.

    The disjoint 10-minute windows are exactly the sliding windows that start
    at a multiple of 10 minutes, so every analysis comes from a single sliding
    aggregate. Each aggregated row is fanned out into one row per analysis by
    a generator (not a union of projections, which the optimizer would prune
    into separate aggregates), so the job is one scan and one shuffle.
    """
    analyses = list(dict.fromkeys(resolve_analysis(n) for n in names))
    shared = windowed(
        ticks,
        {
            "sma": F.avg("close"),
            "avg_gain_loss": F.avg(F.col("close") - F.col("open")),
            "total_volume": F.sum(F.abs("volume")),
        },
        time_col,
        SLIDING_LENGTH,
        SLIDING_SLIDE,
    )
    tumbling = (F.unix_micros("window_start") % (WINDOW_MINUTES * 60 * 1_000_000)) == 0

    def entry(analysis: Analysis):
        value = F.col(analysis.value_col)
        return F.array(
            F.struct(
                F.lit(analysis.name).alias("analysis"),
                value.alias("value"),
                report_line(analysis.label, WINDOW_MINUTES, F.col("symbol"), value).alias("line"),
            )
        )

    no_entry = F.array().cast(_ENTRIES_TYPE)
    parts = [F.when(tumbling, entry(a)).otherwise(no_entry) if a is VOLUME else entry(a) for a in analyses]
    rows = shared.select("window_start", "window_end", "symbol", F.inline(F.concat(*parts)))
    return rows.select("analysis", "window_start", "window_end", "symbol", "value", "line")
