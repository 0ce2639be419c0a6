"""Per-symbol totals, all-time or over time windows.

Every aggregate here is algebraic (sums and counts), so Spark combines it on
the map side before the shuffle: a hot symbol costs one partial row per task
and window, never a skewed reduce task. Windows use Spark's ``window`` on an
instant column, aligned to the Unix epoch (UTC); with a slide they are
sliding windows and each tick falls in ``length / slide`` of them. Rows with
a null time fall in no window. Symbols group exactly; null symbols form one
group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Window lengths of the three analyses: 10 minutes sliding every 5, 10 minutes disjoint, and 2-minute updates.
SLIDING_LENGTH = "10 minutes"
SLIDING_SLIDE = "5 minutes"
TUMBLING_LENGTH = "10 minutes"
UPDATE_WINDOW_LENGTH = "2 minutes"


def _abs_volume() -> Column:
    return F.abs(F.col("volume"))


def totals_aggregates() -> dict[str, Column]:
    """sum_open, sum_close, total_volume (absolute) and tick_count."""
    return {
        "sum_open": F.sum("open"),
        "sum_close": F.sum("close"),
        "total_volume": F.sum(_abs_volume()),
        "tick_count": F.count(F.lit(1)),
    }


def _aliased(aggregates: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in aggregates.items()]


def symbol_totals(ticks: DataFrame) -> DataFrame:
    """All-time totals per symbol over every row, null event times included."""
    return ticks.groupBy("symbol").agg(*_aliased(totals_aggregates()))


def windowed(
    ticks: DataFrame,
    aggregates: dict[str, Column],
    time_col: str = "event_time",
    length: str = SLIDING_LENGTH,
    slide: str | None = None,
) -> DataFrame:
    """Group by (window, symbol) and flatten the window to window_start, window_end."""
    time = F.col(time_col)
    window = F.window(time, length, slide) if slide else F.window(time, length)
    return (
        ticks.where(time.isNotNull())
        .groupBy(window.alias("window"), "symbol")
        .agg(*_aliased(aggregates))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "symbol",
            *aggregates,
        )
    )
def window_totals(
    ticks: DataFrame,
    time_col: str = "event_time",
    length: str = SLIDING_LENGTH,
    slide: str | None = None,
) -> DataFrame:
    """Per-symbol totals per window: sum_open, sum_close, total_volume, tick_count."""
    return windowed(ticks, totals_aggregates(), time_col, length, slide)


def sliding_totals(ticks: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Totals over 10-minute windows starting every 5 minutes."""
    return window_totals(ticks, time_col, SLIDING_LENGTH, SLIDING_SLIDE)


def tumbling_totals(ticks: DataFrame, time_col: str = "event_time", length: str = TUMBLING_LENGTH) -> DataFrame:
    """Totals over disjoint windows of ``length`` (10 minutes by default)."""
    return window_totals(ticks, time_col, length)


def arrival_time_windows(ticks: DataFrame, length: str = "1 minute") -> DataFrame:
    """Totals per arrival minute: the bucket a tick arrived in, whatever its own timestamp."""
    return window_totals(ticks, "arrival_time", length)
