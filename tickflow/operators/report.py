"""Report lines for analysis results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.report import VOLUME_LABEL, report_line
from tickflow.operators.analyses import WINDOW_MINUTES


def format_report(
    results: DataFrame,
    value_col: str = "total_volume",
    label: str = VOLUME_LABEL,
    window_minutes: int = WINDOW_MINUTES,
) -> DataFrame:
    """window_start, symbol and the one-line report of each result row."""
    return results.select(
        "window_start",
        "symbol",
        report_line(label, window_minutes, F.col("symbol"), F.col(value_col)).alias("line"),
    )
