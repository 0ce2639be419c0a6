"""One-line text reports of analysis results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the three analyses in report lines.
SMA_LABEL = "SimpleMovingAverage"
GAIN_LOSS_LABEL = "GainLossAverage"
VOLUME_LABEL = "Volume"


def double_text(value: Column) -> Column:
    """A double written as the JVM writes it: ``175.0``, ``7.5``, ``2.5E9``, ``5.0E-4``.

    Plain notation for magnitudes from 0.001 up to 10^7, otherwise one digit
    before the point and an exponent. Negative zero is written ``0.0``.
    """
    return F.when(value == 0, F.lit("0.0")).otherwise(value.cast("string"))


def report_line(label: str, window_minutes: int, symbol: Column, value: Column) -> Column:
    """``<label> for last <N> mins window ==><symbol> = <value>``; a null symbol reads ``null``."""
    return F.concat(
        F.lit(f"{label} for last {window_minutes} mins window ==>"),
        F.coalesce(symbol, F.lit("null")),
        F.lit(" = "),
        double_text(value),
    )
