"""Backfill report lines of the three analyses into a folder partitioned by window date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions.timestamps import utc_date
from tickflow.operators.analyses import CLASSIC_NAMES, run_analyses

REPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("analysis", T.StringType()),
        T.StructField("window_date", T.DateType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("line", T.StringType()),
    ]
)


def report_lines_by_date(ticks: DataFrame, names: tuple[str, ...] = CLASSIC_NAMES) -> DataFrame:
    """The stacked analyses with ``window_date``, the UTC date of window_start."""
    stacked = run_analyses(ticks, names)
    return stacked.withColumn("window_date", utc_date(F.col("window_start"))).select(*REPORT_LINE_SCHEMA.fieldNames())


def write_report_lines(lines: DataFrame, path: str) -> None:
    """Write lines partitioned by window_date; a re-run replaces the dates it writes.

    Rows are clustered by date before the write, so each task writes few
    partition folders. A date with many rows is divided among several tasks.
    """
    (
        lines.hint("rebalance", "window_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("window_date")
        .parquet(path)
    )


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """The report-line folder as a table, with window_date typed as a date."""
    return spark.read.schema(REPORT_LINE_SCHEMA).parquet(path).select(*REPORT_LINE_SCHEMA.fieldNames())
