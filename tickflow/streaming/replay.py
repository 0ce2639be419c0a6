"""Replay a table into a folder in time order, part by part, to drive a file stream.

Backtesting a streaming job means feeding it history the way it arrived:
the table is cut into consecutive time ranges and each range is appended to
the stream's input folder only after the previous one was processed.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cut_points(df: DataFrame, time_col: str, parts: int) -> list:
    """``parts - 1`` instants splitting ``time_col`` into ranges of about equal row counts.

    One approximate-percentile aggregate; only the cut points reach the driver.
    """
    if parts < 2:
        return []
    fractions = [i / parts for i in range(1, parts)]
    micros = F.unix_micros(F.col(time_col))
    row = df.agg(F.percentile_approx(micros, fractions, 10000).alias("cuts")).first()
    cuts = sorted(set(row["cuts"] or []))
    return cuts


def deliveries(df: DataFrame, time_col: str, folder: str, parts: int) -> Iterator[int]:
    """Append ``df`` to ``folder`` in ``parts`` consecutive ranges of ``time_col``.

    Yields the part number after each part has landed, so the caller can run
    the stream before the next part arrives. Rows with a null time land with
    the first part; every row lands exactly once. Each range is a plain
    comparison on the time column, so it prunes Parquet row groups.
    """
    cuts = [F.timestamp_micros(F.lit(c)) for c in cut_points(df, time_col, parts)]
    time = F.col(time_col)
    for i in range(len(cuts) + 1):
        if i == 0:
            condition = time.isNull() | (time < cuts[0]) if cuts else F.lit(True)
        elif i == len(cuts):
            condition = time >= cuts[-1]
        else:
            condition = (time >= cuts[i - 1]) & (time < cuts[i])
        df.where(condition).write.mode("append").parquet(folder)
        yield i
