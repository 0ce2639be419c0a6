"""Alerts for symbols that have stopped sending, raised while they are silent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.operators.market import GAP_SECONDS, silences
from tickflow.streaming.sinks import BATCH_ID, UpdateLog, latest_per_key, write_batch

KEYS = ("window_start", "window_end", "symbol")


class SilenceLog(UpdateLog):
    """``foreachBatch`` sink for the arrival spans of a topic that also writes each batch's new alerts.

    An alert is due in the batch in which time passes its ``alert_time``. Its row has no ``resumed_time`` if the
    symbol is silent still. A batch that runs again replaces its alerts.
    """

    def __init__(self, path: str, alerts_path: str):
        super().__init__(path)
        self.alerts_path = alerts_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        spark, schema = batch.sparkSession, T.StructType(batch.schema.fields)
        log = spark.read.parquet(self.path).filter(F.col(BATCH_ID) <= batch_id)
        before, now = log.agg(F.max(F.when(F.col(BATCH_ID) < batch_id, F.col("last"))), F.max("last")).first()
        spans = latest_per_key(spark, self.path, schema, KEYS)
        if before is not None:
            # Silences that time had already passed are no news, so older windows need not be read.
            recent = F.timestamp_micros(F.unix_micros(F.lit(before)) - GAP_SECONDS * 1_000_000)
            spans = spans.filter(F.col("last") >= recent)
        alerts = silences(spans, F.lit(now))
        write_batch(alerts if before is None else alerts.filter(F.col("alert_time") > F.lit(before)), self.alerts_path, batch_id)
