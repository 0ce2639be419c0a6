"""Idempotent micro-batch sinks.

Streaming writes may be retried: after a failure Spark re-runs the last
micro-batch with the same id and the same input. Each sink here writes a
batch so that a retry replaces, never duplicates, what the first attempt
wrote: rows land in a ``batch_id=<n>`` partition written with dynamic
partition overwrite. The results table keeps each batch's merged rows as a new
version of the hours it touches, and never overwrites rows that it reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions.timestamps import utc_date

BATCH_ID = "batch_id"


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_cols: Sequence[str]) -> None:
    """Create an empty partitioned Parquet table at ``path`` so it can be read before any batch lands."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_cols).parquet(path)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``, replacing any earlier attempt."""
    (
        rows.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_ID)
        .parquet(path)
    )


def with_batch_id(schema: T.StructType) -> T.StructType:
    """``schema`` plus the ``batch_id`` partition column."""
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_ID, T.LongType())])


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``write_batch``, without the batch id."""
    return spark.read.schema(with_batch_id(schema)).parquet(path).drop(BATCH_ID)


def latest_per_key(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The last update of every key over all batches of an update log.

    Every value is the one with the highest batch id; a null key value is a
    key of its own. Numbers are aggregated by hash. Text values need a sort, so
    leave them out of ``schema`` if they can be derived afterwards.
    """
    log = spark.read.schema(with_batch_id(schema)).parquet(path)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(*[F.max_by(value, BATCH_ID).alias(value) for value in values])
    return latest.select(*[f.name for f in schema.fields])


class UpdateLog:
    """``foreachBatch`` sink of an update-mode query: every batch's changed rows, by batch id.

    With ``print_rows`` > 0 the first rows of ``print_col`` are also printed
    at each batch, like the console sink.
    """

    def __init__(self, path: str, print_rows: int = 0, print_col: str = "line"):
        self.path = path
        self.print_rows = print_rows
        self.print_col = print_col

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.print_rows <= 0 or self.print_col not in batch.columns:
            write_batch(batch, self.path, batch_id)
            return
        # Two actions on one micro-batch: keep it, rather than run the aggregation twice.
        batch = batch.persist()
        try:
            write_batch(batch, self.path, batch_id)
            batch.select(self.print_col).show(self.print_rows, truncate=False)
        finally:
            batch.unpersist()


class SlideReports(UpdateLog):
    """An update log of windows in order of arrival that also reports each window when it has ended.

    A window has ended once a later one starts at or after its end. Its rows, report lines included, are
    then written to ``reports`` as they stand in the log, also if its last change came batches ago. So each slide
    is reported once, however the stream is split. Only if messages arrive out of order is a window that has
    ended reported again, with the rows that changed. Windows still open are in the log alone.
    """

    def __init__(self, path: str, reports: str, schema: T.StructType, keys: Sequence[str]):
        super().__init__(path)
        self.reports = reports
        self.schema = schema
        self.keys = tuple(keys)
        self._reached: tuple[int, int | None] | None = None

    def _latest_start(self, spark: SparkSession, batches: Column) -> int | None:
        """The latest window start among some batches of the log, in microseconds."""
        log = spark.read.schema(with_batch_id(self.schema)).parquet(self.path)
        return log.filter(batches).agg(F.unix_micros(F.max("window_start"))).first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        spark = batch.sparkSession
        if self._reached is None or self._reached[0] != batch_id - 1:  # first batch of this run, or a retry
            self._reached = (batch_id - 1, self._latest_start(spark, F.col(BATCH_ID) < batch_id))
        before = self._reached[1]
        starts = [start for start in (before, self._latest_start(spark, F.col(BATCH_ID) == batch_id)) if start is not None]
        if not starts:
            return
        now, end = max(starts), F.col("window_end")
        due = end <= F.timestamp_micros(F.lit(now))
        if before is not None:
            reported = end <= F.timestamp_micros(F.lit(before))
            changed = spark.read.schema(with_batch_id(self.schema)).parquet(self.path).filter((F.col(BATCH_ID) == batch_id) & reported)
            ended = latest_per_key(spark, self.path, self.schema, self.keys).filter(due & ~reported)
            rows = ended.unionByName(changed.drop(BATCH_ID))
        else:
            rows = latest_per_key(spark, self.path, self.schema, self.keys).filter(due)
        write_batch(rows, self.reports, batch_id)
        self._reached = (batch_id, now)


class ResultsTable:
    """``foreachBatch`` sink that upserts each batch's changed windows into a results table.

    A batch only writes its changed rows. Readers take the row of the latest batch for each key, and keys
    compare null-safely, so a null symbol is one key.

    Every ``compact_every`` batches, the rows of the dates that changed lately are merged into one of two
    copies of the table, in turn. The other copy is only read, so a write that fails half-way destroys
    nothing. A date is merged again the next time, so both copies come to hold it. The changes of a batch
    then give way to later ones: there are folders for twice ``compact_every`` batches. So
    the number of files follows the dates in the table, not how long the query has run.
    """

    DATE = "window_date"

    def __init__(
        self, path: str, schema: T.StructType, keys: Sequence[str] = ("window_start", "symbol"), compact_every: int = 16
    ):
        self.changes, self.merged = f"{path}/changes", f"{path}/merged"
        self.schema = schema
        self.keys = tuple(keys)
        self.compact_every = compact_every

    @property
    def table_schema(self) -> T.StructType:
        """The columns of both tables; ``batch_id`` says when a row changed last."""
        places = [T.StructField("slot", T.IntegerType()), T.StructField(self.DATE, T.DateType())]
        return T.StructType([*with_batch_id(self.schema).fields, *places])

    def create(self, spark: SparkSession) -> None:
        for path in (self.changes, self.merged):
            ensure_table(spark, path, self.table_schema, ["slot", self.DATE])

    def _rows(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.table_schema).parquet(path)

    def _latest(self, rows: DataFrame) -> DataFrame:
        """The row of the latest batch for each key, with its batch and date."""
        values = [name for name in [*self.schema.fieldNames(), BATCH_ID] if name not in self.keys]
        return rows.groupBy(self.DATE, *self.keys).agg(*[F.max_by(value, BATCH_ID).alias(value) for value in values])

    def read(self, spark: SparkSession) -> DataFrame:
        rows = self._rows(spark, self.changes).unionByName(self._rows(spark, self.merged))
        return self._latest(rows).select(*self.schema.fieldNames())

    def _write(self, rows: DataFrame, path: str, slot: int) -> None:
        rows = rows.withColumn("slot", F.lit(slot)).select(*self.table_schema.fieldNames())
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("slot", self.DATE).parquet(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumns({BATCH_ID: F.lit(batch_id).cast("long"), self.DATE: utc_date(F.col("window_start"))})
        # Few files per date, and several tasks for a date with many rows.
        self._write(changed.hint("rebalance", self.DATE), self.changes, batch_id % (2 * self.compact_every))
        if (batch_id + 1) % self.compact_every == 0:
            self._compact(batch.sparkSession, batch_id)

    def _compact(self, spark: SparkSession, batch_id: int) -> None:
        written = batch_id // self.compact_every % 2
        changes = self._rows(spark, self.changes).filter(F.col(BATCH_ID) > batch_id - 2 * self.compact_every)
        # Dates as literals, at most one for each day of history, prune the folders that are listed and read.
        dates = [row[self.DATE] for row in changes.select(self.DATE).distinct().collect()]
        kept = self._rows(spark, self.merged).filter((F.col("slot") == 1 - written) & F.col(self.DATE).isin(dates))
        self._write(self._latest(kept.unionByName(changes)).hint("rebalance", self.DATE), self.merged, written)
