"""From raw documents to training tokens: five stages, each written as Parquet and read again by the next.

Every stage is a function of the session, the documents that its predecessor
kept, and the folder with the tables ``documents``, ``labels`` and
``benchmark``. All but the last return the columns of ``documents``. Rows are judged
one by one: a ``doc_id`` may be missing, or occur again with the same or another text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm import byte_pairs, decontamination, near_duplicates, quality, secret_scan
from tickflow.llm.jobs import QUALITY_THRESHOLD
from tickflow.session import new_run_folder


def _keyed(docs: DataFrame) -> DataFrame:
    """Every row of a Parquet table as ``row``, with a ``key`` of its own.

    The key is the row's place in the stored files, so it is the same in every scan and
    retry, whatever ``doc_id`` holds. Files are numbered in the order of their paths.
    """
    path = F.col("_metadata.file_path")
    files = docs.select(path.alias("path")).distinct()
    files = files.select("path", F.row_number().over(Window.orderBy("path")).cast("long").alias("file")).checkpoint()
    placed = docs.select(F.struct(*docs.columns).alias("row"), path.alias("path"), F.col("_metadata.row_index").alias("at"))
    return placed.join(F.broadcast(files), "path").select((F.shiftleft("file", 40) + F.col("at")).alias("key"), "row")


def _texts(rows: DataFrame) -> DataFrame:
    """The texts of keyed rows for an operator, with the key as ``doc_id``."""
    return rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text"))


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents of keyed rows whose key is not a ``doc_id`` of ``rejected``."""
    return rows.join(rejected.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learnt from ``labels``, rejects."""
    rows = _keyed(docs)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    labels = rows.select("key", "row.doc_id").join(labels, "doc_id").select(F.col("key").alias("doc_id"), "quality")
    return _without(rows, quality.score_quality(_texts(rows), labels, F.lit(False)).filter(F.col("score") < QUALITY_THRESHOLD))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles: the one with the smallest ``doc_id``."""
    rows = _keyed(docs)
    groups = near_duplicates.near_duplicates(_texts(rows)).select(F.col("doc_id").alias("key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = groups.join(rows.select("key", "row.doc_id"), "key").groupBy("component_id").agg(F.min(order)["key"].alias("key"))
    return rows.join(first, "key", "left_semi").select("row.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = _keyed(docs)
    return _without(rows, decontamination.find_leaks(_texts(rows), spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts, and correct the lengths."""
    models = secret_scan.train_markov_models(secret_scan.text_samples(docs))
    masked = secret_scan.mask_secrets(docs, models)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text."""
    return byte_pairs.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    folder = new_run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
