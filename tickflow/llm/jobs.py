"""The text operators applied to the tables of a folder.

Each job takes a session and a folder of ``<table>.parquet`` tables and returns
one row per document, with digests where the operator itself returns texts, spans
or ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import checkpoint_root
from tickflow.llm import (
    byte_pairs,
    collocations,
    decontamination,
    fingerprints,
    lexical_search,
    near_duplicates,
    permutation_index,
    personal_data,
    quality,
    repeated_text,
    secret_scan,
    token_counts,
)


def _table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    checkpoint_root(spark)  # the operators need one
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _tokenizer(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed 1024: ``doc_id, n_bytes, n_tokens, over_limit``."""
    return token_counts.token_counts(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded: ``doc_id, n_tokens`` with digests of the ids and of the decoded bytes."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    decoded = byte_pairs.decode(byte_pairs.encode(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    """The number of spans of a kind, as ``n_<kind>``."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the certain spans, and all spans as text."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda span: span["base"])
    return found.select(
        "doc_id",
        *(_count(base, kind) for kind in personal_data.KINDS),
        F.sha2(_written(base), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )


#: Documents with a lower quality score are rejected.
QUALITY_THRESHOLD = 0.7


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from three quarters of the labelled ones.

    ``doc_id, held_out, score, predicted``; rows held out from learning show how well the classifier does.
    """
    scored = quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), _held_out())
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def _held_out() -> Column:
    """A quarter of all documents, by a checksum of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the certain spans, and all spans as text."""
    documents = _table(spark, folder, "documents")
    models = secret_scan.train_markov_models(secret_scan.text_samples(documents))
    found = secret_scan.find_secrets(documents, models)
    base = F.filter("spans", lambda span: span["kind"] != "random")
    return found.select(
        "doc_id",
        *(_count(base, kind) for kind in ("assign", "access", "hex")),
        F.sha2(_written(base), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, with their likeness and that to the next document."""
    texts = fingerprints.edited_texts(_table(spark, folder, "documents"))
    about = texts.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    found = about.join(fingerprints.fingerprints(texts, ["text", "edited"]), "doc_id", "left").checkpoint()
    following = found.select(F.col("doc_id").alias("next_id"), F.col("text").alias("next_text"))
    return found.join(following, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.as_text(F.col("text")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        fingerprints.likeness(F.col("text"), F.col("next_text")).alias("near_next"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the best passage."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents of whose three-word shingles at least 85% are the same: ``doc_id, n_shingles, component_id, kept``."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=3, similarity=0.85)


def document_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 bytes or more that an earlier one has: counts, and a digest of the rest."""
    removed = repeated_text.remove_repeats(_table(spark, folder, "documents"), 50)
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most: ``lang, rank, phrase, a, l, r, n, score``."""
    return collocations.collocations(_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best: ``item_id, rank, doc_id, score``."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth one, by inner product: ``query_id, rank, vec_id, score``."""
    vectors = permutation_index.usable_vectors(_table(spark, folder, "embeddings"))
    index = permutation_index.index_vectors(vectors, permutation_index.choose_pivots(vectors)).checkpoint()
    return permutation_index.search(index, index.filter("vec_id % 20 = 0"))
