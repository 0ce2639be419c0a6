"""Byte-level BPE over a whole corpus, encoding every distinct word once, and decoding it again."""

from __future__ import annotations

import base64
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.texts import by_size, texts_of, whole_texts

#: The split pattern of the vocabularies that come as tiktoken rank files.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: UTF-8 bytes of the texts that share one word list.
BLOCK_BYTES = 16 << 20
#: Distinct words whose ids a task remembers.
KNOWN_WORDS = 200_000
#: Documents whose ids or bytes are put together at once.
DOCUMENTS_AT_ONCE = 256

#: Some of the distinct words of a block of texts, with the codes that stand for them.
#: ``block_sum`` is a checksum of the block's codes.
_WORDS = pa.schema(
    {"bucket": pa.int32(), "block": pa.int64(), "block_sum": pa.int64(), "codes": pa.binary(), "words": pa.list_(pa.string())}
)
_WORDS_DDL = "bucket int, block long, block_sum long, codes binary, words array<string>"
#: Two kinds of rows that meet again in their block: words with their ids, and the documents as word codes.
_IDS = pa.schema(
    {
        "block": pa.int64(),
        "block_sum": pa.int64(),
        "codes": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "n_words": pa.list_(pa.int64()),
        "ids": pa.binary(),
        "n_ids": pa.list_(pa.int32()),
    }
)
_IDS_DDL = "block long, block_sum long, codes binary, doc_ids array<long>, n_words array<long>, ids binary, n_ids array<int>"
_ENCODED = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()})


def load_ranks(ranks_file: str) -> dict[bytes, int]:
    """The bytes and id of every token of a tiktoken rank file."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(codes: np.ndarray) -> bytes:
    """32-bit codes as compressed byte planes: most codes are small, so most planes are nearly empty."""
    planes = np.ascontiguousarray(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * count, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def _runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given runs of ``values``, one after another."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())]


def _binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each two bounds."""
    large = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(values)])
    return large.cast(pa.binary())


def _row(schema: pa.Schema, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([columns], schema)


class _Block(NamedTuple):
    """Texts as codes of their words, which are numbered as they first occur."""

    number: int
    doc_ids: list[int | None]
    n_words: list[int]
    codes: np.ndarray
    words: pa.StringArray

    def row(self, schema: pa.Schema, **columns) -> pa.RecordBatch:
        return _row(schema, block=self.number, block_sum=zlib.crc32(self.codes), **columns)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    import regex

    pattern = regex.compile(WORD_PATTERN)
    filled = (batch for batch in batches if batch.num_rows)
    if (start := next(filled, None)) is None:
        return
    first = start.column("part")[0].as_py() << 32
    whole = texts_of(chain([start], filled))
    for number, texts in enumerate(by_size(whole, lambda text: text.n_bytes + 64, BLOCK_BYTES), first):
        seen: dict[str, int] = {}
        codes, n_words = array("I"), []
        for text in texts:
            words = pattern.findall(text.content.as_py())
            codes.extend([seen.setdefault(word, len(seen)) for word in words])
            n_words.append(len(words))
        different = pa.array(seen, pa.string())
        del seen
        yield _Block(number, [text.doc_id for text in texts], n_words, np.frombuffer(codes, np.uint32), different)


def _spell_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        yield block.row(_IDS, codes=_pack(block.codes), doc_ids=block.doc_ids, n_words=block.n_words)


def _list_words(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        spelled = block.words.cast(pa.binary())
        homes = np.fromiter((zlib.crc32(word.as_buffer()) % buckets for word in spelled), np.int32, len(spelled))
        for bucket in np.unique(homes).tolist():
            codes = np.flatnonzero(homes == bucket)
            yield block.row(_WORDS, bucket=bucket, codes=_pack(codes), words=block.words.take(pa.array(codes)).to_pylist())


def _encode_words(batches: Iterator[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    import tiktoken

    encoding = tiktoken.Encoding("", pat_str=WORD_PATTERN, mergeable_ranks=load_ranks(ranks_file), special_tokens={})
    known: dict[str, bytes] = {}
    for row in (batch.slice(at, 1).to_pylist()[0] for batch in batches for at in range(batch.num_rows)):
        if len(known) > KNOWN_WORDS:
            known.clear()
        ids = []
        for word in row.pop("words"):
            if (own := known.get(word)) is None:
                own = known[word] = np.array(encoding.encode_ordinary(word), "<u4").tobytes()
            ids.append(own)
        del row["bucket"]
        yield _row(_IDS, **row, ids=_pack(np.frombuffer(b"".join(ids), "<u4")), n_ids=[len(own) // 4 for own in ids])


def _join_ids(rows: pa.Table) -> pa.Table:
    """A block's documents as token ids: each word code is replaced by the ids of its word."""
    if len(set(rows["block_sum"].to_pylist())) != 1:
        raise RuntimeError("the documents came in another order when they were read again; store them in a table first")
    known, documents = [], {}
    for row in rows.drop_columns(["block", "block_sum"]).to_pylist():
        if row["n_ids"] is None:
            documents = row | {"codes": _unpack(row["codes"], sum(row["n_words"]))}
        else:
            n_ids = np.array(row["n_ids"], np.int64)
            known.append((_unpack(row["codes"], len(n_ids)), n_ids, _unpack(row["ids"], n_ids.sum())))
    n_words = np.array(documents["n_words"], np.int64)
    if not known:
        return pa.Table.from_pydict({"doc_id": documents["doc_ids"], "n_tokens": 0 * n_words, "ids": [b""] * len(n_words)}, _ENCODED)
    codes, n_ids, ids = map(np.concatenate, zip(*known))
    starts, lengths = np.empty_like(n_ids), np.empty_like(n_ids)
    starts[codes], lengths[codes] = np.cumsum(n_ids) - n_ids, n_ids
    ends, batches = np.cumsum(n_words), []
    for at in range(0, len(n_words), DOCUMENTS_AT_ONCE):
        own = slice(at, at + DOCUMENTS_AT_ONCE)
        words = documents["codes"][ends[at] - n_words[at] : ends[own][-1]]
        word_ends = np.concatenate([[0], np.cumsum(lengths[words])])
        bounds = word_ends[np.concatenate([[0], np.cumsum(n_words[own])])]
        encoded = _binaries(_runs(ids, starts[words], lengths[words]).astype("<u4", copy=False), 4 * bounds)
        batches.append(pa.RecordBatch.from_arrays([pa.array(documents["doc_ids"][own], pa.int64()), np.diff(bounds), encoded], schema=_ENCODED))
    return pa.Table.from_batches(batches)


def encode(documents: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every document; ``ids`` holds little-endian unsigned 32-bit integers.

    ``ranks_file`` is a tiktoken rank file that every executor can read. The ids
    are those of the words of ``WORD_PATTERN``, without special tokens. A null or
    empty text has no ids, and repeated rows give repeated results. ``documents``
    should come from a stored table, so that it has the same rows in the same order whenever it is read;
    otherwise the job fails.

    Tasks split blocks of texts into words. The distinct words of all blocks are
    dealt out by word, so that each is encoded in one place however often it
    occurs, and a very common word costs one entry per block. The ids return to
    their block, which puts them back in the order of the text. Blocks, not
    texts or words, meet in one task, and their size is bounded. The texts are split twice, for
    their words and for the order of these, which moves half as much data as carrying the order along.
    """
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = whole_texts(documents).withColumn("part", F.spark_partition_id())
    words = texts.mapInArrow(lambda batches: _list_words(batches, buckets), _WORDS_DDL)
    encoded = words.repartition("bucket").mapInArrow(lambda batches: _encode_words(batches, ranks_file), _IDS_DDL)
    met = encoded.unionByName(texts.mapInArrow(_spell_documents, _IDS_DDL))
    return met.groupBy("block").applyInArrow(_join_ids, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """The rows of ``encoded`` (with the columns of ``encode``) as ``doc_id, n_tokens, ids, decoded``.

    ``decoded`` holds the bytes of the tokens one after another. Null ids give null.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = load_ranks(ranks_file)
        lengths = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        lengths[list(ranks.values())] = [len(token) for token in ranks]
        table = np.frombuffer(b"".join(sorted(ranks, key=ranks.__getitem__)), np.uint8)
        starts = np.cumsum(lengths) - lengths
        for batch in (batch.slice(at, DOCUMENTS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE)):
            decoded = []
            for packed in batch.column("ids"):
                ids = np.frombuffer(packed.as_buffer() or b"", "<u4")
                decoded.append(_runs(table, starts[ids], lengths[ids]).tobytes() if packed.is_valid else None)
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    rows = encoded.select("doc_id", "n_tokens", "ids")
    return rows.mapInArrow(decode_batches, "doc_id long, n_tokens long, ids binary, decoded binary")
