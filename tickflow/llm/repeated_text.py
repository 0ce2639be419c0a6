"""Passages that already occur in an earlier document, found exactly, down to single bytes.

Two texts that share a passage of the minimum length also share the anchor that
its bytes select. Texts are dealt into groups once. Each group tells which anchors it has, learns
which of them other texts have too, and sends the stretches of text around those, equal ones
once. Stretches meet by anchor. On the Burrows-Wheeler transform of their text, intervals
with a common prefix are extended backward up to the minimum length, and so tell
which passages are equal. The groups then remove what an earlier document has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.texts import by_size, whole_texts

#: Bytes of an anchor. Every passage holds at least one.
ANCHOR = 20
#: Bytes of text that one transform covers.
SUFFIX_BYTES = 1 << 20
#: Text in a group, and text whose anchors share a bucket, on average. Larger inputs have more of them, not larger ones.
GROUP_BYTES, BUCKET_BYTES = 8 << 20, 16 << 20
#: An anchor with this many stretches is common. Its windows are compared one by one, and meet by their own bytes.
COMMON = 16384

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit integers
_PLACE = np.uint64((1 << 32) - 1)
_ROWS = {
    "bucket": pa.int32(),
    "group_id": pa.int64(),
    "anchors": pa.list_(pa.int64()),
    "counts": pa.list_(pa.int32()),
    "copies": pa.list_(pa.int64()),
    "common": pa.list_(pa.int64()),
    "numbers": pa.list_(pa.int32()),
    "least": pa.list_(pa.int64()),
    "most": pa.list_(pa.int64()),
    "texts": pa.list_(pa.binary()),
    "starts": pa.list_(pa.int32()),
    "ends": pa.list_(pa.int32()),
    "earliest": pa.list_(pa.int64()),
}
_TYPES = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary"}
_ANCHORS = ("bucket", "group_id", "anchors", "counts")
_SHARED = ("group_id", "anchors", "common")
_CUT = ("bucket", "group_id", "anchors", "numbers", "least", "most", "texts")
_FOUND = ("group_id", "numbers", "starts", "ends", "earliest")

_REMOVED = pa.schema({"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()})


def _ddl(names: tuple[str, ...]) -> str:
    types = {name: _ROWS[name] for name in names}
    return ", ".join(f"{n} array<{_TYPES[t.value_type]}>" if pa.types.is_list(t) else f"{n} {_TYPES[t]}" for n, t in types.items())


def _table(names: tuple[str, ...], rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table({name: pa.array(column, _ROWS[name]) for name, column in zip(names, columns)})


def _joined(rows: pa.Table, name: str) -> np.ndarray:
    """The numbers in a column of lists, one list after another; null lists have none."""
    return rows.column(name).combine_chunks().flatten().to_numpy()


def _stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchor, text number, and first and last window of every stretch of windows with one anchor.

    A window is a run of ``length`` bytes, named by where it starts in its text. Its anchor is the
    ``ANCHOR`` bytes in it with the smallest hash, so equal windows have equal anchors.
    """
    sizes = np.array([len(text) for text in texts], np.int64)
    ends = np.cumsum(sizes)
    content = np.frombuffer(b"".join(texts), np.uint8)
    n = len(content) - length + 1
    none = np.empty(0, np.int64)
    if n < 1:
        return none.astype(np.uint64), none, none, none
    powers = np.cumprod(np.full(len(content), _BASE, np.uint64))
    inverse = np.cumprod(np.full(len(content), pow(_BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((content + np.uint64(1)) * powers)])
    hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: len(content) - ANCHOR + 1]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    # The smallest hash of each window; its place decides between equal ones.
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width, span = length - ANCHOR + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span : width - span + n])
    owner = np.repeat(np.arange(len(texts)), sizes)[:n]
    inside = np.arange(n) + length <= ends[owner]
    place = np.where(inside, (least & _PLACE).astype(np.int64), -1)
    first = np.flatnonzero((place != np.concatenate([[-2], place[:-1]])) | (owner != np.concatenate([[-1], owner[:-1]])))
    last = np.concatenate([first[1:], [n]]) - 1
    real = place[first] >= 0
    first, last = first[real], last[real]
    begins = (ends - sizes)[owner[first]]
    return hashes[place[first]], owner[first], first - begins, last - begins


def equal_windows(texts: list[bytes], length: int) -> np.ndarray:
    """A number for every byte of the joined texts, the same wherever ``length`` equal bytes start; -1 near the end of a text.

    Suffixes are put in order by doubling sorted prefixes, which gives the Burrows-Wheeler transform. Intervals
    of suffixes with a common prefix are then extended backward, breadth first, so that common prefixes come by
    increasing length. Suffixes that are alone are not extended, and nothing beyond ``length``.
    """
    sizes = np.array([len(text) + 1 for text in texts])
    marked = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + 1
    marked[np.cumsum(sizes) - 1] = 0  # the end of a text
    n = len(marked)
    padded = np.concatenate([marked, np.zeros(8, np.int64)])
    rank, known = np.zeros(n, np.int64), 7
    for at in range(known):
        rank = rank * 257 + padded[at : at + n]
    while True:
        order = np.argsort(rank)
        ordered = rank[order]
        steps = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = steps
        if known <= length:
            common, prefix = known, rank
        if known >= length:
            break
        behind = np.concatenate([rank[known:], np.zeros(min(known, n), np.int64)])[:n]
        rank = rank * n + behind
        known *= 2
    # The Burrows-Wheeler transform holds the byte before each suffix. Sorted by that byte, with the order
    # kept among equal ones, its rows are the suffixes again: ``before[r]`` is the row that extends backward to row r.
    before = np.argsort(marked[order - 1].astype(np.uint16), kind="stable")
    # Where an interval of rows begins. At first, an interval has the last prefix that is not too long in common.
    begins = np.concatenate([[True], prefix[order[1:]] != prefix[order[:-1]]]) | (marked[order] == 0)
    inner = np.flatnonzero(~begins)
    for _ in range(length - common):
        # All intervals are extended backward by every byte at once: two rows stay
        # together if the rows that they extend were in one interval.
        intervals = np.cumsum(begins)
        parted = intervals[before[inner]] != intervals[before[inner - 1]]
        begins[inner[parted]] = True
        inner = inner[~parted]
        if not len(inner):
            break
    number = np.empty(n, np.int64)
    number[order] = np.cumsum(begins)
    left = np.repeat(np.cumsum(sizes), sizes) - 1 - np.arange(n)
    return np.where(left >= length, number, -1)


def _by_number(home: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The places of every number in ``home``."""
    order = np.argsort(home, kind="stable")
    found, starts = np.unique(home[order], return_index=True)
    if len(found):
        yield from zip(found.tolist(), np.split(order, starts[1:]))


class _Group(NamedTuple):
    """The rows of a group in a fixed order; ``copied`` tells which are copies of an earlier document."""

    doc_ids: list[int | None]
    contents: list[bytes]
    copied: list[bool]

    @classmethod
    def of(cls, texts: pa.Table, told: pa.Table) -> _Group:
        texts = texts.sort_by("key")
        copies = set(_joined(told, "copies").tolist())
        contents = texts.column("text").cast(pa.binary()).to_pylist()
        return cls(texts.column("doc_id").to_pylist(), contents, [key in copies for key in texts.column("key").to_pylist()])

    def stretches(self, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """``_stretches`` of the rows to compare, with the number of the row instead of the text."""
        rows = [row for row, doc_id in enumerate(self.doc_ids) if doc_id is not None and not self.copied[row]]
        for part in by_size(rows, lambda row: len(self.contents[row]), 2 << 20):
            anchors, owner, first, last = _stretches([self.contents[row] for row in part], length)
            yield anchors.view(np.int64), np.array(part, np.int64)[owner], first, last

    def shared(self, told: pa.Table, length: int) -> dict[tuple[int, bytes], list[tuple[int, int]]]:
        """The anchor and text of every stretch that others may have, with the rows and places where it starts."""
        shared, common = np.unique(_joined(told, "anchors")), set(_joined(told, "common").tolist())
        found: dict[tuple[int, bytes], list[tuple[int, int]]] = {}
        for anchors, rows, first, last in self.stretches(length):
            at = np.flatnonzero(np.isin(anchors, shared))
            for anchor, row, a, b in zip(anchors[at].tolist(), rows[at].tolist(), first[at].tolist(), last[at].tolist()):
                content = self.contents[row]
                if anchor not in common:
                    found.setdefault((anchor, content[a : b + length]), []).append((row, a))
                    continue
                for start in range(a, b + 1):
                    window = content[start : start + length]
                    own = int.from_bytes(blake2b(window, digest_size=8).digest(), "little", signed=True)
                    found.setdefault((own, window), []).append((row, start))
        return found


def _bucket(anchors: np.ndarray, buckets: int) -> np.ndarray:
    return (anchors.view(np.uint64) >> np.uint64(32)).astype(np.int64) % buckets


def _list_anchors(texts: pa.Table, told: pa.Table, length: int, buckets: int) -> pa.Table:
    """The different anchors of a group, and how many stretches each has; below 0 if all are in one document."""
    found = list(_Group.of(texts, told).stretches(length)) if texts.num_rows else []
    if not found:
        return _table(_ANCHORS, [])
    anchors, rows = (np.concatenate([part[column] for part in found]) for column in (0, 1))
    order = np.argsort(anchors, kind="stable")
    anchors, rows = anchors[order], rows[order]
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]) if len(anchors) else [])
    ends = np.append(starts[1:], len(anchors))[: len(starts)]
    counts = np.where(rows[starts] == rows[ends - 1], starts - ends, ends - starts)
    anchors, group_id = anchors[starts], texts.column("group_id")[0].as_py()
    return _table(_ANCHORS, [(bucket, group_id, anchors[at], counts[at]) for bucket, at in _by_number(_bucket(anchors, buckets))])


def _share(rows: pa.Table) -> pa.Table:
    """For the groups of one bucket: the anchors that several documents have, and the common ones among them."""
    anchors, counts = _joined(rows, "anchors"), _joined(rows, "counts")
    group = np.repeat(rows.column("group_id").to_numpy(), rows.column("anchors").combine_chunks().value_lengths().to_numpy())
    _, number = np.unique(anchors, return_inverse=True)
    several = np.bincount(number, np.where(counts > 0, 2, 1))[number] > 1
    total = np.bincount(number, np.abs(counts))[number]
    at = np.flatnonzero(several)
    return _table(_SHARED, [(g, anchors[at[own]], anchors[at[own]][total[at[own]] >= COMMON]) for g, own in _by_number(group[at])])


def _cut(texts: pa.Table, told: pa.Table, length: int, buckets: int) -> pa.Table:
    """The text of every stretch of a group that others may have, once, with the smallest and largest document."""
    if not texts.num_rows:
        return _table(_CUT, [])
    group = _Group.of(texts, told)
    found = group.shared(told, length)
    anchors = np.array([anchor for anchor, _ in found], np.int64)
    pieces, ids = [text for _, text in found], [[group.doc_ids[row] for row, _ in places] for places in found.values()]
    least, most = np.array([min(own) for own in ids], np.int64), np.array([max(own) for own in ids], np.int64)
    group_id = texts.column("group_id")[0].as_py()
    rows = []
    for bucket, at in _by_number(_bucket(anchors, buckets)):
        rows.append((bucket, group_id, anchors[at], at.astype(np.int32), least[at], most[at], [pieces[i] for i in at.tolist()]))
    return _table(_CUT, rows)


def _find(rows: pa.Table, length: int) -> pa.Table:
    """For the stretches of one bucket: the runs of windows that an earlier document has, and the earliest one."""
    anchors, numbers, least, most = (_joined(rows, name) for name in ("anchors", "numbers", "least", "most"))
    group = np.repeat(rows.column("group_id").to_numpy(), rows.column("anchors").combine_chunks().value_lengths().to_numpy())
    # Equal stretches of several groups are one text, with the smallest document that has it.
    texts = rows.column("texts").combine_chunks().flatten().dictionary_encode()
    text = texts.indices.to_numpy()
    if not len(text):
        return _table(_FOUND, [])
    by_text = np.argsort(text, kind="stable")
    places = np.searchsorted(text[by_text], np.arange(len(texts.dictionary) + 1))
    first = np.minimum.reduceat(least[by_text], places[:-1])
    sizes = pc.binary_length(texts.dictionary).to_numpy() + 1
    # Texts with one anchor are compared together.
    order = np.argsort(anchors[by_text[places[:-1]]], kind="stable")
    own = anchors[by_text[places[order]]]
    starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
    part = (np.cumsum(sizes[order])[starts] - 1) // SUFFIX_BYTES
    found = []
    for among in np.split(order, starts[np.flatnonzero(np.diff(part)) + 1]):
        number = equal_windows(texts.dictionary.take(pa.array(among)).to_pylist(), length)
        owner = np.repeat(np.arange(len(among)), sizes[among])
        window = np.flatnonzero(number >= 0)
        number, owner = number[window], owner[window]
        earliest = np.full(number.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(earliest, number, first[among][owner])
        by_window = earliest[number]
        begins = np.flatnonzero(np.concatenate([[True], (by_window[1:] != by_window[:-1]) | (owner[1:] != owner[:-1])]))
        ends = np.append(begins[1:], len(window))
        # Every place of a text gets the runs of the text.
        runs = np.searchsorted(owner[begins], np.arange(len(among) + 1))
        copies = np.diff(places)[among][owner[begins]]
        run = np.repeat(np.arange(len(begins)), copies)
        at = by_text[np.repeat(places[among][owner[begins]] - np.cumsum(copies) + copies, copies) + np.arange(len(run))]
        start = window[begins] - window[begins[runs[owner[begins]]]]
        columns = (group[at], numbers[at], start[run], (start + ends - begins)[run], by_window[begins][run])
        found.append(np.stack(columns)[:, columns[-1] < most[at]])
    columns = np.concatenate(found, axis=1)
    return _table(_FOUND, [(g, *(column[at] for column in columns[1:])) for g, at in _by_number(columns[0])])


def _remove(texts: pa.Table, told: pa.Table, length: int) -> pa.Table:
    """The rows of a group without what an earlier document has."""
    if not texts.num_rows:
        return _REMOVED.empty_table()
    group = _Group.of(texts, told)
    places = list(group.shared(told, length).values())
    spans: list[list[tuple[int, int]]] = [[(0, len(text))] if copy else [] for text, copy in zip(group.contents, group.copied)]
    for number, a, b, earliest in zip(*(_joined(told, name).tolist() for name in _FOUND[1:])):
        for row, start in places[number]:
            if earliest < group.doc_ids[row]:
                spans[row].append((start + a, start + b - 1 + length))
    rows = []
    for doc_id, content, own in zip(group.doc_ids, group.contents, spans):
        merged: list[list[int]] = []
        for start, end in sorted(own):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([start, end])
        bounds = [0, *(at for span in merged for at in span), len(content)]
        kept = b"".join(content[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
        rows.append((doc_id, len(content), len(content) - len(kept), len(merged), kept))
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _REMOVED)], schema=_REMOVED)


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document.

    ``kept`` is the text's UTF-8 bytes without each byte that is part of a run of ``length`` bytes which
    also starts in a document with a smaller ``doc_id``. Runs are judged on the whole texts, not on what
    is left of them, and never cross documents. ``n_spans`` counts the removed stretches. Null
    texts are empty. Rows that share a ``doc_id`` do not repeat each other; rows without one are kept
    whole and not compared. An empty table gives an empty one.

    Exact copies are settled by a digest. Whole texts are shuffled once, into groups, and stay there. Only stretches
    with an anchor that occurs again leave their group, equal ones once, so a passage that
    very many documents have costs one row per group.
    """
    spark = documents.sparkSession
    texts = whole_texts(documents).withColumn("key", F.xxhash64("doc_id", "text"))
    about = texts.select("doc_id", "key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("digest")).checkpoint()
    n_bytes = about.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_bytes // BUCKET_BYTES)
    group_id = F.pmod("key", F.lit(n_bytes // GROUP_BYTES + 1)).alias("group_id")
    firsts = about.filter("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = about.join(firsts, "digest").filter(f"doc_id > first_id and n_bytes >= {length}")
    copies = copies.groupBy(group_id).agg(F.collect_set("key").alias("copies")).checkpoint()

    def told(*tables: DataFrame) -> DataFrame:
        """What the groups have to know, as one table."""
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables, copies)

    groups = texts.select("*", group_id).groupBy("group_id")

    def in_groups(step: Callable, known: DataFrame, schema: str, *options: int) -> DataFrame:
        return groups.cogroup(known.groupBy("group_id")).applyInArrow(lambda rows, other: step(rows, other, length, *options), schema)

    # One query for all steps, so that the groups' texts are shuffled once.
    anchors = in_groups(_list_anchors, told(), _ddl(_ANCHORS), buckets)
    shared = anchors.groupBy("bucket").applyInArrow(_share, _ddl(_SHARED))
    stretches = in_groups(_cut, told(shared), _ddl(_CUT), buckets)
    found = stretches.groupBy("bucket").applyInArrow(lambda rows: _find(rows, length), _ddl(_FOUND))
    return in_groups(_remove, told(shared, found), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
