"""Exact ranked search of whole documents for many query texts at once, by a search of two trees."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.texts import by_size, texts_of, whole_texts

#: Bytes of query texts that are searched for in one pass over the documents.
ITEM_BYTES = 8 << 20
#: Cells of the table of documents by terms that a task holds at once, and documents in it at most.
TABLE_CELLS, TABLE_DOCUMENTS = 1 << 23, 4096
#: Children of a node, in both trees.
FANOUT = 16

#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest becomes a space.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

_VECTORS = pa.schema({"doc_id": pa.int64(), "n": pa.int64(), "terms": pa.list_(pa.int32()), "counts": pa.list_(pa.int32())})
_FOUND = pa.schema({"item": pa.int64(), "item_id": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()})
_FOUND_DDL = "item long, item_id long, doc_id long, score long"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters (A-Z as a-z), digits and other characters beyond ASCII."""
    return text.translate(_FOLD).split()


def _vectors(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number ``n`` of terms, and which terms of the vocabulary occur how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in by_size(texts_of(batches), lambda text: text.n_bytes, 4 << 20):
            rows = []
            for text in texts:
                words = terms_of(text.content.as_buffer().to_pybytes())
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                rows.append((text.doc_id, len(words), list(found), list(found.values())))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _VECTORS)], schema=_VECTORS)

    return whole_texts(documents).mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


class _Tree:
    """Rows of a table in a hierarchy whose nodes hold the maximum of every column over their rows.

    Level 0 is the root, the last level holds the rows themselves.
    """

    def __init__(self, table: np.ndarray) -> None:
        self.levels = [table]
        while len(self.levels[0]) > 1:
            self.levels.insert(0, self.over_children(np.maximum, self.levels[0]))
        self.last = len(self.levels) - 1

    @staticmethod
    def over_children(combine: np.ufunc, rows: np.ndarray) -> np.ndarray:
        """One row for each node, combined from those of its children."""
        return combine.reduceat(rows, np.arange(0, len(rows), FANOUT), axis=0)

    def children(self, level: int, nodes: np.ndarray) -> tuple[int, np.ndarray]:
        """The next level and the nodes' children there; rows are their own children."""
        if level == self.last:
            return level, nodes
        below = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        return level + 1, below[below < len(self.levels[level + 1])]


class _Best:
    """The ``k`` best documents of each item so far, by score and then ``doc_id``."""

    def __init__(self, items: int, k: int) -> None:
        self.k = k
        self.scores = [np.zeros(0, np.int64)] * items
        self.doc_ids = [np.zeros(0, np.int64)] * items
        self.weakest = np.ones(items, np.int64)  # a score has to be above 0

    def add(self, item: int, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        good = scores >= self.weakest[item]
        scores = np.concatenate([self.scores[item], scores[good]])
        doc_ids = np.concatenate([self.doc_ids[item], doc_ids[good]])
        order = np.lexsort((doc_ids, -scores))[: self.k]
        self.scores[item], self.doc_ids[item] = scores[order], doc_ids[order]
        if len(order) == self.k:
            self.weakest[item] = scores[order[-1]]


def _search(items: _Tree, documents: _Tree, doc_ids: np.ndarray, best: _Best) -> None:
    """Compare the trees from their roots down, leaving out pairs of nodes that cannot hold a result.

    The product of two nodes' maxima is at least the score of every item with every document below them.
    """
    weakest = [best.weakest]
    while len(weakest) < len(items.levels):
        weakest.insert(0, _Tree.over_children(np.minimum, weakest[0]))

    def visit(item_level: int, item: int, level: int, nodes: np.ndarray) -> None:
        weights = items.levels[item_level][item]
        terms = np.flatnonzero(weights)
        bounds = documents.levels[level][np.ix_(nodes, terms)].astype(np.int64) @ weights[terms]
        if item_level == items.last and level == documents.last:
            best.add(item, bounds, doc_ids[nodes])
            return
        nodes = nodes[bounds >= weakest[item_level][item]]
        if len(nodes):
            level, nodes = documents.children(level, nodes)
            item_level, below = items.children(item_level, np.array([item]))
            for child in below:
                visit(item_level, child, level, nodes)

    visit(0, 0, 0, np.zeros(1, np.int64))


def _search_block(documents: DataFrame, items: list[tuple[int, int | None, bytes]], k: int) -> DataFrame:
    """The best documents of every task for each of some items, which have at least one term each."""
    vocabulary: dict[bytes, int] = {}
    wanted = [Counter(vocabulary.setdefault(term, len(vocabulary)) for term in terms_of(text)) for *_, text in items]
    vectors = _vectors(documents, vocabulary).checkpoint()
    size = vectors.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    n_documents, n_terms = size["documents"], size["terms"] or 1
    holding = [0] * len(vocabulary)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in holding], np.int64)
    table = np.zeros((len(items), len(vocabulary)), np.int64)
    for row, counts in enumerate(wanted):
        table[row, list(counts)] = list(counts.values())
    table *= weight
    order = np.argsort(table.argmax(axis=1), kind="stable")  # items with the same strongest term lie together
    table, keys = table[order], [items[at][:2] for at in order]
    chunk = max(1, min(TABLE_DOCUMENTS, TABLE_CELLS // len(vocabulary)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_tree, best = _Tree(table), _Best(len(table), k)
        for batch in (batch.slice(at, chunk) for batch in batches for at in range(0, batch.num_rows, chunk)):
            terms = batch.column("terms").flatten().to_numpy()
            counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
            length = 100 - 25 + 25 * batch.column("n").to_numpy() * n_documents // n_terms
            n_found = pc.list_value_length(batch.column("terms")).to_numpy()
            row = np.repeat(np.arange(batch.num_rows), n_found)
            impact = 1_000_000_000 * counts // (1000 * counts + 12 * length[row])
            # Documents with the same strongest term lie together.
            strongest = np.lexsort((-impact * weight[terms], row))[np.cumsum(n_found) - n_found]
            place = np.empty(batch.num_rows, np.int64)
            place[order := np.argsort(terms[strongest], kind="stable")] = np.arange(batch.num_rows)
            impacts = np.zeros((batch.num_rows, len(weight)), np.int32)
            impacts[place[row], terms] = impact
            _search(item_tree, _Tree(impacts), batch.column("doc_id").to_numpy(zero_copy_only=False)[order], best)
        for (item, item_id), doc_ids, scores in zip(keys, best.doc_ids, best.scores):
            columns = [item] * len(scores), [item_id] * len(scores), doc_ids, scores
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_FOUND)

    return vectors.filter(F.size("terms") > 0).mapInArrow(search, _FOUND_DDL)


def search(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item: ``item_id, rank, doc_id, score``.

    ``documents`` has ``doc_id`` (never null) and ``text``; ``items`` has ``item_id`` and ``text``. A document scores for
    every term that it shares with the item, by how rare the term is and how often it occurs for the
    document's length. Equal scores are ranked by ``doc_id``. Null texts have no terms, and items without
    results have no rows. Every row is an item or document of its own, also if ids repeat.

    Items pass through the driver in blocks of bounded size, and each block is searched for in one pass
    over the documents. Tasks arrange items and documents in trees, by their strongest terms, and
    compare them from the roots down. Whatever cannot reach the ``k`` best of its items is left out
    early, which never changes a result.
    """
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"))
    texts = ((number, row["item_id"], row["text"].encode()) for number, row in enumerate(rows.toLocalIterator()))
    found = documents.sparkSession.createDataFrame([], _FOUND_DDL)
    for block in by_size((item for item in texts if terms_of(item[2])), lambda item: len(item[2]), ITEM_BYTES):
        found = found.unionByName(_search_block(documents, block, k))
    found = _best(found.withColumn("part", F.spark_partition_id() % 64), ["item", "part"], k)  # not all of an item at once
    return _best(found, ["item"], k).select("item_id", "rank", "doc_id", "score")


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
