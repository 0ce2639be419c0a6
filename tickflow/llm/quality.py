"""A quality classifier for texts: gradient-boosted trees over simple statistics of each document."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.texts import by_size, texts_of, whole_texts

#: What the classifier knows of a text, in the order of ``text_statistics``.
STATISTICS = (
    "log_bytes", "log_words", "mean_word", "longest_word", "distinct_words", "top_word", "capital_words", "odd_ends",
    "lines", "repeated_lines", "upper", "lower", "digits", "spaces", "newlines", "exclamation", "periods_commas",
    "brackets_pipes", "other_marks", "non_ascii", "entropy",
)
#: Labelled documents that the classifier is fitted to at most; the sample is drawn by a hash of ``doc_id``.
TRAINING_ROWS = 50_000

_GROUPS = [
    np.frombuffer(marks, np.uint8)
    for marks in (
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n\r", b"!", b".,",
        b"<>[]{}()|", b"\"#$%&'*+-/:;=?@\\^_`~", bytes(range(128, 256)),
    )
]


def text_statistics(text: str) -> list[float]:
    """The ``STATISTICS`` of one text; all are 0 for an empty one."""
    if not text:
        return [0.0] * len(STATISTICS)
    content = text.encode()
    share = np.bincount(np.frombuffer(content, np.uint8), minlength=256) / len(content)
    words, lines = text.split(), [line for line in text.split("\n") if line]
    n_words = max(len(words), 1)
    counts = Counter(words)
    present = share[share > 0]
    return [
        np.log1p(len(content)),
        np.log1p(len(words)),
        sum(map(len, words)) / n_words,
        min(max(map(len, words), default=0), 1000),
        len(counts) / n_words,
        max(counts.values(), default=0) / n_words,
        sum(map(str.isupper, words)) / n_words,
        sum(not word[-1].isalnum() for word in words) / n_words,
        np.log1p(len(lines)),
        1 - len(set(lines)) / max(len(lines), 1),
        *(share[group].sum() for group in _GROUPS),
        -(present * np.log2(present)).sum(),
    ]


def statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` (an array of floats, see ``STATISTICS``) of every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_size(texts_of(batches), lambda text: text.n_bytes + 256, 8 << 20):
            rows = [text_statistics(text.content.as_py()) for text in part]
            yield pa.RecordBatch.from_arrays(
                [pa.array([text.doc_id for text in part], pa.int64()), pa.array(rows, pa.list_(pa.float32()))],
                ["doc_id", "statistics"],
            )

    return whole_texts(documents).mapInArrow(describe, "doc_id long, statistics array<float>")


@dataclass
class BoostedTrees:
    """Trees of one depth, flattened: node ``n`` of a tree has the children ``2n + 1`` and ``2n + 2``."""

    base: float
    features: np.ndarray  # trees x inner nodes
    thresholds: np.ndarray  # trees x inner nodes; larger values go right
    leaves: np.ndarray  # trees x leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row; all rows walk down a tree together."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 32, rate: float = 0.15
) -> BoostedTrees:
    """Fit to 0/1 labels by histogram gradient boosting with the logistic loss.

    Every feature is cut into ``bins`` at its quantiles. Each level of a tree
    sums gradients per node and bin and takes the best cut of every node. The
    result depends on the set of rows, not on chance. With labels of one class
    alone, or none, every row gets the same score.
    """
    inner = 2**depth - 1
    mean = (labels.sum() + 1) / (len(labels) + 2) if len(labels) else 0.999
    model = BoostedTrees(
        float(np.log(mean / (1 - mean))),
        np.zeros((trees, inner), np.int64),
        np.full((trees, inner), np.inf),
        np.zeros((trees, inner + 1)),
    )
    if len(np.unique(labels)) < 2:
        return model
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T.astype(np.float32)
    binned = np.stack([np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, rows.T)])
    total = np.full(len(rows), model.base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = (node - first) * bins
            g = np.stack([np.bincount(at + column, gradient, width * bins) for column in binned])
            w = np.stack([np.bincount(at + column, weight, width * bins) for column in binned])
            g, w = (x.reshape(len(binned), width, bins).cumsum(axis=2) for x in (g, w))
            g_all, w_all = g[:, :, -1:], w[:, :, -1:]
            gain = g**2 / (w + 1) + (g_all - g) ** 2 / (w_all - w + 1) - g_all**2 / (w_all + 1)
            gain[(w < 1) | (w_all - w < 1)] = 0
            gain = gain[:, :, :-1].transpose(1, 0, 2).reshape(width, -1)
            feature, cut = np.divmod(gain.argmax(axis=1), bins - 1)
            useful = gain.max(axis=1) > 1e-6
            model.features[tree, first : first + width] = feature
            model.thresholds[tree, first : first + width] = np.where(useful, cuts[feature, cut], np.inf)
            own = node - first
            right = useful[own] & (binned[feature[own], np.arange(len(rows))] > cut[own])
            node = 2 * node + 1 + right
        leaf = node - inner
        g, w = (np.bincount(leaf, x, inner + 1) for x in (gradient, weight))
        model.leaves[tree] = rate * g / (w + 1)
        total += model.leaves[tree][leaf]
    return model


def score_quality(documents: DataFrame, labels: DataFrame, held_out: Column, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, held_out, score`` for every document; a higher score makes label 1 likelier.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0) for some documents. Rows
    for which ``held_out``, a condition on ``doc_id``, is true are never learnt
    from, so they can measure the classifier. Null labels are ignored. Null and
    empty texts are scored like any other. Without labels every score is close to 1,
    so that nothing is rejected without evidence. Repeated rows give repeated results.

    Statistics are taken of every document in one scan and kept in a checkpoint.
    At most ``training_rows`` labelled rows of them, chosen by a hash, go to the
    driver, where the trees are fitted; the tasks then score all rows.
    """
    found = statistics(documents).withColumn("held_out", F.coalesce(held_out, F.lit(False))).checkpoint()
    learnt = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("quality"))
    sample = (
        found.filter(~F.col("held_out"))
        .join(learnt.filter("quality is not null"), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "quality")
        .limit(training_rows)
        .select("quality", "statistics")
        .toArrow()
    )
    rows = np.array(sample.column("statistics").to_pylist(), np.float32).reshape(-1, len(STATISTICS))
    model = fit_trees(rows, (np.array(sample.column("quality").to_pylist(), np.int64) > 0).astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(model.score(values), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score"])

    return found.mapInArrow(score, "doc_id long, held_out boolean, score double")
