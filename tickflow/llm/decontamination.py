"""Passages of benchmarks in training documents, found even where single words were replaced.

Fixed masks lay gaps over a few neighbouring words and hash the rest. Equal
hashes of a document and a benchmark item point to a shared passage, whose
words are then compared one by one. Everything here is made of Spark's
built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.texts import whole_texts

#: Words that count within a seed. Whichever word of every five is replaced, one of the masks fits in between.
MASKS = ((0, 1, 2, 3, 5), (0, 1, 3, 4, 5))
#: Further masks for items with fewer than ``SHORT`` words, which have less room for them.
SHORT_MASKS = ((0, 1, 2, 3, 4), (0, 2, 3, 4, 5), (0, 1, 2, 4, 5), (0, 1, 2, 3, 6))
LEAST_WORDS, SHORT = 6, 13
#: Benchmark seeds up to which they are copied to every executor (about 100 MB); more are joined by shuffling.
BROADCAST_SEEDS = 2_000_000


def _words(text: Column) -> Column:
    """Lower-case words without marks; leading marks leave no empty word."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _seeds(words: Column, masks: tuple[tuple[int, ...], ...]) -> Column:
    """For every mask the hashes of the masked words, one for each place where it fits."""

    def seed(words: Column, mask: tuple[int, ...]) -> Callable[[Column], Column]:
        masked = F.lit(sum(1 << offset for offset in mask))
        return lambda at: F.xxhash64(masked, *(F.get(words, at + offset) for offset in mask))

    def seeds(words: Column) -> Column:
        def fitting(mask: tuple[int, ...]) -> Column:
            places = F.sequence(F.lit(0), F.greatest(F.size(words) - mask[-1] - 1, F.lit(0)))
            return F.transform(F.when(F.size(words) > mask[-1], places).otherwise(F.array().cast("array<int>")), seed(words, mask))

        return F.array(*map(fitting, masks))

    # As the variable of a lambda the words are split once, not again for each place.
    return F.transform(F.array(words), seeds)[0]


def _seed_rows(texts: DataFrame, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """``texts`` with a row for every mask and place: the place ``at``, its ``seed``, and the one ``before`` it with that mask."""
    seeds = texts.select("*", F.explode(_seeds(_words(F.col("text")), masks)).alias("seeds"))
    places = seeds.select("*", F.posexplode("seeds").alias("at", "seed"))
    return places.withColumn("before", F.get("seeds", F.col("at") - 1)).drop("seeds")


def _alignments(texts: DataFrame, known: DataFrame, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """``doc_id, text, item_id, shift`` for each way that a document and an item line up with an equal seed.

    Neighbouring equal seeds line up alike, so only the first of them gives a row. Where seeds are looked up
    without moving documents, that row takes the text along, and only documents with a hit are copied.
    """
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    seeds = _seed_rows(texts, masks)
    if known.count() <= BROADCAST_SEEDS:
        first = F.coalesce(F.col("before") != F.col("item_before"), F.lit(True))
        return seeds.join(F.broadcast(known), "seed").filter(first).select("doc_id", "text", "item_id", shift)
    hits = seeds.select("doc_id", "at", "seed").join(known, "seed")
    return texts.join(hits.select("doc_id", "item_id", shift).distinct(), "doc_id")


def _equal_word(word: Column, at: Column) -> Column:
    """1 if the document has ``word`` at the place that lines up with ``at``, else 0."""
    return F.coalesce((F.get("words", F.col("shift") + at) == word).cast("int"), F.lit(0))


def find_leaks(documents: DataFrame, benchmark: DataFrame, length: int = 13, similarity: float = 0.8) -> DataFrame:
    """``doc_id, item_id, start, n_words, n_equal`` for every document that holds a passage of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. A passage is a stretch of
    ``length`` words (or a whole item with fewer) of which at least ``similarity`` are
    equal, word for word, with at most single words replaced (in whole short items, any words). Case and marks do not
    count. Each pair of document and item gives one row with its best passage:
    where it starts among the document's words, its length and the equal words. Items of fewer
    than 6 words cannot be told from chance and never match. Null texts are empty. Rows
    with one ``doc_id``, or one ``item_id``, are judged apart and their best passage counts.
    Rows without an id are left out.

    Every place of every document is hashed and looked up among the benchmark's
    seeds. These are copied to all executors only if counted to be few. Only documents
    with a hit are compared word by word, once for each way that the two texts line up.
    """
    texts = whole_texts(documents).filter("doc_id is not null")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    items = items.filter(F.size(_words(F.col("text"))) >= LEAST_WORDS)
    # Only short items need all masks, and few benchmarks have any.
    masks = MASKS + (() if items.filter(F.size(_words(F.col("text"))) < SHORT).isEmpty() else SHORT_MASKS)
    known = _seed_rows(items, masks).select("item_id", F.col("at").alias("item_at"), "seed", F.col("before").alias("item_before"))
    aligned = _alignments(texts, known.distinct().checkpoint(), masks)

    # Which words of an item are equal in the document. Several hits of one alignment give the same row.
    pairings = (
        aligned.select("doc_id", "item_id", "shift", _words(F.col("text")).alias("words"))
        .join(items.select("item_id", _words(F.col("text")).alias("item")), "item_id")
        .select("doc_id", "item_id", "shift", F.transform("item", _equal_word).alias("equals"))
        .distinct()
    )
    compared = pairings.withColumn("pairing", F.monotonically_increasing_id()).select(
        "pairing",
        "doc_id",
        "item_id",
        "shift",
        F.least(F.lit(length), F.size("equals")).alias("n_words"),
        F.posexplode("equals").alias("at", "equal"),
    )
    compared = compared.withColumn("start", F.col("shift") + F.col("at")).drop("shift")
    stretch = Window.partitionBy("pairing").orderBy("at").rowsBetween(0, length - 1)
    passages = compared.withColumns({"n_equal": F.sum("equal").over(stretch), "n": F.count("equal").over(stretch)})
    return (
        passages.filter((F.col("n") == F.col("n_words")) & (F.col("n_equal") >= F.ceil(F.col("n_words") * F.lit(similarity))))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("n_equal", (-F.col("start")).alias("before"), "n_words")).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.before")).alias("start"), "best.n_words", "best.n_equal")
    )
