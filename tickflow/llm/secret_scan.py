"""Secrets in texts: assigned passwords and keys, access key ids, hex strings and other random-looking strings.

Patterns find the certain spans. Strings without such a sign are judged by two
Markov models of their characters, one of random strings and one of ordinary
identifiers: the log-likelihood ratio says which model explains a string better.
Everything here is made of Spark's built-in functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.texts import whole_texts
from tickflow.session import new_run_folder

KINDS = ("assign", "access", "hex", "random")

#: What secrets are assigned to, in upper or lower case.
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: The value that is assigned is the second group.
_ASSIGN = rf"""((?i:{"|".join(_NAMES)}))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = r"AKIA[A-Z0-9]{12,}"
_HEX = r"[0-9a-f]{32,}"
#: Whole strings of 20 characters or more that have both a digit and a letter.
_MIXED = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"
#: An ordinary long word.
_IDENTIFIER = r"[A-Za-z][A-Za-z0-9_-]{9,}"
#: The characters that the models tell apart; all others count as one more.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_STATES = len(ALPHABET) + 1

_SPANS = "array<struct<start:int, kind_order:int, end:int, kind:string, value:string>>"


def _matches(pattern: str, group: int = 0) -> Column:
    """All matches of ``pattern`` in ``text``, or what ``group`` holds of each.

    Looking for fixed words is much cheaper than trying a choice of them at every character,
    so assignments are only searched for in texts with a name that secrets have.
    """
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    if pattern != _ASSIGN:
        return found
    named = reduce(or_, (F.lower("text").contains(name) for name in _NAMES))
    return F.when(named, found).otherwise(F.array().cast("array<string>"))


def _spans(pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Matches of ``pattern`` in ``text`` as spans in code points, if ``group`` has at least so many characters.

    Built-in functions give matches but not their places. Those follow from
    the lengths of the matches and of the text between them.
    """
    found, values = _matches(pattern), _matches(pattern, group)
    parts = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), found.alias("match"), values.alias("value"))
    none = F.array().cast(_SPANS)

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start, F.lit(KINDS.index(kind)), end, F.lit(kind), part["value"])
        added = F.when(F.length(part["value"]) >= least, F.array(span).cast(_SPANS)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(done["spans"], added).alias("spans"))

    placed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.when(F.size(found) > 0, placed).otherwise(none)


def _transitions(value: Column) -> Column:
    """Pairs of neighbouring characters as numbers below ``_STATES`` squared."""

    def state(character: Column) -> Column:
        return F.instr(F.lit(ALPHABET), character)

    def pairs(characters: Column) -> Column:
        return F.transform(characters, lambda character, at: state(character) * _STATES + state(F.get(characters, at + 1)))

    # As the variable of a lambda the value is cut into characters once. The last one has no successor.
    found = F.transform(F.array(F.split(value, "")), pairs)[0]
    return F.filter(found, lambda pair: pair.isNotNull())


def _ratio(value: Column, models: np.ndarray) -> Column:
    """How much better random strings explain ``value`` than ordinary identifiers do, as a log-likelihood ratio."""
    return F.aggregate(_transitions(value), F.lit(0.0), lambda total, pair: total + F.get(F.lit(models), pair))


def text_samples(documents: DataFrame) -> DataFrame:
    """Labelled samples from the texts themselves: ``value``, and whether it is ``random``.

    Long values that the certain patterns find are samples of random strings, and all
    other long words are samples of ordinary identifiers.
    """
    texts = whole_texts(documents).select("text", F.concat(_matches(_ASSIGN, 2), _matches(_HEX)).alias("certain"))
    random = F.filter("certain", lambda value: F.length(value) >= 16)
    # Few texts have anything to take out.
    found = (F.size("certain") > 0) | F.col("text").rlike(_ACCESS)
    rest = F.when(found, F.regexp_replace("text", f"{_ASSIGN}|{_ACCESS}|{_HEX}", " ")).otherwise(F.col("text"))

    def labelled(values: Column, random: bool) -> Column:
        return F.transform(values, lambda value: F.struct(value.alias("value"), F.lit(random).alias("random")))

    ordinary = F.regexp_extract_all(rest, F.lit(_IDENTIFIER), F.lit(0))
    return texts.select(F.inline(F.concat(labelled(random, True), labelled(ordinary, False))))


def _train(samples: DataFrame) -> np.ndarray:
    pairs = samples.select("random", F.explode(_transitions(F.col("value"))).alias("pair"))
    counts = np.ones((2, _STATES, _STATES))
    for row in pairs.groupBy("random", "pair").count().collect():
        counts[int(row["random"]), row["pair"] // _STATES, row["pair"] % _STATES] += row["count"]
    ordinary, random = np.log(counts / counts.sum(axis=2, keepdims=True))
    return (random - ordinary).ravel()


def train_markov_models(samples: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of each pair of neighbouring characters, random against ordinary.

    ``samples`` has ``value`` and ``random``. Pairs are counted over all samples;
    only the counts, at most two per pair of characters, reach the driver.
    Every pair counts once more than it occurs, so unseen ones are possible.

    Texts hold secrets that no certain pattern finds, so some samples of ordinary identifiers are random strings.
    The models are therefore trained twice: first with the ordinary samples that have no digit, which long random strings
    nearly always do, and then without those that the first models take for random.
    Without samples no string is more likely random than not.

    The samples are stored in between, since finding them in texts again costs more than reading them.
    """
    spark = samples.sparkSession
    samples = samples.select("value", "random").filter("random is not null and value is not null")
    path = new_run_folder(spark, "secret_samples")
    samples.write.parquet(path)
    samples = spark.read.schema(samples.schema).parquet(path)
    first = _train(samples.filter(F.col("random") | ~F.col("value").rlike("[0-9]")))
    return _train(samples.filter(F.col("random") | (_ratio(F.col("value"), first) < 0)))


def _with_spans(texts: DataFrame, models: np.ndarray, least_ratio: float) -> DataFrame:
    """``texts`` with the spans of their column ``text``."""
    base = F.concat(_spans(_ASSIGN, "assign", 2, 8), _spans(_ACCESS, "access"), _spans(_HEX, "hex"))
    found = texts.select("*", base.alias("base"), _spans(_MIXED, "random").alias("mixed"))
    random = F.filter(
        "mixed",
        lambda span: ~F.exists("base", lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))
        & (_ratio(span["value"], models) >= least_ratio),
    )
    return found.withColumn("spans", F.array_sort(F.concat("base", random))).drop("base", "mixed")


def find_secrets(documents: DataFrame, models: np.ndarray, least_ratio: float = 10.0) -> DataFrame:
    """``doc_id`` and ``spans`` of secrets for every document.

    A span has its ``kind``, ``start`` and exclusive ``end`` in code points and
    the secret ``value``; spans come by start, then in the order of ``KINDS``. Kind
    ``random`` are strings outside all certain spans whose log-likelihood ratio under
    ``models`` (see ``train_markov_models``) is at least ``least_ratio``. Null and
    empty texts have no spans, and repeated rows give repeated results. One scan, no shuffle.
    """
    return _with_spans(whole_texts(documents), models, least_ratio).select("doc_id", "spans")


def mask_secrets(documents: DataFrame, models: np.ndarray, mask: str = "[secret]", least_ratio: float = 10.0) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask``, and all other columns as they are.

    Overlapping spans share one mask. A null text stays null.
    """
    rows = documents.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    found = _with_spans(rows, models, least_ratio)

    def add(done: Column, span: Column) -> Column:
        start = F.greatest(done["at"], span["start"])
        gap = F.substring("text", done["at"] + 1, start - done["at"])
        apart = (span["start"] >= done["at"]) | (done["at"] == 0)
        out = F.concat(done["out"], gap, F.when(apart, mask).otherwise(""))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    def finish(done: Column) -> Column:
        return F.concat(done["out"], F.substring("text", done["at"] + 1, F.length("text")))

    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add, finish)
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col("row.text")).alias("text")
    return found.select(*(text if name == "text" else F.col("row")[name].alias(name) for name in documents.columns))
