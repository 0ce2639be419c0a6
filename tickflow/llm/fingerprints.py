"""Document fingerprints whose agreement estimates how much of two texts' weighted words is shared.

Every word of a text is a term, weighted by how often it occurs. Consistent
weighted sampling draws one term of each text per slot of the fingerprint, such
that two texts draw the same with a chance equal to the generalised Jaccard
similarity of their weights. Everything here is made of Spark's built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.texts import whole_texts

#: Samples in a fingerprint. The likeness of two fingerprints has a standard error of 0.07 at most.
SLOTS = 48


def _sample(term: Column, log_weight: Column, slot: int) -> Column:
    """One number for a weighted term: the least of all terms of a text is its sample for ``slot``.

    Two gamma-distributed numbers (shape 2) and a uniform one follow from hashes of the term
    and slot, each gamma number as the logarithm of a product of two uniform ones. The
    high half orders terms by the logarithm of their sampling key. The low half names
    the term and the step its weight lies on.
    """
    one, two = F.xxhash64(term, F.lit(2 * slot)), F.xxhash64(term, F.lit(2 * slot + 1))

    def uniform(random: Column, start: int) -> Column:
        return F.shiftrightunsigned(random, start).bitwiseAND((1 << 24) - 1) + F.lit(0.5)

    def gamma(random: Column) -> Column:
        return F.lit(48 * math.log(2)) - F.ln(uniform(random, 0) * uniform(random, 24))

    r, beta = gamma(one), F.shiftrightunsigned(one, 48) / F.lit(2.0**16)
    step = F.floor(log_weight / r + beta)
    key = F.ln(gamma(two)) - r * (step - beta + 1)
    name = F.xxhash64(one, step).bitwiseAND((1 << 32) - 1)
    return F.shiftleft(((key + 64) * F.lit(2.0**24)).cast("long"), 32).bitwiseOR(name)


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"[\s\p{Punct}]+")


def fingerprints(texts: DataFrame, columns: list[str]) -> DataFrame:
    """Fingerprints of several text columns at once, as ``doc_id`` and an array of ``SLOTS`` integers for each.

    ``doc_id`` must be unique. A text without words has a null fingerprint. Texts that
    differ only in case, punctuation and the order of their words have equal
    fingerprints. A term that occurs in several of the columns is drawn for all of them together.
    """
    sides = F.array(*(F.struct(F.lit(at).alias("side"), _words(F.col(name)).alias("words")) for at, name in enumerate(columns)))
    words = texts.select("doc_id", F.inline(sides)).select("doc_id", "side", F.explode("words").alias("word"))
    terms = (
        words.filter("word != ''")
        .select("doc_id", "side", F.xxhash64("word").alias("term"))
        .groupBy("doc_id", "term")
        .agg(*(F.count(F.when(F.col("side") == at, 1)).alias(f"n{at}") for at in range(len(columns))))
        .select("doc_id", "term", *(F.when(F.col(f"n{at}") > 0, F.log(f"n{at}")).alias(f"w{at}") for at in range(len(columns))))
    )
    samples = {
        f"s{at}_{slot}": F.min(_sample(F.col("term"), F.col(f"w{at}"), slot))
        for at in range(len(columns))
        for slot in range(SLOTS)
    }
    drawn = terms.groupBy("doc_id").agg(*(sample.alias(name) for name, sample in samples.items()))

    def packed(at: int) -> Column:
        slots = F.array(*(F.hash(f"s{at}_{slot}") for slot in range(SLOTS)))
        return F.when(F.col(f"s{at}_0").isNotNull(), slots)

    return drawn.select("doc_id", *(packed(at).alias(name) for at, name in enumerate(columns)))


def likeness(one: Column, other: Column) -> Column:
    """The share of slots in which two fingerprints agree: 1 if both are null, 0 if one is."""
    same = F.aggregate(F.zip_with(one, other, lambda a, b: (a == b).cast("int")), F.lit(0), lambda total, hit: total + hit)
    return F.when(one.isNull() & other.isNull(), 1.0).otherwise(F.coalesce(same / F.lit(float(SLOTS)), F.lit(0.0)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits; an empty string if it is null."""
    return F.coalesce(F.array_join(F.transform(fingerprint, lambda slot: F.lpad(F.hex(slot.cast("long").bitwiseAND((1 << 32) - 1)), 8, "0")), ""), F.lit(""))


def next_documents(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``next_id``: the next smaller ``doc_id``, and for the smallest the largest.

    Ids are sorted in ranges, so no task sees them all. What connects the
    ranges is one row for each, at most as many as there are shuffle partitions.
    """
    ids = documents.select("doc_id").filter("doc_id is not null").distinct()
    ranges = ids.repartitionByRange(F.desc("doc_id")).withColumn("range", F.spark_partition_id()).checkpoint()
    down = Window.partitionBy("range").orderBy(F.desc("doc_id"))
    largest = ranges.groupBy("range").agg(F.max("doc_id").alias("largest"))
    following = largest.select(
        "range",
        F.coalesce(F.lead("largest").over(Window.orderBy("range")), F.max("largest").over(Window.partitionBy(F.lit(1)))).alias("first_of_next"),
    )
    return (
        ranges.withColumn("below", F.lead("doc_id").over(down))
        .join(F.broadcast(following), "range")
        .select("doc_id", F.coalesce("below", "first_of_next").alias("next_id"))
    )


def edited_texts(documents: DataFrame) -> DataFrame:
    """Each text with its last third replaced by the start of the next document, to see how fingerprints react.

    Returns ``doc_id, next_id, text, edited``. See ``next_documents`` for the order. A null text is an
    empty one. Of several rows with one ``doc_id`` the smallest text counts, and
    rows without one are left out, since they have no place in the order.
    """
    texts = whole_texts(documents).filter("doc_id is not null").groupBy("doc_id").agg(F.min("text").alias("text"))
    third = F.floor(F.length("text") / 3).cast("int")
    order = next_documents(whole_texts(documents))
    wanted = order.join(texts.select("doc_id", third.alias("third")), "doc_id")
    starts = wanted.withColumnsRenamed({"doc_id": "before", "next_id": "doc_id"}).join(texts, "doc_id")
    starts = starts.select(F.col("before").alias("doc_id"), F.col("doc_id").alias("next_id"), F.substring("text", F.lit(1), F.col("third")).alias("start"))
    kept = F.substring("text", F.lit(1), F.length("text") - third)
    return texts.join(starts, "doc_id").select("doc_id", "next_id", "text", F.concat(kept, "start").alias("edited"))
