"""Phrases whose words occur together far more often than apart, found by dynamic itemset counting."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.texts import by_size
from tickflow.session import new_run_folder
from tickflow.streaming.runs import started_with

#: Parts of the corpus that are scanned in turn.
SHARDS = 4
#: UTF-8 bytes of text whose phrases a task counts at once.
BLOCK_BYTES = 8 << 20
#: Texts reach a task in Arrow batches of about this size, since Spark and the task both hold whole batches beside the block.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
#: Bytes of spelled phrases that a task holds to add up their counts.
HELD_BYTES = 32 << 20
#: Splits of the corpus that a task spells phrases from, once every core has one. Few tasks return few partial counts.
SPLITS_TOGETHER = 16
#: Bits of a phrase's mark number. The table of marks has a fixed size of 2 ** MARK_BITS bytes.
MARK_BITS = 24
#: A mark that is not set.
NEVER = 255

#: A-Z become a-z, tabs spaces, and the characters between pieces full stops.
_FOLD = bytes(46 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in bytes(range(256)).lower())
_COUNTED = pa.schema({"lang": pa.string(), "phrase": pa.string(), "words": pa.int8(), "mark": pa.int32(), "n": pa.int64()})
_COUNTED_DDL = "lang string, phrase string, words byte, mark int, n long"
#: Phrases as hashes, of which the lowest bit says that longer phrases may follow.
_HASHED = pa.schema({"hash": pa.int64(), "begun": pa.int16(), "n": pa.int64()})
_HASHED_DDL = "hash long, begun short, n long"


def _words(texts: list[bytes]) -> pa.DictionaryArray:
    """The words of some texts one after another, with an empty word or a full stop between two pieces."""
    folded = b" . ".join(texts).translate(_FOLD).replace(b".", b" . ")
    split = pc.ascii_split_whitespace(pa.array([folded], pa.large_binary()).cast(pa.large_string()))
    return split.values.cast(pa.string()).dictionary_encode()


class _Due(NamedTuple):
    """Where the phrases of one length begin that are due in a step, with their hashes and the step they are counted from."""

    words: int
    places: np.ndarray
    hashes: np.ndarray
    begun: np.ndarray


def _due_phrases(lang: str, found: pa.DictionaryArray, marks: np.ndarray, step: int, longest: int) -> Iterator[_Due]:
    ids, different = found.indices.to_numpy(), found.dictionary.to_numpy(zero_copy_only=False)
    seed = zlib.crc32(lang.encode())
    hashes = np.array([zlib.crc32(word.encode(), seed) for word in different], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    following = hashes[ids]
    start, begun = following, np.where(np.isin(different, ["", "."]), NEVER, 0).astype(np.uint8)
    frequent = np.maximum(begun, marks[hashes >> np.uint64(64 - MARK_BITS)])[ids]
    begun = begun[ids]
    for words in range(1, longest + 1):
        if words > 1:
            # A phrase is counted from the step on in which both phrases of one word less had become frequent. Others
            # may have set the mark of such a phrase before it was counted itself, which does not make it frequent.
            begun = np.maximum(frequent[:-1], frequent[1:])
            start = start[:-1] * np.uint64(0xD1342543DE82EF95)
            start += following[words - 1 :]
            counted = begun != NEVER
            frequent = np.full(len(begun), NEVER, np.uint8)
            if words < longest:
                frequent[counted] = np.maximum(begun[counted], marks[start[counted] >> np.uint64(64 - MARK_BITS)])
        due = np.flatnonzero((begun != NEVER) & (begun.astype(np.int16) + SHARDS > step))
        if len(due):
            yield _Due(words, due, start[due], begun[due])


def _hash_phrases(lang: str, texts: list[bytes], marks: np.ndarray, step: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Count the phrases of some texts of one language that are due in this step, by their hashes."""
    for due in _due_phrases(lang, _words(texts), marks, step, longest):
        for begun in np.unique(due.begun):
            same = due.hashes[due.begun == begun]
            same &= ~np.uint64(1)
            same |= np.uint64(due.words < longest)
            same.sort()
            firsts = np.flatnonzero(np.concatenate([[True], same[1:] != same[:-1]]))
            columns = [same[firsts].view(np.int64), np.full(len(firsts), begun, np.int16), np.diff(firsts, append=len(same))]
            yield from pa.Table.from_arrays(list(map(pa.array, columns)), schema=_HASHED).to_batches(1 << 16)


def _count_phrases(
    lang: str, texts: list[bytes], marks: np.ndarray, step: int, longest: int, marked: bool = False, second: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    """Count the phrases of some texts of one language that are due in this step, or those of them that are marked.

    Where ``second`` marks are given, a phrase needs one there too.
    """
    found = _words(texts)
    ids, spelled = found.indices.to_numpy().astype(np.int64), found.dictionary
    for words, due, hashes, _ in _due_phrases(lang, found, marks, step, longest):
        mark = (hashes >> np.uint64(64 - MARK_BITS)).astype(np.int32)
        if marked:
            often = marks[mark] != NEVER
            if second is not None:
                often &= second[hashes << np.uint64(MARK_BITS) >> np.uint64(64 - MARK_BITS)]
            due, mark = due[often], mark[often]
        same, most = ids[due], len(spelled)
        for offset in range(1, words):
            if most * len(spelled) >= 1 << 63:
                same = np.unique(same, return_inverse=True)[1]
                most = len(same)
            same, most = same * len(spelled) + ids[due + offset], most * len(spelled)
        _, firsts, n = np.unique(same, return_index=True, return_counts=True)
        parts = [spelled.take(pa.array(ids[due[firsts] + offset])) for offset in range(words)]
        columns = [pa.repeat(lang, len(n)), pc.binary_join_element_wise(*parts, " "), pa.repeat(words, len(n)), pa.array(mark[firsts]), pa.array(n)]
        yield from pa.Table.from_arrays([c.cast(f.type) for c, f in zip(columns, _COUNTED)], schema=_COUNTED).to_batches(1 << 16)
    # The phrase of no words stands for all occurrences of words.
    word = ~np.isin(spelled.to_numpy(zero_copy_only=False), ["", "."])
    yield pa.RecordBatch.from_pylist([dict(lang=lang, phrase="", words=0, mark=0, n=int(word[ids].sum()))], _COUNTED)


def _added_up(counted: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of spelled phrases with one row for each phrase, or a few if there are more phrases than a task can hold."""

    def add(batches: list[pa.RecordBatch]) -> pa.Table:
        table = pa.Table.from_batches(batches, _COUNTED).group_by(["lang", "phrase", "words", "mark"], use_threads=False)
        return table.aggregate([("n", "sum")]).select(["lang", "phrase", "words", "mark", "n_sum"]).rename_columns(_COUNTED.names)

    held, size = [], 0
    for batch in counted:
        held.append(batch)
        size += batch.nbytes
        if size >= HELD_BYTES:
            added = add(held)
            held, size = added.to_batches(1 << 16), added.nbytes
            if size >= HELD_BYTES // 2:
                yield from held
                held, size = [], 0
    yield from add(held).to_batches(1 << 16)


def _by_block(
    texts: DataFrame, count_texts: Callable[[str, list[bytes]], Iterator[pa.RecordBatch]], ddl: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """What ``count_texts`` gives for the texts of each language in each block. Spelled phrases are added up by task."""

    def count_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (pair for b in batches for pair in zip(b.column("lang").to_pylist(), b.column("text").cast(pa.binary()).to_pylist()))
        for block in by_size(texts, lambda pair: len(pair[1]), block_bytes):
            by_lang: dict[str, list[bytes]] = {}
            for lang, text in block:
                by_lang.setdefault(lang, []).append(text)
            for lang, own in by_lang.items():
                yield from count_texts(lang, own)

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _added_up(count_each(batches)) if ddl == _COUNTED_DDL else count_each(batches)

    return texts.select("lang", "text").mapInArrow(count_blocks, ddl)


def frequent_phrases(documents: DataFrame, least: int = 100, longest: int = 5) -> DataFrame:
    """``lang, phrase, words, n`` of all phrases of up to ``longest`` words that occur ``least`` times in a language.

    Phrases lie within a piece of text between ``.,;:!?`` and line breaks, and only A-Z are lower-cased.
    The row of no words has the number of all words of its language, whatever that number is. A null
    language is ``und``, and a null text is empty.

    The corpus is cut into shards that are scanned in turn, again and again. Words are counted from
    the first scan on. A longer phrase is counted as soon as the phrases without its last and without
    its first word have both become frequent, and until every shard has been scanned once since. So lengths
    overlap, and few more than one or two scans of the corpus are needed. The tasks learn from a table of
    marks, of fixed size, which phrases have become frequent and when. Phrases that share a mark are
    counted earlier than necessary, but over each shard once all the same.

    These scans count phrases by their hashes, since most of them are rare. No frequent phrase is missed, but others
    may share its hash or its mark. So a last scan counts the marked phrases themselves, and its counts are exact.
    It looks them up in a second table too, by other bits of their hashes, so that hardly any rare phrase is spelled.
    A frequent phrase is in most blocks of text, so each task adds up the counts of its blocks.
    """
    spark, folder = documents.sparkSession, new_run_folder(documents.sparkSession, "frequent_phrases")
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    rows = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), text.alias("text"))
    # By content, so that a task that runs again puts its rows into the same shards.
    rows.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(SHARDS)).cast("int")).write.partitionBy("shard").parquet(f"{folder}/shards")
    corpus = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/shards")
    # Phrases of full length have marks of their own, as no others begin with them.
    marks, last_mark, counts = np.full(1 << MARK_BITS, NEVER, np.uint8), 0, None
    full, second = np.zeros(1 << MARK_BITS, bool), np.zeros(1 << MARK_BITS, bool)
    for step in count():
        shared = spark.sparkContext.broadcast(marks)
        counted = _by_block(corpus.filter(F.col("shard") == step % SHARDS), _hashing(shared, step, longest), _HASHED_DDL)
        if counts is not None:
            counted = counts.filter(F.col("n") < least).unionByName(counted)
        counted = counted.groupBy("hash").agg(F.max("begun").alias("begun"), F.sum("n").alias("n"))
        # Rare phrases that have been counted everywhere go.
        with started_with(spark, SMALL_BATCHES):
            counted.filter((F.col("n") >= least) | (F.col("begun") + SHARDS > step + 1)).write.parquet(f"{folder}/counts/{step}")
        shared.destroy()
        counts = spark.read.schema(_HASHED_DDL).parquet(f"{folder}/counts/{step}")
        for table, at in _marks_of(counts.filter(F.col("n") >= least)):
            if table != "growing":
                (second if table == "second" else full)[at] = True
            elif len(new := at[marks[at] == NEVER]):
                marks[new], last_mark = step + 1, step + 1
        if step + 1 >= last_mark + SHARDS:
            break
    shared = spark.sparkContext.broadcast((np.where(full | (marks != NEVER), 0, NEVER).astype(np.uint8), second))

    def spell(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        often, also = shared.value
        return _count_phrases(lang, texts, often, 0, longest, marked=True, second=also)

    tasks = max(spark.sparkContext.defaultParallelism, corpus.rdd.getNumPartitions() // SPLITS_TOGETHER)
    spelled = _by_block(corpus.coalesce(tasks), spell, _COUNTED_DDL, BLOCK_BYTES // 2)
    phrases = spelled.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("words") == 0))
    with started_with(spark, SMALL_BATCHES):
        phrases.write.parquet(f"{folder}/phrases")
    shared.destroy()
    return spark.read.schema("lang string, phrase string, words byte, n long").parquet(f"{folder}/phrases")


def _hashing(marks: Broadcast[np.ndarray], step: int, longest: int) -> Callable[[str, list[bytes]], Iterator[pa.RecordBatch]]:
    return lambda lang, texts: _hash_phrases(lang, texts, marks.value, step, longest)


def _marks_of(phrases: DataFrame) -> Iterator[tuple[str, np.ndarray]]:
    """The different marks of phrases: ``growing`` if longer ones may begin with them, else ``full``, and ``second`` for all.

    They come to the driver as bitmaps, 2 ** MARK_BITS bits at most for each.
    """

    def mark(table: Column, bits: Column) -> Column:
        return F.struct(table.alias("table"), (F.shiftrightunsigned(bits, 64 - MARK_BITS) + 1).alias("mark"))  # bitmaps begin at 1

    first = mark(F.when(F.col("hash") % 2 != 0, "growing").otherwise("full"), F.col("hash"))
    marks = phrases.select(F.inline(F.array(first, mark(F.lit("second"), F.shiftleft("hash", MARK_BITS)))))
    bitmaps = marks.groupBy("table", F.bitmap_bucket_number("mark").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits")
    )
    for row in bitmaps.collect():
        bits = np.flatnonzero(np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little"))
        yield row["table"], bits + (row["bucket"] - 1) * 8 * len(row["bits"])


def collocations(documents: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, ``n`` how many words its language has. Where a phrase is cut in two,
    ``l`` and ``r`` are how often the parts occur, and ``score`` is ``1000 * a * n / (l * r)``, rounded down. The
    cut with the lowest score counts, the first of several. Phrases that only occur inside one
    longer frequent phrase are left out. Phrases are ranked by score, then by ``a``, then by their bytes.
    An empty table gives no phrases. See ``frequent_phrases`` for what a phrase is.
    """
    known = frequent_phrases(documents, least, longest)
    totals = known.filter("words = 0").select("lang", F.col("n").alias("n"))
    known = known.filter("words > 0").select("lang", "phrase", "words", F.col("n").alias("a"))
    candidates = known.filter("words > 1")

    def part(first: int | Column, words: Column) -> Column:
        return F.array_join(F.slice(F.split("phrase", " "), first, words), " ")

    cut = F.col("cut")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), cut).alias("left"), part(cut + 1, F.col("words") - cut).alias("right"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"]).join(totals, "lang")
    # 1000 * a * n can take 38 digits.
    above = (F.lit(1000) * F.col("a")).cast("decimal(19,0)") * F.col("n").cast("decimal(18,0)")
    cuts = cuts.withColumn("below", F.col("l").cast("decimal(18,0)") * F.col("r").cast("decimal(18,0)")).withColumn("above", above)
    scored = cuts.withColumn("score", F.expr("cast(above div below as long)")).groupBy("lang", "phrase", "a", "n")
    scored = scored.agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest")).select("lang", "phrase", "a", "n", "lowest.*")

    first = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("first")
    inside = candidates.filter("words > 2").select("*", first)
    inside = inside.select("*", F.explode(F.sequence(F.lit(2), F.least(F.col("words") - 1, F.col("words") - F.col("first") + 1))).alias("size"))
    inside = inside.select("lang", part(F.col("first"), F.col("size")).alias("phrase"), "a").distinct()
    # What a longer phrase holds occurs at least as often, so only equal counts matter.
    kept = scored.join(inside, ["lang", "phrase", "a"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
