"""Groups of documents with nearly the same words, found by comparing small sketches and confirmed on whole texts.

A document is the set of its shingles, runs of a few words. The smallest hashes
of that set, by one hash function, are its sketch. Documents whose sketches share
several neighbouring values are candidates. The sketch of their union estimates their
similarity and drops the unlikely ones; whole sets decide on the rest.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.texts import by_size, texts_of, whole_texts

#: Hash values in a sketch, and how many neighbouring ones two documents must share to be compared. Of pairs
#: with a similarity of 0.85, fewer than one in a million shares none; with 0.8, about one in 30,000.
SKETCH, RUN = 48, 3
#: Sets up to this size also meet at runs of one value less: without its middle value, a set of five keeps no longer run.
FEW = 5
#: Documents that share a run are paired with each other up to this number. Larger crowds are compared in blocks.
ALL_PAIRS = 32
#: The most documents and shingles in a block, so that two blocks fit into a task.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 1 << 20
#: Links in a partition while components are sought. Each of many rounds writes files for every partition.
PART_LINKS = 100_000
#: Estimates may be this many standard deviations below the similarity asked for.
SLACK = 6

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit integers


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of all runs of ``words`` words of each text.

    Words are split at ASCII white space, and A-Z count as lower case. A text
    with fewer words is one run; one without words has none.
    """
    content = _LOWER[np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)]
    bounds = np.flatnonzero(np.diff(_SPACE[content])) + 1
    starts, ends = bounds[::2], bounds[1::2]
    powers = np.cumprod(np.full(len(content), _BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((content + np.uint64(1)) * powers)])
    inverse = np.cumprod(np.full(len(content), pow(_BASE, -1, 1 << 64), np.uint64))
    hashes = _mixed((sums[ends] - sums[starts]) * inverse[starts])
    edges = np.searchsorted(starts, np.cumsum([1, *(len(text) + 1 for text in texts)]))
    weights = np.cumprod(np.full(words, _BASE, np.uint64))
    sets = []
    for first, last in zip(edges[:-1], edges[1:]):
        own = hashes[first:last]
        count = max(len(own) - words + 1, min(len(own), 1))
        runs = np.zeros(count, np.uint64)
        for at in range(min(words, len(own))):
            runs += own[at : at + count] * weights[at]
        sets.append(np.unique(_mixed(runs)))
    return sets


def _sets_of(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[int, np.ndarray]]:
    for part in by_size(texts_of(batches), lambda text: text.n_bytes + 64, 2 << 20):
        contents = [text.content.as_buffer().to_pybytes() for text in part]
        yield from zip((text.doc_id for text in part), shingle_sets(contents, words))


def _sketches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The size of each set, a digest of it, and its sketch."""
    for part in by_size(_sets_of(batches, words), lambda _: 1, 2000):
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": pa.array([doc_id for doc_id, _ in part], pa.int64()),
                "n_shingles": pa.array([len(values) for _, values in part], pa.int64()),
                "digest": pa.array([hashlib.sha256(values.tobytes()).digest()[:16] for _, values in part], pa.binary()),
                "sketch": pa.array([(values[:SKETCH] >> np.uint64(1)).view(np.int64) for _, values in part], pa.list_(pa.int64())),
            }
        )


def _confirm(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose whole sets are similar enough."""
    for batch in batches:
        linked = []
        for one, other in zip(batch.column("set_a"), batch.column("set_b")):
            a, b = (np.frombuffer(side.as_buffer(), np.uint64) for side in (one, other))
            shared = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(shared >= similarity * (len(a) + len(b) - shared) - 1e-9)
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _shared(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``one`` has in common with each set of ``other``.

    Values are taken in eight parts, by their last bits, so that only one part is sorted and numbered at a time.
    """
    sets = one + other
    owners = np.repeat(np.arange(len(sets), dtype=np.int32), [len(values) for values in sets])
    every = np.concatenate(sets)
    total = np.zeros((len(one), len(other)), np.float32)
    for bits in range(8):
        chosen = (every & np.uint64(7)) == bits
        owner = owners[chosen]
        _, column, count = np.unique(every[chosen], return_inverse=True, return_counts=True)
        used = count > 1
        column, owner = (np.cumsum(used) - 1)[column[used[column]]], owner[used[column]]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        for first in range(0, int(used.sum()), 2048):
            part = slice(*np.searchsorted(column, [first, first + 2048]))
            present = np.zeros((len(sets), 2048), np.float32)
            present[owner[part], column[part] - first] = 1
            total += present[: len(one)] @ present[len(one) :].T
    return total


def _block_links(table: pa.Table, similarity: float) -> pa.Table:
    """Links between two blocks, one for each two components that any link connects."""
    ids, component, block = (table.column(name).to_numpy() for name in ("doc_id", "component", "block"))
    sets = [np.frombuffer(value.as_buffer(), np.uint64) for value in table.column("shingles")]
    sizes = np.array([len(values) for values in sets])
    one = np.flatnonzero(block == block.min())
    other = np.flatnonzero(block == block.max())
    shared = _shared([sets[at] for at in one], [sets[at] for at in other])
    union = sizes[one][:, None] + sizes[other] - shared
    near = (shared >= similarity * union - 1e-9) & (component[one][:, None] != component[other])
    a, b = np.nonzero(near)
    a, b = one[a], other[b]
    _, kept = np.unique(np.stack([component[a], component[b]]), axis=1, return_index=True)
    return pa.table({"a": pa.array(ids[a[kept]], pa.int64()), "b": pa.array(ids[b[kept]], pa.int64())})


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every node of ``edges`` (columns ``a`` and ``b``).

    In each round every node hands its smallest neighbour on to all others, which
    shortens paths as it goes. Rounds end when no edge changes, and each starts from a
    checkpoint. A node with very many neighbours sends one row to each and never gathers them.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct().checkpoint()
    nodes = links
    before = None
    parts = 1 + links.count() // PART_LINKS
    while True:
        links = links.coalesce(parts)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours link to the smallest one, then smaller neighbours do.
        star = both.join(least, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
        own = least.select("a", F.col("m").alias("b"))
        links = star.unionByName(own).filter("a != b").coalesce(parts).distinct().coalesce(parts).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    found = links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id")
    every = nodes.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return every.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def _candidates(runs: DataFrame) -> DataFrame:
    """Distinct pairs of documents that share runs, with the number of runs where they met.

    Members of a crowd, a run with over ``ALL_PAIRS`` documents, meet one random partner there:
    ``whole`` tells pairs that met where all do.
    """
    met = (
        runs.withColumn("crowded", F.col("size") > ALL_PAIRS)
        .groupBy("run", "crowded", F.when(F.col("crowded"), F.pmod(F.xxhash64("doc_id", "run"), F.ceil(F.col("size") / 2))).alias("part"))
        .agg(F.array_sort(F.collect_list("doc_id")).alias("members"))
        .filter(F.size("members") > 1)
        .select("members", "crowded", F.posexplode("members").alias("at", "a"))
        .select("a", "crowded", F.explode(F.slice("members", F.col("at") + 2, F.size("members"))).alias("b"))
    )
    return met.groupBy("a", "b").agg(F.count("*").alias("n_runs"), F.bool_or(~F.col("crowded")).alias("whole"))


def _likely(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose similarity, estimated from the sketch of their union, may be high enough."""
    one, other = (sketches.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}")) for side in "ab")
    lowest = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(lowest, F.array_intersect("sketch_a", "sketch_b")))
    seen = F.size(lowest)
    least = similarity * seen - SLACK * F.sqrt(similarity * (1 - similarity) * seen)
    return pairs.join(one, "a").join(other, "b").filter(shared >= least).filter("a != b").select(pairs.columns)


def _homes(texts: DataFrame, similarity: float) -> DataFrame:
    """Add ``block, level, pure`` to every text: the one block that it belongs to.

    ``texts`` has a row for each document, with all its ``crowds``: at most two for each value of a sketch.

    Crowds that share members gather round the largest one near them, so that documents which share
    many crowds live together, and there with sets of about the same size: similar sets are at most one
    ``level`` apart. The largest component has blocks of its own: ``pure`` is that component.
    """
    members = texts.select("*", F.array_max("crowds").alias("largest"), F.explode("crowds.run").alias("run"))
    gathered = members.groupBy("run").agg(F.max("largest").alias("home"))
    level = F.floor(F.log("n_shingles") / -math.log(similarity - 1e-6)).alias("level")
    near = members.join(gathered, "run").groupBy("doc_id", "component", "n_shingles", "crowds", level)
    homes = near.agg(F.max("home")["run"].alias("home")).checkpoint()
    parts = homes.groupBy("home", "level", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))

    def blocks(n: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(n / BLOCK_TEXTS, shingles / BLOCK_SHINGLES, F.lit(1)))

    split = (
        parts.groupBy("home", "level")
        .agg(F.max(F.struct("n", "component", "shingles")).alias("main"), F.sum("n").alias("n"), F.sum("shingles").alias("shingles"))
        .select(
            "home",
            "level",
            F.col("main.component").alias("main"),
            blocks(F.col("main.n"), F.col("main.shingles")).alias("mains"),
            blocks(F.col("n") - F.col("main.n"), F.col("shingles") - F.col("main.shingles")).alias("others"),
        )
    )
    is_main = F.col("component") == F.col("main")
    number = F.pmod(F.xxhash64("doc_id"), F.when(is_main, F.col("mains")).otherwise(F.col("others")))
    return homes.join(split, ["home", "level"]).select(
        "doc_id", "component", "crowds", "level", F.xxhash64("home", "level", is_main, number).alias("block"), F.when(is_main, F.col("main")).alias("pure")
    )


def _meetings(crowds: DataFrame, components: DataFrame, similarity: float) -> DataFrame:
    """``doc_id, component, block, low, high``: the meetings of two blocks that each member of a crowd attends.

    Two documents of different components that share any crowd meet exactly once, however many they share.
    In each crowd the blocks of its largest component meet the others, but not each other.
    """
    members = crowds.join(components, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = members.groupBy("run").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    members = members.join(mixed.select("run"), "run", "left_semi")
    texts = members.groupBy("doc_id", "component", "n_shingles").agg(F.collect_list(F.struct("size", "run")).alias("crowds")).checkpoint()
    placed = _homes(texts, similarity).checkpoint()
    seats = placed.select("block", "level", "pure", F.explode("crowds.run").alias("run"))
    present = seats.groupBy("run", "block", "level", "pure").agg(F.count("*").alias("n"))
    main = present.filter("pure is not null").groupBy("run", "pure").agg(F.sum("n").alias("n"))
    main = main.groupBy("run").agg(F.max(F.struct("n", "pure"))["pure"].alias("main"))
    present = present.join(main, "run", "left")
    one, other = (present.select("run", "main", *(F.col(name).alias(f"{name}_{side}") for name in ("block", "level", "pure"))) for side in "ab")
    facing = (
        one.filter("pure_a is null or pure_a != main")
        .join(other.drop("main"), "run")
        .filter("abs(level_a - level_b) <= 1 and (pure_a is null or pure_b is null or pure_a != pure_b)")
    )
    pairs = facing.select(F.least("block_a", "block_b").alias("low"), F.greatest("block_a", "block_b").alias("high")).distinct()
    sides = pairs.select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    return placed.select("doc_id", "component", "block").join(sides, "block")


def _crowd_links(crowds: DataFrame, components: DataFrame, whole: DataFrame, similarity: float) -> DataFrame:
    """Links between different components among all documents of each crowd, found in blocks."""
    return (
        _meetings(crowds, components, similarity)
        .join(whole, "doc_id")
        .groupBy("low", "high")
        .applyInArrow(lambda table: _block_links(table, similarity), "a long, b long")
        .distinct()
    )


def near_duplicates(documents: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked if the intersection of their shingle sets is at least
    ``similarity`` of the union. ``component_id`` is the smallest ``doc_id`` that links
    lead to, and the document with that id is ``kept``. Texts without words are
    linked with nothing. Null texts are empty. Rows without ``doc_id`` are kept and have no component;
    rows that repeat one are judged apart, and each gets the smallest component of them.

    Equal sets are one candidate, however many copies there are. Similar ones meet at the runs
    that their sketches share. The likeliest partners of each document are confirmed first; what
    they connect needs no further comparison. After that come the other pairs, and crowds in blocks.
    """
    texts = whole_texts(documents)
    sketched = texts.mapInArrow(
        lambda batches: _sketches(batches, words), "doc_id long, n_shingles long, digest binary, sketch array<long>"
    ).checkpoint()
    filled = sketched.filter("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    first = filled.join(classes, "digest").filter("doc_id = first_id").dropDuplicates(["digest"])

    def runs_of(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size("sketch") - length + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.xxhash64(F.slice("sketch", at, length)))

    neighbours = F.when(F.size("sketch") <= FEW, F.array_union(runs_of(RUN), runs_of(RUN - 1))).otherwise(runs_of(RUN))
    every = first.select("doc_id", "n_shingles", F.explode(neighbours).alias("run"))
    # Counts are written first: a join with a plain table lets Spark split the rows of a very common run over several tasks.
    sizes = every.groupBy("run").agg(F.count("*").alias("size")).filter("size > 1").checkpoint()
    runs = every.join(sizes, "run").checkpoint()
    crowds = runs.filter(F.col("size") > ALL_PAIRS).select("run", "doc_id", "n_shingles", "size")
    pairs = _likely(_candidates(runs), first, similarity).checkpoint()

    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).unionByName(crowds.select("doc_id")).distinct()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_size(_sets_of(batches, words), lambda _: 1, 2000):
            columns = [pa.array([doc_id for doc_id, _ in part], pa.int64()), pa.array([own.tobytes() for _, own in part], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shingles"])

    whole = texts.join(involved, "doc_id", "left_semi").mapInArrow(sets, "doc_id long, shingles binary").checkpoint()

    def confirmed(candidates: DataFrame) -> DataFrame:
        one = whole.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
        other = whole.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
        joined = candidates.select("a", "b").join(one, "a").join(other, "b")
        return joined.mapInArrow(lambda batches: _confirm(batches, similarity), "b long, a long").select("a", "b").checkpoint()

    best = Window.partitionBy("a").orderBy(F.desc("n_runs"), "b")
    links = confirmed(pairs.withColumn("rank", F.row_number().over(best)).filter("rank <= 3"))
    found = connected_components(links).checkpoint()
    a, b = (found.select(F.col("id").alias(side), F.col("component").alias(f"of_{side}")) for side in "ab")
    apart = F.coalesce("of_a", "a") != F.coalesce("of_b", "b")
    rest = confirmed(pairs.filter("whole").join(a, "a", "left").join(b, "b", "left").filter(apart))
    crowded = _crowd_links(crowds, found.withColumnRenamed("id", "doc_id"), whole, similarity).checkpoint()
    links = links.unionByName(rest).unionByName(crowded)
    copies = filled.join(classes, "digest").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    component = connected_components(links.unionByName(copies)).withColumnRenamed("id", "doc_id")
    return sketched.join(component, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
