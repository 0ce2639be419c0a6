"""Approximate nearest neighbours by largest inner product, from the order in which vectors see a few pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that serve as pivots, and how many of the nearest ones describe a vector.
PIVOTS, NEAREST = 128, 96
#: The share of a block's vectors, by footrule distance, whose inner products are computed, and the least number.
CANDIDATE_SHARE, LEAST_CANDIDATES = 0.15, 400
#: Vectors and queries that meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024

_FOUND = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of every row that can be compared.

    Null and zero vectors and those with a null or non-finite component are left out,
    and so are vectors of another length than most have.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    rows = rows.filter(finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.filter(F.size("vector") == (usual["size"] if usual else 0))


def choose_pivots(rows: DataFrame, pivots: int = PIVOTS) -> np.ndarray:
    """A sample of ``pivots`` different vectors, scaled to length one; the same for the same rows."""
    sample = rows.groupBy("vector").agg(F.min("vec_id").alias("vec_id")).orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots)
    chosen = np.array([row["vector"] for row in sample.collect()], np.float64).reshape(-1, len(first["vector"]) if (first := rows.first()) else 1)
    chosen /= np.abs(chosen).max(axis=1, keepdims=True)  # the square of a very large or small number is none
    return chosen / np.linalg.norm(chosen, axis=1, keepdims=True)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy(zero_copy_only=False).reshape(len(array), -1)


def index_vectors(rows: DataFrame, pivots: np.ndarray, nearest: int = NEAREST) -> DataFrame:
    """``rows`` with ``places``: for each pivot its place among the nearest ones (0 is the nearest), one byte each.

    Pivots that are not among the ``nearest`` have the place ``nearest``.
    """
    nearest = min(nearest, len(pivots), 255)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(-(_matrix(batch.column("vector")) @ pivots.T), axis=1, kind="stable")[:, :nearest]
                places = np.full((batch.num_rows, len(pivots)), nearest, np.uint8)
                np.put_along_axis(places, order, np.arange(nearest, dtype=np.uint8)[None], axis=1)
                yield batch.append_column("places", pa.array([row.tobytes() for row in places], pa.binary()))

    return rows.mapInArrow(describe, "vec_id long, vector array<double>, places binary")


def _blocks(rows: DataFrame, size: int) -> tuple[Column, int]:
    """The block of a row, by its id, so that a block has about ``size`` rows; and the number of blocks."""
    count = rows.count() // size + 1
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(count)).cast("int"), count


def search(index: DataFrame, queries: DataFrame, k: int = 20, share: float = CANDIDATE_SHARE) -> DataFrame:
    """The ``k`` vectors of ``index`` with the largest inner product found for each query: ``query_id, rank, vec_id, score``.

    Both tables come from ``index_vectors`` with the same pivots. A vector is never found for a query
    with its own ``vec_id``. Equal scores are ranked by ``vec_id``. An empty table gives an empty result.

    Each block of vectors is turned into inverted lists, one per pivot, with the place of that pivot
    for every vector. A query reads the lists of its own nearest pivots and adds up how far the places
    lie apart (the footrule distance). The inner products of the closest ``share`` are then computed.
    Blocks of vectors and of queries have a bounded size, however alike the vectors are.
    """

    def match(vectors: pa.Table, asked: pa.Table) -> pa.Table:
        if not (vectors.num_rows and asked.num_rows):
            return _FOUND.empty_table()
        vectors = vectors.sort_by("vec_id")  # so that equal distances and scores go by vec_id
        ids, matrix = vectors["vec_id"].to_numpy(), _matrix(vectors["vector"])
        places = np.array([np.frombuffer(row, np.uint8) for row in vectors["places"].to_pylist()]).astype(np.int16)
        lists, far = np.ascontiguousarray(places.T), int(places.max())
        # What a vector's list entries cost if the query has none of its pivots.
        unmatched = (far - places).sum(axis=1, dtype=np.int32)
        wanted = min(len(ids), max(LEAST_CANDIDATES, int(share * len(ids))))
        found = []
        for query_id, query, own in zip(asked["vec_id"].to_pylist(), _matrix(asked["vector"]), asked["places"].to_pylist()):
            own = np.frombuffer(own, np.uint8)
            distance = unmatched.copy()
            for pivot in np.flatnonzero(own < far):
                entries = lists[pivot]
                distance += np.abs(entries - own[pivot]) - (far - entries)
            near = np.arange(len(ids))
            if wanted < len(ids):
                near = np.sort(np.argpartition(distance * np.int64(len(ids)) + near, wanted - 1)[:wanted])
            near = near[ids[near] != query_id]
            scores = (matrix[near] * query).sum(axis=1)
            best = np.argsort(-scores, kind="stable")[:k]
            found.append((np.full(len(best), query_id), ids[near[best]], scores[best]))
        return pa.Table.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], schema=_FOUND)

    vector_block, vector_blocks = _blocks(index, BLOCK_VECTORS)
    query_block, query_blocks = _blocks(queries, BLOCK_QUERIES)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    vectors = index.select("*", vector_block.alias("block"), every(query_blocks).alias("part"))
    asked = queries.select("*", query_block.alias("part"), every(vector_blocks).alias("block"))
    met = vectors.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
    found = met.applyInArrow(match, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
