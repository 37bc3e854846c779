"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots in order of distance. Near
vectors see the pivots in a similar order, which the footrule distance measures
(the sum of the differences in rank). Each pivot has an inverted file of the
vectors that rank it, so only shared pivots cost work. These files are written
once, in blocks of vectors, and every search reads them. The vectors with the
smallest footrule distance are compared with the query exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.storage import stored
from pricelens.sources.tables import read_table

# Pivots, and how many of its nearest ones represent a vector.
PIVOTS = 512
RANKED = 128

# Share of the vectors that are compared exactly, by footrule distance, and the
# least number of an index block's vectors, as a multiple of the neighbours wanted.
RERANKED = 0.1
LEAST_RERANKED = 20

# Queries that are searched for together, and vectors that are indexed together.
QUERY_BLOCK = 2048
INDEX_BLOCK = 4096


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``(id, vector)`` rows that can be compared.

    Left out are rows without an id, and vectors that are null, zero, hold a
    null or non-finite component, or differ in length from most others.
    """
    x = vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector")).filter(
        F.col("id").isNotNull() & F.forall("vector", lambda c: F.coalesce(F.abs(c) < math.inf, F.lit(False)) & ~F.isnan(c))
        & F.exists("vector", lambda c: c != 0))
    sizes = x.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return x.filter(F.size("vector") == (sizes["size"] if sizes else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as one matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def pivot_weights(vectors: np.ndarray, pivots: np.ndarray, ranked: int) -> np.ndarray:
    """Per vector and pivot ``ranked`` minus the pivot's rank, 0 beyond the nearest ``ranked``."""
    distance = (pivots * pivots).sum(1) - 2 * vectors @ pivots.T
    order = np.argsort(distance, 1, kind="stable")[:, :ranked]
    out = np.zeros(distance.shape, np.int16)
    np.put_along_axis(out, order, np.arange(order.shape[1], 0, -1, dtype=np.int16)[None], 1)
    return out


def posted(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The inverted files of a block, one after the other: vectors, their weights, and where each file ends."""
    pivot, vector = np.nonzero(weights.T)
    ends = np.cumsum(np.bincount(pivot, minlength=weights.shape[1]))
    return vector.astype("<u2"), weights[vector, pivot].astype("<i2"), ends.astype("<i4")


def shared_rank(queries: np.ndarray, size: int, files: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """How far the footrule distance of each of ``size`` vectors to each query is below its maximum (halved).

    Read pivot by pivot from the inverted files: a pivot that both rank adds the
    smaller of the two weights.
    """
    total, start = np.zeros((len(queries), size), np.int16), 0
    vectors, weights, ends = files
    for pivot, end in enumerate(ends):
        q = np.flatnonzero(queries[:, pivot])
        if len(q) and end > start:
            total[np.ix_(q, vectors[start:end])] += np.minimum.outer(queries[q, pivot], weights[start:end])
        start = end
    return total


def permutation_index(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Store ``(id, vector)`` rows in blocks, each with its vectors' pivot orders posted by pivot."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def post(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, INDEX_BLOCK):
                part = batch.slice(first, INDEX_BLOCK)
                block = matrix(part.column(1))
                files = posted(pivot_weights(block, shared.value, RANKED))
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([part.column(0).to_pylist()], pa.list_(part.column(0).type)),
                    **{name: pa.array([values.tobytes()], pa.binary()) for name, values in zip(
                        ("vectors", "posted", "weights", "ends"), (block.astype("<f8"), *files))}})

    kind = vectors.schema["id"].dataType.simpleString()
    return stored(vectors.mapInArrow(post, f"ids array<{kind}>, vectors binary, posted binary, weights binary, ends binary"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, reranked: float = RERANKED,
            vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for each query.

    ``score`` is the Euclidean distance; ties go to the smaller id. A query is
    not its own neighbour. Pivots come from a bounded sample, but every vector
    is indexed. Vectors whose footrule distance ties with the last one taken
    are compared as well, so repeated vectors are never cut apart. Queries are
    searched for in blocks, each in the whole stored index.
    """
    spark = vectors.sparkSession
    rows = stored(usable(vectors, vec_id, vector))
    asked = stored(rows.join(queries.select(F.col(vec_id).alias("id")).distinct(), "id", "left_semi"))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(4 * PIVOTS).collect()
    distinct = list(dict.fromkeys(tuple(r["vector"]) for r in sample))[:PIVOTS]
    pivots = np.array(distinct, float)
    kind = rows.schema["id"].dataType.simpleString()
    blocks = math.ceil(asked.count() / QUERY_BLOCK)
    if not blocks:
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    index, found = permutation_index(rows, pivots), None
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").collect()
        shared = spark.sparkContext.broadcast((
            [r["id"] for r in rows], np.array([r["vector"] for r in rows], float).reshape(len(rows), -1), pivots))
        part = index.mapInArrow(_searcher(shared, k, reranked), f"query_id {kind}, vec_id {kind}, score double")
        part = stored(part) if blocks > 1 else part
        found = part if found is None else found.union(part)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(shared, k: int, reranked: float):
    def search(batches):
        names, queries, pivots = shared.value
        if not names:
            return
        weights = pivot_weights(queries, pivots, RANKED)
        best = [[] for _ in names]
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column(0)[row].as_py()
                block, *files = (np.frombuffer(batch.column(c)[row].as_buffer(), kind) for c, kind in enumerate(("<f8", "<u2", "<i2", "<i4"), 1))
                vectors = block.reshape(len(ids), -1)
                near = shared_rank(weights, len(ids), files)
                take = min(len(ids), max(math.ceil(reranked * len(ids)), LEAST_RERANKED * k))
                least = np.partition(near, len(ids) - take, 1)[:, len(ids) - take]
                for q, name in enumerate(names):
                    at = np.flatnonzero(near[q] >= least[q])
                    gap = vectors[at] - queries[q]
                    distance = np.sqrt((gap * gap).sum(1))
                    if len(at) > k + 1:  # the query itself may be among them
                        close = distance <= np.partition(distance, k)[k]
                        at, distance = at[close], distance[close]
                    own = [(float(d), ids[i]) for d, i in zip(distance, at) if ids[i] != name]
                    best[q] = sorted(best[q] + own)[:k]
        flat = [(name, i, d) for name, rows in zip(names, best) for d, i in rows]
        yield pa.RecordBatch.from_pydict({c: [r[n] for r in flat] for n, c in enumerate(("query_id", "vec_id", "score"))})

    return search


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of each one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
