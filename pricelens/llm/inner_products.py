"""Exact search for the largest inner products.

By the Cauchy-Schwarz inequality, the product of two vectors' lengths is the most
that their inner product can be. Vectors are looked at by descending length, so
that a query is done with a block as soon as its longest vector cannot reach the
query's k-th best score. For the others, a rotation moves most of every vector's
length into its first coordinates. The product over these, plus the product of
the remaining lengths, is a closer bound. Only pairs that pass it are worked out.

Components are turned into whole numbers first, so scores are exact and do not
depend on the order of additions.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.storage import stored
from pricelens.sources.tables import read_table

# Components are multiplied by this and rounded down.
SCALE = 1024

# The longest vectors. Every query is held against them first, which gives it a
# score to beat, and the rotation is fitted to them. Neither changes a result.
LONGEST = 2048

# Queries that are searched for together, and vectors that are looked at together.
QUERY_BLOCK = 2048
BLOCK = 2048

# Pairs whose products are worked out at once.
PAIRS = 100_000


def whole_numbers(vectors: DataFrame, scale: int, vec_id: str, vector: str) -> DataFrame:
    """``(id, vector, length)`` with components ``floor(scale * x)``.

    Left out are rows without an id, and vectors that are null or hold a null or
    non-finite component. Shorter vectors are filled up with zeros.
    """
    x = vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector")).filter(
        F.col("id").isNotNull() & F.forall("vector", lambda c: F.coalesce(
            F.abs(c * scale) < math.inf, F.lit(False)) & ~F.isnan(c)))
    size = max(1, x.agg(F.max(F.size("vector"))).first()[0] or 0)

    def convert(batches):
        for batch in batches:
            data = np.floor(batch.column(1).flatten().to_numpy(zero_copy_only=False) * scale)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * size, pa.int32()), pa.array(data))
            length = np.linalg.norm(data.reshape(-1, size), axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(length)], ["id", "vector", "length"])

    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector")))
    kind = x.schema["id"].dataType.simpleString()
    return x.select("id", filled.alias("vector")).mapInArrow(convert, f"id {kind}, vector array<double>, length double")


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products, row by row. Those beyond 64 bits become the nearest such number."""
    most = np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1)
    large = ~(most < 2.0 ** 62)
    out = np.zeros(len(queries), np.int64)
    out[~large] = np.einsum("ij,ij->i", queries[~large].astype(np.int64), vectors[~large].astype(np.int64))
    for k in np.flatnonzero(large):
        exact = sum(int(a) * int(b) for a, b in zip(queries[k], vectors[k]))
        out[k] = max(-2 ** 63, min(2 ** 63 - 1, exact))
    return out


class Search:
    """The best ``k`` vectors so far for each of a block of queries."""

    def __init__(self, names: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int):
        self.names, self.queries, self.k, self.rotation = names, queries, k, rotation
        self.length = np.linalg.norm(queries, axis=1)
        self.head, self.rest = self._split(queries)
        self.best = [[] for _ in names]
        self.least = np.full(len(names), -np.inf)

    def _split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first coordinates after the rotation, and the length of the others."""
        turned = vectors @ self.rotation
        first = max(1, turned.shape[1] // 4)
        return turned[:, :first], np.linalg.norm(turned[:, first:], axis=1)

    def look_at(self, ids: np.ndarray, vectors: np.ndarray, length: np.ndarray) -> None:
        """Hold a block of vectors against all queries that it can still improve."""
        if not len(ids):
            return
        # Bounds are worked out in floating point; a small share of the lengths
        # covers what that can be off by.
        slack = 1 + 1e-9
        live = np.flatnonzero(self.length * length.max() * slack >= self.least)
        if not len(live):
            return
        head, rest = self._split(vectors)
        bound = self.head[live] @ head.T + np.outer(self.rest[live], rest) + 1e-9 * np.outer(self.length[live], length)
        q, v = np.nonzero(bound >= self.least[live, None])
        for first in range(0, len(q), PAIRS):
            some = slice(first, first + PAIRS)
            self._add(live[q[some]], v[some], ids, vectors)

    def _add(self, q: np.ndarray, v: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        other = self.names[q] != ids[v]
        q, v = q[other], v[other]
        score = products(self.queries[q], vectors[v])
        good = score >= self.least[q]
        q, v, score = q[good], v[good], score[good]
        begins = np.flatnonzero(np.diff(q, prepend=-1))
        for a, b in zip(begins, [*begins[1:], len(q)]):
            at = np.arange(a, b)
            if b - a > self.k:
                at = at[score[a:b] >= np.partition(score[a:b], b - a - self.k)[b - a - self.k]]
            best = self.best[q[a]] + [(-int(s), i) for s, i in zip(score[at], ids[v[at]])]
            self.best[q[a]] = best = sorted(best)[:self.k]
            if len(best) == self.k:
                self.least[q[a]] = -best[-1][0]


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = SCALE,
                     vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the largest inner products.

    Ties go to the smaller id. Vectors with the query's id are not its results.
    Where an id repeats among the queries, its least vector is asked; repeated
    candidates each count. See ``whole_numbers`` for what is left out. Queries
    are searched for in blocks, each against all vectors where these lie.
    """
    spark = vectors.sparkSession
    # Dealt by id, so that every task gets long and short vectors alike.
    index = stored(whole_numbers(vectors, scale, vec_id, vector).repartition("id").sortWithinPartitions(F.desc("length")))
    wanted = queries.select(F.col(vec_id).alias("id")).distinct()
    asked = stored(index.join(wanted, "id", "left_semi").groupBy("id").agg(F.min("vector").alias("vector")))
    longest = index.orderBy(F.desc("length"), "id").limit(LONGEST).toArrow().combine_chunks()
    kind = index.schema["id"].dataType.simpleString()
    shape = f"query_id {kind}, vec_id {kind}, score long"
    count = asked.count()
    if not count:
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score long")
    first = _columns(longest.to_batches()[0])
    # The right singular vectors of the longest vectors, the most important one first.
    shape_of_all = first[1] / max(1.0, first[2].max())
    rotation = np.linalg.eigh(shape_of_all.T @ shape_of_all)[1][:, ::-1]
    blocks, found = math.ceil(count / QUERY_BLOCK), None
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow().combine_chunks()
        if not rows.num_rows:
            continue
        names, block_vectors, _ = _columns(rows.to_batches()[0])
        known = Search(names, block_vectors, rotation, k)
        known.look_at(*first)
        shared = spark.sparkContext.broadcast((names, block_vectors, rotation, known.least))
        part = index.mapInArrow(_searcher(shared, k), shape)
        part = stored(part) if blocks > 1 else part
        found = part if found is None else found.union(part)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Ids, vectors and lengths of a batch that has at least one row."""
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    return ids, vectors, np.linalg.norm(vectors, axis=1)


def _searcher(shared, k: int):
    def search(batches):
        names, queries, rotation, least = shared.value
        own = Search(names, queries, rotation, k)
        own.least, kind = least.copy(), None
        for batch in batches:
            if not batch.num_rows:
                continue
            kind = batch.schema.field(0).type
            ids, vectors, length = _columns(batch)
            for first in range(0, len(ids), BLOCK):
                part = slice(first, first + BLOCK)
                own.look_at(ids[part], vectors[part], length[part])
        rows = [(name, i, -s) for name, best in zip(names, own.best) for s, i in best]
        if rows:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (kind, kind, pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return search


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 embeddings with the largest inner product with each one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return largest_products(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
