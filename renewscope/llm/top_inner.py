"""Exact search for the vectors with the highest inner products, by pivot elimination.

With the distances of every vector to some pivots, the triangle inequality bounds
the distance of a query to a vector from below by the largest difference of their
distances to one pivot.  An upper bound of the inner product follows:
``q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2``.  Candidates are evaluated in the order of
their bounds until the next bound lies below the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_QUERIES = 4096  # answered in one pass over the vectors
BLOCK_VECTORS = 16_384
PIVOTS = 24


def whole(vector: str, scale: int) -> Column:
    """The components times ``scale``, rounded down, as longs."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def matrix(vectors: list[list[int]], width: int) -> np.ndarray:
    """The vectors as rows; missing components are 0."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v[:width]
    return out


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(np.float64), b.astype(np.float64)
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


class Best:
    """The k best of the vectors seen so far, for each query."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        picked = np.linspace(0, len(queries) - 1, min(PIVOTS, len(queries))).astype(int)
        self.pivots = queries[picked]
        self.to_pivots = distances(queries, self.pivots)
        self.norms = (queries.astype(np.float64) ** 2).sum(1)
        self.scores = [np.zeros(0, np.int64) for _ in ids]
        self.found = [np.zeros(0, np.int64) for _ in ids]

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        to_pivots, norms = distances(vectors, self.pivots), (vectors.astype(np.float64) ** 2).sum(1)
        for q, query in enumerate(self.queries):
            apart = np.abs(to_pivots - self.to_pivots[q]).max(axis=1)
            bound = (self.norms[q] + norms - apart ** 2) / 2
            bound += 1e-9 * (self.norms[q] + norms) + 1  # rounding must not lower it
            if len(self.scores[q]) == self.k:
                left = np.flatnonzero(bound >= self.scores[q][-1])
            else:
                left = np.arange(len(ids))
            left = left[np.argsort(-bound[left])]
            at, step = 0, 8 * self.k
            while at < len(left) and (len(self.scores[q]) < self.k or bound[left[at]] >= self.scores[q][-1]):
                some = left[at:at + step]
                some = some[ids[some] != self.ids[q]]
                scores = np.concatenate([self.scores[q], vectors[some] @ query])
                found = np.concatenate([self.found[q], ids[some]])
                order = np.lexsort((found, -scores))[:self.k]
                self.scores[q], self.found[q] = scores[order], found[order]
                at, step = at + step, 2 * step


def top_inner(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner products for each query: query_id, rank, ``key``, score.

    Components are scaled and rounded down to integers, so scores are exact; ties
    go to the smaller key.  A query doesn't find itself.  Vectors that are null or
    hold a null or non-finite component, and rows without a key, take no part.
    Shorter vectors count as filled up with zeros.
    """
    usable = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).where(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = usable.select(F.col(key).cast("long").alias("id"), whole(vector, scale).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    questions = rows.where("asks").select("id", "vector")
    blocks = max(1, -(-questions.count() // BLOCK_QUERIES))

    def answers(asked: list) -> DataFrame:
        width = max([len(r.vector) for r in asked], default=0)
        ids, queries = np.array([r.id for r in asked], np.int64), matrix([r.vector for r in asked], width)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if not len(ids):
                return
            best = Best(ids, queries, k)
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK_VECTORS):
                    part = batch.slice(start, BLOCK_VECTORS)
                    best.add(part.column("id").to_numpy(), matrix(part.column("vector").to_pylist(), width))
            asks = np.repeat(ids, [len(f) for f in best.found])
            yield pa.RecordBatch.from_arrays([pa.array(asks), pa.array(np.concatenate(best.found)), pa.array(np.concatenate(best.scores))], ["query_id", "id", "score"])

        return rows.select("id", "vector").mapInArrow(run, "query_id long, id long, score long")

    found = None
    for block in range(blocks):
        part = answers(questions.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect())
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
