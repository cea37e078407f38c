"""Exact top-k search by inner product, with pruning a block at a time.

Vectors lie in ranges, and each range in blocks of similar vectors with the
largest and smallest value of every component. These bound the score of a
whole block for a query. A query takes a range's blocks in order of their
bounds, scores each through its rows, and stops where no bound reaches the k-th
best score so far, so the result is that of a full scan.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HIT = "query_id long, vec_id long, score long"


def quantised(vector: Column, scale: int = 1024) -> Column:
    """Each component x as floor(scale * x); NULL where a component is NULL or not finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(whole, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    k: int = 10,
    range_rows: int = 16_384,
    query_rows: int = 4_096,
    block_rows: int = 128,
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, its own id left out.

    Both tables have ``id_col`` and ``vector_col``, an array of 64-bit integers.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; of equal
    scores, the smaller id comes first. Rows with a NULL vector take no part, a
    shorter vector counts as ending in zeros, and a query with fewer than ``k``
    partners gets all. Every cell of queries and vectors that one task scores
    has a bounded size.
    """
    q = queries.where(F.col(vector_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    v = vectors.where(F.col(vector_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    ranges = max(1, -(-v.count() // range_rows))
    chunks = max(1, -(-q.count() // query_rows))
    q = q.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"), _each(ranges).alias("range"))
    v = v.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(ranges)).cast("int").alias("range"), _each(chunks).alias("chunk"))
    hits = (
        q.groupBy("range", "chunk").cogroup(v.groupBy("range", "chunk")).applyInPandas(_cell_scorer(k, block_rows), _HIT)
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        hits.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _cell_scorer(k: int, block_rows: int):
    def score(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(map(len, [*queries["vector"], *vectors["vector"]]))
        ids, q_ids = vectors["id"].to_numpy(), queries["id"].to_numpy()
        found = search_blocks(_matrix(queries["vector"], width), q_ids, _matrix(vectors["vector"], width), ids, k, block_rows)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    return score


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def search_blocks(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, block_rows: int
) -> np.ndarray:
    """Rows of (query id, vector id, score): the ``k`` best vectors of each query, found block by block."""
    if not vectors.shape[1]:
        queries, vectors = np.zeros((len(queries), 1), np.int64), np.zeros((len(vectors), 1), np.int64)
    # Sums below 2**53 are exact in floating point, where products are fastest.
    most = float(np.abs(queries.astype(float)).max()) * float(np.abs(vectors.astype(float)).max()) * queries.shape[1]
    kind = np.float64 if most < 2**53 else np.int64
    # Vectors with the same strongest component, and a similar value there, share a block.
    strongest = np.abs(vectors).argmax(axis=1)
    order = np.lexsort((ids, vectors[np.arange(len(ids)), strongest], strongest))
    vectors, ids, queries = vectors[order].astype(kind), ids[order], queries.astype(kind)
    starts = np.arange(0, len(ids), block_rows)
    highest, lowest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    out = []
    for query, own, bound in zip(queries, query_ids, bounds):
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, kind)
        for b in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[b] < best[-1]:
                break
            rows = slice(starts[b], starts[b] + block_rows)
            scores, names = vectors[rows] @ query, ids[rows]
            other = (names != own) & ((scores >= best[-1]) if len(best) == k else True)
            best, best_ids = np.concatenate([best, scores[other]]), np.concatenate([best_ids, names[other]])
            top = np.lexsort((best_ids, -best))[:k]
            best, best_ids = best[top], best_ids[top]
        out.append(np.column_stack([np.full(len(best), own), best_ids, best.astype(np.int64)]))
    return np.concatenate(out)
