"""Exact top-k inner-product search with multi-resolution segment statistics.

A vector is cut into segments, each summarised by its mean and deviation. Together
with the vectors' lengths these bound the distance between two vectors from below,
and so their inner product from above. Candidates are sifted with few segments,
then more. At each level the most promising survivors are compared in full, which
raises the score that the others have to reach; what remains is compared in full.
A batch of queries is sifted at once by matrix products, and a candidate stays while
any query of the batch may still want it.

Queries and candidates are dealt into blocks of bounded size and every pair of
blocks is searched on its own, so memory does not grow with either side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LEVELS = (4, 16, 32)
_BATCH = 64
_EXACT = 2.0**52


def _segments(vectors: np.ndarray, count: int) -> np.ndarray:
    """Scaled means, then deviations, of ``count`` segments, one row per vector.

    Scaling by the root of the segment length turns the bound into a sum of products:
    the squared distance of two vectors is at least ``|q|² + |v|²`` less twice the
    product of their rows, so that product is the highest score the two can have.
    """
    means, deviations = [], []
    for part in np.array_split(vectors, min(count, max(1, vectors.shape[1])), axis=1):
        root = np.sqrt(max(1, part.shape[1]))
        means.append(part.mean(axis=1) * root if part.shape[1] else np.zeros(len(part)))
        deviations.append(part.std(axis=1) * root if part.shape[1] else np.zeros(len(part)))
    return np.stack(means + deviations, axis=1)


def _levels(width: int) -> list[int]:
    """Numbers of segments to sift with; two products per segment must be fewer than a full comparison takes."""
    return [n for n in _LEVELS if 2 * n < width] or [_LEVELS[0]]


def top_k(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query id, id, score)`` of the ``k`` largest inner products per query, ties to smaller ids.

    A vector never matches a query of the same id. Inputs are whole numbers.
    """
    limit = max(np.abs(queries).max(initial=0), 1.0) * max(np.abs(vectors).max(initial=0), 1.0) * max(1, vectors.shape[1])
    exact = np.float64 if limit < _EXACT else object
    slack = 1e-9 * (1 + np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0))
    summaries = [(_segments(queries, n), _segments(vectors, n)) for n in _levels(vectors.shape[1])]
    full_vectors = vectors.astype(exact) if exact is np.float64 else _whole(vectors)
    full_queries = queries.astype(exact) if exact is np.float64 else _whole(queries)
    found = []
    for low in range(0, len(queries), _BATCH):
        rows = slice(low, low + _BATCH)
        asking, asked = query_ids[rows], full_queries[rows]
        alive, floors = np.arange(len(ids)), np.full(len(asking), -np.inf)
        for of_queries, of_vectors in summaries:
            if len(alive) <= k:
                break
            bounds = of_queries[rows] @ of_vectors[alive].T
            bounds[asking[:, None] == ids[alive]] = -np.inf
            promising = alive[np.argpartition(bounds, -k, axis=1)[:, -k:]]
            floors = np.maximum(floors, [float((full_vectors[p] @ q).min()) for p, q in zip(promising, asked)])
            alive = alive[(bounds >= (floors - slack[rows])[:, None]).any(axis=0)]
        scores = asked @ full_vectors[alive].T
        scores[asking[:, None] == ids[alive]] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k, None] if len(alive) > k else -np.inf
        row, column = np.unravel_index(np.flatnonzero((scores >= least) & (scores > -np.inf)), scores.shape)
        matches, products = ids[alive[column]], scores[row, column]
        best = np.lexsort((matches, -products, row))
        best = best[np.arange(len(row)) - np.searchsorted(row, row) < k]  # places within each query
        found.append((asking[row[best]], matches[best], products[best]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.array([[int(x) for x in row] for row in vectors], dtype=object).reshape(vectors.shape)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
    vector_col: str = "embedding", scale: int = 64, block_rows: int = 16_384, query_rows: int = 8_192,
) -> DataFrame:
    """The ``k`` best matches of each query row among all other rows: ``query_id, rank, id, score``.

    Components are turned into whole numbers, ``floor(scale * x)``, and the score is
    their inner product. Ties go to the smaller id. Vectors that are NULL or hold a
    NULL or non-finite component take no part, and vectors meet only vectors of the
    same length. Fewer rows than ``k`` give fewer matches; an empty table gives none.
    """
    column = F.col(f"`{vector_col}`")
    ready = vectors.where(column.isNotNull() & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )).select(
        F.col(f"`{id_col}`").cast("bigint").alias("id"),
        F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.size(column).alias("length"), is_query.alias("asks"),
    ).where("id is not null")
    total, asking = ready.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = total // block_rows + 1, asking // query_rows + 1

    def dealt(df: DataFrame, own: int, others: int, own_name: str, other_name: str) -> DataFrame:
        return df.select(
            "length", F.pmod(F.xxhash64("id"), F.lit(own)).alias(own_name),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))).alias(other_name), "id", "vector",
        )

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        q, i, s = top_k(
            queries["id"].to_numpy(), np.array(queries["vector"].to_list(), dtype=float),
            candidates["id"].to_numpy(), np.array(candidates["vector"].to_list(), dtype=float), k,
        )
        return pd.DataFrame({"query_id": q, "id": i, "score": [int(x) for x in s]})

    keys = ["length", "asked", "block"]
    partial = dealt(ready.where("asks"), query_blocks, blocks, "asked", "block").groupBy(*keys).cogroup(
        dealt(ready, blocks, query_blocks, "block", "asked").groupBy(*keys)
    ).applyInPandas(search, "query_id bigint, id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return partial.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )
