"""Exact largest inner products, with bounds from segment statistics that rule most rows out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.llm.blocks import search_blocks, usable_vectors

LEVELS = (1, 8, 32)  # segments per vector, coarse to fine


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, times the root of its length.

    The inner product of two rows of statistics is never below that of the vectors: within a
    segment it is length * (mean * mean + deviation * deviation * correlation), and no correlation exceeds 1.
    In terms of distance that is a lower bound, as the lengths of both vectors are known.
    """
    cuts = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    sizes = np.diff(cuts)
    means = np.add.reduceat(vectors, cuts[:-1], axis=1) / sizes
    spread = np.sqrt(np.maximum(np.add.reduceat(vectors ** 2, cuts[:-1], axis=1) / sizes - means ** 2, 0))
    return np.concatenate([means, spread], axis=1) * np.sqrt(np.r_[sizes, sizes])


def largest_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """At least the k rows of largest inner product for each query, its own row left out; whole numbers are exact."""
    levels = [(statistics(queries, n), statistics(vectors, n)) for n in LEVELS]
    found = ([], [], [])
    for at in range(0, len(queries), 64):
        rows = slice(at, at + 64)
        own = query_ids[rows, None] == ids
        bounds = levels[0][0][rows] @ levels[0][1].T
        # A first k-th best score, from the rows with the largest coarse bounds for any of these queries.
        first = np.argsort(-bounds.max(axis=0), kind="stable")[:16 * k]
        scores = np.where(own[:, first], -np.inf, queries[rows] @ vectors[first].T)
        least = np.sort(scores, axis=1)[:, -k] if len(first) >= k else np.full(len(scores), -np.inf)
        slack = 1e-6 * (1 + np.abs(np.maximum(least, -1e300)))[:, None]
        columns, alive = np.arange(len(ids)), ~own
        for finer, (q, v) in enumerate(levels):
            bounds = q[rows] @ v[columns].T if finer else bounds
            alive &= bounds >= least[:, None] - slack
            left = alive.any(axis=0)
            columns, alive = columns[left], alive[:, left]
        exact = np.full((len(scores), max(len(columns), k)), -np.inf)
        exact[:, :len(columns)] = np.where(alive, queries[rows] @ vectors[columns].T, -np.inf)
        last = np.partition(exact, exact.shape[1] - k, axis=1)[:, -k]
        for i, lowest in enumerate(last):
            best = np.flatnonzero((exact[i] >= lowest) & (exact[i] > -np.inf))
            best = best[np.lexsort((ids[columns[best]], -exact[i, best]))[:k]]
            for column, x in zip(found, (np.full(len(best), query_ids[at + i]), ids[columns[best]], exact[i, best])):
                column.append(x.astype(np.int64))
    return tuple(np.concatenate(x) for x in found)


def top_products(vectors: DataFrame, query_every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k largest inner products for all rows whose vec_id is divisible by ``query_every``.

    Components become ``floor(scale * x)``, so scores are whole numbers and exact.  All other rows are candidates;
    bounds from ever finer segments rule rows out, and what is left is computed.  Ties go to the smaller vec_id.
    See ``usable_vectors`` for rows that take no part; an all-zero vector does.  An empty table gives no rows.
    """
    whole = usable_vectors(vectors, non_zero=False).withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")))
    rows = whole.select(F.size("embedding").alias("part"), "vec_id", "embedding")
    queries = rows.where(F.col("vec_id") % query_every == 0).dropDuplicates(["vec_id"])
    return search_blocks(rows, queries.withColumnRenamed("vec_id", "query_id"), largest_products, k, "long")
