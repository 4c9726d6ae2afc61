"""Comparing a set of query vectors with all rows of a table, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTOR_BLOCK, QUERY_BLOCK, LEAST_BLOCK = 65_536, 16_384, 512

# (query ids, queries, vector ids, vectors, k) -> query ids, vector ids, scores of at least each query's k best
Kernel = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(vectors: DataFrame, non_zero: bool) -> DataFrame:
    """``vec_id, embedding`` of the rows that can be compared.

    Left out are rows with a null id, null, empty or (``non_zero``) all-zero vectors, and those with a null,
    NaN or infinite component.  Vectors of different lengths can't be compared; each is searched among its own kind.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    if non_zero:
        good = good.where(F.exists("embedding", lambda x: x != 0))
    return good


def search_blocks(vectors: DataFrame, queries: DataFrame, kernel: Kernel, k: int, score_type: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k best rows among the vectors of its parts.

    ``vectors`` has ``part, vec_id, embedding``, all of one length in a part; ``queries`` has ``part, query_id, embedding``, with one row for
    each part to search.  Every part is cut into blocks of bounded size; a task compares one block of
    vectors with one block of queries and passes on k rows per query.  Ties go to the smaller vec_id.
    """
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = lambda df, most, name: df.groupBy("part").agg(F.greatest(
        F.ceil(F.count("*") / most), F.least(F.lit(2 * cores), F.ceil(F.count("*") / LEAST_BLOCK)) if name == "v" else F.lit(1),
    ).cast("int").alias(name))
    # One row per part: as many blocks as bounded memory asks for, and enough for all cores.
    parts = blocks(vectors, VECTOR_BLOCK, "v").join(blocks(queries, QUERY_BLOCK, "q"), "part")
    place = lambda row_id, n: F.pmod(F.xxhash64(row_id), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = queries.join(parts, "part").withColumn("q", place("query_id", "q")).withColumn("v", every("v"))
    right = vectors.join(parts, "part").withColumn("v", place("vec_id", "v")).withColumn("q", every("q"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = ([], [], [])
        if len(left) and len(right):
            found = kernel(left["query_id"].to_numpy(), matrix(left["embedding"]), right["vec_id"].to_numpy(), matrix(right["embedding"]), k)
        return pa.table([pa.array(x, t) for x, t in zip(found, (pa.int64(), pa.int64(), score))], names=["query_id", "vec_id", "score"])

    score = pa.float64() if score_type == "double" else pa.int64()
    keys = ("part", "v", "q")
    # Both sides may stem from one table; as new columns they can't be mistaken for each other.
    grouped = lambda df, row_id: df.select(*[F.col(c).alias(c) for c in (*keys, row_id, "embedding")]).groupBy(*keys)
    hits = grouped(left, "query_id").cogroup(grouped(right, "vec_id")).applyInArrow(
        compare, f"query_id long, vec_id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Arrays of one length as rows of doubles."""
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]).reshape(len(column), -1).astype(float)
