"""Approximate nearest neighbours by learned partitions of a neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.llm.blocks import matrix, search_blocks, usable_vectors
from vectorloom.session import materialize


@dataclass
class PartitionRouter:
    """A small network that says how probable it is that a vector's neighbours lie in each part."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    probes: int  # parts to search for a query

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        x = np.maximum(unit(vectors) @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias
        x = np.exp(x - x.max(axis=1, keepdims=True))
        return x / x.sum(axis=1, keepdims=True)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_rows(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other rows of every unit vector."""
    out = np.empty((len(vectors), k), np.int64)
    for at in range(0, len(vectors), 256):
        near = vectors[at:at + 256] @ vectors.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        out[at:at + 256] = np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1), 1)
    return out


def balanced_parts(vectors: np.ndarray, near: np.ndarray, parts: int, sweeps: int = 15) -> np.ndarray:
    """Cut the neighbour graph into parts of almost equal size that keep neighbours together.

    Starts from equal slices along the widest directions, then lets every row move to the part with
    most of its neighbours, those with the clearest majority first, while that part has room.
    """
    place, groups = np.zeros(len(vectors), np.int64), 1
    while groups < parts:
        for g in range(groups):
            rows = np.flatnonzero(place == g)
            centred = vectors[rows] - vectors[rows].mean(axis=0)
            _, directions = np.linalg.eigh(centred.T @ centred)
            along = np.argsort(centred @ directions[:, -1], kind="stable")
            place[rows[along[len(rows) // 2:]]] += groups
        groups *= 2
    room = int(np.ceil(1.05 * len(vectors) / groups))
    for _ in range(sweeps):
        votes = np.zeros((len(vectors), groups))
        np.add.at(votes, (np.arange(len(near))[:, None], place[near]), 1)
        np.add.at(votes, (near, place[:, None]), 1)
        gain = votes.max(axis=1) - votes[np.arange(len(votes)), place]
        sizes, moved = np.bincount(place, minlength=groups), 0
        for row in np.argsort(-gain, kind="stable"):
            to = int(votes[row].argmax())
            if gain[row] <= 0:
                break
            if sizes[to] < room:
                sizes[place[row]] -= 1
                sizes[to] += 1
                place[row], moved = to, moved + 1
        if not moved:
            break
    return place


def train_router(vectors: np.ndarray, parts: int = 16, recall: float = 0.97, k: int = 10, hidden: int = 128,
                 epochs: int = 30, seed: int = 0) -> PartitionRouter:
    """Partition the neighbour graph of a sample and learn where neighbours lie.

    ``parts`` is a power of two.  ``probes`` becomes the fewest parts that hold the share ``recall`` of all neighbours in the
    sample's own graph.
    """
    rng, vectors = np.random.default_rng(seed), unit(vectors)
    draw = lambda a, b: rng.standard_normal((a, b)) * np.sqrt(2 / a)
    net = PartitionRouter(draw(vectors.shape[1], hidden), np.zeros(hidden), draw(hidden, parts) * 0.1, np.zeros(parts), parts)
    if len(vectors) <= max(k, parts):
        return net  # too few rows for a graph: search all parts
    near = nearest_rows(vectors, k)
    place = balanced_parts(vectors, near, parts)
    truth = np.zeros((len(vectors), parts))
    np.add.at(truth, (np.arange(len(near))[:, None], place[near]), 1 / (k + 1))
    truth[np.arange(len(place)), place] += 1 / (k + 1)
    weights = [net.hidden, net.hidden_bias, net.out, net.out_bias]
    moments, step = [(np.zeros_like(w), np.zeros_like(w)) for w in weights], 0
    for epoch in range(epochs):
        order = rng.permutation(len(vectors))
        for rows in (order[at:at + 256] for at in range(0, len(order), 256)):
            x = vectors[rows]
            inner = np.maximum(x @ net.hidden + net.hidden_bias, 0)
            error = (net.probabilities(x) - truth[rows]) / len(rows)
            back = error @ net.out.T * (inner > 0)
            step += 1
            for w, g, (m, v) in zip(weights, (x.T @ back, back.sum(0), inner.T @ error, error.sum(0)), moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.005 * (1 - epoch / epochs) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    routed = net.probabilities(vectors)
    rank = np.argsort(np.argsort(-routed, axis=1), axis=1)
    needed = np.sort(np.take_along_axis(rank, routed.argmax(axis=1)[near[:, :5]], axis=1), axis=None)
    net.probes = int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1
    return net


def cosine_best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """At least the k rows of largest cosine for each query, its own row left out.

    A matrix product finds the candidates; each is scored again on its own, so that equal vectors tie exactly.
    """
    own, lengths, found = unit(vectors), np.sqrt((vectors * vectors).sum(axis=1)), ([], [], [])
    for at in range(0, len(queries), 64):
        near = unit(queries[at:at + 64]) @ own.T
        near[query_ids[at:at + 64, None] == ids] = -np.inf
        last = np.partition(near, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
        for i, least in enumerate(last):
            rows = np.flatnonzero((near[i] >= least - 1e-12) & (near[i] > -np.inf))
            q = queries[at + i]
            scores = (vectors[rows] * q).sum(axis=1) / (lengths[rows] * np.sqrt((q * q).sum()))
            top = np.lexsort((ids[rows], -scores))[:k]
            for column, x in zip(found, (np.full(len(top), query_ids[at + i]), ids[rows[top]], scores[top])):
                column.append(x)
    return tuple(np.concatenate(x) for x in found)


def nearest_by_cosine(vectors: DataFrame, query_every: int = 50, k: int = 5, parts: int = 16, sample: int = 4096,
                      recall: float = 0.97, seed: int = 0) -> DataFrame:
    """``query_id, rank, vec_id, score``: near neighbours of all rows whose vec_id is divisible by ``query_every``.

    The router is trained on at most ``sample`` rows, drawn by a seeded hash of vec_id; every row is then put into its
    most probable part and every query searches its most probable parts, where all rows are compared exactly.
    Vectors of a rarer length than the most frequent one are compared with all others of their length.
    See ``usable_vectors`` for rows that take no part.  Ties go to the smaller vec_id; a table of one row
    gives no rows.  Rows that repeat a vec_id are one candidate each, except for the query of that id.
    """
    good = materialize(usable_vectors(vectors, non_zero=True), "vectors")
    length = F.size("embedding")
    common = good.groupBy(length.alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    usual = length == (common["n"] if common else 0)
    drawn = good.where(usual).orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(sample).toArrow()
    if not len(drawn):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    router = train_router(matrix(drawn["embedding"]), parts, recall, seed=seed)

    @F.pandas_udf("array<int>")
    def likely(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            order = np.argsort(-router.probabilities(np.stack(batch.to_numpy()).astype(float)), axis=1, kind="stable")
            yield pd.Series(list(order[:, :router.probes].astype(np.int32)))

    # The parts of rarer lengths are numbered from -1 down.
    routed = good.where(usual).withColumn("parts", likely("embedding")).unionByName(good.where(~usual).withColumn("parts", F.array(-length)))
    routed = materialize(routed, "routed-vectors")
    queries = routed.where(F.col("vec_id") % query_every == 0).dropDuplicates(["vec_id"])
    return search_blocks(
        routed.select(F.col("parts")[0].alias("part"), "vec_id", "embedding"),
        queries.select(F.explode("parts").alias("part"), F.col("vec_id").alias("query_id"), "embedding"),
        cosine_best, k, "double")
