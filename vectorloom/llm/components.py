"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); the component is its smallest node.

    Alternates two steps until nothing changes: every node sends its larger neighbours to its
    smallest one, then its smaller ones.  Each round is two aggregations with map-side combining
    and two joins on the node, which Spark splits where a node has very many links; rounds grow
    with the logarithm of the graph's size.  Every round is written to shared storage.
    """
    links = materialize(_directed(links), "links")
    state = _checksum(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _directed(_to_smallest(both, larger=True))
        links = materialize(_directed(_to_smallest(links, larger=False)), "links")
        before, state = state, _checksum(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Replace links a-b by links from b (and from a itself) to the smallest neighbour of a."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("least"))
    moved = links.join(smallest, F.col("a") == F.col("node"))
    moved = (moved.where("b > a") if larger else moved).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(smallest.select("node", "least"))


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
