"""Lookups by id: documents, and stored vectors in request order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_by_ids(lookups: DataFrame, records: DataFrame) -> DataFrame:
    """lookup_id, id, text, metadata: each stored id asked for in a call, once per call.

    Ids match exactly; null, unknown and deleted ids give nothing.
    """
    asked = lookups.where(F.col("doc_key").isNotNull()).select(
        "lookup_id", "collection", F.col("doc_key").alias("id")
    ).distinct()
    return asked.join(records.select("collection", "id", "text", "metadata"), ["collection", "id"]).select(
        "lookup_id", "id", "text", "metadata"
    )


def get_vectors(lookups: DataFrame, records: DataFrame) -> DataFrame:
    """lookup_id, rank, id, embedding: stored vectors in the call's id order, unknown ids skipped.

    An id asked twice appears twice; rank numbers the kept ids 1, 2, ... by position.

    Ranks are computed without putting a whole call in one task: rows are
    numbered inside position buckets of at most ``POS_BUCKET`` positions, and
    each bucket is offset by the kept rows of the call's earlier buckets (a
    window over one row per bucket).
    """
    asked = lookups.where(F.col("doc_key").isNotNull()).dropDuplicates(["lookup_id", "pos"])
    kept = asked.join(
        records.select("collection", F.col("id").alias("doc_key"), "embedding"), ["collection", "doc_key"]
    ).withColumn("bucket", F.floor(F.col("pos") / POS_BUCKET))
    local = kept.withColumn("local", F.row_number().over(Window.partitionBy("lookup_id", "bucket").orderBy("pos")))
    sizes = kept.groupBy("lookup_id", "bucket").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.withColumn(
        "offset",
        F.coalesce(F.sum("n").over(Window.partitionBy("lookup_id").orderBy("bucket")
                                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("lookup_id", "bucket", "offset")
    return local.join(offsets, ["lookup_id", "bucket"]).select(
        "lookup_id", (F.col("local") + F.col("offset")).cast("int").alias("rank"), F.col("doc_key").alias("id"),
        "embedding",
    )


POS_BUCKET = 65536
