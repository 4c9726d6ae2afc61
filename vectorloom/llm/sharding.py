"""Dealing documents into shards that all have the mixture of the whole corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vectorloom.session import materialize

# Ranks are counted in this many slices, so that no window holds a whole source.
# Counts per slice are the only rows that ever meet in one task.
SLICE_BITS = 12


def stratified_shards(documents: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Put every document into one of ``shards`` shards by proportional stratified interleaving.

    ``documents`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    The rows of a source are shuffled by a seeded hash and ranked; rank divided by the
    source's row count places a source evenly over the whole order, so equal cuts of that
    order hold every source in its share of the corpus and row counts differ by at most one.

    Returns ``doc_id, size`` (UTF-8 bytes of the text plus one)``, text_crc32, source, shard,
    slot``; slots count from 0 in each shard.  A null text counts as empty, a null source is a
    source of its own, repeated rows are dealt one by one, and an empty table gives no rows.
    Equal texts are not kept together: a text that is a third of the corpus is spread evenly.
    """
    text = F.coalesce("text", F.lit(""))
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    drawn = documents.select(
        "doc_id", "source", order.alias("order"), F.shiftright(order, 64 - SLICE_BITS).alias("slice"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
    )
    counts = drawn.groupBy("source", "slice").count()
    of_source = Window.partitionBy("source")
    counts = counts.select(
        F.col("source").alias("of"), F.col("slice").alias("at"), _before(of_source.orderBy("slice")).alias("before"),
        F.sum("count").over(of_source).alias("total"),
    )
    within = Window.partitionBy("source", "slice").orderBy("order", "doc_id", "text_crc32", "size")
    # A source starts at its own offset, so that sources of one row spread over all shards too.
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1 << 20)) / F.lit(1 << 20)
    ranked = (
        drawn.join(counts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
        .withColumn("place", (F.col("before") + F.row_number().over(within) - 1 + offset) / F.col("total"))
        .select("doc_id", "source", "size", "text_crc32", "order", "place",
                F.floor(F.col("place") * (1 << SLICE_BITS)).alias("slice"))
    )
    ranked = materialize(ranked, "shard-ranks")

    slices = ranked.groupBy("slice").count()
    slices = slices.select("slice", _before(Window.orderBy("slice")).alias("before"),
                           F.sum("count").over(Window.partitionBy()).alias("total"))
    in_slice = Window.partitionBy("slice").orderBy("place", "order", "doc_id", "text_crc32", "size", "source")
    position = F.col("before") + F.row_number().over(in_slice) - 1
    return (
        ranked.join(slices, "slice")
        .withColumn("position", position)
        .withColumn("shard", F.expr(f"position * {shards} div total"))
        .withColumn("slot", F.expr(f"position - (shard * total + {shards - 1}) div {shards}"))
        .select("doc_id", "size", "text_crc32", "source", F.col("shard").cast("int").alias("shard"), "slot")
    )


def _before(window: Window) -> Column:
    """Rows of all earlier slices."""
    return F.coalesce(F.sum("count").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
