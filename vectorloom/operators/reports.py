"""Monitoring and audit reports over the feed, the delete requests and the collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorloom.functions.metadata import MAP_STRING, MAP_VARIANT, canonical_json, json_type, match_filters
from vectorloom.operators.ingest import valid_requests
from vectorloom.operators.validate import check_deletes, check_feed
from vectorloom.session import materialize, sized_broadcast


def distinct_requests(checked: DataFrame) -> DataFrame:
    """One row per (batch_no, pos): redeliveries are exact copies, so any copy will do."""
    return checked.dropDuplicates(["batch_no", "pos"])


def collection_stats(collections: DataFrame, info: DataFrame, feed: DataFrame, records: DataFrame) -> DataFrame:
    """Per collections row: current records, vector length, accepted and rejected requests, last write."""
    reqs = distinct_requests(check_feed(feed, info))
    per_coll = reqs.groupBy("collection").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected"),
        F.max(F.when(F.col("reason").isNull(), F.col("batch_no"))).alias("last_batch_no"),
    )
    counts = records.groupBy("collection").agg(F.count(F.lit(1)).alias("n_records"))
    return (
        collections.select("collection")
        .join(info.select("collection", "dim"), "collection", "left")
        .join(counts, "collection", "left")
        .join(per_coll, "collection", "left")
        .select(
            "collection",
            F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
            F.col("dim").cast("int").alias("dim"),
            F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
            F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected"),
            F.col("last_batch_no").cast("long").alias("last_batch_no"),
        )
    )


def metadata_schema_profile(records: DataFrame) -> DataFrame:
    """Per collection, top-level metadata key and JSON type: how many records hold it."""
    parsed = records.select(
        "collection",
        F.from_json("metadata", MAP_VARIANT).alias("mv"),
        F.from_json("metadata", MAP_STRING).alias("ms"),
    )
    pairs = parsed.select("collection", "ms", F.explode("mv").alias("key", "v"))
    return (
        pairs.select("collection", "key", json_type(F.col("v"), F.col("ms")[F.col("key")]).alias("json_type"))
        .groupBy("collection", "key", "json_type")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def feed_quality_by_batch(feed: DataFrame, info: DataFrame) -> DataFrame:
    """Per (batch_no, collection): rows, redeliveries, valid and rejected requests, auto ids, late arrivals.

    A request is late when it arrived after the earliest arrival of any row
    of a later batch.
    """
    rows = feed.groupBy("batch_no", "collection").agg(F.count(F.lit(1)).alias("n_rows"))
    first_arrival = feed.groupBy("batch_no").agg(F.min("received_at").alias("first_at"))
    # One row per batch: the running minimum over later batches is a small window.
    later = first_arrival.withColumn(
        "later_first_at",
        F.min("first_at").over(Window.orderBy(F.col("batch_no").desc()).rowsBetween(Window.unboundedPreceding, -1)),
    ).select("batch_no", "later_first_at")
    reqs = distinct_requests(check_feed(feed, info)).join(sized_broadcast(later), "batch_no", "left")
    per = reqs.groupBy("batch_no", "collection").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected"),
        F.count(F.when(F.col("reason").isNull() & F.col("doc_key").isNull(), 1)).alias("n_auto_id"),
        F.count(F.when(F.col("received_at") > F.col("later_first_at"), 1)).alias("n_late"),
    )
    return rows.join(per, ["batch_no", "collection"]).select(
        "batch_no", "collection", "n_rows",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_redelivered"),
        "n_valid", "n_rejected", "n_auto_id", "n_late",
    )


def batch_id_conflicts(feed: DataFrame, collections: DataFrame, info: DataFrame | None = None) -> DataFrame:
    """Caller ids written more than once inside one batch, and the request the upsert keeps."""
    reqs = distinct_requests(valid_requests(feed, collections, info=info).where(F.col("doc_key").isNotNull()))
    content = F.struct("text", "metadata", "embedding")
    return (
        reqs.groupBy("collection", "batch_no", "doc_key")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.max("pos").alias("winning_pos"),
            F.min(content).eqNullSafe(F.max(content)).alias("same_content"),
        )
        .where(F.col("n_requests") >= 2)
    )


def next_deletes(written: DataFrame, deletes: DataFrame, key: list[str]) -> DataFrame:
    """Per ``key`` and ``batch_no`` of ``written``: ``call`` (d, req_id), the first delete of that key at or after the batch.

    Batches and deletes of a key are merged in one ordered pass, so the work grows with their sum, not
    their product; a key has at most one row of each kind per batch.
    """
    calls = deletes.groupBy(*key, "d").agg(F.min("req_id").alias("req_id")).select(
        *key, F.col("d").alias("batch_no"), F.struct("d", "req_id").alias("call"))
    points = written.select(*key, "batch_no").distinct()
    events = points.withColumn("call", F.lit(None).cast(calls.schema["call"].dataType)).unionByName(calls)
    back_in_time = Window.partitionBy(*key).orderBy(F.desc("batch_no"), F.col("call").isNull())
    upcoming = F.last("call", ignorenulls=True).over(back_in_time.rowsBetween(Window.unboundedPreceding, 0))
    return events.withColumn("next", upcoming).where(F.col("call").isNull() & F.col("next").isNotNull()).select(
        *key, "batch_no", F.col("next").alias("call"))


def delete_report(feed: DataFrame, deletes: DataFrame, collections: DataFrame,
                  info: DataFrame | None = None) -> DataFrame:
    """Per delete request: valid, reason, and how many records it removed.

    Each id's history is cut into versions (one per batch that wrote it).  A
    version is the live record for deletes with batch_no in [its batch, the
    next version's batch).  The first valid delete in (batch_no, req_id) order
    inside that window that matches the version removes it; the report counts,
    per request, the versions it removed.
    """
    checked = check_deletes(deletes, collections)
    valid = checked.where(F.col("reason").isNull()).withColumn("d", F.col("batch_no"))
    per_batch = (
        valid_requests(feed, collections, info=info)
        .groupBy("collection", "id", "batch_no")
        .agg(F.max(F.struct("pos", "metadata")).alias("w"))
        .select("collection", "id", "batch_no", F.coalesce("w.metadata", F.lit("{}")).alias("metadata"))
    )
    # Read by all three delete kinds: written once (also cuts the lineage).
    versions = materialize(per_batch.withColumn(
        "next_batch", F.lead("batch_no").over(Window.partitionBy("collection", "id").orderBy("batch_no"))
    ), "record-versions")
    version = ["collection", "id", "batch_no", "next_batch"]

    named = valid.where(F.col("kind") == "ids").select("req_id", "collection", "d", F.explode("doc_keys").alias("id"))
    by_ids = versions.join(next_deletes(versions, named, ["collection", "id"]), ["collection", "id", "batch_no"])

    emptied = valid.where(F.col("kind") == "all")
    by_all = versions.join(next_deletes(versions, emptied, ["collection"]), ["collection", "batch_no"])

    filtered = valid.where(F.col("kind") == "filter").withColumn("filter", canonical_json(F.col("filter"))).withColumn(
        "fid", F.xxhash64("collection", "filter"))
    filters = sized_broadcast(filtered.select("fid", "collection", "filter").dropDuplicates(["fid"]))
    # Filters are matched against versions, which are told apart by id and batch.
    one_each = versions.withColumns({"record": F.col("id"), "id": F.concat_ws("\u0000", "id", F.col("batch_no").cast("string"))})
    matched = materialize(match_filters(one_each, filters, carry=["record", "batch_no", "next_batch"]), "matched-versions")
    by_filter = matched.drop("id").withColumnRenamed("record", "id").join(
        next_deletes(matched, filtered, ["fid"]), ["fid", "batch_no"])

    hits = by_ids.select(*version, "call").unionByName(by_all.select(*version, "call")).unionByName(
        by_filter.select(*version, "call"))
    first = hits.where(F.col("next_batch").isNull() | (F.col("call.d") < F.col("next_batch"))).groupBy(
        "collection", "id", "batch_no").agg(F.min("call").alias("call"))
    removed = first.groupBy(F.col("call.req_id").alias("req_id")).agg(F.count(F.lit(1)).alias("removed"))
    return checked.join(removed, "req_id", "left").select(
        "req_id", "collection", F.col("reason").isNull().alias("valid"), "reason",
        F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
    )


def duplicate_vector_groups(records: DataFrame) -> DataFrame:
    """Groups of records of one collection that store exactly the same vector.

    One row per group of at least two records: collection, first_id (smallest
    id), n_records, n_texts (distinct texts).  Grouping is by the vector itself
    with map-side partial aggregation, so a vector copied into a large share
    of a collection is counted without a hot reducer and without comparing
    records pairwise.
    """
    return (
        records.groupBy("collection", "embedding")
        .agg(
            F.min("id").alias("first_id"),
            F.count(F.lit(1)).alias("n_records"),
            F.countDistinct("text").alias("n_texts"),
        )
        .where(F.col("n_records") >= 2)
        .select("collection", "first_id", "n_records", "n_texts")
    )
