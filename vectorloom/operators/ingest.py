"""Upsert and delete: fold a feed of requests into the current records.

Order of application is (batch_no, pos), never arrival order.  Per
(collection, id) the request with the greatest (batch_no, pos) wins and
replaces the whole record.  A delete request with batch number D acts after
every upsert with batch_no <= D, so the winning record survives unless some
valid delete with D >= its batch_no matches it.

The winner is picked by an aggregation with map-side partial aggregation, so
a hot id (one key holding a large share of all rows) is collapsed inside each
map task before the shuffle instead of landing whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.functions.embedder import HashingEmbedder, embed_column
from vectorloom.functions.metadata import canonical_json, match_filters
from vectorloom.operators.validate import check_deletes, check_feed, collection_info
from vectorloom.session import materialize, sized_broadcast
from vectorloom.sources.schemas import RECORD_COLUMNS


def generated_id(batch_no: Column, pos: Column) -> Column:
    """Fresh id for a request without a caller key, derived from its (batch_no, pos).

    The value is the 128-bit MD5 of the request key in UUID layout: distinct
    requests get distinct ids (up to MD5 collisions), equal texts get distinct
    ids, and a re-run or a recomputed task (lost executor) yields the same id,
    so ids never change once handed out.
    """
    h = F.md5(F.concat_ws(":", F.lit("vectorloom-request"), batch_no.cast("string"), pos.cast("string")))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def with_ids(requests: DataFrame) -> DataFrame:
    """Add ``id`` (the caller's key when present) and ``generated``."""
    return requests.withColumn("generated", F.col("doc_key").isNull()).withColumn(
        "id", F.coalesce(F.col("doc_key"), generated_id(F.col("batch_no"), F.col("pos")))
    )


def valid_requests(feed: DataFrame, collections: DataFrame, check_vectors: bool = True,
                   info: DataFrame | None = None) -> DataFrame:
    """Valid upsert requests with ids; exact redeliveries are still present.

    ``info`` (``validate.collection_info``) may be passed when already computed.
    """
    info = collection_info(feed, collections) if info is None else info
    checked = check_feed(feed, info, check_vectors=check_vectors)
    return with_ids(checked.where(F.col("reason").isNull()))


def assigned_ids(feed: DataFrame, collections: DataFrame) -> DataFrame:
    """One row per distinct valid request: batch_no, pos, collection, id, generated."""
    return (
        valid_requests(feed, collections)
        .select("batch_no", "pos", "collection", "id", "generated")
        .dropDuplicates(["batch_no", "pos"])
    )


def latest_versions(requests: DataFrame) -> DataFrame:
    """Per (collection, id) the request with the greatest (batch_no, pos)."""
    payload = F.struct("batch_no", "pos", "text", "metadata", "embedding")
    return (
        requests.groupBy("collection", "id")
        .agg(F.max(payload).alias("w"))
        .select(
            "collection", "id", "w.text",
            F.coalesce(F.col("w.metadata"), F.lit("{}")).alias("metadata"),
            "w.embedding", "w.batch_no", "w.pos",
        )
    )


def valid_deletes(deletes: DataFrame, collections: DataFrame, kinds=("ids", "filter", "all")) -> DataFrame:
    return check_deletes(deletes, collections).where(F.col("reason").isNull() & F.col("kind").isin(*kinds))


def removed_keys(records: DataFrame, deletes: DataFrame) -> DataFrame:
    """(collection, id) of the records some valid delete request removes.

    ``deletes`` holds only valid requests.  A record is removed when a request
    of its collection with batch_no >= the record's batch_no names its id
    (kind 'ids'), matches its metadata (kind 'filter') or empties the
    collection (kind 'all').
    """
    keys = records.select("collection", "id", "batch_no", "metadata")

    by_ids = (
        deletes.where(F.col("kind") == "ids")
        .select("collection", F.explode("doc_keys").alias("id"), F.col("batch_no").alias("d"))
        .where(F.col("id").isNotNull())
        .groupBy("collection", "id")
        .agg(F.max("d").alias("d"))
    )
    hit_ids = keys.join(by_ids, ["collection", "id"]).where(F.col("d") >= F.col("batch_no")).select("collection", "id")

    by_all = sized_broadcast(
        deletes.where(F.col("kind") == "all").groupBy("collection").agg(F.max("batch_no").alias("d"))
    )
    hit_all = keys.join(by_all, "collection").where(F.col("d") >= F.col("batch_no")).select("collection", "id")

    filters = (
        deletes.where(F.col("kind") == "filter")
        .groupBy("collection", canonical_json(F.col("filter")).alias("filter"))
        .agg(F.max("batch_no").alias("d"))
        .withColumn("fid", F.xxhash64("collection", "filter"))
    )
    filters = sized_broadcast(filters)
    hit_filter = (
        match_filters(keys, filters.select("fid", "collection", "filter"), carry=["batch_no"])
        .join(filters.select("fid", "d"), "fid")
        .where(F.col("d") >= F.col("batch_no"))
        .select("collection", "id")
    )
    return hit_ids.unionByName(hit_all).unionByName(hit_filter).distinct()


def apply_deletes(records: DataFrame, deletes: DataFrame) -> DataFrame:
    """Records that no valid delete request removes."""
    return records.join(removed_keys(records, deletes), ["collection", "id"], "left_anti")


def collection_state(
    feed: DataFrame,
    deletes: DataFrame,
    collections: DataFrame,
    delete_kinds=("ids", "filter", "all"),
    embedder=None,
    info: DataFrame | None = None,
    checked: DataFrame | None = None,
) -> DataFrame:
    """Current records of every collection (lazy; write it with the store).

    ``delete_kinds`` restricts which valid delete requests act.  With an
    ``embedder`` factory the feed's vectors are ignored and each surviving
    record is embedded from its text exactly once.  ``checked`` (the feed
    with its validation ``reason``) may be passed when already computed.
    """
    if checked is None:
        requests = valid_requests(feed, collections, check_vectors=embedder is None, info=info)
    else:
        requests = with_ids(checked.where(F.col("reason").isNull()))
    # The winners are read by every delete kind and by the final anti-join:
    # write them once (this also cuts the lineage back to the raw feed).
    winners = materialize(latest_versions(requests), "latest-versions")
    state = apply_deletes(winners, valid_deletes(deletes, collections, delete_kinds))
    if embedder is not None:
        state = state.withColumn("embedding", embed_column(F.col("text"), embedder))
    return state.select(*RECORD_COLUMNS)


def rebuild_from_batch(feed: DataFrame, collections: DataFrame, collection: str, batch_no: int,
                       embedder=None) -> DataFrame:
    """Records of one collection rebuilt from one load (one batch) of the feed alone.

    Earlier records and all delete requests are ignored.  Validation uses the
    collection's settings from the whole feed (a missing ``dim`` is fixed by
    the collection's lowest batch) and always checks the feed's vectors; with
    an ``embedder`` the surviving records are then re-embedded from their text.
    """
    info = collection_info(feed, collections)
    load = feed.where((F.col("collection") == F.lit(collection)) & (F.col("batch_no") == F.lit(batch_no)))
    checked = check_feed(load, info)
    state = latest_versions(with_ids(checked.where(F.col("reason").isNull())))
    if embedder is not None:
        state = state.withColumn("embedding", embed_column(F.col("text"), embedder))
    return state.select(*RECORD_COLUMNS)


def state_as_of(feed: DataFrame, deletes: DataFrame, collections: DataFrame, batch_no: int) -> DataFrame:
    """Collection state right after write number ``batch_no``: requests with batch_no <= it.

    Settings fixed by the feed (a missing ``dim``) still come from the whole
    feed, so a replay judges requests exactly as the full ingest does.
    """
    info = collection_info(feed, collections)
    upto = feed.where(F.col("batch_no") <= F.lit(batch_no))
    requests = with_ids(check_feed(upto, info).where(F.col("reason").isNull()))
    acting = valid_deletes(deletes.where(F.col("batch_no") <= F.lit(batch_no)), collections)
    return apply_deletes(latest_versions(requests), acting).select(*RECORD_COLUMNS)


def default_embedder() -> HashingEmbedder:
    return HashingEmbedder(32)
