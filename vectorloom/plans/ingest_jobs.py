"""Feed validation, id assignment and collection state jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.functions.embedder import embed_column
from vectorloom.operators.ingest import assigned_ids, default_embedder, rebuild_from_batch, state_as_of
from vectorloom.sources.store import check_name
from vectorloom.operators.validate import check_feed, invalid_requests
from vectorloom.plans.resumable import ResumableIngest
from vectorloom.plans.workspace import Workspace
from vectorloom.session import materialize, new_run_dir


def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid upsert requests with the first reason each fails (quarantine table)."""
    ws = Workspace(spark, data_dir)
    # The quarantine table; valid requests go on to ingest.
    return materialize(invalid_requests(check_feed(ws.inputs.doc_feed, ws.info)), "quarantine-requests")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document id of every valid upsert request: the caller's key, else a fresh id."""
    ws = Workspace(spark, data_dir)
    # Recorded once, so later stages reuse the same ids.
    return materialize(assigned_ids(ws.inputs.doc_feed, ws.inputs.collections), "assigned-ids")


def collection_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records of every collection after all upserts and deletes, as committed snapshots."""
    return Workspace(spark, data_dir, reuse=False).records


def collection_open(spark: SparkSession, data_dir: str, name: str = "support_kb") -> DataFrame:
    """Open one collection: its newest committed snapshot, or an empty typed table."""
    ws = Workspace(spark, data_dir)
    ws.records  # commit (or find) the snapshots first
    return ws.records_store.open(name)


def collection_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every collection as a new snapshot, then read the snapshots back."""
    ws = Workspace(spark, data_dir, reuse=False)
    ws.records
    # Saving again without changes gives a second identical snapshot.
    again = ws.store.open_all(ws.writable_names)
    ws.store.write(again, ws.writable_names)
    return ws.store.open_all(ws.writable_names)


def ingest_with_embedder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with each record's vector embedded from its text (the feed's vectors are ignored)."""
    return Workspace(spark, data_dir, reuse=False).text_records


def embed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in embedding of every distinct feed request's text (null text gives null)."""
    feed = Workspace(spark, data_dir).inputs.doc_feed.dropDuplicates(["batch_no", "pos"])
    return feed.select("batch_no", "pos", embed_column(F.col("text"), default_embedder).alias("embedding"))


def embed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query-side stand-in embedding of every text question."""
    q = Workspace(spark, data_dir).inputs.query_texts
    return q.select("query_id", embed_column(F.col("query_text"), default_embedder, query_side=True).alias("embedding"))


def delete_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection state where only the id delete requests act."""
    return Workspace(spark, data_dir).ingest(delete_kinds=("ids",))


def delete_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection state where only the metadata-filter delete requests act."""
    return Workspace(spark, data_dir).ingest(delete_kinds=("filter",))


def delete_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection state where only the truncations ('all' requests) act.

    A truncated collection keeps existing: later upserts land in it, and a
    collection left without records is committed as an empty snapshot.
    """
    return Workspace(spark, data_dir).ingest(delete_kinds=("all",))


def collection_drop(spark: SparkSession, data_dir: str, name: str = "scratch-01") -> DataFrame:
    """Drop one collection; return the records of every other collection, unchanged."""
    check_name(name)
    ws = Workspace(spark, data_dir, reuse=False)
    ws.records
    ws.store.drop(name)
    others = [n for n in ws.writable_names if n != name]
    return ws.store.open(name).unionByName(ws.store.open_all(others))


def rebuild_collection(spark: SparkSession, data_dir: str, name: str = "support_kb",
                       batch_no: int | None = None) -> DataFrame:
    """Rebuild one collection from one load of the feed, replacing every earlier snapshot.

    ``batch_no`` defaults to the collection's latest batch in the feed.
    """
    check_name(name)
    ws = Workspace(spark, data_dir, reuse=False)
    feed = ws.inputs.doc_feed
    if batch_no is None:
        latest = feed.where(F.col("collection") == F.lit(name)).agg(F.max("batch_no")).first()[0]
        batch_no = -1 if latest is None else latest
    ws.records
    ws.store.write(rebuild_from_batch(feed, ws.inputs.collections, name, batch_no), [name])
    return ws.store.open(name)


def collection_as_of_batch(spark: SparkSession, data_dir: str, batch_no: int | None = None) -> DataFrame:
    """State of every collection right after write number ``batch_no`` (default: the first batch)."""
    ws = Workspace(spark, data_dir)
    feed = ws.inputs.doc_feed
    if batch_no is None:
        first = feed.agg(F.min("batch_no")).first()[0]
        batch_no = -1 if first is None else first
    state = state_as_of(feed, ws.inputs.delete_requests, ws.inputs.collections, batch_no)
    ws.store.write(state, ws.writable_names)
    return ws.store.open_all(ws.writable_names)


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ingest stopped after its first write batch, then restarted to the end.

    The restarted run reuses the committed per-batch state and the ids assigned
    before the stop; the result equals an uninterrupted ingest.
    """
    ws = Workspace(spark, data_dir)
    work = new_run_dir(spark, "resumable-ingest")
    args = (spark, ws.inputs.doc_feed, ws.inputs.delete_requests, ws.inputs.collections, ws.store_root, work)
    ResumableIngest(*args).run(stop_after=1)
    ResumableIngest(*args).run()
    return ws.store.open_all(ws.writable_names)
