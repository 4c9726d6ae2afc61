"""Validation and monitoring report jobs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.operators import reports, snapshots
from vectorloom.operators.validate import check_query_vectors
from vectorloom.plans.workspace import Workspace
from vectorloom.session import materialize, new_run_dir
from vectorloom.sources.tables import read_table


def validate_query_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vector questions that cannot be searched, with the first reason (quarantine table)."""
    ws = Workspace(spark, data_dir)
    checked = check_query_vectors(ws.inputs.query_vectors, ws.info)
    return materialize(checked.where(F.col("reason").isNotNull()).select("query_id", "reason"), "quarantine-questions")


def collection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection: records, vector length, accepted and rejected requests, last write."""
    ws = Workspace(spark, data_dir)
    return reports.collection_stats(ws.inputs.collections, ws.info, ws.inputs.doc_feed, ws.records)


def metadata_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata keys and JSON value types present in each collection."""
    return reports.metadata_schema_profile(Workspace(spark, data_dir).records)


def feed_quality_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per write batch and collection: accepted, rejected, redelivered, auto-id and late requests."""
    ws = Workspace(spark, data_dir)
    return reports.feed_quality_by_batch(ws.inputs.doc_feed, ws.info)


def batch_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller ids written more than once inside one batch, and which request wins."""
    ws = Workspace(spark, data_dir)
    return reports.batch_id_conflicts(ws.inputs.doc_feed, ws.inputs.collections, ws.info)


def delete_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delete request: valid, reason, and how many records it removed."""
    ws = Workspace(spark, data_dir)
    report = materialize(
        reports.delete_report(ws.inputs.doc_feed, ws.inputs.delete_requests, ws.inputs.collections, ws.info),
        "delete-report",
    )
    # Rejected delete requests with their reasons.
    report.where(~F.col("valid")).select("req_id", "collection", "reason").write.parquet(
        new_run_dir(spark, "quarantine-deletes"))
    return report


def duplicate_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of stored records that carry exactly the same vector under different ids."""
    return reports.duplicate_vector_groups(Workspace(spark, data_dir).records)


def collection_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot version in the store's file log: committed, partial or dropped, and which one readers see."""
    return snapshots.snapshot_history(read_table(spark, data_dir, "snapshot_files"))


def snapshot_cleanup(spark: SparkSession, data_dir: str, before: datetime | None = None) -> DataFrame:
    """Files in the store's log that no reader needs any more, with the reason.

    Versions replaced or left unfinished count from ``before``, by default a week before the log's latest entry.
    """
    files = read_table(spark, data_dir, "snapshot_files")
    if before is None:
        latest = files.agg(F.max("modified_at")).first()[0]
        before = (latest or datetime(1970, 1, 8)) - timedelta(days=7)
    return snapshots.removable_files(files, before)
