"""Audits of a snapshot store from the list of its files: which versions are complete, which one readers see, what can go."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILE = ["collection", "version", "file_name"]


def snapshot_history(files: DataFrame, committed: str = "_SUCCESS", dropped: str = "_TOMBSTONE") -> DataFrame:
    """``collection, version, status, n_files, bytes, last_modified, current`` of every snapshot version.

    files: ``collection, version, file_name, bytes, modified_at``; repeated rows count once.  ``committed`` and ``dropped``
    name the marker files.  Data files are those whose names start with neither ``_`` nor ``.``.  Readers see the greatest
    committed version, unless a greater one is a drop; a partial version hides nothing.
    """
    data = ~F.col("file_name").rlike("^[_.]")
    versions = files.dropDuplicates(FILE).groupBy("collection", "version").agg(
        F.when(F.bool_or(F.col("file_name") == dropped), "tombstoned").when(F.bool_or(F.col("file_name") == committed), "committed")
        .otherwise("partial").alias("status"),
        F.count_if(data).alias("n_files"),
        F.coalesce(F.sum(F.when(data, F.col("bytes"))), F.lit(0)).cast("long").alias("bytes"),
        F.max("modified_at").alias("last_modified"),
    )
    last_whole = F.max(F.when(F.col("status") != "partial", F.col("version"))).over(Window.partitionBy("collection"))
    return versions.withColumn("current", F.coalesce((F.col("status") == "committed") & (F.col("version") == last_whole), F.lit(False)))


def removable_files(files: DataFrame, before: datetime, committed: str = "_SUCCESS", dropped: str = "_TOMBSTONE") -> DataFrame:
    """``collection, version, file_name, bytes, reason`` of the files that no reader needs any more.

    ``dropped`` files lie before a drop of their collection or are the drop's own data; ``partial`` ones belong to a write that
    stopped before ``before``; ``superseded`` ones to a version that a whole one had replaced by then.
    """
    of_collection = Window.partitionBy("collection")
    later = of_collection.orderBy("version").rowsBetween(1, Window.unboundedFollowing)
    whole = F.col("status") != "partial"
    versions = snapshot_history(files, committed, dropped).select(
        "collection", "version", "status", "last_modified",
        F.max(F.when(F.col("status") == "tombstoned", F.col("version"))).over(of_collection).alias("last_drop"),
        F.first(F.when(whole, F.col("last_modified")), ignorenulls=True).over(later).alias("replaced_at"),
    )
    data = ~F.col("file_name").rlike("^[_.]")
    reason = (
        F.when((F.col("version") < F.col("last_drop")) | ((F.col("status") == "tombstoned") & data), "dropped")
        .when(~whole & (F.col("last_modified") < F.lit(before)), "partial")
        .when(whole & (F.col("replaced_at") < F.lit(before)), "superseded")
    )
    return files.dropDuplicates(FILE).join(versions, ["collection", "version"]).withColumn("reason", reason).where(
        "reason is not null").select(*FILE, "bytes", "reason")
