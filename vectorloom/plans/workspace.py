"""Shared setup of the jobs: typed inputs, collection settings and the snapshot store."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.operators.ingest import collection_state, default_embedder
from vectorloom.operators.validate import check_deletes, check_feed, collection_info, invalid_requests
from vectorloom.session import new_run_dir, ship_package, sized_broadcast
from vectorloom.sources.store import CollectionStore
from vectorloom.sources.tables import Inputs


# Committed snapshots of this session, keyed by the fingerprint of the input
# files they were ingested from: (app id, variant, fingerprint) -> store root.
_COMMITTED: dict[tuple, str] = {}
_INFO: dict[tuple, DataFrame] = {}


def input_fingerprint(spark: SparkSession, paths: list[str]) -> tuple:
    """(path, bytes, files, newest modification time) of each input, from file system metadata."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            out.append((p, -1, 0, 0))
            continue
        summary = fs.getContentSummary(path)
        newest = max([s.getModificationTime() for s in fs.listStatus(path)] or [0])
        out.append((p, summary.getLength(), summary.getFileCount(), newest))
    return tuple(out)


class Workspace:
    """Inputs of one data folder plus a fresh snapshot store under the shared folder.

    ``store_root`` defaults to a new folder below ``spark.checkpoint.dir``.
    With ``reuse`` (for read-only jobs) the current records come from a
    snapshot this session already committed from the very same input files
    (same paths, sizes and modification times); jobs that write to the store
    pass ``reuse=False`` and always ingest into their own store.
    """

    def __init__(self, spark: SparkSession, data_dir: str, store_root: str | None = None, reuse: bool = True):
        self.spark = spark
        ship_package(spark)
        self.inputs = Inputs(spark, data_dir)
        self.data_dir = data_dir
        self.reuse = reuse
        self.store_root = store_root or new_run_dir(spark, "collections")
        self.store = CollectionStore(spark, self.store_root)
        self.records_store = self.store

    def _key(self, variant: str) -> tuple:
        from vectorloom.sources.tables import table_path

        names = ["doc_feed", "delete_requests", "collections"]
        fp = input_fingerprint(self.spark, [table_path(self.data_dir, n) for n in names])
        return (self.spark.sparkContext.applicationId, variant, fp)

    def _committed(self, variant: str, build) -> DataFrame:
        """Records of a committed ingest of ``variant``, reusing one from this session when allowed."""
        key = self._key(variant) if self.reuse else None
        root = _COMMITTED.get(key) if key else None
        if root is not None:
            store = CollectionStore(self.spark, root)
            if all(store.snapshot_path(n) for n in self.writable_names):
                self.records_store = store if variant == "feed" else self.records_store
                return store.open_all(self.writable_names)
        store = build()
        if key:
            _COMMITTED[key] = store.root
        return store.open_all(self.writable_names)

    @cached_property
    def info(self) -> DataFrame:
        """Per listed collection: dim, metric, name safety, params (small, cached).

        Shared by the jobs of this session that read the same input files.
        """
        key = self._key("info")
        if key not in _INFO:
            _INFO[key] = sized_broadcast(collection_info(self.inputs.doc_feed, self.inputs.collections))
        return _INFO[key]

    @cached_property
    def writable_names(self) -> list[str]:
        """Listed collections whose names are safe folder names (a settings table: small)."""
        rows = self.info.where(F.col("safe")).select("collection").collect()
        return sorted(r["collection"] for r in rows)

    def ingest(self, delete_kinds=("ids", "filter", "all"), embedder=None) -> DataFrame:
        """Fold feed and deletes into the current records, commit one snapshot per
        collection, and return the records read back from the snapshots.

        One validation pass over the feed (kept with ``persist``) feeds both the
        quarantine of rejected requests and the upsert; rejected delete requests
        are written with their reasons too.
        """
        checked = check_feed(self.inputs.doc_feed, self.info, check_vectors=embedder is None).persist()
        try:
            self.write_quarantine(checked)
            state = collection_state(
                self.inputs.doc_feed, self.inputs.delete_requests, self.inputs.collections,
                delete_kinds=delete_kinds, embedder=embedder, info=self.info, checked=checked,
            )
            self.store.write(state, self.writable_names)
        finally:
            checked.unpersist()
        return self.store.open_all(self.writable_names)

    def write_quarantine(self, checked: DataFrame) -> None:
        """Write rejected upsert and delete requests, with their reasons, next to the snapshots."""
        invalid_requests(checked).write.parquet(f"{self.store_root}/_quarantine/requests-{uuid.uuid4().hex[:8]}")
        deletes = check_deletes(self.inputs.delete_requests, self.inputs.collections)
        (deletes.where(F.col("reason").isNotNull()).select("req_id", "batch_no", "collection", "kind", "reason")
         .write.parquet(f"{self.store_root}/_quarantine/deletes-{uuid.uuid4().hex[:8]}"))

    @cached_property
    def records(self) -> DataFrame:
        """Committed current records of every collection (feed vectors)."""

        def build() -> CollectionStore:
            self.ingest()
            return self.store

        return self._committed("feed", build)

    @cached_property
    def text_records(self) -> DataFrame:
        """Committed current records with vectors embedded from their texts."""

        def build() -> CollectionStore:
            text = Workspace(self.spark, self.data_dir, self.store_root + "-text", reuse=False)
            text.ingest(embedder=default_embedder)
            return text.store

        return self._committed("text", build)
