"""Versioned Parquet snapshots of collections on any Hadoop-compatible file system.

Layout::

    <root>/<collection>/v=000000001/part-*.parquet   one complete snapshot
    <root>/<collection>/v=000000001/_COMMITTED        written last
    <root>/<collection>/v=000000002/_DROPPED          tombstone of a drop

A snapshot is complete only once its ``_COMMITTED`` marker exists, and the
marker is written after every data file is in place, so a reader either sees
the previous snapshot whole or the new one whole -- never a mix.  A version
folder without a marker is a partial write (a stopped job) and is ignored.
Writers are assumed to be one at a time per collection.

Many collections are written by one Spark job (``partitionBy``) into a fresh
staging folder; each collection's folder is then moved into place and marked.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.sources.schemas import RECORD, RECORD_COLUMNS, SNAPSHOT_FILES

COMMITTED = "_COMMITTED"
DROPPED = "_DROPPED"
INDEXES = "_indexes"
_SAFE = re.compile(r"[A-Za-z0-9_-]+")
_VERSION = re.compile(r"v=(\d+)")


class CollectionDropped(RuntimeError):
    """Raised when writing to a dropped collection that was not opened again."""


def check_name(name: str) -> str:
    if not isinstance(name, str) or not _SAFE.fullmatch(name):
        raise ValueError(f"collection name {name!r} must match [A-Za-z0-9_-]+")
    return name


class CollectionStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)
        self._made: set[str] = set()

    # -- file system helpers -------------------------------------------------
    def _exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def _touch(self, path: str) -> None:
        self._fs.create(self._Path(path), True).close()

    def _versions(self, name: str) -> list[tuple[int, str]]:
        base = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(base):
            return []
        out = []
        for status in self._fs.listStatus(base):
            m = _VERSION.fullmatch(status.getPath().getName())
            if m and status.isDirectory():
                out.append((int(m.group(1)), status.getPath().toString()))
        return sorted(out)

    def _state(self, name: str) -> tuple[str, str | None]:
        """('missing'|'live'|'dropped', path of the newest complete snapshot)."""
        for _, path in reversed(self._versions(name)):
            if self._exists(f"{path}/{DROPPED}"):
                return "dropped", None
            if self._exists(f"{path}/{COMMITTED}"):
                return "live", path
        return "missing", None

    def _next_version(self, name: str) -> str:
        versions = self._versions(name)
        n = versions[-1][0] + 1 if versions else 1
        return f"{self.root}/{name}/v={n:09d}"

    # -- reads -----------------------------------------------------------------
    def snapshot_path(self, name: str) -> str | None:
        return self._state(check_name(name))[1] if _SAFE.fullmatch(name or "") else None

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], RECORD)

    def open(self, name: str) -> DataFrame:
        """Records of the newest complete snapshot of ``name``; empty when there is none.

        Any name is accepted for reading: unsafe, unlisted or never written
        names simply give an empty table.
        """
        if not isinstance(name, str) or not _SAFE.fullmatch(name):
            return self.empty()
        path = self._state(name)[1]
        if path is None:
            return self.empty()
        return self.spark.read.schema(RECORD).parquet(path).select(*RECORD_COLUMNS)

    def open_all(self, names: list[str]) -> DataFrame:
        """Newest snapshots of many collections, read by one scan."""
        paths = [p for p in (self.snapshot_path(n) for n in names if _SAFE.fullmatch(n or "")) if p]
        if not paths:
            return self.empty()
        return self.spark.read.schema(RECORD).parquet(*paths).select(*RECORD_COLUMNS)

    def index_path(self, name: str, newest_only: bool = True) -> str | None:
        """A complete search index written beside the newest snapshot, or (not ``newest_only``) the latest older one."""
        current = self.snapshot_path(name)
        if current is None:
            return None
        older = [path for _, path in reversed(self._versions(name))]
        for snapshot in [current] if newest_only else older:
            if self._exists(f"{snapshot}/{DROPPED}"):
                return None
            if self._exists(f"{snapshot}/{INDEXES}"):
                for status in self._fs.listStatus(self._Path(f"{snapshot}/{INDEXES}")):
                    path = status.getPath().toString()
                    if self._exists(f"{path}/centroids/_SUCCESS"):
                        return path
        return None

    def new_index_path(self, name: str) -> str:
        """Where to write a search index of the newest snapshot; readers of records skip it."""
        return f"{self.snapshot_path(name)}/{INDEXES}/{uuid.uuid4().hex[:12]}"

    def is_dropped(self, name: str) -> bool:
        return self._state(check_name(name))[0] == "dropped"

    def files(self) -> DataFrame:
        """``collection, version, file_name, bytes, modified_at`` of every file in the snapshot folders, for audits."""
        rows = []
        for folder in self._fs.listStatus(self._Path(self.root)) if self._exists(self.root) else []:
            name = folder.getPath().getName()
            for version, path in self._versions(name) if folder.isDirectory() and _SAFE.fullmatch(name) else []:
                for status in self._fs.listStatus(self._Path(path)):
                    if status.isFile():
                        at = datetime.fromtimestamp(status.getModificationTime() / 1000)
                        rows.append((name, version, status.getPath().getName(), status.getLen(), at))
        return self.spark.createDataFrame(rows, SNAPSHOT_FILES)

    # -- writes ----------------------------------------------------------------
    def write(self, records: DataFrame, names: list[str], allow_recreate: bool = False) -> dict[str, str]:
        """Write one new complete snapshot per collection in ``names`` from ``records``.

        Collections in ``names`` without rows get an empty snapshot, which keeps
        them existing and usable.  Returns the committed path per collection.
        """
        names = [check_name(n) for n in names]
        for n in names:
            if not allow_recreate and self._state(n)[0] == "dropped":
                raise CollectionDropped(f"collection {n!r} was dropped; open it again before writing")
        staging = f"{self.root}/_staging/{uuid.uuid4().hex}"
        self._made.add(staging)
        (records.select(*RECORD_COLUMNS).where(F.col("collection").isin(*names))
         .withColumn("_part", F.col("collection"))
         .write.partitionBy("_part").parquet(staging))
        committed = {}
        for n in names:
            dst = self._next_version(n)
            self._fs.mkdirs(self._Path(f"{self.root}/{n}"))
            src = f"{staging}/_part={n}"
            if self._exists(src):
                if not self._fs.rename(self._Path(src), self._Path(dst)):
                    raise RuntimeError(f"could not move {src} to {dst}")
            else:
                self._fs.mkdirs(self._Path(dst))
                self.empty().write.parquet(f"{dst}/empty")
            self._made.add(dst)
            self._touch(f"{dst}/{COMMITTED}")
            committed[n] = dst
        self._fs.delete(self._Path(staging), True)
        self._made.discard(staging)
        return committed

    def truncate(self, name: str) -> str:
        """Empty a collection but keep it existing (an empty committed snapshot)."""
        return self.write(self.empty(), [name])[name]

    def drop(self, name: str) -> None:
        """Drop a collection: later reads are empty and writes fail until it is opened again.

        A tombstone version hides every earlier snapshot.  Snapshot folders this
        store object wrote itself are deleted; older ones are left to the
        storage's retention policy.
        """
        check_name(name)
        if self._state(name)[0] == "missing" and not self._exists(f"{self.root}/{name}"):
            return
        dst = self._next_version(name)
        self._fs.mkdirs(self._Path(dst))
        self._touch(f"{dst}/{DROPPED}")
        prefix = f"{self.root}/{name}/"
        for path in sorted(p for p in self._made if p.startswith(prefix)):
            self._fs.delete(self._Path(path), True)
            self._made.discard(path)

    def reopen(self, name: str) -> DataFrame:
        """Open a collection for writing again; a dropped one is recreated empty."""
        check_name(name)
        if self._state(name)[0] == "dropped":
            self.write(self.empty(), [name], allow_recreate=True)
        return self.open(name)
