"""Resumable batch ingest: the changes of every write batch are committed once, restartable at any point.

The ingest walks the write batches in order, as many at a time as hold a bounded
number of requests.  What they write -- per batch and id, the last request -- is
committed as one table in a fresh attempt folder; Spark's ``_SUCCESS`` marker,
written only after all files are in place, marks it complete.  A restart goes on
after the newest complete one and ignores a partial attempt (no marker), so
records are never lost or doubled and nothing written earlier is deleted.  Once
all batches are in, their changes and the delete requests are folded into the
collections' new snapshots, so each request is written twice at most, however many
batches there are.  Ids are assigned once, before the first batch, into a written
table that every run reuses.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.operators.ingest import apply_deletes, latest_versions, valid_deletes, with_ids
from vectorloom.operators.validate import check_feed, collection_info, safe_name
from vectorloom.session import materialize
from vectorloom.sources.schemas import RECORD, RECORD_COLUMNS
from vectorloom.sources.store import CollectionStore
from vectorloom.streaming.epochs import complete_attempt, complete_epochs, read_epochs, write_epoch

# Batches are committed together up to so many requests; a stop costs at most the work on these.
COMMIT_ROWS = 1_000_000


class ResumableIngest:
    def __init__(self, spark: SparkSession, feed: DataFrame, deletes: DataFrame, collections: DataFrame,
                 store_root: str, work_dir: str):
        self.spark = spark
        self.feed = feed
        self.deletes = deletes
        self.collections = collections
        self.store = CollectionStore(spark, store_root)
        self.work_dir = work_dir
        self.changes_dir = f"{work_dir}/changes"

    def requests(self) -> DataFrame:
        """Valid upsert requests with their ids, assigned once and reused by every run."""
        folder = f"{self.work_dir}/requests"
        done = complete_attempt(self.spark, folder)
        if done is None:
            info = collection_info(self.feed, self.collections)
            valid = with_ids(check_feed(self.feed, info).where(F.col("reason").isNull()))
            done = f"{folder}/attempt={uuid.uuid4().hex}"
            # Ordered by batch, so that a commit reads the files of its own batches only.
            valid.select(*RECORD_COLUMNS).dropDuplicates(["batch_no", "pos"]).repartitionByRange("batch_no", "pos").write.parquet(done)
        return self.spark.read.schema(RECORD).parquet(done)

    def batches(self) -> list[tuple[int, int]]:
        """Write numbers of the feed and the delete requests, in order, each with its number of requests."""
        nums = self.feed.select("batch_no").unionAll(self.deletes.select("batch_no")).groupBy("batch_no").count()
        return sorted((r["batch_no"], r["count"]) for r in nums.collect())

    def run(self, stop_after: int | None = None) -> bool:
        """Ingest until done (True) or until ``stop_after`` batches were committed in this run (False)."""
        requests = self.requests()
        done = complete_epochs(self.spark, self.changes_dir)
        pending = [(b, n) for b, n in self.batches() if not done or b > max(done)]
        for first, last in commits(pending[:stop_after]):
            written = requests.where(F.col("batch_no").between(first, last))
            write_epoch(last_of_each_batch(written), self.changes_dir, last)
        if stop_after is not None and stop_after < len(pending):
            return False
        names = sorted(r["collection"] for r in
                       self.collections.where(safe_name(F.col("collection"))).select("collection").collect())
        current = materialize(latest_versions(read_epochs(self.spark, self.changes_dir, RECORD)), "latest-versions")
        self.store.write(apply_deletes(current, valid_deletes(self.deletes, self.collections)), names)
        return True


def commits(batches: list[tuple[int, int]], most: int | None = None) -> list[tuple[int, int]]:
    """First and last write number of each commit: neighbouring batches with at most ``most`` requests, or one larger batch."""
    most = COMMIT_ROWS if most is None else most
    spans, size = [], 0
    for b, n in batches:
        if spans and size + n <= most:
            spans[-1], size = (spans[-1][0], b), size + n
        else:
            spans.append((b, b))
            size = n
    return spans


def last_of_each_batch(requests: DataFrame) -> DataFrame:
    """Of the requests of one batch for one id, the last."""
    return requests.groupBy("batch_no", "collection", "id").agg(
        F.max(F.struct("pos", "text", "metadata", "embedding")).alias("w")).select(
        "collection", "id", "w.text", "w.metadata", "w.embedding", "batch_no", "w.pos")
