"""Resumable batch ingest on a small built feed of many write batches."""

import datetime as dt

from vectorloom.operators.ingest import collection_state
from vectorloom.plans.resumable import ResumableIngest, commits
from vectorloom.sources.schemas import COLLECTIONS, DELETE_REQUESTS, DOC_FEED

T0 = dt.datetime(2026, 3, 2)


def test_many_batches_write_each_request_a_bounded_number_of_times(spark, tmp_path):
    colls = spark.createDataFrame([("notes", 2, "l2", False, None, None, T0)], COLLECTIONS)
    rows = [(b, p, "notes", None if p == 2 else f"d{b * (1 - p)}-{p}", f"text {b} {p}", None, [1.0 * b, 1.0 * p], T0)
            for b in range(12) for p in range(3)]
    feed = spark.createDataFrame(rows, DOC_FEED)
    deletes = spark.createDataFrame([(1, 4, "notes", "ids", ["d3-0", "d0-1", "d9-0"], None, T0)], DELETE_REQUESTS)
    work = str(tmp_path / "work")
    job = lambda: ResumableIngest(spark, feed, deletes, colls, str(tmp_path / "store"), work)
    assert not job().run(stop_after=3)
    assert not job().run(stop_after=2)
    # An attempt that was stopped while it wrote: files, but no marker.
    feed.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{work}/changes/epoch={11:012d}/attempt=0")
    last = job()
    assert last.run()
    written = spark.read.option("recursiveFileLookup", "true").parquet(work).count()
    assert written <= 2 * len(rows) + 1
    key = lambda df: sorted((r["id"], r["text"], r["batch_no"], r["pos"]) for r in df.collect())
    assert key(last.store.open("notes")) == key(collection_state(feed, deletes, colls))


def test_batches_are_committed_together_up_to_a_size():
    assert commits([(1, 4), (2, 5), (5, 2), (7, 30), (8, 1)], most=10) == [(1, 2), (5, 5), (7, 7), (8, 8)]
    assert commits([], most=10) == []
