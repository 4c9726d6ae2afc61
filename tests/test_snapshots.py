"""Audits of snapshot folders, from a file log and from a store that the test writes."""

from datetime import datetime, timedelta

import pytest

import model
from vectorloom.operators import snapshots
from vectorloom.plans import report_jobs
from vectorloom.sources.store import COMMITTED, DROPPED, CollectionStore


def versions_of(files):
    out = {}
    for (name, version), own in files.drop_duplicates(["collection", "version", "file_name"]).groupby(["collection", "version"]):
        names, data = set(own.file_name), own[~own.file_name.str.startswith(("_", "."))]
        status = "tombstoned" if "_TOMBSTONE" in names else "committed" if "_SUCCESS" in names else "partial"
        out[name, version] = [status, len(data), int(data.bytes.fillna(0).sum()), own.modified_at.max(), False]
    for name in {n for n, _ in out}:
        whole = [v for n, v in out if n == name and out[n, v][0] != "partial"]
        if whole and out[name, max(whole)][0] == "committed":
            out[name, max(whole)][4] = True
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_snapshot_history_and_cleanup(spark, which, request):
    data_dir = request.getfixturevalue(which)
    files = model.load(data_dir, "snapshot_files")
    files["modified_at"] = files.modified_at.dt.tz_localize(None)
    want = versions_of(files)
    found = report_jobs.collection_snapshot_history(spark, data_dir).toPandas()
    assert {(r.collection, r.version): list(r)[2:] for r in found.itertuples(index=False)} == want

    before = files.modified_at.max() - timedelta(days=7)
    goes = {}
    for r in files.drop_duplicates(["collection", "version", "file_name"]).itertuples(index=False):
        later = [(v, s) for (n, v), s in want.items() if n == r.collection and v > r.version and s[0] != "partial"]
        status, *_, modified, _ = want[r.collection, r.version]
        data = not r.file_name.startswith(("_", "."))
        if any(s[0] == "tombstoned" for _, s in later) or (status == "tombstoned" and data):
            goes[r.collection, r.version, r.file_name] = "dropped"
        elif status == "partial" and modified < before:
            goes[r.collection, r.version, r.file_name] = "partial"
        elif status != "partial" and later and min(later)[1][3] < before:
            goes[r.collection, r.version, r.file_name] = "superseded"
    found = report_jobs.snapshot_cleanup(spark, data_dir).toPandas()
    assert {(r.collection, r.version, r.file_name): r.reason for r in found.itertuples()} == goes and len(found) == len(goes)
    left = files[[(r.collection, r.version, r.file_name) not in goes for r in files.itertuples()]]
    current = lambda versions: {k: v[:3] for k, v in versions.items() if v[4]}
    assert current(versions_of(left)) == current(want)


def test_a_written_store_is_audited_by_the_same_rules(spark, tmp_path):
    store = CollectionStore(spark, str(tmp_path))
    rows = spark.createDataFrame([("a", "1", "t", "{}", [1.0], 1, 0)],
                                 "collection string, id string, text string, metadata string, embedding array<float>, batch_no long, pos long")
    for _ in range(2):
        store.write(rows, ["a", "b"])
    CollectionStore(spark, str(tmp_path)).drop("b")
    found = snapshots.snapshot_history(store.files(), COMMITTED, DROPPED).toPandas()
    assert sorted(zip(found.collection, found.version, found.status, found.current)) == [
        ("a", 1, "committed", False), ("a", 2, "committed", True), ("b", 1, "committed", False), ("b", 2, "committed", False),
        ("b", 3, "tombstoned", False)]
    goes = snapshots.removable_files(store.files(), datetime.now() + timedelta(hours=1), COMMITTED, DROPPED).toPandas()
    assert set(zip(goes.collection, goes.version, goes.reason)) == {("a", 1, "superseded"), ("b", 1, "dropped"), ("b", 2, "dropped")}
    assert ("b", 3, DROPPED) not in set(zip(goes.collection, goes.version, goes.file_name))
