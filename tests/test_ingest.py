"""Ingest jobs compared with the brute-force model on the shared tables."""

import pandas as pd
import pytest

import model
from vectorloom.plans import ingest_jobs


def _keys(df: pd.DataFrame) -> set:
    return set(zip(df.collection, df.batch_no, df.pos))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_validate_feed_matches_model(spark, which, request):
    data_dir = request.getfixturevalue(which)
    got = ingest_jobs.validate_feed(spark, data_dir).toPandas()
    feed = model.load(data_dir, "doc_feed")
    want = model.feed_reasons(feed, model.load(data_dir, "collections"))
    want = want[want.reason.notna()].drop_duplicates(["batch_no", "pos"])
    assert len(got) == len(got.drop_duplicates(["batch_no", "pos"]))
    assert dict(zip(zip(got.batch_no, got.pos), got.reason)) == dict(zip(zip(want.batch_no, want.pos), want.reason))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_collection_state_matches_model(spark, which, request):
    data_dir = request.getfixturevalue(which)
    got = ingest_jobs.collection_state(spark, data_dir).toPandas()
    want = model.state(data_dir)
    assert len(got) == len(want)
    assert _keys(got) == _keys(want)
    merged = got.merge(want, on=["collection", "batch_no", "pos"], suffixes=("", "_m"))
    assert (merged.text == merged.text_m).all()
    assert all(model.parse_obj(a) == model.parse_obj(b) for a, b in zip(merged.metadata, merged.metadata_m))
    keyed = merged[merged.doc_key.notna()]
    assert (keyed.id == keyed.doc_key).all()


def test_assign_ids_rules(spark, sf001):
    got = ingest_jobs.assign_ids(spark, sf001).toPandas()
    feed = model.load(sf001, "doc_feed")
    assert len(got) == len(got.drop_duplicates(["batch_no", "pos"]))
    joined = got.merge(feed.drop_duplicates(["batch_no", "pos"]), on=["batch_no", "pos"])
    given = joined[joined.doc_key.notna()]
    assert (given.id == given.doc_key).all() and not given.generated.any()
    fresh = joined[joined.doc_key.isna()]
    assert fresh.generated.all()
    assert fresh.id.is_unique
    assert not set(fresh.id) & set(feed.doc_key.dropna())
    again = ingest_jobs.assign_ids(spark, sf001).toPandas()
    assert dict(zip(zip(got.batch_no, got.pos), got.id)) == dict(zip(zip(again.batch_no, again.pos), again.id))


def _state_keys_from_sim(live) -> set:
    return {(coll, row.batch_no, row.pos) for (coll, _), row in live.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_state_equals_literal_replay(spark, which, request):
    data_dir = request.getfixturevalue(which)
    live, _ = model.simulate(data_dir)
    got = ingest_jobs.collection_state(spark, data_dir).toPandas()
    assert _keys(got) == _state_keys_from_sim(live)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_delete_report_counts_match_replay(spark, which, request):
    from vectorloom.plans import report_jobs

    data_dir = request.getfixturevalue(which)
    _, removed = model.simulate(data_dir)
    got = report_jobs.delete_report(spark, data_dir).toPandas()
    deletes = model.load(data_dir, "delete_requests")
    listed = set(model.load(data_dir, "collections").collection)
    reasons = {d.req_id: model.delete_reason(d, listed) for d in deletes.itertuples(index=False)}
    assert len(got) == len(deletes)
    for row in got.itertuples(index=False):
        assert row.reason == reasons[row.req_id]
        assert row.valid == (reasons[row.req_id] is None)
        assert row.removed == removed[row.req_id], row.req_id


def test_next_deletes_of_a_hot_key(spark):
    from vectorloom.operators.reports import next_deletes

    written = [("hot", 3 * i) for i in range(300)] + [("cold", 1), ("cold", 9)]
    deletes = [("hot", 7 * i, 1000 - i) for i in range(100)] + [("hot", 14, 5), ("cold", 1, 2), ("other", 0, 3)]
    got = next_deletes(spark.createDataFrame(written, "id string, batch_no long"),
                       spark.createDataFrame(deletes, "id string, d long, req_id long"), ["id"]).collect()
    want = {(key, b): min((d, r) for k, d, r in deletes if k == key and d >= b)
            for key, b in written if any(k == key and d >= b for k, d, _ in deletes)}
    assert {(r.id, r.batch_no): tuple(r.call) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("kind", ["ids", "filter", "all"])
def test_single_delete_kind(spark, sf001, kind):
    job = {"ids": ingest_jobs.delete_by_ids, "filter": ingest_jobs.delete_by_filter, "all": ingest_jobs.delete_all}
    got = job[kind](spark, sf001).toPandas()
    live, _ = model.simulate(sf001, kinds=(kind,))
    assert _keys(got) == _state_keys_from_sim(live)


def test_as_of_batch_follows_replay(spark, sf001):
    feed = model.load(sf001, "doc_feed")
    first = int(feed.batch_no.min())
    got = ingest_jobs.collection_as_of_batch(spark, sf001).toPandas()
    live, _ = model.simulate(sf001, upto=first)
    assert _keys(got) == _state_keys_from_sim(live)


def test_resume_after_stop_equals_uninterrupted(spark, sf001):
    got = ingest_jobs.ingest_resume_after_stop(spark, sf001).toPandas()
    want = ingest_jobs.collection_state(spark, sf001).toPandas()
    assert _keys(got) == _keys(want)
    assert dict(zip(zip(got.batch_no, got.pos), got.id)) == dict(zip(zip(want.batch_no, want.pos), want.id))


def test_rebuild_collection_uses_one_load(spark, sf001):
    got = ingest_jobs.rebuild_collection(spark, sf001).toPandas()
    feed = model.load(sf001, "doc_feed")
    colls = model.load(sf001, "collections")
    b = feed[feed.collection == "support_kb"].batch_no.max()
    checked = model.feed_reasons(feed, colls)
    load = checked[(checked.collection == "support_kb") & (checked.batch_no == b) & checked.reason.isna()]
    load = load.drop_duplicates(["batch_no", "pos"])
    keyed = load[load.doc_key.notna()].sort_values("pos").drop_duplicates("doc_key", keep="last")
    want = {(r.collection, r.batch_no, r.pos) for r in keyed.itertuples()} | {
        (r.collection, r.batch_no, r.pos) for r in load[load.doc_key.isna()].itertuples()}
    assert _keys(got) == want


def test_drop_leaves_others_and_empties_target(spark, sf001):
    got = ingest_jobs.collection_drop(spark, sf001).toPandas()
    want = ingest_jobs.collection_state(spark, sf001).toPandas()
    want = want[want.collection != "scratch-01"]
    assert "scratch-01" not in set(got.collection)
    assert _keys(got) == _keys(want)


def test_feed_reports(spark, sf001):
    from vectorloom.plans import report_jobs

    feed = model.load(sf001, "doc_feed")
    colls = model.load(sf001, "collections")
    checked = model.feed_reasons(feed, colls)
    distinct = checked.drop_duplicates(["batch_no", "pos"])

    stats = report_jobs.collection_stats(spark, sf001).toPandas().set_index("collection")
    live, _ = model.simulate(sf001)
    dims = model.dims(feed, colls)
    for name in colls.collection:
        rows = distinct[distinct.collection == name]
        assert stats.loc[name, "n_valid"] == rows.reason.isna().sum()
        assert stats.loc[name, "n_rejected"] == rows.reason.notna().sum()
        assert stats.loc[name, "n_records"] == sum(1 for (c, _) in live if c == name)
        want_dim = dims.get(name)
        assert (pd.isna(stats.loc[name, "dim"]) and want_dim is None) or stats.loc[name, "dim"] == want_dim

    quality = report_jobs.feed_quality_by_batch(spark, sf001).toPandas()
    first_at = feed.groupby("batch_no").received_at.min()
    for row in quality.itertuples(index=False):
        rows = feed[(feed.batch_no == row.batch_no) & (feed.collection == row.collection)]
        reqs = distinct[(distinct.batch_no == row.batch_no) & (distinct.collection == row.collection)]
        later = first_at[first_at.index > row.batch_no]
        assert row.n_rows == len(rows)
        assert row.n_redelivered == len(rows) - len(reqs)
        assert row.n_valid == reqs.reason.isna().sum()
        assert row.n_auto_id == (reqs.reason.isna() & reqs.doc_key.isna()).sum()
        assert row.n_late == (0 if later.empty else (reqs.received_at > later.min()).sum())

    conflicts = report_jobs.batch_id_conflicts(spark, sf001).toPandas()
    valid = distinct[distinct.reason.isna() & distinct.doc_key.notna()]
    groups = valid.groupby(["collection", "batch_no", "doc_key"])
    want = {key: (len(g), g.pos.max()) for key, g in groups if len(g) >= 2}
    assert {(r.collection, r.batch_no, r.doc_key): (r.n_requests, r.winning_pos)
            for r in conflicts.itertuples(index=False)} == want


def test_metadata_profile(spark, sf001):
    from vectorloom.plans import report_jobs

    got = report_jobs.metadata_schema_profile(spark, sf001).toPandas()
    live, _ = model.simulate(sf001)
    counts: dict = {}
    for (coll, _), row in live.items():
        raw = row.metadata or "{}"
        meta = model.json.loads(raw, parse_int=lambda s: ("integer", int(s)), parse_float=lambda s: ("number", float(s)))
        for key, value in meta.items():
            if isinstance(value, tuple):
                kind = value[0]
            else:
                kind = {str: "string", bool: "boolean", list: "array", dict: "object", type(None): "null"}[type(value)]
            counts[(coll, key, kind)] = counts.get((coll, key, kind), 0) + 1
    assert {(r.collection, r.key, r.json_type): r.n_records for r in got.itertuples(index=False)} == counts


def test_duplicate_vector_groups(spark, sf001):
    from vectorloom.plans import report_jobs

    got = report_jobs.duplicate_vector_groups(spark, sf001).toPandas()
    state = ingest_jobs.collection_state(spark, sf001).toPandas()
    state["key"] = [tuple(v) for v in state.embedding]
    want = {}
    for (coll, _), g in state.groupby(["collection", "key"]):
        if len(g) >= 2:
            want[(coll, min(g.id))] = (len(g), g.text.nunique())
    assert {(r.collection, r.first_id): (r.n_records, r.n_texts) for r in got.itertuples(index=False)} == want


def test_open_and_save_edge_names(spark, sf001):
    from vectorloom.sources.schemas import RECORD_COLUMNS

    for name in ["../shared", "Tmp Import", "never_written", "support_kb"]:
        got = ingest_jobs.collection_open(spark, sf001, name=name)
        assert got.columns == RECORD_COLUMNS
        rows = got.count()
        assert (rows > 0) == (name == "support_kb")
    saved = ingest_jobs.collection_save(spark, sf001).toPandas()
    state = ingest_jobs.collection_state(spark, sf001).toPandas()
    assert _keys(saved) == _keys(state) and len(saved) == len(state)
