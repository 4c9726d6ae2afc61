"""Operator-level tests on small rows built here, including odd rows."""

import json
import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vectorloom.functions.embedder import HashingEmbedder, embed_batch, embed_column
from vectorloom.functions.metadata import filter_predicate, match_filters, parse_object, with_terms
from vectorloom.operators import knn
from vectorloom.operators.knn import nearest, top_k_block
from vectorloom.sources.store import CollectionDropped, CollectionStore
from vectorloom.sources.schemas import RECORD

METAS = [
    '{"source": "faq", "page": 1}',
    '{"source": "faq", "page": "1"}',
    '{"source": "FAQ", "page": 1.0}',
    '{"source": "faq", "lang": null}',
    '{"source": "faq", "author.name": "x", "tags": ["a", "b"]}',
    '{"draft": true, "page": 2}',
    '{}',
    '{"lang": "en", "author": {"name": "x"}}',
]
FILTERS = [
    {"source": "faq"},
    {"page": 1},
    {"page": "1"},
    {"lang": None},
    {"author.name": "x"},
    {"tags": ["a", "b"]},
    {"draft": True},
    {"source": "faq", "page": 1},
    {"lang": None, "source": "faq"},
    {},
]


def _python_match(meta: dict, filt: dict) -> bool:
    def canon(v):
        if isinstance(v, bool):
            return ("b", v)
        if isinstance(v, (int, float)):
            return ("n", float(v))
        return ("x", json.dumps(v, sort_keys=True))

    for key, val in filt.items():
        if val is None:
            if meta.get(key) is not None:
                return False
        elif key not in meta or meta[key] is None or canon(meta[key]) != canon(val):
            return False
    return True


@pytest.fixture(scope="module")
def records(spark):
    rows = [("c", str(i), m, i) for i, m in enumerate(METAS)]
    return spark.createDataFrame(rows, "collection string, id string, metadata string, batch_no long")


def test_filter_predicate_is_type_aware(records):
    for filt in FILTERS:
        got = {r.id for r in records.where(filter_predicate(parse_object(F.col("metadata")), filt)).collect()}
        want = {str(i) for i, m in enumerate(METAS) if _python_match(json.loads(m), filt)}
        assert got == want, filt


def test_join_matching_equals_predicate(spark, records):
    filters = spark.createDataFrame([(str(i), "c", json.dumps(f)) for i, f in enumerate(FILTERS)],
                                    "fid string, collection string, filter string")
    got = {(r.fid, r.id) for r in match_filters(records, filters).collect()}
    assert {(r.fid, r.id) for r in match_filters(with_terms(records).drop("metadata"), filters).collect()} == got
    want = {(str(i), str(j)) for i, f in enumerate(FILTERS) for j, m in enumerate(METAS)
            if _python_match(json.loads(m), f)}
    assert got == want


def test_matching_broadcasts_filters_only(spark, tmp_path):
    # What few bytes of Parquet hold can be far too much for one process once it is unpacked.
    spark.range(100).selectExpr("'c' AS collection", "string(id) AS id", """'{"a": 1, "b": null}' AS metadata""").write.parquet(f"{tmp_path}/r")
    filters = spark.createDataFrame([(1, "c", '{"a": 1, "b": null}'), (2, "c", '{"a": null}'), (3, "c", "{}")], "fid int, collection string, filter string")
    matched = match_filters(spark.read.parquet(f"{tmp_path}/r"), filters)
    node = None
    for line in matched._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if node is not None and depth <= node:
            node = None
        if node is None and "BroadcastExchange" in line:
            node = depth
        assert node is None or "FileScan" not in line
    assert matched.groupBy("fid").count().sort("fid").collect() == [(1, 100), (3, 100)]


def test_matching_few_filters_shuffles_no_records(spark, tmp_path):
    spark.range(100).selectExpr("'c' AS collection", "string(id) AS id", """'{"a": 1, "b": 2}' AS metadata""").write.parquet(f"{tmp_path}/r")
    filters = spark.createDataFrame([(1, "c", '{"a": 1, "b": 2}'), (2, "c", '{"a": 1, "b": 3}'), (3, "c", '{"b": 2, "c": null}')],
                                    "fid int, collection string, filter string")
    matched = match_filters(spark.read.parquet(f"{tmp_path}/r"), filters)
    above = []
    for line in matched._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [node for node in above if node[0] < depth] + [(depth, line)]
        assert "FileScan" not in line or not any("Exchange hashpartitioning" in text for _, text in above)
    assert matched.groupBy("fid").count().sort("fid").collect() == [(1, 100), (3, 100)]


def test_embedder_laws():
    e = HashingEmbedder(32)
    a = e.embed_query("Hello   World\tagain")
    assert np.allclose(a, e.embed_query("again hello WORLD"))
    assert np.allclose(a, e.embed_query("ｈｅｌｌｏ world again"))  # full-width letters fold under NFKC
    assert math.isclose(float(np.linalg.norm(a)), 1.0, rel_tol=1e-6)
    assert e.embed_query("   ") == [0.0] * 32
    assert e.embed_query("") == [0.0] * 32


class OnlyQueries:
    def embed_query(self, text):
        return [float(len(text))]


class ShortBatch:
    def embed_documents(self, texts):
        return [[1.0]] * (len(texts) - 1)

    def embed_query(self, text):
        return [1.0]


def test_embedder_fallback_and_count_check():
    assert embed_batch(OnlyQueries(), ["ab", "abc"]) == [[2.0], [3.0]]
    with pytest.raises(ValueError):
        embed_batch(ShortBatch(), ["a", "b"])


def test_embedder_built_once_per_worker():
    from pyspark import cloudpickle

    from vectorloom.functions import embedder as module

    first = module._instance(cloudpickle.loads(cloudpickle.dumps(HashingEmbedder)))
    again = module._instance(cloudpickle.loads(cloudpickle.dumps(HashingEmbedder)))
    assert first is again


def test_embed_column_keeps_rows_aligned(spark):
    texts = ["b a", None, "", "x", None, "a b"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", embed_column(F.col("t")).alias("v")).collect()}
    e = HashingEmbedder(32)
    for i, t in enumerate(texts):
        if t is None:
            assert got[i] is None
        else:
            assert np.allclose(got[i], e.embed_query(t))
    assert np.allclose(got[0], got[5])


def _angular(t):
    return np.array([math.cos(math.pi * t), math.sin(math.pi * t)])


def test_kernel_ties_self_and_radius():
    vecs = [np.array([0.0, 0.0]), np.array([1.0, 0.0]), np.array([1.0, 0.0]), np.array([0.0, 2.0])]
    cdf = pd.DataFrame({"id": ["z", "b", "a", "c"], "vec": vecs})
    qdf = pd.DataFrame({"query_id": [1, 2, 3], "collection": ["c"] * 3,
                        "qvec": [np.array([1.0, 0.0]), np.array([0.0, 0.0]), np.array([0.0, 0.0])],
                        "k": [3, 10, 0], "metric": ["l2", "l2_squared", "l2"], "self_id": [None, "z", None]})
    out = top_k_block(qdf, cdf, False)
    q1 = out[out.query_id == 1]
    assert list(q1.id) == ["a", "b", "z"] and list(q1.distance) == [0.0, 0.0, 1.0]
    q2 = out[out.query_id == 2]
    assert list(q2.id) == ["a", "b", "c"] and list(q2.distance) == [1.0, 1.0, 4.0]
    assert (out.query_id == 3).sum() == 0
    for chunk in (1, 2, 3):
        pd.testing.assert_frame_equal(top_k_block(qdf, cdf, False, chunk_rows=chunk), out)
    radius = qdf.assign(radius=[1.0, 1.0, 1.0])
    near = top_k_block(radius, cdf, False)
    assert set(near[near.query_id == 1].id) == {"a", "b", "z"}
    assert set(near[near.query_id == 2].id) == {"a", "b"}


@pytest.mark.parametrize("limits", [{}, {"MERGE_BLOCKS": 2, "BLOCK_HITS": 50}, {"WINDOW_K": 100}, {"CHUNK_CELLS": 1000}])
def test_nearest_matches_brute_force_across_blocks(spark, monkeypatch, limits):
    rng = np.random.default_rng(7)
    X = rng.normal(size=(300, 8)).astype(np.float32)
    X[10] = X[11]  # an exact duplicate vector under another id
    Q = rng.normal(size=(25, 8)).astype(np.float32)
    vectors = spark.createDataFrame([("g", f"id{i:03d}", X[i].tolist()) for i in range(len(X))],
                                    "grp string, id string, vec array<float>")
    questions = spark.createDataFrame(
        [(i, "c", "g", Q[i].tolist(), [0, 1, 5, 400][i % 4], "l2") for i in range(len(Q))],
        "query_id long, collection string, grp string, qvec array<float>, k int, metric string")
    for name, value in limits.items():
        monkeypatch.setattr(knn, name, value)
    got = nearest(questions, vectors, question_block_rows=4, vector_block_rows=37).toPandas()
    for i in range(len(Q)):
        k = [0, 1, 5, 400][i % 4]
        d = np.sqrt(((X.astype(np.float64) - Q[i].astype(np.float64)) ** 2).sum(axis=1))
        want = sorted(zip(d.tolist(), [f"id{j:03d}" for j in range(len(X))]))[:k]
        mine = got[got.query_id == i].sort_values("rank")
        assert list(mine.id) == [c for _, c in want]
        assert np.allclose(mine.distance, [x for x, _ in want])


def test_only_vectors_of_the_question_length_are_candidates(spark):
    vectors = spark.createDataFrame([("g", "a", [1.0, 0.0]), ("g", "b", [1.0, 0.0, 0.0]), ("g", "c", None), ("h", "d", [2.0])],
                                    "grp string, id string, vec array<float>")
    questions = spark.createDataFrame(
        [(1, "g", "g", [0.0, 0.0]), (2, "g", "g", [0.0, 0.0, 1.0]), (3, "g", "g", None), (4, "h", "h", [0.0]), (5, "h", "h", [0.0, 0.0])],
        "query_id long, collection string, grp string, qvec array<float>").withColumns({"k": F.lit(3), "metric": F.lit("l2")})
    assert sorted((r.query_id, r.id) for r in nearest(questions, vectors).collect()) == [(1, "a"), (2, "b"), (4, "d")]


def test_store_snapshots(spark, tmp_path):
    store = CollectionStore(spark, str(tmp_path / "store"))
    rows = [("a", "1", "t", "{}", [1.0], 0, 0), ("b", "2", "u", "{}", [2.0], 0, 1)]
    df = spark.createDataFrame(rows, RECORD)
    store.write(df, ["a", "b"])
    assert store.open("a").count() == 1 and store.open("never").count() == 0
    assert store.open("../shared").count() == 0
    (tmp_path / "store" / "a" / "v=000000009").mkdir()  # a partial write: no commit marker
    assert store.open("a").count() == 1
    store.drop("a")
    assert store.open("a").count() == 0 and store.open("b").count() == 1
    with pytest.raises(CollectionDropped):
        store.write(df, ["a"])
    assert store.reopen("a").count() == 0
    store.write(df, ["a"])
    assert store.open("a").count() == 1
    with pytest.raises(ValueError):
        store.write(df, ["../shared"])
    store.truncate("b")
    assert store.open("b").count() == 0


def test_positions_split_a_hot_key(spark):
    from vectorloom.operators.rank import positions

    rows = [(1, float(i % 97), f"id{i:05d}") for i in range(3000)] + [(2, 0.5, "a"), (3, 0.1, "b"), (3, 0.1, "c")]
    df = spark.createDataFrame(rows, "query_id long, distance double, id string")
    got = positions(df, "query_id", ["distance", "id"], partitions=7).toPandas()
    for qid, g in got.groupby("query_id"):
        want = sorted(zip(g.distance, g.id))
        assert [r for r in g.sort_values("rank")[["distance", "id"]].itertuples(index=False, name=None)] == want
        assert sorted(g["rank"]) == list(range(1, len(g) + 1))


@pytest.mark.parametrize("chunk,ks", [
    (7, [3, 1, 5, 12, 0, 300, 4]), (64, [3, 1, 5, 12, 0, 300, 4]), (10000, [3, 1, 5, 12, 0, 300, 4]),
    (64, [3, 1, 5, 2, 0, 4, 4]), (300, [3, 1, 5, 2, 0, 4, 4]),
])
def test_kernel_matches_brute_force_with_many_ties(chunk, ks):
    rng = np.random.default_rng(11)
    X = rng.normal(size=(300, 4))
    X[50:120] = X[50]  # seventy identical vectors under different ids
    ids = [f"v{(i * 37) % 1000:04d}" for i in range(300)]
    Q = np.vstack([X[50], rng.normal(size=(5, 4)), X[7]])
    qdf = pd.DataFrame({"query_id": list(range(len(Q))), "collection": ["c"] * len(Q),
                        "qvec": list(Q), "k": ks, "metric": ["l2"] * (len(Q) - 1) + ["l2_squared"],
                        "self_id": [None] * (len(Q) - 1) + [ids[7]]})
    cdf = pd.DataFrame({"id": ids, "vec": list(X)})
    out = top_k_block(qdf, cdf, True, chunk_rows=chunk)
    for i, q in enumerate(Q):
        d = ((X - q) ** 2).sum(axis=1)
        pool = [(d[j], ids[j]) for j in range(len(ids)) if not (i == len(Q) - 1 and j == 7)]
        want = sorted(pool)[: ks[i]]
        mine = out[out.query_id == i]
        assert list(mine.id) == [c for _, c in want]
        expect = [x for x, _ in want] if i == len(Q) - 1 else [math.sqrt(x) for x, _ in want]
        assert np.allclose(mine.distance, expect)
        for cid, v in zip(mine.id, mine.vec):
            assert np.allclose(v, X[ids.index(cid)])


def test_kernel_memory_is_bounded():
    rng = np.random.default_rng(5)
    qdf = pd.DataFrame({"query_id": range(4096), "collection": "c", "qvec": list(rng.normal(size=(4096, 32))), "k": 20, "metric": "l2"})
    cdf = pd.DataFrame({"id": [f"v{i:05d}" for i in range(8192)], "vec": list(rng.normal(size=(8192, 32)))})
    tracemalloc.start()
    try:
        assert len(top_k_block(qdf, cdf, False)) == 4096 * 20
        assert tracemalloc.get_traced_memory()[1] < 150e6
    finally:
        tracemalloc.stop()


def test_collection_settings_reasons(spark):
    import datetime as dt

    from vectorloom.operators.validate import check_collections
    from vectorloom.sources.schemas import COLLECTIONS

    t = dt.datetime(2026, 1, 1)
    rows = [
        ("ok", 4, None, False, None, None, t),
        ("ok2", None, "l2_squared", True, '{"cells": 8}', '{"ef_search": 40, "num_threads": 2}', t),
        ("bad name", 4, "l2", False, None, None, t),
        ("m", 4, "cosine", False, None, None, t),
        ("i", 4, "l2", False, "[1, 2]", None, t),
        ("s1", 4, "l2", False, "{}", "{oops", t),
        ("s2", 4, "l2", False, "{}", '{"ef_search": 0}', t),
        ("s3", 4, "l2", False, "{}", '{"ef_search": 2.5}', t),
        ("s4", 4, "l2", False, "{}", '{"ef_search": "10"}', t),
    ]
    got = {r["collection"]: (r["valid"], r["reason"])
           for r in check_collections(spark.createDataFrame(rows, COLLECTIONS)).collect()}
    assert got == {
        "ok": (True, None), "ok2": (True, None), "bad name": (False, "bad_name"), "m": (False, "bad_metric"),
        "i": (False, "bad_index_params"), "s1": (False, "bad_search_params"), "s2": (False, "bad_search_params"),
        "s3": (False, "bad_search_params"), "s4": (False, "bad_search_params"),
    }


def test_delete_request_reasons(spark):
    import datetime as dt

    from vectorloom.operators.validate import check_deletes
    from vectorloom.sources.schemas import COLLECTIONS, DELETE_REQUESTS

    t = dt.datetime(2026, 1, 1)
    colls = spark.createDataFrame([("c", 2, "l2", False, None, None, t)], COLLECTIONS)
    rows = [
        (1, 0, "c", "ids", ["a"], None, t),
        (2, 0, "c", "ids", [], None, t),
        (3, 0, "c", "IDS", ["a"], None, t),
        (4, 0, "c", None, None, None, t),
        (5, 0, "c", "ids", ["a"], '{"k": 1}', t),
        (6, 0, "c", "ids", None, None, t),
        (7, 0, "c", "filter", None, "{}", t),
        (8, 0, "c", "filter", None, '["source", "faq"]', t),
        (9, 0, "c", "filter", None, "{oops", t),
        (10, 0, "c", "filter", None, '{"lang": null}', t),
        (11, 0, "other", "all", None, None, t),
        (12, 0, "c", "all", None, None, t),
        (13, 0, "c", "filter", None, None, t),
    ]
    got = {r["req_id"]: r["reason"] for r in check_deletes(spark.createDataFrame(rows, DELETE_REQUESTS), colls).collect()}
    assert got == {1: None, 2: None, 3: "bad_kind", 4: "bad_kind", 5: "ids_with_filter", 6: "null_ids",
                   7: "bad_filter", 8: "bad_filter", 9: "bad_filter", 10: None, 11: "unknown_collection",
                   12: None, 13: "bad_filter"}


def test_query_vector_reasons(spark):
    import datetime as dt

    from vectorloom.operators.validate import check_query_vectors
    from vectorloom.sources.schemas import QUERY_VECTORS

    t = dt.datetime(2026, 1, 1)
    info = spark.createDataFrame([("c", 2, "l2")], "collection string, dim int, metric string")
    rows = [
        (1, "c", [0.0, 0.0], 0, t),
        (2, "c", [1.0, 2.0], -3, t),
        (3, "x", [1.0, 2.0], None, t),
        (4, "c", None, None, t),
        (5, "c", [], None, t),
        (6, "c", [1.0], None, t),
        (7, "c", [float("nan"), 1.0], None, t),
        (8, "c", [float("inf"), 1.0], None, t),
    ]
    got = {r["query_id"]: r["reason"]
           for r in check_query_vectors(spark.createDataFrame(rows, QUERY_VECTORS), info).collect()}
    assert got == {1: None, 2: None, 3: "unknown_collection", 4: "null_vector", 5: "bad_length", 6: "bad_length",
                   7: "non_finite", 8: "non_finite"}


def test_rounding_never_changes_the_nearest():
    rng = np.random.default_rng(11)
    base = rng.normal(size=8) * 100
    for scale in (1e-4, 1.0, 1e17):  # far closer than single precision tells apart, and too long for it
        vectors = (base + rng.normal(size=(500, 8)) * 1e-2) * scale
        vectors[::50] *= 1000
        questions = vectors[:40] + rng.normal(size=(40, 8)) * 1e-3 * scale
        cdf = pd.DataFrame({"id": [f"{i:03d}" for i in range(500)], "vec": list(vectors)})
        qdf = pd.DataFrame({"query_id": range(40), "collection": "a", "qvec": list(questions), "k": np.int32(7), "metric": "l2"})
        exact = np.sqrt(((vectors[None] - questions[:, None]) ** 2).sum(axis=2))
        want = np.argsort(exact, axis=1, kind="stable")[:, :7]
        for chunk in (64, 8192):
            out = top_k_block(qdf, cdf, False, chunk_rows=chunk)
            assert np.array_equal(out.sort_values(["query_id", "distance", "id"])["id"].astype(int).to_numpy().reshape(40, 7), want)
            near = top_k_block(qdf.assign(radius=np.sort(exact, axis=1)[:, 6]), cdf, False, chunk_rows=chunk)
            assert set(zip(near["query_id"], near["id"].astype(int))) == {(q, j) for q in range(40) for j in want[q]}
