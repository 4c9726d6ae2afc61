"""The collection and retriever API on small corpora built here."""

import json
import math
import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from vectorloom.collection import Collection
from vectorloom.retriever import Retriever
from vectorloom.sources.store import CollectionDropped


# Ship this module's classes (the test embedder) to workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Positional:
    """A point on a line, at the number in the text (documents and questions alike)."""

    def embed_query(self, text):
        return [0.5, float(text.split(":")[-1]), -2.0]

    def embed_documents(self, texts):
        return [self.embed_query(t) for t in texts]


def main_corpus(spark):
    rows = [(0, "harbour:0", '{"group": "a"}'), (1, "meadow:1", '{"group": "b"}'), (2, "quarry:2", '{"group": "a"}')]
    return spark.createDataFrame(rows, "pos long, text string, metadata string")


def questions(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "query_id long, query_text string")


def test_main_corpus_search_filter_and_scores(spark, tmp_path):
    coll = Collection.from_texts(spark, main_corpus(spark), str(tmp_path), "main", Positional)
    hits = coll.filter_search({"group": "a"}, 2).toPandas()
    assert [t.split(":")[0] for t in hits.sort_values("rank").text] == ["harbour", "quarry"]
    scored = coll.similarity_search_with_score(questions(spark, ["harbour:0"]), k=3).toPandas().sort_values("rank")
    assert list(scored.distance) == [0.0, 1.0, 2.0]
    assert np.allclose(scored.score, [1.0, 0.292893, -0.414214], atol=1e-6)
    squared = Collection(spark, str(tmp_path), "main", Positional, metric="l2_squared")
    sq = squared.similarity_search_with_score(questions(spark, ["harbour:0"]), k=3).toPandas().sort_values("rank")
    assert np.allclose(sq.score, [1.0, 0.292893, -1.828427], atol=1e-6)
    picks = coll.max_marginal_relevance_search(questions(spark, ["harbour:0"]), k=2, fetch_k=3).toPandas()
    assert len(picks) == 2 and picks.sort_values("rank").text.iloc[0] == "harbour:0"


def test_ids_upsert_delete_and_lifecycle(spark, tmp_path):
    coll = Collection(spark, str(tmp_path), "life", Positional)
    rows = [(0, "a:1", None, "id_001"), (1, "b:2", None, "id_002"), (2, "same:3", None, None), (3, "same:3", None, None)]
    written = coll.add_texts(spark.createDataFrame(rows, "pos long, text string, metadata string, id string"))
    ids = dict(written.select("pos", "id").collect())
    assert ids[0] == "id_001" and ids[1] == "id_002" and ids[2] != ids[3]
    assert coll.records().count() == 4
    stored = {r["id"]: json.loads(r["metadata"]) for r in coll.records().collect()}
    assert stored["id_001"] == {}
    coll.add_texts(spark.createDataFrame([(0, "a:9", '{"v": 2}', "id_001")], "pos long, text string, metadata string, id string"))
    again = {r["id"]: r["text"] for r in coll.records().collect()}
    assert again["id_001"] == "a:9" and len(again) == 4
    assert coll.delete(["id_002", "unknown"])
    assert {r["id"] for r in coll.get_by_ids(["id_001", "id_002"]).collect()} == {"id_001"}
    with pytest.raises(ValueError):
        coll.delete(["id_001"], {"v": 2})
    with pytest.raises(ValueError):
        coll.delete(filter_spec={})
    assert coll.delete(filter_spec={"v": 2})
    assert coll.get_by_ids(["id_001"]).count() == 0
    assert coll.delete_all() and coll.records().count() == 0
    coll.add_texts(spark.createDataFrame([(0, "z:5")], "pos long, text string"))
    assert coll.records().count() == 1
    coll.drop()
    assert coll.records().count() == 0
    with pytest.raises(CollectionDropped):
        coll.upsert(coll.records())
    reopened = Collection(spark, str(tmp_path), "life", Positional)
    assert reopened.records().count() == 0
    reopened.add_texts(spark.createDataFrame([(0, "z:5")], "pos long, text string"))
    assert reopened.records().count() == 1


def test_retrievers(spark, tmp_path):
    coll = Collection.from_texts(spark, main_corpus(spark), str(tmp_path), "ret", Positional)
    top = coll.as_retriever(k=1).invoke(questions(spark, ["harbour:0"])).collect()
    assert [r["text"] for r in top] == ["harbour:0"] and json.loads(top[0]["metadata"]) == {"group": "a"}
    flt = coll.as_retriever("filter", k=4, search_kwargs={"filter": {"group": "a"}})
    got = flt.invoke(questions(spark, ["x:0", "y:0"])).toPandas()
    assert len(got) == 4 and set(got.query_id) == {0, 1}
    div = coll.as_retriever("mmr", k=2, search_kwargs={"fetch_k": 3, "lambda_mult": 0.25}).invoke(
        questions(spark, ["harbour:0"])).toPandas()
    assert len(div) == 2
    assert coll.as_retriever(k=0).invoke(questions(spark, ["harbour:0"])).count() == 0
    for bad in [("similarity_score_threshold", {}), ("mmr", {"lambda_mult": 1.5}), ("filter", {}),
                ("similarity", {"filter": ["source", "faq"]}), ("similarity", {"nope": 1})]:
        with pytest.raises(ValueError):
            coll.as_retriever(bad[0], search_kwargs=bad[1])
    built = Retriever.from_corpus(spark, str(tmp_path), "built", texts=main_corpus(spark), embedder=Positional)
    assert built.invoke(questions(spark, ["quarry:2"]), k=1).collect()[0]["text"] == "quarry:2"
    with pytest.raises(ValueError):
        Retriever.from_corpus(spark, str(tmp_path), "never", texts=main_corpus(spark), embedder=None)
    assert Collection(spark, str(tmp_path), "never").records().count() == 0


def test_collection_budgeted_search(spark, tmp_path):
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(200, 6))
    docs = spark.createDataFrame([(i, f"doc {i}", None, f"d{i:03d}") for i in range(200)],
                                 "pos long, text string, metadata string, id string")
    coll = Collection(spark, str(tmp_path), "ann", Positional, index_params={"cells": 8})
    records = spark.createDataFrame(
        [("ann", f"d{i:03d}", f"doc {i}", "{}", [float(x) for x in vecs[i]], 0, i) for i in range(200)],
        "collection string, id string, text string, metadata string, embedding array<float>, batch_no long, pos long")
    coll.upsert(records)
    qs = spark.createDataFrame([(i, [float(x) for x in rng.normal(size=6)]) for i in range(5)],
                               "query_id long, query_vector array<float>")
    exact = coll.similarity_search(qs, k=5).toPandas().sort_values(["query_id", "rank"])
    full = coll.approximate_search(qs, k=5, ef_search=10**9).toPandas().sort_values(["query_id", "rank"])
    assert list(exact.id) == list(full.id)
    assert coll.build_index().table.count() == 8
    some = coll.approximate_search(qs, k=5, ef_search=20, with_score=True).toPandas()
    assert set(some.query_id) == set(range(5)) and (some.groupby("query_id").size() == 5).all()
    assert docs.count() == 200
    with pytest.raises(ValueError):
        Collection(spark, str(tmp_path), "bad", Positional, search_params={"ef_search": 0})


def test_cell_index_is_reopened_and_follows_writes(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(5)

    def batch(ids, no):
        return spark.createDataFrame(
            [("kb", f"d{i:03d}", f"doc {i}", '{"even": %s}' % str(i % 2 == 0).lower(), rng.normal(size=4).tolist(), no, i) for i in ids],
            "collection string, id string, text string, metadata string, embedding array<float>, batch_no long, pos long")

    def both(coll, **kw):
        found = [f(qs, k=5, **kw).toPandas().sort_values(["query_id", "rank"]) for f in (coll.similarity_search, everything)]
        return [list(zip(df.query_id, df.id)) for df in found]

    qs = spark.createDataFrame([(f"q{i}", rng.normal(size=4).tolist()) for i in range(4)] + [("none", None)],
                               "query_id string, query_vector array<float>")
    coll = Collection(spark, str(tmp_path), "kb", Positional, index_params={"cells": 5})
    coll.upsert(batch(range(60), 0))
    trained = coll.index()
    again = Collection(spark, str(tmp_path), "kb", Positional)
    assert again.index().path == trained.path
    again.upsert(batch(range(50, 90), 1))
    again.delete([f"d{i:03d}" for i in range(0, 90, 3)])
    everything = lambda *a, **kw: again.approximate_search(*a, ef_search=10**6, **kw)
    exact, budgeted = both(again)
    assert exact == budgeted and len(exact) == 20
    exact, budgeted = both(again, filter_spec={"even": True})
    assert exact == budgeted and len(exact) == 20
    assert all(np.allclose(again.index().centroids["kb"], C) for C in trained.centroids.values())
    asked = []
    monkeypatch.setattr(again, "approximate_search", lambda *a, **kw: asked.append(a[1:]) or coll.records())
    again.as_retriever("similarity", k=5).invoke(qs, ef_search=7)
    assert asked == [(5, 7)]
    for wrong in ([1.0], [], None, [1.0, 2.0, 3.0, math.nan]):
        bad = batch([1], 2).withColumn("embedding", F.lit(None).cast("array<float>") if wrong is None else F.array(*map(F.lit, wrong)).cast("array<float>"))
        with pytest.raises(ValueError):
            again.upsert(bad)


def test_documents_keep_their_ids_unless_the_call_names_others(spark, tmp_path):
    docs = spark.createDataFrame([(0, "own", "a:1", '{"page": 7}'), (1, None, "b:2", None)], "pos long, id string, text string, metadata string")
    coll = Collection.from_documents(spark, docs, str(tmp_path), "docs", Positional)
    stored = {r["text"]: r for r in coll.records().collect()}
    assert stored["a:1"]["id"] == "own" and json.loads(stored["a:1"]["metadata"]) == {"page": 7} and stored["b:2"]["id"]
    named = coll.add_documents(docs, spark.createDataFrame([(0, "called"), (1, "second")], "pos long, id string"))
    assert dict(named.collect()) == {0: "called", 1: "second"} and coll.records().count() == 4
    again = Collection(spark, str(tmp_path), "docs", Positional, drop_old=True)
    assert again.records().count() == 0 and again.add_documents(docs).count() == 2


def test_one_id_twice_at_one_position_is_an_error(spark, tmp_path):
    coll = Collection(spark, str(tmp_path), "twice", Positional)
    with pytest.raises(ValueError, match="same id"):
        coll.add_texts(spark.createDataFrame([("a:1", "x"), ("b:2", "x")], "text string, id string"))
    assert coll.records().count() == 0
    coll.add_texts(spark.createDataFrame([(0, "a:1", "x"), (1, "b:2", "x")], "pos long, text string, id string"))
    assert [r["text"] for r in coll.records().collect()] == ["b:2"]
