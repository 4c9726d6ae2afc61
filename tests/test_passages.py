"""Search by passage and the comparison of two embedders, against brute force."""

import hashlib
import unicodedata

import numpy as np
import pytest

import model
from vectorloom.operators.knn import nearest
from vectorloom.plans import search_jobs


def asked(data_dir):
    """query_id -> (collection, text, k, squared) of the searchable text questions."""
    colls = model.load(data_dir, "collections")
    squared = dict(zip(colls.collection, colls.metric == "l2_squared"))
    rows = model.load(data_dir, "query_texts").drop_duplicates("query_id")
    return {r.query_id: (r.collection, r.query_text, 4 if r.k != r.k or r.k is None else int(r.k), squared[r.collection])
            for r in rows.itertuples() if r.query_text is not None and r.collection in squared}


def pieces_equal(row, no, passage, best) -> bool:
    """The passage itself, unless rounding decided between two equally near ones."""
    return (row.passage_no, row.passage) == (no, passage) or model.embed(row.passage).tolist() == model.embed(passage).tolist()


def test_an_owner_counts_once_and_ties_go_to_the_smaller_id(spark):
    vectors = [("g", f"{o}/{i}", o, [float(o == "far") * 5 + i % 2, 0.0]) for o in ("a", "b", "far") for i in range(40)]
    vectors = spark.createDataFrame(vectors, "grp string, id string, owner string, vec array<float>")
    questions = spark.createDataFrame([(1, "g", "g", [0.0, 0.0], 2, "l2"), (2, "g", "g", [5.0, 0.0], 9, "l2_squared"), (3, "g", "g", [0.0, 0.0], 0, "l2")],
                                      "query_id long, collection string, grp string, qvec array<float>, k int, metric string")
    for rows in (4096, 7):
        hits = nearest(questions, vectors, vector_block_rows=rows).orderBy("query_id", "rank").collect()
        assert [(h.query_id, h.id, h.distance) for h in hits] == [
            (1, "a/0", 0.0), (1, "b/0", 0.0), (2, "far/0", 0.0), (2, "a/1", 16.0), (2, "b/1", 16.0)]


def embed_pairs(text):
    tokens = unicodedata.normalize("NFKC", text).lower().split()
    v = np.zeros(64)
    for token in tokens + [" ".join(tokens[i:i + 2]) for i in range(len(tokens) - 1)]:
        h = hashlib.md5(token.encode()).digest()
        v[int.from_bytes(h[:4], "big") % 64] += 1 if h[4] < 128 else -1
    norm = np.linalg.norm(v)
    return (v / norm if norm else v).astype(np.float32)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ranks_before_and_after_a_new_embedder(spark, which, request):
    data_dir = request.getfixturevalue(which)
    got = search_jobs.embedder_switch(spark, data_dir).toPandas()
    assert not got.duplicated(["query_id", "batch_no", "pos"]).any()
    assert (got.old_rank.notna() | got.new_rank.notna()).all()
    state = model.state(data_dir, embedded=True)
    state["id"] = list(zip(state.batch_no, state.pos))
    renewed = state.assign(embedding=[embed_pairs(t) for t in state.text])
    questions = asked(data_dir)
    for qid in list(questions)[::max(1, len(questions) // 60)]:
        coll, text, k, squared = questions[qid]
        mine = got[got.query_id == qid]
        for rank, records, vector in (("old_rank", state, model.embed(text)), ("new_rank", renewed, embed_pairs(text))):
            ranked = mine[mine[rank].notna()].sort_values(rank)
            assert list(ranked[rank]) == list(range(1, len(ranked) + 1))
            model.check_ranked(list(zip(ranked.batch_no, ranked.pos)), vector, records[records.collection == coll], k, squared, tol=1e-9)
