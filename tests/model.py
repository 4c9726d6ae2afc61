"""Brute-force, single-process model of the jobs, used only by the tests.

Everything here is plain Python over pandas frames: no Spark, no shared code
with the library.  It is slow and simple on purpose, so that the Spark jobs
can be compared against it on small tables.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import unicodedata

import numpy as np
import pandas as pd

SAFE = re.compile(r"[A-Za-z0-9_-]+")


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def parse_obj(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, str):
        return ("s", v)
    return ("j", json.dumps(v, sort_keys=True, separators=(",", ":")))


def matches(meta: dict, filt: dict) -> bool:
    for key, val in filt.items():
        if val is None:
            if meta.get(key) is not None:
                return False
        elif key not in meta or canon(meta[key]) != canon(val):
            return False
    return True


def finite(vec) -> bool:
    return all(x is not None and math.isfinite(x) for x in vec)


def dims(feed, colls) -> dict:
    out = {}
    for _, c in colls.iterrows():
        name = c["collection"]
        if not pd.isna(c["dim"]):
            out[name] = int(c["dim"])
            continue
        rows = feed[feed.collection == name]
        if rows.empty:
            out[name] = None
            continue
        low = rows[rows.batch_no == rows.batch_no.min()].drop_duplicates(["batch_no", "pos"])
        counts = {}
        for v in low.embedding:
            if v is not None and len(v) > 0 and finite(v):
                counts[len(v)] = counts.get(len(v), 0) + 1
        out[name] = min(counts, key=lambda n: (-counts[n], n)) if counts else None
    return out


def feed_reasons(feed, colls, check_vectors=True) -> pd.DataFrame:
    d = dims(feed, colls)
    listed = set(colls.collection)
    reasons = []
    for row in feed.itertuples(index=False):
        r = None
        if row.collection not in listed:
            r = "unknown_collection"
        elif not SAFE.fullmatch(row.collection):
            r = "bad_collection_name"
        elif row.text is None:
            r = "null_text"
        elif row.metadata is not None and parse_obj(row.metadata) is None:
            r = "bad_metadata"
        elif check_vectors and row.embedding is None:
            r = "null_vector"
        elif check_vectors and d.get(row.collection) is not None and len(row.embedding) != d[row.collection]:
            r = "bad_length"
        elif check_vectors and not finite(row.embedding):
            r = "non_finite"
        reasons.append(r)
    out = feed.copy()
    out["reason"] = reasons
    return out


def embed(text, dim=32):
    if text is None:
        return None
    v = np.zeros(dim)
    for tok in unicodedata.normalize("NFKC", text).lower().split():
        h = hashlib.md5(tok.encode("utf-8")).digest()
        v[int.from_bytes(h[:4], "big") % dim] += 1 if h[4] < 128 else -1
    n = np.linalg.norm(v)
    return (v / n if n > 0 else v).astype(np.float32)


def delete_reason(row, listed) -> str | None:
    kind = row.kind
    if kind not in ("ids", "filter", "all"):
        return "bad_kind"
    if kind == "ids" and row.filter is not None:
        return "ids_with_filter"
    if kind == "ids" and row.doc_keys is None:
        return "null_ids"
    if kind == "filter":
        f = parse_obj(row.filter)
        if not f:
            return "bad_filter"
    if row.collection not in listed:
        return "unknown_collection"
    return None


def state(data_dir, kinds=("ids", "filter", "all"), embedded=False, feed=None, deletes=None) -> pd.DataFrame:
    colls = load(data_dir, "collections")
    feed = load(data_dir, "doc_feed") if feed is None else feed
    deletes = load(data_dir, "delete_requests") if deletes is None else deletes
    checked = feed_reasons(feed, colls, check_vectors=not embedded)
    valid = checked[checked.reason.isna()].drop_duplicates(["batch_no", "pos"])
    best = {}
    for row in valid.itertuples(index=False):
        key = (row.collection, row.doc_key if row.doc_key is not None else ("auto", row.batch_no, row.pos))
        if key not in best or (row.batch_no, row.pos) > (best[key].batch_no, best[key].pos):
            best[key] = row
    listed = set(colls.collection)
    acting = [d for d in deletes.itertuples(index=False) if delete_reason(d, listed) is None and d.kind in kinds]
    out = []
    for (coll, key), row in best.items():
        meta = parse_obj(row.metadata) if row.metadata is not None else {}
        gone = False
        for d in acting:
            if d.collection != coll or d.batch_no < row.batch_no:
                continue
            if d.kind == "all":
                gone = True
            elif d.kind == "ids" and row.doc_key is not None and row.doc_key in list(d.doc_keys):
                gone = True
            elif d.kind == "filter" and matches(meta, parse_obj(d.filter)):
                gone = True
        if not gone:
            out.append(dict(collection=coll, doc_key=row.doc_key, text=row.text,
                            metadata=row.metadata if row.metadata is not None else "{}",
                            embedding=embed(row.text) if embedded else row.embedding,
                            batch_no=row.batch_no, pos=row.pos))
    return pd.DataFrame(out, columns=["collection", "doc_key", "text", "metadata", "embedding", "batch_no", "pos"])


def ranked(qvec, cands: pd.DataFrame, k: int, squared: bool):
    """(distance, id) of the k nearest rows of ``cands`` (columns id, embedding)."""
    if k <= 0 or cands.empty:
        return []
    q = np.asarray(qvec, dtype=np.float64)
    res = []
    for cid, v in zip(cands["id"], cands["embedding"]):
        sq = float(((np.asarray(v, dtype=np.float64) - q) ** 2).sum())
        res.append((sq if squared else math.sqrt(sq), cid))
    res.sort()
    return res[:k]


def cosine(a, b) -> float:
    a = np.asarray(a, dtype=np.float64)
    b = np.asarray(b, dtype=np.float64)
    na, nb = np.linalg.norm(a), np.linalg.norm(b)
    return 0.0 if na == 0 or nb == 0 else float(a @ b / (na * nb))


def mmr(qvec, cands: list[tuple[str, object]], k: int, lam: float) -> list[str]:
    """Greedy maximal marginal relevance over (id, vector) candidates in kNN order."""
    rel = [cosine(qvec, v) for _, v in cands]
    picked: list[int] = []
    while len(picked) < min(k, len(cands)):
        scores = {}
        for i in range(len(cands)):
            if i in picked:
                continue
            if picked:
                sim = max(cosine(cands[i][1], cands[p][1]) for p in picked)
                scores[i] = lam * rel[i] - (1 - lam) * sim
            else:
                scores[i] = rel[i]
        top = max(scores.values())
        picked.append(min(i for i, s in scores.items() if s >= top - 1e-12))
    return [cands[i][0] for i in picked]


def simulate(data_dir, kinds=("ids", "filter", "all"), upto=None):
    """Replay the feed literally, write batch by write batch.

    Within batch b: every valid upsert of b in pos order, then every valid
    delete of b in req_id order.  Returns (state rows keyed by
    (collection, key), removed count per req_id).
    """
    colls = load(data_dir, "collections")
    feed = load(data_dir, "doc_feed")
    deletes = load(data_dir, "delete_requests")
    checked = feed_reasons(feed, colls)
    valid = checked[checked.reason.isna()].drop_duplicates(["batch_no", "pos"])
    listed = set(colls.collection)
    dels = [d for d in deletes.itertuples(index=False)]
    batches = sorted(set(valid.batch_no) | {d.batch_no for d in dels})
    live: dict = {}
    removed = {d.req_id: 0 for d in dels}
    for b in batches:
        if upto is not None and b > upto:
            break
        for row in valid[valid.batch_no == b].sort_values("pos").itertuples(index=False):
            key = row.doc_key if row.doc_key is not None else ("auto", row.batch_no, row.pos)
            live[(row.collection, key)] = row
        for d in sorted((d for d in dels if d.batch_no == b), key=lambda d: d.req_id):
            if delete_reason(d, listed) is not None or d.kind not in kinds:
                continue
            for (coll, key), row in list(live.items()):
                if coll != d.collection:
                    continue
                meta = parse_obj(row.metadata) if row.metadata is not None else {}
                hit = (d.kind == "all"
                       or (d.kind == "ids" and not isinstance(key, tuple) and key in list(d.doc_keys))
                       or (d.kind == "filter" and matches(meta, parse_obj(d.filter))))
                if hit:
                    del live[(coll, key)]
                    removed[d.req_id] += 1
    return live, removed


SEARCH_TYPES = ("similarity", "mmr", "filter")
SEARCH_KEYS = {"k", "ef_search", "fetch_k", "lambda_mult", "filter", "num_threads"}


def _raw_obj(text):
    if text is None:
        return None, False
    obj = parse_obj(text)
    return obj, obj is None


def resolve(data_dir) -> dict:
    """Effective settings per text question: query_id -> dict."""
    qt = load(data_dir, "query_texts")
    rc = load(data_dir, "retriever_configs")
    colls = load(data_dir, "collections")
    saved = {r.retriever_id: r for r in rc.itertuples(index=False)}
    listed = {c.collection: c for c in colls.itertuples(index=False)}
    out = {}
    for q in qt.itertuples(index=False):
        rid = None if pd.isna(q.retriever_id) else int(q.retriever_id)
        r = saved.get(rid)
        if rid is None:
            st, coll, kw_text, rk = "similarity", q.collection, None, None
        elif r is None:
            st, coll, kw_text, rk = None, None, None, None
        else:
            st, coll, kw_text, rk = r.search_type, r.collection, r.search_kwargs, r.k
        opts, opts_bad = _raw_obj(q.options)
        kw, kw_bad = _raw_obj(kw_text)
        opts, kw = opts or {}, kw or {}
        bad_keys = opts_bad or kw_bad or bool(set(opts) - SEARCH_KEYS) or bool(set(kw) - SEARCH_KEYS)

        def pick(key, *sources):
            for s in sources:
                if s.get(key) is not None:
                    return s[key]
            return None

        k = q.k if not pd.isna(q.k) else (kw.get("k") if kw.get("k") is not None else (
            rk if rk is not None and not pd.isna(rk) else 4))
        k = int(k)
        c = listed.get(coll)
        sp = parse_obj(c.search_params) if c is not None and c.search_params is not None else None
        ef = pick("ef_search", opts, kw)
        if ef is None and sp and isinstance(sp.get("ef_search"), int):
            ef = sp["ef_search"]
        if ef is None:
            ef = max(10, k)
        ef = max(int(ef), k)
        fetch_k = pick("fetch_k", opts, kw)
        fetch_k = 20 if fetch_k is None else int(fetch_k)
        lam = pick("lambda_mult", opts, kw)
        lam = 0.5 if lam is None else float(lam)
        filt = pick("filter", opts, kw)
        if rid is not None and r is None:
            reason = "unknown_retriever"
        elif st not in SEARCH_TYPES:
            reason = "bad_search_type"
        elif coll not in listed:
            reason = "unknown_collection"
        elif bad_keys:
            reason = "bad_options"
        elif not 0 <= lam <= 1:
            reason = "bad_lambda"
        elif (filt is not None and not isinstance(filt, dict)) or (st == "filter" and filt is None):
            reason = "bad_filter"
        elif st != "filter" and q.query_text is None:
            reason = "null_text"
        else:
            reason = None
        out[q.query_id] = dict(collection=coll, search_type=st, k=k, ef_search=ef, fetch_k=fetch_k,
                               lambda_mult=lam, filter=filt, valid=reason is None, reason=reason,
                               query_text=q.query_text)
    return out


def first_matching(st: pd.DataFrame, coll: str, filt: dict, k: int) -> list:
    rows = st[st.collection == coll].sort_values(["batch_no", "pos"])
    hits = [r for r in rows.itertuples(index=False) if matches(parse_obj(r.metadata), filt)]
    return hits[:max(k, 0)]


def check_ranked(got_ids: list, qvec, pool: pd.DataFrame, k: int, squared: bool, tol: float = 1e-12) -> None:
    """Assert ``got_ids`` is a valid top-k of ``pool`` when distances within ``tol`` count as equal."""
    every = ranked(qvec, pool, 10**9, squared)
    dist = {c: d for d, c in every}
    assert len(got_ids) == min(max(k, 0), len(every))
    assert len(set(got_ids)) == len(got_ids)
    ds = [dist[c] for c in got_ids]
    assert all(b >= a - tol for a, b in zip(ds, ds[1:]))
    if ds:
        rest = [d for c, d in dist.items() if c not in set(got_ids)]
        assert all(d >= ds[-1] - tol for d in rest)
