"""Exact k-nearest-neighbour search of a table of questions against a table of vectors.

The all-pairs distance work is never emitted as rows.  Both sides are cut into
bounded blocks per candidate group (a collection, or a collection under one
filter): questions by ``hash(query_id)``, stored vectors by ``hash(id)``.  Each
(question block, vector block) pair meets once in a cogrouped pandas task that
computes the distance matrix with one matrix product and keeps only each
question's k best -- after rescoring the near-ties exactly with the direct
formula.  Partial answers are merged in rounds, each over a bounded number of
blocks; answers too long for one task get their ranks from range partitioning.

Work per task is bounded by the block sizes, not by the data or by k: a hot
collection gets larger blocks up to a fixed size and then more of them, and
questions that ask for many neighbours get smaller ones.  Only vectors of a question's own length are its candidates.  With few questions there is one question block per
group and every stored vector is shuffled once; with many questions each vector
is sent to every question block of its group (block nested loop), which is what
exact search costs -- budgeted search (``ann``) cuts it.

Distances are Euclidean over doubles; under metric ``l2_squared`` the squared
value is returned.  Order is (distance, id); ids compare as binary strings.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorloom.operators.rank import positions
from vectorloom.session import sized_broadcast

QUESTION_BLOCK_ROWS = 4096
VECTOR_BLOCK_ROWS = 4096
# Large groups get blocks of so many questions, and vectors of so many numbers in all, so that fewer copies and partial
# answers travel.  Groups have up to so many smaller blocks first, so that there is work for many tasks.
LARGE_QUESTION_BLOCK = 1 << 16
LARGE_VECTOR_BLOCK = 1 << 22
SMALL_BLOCKS = 16
# Hits that one pair of blocks may return; beyond it the questions get smaller blocks.
BLOCK_HITS = 1 << 19
# Numbers per temporary array of a kernel, about 16 MB of doubles.
CHUNK_CELLS = 1 << 21
# Kernels scan a block this many vectors at a time.
CHUNK_ROWS = 8192
# Partial answers of one question merged by one task in each round.
MERGE_BLOCKS = 256
# Longer answers are ranked by range partitioning, so that no task holds a whole one.
WINDOW_K = 10_000


def _partial_schema(key_type: T.DataType, with_vectors: bool) -> T.StructType:
    fields = [
        T.StructField("query_id", key_type),
        T.StructField("collection", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("k", T.IntegerType()),
    ]
    if with_vectors:
        fields.append(T.StructField("vec", T.ArrayType(T.FloatType())))
    return T.StructType(fields)


def _stack(values) -> np.ndarray:
    if len(values) == 0:
        return np.zeros((0, 0))
    return np.concatenate(list(values)).reshape(len(values), -1 if len(values[0]) else 0).astype(np.float64)


def product_factors(Q: np.ndarray, X: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Matrices whose product is at most each squared distance less the question's squared length, and the relative rounding error.

    Single precision halves the work; only vectors that its error can't rule out are measured exactly.
    """
    qn, xn = (Q * Q).sum(axis=1), (X * X).sum(axis=1)
    single = max(qn.max(initial=0.0), xn.max(initial=0.0)) < 1e30
    kind = np.float32 if single else np.float64
    error = 4.0 * (Q.shape[1] + 4) * float(np.finfo(kind).eps)
    return (np.hstack([-2.0 * Q, np.ones((len(Q), 1))]).astype(kind), np.hstack([X, (xn * (1.0 - error))[:, None]]).astype(kind), error)


def product_limits(squared: np.ndarray, qn: np.ndarray, error: float, kind: np.dtype) -> np.ndarray:
    """What the product of ``product_factors`` is at most for vectors within a squared distance; finite, so that infinity rules out."""
    limit = squared * (1.0 + error) - qn * (1.0 - error) + 1e-36
    return np.minimum(limit, np.finfo(kind).max).astype(kind)[:, None]


def true_places(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each true cell; few are true, which is found faster in one dimension."""
    return np.divmod(np.flatnonzero(found), found.shape[1])


def top_k_block(qdf: pd.DataFrame, cdf: pd.DataFrame, with_vectors: bool, chunk_rows: int = CHUNK_ROWS) -> pd.DataFrame:
    """k best stored vectors of one vector block for each question of one question block.

    Questions meet the vectors of their own length only.  Those with similar k are
    searched together, as many at a time as keep the temporary arrays small.  With a
    ``radius`` column every vector within that distance is kept instead.
    """
    parts = []
    lengths = cdf["vec"].map(len)
    for length, same in qdf.groupby(qdf["qvec"].map(len), sort=False):
        fits = lengths == length
        stored = cdf if fits.all() else cdf[fits]
        if stored.empty:
            continue
        if "radius" in qdf:
            parts.append(_within_block(same, stored, with_vectors, chunk_rows))
            continue
        if "owner" in stored:
            parts.extend(_owners_in_block(alike, stored, with_vectors) for _, alike in same.groupby("k", sort=False))
            continue
        same = same.sort_values("k", ascending=False, kind="stable")
        X, ids = _stack(stored["vec"].values), stored["id"].to_numpy(dtype=object)
        # Integer ranks in binary string order, so ties break on ids without strings.
        id_rank = np.empty(len(ids), dtype=np.int64)
        id_rank[np.argsort(ids, kind="stable")] = np.arange(len(ids))
        own = np.full(len(same), -1)
        if "self_id" in same:
            where = {v: j for j, v in enumerate(ids)}
            own = np.array([-1 if v is None else where.get(v, -1) for v in same["self_id"]], dtype=np.int64)
        Q = _stack(same["qvec"].values)
        factors = product_factors(Q, X)
        at = 0
        while at < len(same):
            deepest = min(int(same["k"].iat[at]), len(stored))
            size = max(1, CHUNK_CELLS // max(deepest * max(length, 1), min(chunk_rows, len(stored))))
            here = slice(at, at + size)
            parts.append(_nearest_in_block(same.iloc[here], stored, Q[here], X, (factors[0][here], *factors[1:]), own[here], id_rank,
                                           with_vectors, chunk_rows))
            at += size
    return pd.concat(parts, ignore_index=True) if parts else _frame(qdf, [], [], [], [], [], [], with_vectors)


def _nearest_in_block(qdf: pd.DataFrame, cdf: pd.DataFrame, Q: np.ndarray, X: np.ndarray, factors: tuple, self_pos: np.ndarray,
                      id_rank: np.ndarray, with_vectors: bool, chunk_rows: int) -> pd.DataFrame:
    """The block is scanned in chunks of ``chunk_rows`` vectors.

    Per chunk, one matrix product gives approximate squared distances for every question.  Only vectors that can be
    nearer than the k-th best so far (in the first chunks: than the k-th of the chunk), up to rounding, are measured with
    the direct formula and merged with the running best by (distance, id), so every tie counts.
    """
    A, B, error = factors
    qn = (Q * Q).sum(axis=1)
    nq, nv = len(Q), len(X)
    ks = qdf["k"].to_numpy().astype(np.int64)
    K = int(min(max(int(ks.max()), 1), nv))
    pairs = max(1, CHUNK_CELLS // max(X.shape[1], 1))
    # The best so far of all questions, by question, distance and id.
    best_i, best_j, best_d = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    kth = np.full(nq, np.inf)
    for start in range(0, nv, chunk_rows):
        part = X[start:start + chunk_rows]
        approx = A @ B[start:start + chunk_rows].T
        if "asked" in qdf:
            now = qdf["asked"].to_numpy()[:, None]
            here = slice(start, start + chunk_rows)
            approx[(now < cdf["since"].to_numpy()[here]) | (now >= cdf["until"].to_numpy()[here])] = np.inf
        mine = np.flatnonzero((self_pos >= start) & (self_pos < start + len(part)))
        approx[mine, self_pos[mine] - start] = np.inf
        limit = kth.copy()
        unknown = np.flatnonzero(np.isinf(kth))
        if len(unknown) and K < len(part):
            # The product is too small by twice its error at most.
            most = approx[unknown] + (2.0 * error * (part * part).sum(axis=1)).astype(approx.dtype)
            limit[unknown] = np.partition(most, K - 1, axis=1)[:, K - 1] + qn[unknown] * (1.0 + error)
        i, j = true_places(approx <= product_limits(limit, qn, error, approx.dtype))
        if not len(i):
            continue
        exact = np.concatenate([((part[j[at:at + pairs]] - Q[i[at:at + pairs]]) ** 2).sum(axis=1) for at in range(0, len(i), pairs)])
        i, j, d = np.concatenate([best_i, i]), np.concatenate([best_j, j + start]), np.concatenate([best_d, exact])
        order = np.lexsort((id_rank[j], d, i))
        i = i[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        first = place < K
        best_i, best_j, best_d = i[first], j[order][first], d[order][first]
        full = place[first] == K - 1
        kth[best_i[full]] = best_d[full]
    place = np.arange(len(best_i)) - np.searchsorted(best_i, best_i)
    keep = place < ks[best_i]
    i, j, sq = best_i[keep], best_j[keep], best_d[keep]
    squared = qdf["metric"].to_numpy(dtype=object)[i] == "l2_squared"
    vecs = [np.asarray(v, dtype=np.float32) for v in cdf["vec"].to_numpy()[j]] if with_vectors else []
    return _frame(qdf, qdf["query_id"].to_numpy()[i], qdf["collection"].to_numpy(dtype=object)[i],
                  cdf["id"].to_numpy(dtype=object)[j], np.where(squared, sq, np.sqrt(sq)), ks[i], vecs, with_vectors)


def _within_block(qdf: pd.DataFrame, cdf: pd.DataFrame, with_vectors: bool, chunk_rows: int) -> pd.DataFrame:
    """Every stored vector within each question's ``radius`` (range search)."""
    Q = _stack(qdf["qvec"].values)
    qn = (Q * Q).sum(axis=1)
    ids, vec_col = cdf["id"].to_numpy(dtype=object), cdf["vec"].values
    squared = qdf["metric"].to_numpy(dtype=object) == "l2_squared"
    radius = qdf["radius"].to_numpy(dtype=np.float64)
    limit = np.where(squared, radius, radius * radius)
    own = qdf["self_id"].to_numpy(dtype=object) if "self_id" in qdf else None
    chunk_rows = min(chunk_rows, max(64, CHUNK_CELLS // len(Q)))
    pairs = max(1, CHUNK_CELLS // max(Q.shape[1], 1))
    found = []
    for start in range(0, len(ids), chunk_rows):
        X = _stack(vec_col[start:start + chunk_rows])
        A, B, error = product_factors(Q, X)
        near_q, near_v = true_places(A @ B.T <= product_limits(limit, qn, error, A.dtype))
        for at in range(0, len(near_q), pairs):
            i, j = near_q[at:at + pairs], near_v[at:at + pairs]
            dist = ((X[j] - Q[i]) ** 2).sum(axis=1)
            dist = np.where(squared[i], dist, np.sqrt(dist))
            ok = dist <= radius[i]
            if own is not None:
                ok &= ids[j + start] != own[i]
            found.append((i[ok], j[ok] + start, dist[ok]))
    i, j, dist = (np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, int),) * 3
    vecs = [np.asarray(vec_col[x], dtype=np.float32) for x in j] if with_vectors else []
    return _frame(qdf, qdf["query_id"].to_numpy()[i], qdf["collection"].to_numpy(dtype=object)[i], ids[j], dist,
                  qdf["k"].to_numpy()[i], vecs, with_vectors)


def _owners_in_block(qdf: pd.DataFrame, cdf: pd.DataFrame, with_vectors: bool) -> pd.DataFrame:
    """The k owners with the nearest vectors, each with that vector only, for questions of one k.

    The matrix product tells how far the k-th owner is at most; vectors up to there are measured with the direct formula.
    """
    owner, owners = pd.factorize(cdf["owner"])
    order = np.argsort(owner, kind="stable")
    cdf, owner = cdf.iloc[order], owner[order]
    first = np.searchsorted(owner, np.arange(len(owners)))
    ids, X = cdf["id"].to_numpy(dtype=object), _stack(cdf["vec"].values)
    id_rank = np.empty(len(ids), dtype=np.int64)
    id_rank[np.argsort(ids, kind="stable")] = np.arange(len(ids))
    xn = (X * X).sum(axis=1)
    k = min(int(qdf["k"].iat[0]), len(owners))
    rows, pairs = max(1, (CHUNK_CELLS >> 2) // len(ids)), max(1, CHUNK_CELLS // max(X.shape[1], 1))
    parts = []
    for start in range(0, len(qdf), rows):
        asked = qdf.iloc[start:start + rows]
        Q = _stack(asked["qvec"].values)
        qn = (Q * Q).sum(axis=1)
        approx = qn[:, None] + xn[None, :] - 2.0 * (Q @ X.T)
        limit = np.partition(np.minimum.reduceat(approx, first, axis=1), k - 1, axis=1)[:, k - 1]
        i, j = np.nonzero(approx <= (limit + 2e-9 * (1.0 + qn + xn.max()))[:, None])
        dist = np.concatenate([((X[j[at:at + pairs]] - Q[i[at:at + pairs]]) ** 2).sum(axis=1) for at in range(0, len(i), pairs)])
        dist = np.where(asked["metric"].to_numpy(dtype=object)[i] == "l2_squared", dist, np.sqrt(dist))
        # Nearest first within each question; of each owner the first vector stays, then of each question the first k.
        order = np.lexsort((id_rank[j], dist, i))
        i, j, dist = i[order], j[order], dist[order]
        _, once = np.unique(i * len(owners) + owner[j], return_index=True)
        once.sort()
        i, j, dist = i[once], j[once], dist[once]
        near = np.arange(len(i)) - np.searchsorted(i, i) < k
        i, j, dist = i[near], j[near], dist[near]
        vecs = [np.asarray(v, dtype=np.float32) for v in cdf["vec"].to_numpy()[j]] if with_vectors else []
        parts.append(_frame(asked, asked["query_id"].to_numpy()[i], asked["collection"].to_numpy(dtype=object)[i], ids[j], dist,
                            asked["k"].to_numpy()[i], vecs, with_vectors))
    return pd.concat(parts, ignore_index=True)


def _frame(qdf, out_q, out_c, out_id, out_d, out_k, out_v, with_vectors) -> pd.DataFrame:
    """Typed result frame (untyped empty frames do not convert to Arrow)."""
    key_dtype = qdf["query_id"].dtype if "query_id" in qdf else object
    data = {
        "query_id": pd.Series(out_q, dtype=key_dtype),
        "collection": pd.Series(out_c, dtype=object),
        "id": pd.Series(out_id, dtype=object),
        "distance": pd.Series(out_d, dtype=np.float64),
        "k": pd.Series(out_k, dtype=np.int32),
    }
    if with_vectors:
        data["vec"] = pd.Series(out_v, dtype=object)
    return pd.DataFrame(data)


def paired_blocks(questions: DataFrame, vectors: DataFrame, blocks: DataFrame):
    """Cogroup every block of a group's questions with every block of its vectors; ``blocks``: ``grp, nqb, nvb`` (their numbers)."""
    qb = (
        questions.join(blocks, "grp")
        .withColumn("qblock", F.pmod(F.xxhash64("query_id"), F.col("nqb")).cast("int"))
        .withColumn("vblock", F.explode(F.sequence(F.lit(0), F.col("nvb") - 1)))
        .drop("nqb", "nvb")
    )
    vb = (
        vectors.join(blocks, "grp")
        .withColumn("vblock", F.pmod(F.xxhash64("id"), F.col("nvb")).cast("int"))
        .withColumn("qblock", F.explode(F.sequence(F.lit(0), F.col("nqb") - 1)))
        .drop("nqb", "nvb")
    )
    return qb.groupBy("grp", "qblock", "vblock").cogroup(vb.groupBy("grp", "qblock", "vblock"))


def nearest(
    questions: DataFrame,
    vectors: DataFrame,
    with_vectors: bool = False,
    question_block_rows: int | None = None,
    vector_block_rows: int | None = None,
) -> DataFrame:
    """Top-k stored vectors per question.

    questions: ``query_id, collection, grp, qvec array<float>, k int, metric string``
    and optionally ``self_id string`` (that id is never its own neighbour),
    ``radius double`` (range search: every vector within it, unranked by k) and, unless
    ``radius`` is given, ``asked long``: only vectors with ``since <= asked < until`` count.
    A question may have several rows, one per candidate group (e.g. one per
    probed cell); answers are merged per ``query_id``.
    vectors: ``grp, id string, vec array<float>``; ids unique within a group.  With an ``owner string``, such as the document
    that a passage is from, only the nearest vector of each owner counts (not along with ``self_id``, ``radius`` or ``asked``).
    Returns ``query_id, collection, rank, id, distance`` (+ ``vec`` when ``with_vectors``);
    a question gets min(k, candidates) rows, none when k <= 0 or its vector is null.
    """
    ranged = "radius" in questions.columns
    owned = "owner" in vectors.columns
    if owned and {"self_id", "radius", "asked"} & set(questions.columns):
        raise ValueError("vectors with owners can't be searched by radius, time or without oneself")
    if ranged:
        questions = questions.withColumn("k", F.lit(2**31 - 1))
    questions = questions.where((F.col("k") > 0) & F.col("qvec").isNotNull())
    block = F.lit(vector_block_rows or VECTOR_BLOCK_ROWS)
    q_counts = questions.groupBy("grp").agg(
        F.count(F.lit(1)).alias("nq"), F.max("k").alias("deepest"), F.max("collection").alias("collection"),
        F.sum(F.least("k", block).cast("long")).alias("hits"), F.sum(F.col("k").cast("long")).alias("wanted"))
    v_counts = vectors.groupBy("grp").agg(F.count(F.lit(1)).alias("nv"), F.coalesce(F.max(F.size("vec")), F.lit(1)).alias("dim"))
    n_blocks, hits = F.ceil(F.col("nv") / block), F.col("hits")
    if vector_block_rows is None and not owned:
        # Questions that want much of every block do better with small ones.
        large = F.greatest(F.lit(SMALL_BLOCKS), F.ceil(F.col("nv") * F.col("dim") / LARGE_VECTOR_BLOCK))
        few = F.col("wanted") <= 256 * F.col("nq")
        n_blocks, hits = F.when(few, F.least(n_blocks, large)).otherwise(n_blocks), F.when(few, F.col("wanted")).otherwise(hits)
    blocks = sized_broadcast(q_counts.join(v_counts, "grp").select(
        "grp", "collection", "deepest",
        F.greatest(F.ceil(F.col("nq") / (question_block_rows or LARGE_QUESTION_BLOCK)), F.ceil(hits / BLOCK_HITS)).cast("int").alias("nqb"),
        n_blocks.cast("int").alias("nvb"),
    ))
    # A question's groups all lie in its collection, so this bounds its partial answers.
    most = blocks.groupBy("collection").agg(F.sum("nvb").alias("parts"), F.max("deepest").alias("deepest")).agg(
        F.max("parts"), F.max("deepest")).first()
    parts, deepest = most[0] or 0, most[1] or 0
    blocks = blocks.select("grp", "nqb", "nvb")
    has_self = "self_id" in questions.columns
    q_cols = ["grp", "query_id", "collection", "qvec", "k", "metric"] + (["self_id"] if has_self else [])
    q_cols += ["radius"] if ranged else []
    timed = ["since", "until"] if "asked" in questions.columns else []
    q_cols += ["asked"] if timed else []
    pairs = paired_blocks(questions.select(*q_cols), vectors.where(F.col("vec").isNotNull()).select(
        "grp", "id", "vec", *timed, *(["owner"] if owned else [])), blocks)
    schema = _partial_schema(questions.schema["query_id"].dataType, with_vectors)
    if owned:
        schema = schema.add("owner", T.StringType())

    def kernel(qdf: pd.DataFrame, vdf: pd.DataFrame) -> pd.DataFrame:
        found = top_k_block(qdf, vdf, with_vectors)
        if owned:
            found["owner"] = found["id"].map(dict(zip(vdf["id"], vdf["owner"]))).astype(object)
        return found

    partial = pairs.applyInPandas(kernel, schema)
    by_distance = ["distance", "id"]
    if owned:
        best = F.min(F.struct(*by_distance, *(["vec"] if with_vectors else []))).alias("best")
        partial = partial.groupBy("query_id", "collection", "owner", "k").agg(best).select("query_id", "collection", "k", "best.*")
    if ranged or deepest > WINDOW_K:
        # A question may match a large share of a collection.
        return positions(partial, "query_id", by_distance).where(F.col("rank") <= F.col("k")).drop("k")
    while parts > MERGE_BLOCKS:
        parts = -(-parts // MERGE_BLOCKS)
        share = F.pmod(F.xxhash64("id"), F.lit(parts))
        partial = partial.withColumn("rank", F.row_number().over(
            Window.partitionBy("query_id", share).orderBy(*by_distance))).where(F.col("rank") <= F.col("k")).drop("rank")
    ranked = partial.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*by_distance)))
    return ranked.where(F.col("rank") <= F.col("k")).drop("k")
