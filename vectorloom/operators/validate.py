"""Validation of settings, feed requests, delete requests and vector questions.

Every check is a column expression, so validation is one pass over the data
with the (small, size-checked) settings tables broadcast to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.functions.metadata import is_json_object, parse_object
from vectorloom.functions.vectors import has_non_finite
from vectorloom.session import sized_broadcast

# Collection names become folder names, so only this alphabet is accepted.
SAFE_NAME = r"^[A-Za-z0-9_-]+\z"
METRICS = ("l2", "l2_squared")
SEARCH_TYPES = ("similarity", "mmr", "filter")
SEARCH_KEYS = ("k", "ef_search", "fetch_k", "lambda_mult", "filter", "num_threads")


def safe_name(col: Column) -> Column:
    return F.coalesce(col.rlike(SAFE_NAME), F.lit(False))


def first_failure(*checks: tuple[Column, str]) -> Column:
    """Reason of the first failing check, or null when every check passes."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def _positive_int(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.rlike("^(TINYINT|SMALLINT|INT|BIGINT)") & (F.try_variant_get(v, "$", "long") > 0)


def check_collections(collections: DataFrame) -> DataFrame:
    """collection, valid, reason for every collections row."""
    search = F.from_json(F.col("search_params"), "map<string,variant>")
    ef = search["ef_search"]
    reason = first_failure(
        (~safe_name(F.col("collection")), "bad_name"),
        (F.col("metric").isNotNull() & ~F.col("metric").isin(*METRICS), "bad_metric"),
        (F.col("index_params").isNotNull() & ~F.coalesce(is_json_object(F.col("index_params")), F.lit(False)),
         "bad_index_params"),
        (F.col("search_params").isNotNull()
         & (~F.coalesce(is_json_object(F.col("search_params")), F.lit(False))
            | (ef.isNotNull() & ~F.coalesce(_positive_int(ef), F.lit(False)))),
         "bad_search_params"),
    )
    return collections.select("collection", reason.alias("reason")).select(
        "collection", F.col("reason").isNull().alias("valid"), "reason"
    )


def collection_dims(feed: DataFrame, collections: DataFrame) -> DataFrame:
    """Vector length of every listed collection: the declared ``dim``, else the
    most common length among non-empty finite vectors of the collection's lowest
    batch (distinct requests; ties to the smaller length), else null.
    """
    # Only collections without a declared dim need the feed; the settings
    # table is small, and the IN-list is pushed down to the feed scan.
    open_dims = [r["collection"] for r in collections.where(F.col("dim").isNull()).select("collection").collect()]
    feed = feed.where(F.col("collection").isin(*open_dims)) if open_dims else feed.limit(0)
    # One row per listed collection without a dim (bounded by the settings table).
    low = feed.groupBy("collection").agg(F.min("batch_no").alias("low_batch"))
    lengths = (
        feed.join(F.broadcast(low), "collection")
        .where((F.col("batch_no") == F.col("low_batch")) & F.col("embedding").isNotNull()
               & (F.size("embedding") > 0) & ~has_non_finite(F.col("embedding")))
        .groupBy("collection", F.size("embedding").alias("len"))
        .agg(F.countDistinct("pos").alias("n"))
        .groupBy("collection")
        .agg(F.max(F.struct("n", (-F.col("len")).alias("neg_len"))).alias("best"))
        .select("collection", (-F.col("best.neg_len")).cast("int").alias("derived_dim"))
    )
    return collections.select("collection", "dim").join(lengths, "collection", "left").select(
        "collection", F.coalesce("dim", "derived_dim").alias("dim")
    )


def collection_info(feed: DataFrame, collections: DataFrame) -> DataFrame:
    """Per listed collection: dim, metric (null means l2), name safety, search params."""
    dims = collection_dims(feed, collections)
    return (
        collections.drop("dim").join(dims, "collection")
        .select(
            "collection",
            "dim",
            F.coalesce("metric", F.lit("l2")).alias("metric"),
            safe_name(F.col("collection")).alias("safe"),
            "index_params",
            "search_params",
            "drop_old",
        )
    )


def check_feed(feed: DataFrame, info: DataFrame, check_vectors: bool = True) -> DataFrame:
    """Every feed row with ``reason`` (null when valid), ``dim`` and ``metric`` attached.

    ``check_vectors=False`` skips the vector checks, for ingests that replace the
    feed's vectors with their own embedding of the text.
    """
    small = sized_broadcast(info.select("collection", "dim", "metric", "safe", F.lit(True).alias("listed")))
    rows = feed.join(small, "collection", "left")
    emb = F.col("embedding")
    checks = [
        (F.col("listed").isNull(), "unknown_collection"),
        (~F.col("safe"), "bad_collection_name"),
        (F.col("text").isNull(), "null_text"),
        (F.col("metadata").isNotNull() & ~F.coalesce(is_json_object(F.col("metadata")), F.lit(False)),
         "bad_metadata"),
    ]
    if check_vectors:
        checks += [
            (emb.isNull(), "null_vector"),
            (F.col("dim").isNotNull() & (F.size(emb) != F.col("dim")), "bad_length"),
            (has_non_finite(emb), "non_finite"),
        ]
    return rows.withColumn("reason", first_failure(*checks)).drop("listed", "safe")


def invalid_requests(checked: DataFrame) -> DataFrame:
    """One row per distinct invalid request (exact redeliveries count once)."""
    return (
        checked.where(F.col("reason").isNotNull())
        .select("batch_no", "pos", "collection", "reason")
        .dropDuplicates(["batch_no", "pos"])
    )


def check_deletes(deletes: DataFrame, collections: DataFrame) -> DataFrame:
    """Every delete request with ``reason`` (null when valid) and ``listed``."""
    listed = sized_broadcast(collections.select("collection", F.lit(True).alias("listed")))
    kind = F.col("kind")
    filt = F.col("filter")
    filter_ok = F.coalesce(is_json_object(filt), F.lit(False)) & (
        F.size(F.coalesce(parse_object(filt), F.create_map().cast("map<string,variant>"))) > 0
    )
    reason = first_failure(
        (kind.isNull() | ~kind.isin("ids", "filter", "all"), "bad_kind"),
        ((kind == "ids") & filt.isNotNull(), "ids_with_filter"),
        ((kind == "ids") & F.col("doc_keys").isNull(), "null_ids"),
        ((kind == "filter") & ~filter_ok, "bad_filter"),
        (F.col("listed").isNull(), "unknown_collection"),
    )
    return deletes.join(listed, "collection", "left").withColumn("reason", reason).drop("listed")


def check_query_vectors(queries: DataFrame, info: DataFrame) -> DataFrame:
    """Every vector question with ``reason`` (null when searchable), ``metric`` attached."""
    small = sized_broadcast(info.select("collection", "dim", "metric", F.lit(True).alias("listed")))
    vec = F.col("query_vector")
    reason = first_failure(
        (F.col("listed").isNull(), "unknown_collection"),
        (vec.isNull(), "null_vector"),
        ((F.size(vec) == 0) | (F.col("dim").isNotNull() & (F.size(vec) != F.col("dim"))), "bad_length"),
        (has_non_finite(vec), "non_finite"),
    )
    return queries.join(small, "collection", "left").withColumn("reason", reason).drop("listed")


# Reference SQL (DuckDB, input tables registered as views under their names)
# stating what the validation jobs return; tests compare the jobs with it.
# DuckDB's json_valid accepts a trailing comma before a closing bracket, which
# strict JSON does not, so the reference SQL rejects that form explicitly.

VALIDATE_COLLECTIONS_SQL = """
WITH c AS (
  SELECT collection,
    CASE
      WHEN NOT regexp_full_match(collection, '[A-Za-z0-9_-]+') THEN 'bad_name'
      WHEN metric IS NOT NULL AND metric NOT IN ('l2', 'l2_squared') THEN 'bad_metric'
      WHEN index_params IS NOT NULL AND NOT (CASE WHEN json_valid(index_params)
           THEN json_type(index_params) = 'OBJECT' ELSE false END) THEN 'bad_index_params'
      WHEN search_params IS NOT NULL AND NOT (CASE WHEN json_valid(search_params)
           THEN json_type(search_params) = 'OBJECT'
                AND (json_extract(search_params, '$.ef_search') IS NULL
                     OR (json_type(search_params, '$.ef_search') IN ('UBIGINT', 'BIGINT')
                         AND CAST(json_extract(search_params, '$.ef_search') AS BIGINT) > 0))
           ELSE false END) THEN 'bad_search_params'
    END AS reason
  FROM collections
)
SELECT collection, reason IS NULL AS valid, reason FROM c
"""

_DIMS_SQL = """
low AS (
  SELECT collection, min(batch_no) AS low_batch FROM doc_feed GROUP BY collection
), lens AS (
  SELECT f.collection, len(f.embedding) AS n, count(DISTINCT f.pos) AS c
  FROM doc_feed f JOIN low l ON f.collection = l.collection AND f.batch_no = l.low_batch
  WHERE f.embedding IS NOT NULL AND len(f.embedding) > 0
    AND NOT list_bool_or(list_transform(f.embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
  GROUP BY 1, 2
), mode AS (
  SELECT collection, n FROM (
    SELECT *, row_number() OVER (PARTITION BY collection ORDER BY c DESC, n) AS rn FROM lens
  ) WHERE rn = 1
), dims AS (
  SELECT c.collection, coalesce(c.dim, m.n) AS dim FROM collections c LEFT JOIN mode m USING (collection)
)"""

_CHECKED_SQL = """
checked AS (
  SELECT f.batch_no, f.pos, f.collection, f.doc_key, f.text, f.metadata, f.embedding, f.received_at,
    CASE
      WHEN d.collection IS NULL THEN 'unknown_collection'
      WHEN NOT regexp_full_match(f.collection, '[A-Za-z0-9_-]+') THEN 'bad_collection_name'
      WHEN f.text IS NULL THEN 'null_text'
      WHEN f.metadata IS NOT NULL AND NOT (CASE WHEN json_valid(f.metadata)
                AND NOT regexp_matches(f.metadata, ',\\s*[}\\]]')
           THEN json_type(f.metadata) = 'OBJECT' ELSE false END) THEN 'bad_metadata'
      WHEN f.embedding IS NULL THEN 'null_vector'
      WHEN d.dim IS NOT NULL AND len(f.embedding) <> d.dim THEN 'bad_length'
      WHEN list_bool_or(list_transform(f.embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'non_finite'
    END AS reason
  FROM doc_feed f LEFT JOIN dims d ON f.collection = d.collection
)"""

VALIDATE_FEED_SQL = "WITH " + _DIMS_SQL.strip() + "," + _CHECKED_SQL + """
SELECT DISTINCT batch_no, pos, collection, reason FROM checked WHERE reason IS NOT NULL
"""

VALIDATE_QUERY_VECTORS_SQL = "WITH " + _DIMS_SQL.strip() + """,
checked AS (
  SELECT q.query_id,
    CASE
      WHEN d.collection IS NULL THEN 'unknown_collection'
      WHEN q.query_vector IS NULL THEN 'null_vector'
      WHEN len(q.query_vector) = 0 OR (d.dim IS NOT NULL AND len(q.query_vector) <> d.dim) THEN 'bad_length'
      WHEN list_bool_or(list_transform(q.query_vector, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'non_finite'
    END AS reason
  FROM query_vectors q LEFT JOIN dims d ON q.collection = d.collection
)
SELECT query_id, reason FROM checked WHERE reason IS NOT NULL
"""

# Per (batch_no, collection): rows, redeliveries, valid / rejected / auto-id
# requests, and requests that arrived after the first row of a later batch.
FEED_QUALITY_BY_BATCH_SQL = "WITH " + _DIMS_SQL.strip() + "," + _CHECKED_SQL + """,
requests AS (SELECT DISTINCT ON (batch_no, pos) * FROM checked),
firsts AS (SELECT batch_no, min(received_at) AS first_at FROM doc_feed GROUP BY batch_no),
later AS (
  SELECT a.batch_no, min(b.first_at) AS later_first_at
  FROM firsts a LEFT JOIN firsts b ON b.batch_no > a.batch_no GROUP BY a.batch_no
),
rows_per AS (SELECT batch_no, collection, count(*) AS n_rows FROM doc_feed GROUP BY 1, 2)
SELECT r.batch_no, r.collection, p.n_rows, p.n_rows - count(*) AS n_redelivered,
  count(*) FILTER (WHERE r.reason IS NULL) AS n_valid,
  count(*) FILTER (WHERE r.reason IS NOT NULL) AS n_rejected,
  count(*) FILTER (WHERE r.reason IS NULL AND r.doc_key IS NULL) AS n_auto_id,
  count(*) FILTER (WHERE r.received_at > l.later_first_at) AS n_late
FROM requests r JOIN rows_per p USING (batch_no, collection) JOIN later l USING (batch_no)
GROUP BY r.batch_no, r.collection, p.n_rows
"""

# Caller ids written by several distinct valid requests of one batch.
BATCH_ID_CONFLICTS_SQL = "WITH " + _DIMS_SQL.strip() + "," + _CHECKED_SQL + """,
requests AS (SELECT DISTINCT ON (batch_no, pos) * FROM checked WHERE reason IS NULL AND doc_key IS NOT NULL)
SELECT collection, batch_no, doc_key, count(*) AS n_requests, max(pos) AS winning_pos,
  count(DISTINCT (text, metadata, embedding)) = 1 AS same_content
FROM requests GROUP BY collection, batch_no, doc_key HAVING count(*) >= 2
"""
