"""Search jobs over the committed collections: vector and text questions, MMR, filters, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorloom.functions.embedder import HashingEmbedder, embed_column
from vectorloom.functions.vectors import SQRT2, metric_distance
from vectorloom.functions.vectors import relevance_score as score_of
from vectorloom.operators import lookup
from vectorloom.operators.history import version_key
from vectorloom.operators.knn import nearest
from vectorloom.operators.mmr import DEFAULT_FETCH_K, DEFAULT_LAMBDA, mmr
from vectorloom.operators.passages import passage_table, search_passages
from vectorloom.operators.search import (
    DEFAULT_K, HIT_COLUMNS, SCORED_COLUMNS, attach_documents, knn, record_vectors, vector_questions,
    where_metadata,
)
from vectorloom.operators.ingest import default_embedder
from vectorloom.plans.workspace import Workspace
from vectorloom.session import materialize
from vectorloom.sources.store import CollectionStore

DEFAULT_FILTER = {"source": "faq"}


def text_questions(ws: Workspace, embedder=default_embedder) -> DataFrame:
    """Text questions with a listed collection and text, embedded once (written table)."""
    info = ws.info.select("collection", "metric")
    q = ws.inputs.query_texts.where(F.col("query_text").isNotNull()).join(info, "collection")
    embedded = q.select(
        "query_id", "collection", F.col("collection").alias("grp"),
        embed_column(F.col("query_text"), embedder, query_side=True).alias("qvec"),
        F.coalesce(F.col("k"), F.lit(DEFAULT_K)).alias("k"), "metric",
    )
    return materialize(embedded, "text-questions")


def knn_by_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k nearest stored documents of each vector question's collection, nearest first (hits table)."""
    ws = Workspace(spark, data_dir)
    return materialize(knn(vector_questions(ws.inputs.query_vectors, ws.info), ws.records), "hits")


def knn_scored_by_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """knn_by_vector with distance (collection metric) and relevance score (hits table)."""
    ws = Workspace(spark, data_dir)
    return materialize(knn(vector_questions(ws.inputs.query_vectors, ws.info), ws.records, scored=True), "hits")


def knn_filtered_by_vector(spark: SparkSession, data_dir: str, filter_spec=None) -> DataFrame:
    """Scored nearest neighbours among the records whose metadata matches one filter."""
    filter_spec = DEFAULT_FILTER if filter_spec is None else filter_spec
    ws = Workspace(spark, data_dir)
    records = ws.records
    cand = record_vectors(where_metadata(records, filter_spec)).drop("collection")
    return knn(vector_questions(ws.inputs.query_vectors, ws.info), records, scored=True, vectors=cand)


def knn_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k nearest documents of each text question, by the stand-in text embedding."""
    ws = Workspace(spark, data_dir)
    return knn(text_questions(ws), ws.text_records)


def knn_scored_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """knn_by_text with distance and relevance score."""
    ws = Workspace(spark, data_dir)
    return knn(text_questions(ws), ws.text_records, scored=True)


def passage_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k documents with the passages nearest to each text question, each with that passage (hits table).

    Passages and their vectors are written first, and questions are answered from that table.
    """
    ws = Workspace(spark, data_dir)
    passages = materialize(passage_table(ws.text_records, default_embedder), "passages")
    return materialize(search_passages(text_questions(ws), passages), "hits")


def pair_embedder() -> HashingEmbedder:
    return HashingEmbedder(64, pairs=True)


def embedder_switch(spark: SparkSession, data_dir: str, embedder=pair_embedder) -> DataFrame:
    """How a new embedder would change the answer to each text question: the ranks of its records before and after.

    Every collection is written with its new vectors to a store of its own, so readers keep the old one until they switch.
    """
    ws = Workspace(spark, data_dir)
    old = ws.text_records
    renewed = CollectionStore(spark, f"{ws.store_root}-new-vectors")
    renewed.write(old.withColumn("embedding", embed_column(F.col("text"), embedder)), ws.writable_names)

    # Requests name the records, so that equal distances go to the one written earlier.
    key = version_key(F.col("batch_no"), F.col("pos"))

    def ranks(records: DataFrame, with_embedder, name: str) -> DataFrame:
        vectors = records.select(F.col("collection").alias("grp"), key.alias("id"), F.col("embedding").alias("vec"))
        return nearest(text_questions(ws, with_embedder), vectors).select("query_id", F.col("id").alias("key"), F.col("rank").alias(name))

    both = ranks(old, default_embedder, "old_rank").join(
        ranks(renewed.open_all(ws.writable_names), embedder, "new_rank"), ["query_id", "key"], "full")
    return materialize(both.join(old.select(key.alias("key"), "batch_no", "pos", "id"), "key").select(
        "query_id", "batch_no", "pos", "id", "old_rank", "new_rank"), "compared-answers")


def relevance_score(spark: SparkSession, data_dir: str, query_id: int | None = None) -> DataFrame:
    """Distance and score of every record of one vector question's collection (no top-k cut).

    ``query_id`` defaults to the smallest searchable vector question.
    """
    ws = Workspace(spark, data_dir)
    questions = vector_questions(ws.inputs.query_vectors, ws.info)
    if query_id is None:
        first = questions.agg(F.min("query_id")).first()[0]
        query_id = -1 if first is None else first
    one = questions.where(F.col("query_id") == F.lit(query_id)).select("collection", "qvec", "metric")
    dist = metric_distance(F.col("embedding"), F.col("qvec"), F.col("metric"))
    # ``one`` is a single row: query ids are unique.
    return (
        ws.records.join(F.broadcast(one), "collection")
        .select("id", dist.alias("distance"))
        .withColumn("score", score_of(F.col("distance")))
    )


def score_threshold_search(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    """Every record whose relevance score reaches ``threshold``, per vector question, ranked."""
    ws = Workspace(spark, data_dir)
    questions = vector_questions(ws.inputs.query_vectors, ws.info).withColumn(
        "radius", F.lit((1.0 - threshold) * SQRT2)
    )
    hits = nearest(questions, record_vectors(ws.records).drop("collection"))
    return (
        attach_documents(hits, ws.records)
        .withColumn("score", score_of(F.col("distance")))
        .where(F.col("score") >= F.lit(threshold))
        .select(*SCORED_COLUMNS)
    )


def knn_self_join(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """For every stored document, its k nearest other documents of the same collection."""
    ws = Workspace(spark, data_dir)
    records = ws.records
    metric = ws.info.select("collection", "metric")
    questions = records.join(metric, "collection").select(
        F.concat_ws("\u0000", "collection", "id").alias("query_id"), "collection", F.col("collection").alias("grp"),
        F.col("embedding").alias("qvec"), F.lit(k).alias("k"), "metric", F.col("id").alias("self_id"),
    )
    hits = nearest(questions, record_vectors(records).drop("collection"))
    return hits.select(
        "collection", F.expr("substring(query_id, length(collection) + 2)").alias("id"), "rank", F.col("id").alias("neighbor_id"), "distance"
    )


def retrieval_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each stored document appears in the vector questions' top-k answers."""
    ws = Workspace(spark, data_dir)
    hits = nearest(vector_questions(ws.inputs.query_vectors, ws.info), record_vectors(ws.records).drop("collection"))
    return hits.groupBy("collection", "id").agg(
        F.countDistinct("query_id").alias("n_hits"), F.min("rank").cast("int").alias("best_rank")
    )


def _mmr_questions(questions: DataFrame, fetch_k: int, lambda_mult: float) -> DataFrame:
    if not 0.0 <= lambda_mult <= 1.0:
        raise ValueError("lambda_mult must lie in [0, 1]")
    return questions.withColumn("fetch_k", F.lit(fetch_k)).withColumn("lambda_mult", F.lit(float(lambda_mult)))


def mmr_by_vector(spark: SparkSession, data_dir: str, fetch_k: int = DEFAULT_FETCH_K,
                  lambda_mult: float = DEFAULT_LAMBDA) -> DataFrame:
    """k diverse yet relevant documents per vector question, from its fetch_k nearest."""
    ws = Workspace(spark, data_dir)
    q = _mmr_questions(vector_questions(ws.inputs.query_vectors, ws.info), fetch_k, lambda_mult)
    picks = mmr(q, record_vectors(ws.records).drop("collection"))
    return materialize(attach_documents(picks, ws.records).select(*HIT_COLUMNS), "hits")


def mmr_by_text(spark: SparkSession, data_dir: str, fetch_k: int = DEFAULT_FETCH_K,
                lambda_mult: float = DEFAULT_LAMBDA) -> DataFrame:
    """k diverse documents per text question; the question is embedded once for both stages."""
    ws = Workspace(spark, data_dir)
    q = _mmr_questions(text_questions(ws), fetch_k, lambda_mult)
    picks = mmr(q, record_vectors(ws.text_records).drop("collection"))
    return attach_documents(picks, ws.text_records).select(*HIT_COLUMNS)


def mmr_filtered_by_vector(spark: SparkSession, data_dir: str, filter_spec=None, fetch_k: int = DEFAULT_FETCH_K,
                           lambda_mult: float = DEFAULT_LAMBDA) -> DataFrame:
    """MMR whose candidates are only the records matching a filter (applied before fetching)."""
    filter_spec = DEFAULT_FILTER if filter_spec is None else filter_spec
    ws = Workspace(spark, data_dir)
    q = _mmr_questions(vector_questions(ws.inputs.query_vectors, ws.info), fetch_k, lambda_mult)
    picks = mmr(q, record_vectors(where_metadata(ws.records, filter_spec)).drop("collection"))
    return attach_documents(picks, ws.records).select(*HIT_COLUMNS)


def filter_search(spark: SparkSession, data_dir: str, collection: str = "support_kb", filter_spec=None,
                  k: int = DEFAULT_K) -> DataFrame:
    """Up to k records of one collection matching an exact-match filter, in insertion order."""
    filter_spec = DEFAULT_FILTER if filter_spec is None else filter_spec
    ws = Workspace(spark, data_dir)
    if k <= 0:
        return spark.createDataFrame([], "rank int, id string, text string, metadata string")
    ws.records  # commit (or find) the snapshots, then read only this collection's one
    matching = where_metadata(ws.records_store.open(collection), filter_spec)
    first = matching.orderBy("batch_no", "pos").limit(k)
    return first.select(
        F.row_number().over(Window.orderBy("batch_no", "pos")).cast("int").alias("rank"),
        "id", "text", "metadata",
    )


def get_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents for every id lookup call; unknown ids are skipped."""
    ws = Workspace(spark, data_dir)
    return lookup.get_by_ids(ws.inputs.id_lookups, ws.records)


def get_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored vectors for every lookup call in request order, unknown ids skipped."""
    ws = Workspace(spark, data_dir)
    return lookup.get_vectors(ws.inputs.id_lookups, ws.records)
