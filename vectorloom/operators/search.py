"""Similarity search over collections: questions in, ranked hits out.

Hits carry the stored ``text`` and ``metadata``; the scored form adds the
distance (under the collection's metric) and the relevance score
``1 - distance / sqrt(2)``.  Ranking works on (collection, id, vector) only;
text and metadata are joined to the k winners afterwards, so long texts never
travel through the distance stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.functions.metadata import filter_predicate, parse_object
from vectorloom.functions.vectors import relevance_score
from vectorloom.operators.knn import nearest
from vectorloom.operators.validate import check_query_vectors

DEFAULT_K = 4
HIT_COLUMNS = ["query_id", "rank", "id", "text", "metadata"]
SCORED_COLUMNS = HIT_COLUMNS + ["distance", "score"]


def vector_questions(query_vectors: DataFrame, info: DataFrame) -> DataFrame:
    """Searchable vector questions: query_id, collection, grp, qvec, k, metric."""
    checked = check_query_vectors(query_vectors, info)
    return checked.where(F.col("reason").isNull()).select(
        "query_id",
        "collection",
        F.col("collection").alias("grp"),
        F.col("query_vector").alias("qvec"),
        F.coalesce(F.col("k"), F.lit(DEFAULT_K)).alias("k"),
        "metric",
    )


def record_vectors(records: DataFrame) -> DataFrame:
    """Stored vectors grouped by collection: grp, collection, id, vec."""
    return records.select(F.col("collection").alias("grp"), "collection", "id", F.col("embedding").alias("vec"))


def where_metadata(records: DataFrame, filter_spec) -> DataFrame:
    """Records whose metadata matches one exact-match filter."""
    return records.where(filter_predicate(parse_object(F.col("metadata")), filter_spec))


def attach_documents(hits: DataFrame, records: DataFrame) -> DataFrame:
    """Join the stored text and metadata onto (collection, id) hits."""
    docs = records.select("collection", "id", "text", "metadata")
    return hits.join(docs, ["collection", "id"])


def knn(questions: DataFrame, records: DataFrame, scored: bool = False, vectors: DataFrame | None = None) -> DataFrame:
    """Exact k nearest records per question, nearest first.

    ``vectors`` overrides the candidate vectors (``grp, id, vec``), e.g. one
    candidate group per filter; by default each collection is one group.
    """
    cand = vectors if vectors is not None else record_vectors(records).drop("collection")
    hits = attach_documents(nearest(questions, cand), records)
    if scored:
        return hits.withColumn("score", relevance_score(F.col("distance"))).select(*SCORED_COLUMNS)
    return hits.select(*HIT_COLUMNS)
