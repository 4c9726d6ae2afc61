"""Saved searches over a collection: a mode, k and options applied to tables of questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.collection import Collection
from vectorloom.operators.mmr import DEFAULT_FETCH_K, DEFAULT_LAMBDA
from vectorloom.operators.search import DEFAULT_K

SEARCH_TYPES = ("similarity", "mmr", "filter")
OPTION_KEYS = ("k", "ef_search", "fetch_k", "lambda_mult", "filter", "num_threads")


def validate_settings(search_type: str, search_kwargs: dict | None) -> dict:
    """Check a saved search before anything runs or is written; returns the options."""
    if search_type not in SEARCH_TYPES:
        raise ValueError(f"search_type must be one of {SEARCH_TYPES}")
    kwargs = dict(search_kwargs or {})
    unknown = set(kwargs) - set(OPTION_KEYS)
    if unknown:
        raise ValueError(f"unknown search options: {sorted(unknown)}")
    lam = kwargs.get("lambda_mult", DEFAULT_LAMBDA)
    if not 0.0 <= lam <= 1.0:
        raise ValueError("lambda_mult must lie in [0, 1]")
    filt = kwargs.get("filter")
    if filt is not None and not isinstance(filt, dict):
        raise ValueError("filter must be a JSON object")
    if search_type == "filter" and filt is None:
        raise ValueError("filter mode needs a filter")
    return kwargs


class Retriever:
    """``invoke(questions)`` answers a table of questions in the saved mode.

    Per-call ``k`` and options beat ``search_kwargs``, which beat the saved
    ``k``.  Modes: similarity (nearest records; with ``ef_search``, a budgeted
    search through the cell index), mmr (diversified), filter
    (first k records matching the saved filter; the question text is ignored).
    """

    def __init__(self, collection: Collection, search_type: str = "similarity", k: int = DEFAULT_K,
                 search_kwargs: dict | None = None):
        kwargs = validate_settings(search_type, search_kwargs)
        self.collection = collection
        self.search_type = search_type
        self.k = k
        self.search_kwargs = kwargs

    @classmethod
    def from_corpus(cls, spark, root: str, name: str, texts: DataFrame | None = None,
                    documents: DataFrame | None = None, embedder=None, search_type: str = "similarity",
                    k: int = DEFAULT_K, search_kwargs: dict | None = None, **collection_kw) -> "Retriever":
        """Validate every argument, ingest a corpus into a fresh collection, then wrap it."""
        if texts is not None and documents is not None:
            raise ValueError("pass texts or documents, not both")
        if embedder is None:
            raise ValueError("an embedder is required to build a collection")
        validate_settings(search_type, search_kwargs)
        coll = Collection(spark, root, name, embedder, **collection_kw)
        corpus = texts if texts is not None else documents
        if corpus is not None:
            coll.add_texts(corpus)
        return cls(coll, search_type, k, search_kwargs)

    def invoke(self, questions: DataFrame, k: int | None = None, **options) -> DataFrame:
        opts = {**self.search_kwargs, **options}
        validate_settings(self.search_type, opts)
        kk = k if k is not None else opts.get("k", self.k)
        filt = opts.get("filter")
        if kk <= 0:
            return self.collection.spark.createDataFrame([], "query_id long, rank int, id string, text string, "
                                                             "metadata string")
        if self.search_type == "similarity" and opts.get("ef_search") is not None:
            return self.collection.approximate_search(questions, kk, opts["ef_search"], filter_spec=filt)
        if self.search_type == "similarity":
            return self.collection.similarity_search(questions, kk, filt)
        if self.search_type == "mmr":
            return self.collection.max_marginal_relevance_search(
                questions, kk, opts.get("fetch_k", DEFAULT_FETCH_K), opts.get("lambda_mult", DEFAULT_LAMBDA), filt)
        # Every question gets the same first kk matches.
        return questions.select("query_id").crossJoin(self.collection.filter_search(filt, kk)).select(
            "query_id", "rank", "id", "text", "metadata")
