"""A named collection of documents on the snapshot store, with an embedder.

``Collection`` is the programmatic face of the store: it takes and returns
DataFrames.  Texts and documents are embedded by the collection's embedder in
Arrow batches; every write (add, upsert, delete, truncate) commits one new
complete snapshot; searches take a table of questions and return a table of
hits.  Written batches are materialised once below the shared folder before
they are merged, so generated ids and embeddings are computed exactly once and
the ids returned are the ids stored.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.functions.embedder import HashingEmbedder, embed_column
from vectorloom.functions.metadata import is_json_object, parse_filter
from vectorloom.operators import lookup
from vectorloom.operators.ann import CellIndex
from vectorloom.operators.ingest import latest_versions
from vectorloom.operators.knn import nearest
from vectorloom.operators.mmr import DEFAULT_FETCH_K, DEFAULT_LAMBDA, mmr
from vectorloom.operators.search import (
    DEFAULT_K, HIT_COLUMNS, SCORED_COLUMNS, attach_documents, record_vectors, where_metadata,
)
from vectorloom.functions.vectors import has_non_finite, relevance_score
from vectorloom.session import materialize, ship_package
from vectorloom.sources.schemas import RECORD_COLUMNS
from vectorloom.sources.store import CollectionStore, check_name

METRICS = ("l2", "l2_squared")


class Collection:
    def __init__(self, spark: SparkSession, root: str, name: str = "DefaultCollection",
                 embedder: Callable[[], object] = HashingEmbedder, metric: str = "l2", drop_old: bool = False,
                 index_params: dict | None = None, search_params: dict | None = None):
        check_name(name)
        if metric not in METRICS:
            raise ValueError(f"metric must be one of {METRICS}")
        ef = (search_params or {}).get("ef_search")
        if ef is not None and (not isinstance(ef, int) or isinstance(ef, bool) or ef <= 0):
            raise ValueError("ef_search must be a positive integer")
        ship_package(spark)
        self.spark = spark
        self.name = name
        self.embedder = embedder
        self.metric = metric
        self.index_params = dict(index_params or {})
        self.search_params = dict(search_params or {})
        self._index = None
        self.store = CollectionStore(spark, root)
        if drop_old:
            self.store.write(self.store.empty(), [name], allow_recreate=True)
        elif self.store.is_dropped(name):
            self.store.reopen(name)

    # -- construction --------------------------------------------------------
    @classmethod
    def from_texts(cls, spark: SparkSession, texts: DataFrame, root: str, name: str = "DefaultCollection",
                   embedder: Callable[[], object] = HashingEmbedder, **kw) -> "Collection":
        """Open (or create) the collection and add ``texts`` (see ``add_texts``)."""
        coll = cls(spark, root, name, embedder, **kw)
        coll.add_texts(texts)
        return coll

    @classmethod
    def from_documents(cls, spark: SparkSession, documents: DataFrame, root: str, name: str = "DefaultCollection",
                       embedder: Callable[[], object] = HashingEmbedder, **kw) -> "Collection":
        """Open (or create) the collection and add ``documents`` (see ``add_documents``)."""
        coll = cls(spark, root, name, embedder, **kw)
        coll.add_documents(documents)
        return coll

    # -- reads -------------------------------------------------------------------
    def records(self) -> DataFrame:
        return self.store.open(self.name)

    def _next_batch(self) -> int:
        last = self.records().agg(F.max("batch_no")).first()[0]
        return 0 if last is None else last + 1

    # -- writes ------------------------------------------------------------------
    def add_texts(self, texts: DataFrame, ids: DataFrame | None = None) -> DataFrame:
        """Embed and upsert ``texts`` (``text`` plus optional ``metadata``, ``id``, ``pos``).

        ``ids`` (``pos, id``) beats an ``id`` column; it needs texts with a ``pos`` and one row for each of them.  Missing ids get fresh
        UUIDs (equal texts get distinct ids).  Metadata must be JSON objects;
        null becomes ``{}``.  Within the batch the highest ``pos`` of an id
        wins.  Returns ``pos, id`` of the written batch.
        """
        cols = texts.columns
        if "text" not in cols:
            raise ValueError("texts need a 'text' column")
        batch = texts.select(
            F.col("text"),
            (F.col("metadata") if "metadata" in cols else F.lit(None).cast("string")).alias("metadata"),
            (F.col("id") if "id" in cols else F.lit(None).cast("string")).alias("given_id"),
            (F.col("pos") if "pos" in cols else F.lit(0)).cast("long").alias("pos"),
        )
        if ids is not None:
            if "pos" not in cols:
                raise ValueError("ids can only be matched to texts with a 'pos' column")
            here, given = (df.groupBy(F.col("pos").cast("long").alias("pos")).count() for df in (texts, ids))
            if here.join(given.withColumnRenamed("count", "given"), "pos", "full_outer").where(
                    ~(F.col("count").eqNullSafe(F.lit(1)) & F.col("given").eqNullSafe(F.lit(1)))).limit(1).count():
                raise ValueError("ids must name each text's pos exactly once")
            batch = batch.join(ids.select(F.col("pos").cast("long"), F.col("id").alias("call_id")), "pos", "left")
            batch = batch.withColumn("given_id", F.coalesce("call_id", "given_id")).drop("call_id")
        bad = batch.where(F.col("text").isNull() | (F.col("metadata").isNotNull()
                                                     & ~F.coalesce(is_json_object(F.col("metadata")), F.lit(False))))
        if bad.limit(1).count():
            raise ValueError("texts must not be null and metadata must be JSON objects")
        written = materialize(
            batch.select(
                F.lit(self.name).alias("collection"),
                F.coalesce(F.col("given_id"), F.expr("uuid()")).alias("id"),
                "text",
                F.coalesce(F.col("metadata"), F.lit("{}")).alias("metadata"),
                embed_column(F.col("text"), self.embedder).alias("embedding"),
                F.lit(self._next_batch()).cast("long").alias("batch_no"),
                "pos",
            ),
            "collection-batch",
        )
        self.upsert(written)
        return written.select("pos", "id")

    def add_documents(self, documents: DataFrame, ids: DataFrame | None = None) -> DataFrame:
        """``add_texts`` for documents (``id``, ``text``, ``metadata`` columns); ``ids`` beats ``id``."""
        return self.add_texts(documents, ids)

    def upsert(self, records: DataFrame) -> None:
        """Insert or replace whole records by id; the newest (batch_no, pos) wins.

        Every vector must be finite and as long as those already stored, and no id may come twice at one place.
        """
        if records.groupBy("id", "batch_no", "pos").count().where("count > 1").limit(1).count():
            raise ValueError("two records have the same id and the same pos; give them different positions")
        vec, length = F.col("embedding"), F.size("embedding")
        new = records.agg(F.min(length).alias("shortest"), F.max(length).alias("longest"),
                          F.bool_or(vec.isNull() | (length == 0) | has_non_finite(vec)).alias("bad")).first()
        stored = self.records().select(length.alias("n")).first()
        if new["bad"] or new["shortest"] != new["longest"]:
            raise ValueError("vectors must be finite numbers and all of one length")
        if stored is not None and new["longest"] is not None and new["longest"] != stored["n"]:
            raise ValueError(f"vectors must have {stored['n']} numbers like those stored, not {new['longest']}")
        merged = latest_versions(self.records().unionByName(records.select(*RECORD_COLUMNS)))
        self.store.write(merged.select(*RECORD_COLUMNS), [self.name])

    def delete(self, ids: DataFrame | list[str] | None = None, filter_spec=None) -> bool:
        """Delete by ids (unknown ids are ignored) or by a non-empty metadata filter."""
        if ids is not None and filter_spec is not None:
            raise ValueError("pass ids or a filter, not both")
        if ids is None and filter_spec is None:
            raise ValueError("pass ids or a filter; use delete_all() to empty the collection")
        current = self.records()
        if ids is not None:
            if isinstance(ids, list):
                if not ids:
                    return True
                ids = self.spark.createDataFrame([(i,) for i in ids], "id string")
            kept = current.join(ids.select("id").distinct(), "id", "left_anti")
        else:
            spec = parse_filter(filter_spec)
            if not spec:
                raise ValueError("an empty filter would delete everything; use delete_all()")
            matching = where_metadata(current, spec).select("id")
            kept = current.join(matching, "id", "left_anti")
        self.store.write(kept.select(*RECORD_COLUMNS), [self.name])
        return True

    def delete_all(self) -> bool:
        """Empty the collection; it stays usable."""
        self.store.truncate(self.name)
        return True

    def drop(self) -> None:
        """Drop the collection; reads are empty and writes fail until it is opened again."""
        self.store.drop(self.name)

    # -- lookups -------------------------------------------------------------------
    def get_by_ids(self, ids: DataFrame | list[str]) -> DataFrame:
        """``id, text, metadata`` of the stored ids among ``ids``; unknown ids are skipped."""
        if isinstance(ids, list):
            ids = self.spark.createDataFrame([(i,) for i in ids], "id string")
        return self.records().join(ids.select("id").distinct(), "id", "left_semi").select("id", "text", "metadata")

    def get_vectors(self, ids: DataFrame) -> DataFrame:
        """Stored vectors in request order (``pos, id`` input), unknown ids skipped."""
        calls = ids.select(F.lit(0).cast("long").alias("lookup_id"), "pos", F.lit(self.name).alias("collection"),
                           F.col("id").alias("doc_key"))
        return lookup.get_vectors(calls, self.records()).drop("lookup_id")

    def filter_search(self, filter_spec, k: int = DEFAULT_K) -> DataFrame:
        """First k records matching an exact-match filter, in insertion order."""
        if k <= 0:
            return self.spark.createDataFrame([], "rank int, id string, text string, metadata string")
        first = where_metadata(self.records(), filter_spec).orderBy("batch_no", "pos", "id").limit(k)
        from pyspark.sql import Window

        return first.select(F.row_number().over(Window.orderBy("batch_no", "pos", "id")).cast("int").alias("rank"),
                            "id", "text", "metadata")

    # -- search --------------------------------------------------------------------
    def _questions(self, questions: DataFrame, k: int) -> DataFrame:
        cols = questions.columns
        if "query_vector" in cols:
            vec = F.col("query_vector")
        elif "query_text" in cols:
            vec = embed_column(F.col("query_text"), self.embedder, query_side=True)
        else:
            raise ValueError("questions need a 'query_text' or 'query_vector' column")
        out = questions.select(
            "query_id", F.lit(self.name).alias("collection"), F.lit(self.name).alias("grp"), vec.alias("qvec"),
            (F.coalesce(F.col("k"), F.lit(k)) if "k" in cols else F.lit(k)).cast("int").alias("k"),
            F.lit(self.metric).alias("metric"),
        )
        return materialize(out, "collection-questions") if "query_text" in cols else out

    def _candidates(self, filter_spec) -> tuple[DataFrame, DataFrame]:
        records = self.records()
        pool = records if filter_spec is None else where_metadata(records, filter_spec)
        return records, record_vectors(pool).drop("collection")

    def similarity_search(self, questions: DataFrame, k: int = DEFAULT_K, filter_spec=None,
                          with_score: bool = False) -> DataFrame:
        """k nearest records per question (``query_id`` + ``query_text`` or ``query_vector``)."""
        records, vectors = self._candidates(filter_spec)
        hits = attach_documents(nearest(self._questions(questions, k), vectors), records)
        if with_score:
            return hits.withColumn("score", relevance_score(F.col("distance"))).select(*SCORED_COLUMNS)
        return hits.select(*HIT_COLUMNS)

    def similarity_search_with_score(self, questions: DataFrame, k: int = DEFAULT_K, filter_spec=None) -> DataFrame:
        return self.similarity_search(questions, k, filter_spec, with_score=True)

    def max_marginal_relevance_search(self, questions: DataFrame, k: int = DEFAULT_K,
                                      fetch_k: int = DEFAULT_FETCH_K, lambda_mult: float = DEFAULT_LAMBDA,
                                      filter_spec=None) -> DataFrame:
        """k diverse picks per question from its fetch_k nearest records."""
        if not 0.0 <= lambda_mult <= 1.0:
            raise ValueError("lambda_mult must lie in [0, 1]")
        records, vectors = self._candidates(filter_spec)
        q = self._questions(questions, k).withColumn("fetch_k", F.lit(fetch_k)).withColumn(
            "lambda_mult", F.lit(float(lambda_mult)))
        return attach_documents(mmr(q, vectors), records).select(*HIT_COLUMNS)

    # -- cell index --------------------------------------------------------------
    def build_index(self) -> CellIndex:
        """Train the cell index over the current records (``index_params['cells']`` cells) and write it beside them."""
        settings = self.spark.createDataFrame(
            [(self.name, json.dumps(self.index_params))], "collection string, index_params string")
        self._index = CellIndex.train(self.records(), settings, self.store.new_index_path(self.name))
        return self._index

    def index(self) -> CellIndex:
        """The cell index of the current records.

        It is the one written beside them, by whatever session; after a write, the records get
        their places among the cells known before; else it is trained.
        """
        written = self.store.index_path(self.name)
        if written is None:
            older = self._index or self._opened(self.store.index_path(self.name, newest_only=False))
            if older is None or not older.centroids:
                return self.build_index()
            self._index = CellIndex.build(self.records(), older.centroids, self.store.new_index_path(self.name))
        elif self._index is None or self._index.path != written:
            self._index = self._opened(written)
        return self._index

    def _opened(self, path: str | None) -> CellIndex | None:
        return None if path is None else CellIndex(self.spark, path)

    def approximate_search(self, questions: DataFrame, k: int = DEFAULT_K, ef_search: int | None = None,
                           with_score: bool = False, filter_spec=None) -> DataFrame:
        """Budgeted search through the cell index (built on first use, kept up with writes).

        Budget: ``ef_search`` of the call, else of ``search_params``, else
        max(10, k); never below k.  Distances are exact; a neighbour can be
        missed only when its cell was not probed.
        """
        if self.store.snapshot_path(self.name) is None:  # nothing to index
            return self.similarity_search(questions, k, filter_spec, with_score)
        ef = ef_search if ef_search is not None else self.search_params.get("ef_search")
        q = self._questions(questions, k)
        budget = F.lit(ef) if ef is not None else F.greatest(F.lit(10), F.col("k"))
        q = q.withColumn("budget", F.greatest(budget, F.col("k")).cast("long"))
        records = self.records()
        vectors = None if filter_spec is None else record_vectors(where_metadata(records, filter_spec))
        hits, _ = self.index().search(q, vectors=vectors)
        hits = attach_documents(hits, records)
        if with_score:
            return hits.withColumn("score", relevance_score(F.col("distance"))).select(*SCORED_COLUMNS)
        return hits.select(*HIT_COLUMNS)

    def as_retriever(self, search_type: str = "similarity", k: int = DEFAULT_K, search_kwargs: dict | None = None):
        from vectorloom.retriever import Retriever

        return Retriever(self, search_type, k, search_kwargs)
