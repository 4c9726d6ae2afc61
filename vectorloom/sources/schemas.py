"""Declared schemas of the input tables.

Reading with a declared schema (instead of trusting whatever the files say)
fixes column types for every later stage and fails fast on drift.
"""

from pyspark.sql import types as T

COLLECTIONS = T.StructType([
    T.StructField("collection", T.StringType()),
    T.StructField("dim", T.IntegerType()),
    T.StructField("metric", T.StringType()),
    T.StructField("drop_old", T.BooleanType()),
    T.StructField("index_params", T.StringType()),
    T.StructField("search_params", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

RETRIEVER_CONFIGS = T.StructType([
    T.StructField("retriever_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("search_type", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("search_kwargs", T.StringType()),
])

DOC_FEED = T.StructType([
    T.StructField("batch_no", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("collection", T.StringType()),
    T.StructField("doc_key", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("received_at", T.TimestampType()),
])

DELETE_REQUESTS = T.StructType([
    T.StructField("req_id", T.LongType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("collection", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("doc_keys", T.ArrayType(T.StringType())),
    T.StructField("filter", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

QUERY_TEXTS = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("collection", T.StringType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("retriever_id", T.LongType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("options", T.StringType()),
    T.StructField("asked_at", T.TimestampType()),
])

QUERY_VECTORS = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("collection", T.StringType()),
    T.StructField("query_vector", T.ArrayType(T.FloatType())),
    T.StructField("k", T.IntegerType()),
    T.StructField("asked_at", T.TimestampType()),
])

ID_LOOKUPS = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("collection", T.StringType()),
    T.StructField("doc_key", T.StringType()),
])

# One stored record of a collection.  (batch_no, pos) is the request that
# wrote it and doubles as insertion order.
SNAPSHOT_FILES = T.StructType([
    T.StructField("collection", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

RECORD = T.StructType([
    T.StructField("collection", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("batch_no", T.LongType()),
    T.StructField("pos", T.LongType()),
])

RECORD_COLUMNS = [f.name for f in RECORD.fields]

TABLES = {
    "snapshot_files": SNAPSHOT_FILES,
    "collections": COLLECTIONS,
    "retriever_configs": RETRIEVER_CONFIGS,
    "doc_feed": DOC_FEED,
    "delete_requests": DELETE_REQUESTS,
    "query_texts": QUERY_TEXTS,
    "query_vectors": QUERY_VECTORS,
    "id_lookups": ID_LOOKUPS,
}
