"""Jobs over a folder of tables: each takes the session and the folder and returns the full result.

The tables are ``documents`` (``doc_id, text, lang, source``), ``labels`` (``doc_id, quality``),
``pages`` (``page_id, url, html``) and ``embeddings`` (``vec_id, embedding``), as Parquet.
Tokenizer files are read from ``tokenizers``, a folder that defaults to the variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.llm import (bpe, filter_audit, line_dedup, mixing, neighbour_partitions, periodic_runs, quality, repeated_bytes, segment_search,
                            sharding, simhash, token_files, warc)
from vectorloom.session import materialize, new_run_dir, ship_package

# Share of the tokens that each language is to have in the training mixture.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}
KEEP_FROM = 0.3  # the least quality score of a document worth keeping


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def held_out(doc_id: str = "doc_id"):
    """One document in five is never trained on."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_model(spark: SparkSession, data_dir: str) -> quality.ByteNet:
    labels = _table(spark, data_dir, "labels").where(~held_out())
    return quality.fit_quality(_table(spark, data_dir, "documents"), labels)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document: ``doc_id, held_out, score, predicted``."""
    net = quality_model(spark, data_dir)
    scored = _table(spark, data_dir, "documents").select("doc_id", held_out().alias("held_out"), quality.quality_score(net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back, and list each page's capture."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    captures = warc.page_captures(materialize(warc.read_records(spark, path, with_payload=False), "archive-records"))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", F.col("refers_to_page").alias("refers_to"),
                           "target_uri", "requests", "metadata")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document is in: ``doc_id, fingerprint, component_id``."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that earlier documents have, and the lines removed."""
    return line_dedup.deduplicate_lines(_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")


def language_rates(documents: DataFrame) -> DataFrame:
    """Rates of at least 1, so that every document is used and short languages repeat.

    The languages' own documents teach the classifier, which then also places rows without one.
    """
    model = mixing.fit_domains(documents.select("text", F.col("lang").alias("domain")))
    rates = mixing.document_rates(documents, model, LANGUAGE_WEIGHTS, least=1.0)
    return rates.withColumn("copies", mixing.whole_copies("rate")).withColumn(
        "expected", F.map_from_arrays(F.array(*map(F.lit, model.domains)).cast("array<string>"), "expected"))


def mix_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document for the target mixture: ``doc_id, tokens, expected, rate, copies``."""
    return language_rates(_table(spark, data_dir, "documents")).drop("text_key")


def encode_and_decode(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of every document, encoded by byte-level BPE and decoded again."""
    return encoded_digests(_table(spark, data_dir, "documents"), tokenizers)


def encoded_digests(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    trip = bpe.bpe_round_trip(_tokenizer("byte_bpe_50k.json", tokenizers))
    return documents.select("doc_id", trip.alias("trip")).select("doc_id", "trip.*")


def write_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids to compressed files and list each document's place in them."""
    text = _tokenizer("word_bpe_49k.json", tokenizers)
    return token_files.token_table(_table(spark, data_dir, "documents"), text, 2, new_run_dir(spark, "token-files"))


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five near neighbours, by cosine, of every fiftieth vector: ``query_id, rank, vec_id, score``."""
    return neighbour_partitions.nearest_by_cosine(_table(spark, data_dir, "embeddings"))


def find_largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty largest whole-number inner products of every twentieth vector: ``query_id, rank, vec_id, score``."""
    return segment_search.top_products(_table(spark, data_dir, "embeddings"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of all documents with the same mixture of sources and equal row counts."""
    return sharding.stratified_shards(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def collapse_repetitions(documents: DataFrame) -> DataFrame:
    """Each document's longest run of repeated words, and digests of all runs and of the text without repetitions."""
    found = periodic_runs.collapse_runs(documents)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    start, period, length = -F.col("longest.start"), -F.col("longest.period"), F.col("longest.length")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(F.lit(1000) * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove per source, in every order, and what they cost in good documents."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that stand anywhere else in the corpus."""
    return repeated_bytes.remove_repeated_bytes(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
