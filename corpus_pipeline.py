"""From raw documents to token counts: filter, clean, deduplicate, mix and tokenise a corpus.

Each stage takes the session, the documents that the stage before it kept, and the folder of the tables, and
returns the documents it keeps, with the same columns; the last returns a row of token digests per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.llm import jobs, line_dedup, quality, simhash
from vectorloom.session import materialize, ship_package


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality network rejects."""
    net = jobs.quality_model(spark, sf_dir)
    scored = docs.select(F.struct("*").alias("row"), quality.quality_score(net, "text").alias("score"))
    return scored.where(F.col("score") >= jobs.KEEP_FROM).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has, and documents of which nothing is left."""
    cleaned = line_dedup.deduplicate_lines(docs)
    cleaned = cleaned.where((F.size("removed_lines") == 0) | (F.trim("text") != "")).drop("removed_lines")
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: that with the smallest doc_id, rows without one last."""
    # Rows may repeat a doc_id, or a whole row, so each gets a key of its own, written once.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_key"),
                   F.monotonically_increasing_id().alias("number"))
    rows = materialize(docs.select(F.struct("*").alias("row"), key.alias("key")), "corpus-keys")
    groups = simhash.near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text")).where("doc_id = component_id")
    return rows.join(groups.select("doc_id.number"), F.col("key.number") == F.col("number"), "left_semi").select("row.*")


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use every document as often as the mixture of languages asks for, at least once."""
    copies = jobs.language_rates(docs).where("copies > 1").select(F.col("doc_id").alias("id"), "text_key", "copies").distinct()
    rows = docs.select(F.struct("*").alias("row")).join(
        copies, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("row.text") == F.col("text_key")), "left")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1))))).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode what is left."""
    return jobs.encoded_digests(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("passages", drop_repeated_passages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixture", mix_languages),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each on the written result of the one before."""
    ship_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
