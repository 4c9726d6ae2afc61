"""The jobs over folders of tables and the corpus pipeline, on small tables made up for the test."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vectorloom.llm import jobs, neighbour_partitions, quality, segment_search

GOOD = "the river runs under seven old bridges and past quiet green gardens where people read long books".split()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with good prose, marked-up junk, copies, a shared passage, and rows without text, language or label."""
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice(GOOD) + str(rng.randrange(30)) for _ in range(n))
    shared = prose(70)
    docs = [(i, prose(80), "en" if i % 3 else "de", f"s{i % 2}") for i in range(40)]
    docs += [(i, " | ".join(rng.choice("#$%&*") for _ in range(90)), "en", None) for i in range(40, 80)]
    docs += [(80, docs[1][1], "en", "s1"), (81, f"{prose(60)} {shared} {prose(60)}", "en", "s1"), (82, f"{prose(60)} {shared} {prose(60)}", None, "s1"),
             (83, None, "en", "s0"), (84, "", None, "s0")]
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 40), 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), {d[0]: d[1] for d in docs}, shared


def test_quality_job_holds_a_fifth_out_and_predicts_from_the_threshold(spark, tables):
    found = jobs.score_quality(spark, tables[0]).collect()
    assert sorted(r.doc_id for r in found) == sorted(tables[1])
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == int(r.score >= 0.3) for r in found)
    assert all(r.predicted == int(r.doc_id < 40) for r in found if r.doc_id < 80)


def test_shard_job_follows_the_law_of_equal_counts(spark, tables):
    found = jobs.shard_documents(spark, tables[0]).toPandas()
    assert set(found.law) == {"rows"} and found.grown_shard.isna().all() and np.ptp(found.shard.value_counts()) <= 1


def test_pipeline_keeps_clean_documents_and_drops_copies(spark, tables):
    folder, texts, shared = tables
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = spark.createDataFrame(stage(spark, docs, folder).toPandas().astype(object).where(lambda x: x.notna(), None), docs.schema)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = set(range(40)) | {81, 82}
    assert clean | {80} <= set(kept["quality"]) and not set(range(40, 80)) & set(kept["quality"])
    assert kept["passages"][81] == texts[81] and shared not in kept["passages"][82] and 80 not in kept["passages"]
    assert clean <= set(kept["near_duplicates"])
    mixed = corpus_pipeline.mix_languages(spark, docs, folder)
    assert {r.doc_id for r in mixed.select("doc_id").collect()} == set(kept["near_duplicates"])


def test_mixing_without_known_languages_uses_every_document_once(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet")
    for lang in (F.lit(None).cast("string"), F.lit("xx")):
        with pytest.warns(UserWarning, match="no domain"):
            rates = jobs.language_rates(docs.withColumn("lang", lang)).collect()
        assert len(rates) == len(tables[1]) and {r.copies for r in rates} == {1}


def test_pipeline_of_an_empty_table_is_empty(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_vectors_of_a_rarer_length_find_each_other(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.standard_normal(8).tolist()) for i in range(300)] + [(i, rng.standard_normal(3).tolist()) for i in range(1000, 1040)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    own = {i: np.array(v, "f4").astype(float) for i, v in rows[300:]}
    for search, score in ((neighbour_partitions.nearest_by_cosine, lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)),
                          (segment_search.top_products, lambda a, b: np.floor(64 * a) @ np.floor(64 * b))):
        found = [r.vec_id for r in search(table, k=4).where("query_id = 1000").orderBy("rank").collect()]
        assert found == sorted(set(own) - {1000}, key=lambda i: (-score(own[1000], own[i]), i))[:4]


def test_every_chunk_of_a_long_text_takes_part_in_training():
    texts, labels = [b"a" * 30_000, b"b" * 30_000], np.array([1, 0])
    late = [texts[0][:-40] + b"#" * 40, texts[1]]
    one, other = quality.train(texts, labels, epochs=1), quality.train(late, labels, epochs=1)
    assert any(not np.array_equal(a, b) for a, b in zip(one.params(), other.params()))
