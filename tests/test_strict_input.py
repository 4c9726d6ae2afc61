"""Malformed JSON, large whole numbers and ids that don't fit their texts."""

import pytest
from pyspark.sql import functions as F

from vectorloom.collection import Collection
from vectorloom.functions.embedder import HashingEmbedder
from vectorloom.functions.metadata import canonical_value, is_json_object
from vectorloom.session import new_run_dir


def test_text_after_an_object_makes_it_malformed(spark):
    # Made up for the test: every text but the first three is damaged on purpose.
    texts = ['{"s":"faq"}', " {} ", '{"a":{"b":[1]}}', '{"s":"faq"}, "t":"x"}', '{"s":1} x', '{"s":1}]', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1]", "", "{"]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t string").select("t", is_json_object(F.col("t")).alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == {t: i < 3 for i, t in enumerate(texts)} | {None: None}


def test_numbers_are_equal_by_value(spark):
    texts = ["1", "1.0", "1e0", "9007199254740992", "9007199254740993", "-0.0", "0", "0.5", '"1"']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", canonical_value(F.parse_json("t")).alias("v"))
    v = {r.t: r.v for r in rows.collect()}
    assert v["1"] == v["1.0"] == v["1e0"] != v['"1"'] and v["-0.0"] == v["0"] != v["0.5"]
    assert v["9007199254740992"] != v["9007199254740993"]


def test_ids_must_match_texts_one_to_one(spark):
    collection = Collection(spark, new_run_dir(spark, "strict"), "kb", HashingEmbedder)
    ids = spark.createDataFrame([(0, "a"), (1, "b")], "pos long, id string")
    with pytest.raises(ValueError, match="pos"):
        collection.add_texts(spark.createDataFrame([("x",), ("y",)], "text string"), ids)
    with pytest.raises(ValueError, match="exactly once"):
        collection.add_texts(spark.createDataFrame([("x", 0), ("y", 2)], "text string, pos long"), ids)
    collection.add_texts(spark.createDataFrame([("x", 0), ("y", 1)], "text string, pos long"), ids)
    assert {r.id: r.text for r in collection.records().collect()} == {"a": "x", "b": "y"}
    with pytest.raises(ValueError):
        collection.as_retriever("similarity").invoke(spark.createDataFrame([(1, "x")], "query_id long, query_text string"), fetchk=3)
