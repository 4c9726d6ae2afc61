"""Metadata as JSON objects: validity, typed canonical values and exact-match filters.

A filter is a JSON object.  A record matches when, for every filter key, its
metadata has that top-level key (a key such as ``author.name`` is one key,
not a path) with an equal JSON value.  Equality is type-aware: strings equal
exactly, numbers by value (``1`` equals ``1.0``), booleans by value, arrays
and objects as JSON; a string never equals a number, so ``1`` does not match
``"1"``.  A JSON ``null`` filter value matches a missing key or a null value.

Values are compared through a *canonical string*: a one-letter type tag plus
the value (numbers as doubles).  Canonical strings of records and of filters
are both computed by Spark, so the two sides always agree.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.session import BROADCAST_MAX_ROWS

MAP_VARIANT = "map<string,variant>"
MAP_STRING = "map<string,string>"

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parse_object(col: Column) -> Column:
    """JSON text -> map<string, variant>; null when the text is null or not an object."""
    return F.when(is_json_object(col), F.from_json(col, MAP_VARIANT))


def is_json_object(col: Column) -> Column:
    """True when the text is a well-formed JSON object (null input gives null).

    The parser ignores what follows the first value, so the text must also parse as an element
    of a list and as a value of an object: no other text completes both.
    """
    kind = lambda text, name: F.startswith(F.schema_of_variant(F.try_parse_json(text)), F.lit(name))
    listed, held = F.concat(F.lit("["), col, F.lit("]")), F.concat(F.lit('{"v":'), col, F.lit("}"))
    return F.when(col.isNotNull(), F.coalesce(
        kind(col, "OBJECT") & kind(listed, "ARRAY") & kind(held, "OBJECT"), F.lit(False)))


def canonical_value(v: Column) -> Column:
    """Type-tagged canonical string of one JSON value; null for JSON null or a missing value."""
    t = F.schema_of_variant(v)
    as_double = F.try_variant_get(v, "$", "double") + F.lit(0.0)  # folds -0.0 into 0.0
    # Whole numbers are compared as such: doubles can't tell large ones apart.
    whole = F.when(t.rlike("^(TINYINT|SMALLINT|INT|BIGINT)"), F.try_variant_get(v, "$", "bigint")).when(
        (as_double == F.floor(as_double)) & (F.abs(as_double) < 9.2e18), as_double.cast("bigint"))
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(t == "STRING", F.concat(F.lit("s:"), F.try_variant_get(v, "$", "string")))
        .when(t == "BOOLEAN", F.concat(F.lit("b:"), F.to_json(v)))
        .when(t.rlike(_NUMERIC_TYPES), F.concat(F.lit("n:"), F.coalesce(whole.cast("string"), as_double.cast("string"))))
        .otherwise(F.concat(F.lit("j:"), F.to_json(v)))
    )


def json_type(v: Column, raw_text: Column) -> Column:
    """JSON type name of a value: string, integer, number, boolean, null, array or object.

    ``raw_text`` is the value's token text (from a map<string,string> parse); a
    number is an 'integer' when that text has no '.', 'e' or 'E'.
    """
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.rlike(_NUMERIC_TYPES),
              F.when(raw_text.rlike("[.eE]"), F.lit("number")).otherwise(F.lit("integer")))
        .when(F.startswith(t, F.lit("ARRAY")), F.lit("array"))
        .otherwise(F.lit("object"))
    )


def canonical_json(col: Column) -> Column:
    """Canonical JSON text of an object (keys sorted), used to group equal filters."""
    return F.to_json(F.try_parse_json(col))


def parse_filter(filter_spec) -> dict:
    """Accept a dict or JSON text; return the filter as a dict, rejecting anything else."""
    if isinstance(filter_spec, str):
        filter_spec = json.loads(filter_spec)
    if not isinstance(filter_spec, dict):
        raise ValueError("a metadata filter must be a JSON object")
    return filter_spec


def filter_predicate(meta: Column, filter_spec) -> Column:
    """Boolean column: does the metadata map ``meta`` match one fixed filter?

    ``{}`` matches every record.  The filter's canonical values are computed
    by the same Spark expressions as the records' and fold into literals.
    """
    spec = parse_filter(filter_spec)
    fmap = F.from_json(F.lit(json.dumps(spec)), MAP_VARIANT)
    pred = F.lit(True)
    for key, value in spec.items():
        got = meta[key] if not isinstance(meta, str) else F.col(meta)[key]
        if value is None:
            term = got.isNull() | F.is_variant_null(got)
        else:
            term = F.coalesce(canonical_value(got) == canonical_value(fmap[key]), F.lit(False))
        pred = pred & term
    return pred


def with_terms(records: DataFrame) -> DataFrame:
    """Add ``terms``, the parsed metadata, so that filters that come later needn't parse it again."""
    pair = lambda entry: F.struct(entry["key"].alias("key"), canonical_value(entry["value"]).alias("canon"))
    return records.withColumn("terms", F.transform(F.map_entries(parse_object(F.col("metadata"))), pair))


def match_filters(records: DataFrame, filters: DataFrame, carry: list[str] = ()) -> DataFrame:
    """All (filter, record) matches of many filters at once, without a cross product.

    records: ``collection, id, metadata`` or ``terms`` (+ ``carry`` columns), unique on (collection, id).
    filters: ``fid, collection, filter`` where ``filter`` is a valid JSON object.
    Returns ``fid, collection, id`` (+ carry) for every match.

    Records meet a filter by one of the values that it asks for; whether they have the others, and none under
    keys where it wants none, is then seen in the record itself.  So nothing is grouped, and with few filters
    no record is shuffled.  Filters made only of null terms (or ``{}``) meet all records of their collection,
    which is bounded by the number of such distinct filters.  Only filters are ever broadcast.
    """
    few = filters.count() <= BROADCAST_MAX_ROWS
    hint = F.broadcast if few else (lambda df: df)
    pairs = filters.select(
        "fid", "collection", F.explode_outer(F.from_json(F.col("filter"), MAP_VARIANT)).alias("key", "value")
    ).select("fid", "collection", "key", canonical_value(F.col("value")).alias("canon"))
    # Canonical strings are never empty, so this term is no record's own.
    any_record = F.struct(F.lit("").alias("key"), F.lit("").alias("canon"))
    wanted = pairs.groupBy("fid", "collection").agg(
        F.collect_set(F.when(F.col("canon").isNotNull(), F.struct("key", "canon"))).alias("wanted"),
        F.collect_set(F.when(F.col("canon").isNull(), F.col("key"))).alias("unwanted"),
    ).withColumn("term", F.coalesce(F.array_max("wanted"), any_record)).select(
        "fid", "collection", "wanted", "unwanted", F.col("term.key").alias("key"), F.col("term.canon").alias("canon"))
    parsed = records if "terms" in records.columns else with_terms(records)
    own = F.filter(F.coalesce("terms", F.array().cast("array<struct<key:string,canon:string>>")), lambda term: term["canon"].isNotNull())
    row = ["collection", "id", *carry]
    met = parsed.select(*row, own.alias("terms")).select(
        *row, "terms", F.inline(F.concat("terms", F.array(any_record)))).join(hint(wanted), ["collection", "key", "canon"])
    keys = F.transform("terms", lambda term: term["key"])
    return met.where((F.size(F.array_except("wanted", "terms")) == 0) & ~F.arrays_overlap("unwanted", keys)).select("fid", *row)
