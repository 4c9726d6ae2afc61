"""What each document filter removes, alone and together with the others, in every order."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

FILTERS = "ABCDE"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
MARKS = b"#$%&*|"
COUNTS = ["rows", "good", "toxic"]
AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def failed_filters(text: str) -> int:
    """Filters that a text fails by itself, as bits: too short, repetitive, shouting, marked up."""
    octets = text.encode()
    words = octets.split()
    return ((len(words) < 200) | (2 * len(set(words)) < len(words)) << 1
            | (100 * (len(octets) - len(octets.translate(None, UPPER))) > 2 * len(text)) << 2
            | (len(octets.translate(None, MARKS)) < len(octets)) << 3)


@F.pandas_udf(IntegerType())
def _failed(texts: pd.Series) -> pd.Series:
    return texts.map(failed_filters).astype("int32")


def survivors(masks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """What is left of ``counts`` under each set of active filters; ``masks`` are the filters that a cell fails.

    The sets are visited in Gray-code order, so that one filter is switched at a time: a cell counts the active
    filters that it fails, and joins or leaves the survivors when that number reaches or leaves zero.
    """
    states = np.zeros((1 << len(FILTERS), counts.shape[1]), np.int64)
    failing, left, active = np.zeros(len(masks), np.int64), counts.sum(axis=0), 0
    states[0] = left
    for step in range(1, len(states)):
        bit = (step & -step).bit_length() - 1
        active ^= 1 << bit
        hit = (masks >> bit & 1).astype(bool)
        if active >> bit & 1:
            left = left - counts[hit & (failing == 0)].sum(axis=0)
            failing += hit
        else:
            failing -= hit
            left = left + counts[hit & (failing == 0)].sum(axis=0)
        states[active] = left
    return states


def audit_cells(part: str, masks: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """Every step of every order of the filters, as differences between two sets of active filters."""
    states = survivors(masks, counts)
    fails = [int(counts[masks >> f & 1 == 1, 0].sum()) for f in range(len(FILTERS))]
    unique = [int(counts[masks == 1 << f, 0].sum()) for f in range(len(FILTERS))]
    rows = []
    for order in permutations(range(len(FILTERS))):
        active = 0
        for step, f in enumerate(order, 1):
            before, active = states[active], active | 1 << f
            gone = before - states[active]
            rows.append((part, "".join(FILTERS[i] for i in order), step, f, states[active][0], gone[0], fails[f] - gone[0], unique[f],
                         gone[1], gone[2]))
    out = pd.DataFrame(rows, columns=["part", "filter_order", "step", "f", "kept", "removed", "redundant", "unique_fails", "good_lost",
                                      "toxic_lost"])
    return out.assign(shapley=out.groupby("f")["removed"].transform("sum")).drop(columns="f")


def filter_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, rows, good, toxic``: documents of each source by the set of filters that they fail.

    Equal texts fail the first four filters alike, so the last one, copies, needs no join: per text the rows with the
    smallest doc_id pass, and all others fail.  Rows are counted before texts meet, so a text that is a third of the
    table is a few rows per task.
    """
    good, toxic = (F.max(F.coalesce(F.col(c) == 1, F.lit(False))).cast("int") for c in ("quality", "toxic"))
    labels = labels.groupBy("doc_id").agg(good.alias("good"), toxic.alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), _failed(text).alias("mask"),
                            F.unhex(F.sha2(text, 256)).alias("text_key"))
    cell = ["part", "mask", "good", "toxic"]
    rows = rows.join(labels, "doc_id", "left").fillna(0, ["good", "toxic"]).groupBy("text_key", "doc_id", *cell).agg(F.count("*").alias("rows"))
    named = rows.where("doc_id is not null").groupBy("text_key", "doc_id").agg(F.collect_list(F.struct(*cell, "rows")).alias("cells"))
    first = named.groupBy("text_key").agg(F.min_by("cells", "doc_id").alias("cells")).select(F.inline("cells"))
    first = first.unionByName(rows.where("doc_id is null").select(*cell, "rows"))
    # All rows are counted as copies; the first of their kind then move from there to the cell without that failure.
    copy = 1 << FILTERS.index("E")
    counted = _cells(rows, F.col("mask") + copy, 1).union(_cells(first, F.col("mask") + copy, -1)).union(_cells(first, F.col("mask"), 1))
    return counted.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS])


def _cells(rows: DataFrame, mask: Column, sign: int) -> DataFrame:
    n = F.col("rows") * sign
    return rows.groupBy("part", mask.alias("mask")).agg(
        F.sum(n).alias("rows"), F.sum(n * F.col("good")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic"))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """How five quality filters work together, per source and for every order in which they can be applied.

    A document fails A with under 200 words, B if fewer than half of its words are different, C if over 2% of its
    characters are A-Z, D if it holds one of ``#$%&*|``, and E if a smaller doc_id has the same text.  Words are what
    ASCII white space parts.  ``documents`` has ``doc_id, text, source``, ``labels`` has ``doc_id, quality, toxic``; other
    columns are ignored.

    Returns a row per source, order and step: documents ``kept`` after the step and ``removed`` by it; ``redundant`` ones,
    which an earlier filter had removed; ``unique_fails``, which no other filter would remove; good and toxic documents
    lost; and ``shapley``, what the filter removes over all orders.  A null text is empty, and a null source is ''.
    Rows without a doc_id are nobody's copy, repeated rows share the fate of the first, repeated labels count if one of
    them does, and an empty table gives no rows.
    """
    def audit(cells: pd.DataFrame) -> pd.DataFrame:  # at most one row per set of filters
        return audit_cells(cells["part"].iat[0], cells["mask"].to_numpy(), cells[COUNTS].to_numpy())

    return filter_cells(documents, labels).groupBy("part").applyInPandas(audit, AUDIT)
