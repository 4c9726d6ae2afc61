"""Removing every long string of bytes that stands anywhere else in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.llm.hashes import byte_grams, joined
from vectorloom.session import materialize

PIECE = 4 << 20  # bytes of a text that are hashed at once
PLACE = ["doc_id", "text_key", "at", "first", "last"]
SPANS = "array<struct<start: long, length: long>>"


class Anchors:
    """Finds, for each string of ``length`` bytes, the place inside it that has the smallest hash: its anchor.

    Equal strings have their anchors at the same offset, so they only need to be looked for among strings that share
    the bytes at the anchor.  Neighbouring strings mostly share their anchor, about one for every 57 bytes.
    """

    def __init__(self, length: int):
        if length < 16:
            raise ValueError("strings must have at least 16 bytes")
        self.length = length
        self.offsets = 1 << (2 * length // 3).bit_length() - 1  # where in a string its anchor can be
        self.size = length - self.offsets + 1

    def find(self, octets: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """``gram, extent, at, first, last`` of all anchors of a text.

        ``gram`` stands for the bytes at the anchor, ``extent`` for all that strings with this anchor can reach; those that
        have it start at ``first`` to ``last``.
        """
        start, strings = 0, len(octets) - self.length + 1
        while start < strings:
            # The last anchor of a piece may have more strings, so the next piece starts with it.
            low, end = max(start - self.offsets, 0), min(start + PIECE, strings)
            grams = byte_grams(octets[low:min(end + self.length + self.offsets, len(octets))], self.size)
            least = (grams & np.uint64(0xFFFFFFFF00000000)) + np.arange(len(grams), dtype=np.uint64)
            reach = 1
            while reach < self.offsets:
                least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
            at = (least[start - low:end - low] & np.uint64(0xFFFFFFFF)).astype(np.int64) + low
            new = np.flatnonzero(np.diff(at, prepend=-1))
            last = np.append(new[1:], len(at)) - 1
            if end < strings:
                new, last, end = new[:-1], last[:-1], start + int(new[-1])
            at = at[new]
            left, right = np.maximum(at - self.offsets + 1, 0), np.minimum(at + self.length, len(octets))
            extent = joined(joined(self._strings(grams, left - low), self._strings(grams, right - self.length - low)),
                            ((at - left) * (2 * self.length) + right - at).astype(np.uint64))
            yield grams[at - low], extent, at, start + new, start + last
            start = end

    def _strings(self, grams: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Hashes of whole strings, put together from those of their parts."""
        out = grams[at]
        for step in [*range(self.size, self.length - self.size, self.size), self.length - self.size]:
            out = joined(out, grams[at + step])
        return out


def _same_text(left: str, right: str) -> Column:
    return F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id")) & (F.col(f"{left}.text_key") == F.col(f"{right}.text_key"))


def _narrowed(parts: DataFrame, keys: list[str], label: str) -> tuple[DataFrame, DataFrame]:
    """The parts whose core stands nowhere else, and one of each kind where equal cores lie in different extents.

    Parts that have both in common with another one are repeated as a whole; of them, only one stays as a partner for others.
    All counts are combined inside map tasks first, so a part that is very common costs no more than others.
    """
    # Where there is one row, the smallest value of each column is that row's.
    cores = parts.groupBy(*keys).agg(F.sum("n").alias("n"), (F.min("extent") != F.max("extent")).alias("differ"),
                                     *[F.min(c).alias(c) for c in PLACE]).where("n = 1 or differ")
    # Each of the two outcomes needs its own columns only.
    cores = materialize(cores.select("differ", *[F.when(F.col("differ"), F.col(c)).alias(c) for c in keys],
                                     *[F.when(~F.col("differ"), F.col(c)).alias(c) for c in PLACE]), f"{label}-cores")
    # Grouped by one value of its own, so that Spark may split the join where a core is very common.
    kinds = parts.join(cores.where("differ").select(*keys), keys).groupBy(F.struct(*keys, "extent").alias("kind")).agg(
        F.sum("n").alias("n"), F.min(F.struct(*PLACE)).alias("place"))
    return cores.where("not differ").select(*PLACE), kinds.select("kind.*", "n", "place.*").drop("extent", "core")


def _cut(slices: DataFrame, length: int, width: int) -> DataFrame:
    """Parts of ``width`` neighbouring strings each; offsets count back from the anchor, so that equal strings meet.

    The core is what all strings of a part have in common, the extent what they cover together.
    """
    low = F.col("part") * width
    high = low + (width - 1)
    left = F.greatest(F.col("before") - high, F.lit(0))
    right = F.least(F.col("before") - low + length, F.octet_length("bytes"))
    offsets = F.sequence(F.expr(f"int((at - last) div {width})"), F.expr(f"int((at - first) div {width})"))
    return slices.withColumn("part", F.explode(offsets)).select(
        "gram", "n", "doc_id", "text_key", "at", F.greatest(F.col("first"), F.col("at") - high).alias("first"),
        F.least(F.col("last"), F.col("at") - low).alias("last"),
        F.xxhash64(F.substring("bytes", F.col("before") - low + 1, F.lit(length - width + 1))).alias("core"),
        F.xxhash64(F.substring("bytes", left + 1, right - left), F.col("before") - left, right).alias("extent"))


def unique_strings(documents: DataFrame, length: int) -> DataFrame:
    """``doc_id, text_key, unique``: where strings of ``length`` bytes start that stand nowhere else, as ``first, last``.

    Anchors are compared first, with all that lies around them.  What is left open, mostly around the ends of a repeated
    passage, is cut into parts of fewer strings, and in the end into single ones.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.hash("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    anchors = Anchors(length)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for i, text in enumerate(batch["text"]):
                for found in anchors.find(text.as_py() or b""):
                    held.append((np.full(len(found[0]), i), *found))
                    size += len(found[0])
                if held and (size > 1 << 17 or i == len(batch) - 1):
                    row, gram, extent, *place = map(np.concatenate, zip(*held))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(gram.view(np.int64)), pa.array(extent.view(np.int64)), pa.array(np.ones(len(row), np.int64)),
                         batch["doc_id"].take(pa.array(row)), batch["text_key"].take(pa.array(row)), *map(pa.array, place)],
                        ["gram", "extent", "n", *PLACE])
                    held, size = [], 0

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["text"]):
                text, kinds = text.as_py(), batch["kinds"][i].as_py()
                for start in range(0, len(kinds), 1 << 15):
                    rows = pa.Table.from_pylist(kinds[start:start + (1 << 15)])
                    at = rows["at"].to_pylist()
                    low = [max(a - anchors.offsets + 1, 0) for a in at]
                    own = pa.array([i] * len(at))
                    yield pa.RecordBatch.from_arrays(
                        [*(rows[c].combine_chunks() for c in ("gram", "n")), batch["doc_id"].take(own), batch["text_key"].take(own),
                         *(rows[c].combine_chunks() for c in ("at", "first", "last")), pa.array([a - b for a, b in zip(at, low)], pa.int64()),
                         pa.array([text[b:a + length] for a, b in zip(at, low)], pa.binary())],
                        ["gram", "n", *PLACE, "before", "bytes"])

    place = f"doc_id {id_type}, text_key int, at long, first long, last long"
    found = materialize(texts.mapInArrow(find, f"gram long, extent long, n long, {place}"), "repeat-anchors")
    alone, kinds = _narrowed(found, ["gram"], "repeat-anchors")
    unique = [alone]
    of_text = kinds.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("gram", "n", "at", "first", "last")).alias("kinds"))
    open_texts = texts.alias("t").join(of_text.alias("k"), _same_text("t", "k")).select("t.*", "kinds")
    around = materialize(open_texts.mapInArrow(slices, f"gram long, n long, {place}, before long, bytes binary"), "repeat-slices")
    parts = around
    for width in (max(anchors.offsets // 8, 1), 1):
        parts = materialize(_cut(parts, length, width), "repeat-parts")
        alone, kinds = _narrowed(parts, ["gram", "core"], "repeat-parts")
        unique.append(alone)
        parts = kinds.alias("k").join(around.alias("a"), _same_text("k", "a") & (F.col("k.at") == F.col("a.at"))).select("k.*", "before", "bytes")
    spans = unique[0].unionByName(unique[1]).unionByName(unique[2])
    return spans.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("unique"))


def repeated_spans(n_bytes: int, unique: list[dict], length: int) -> np.ndarray:
    """``start, end`` of the bytes covered by strings that aren't unique; spans that touch are one."""
    edges = np.zeros(max(n_bytes - length + 1, 0) + 1, np.int64)
    for span in unique:
        edges[span["first"]] += 1
        edges[span["last"] + 1] -= 1
    covered = np.zeros(n_bytes + 1, np.int64)
    repeated = np.flatnonzero(edges.cumsum()[:-1] == 0)
    covered[repeated] += 1
    covered[repeated + length] -= 1
    return np.flatnonzero(np.diff(covered.cumsum() > 0, prepend=False)).reshape(-1, 2)


def remove_repeated_bytes(documents: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id, n_bytes, kept, spans``: every text's UTF-8 bytes without those that a repeated string covers.

    A string of ``length`` bytes is repeated if it also starts anywhere else, in the same text or another one; strings
    may overlap, and all copies go, the first one too.  ``spans`` has the ``start`` and ``length`` of each removed stretch, and
    ``kept`` the other bytes, which may start or end inside a character.

    A null text counts as empty, texts shorter than ``length`` stay whole, a row that repeats another is its copy, an
    empty table gives no rows, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    @F.pandas_udf(f"kept binary, spans {SPANS}")
    def cut(texts: pd.Series, unique: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, unique):
            spans = repeated_spans(len(text), [] if own is None else own, length).tolist()
            ends = [0, *(at for span in spans for at in span), len(text)]
            rows.append((b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2])), [{"start": a, "length": b - a} for a, b in spans]))
        return pd.DataFrame(rows, columns=["kept", "spans"])

    texts = documents.select("doc_id", F.hash("text").alias("text_key"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    joined_texts = texts.alias("t").join(unique_strings(documents, length).alias("u"), _same_text("t", "u"), "left").select("t.*", "unique")
    return joined_texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut.asNondeterministic()("text", "unique").alias("cut")).select(
        "doc_id", "n_bytes", "cut.*")
