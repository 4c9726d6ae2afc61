"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.llm.components import connected_components
from vectorloom.session import materialize

BITS = 64
SEED = 42
# A table's bucket of more fingerprints than this is split by further masks instead of compared at once.
BUCKET = 8192


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a whole text over its word shingles, repeats included.

    A-Z are lower-cased; words are separated by ASCII white space.  A text of fewer words is one
    shingle; a null text or one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[:n].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist()
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, n, 1 << 16):  # bounded memory for texts of any length
        hashes = [digest(joined[s:e], SEED) for s, e in zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def simhash(text: str | Column, shingle_words: int = 4) -> Column:
    """The fingerprint as a long with the same 64 bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = [fingerprint(x if isinstance(x, str) else None, shingle_words) for x in texts]
        return pd.Series(np.array(found, np.uint64).view(np.int64))

    return of.asNondeterministic()(text)


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over the given bit positions, one of which spares any ``radius`` positions at once.

    Every position gets a non-zero code of radius + 1 bits, and there is a mask for each non-zero
    vector of as many bits: it keeps the positions whose code has an odd product with the vector.
    The codes of ``radius`` positions never span all vectors, so some vector has an even product with
    each of them: two values that differ in these positions agree under its mask.
    """
    codes = [1 + i % ((1 << radius + 1) - 1) for i in range(len(bits))]
    return [sum(1 << bit for bit, code in zip(bits, codes) if (code & vector).bit_count() % 2)
            for vector in range(1, 1 << radius + 1)]


def near_links(fingerprints: DataFrame, radius: int = 4, bucket: int = BUCKET) -> DataFrame:
    """Links ``a, b`` that connect all ``fingerprint`` values with at most ``radius`` differing bits.

    Each value goes to one bucket per covering mask.  A bucket is cut into its connected parts and
    gives a link from each member to the smallest of its part, never all pairs, so links are linear in the input.
    A bucket of more than ``bucket`` values is dealt out again under masks over the bits that its own
    mask has left free, which again spare any ``radius`` of them; that ends when few bits are free.
    """
    rows = fingerprints.select(F.col("fingerprint").alias("value"), F.lit(0).cast("long").alias("fixed"))
    found = None
    while True:
        links = materialize(_bucket_links(rows, radius, bucket), "near-links")
        part = links.where("b is not null").select("a", "b")
        found = part if found is None else found.union(part)
        rows = links.where("b is null").select(F.col("a").alias("value"), "fixed")
        if rows.isEmpty():
            return found


def _bucket_links(rows: DataFrame, radius: int, bucket: int) -> DataFrame:
    """Links within buckets; members of a bucket that is too large come back with a null ``b``."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks: dict[int, np.ndarray] = {}
        for batch in batches:
            values = batch["value"].to_numpy().view(np.uint64)
            fixed = batch["fixed"].to_numpy().view(np.uint64)
            for known in np.unique(fixed).tolist():
                if known not in masks:
                    free = [i for i in range(BITS) if not known >> i & 1]
                    masks[known] = np.array([known | m for m in covering_masks(free, radius)], np.uint64)
                own = values[fixed == known]
                for mask in masks[known]:
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(own), mask).view(np.int64)), pa.array((own & mask).view(np.int64)),
                        pa.array(own.view(np.int64))], ["mask", "key", "value"])

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = np.empty((3, 0), np.int64), None  # large: mask and key of a bucket being passed on
        for batch in batches:
            rows = np.concatenate([held, [batch[c].to_numpy() for c in ("mask", "key", "value")]], axis=1)
            new = np.r_[0, np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1]
            if large is not None and (rows[:2, 0] == large).all():
                end = new[1] if len(new) > 1 else rows.shape[1]
                yield _links(rows[2, :end], None, rows[0, :end])
                rows, new = rows[:, end:], new[1:] - end
            held = rows[:, new[-1]:] if len(new) else rows  # the last bucket may go on in the next batch
            yield from compare(rows, new)
            if held.shape[1] > bucket:
                large = held[:2, 0]
                yield _links(held[2], None, held[0])
                held = held[:, :0]
        if held.shape[1]:
            yield from compare(held, np.array([0, held.shape[1]]))

    def compare(rows: np.ndarray, new: np.ndarray) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for start, end in zip(new[:-1], new[1:]):
            if end - start > 1:
                values = rows[2, start:end]
                least = _parts(values, radius)
                a.append(values[least != values]), b.append(least[least != values])
        if a:
            yield _links(np.concatenate(a), np.concatenate(b), None)

    dealt = rows.mapInArrow(deal, "mask long, key long, value long")
    return (dealt.repartition("mask", "key").sortWithinPartitions("mask", "key")
            .mapInArrow(connect, "a long, b long, fixed long").distinct())


def _links(a: np.ndarray, b: np.ndarray | None, fixed: np.ndarray | None) -> pa.RecordBatch:
    column = lambda x: pa.nulls(len(a), pa.int64()) if x is None else pa.array(x, pa.int64())
    return pa.RecordBatch.from_arrays([column(a), column(b), column(fixed)], ["a", "b", "fixed"])


def _parts(values: np.ndarray, radius: int) -> np.ndarray:
    """The smallest value of the connected part that each value is in."""
    out, left, bits = values.copy(), np.arange(len(values)), values.view(np.uint64)
    while len(left):
        part, front, left = [left[:1]], left[:1], left[1:]
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            for at in range(0, len(front), 64):
                near |= (np.bitwise_count(bits[left, None] ^ bits[front[at:at + 64]]) <= radius).any(axis=1)
            front, left = left[near], left[~near]
            part.append(front)
        part = np.concatenate(part)
        out[part] = values[part].min()
    return out


def near_duplicates(documents: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents`` (``doc_id``, ``text``).

    Documents are linked when their fingerprints differ in at most ``radius`` bits; component_id is
    the smallest doc_id that links reach.  Equal fingerprints are handled as one value, so groups of
    copies cost no more than one document.  Rows that repeat a doc_id keep a row each; a component whose
    doc_ids are all null has a null component_id; an empty table gives no rows.
    """
    prints = materialize(documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint")), "simhash")
    values = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(near_links(values, radius))
    placed = values.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("value"), "first_id", F.coalesce("component", "fingerprint").alias("component"))
    placed = materialize(placed, "simhash-parts")
    first = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = placed.join(first, "component").select("value", "component_id")
    return prints.join(placed, F.col("fingerprint") == F.col("value")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
