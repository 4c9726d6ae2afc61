"""Removing passages that an earlier document already has, wherever in a line they start or end."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.session import materialize

CHUNK_BYTES = 4 << 20  # texts are hashed together up to this size
PLACE = "print long, digest long, doc_id {0}, text_key long, first int, last int"


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def _neighbours(values: np.ndarray, n: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``join`` over every ``n`` neighbours, put together from two runs that may overlap."""
    if len(values) < n:
        return values[:0]
    size = 1
    while size * 2 <= n:
        values = join(values[:-size], values[size:])
        size *= 2
    return values if size == n else join(values[:size - n], values[n - size:])


def windows(texts: list[bytes], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``text, first, print, digest`` of every window of ``min_words`` words: its text's number and its first word's.

    The digest stands for all words of a window.  The print is the smallest hash of the shorter runs in it, so
    equal windows have equal prints, and neighbouring windows mostly share theirs.
    """
    words = [text.split() for text in texts]
    counts = np.array([len(own) for own in words], np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, counts.sum())
    text = np.repeat(np.arange(len(texts)), counts)
    short = max(1, min_words // 2)
    digests = _neighbours(hashes, min_words, _mix)
    prints = _neighbours(_neighbours(hashes, short, _mix), min_words - short + 1, np.minimum)
    at = np.flatnonzero(text[:len(digests)] == text[min_words - 1:])  # windows don't reach into the next text
    return text[at], at - (counts.cumsum() - counts)[text[at]], prints[at], digests[at]


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a batch, some at a time, and the row of the first of them."""
    start, held, size = 0, [], 0
    for i, text in enumerate(batch["text"]):
        held.append((text.as_py() or "").encode())
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held


def _places(batch: pa.RecordBatch, row: np.ndarray, prints: np.ndarray, digests: np.ndarray, first: np.ndarray,
            last: np.ndarray) -> pa.RecordBatch:
    rows = pa.array(row)
    return pa.RecordBatch.from_arrays(
        [pa.array(prints.view(np.int64)), pa.array(digests.view(np.int64)), batch["doc_id"].take(rows), batch["text_key"].take(rows),
         pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
        ["print", "digest", "doc_id", "text_key", "first", "last"])


def _with_copies(places: DataFrame, min_words: int, label: str) -> DataFrame:
    """``places`` and ``copied``: whether an earlier place has the same words and shares none of them."""
    at = F.struct("doc_id", "text_key", "first")
    earliest = places.groupBy("print", "digest").agg(F.min(at).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    # A plain scan lets Spark split the join where a passage is very common.
    earliest = materialize(earliest.drop("n"), f"{label}-first")
    apart = ~(F.col("doc_id").eqNullSafe(F.col("earliest.doc_id")) & (F.col("text_key") == F.col("earliest.text_key"))) | (
        F.col("first") - F.col("earliest.first") >= min_words)
    return places.join(earliest, ["print", "digest"], "left").withColumn(
        "copied", F.coalesce((at > F.col("earliest")) & apart, F.lit(False))).drop("earliest")


def _same_text(left: str, right: str) -> Column:
    return F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id")) & (F.col(f"{left}.text_key") == F.col(f"{right}.text_key"))


def repeated_words(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id, text_key, spans``: the words of each document that belong to a repeated passage.

    A run of ``min_words`` words is repeated if an earlier place has the same words; places are ordered by doc_id,
    text and word, and the first one keeps the run.  ``spans`` are ``first, last`` word numbers from 0, and longer
    passages are what overlapping spans add up to.

    Neighbouring windows with one print are first compared as a whole, which settles the inside of long passages.
    Only where a print stands among different words, as at both ends of a passage, each window is compared.
    Every place is joined to the first of its kind only, so the work is linear.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, held in _chunks(batch):
                text, first, prints, digests = windows(held, min_words)
                if len(text):
                    new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (prints[1:] != prints[:-1])])
                    inside = np.arange(len(text)) - np.repeat(new, np.diff(np.r_[new, len(text)]))
                    whole = np.add.reduceat(_mix(digests, inside.astype(np.uint64)), new)
                    yield _places(batch, start + text[new], prints[new], whole, first[new], first[np.r_[new[1:], len(text)] - 1])

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, held in _chunks(batch):
                text, first, prints, digests = windows(held, min_words)
                # Both are in order, so a window is wanted if the last stretch that starts before it hasn't ended.
                wanted = [np.array(sorted(zip(batch["firsts"][start + i].as_py(), batch["lasts"][start + i].as_py()))) + (i << 32)
                          for i in range(len(held))]
                wanted, at = np.concatenate(wanted), first + (text << 32)
                before = np.searchsorted(wanted[:, 0], at, "right") - 1
                keep = (before >= 0) & (at <= wanted[before, 1])
                if keep.any():
                    yield _places(batch, start + text[keep], prints[keep], digests[keep], first[keep], first[keep])

    found = materialize(texts.mapInArrow(stretches, PLACE.format(id_type)), "passage-prints")
    # Prints that stand at one place only never leave their document.
    shared = found.groupBy("print").agg(F.count("*").alias("n"), (F.min("digest") != F.max("digest")).alias("differ")).where("n > 1")
    found = materialize(found.join(materialize(shared.drop("n"), "passage-shared"), "print"), "passage-places")
    found = materialize(_with_copies(found, min_words, "passage-places"), "passage-copies")

    open_ends = found.where("differ and not copied").groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("first", "last")).alias("open"))
    ends = texts.alias("t").join(open_ends.alias("o"), _same_text("t", "o")).select(
        "t.*", F.col("open.first").alias("firsts"), F.col("open.last").alias("lasts"))
    ends = materialize(ends.mapInArrow(single, PLACE.format(id_type)), "passage-ends")
    ends = _with_copies(ends, min_words, "passage-ends")

    columns = ["doc_id", "text_key", "first", (F.col("last") + (min_words - 1)).alias("last")]
    copied = found.where("copied").select(*columns).union(ends.where("copied").select(*columns))
    return copied.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def without(text: str, firsts: np.ndarray, lasts: np.ndarray) -> tuple[str, list[int]]:
    """``text`` without the words of all spans, and the numbers of the lines that they stood in.

    Lines of which nothing is left go as a whole; what is left of two lines stays apart.
    """
    octets = text.encode()
    words = [m.span() for m in re.finditer(rb"\S+", octets)]
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, firsts, 1)
    np.add.at(edges, lasts + 1, -1)
    runs = np.flatnonzero(np.diff(edges.cumsum() > 0, prepend=False)).reshape(-1, 2)
    kept, lines, done, line, counted = [], [], 0, 0, 0
    for a, b in runs.tolist():
        start, end = words[a][0], words[b - 1][1]
        before, after = words[a - 1][1] if a else 0, words[b][0] if b < len(words) else len(octets)
        line += octets.count(b"\n", counted, start)
        breaks = octets.count(b"\n", start, end)
        lines += range(line, line + breaks + 1)
        line, counted = line + breaks, end
        opens = a == 0 or b"\n" in octets[before:start]
        closes = b == len(words) or b"\n" in octets[end:after]
        gap = b""
        if opens and closes:
            start = octets.rfind(b"\n", 0, start) + 1
            end = octets.find(b"\n", end) + 1
            if not end:
                start, end = max(start - 1, 0), len(octets)
        elif opens:
            end = after
        elif closes:
            start = before
        else:
            gap = b"\n" if breaks else octets[before:start]
            start, end = before, after
        kept += [octets[done:start], gap]
        done = end
    return b"".join([*kept, octets[done:]]).decode(), lines


def deduplicate_lines(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``documents`` with repeated passages removed from ``text``, and ``removed_lines``, the lines that they stood in.

    ``documents`` has ``doc_id`` and ``text``; other columns are kept, except one named
    ``removed_lines``, which is replaced.  Passages may start and end inside a line; those of fewer than
    ``min_words`` words stay.  Words are what white space parts.
    A null text stays null and an empty one empty; a text that is repeated as a whole becomes empty.
    Rows that repeat both doc_id and text are one place and are treated alike.
    """

    @F.pandas_udf("text string, lines array<int>")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, None) if text is None else without(text, a, b) for text, a, b in zip(texts, firsts, lasts)],
                            columns=["text", "lines"])

    spans = repeated_words(documents, min_words)
    whole = documents.select(F.struct(*[c for c in documents.columns if c != "removed_lines"]).alias("row"),
                             "doc_id", F.xxhash64("text").alias("text_key"))
    joined = whole.alias("w").join(spans.alias("s"), _same_text("w", "s"), "left").select("row", "spans")
    touched = F.when(F.col("spans").isNotNull(), F.col("row.text"))
    joined = joined.withColumn("cut", cut.asNondeterministic()(touched, F.col("spans.first"), F.col("spans.last")))
    columns = [F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(F.col("cut.text")).alias(c) if c == "text" else F.col(f"row.`{c}`")
               for c in documents.columns if c != "removed_lines"]
    return joined.select(*columns, F.coalesce("cut.lines", F.array().cast("array<int>")).alias("removed_lines"))
