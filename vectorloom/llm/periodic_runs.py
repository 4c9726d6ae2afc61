"""Finding stretches of text that repeat themselves, such as a sentence said twenty times, at every scale."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorloom.llm.hashes import joined
from vectorloom.session import materialize

CELLS = 1 << 18  # comparisons made at once
CHUNK_BYTES = 1 << 19  # texts are searched together up to this size
RUNS = "array<struct<start: long, period: long, length: long>>"
TILE = "row long, low int, boundary long, before int, words binary"
FRAGMENT = "row long, period long, first long, last long"


def octaves(longest: int, min_words: int) -> Iterator[tuple[int, int, int]]:
    """``low, high, step``: periods from ``low`` to below ``high``, and how far apart the tiles' boundaries may be.

    In a run of period q the words equal to the word q later form a stretch of at least ``step`` words, so it holds a boundary.
    """
    low, high, step = 1, max(min_words, 2), (max(min_words, 2) + 1) // 2
    while 2 * low <= longest:
        yield low, high, step
        low, high, step = high, 2 * high, high


def _longer(grams: np.ndarray, following: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``grams`` of ``size`` words, each with what follows it."""
    return joined(grams, np.append(following[size:], np.zeros(min(size, len(following)), np.uint64)))


def promising_tiles(texts: list[list[bytes]], min_words: int) -> Iterator[tuple[int, int, int, int, np.ndarray]]:
    """``text, low, boundary, before, words``: tiles in which a run may cross the boundary, with hashes of the words around it.

    A run makes at least half a ``step`` of words before or after its boundary equal to those one period later;
    hashes of that many words tell which boundaries can be left out.
    """
    counts = np.array([len(words) for words in texts], np.int64)
    ends = counts.cumsum()
    words = np.fromiter(map(hash, chain.from_iterable(texts)), np.int64, counts.sum())
    plain = words.view(np.uint64)
    grams, size = plain, 1
    while size < min_words // 4:
        grams, size = _longer(grams, plain, size), size + 1
    for low, high, step in octaves(counts.max(initial=0), min_words):
        if 2 * size <= (step + 1) // 2:
            grams, size = _longer(grams, grams, size), 2 * size
        fit = np.flatnonzero((counts >= 2 * low) & (counts >= min_words))
        per_text = -(-(counts[fit] - low) // step)
        text = np.repeat(fit, per_text)
        boundary = (np.arange(len(text)) - np.repeat(per_text.cumsum() - per_text, per_text)) * step
        start, end = (ends - counts)[text], ends[text]
        periods, rows = np.arange(low, high), max(1, CELLS // (high - low))
        for at in range(0, len(text), rows):
            here = slice(at, at + rows)
            c = (start[here] + boundary[here])[:, None]
            same = grams.take(c) == grams.take(c + periods, mode="clip")
            back = np.maximum(c - size, 0)
            same |= (grams.take(back) == grams.take(back + periods, mode="clip")) & (boundary[here, None] >= size)
            for i in at + np.flatnonzero((same & (c + periods < end[here, None])).any(axis=1)):
                before = min(high, int(boundary[i]))
                c = start[i] + boundary[i]
                yield int(text[i]), low, int(boundary[i]), before, words[c - before:min(end[i], c + 2 * high)]


def z_function(values: list[int]) -> list[int]:
    """For each place, how many values from there on equal those at the start."""
    n, z, left, right = len(values), [0] * len(values), 0, 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and values[k] == values[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def solve_tile(words: list[int], before: int, low: int, high: int, min_words: int) -> Iterator[tuple[int, int, int]]:
    """``period, back, ahead``: how far around the boundary each word equals that one period later.

    One Z-function reads on from the boundary and one reads back from it.  Both end ``high`` words away, which
    is enough to meet the neighbouring tile.  Periods that are a shorter one's multiples are left to that one.
    """
    after = words[before:]
    ahead = z_function(after)
    reach = words[:before + high - 1]
    back = z_function(words[:before][::-1] + [None] + reach[::-1])
    repeats = set()
    for p in range(1, (min(high, len(after)) + 1) // 2):
        if ahead[p] >= p:
            repeats.update(range(2 * p, min(p + ahead[p], high - 1) + 1, p))
    for q in range(low, min(high, len(after))):
        if q not in repeats:
            b, a = back[before + 1 + len(reach) - before - q] if before else 0, min(ahead[q], high)
            if a and b + a >= max(q, min_words - q):
                yield q, b, a


def collapsed(words: list[str], runs: list[dict]) -> str:
    """The words without those that repeat a run's first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        edges[run["start"] + run["period"]] += 1
        edges[run["start"] + run["length"]] -= 1
    return " ".join([words[i] for i in np.flatnonzero(edges.cumsum()[:-1] == 0)])


def _some(texts: Iterable[str | None]) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The words of some texts at a time, and the number of the first of these texts."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts, 1):
        held.append((text or "").encode().split())
        size += len(text or "")
        if size >= CHUNK_BYTES:
            yield start, held
            start, held, size = i, [], 0
    if held:
        yield start, held


def collapse_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """``doc_id, text, runs``: the runs of every document, and its words without their repetitions.

    A run is a stretch of words with a smallest period q (words q apart are equal) that holds it at least twice, has
    ``min_words`` words or more and can't be made longer.  ``runs`` has ``start`` (a word's number from 0), ``period`` and
    ``length``, in that order.  All words of a run after its first q go; those left are joined by single spaces.
    Words are what ASCII white space parts.

    A document is cut into overlapping tiles for each octave of periods, so that a tile is as wide as its periods need.
    Tiles are solved alone, on any executor; what they find is brought together by document and period, where
    neighbouring fragments become one run.  A null text counts as empty, repeated rows are searched
    one by one, an empty table gives no rows, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, some in _some(text.as_py() for text in batch["text"]):
                busy = np.zeros(len(some), bool)
                for tile in promising_tiles(some, min_words):
                    busy[tile[0]] = True
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, len(some)), pa.array([b" ".join(words).decode() for words in some], pa.string()),
                                                  pa.array(busy)], ["doc_id", "text", "busy"])

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, some in _some(text.as_py() for text in batch["text"]):
                rows = [(batch["row"][start + text].as_py(), low, boundary, before, words.tobytes())
                        for text, low, boundary, before, words in promising_tiles(some, min_words)]
                for at in range(0, len(rows), 1000):
                    columns = zip(zip(*rows[at:at + 1000]), tile_type)
                    yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in columns], schema=tile_type)

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(t["row"], q, t["boundary"] - b, t["boundary"] + a) for i in range(len(batch)) for t in batch.slice(i, 1).to_pylist()
                     for q, b, a in solve_tile(np.frombuffer(t["words"], np.int64).tolist(), t["before"], t["low"],
                                               max(2 * t["low"], min_words), min_words)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)], ["row", "period", "first", "last"])

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 100):
                part = batch.slice(start, 100)
                texts = [collapsed(text.as_py().split(" "), runs.as_py()) for text, runs in zip(part["text"], part["runs"])]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(texts, pa.string()), part["runs"]], ["doc_id", "text", "runs"])

    tile_type = pa.schema([("row", pa.int64()), ("low", pa.int32()), ("boundary", pa.int64()), ("before", pa.int32()), ("words", pa.binary())])
    # Most texts have no tile worth solving and never leave their task.
    id_type = documents.schema["doc_id"].dataType.simpleString()
    found = documents.select("doc_id", "text").mapInArrow(searched, f"doc_id {id_type}, text string, busy boolean")
    busy = materialize(found.where("busy").select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "run-texts")
    # A very long text's tiles are dealt to all tasks.
    solved = busy.select("row", "text").mapInArrow(tiles, TILE).repartition("row", "low", "boundary").mapInArrow(fragments, FRAGMENT)

    along = Window.partitionBy("row", "period").orderBy("first", "last")
    opens = F.col("first") > F.coalesce(F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    stitched = solved.withColumn("opens", opens).withColumn("run", F.sum(F.col("opens").cast("long")).over(along)).groupBy(
        "row", "period", "run").agg(F.min("first").alias("start"), F.max("last").alias("last"))
    length = (F.col("last") + F.col("period") - F.col("start")).alias("length")
    runs = stitched.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "period", length))).alias("runs"))
    none = F.array().cast(RUNS)
    cut = busy.join(runs, "row", "left").select("doc_id", "text", F.coalesce("runs", none).alias("runs"))
    return found.where("not busy").select("doc_id", "text", none.alias("runs")).unionByName(
        cut.mapInArrow(shortened, f"doc_id {id_type}, text string, runs {RUNS}"))
