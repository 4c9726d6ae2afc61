"""Token ids as compressed blocks: a static range asymmetric numeral system with shared frequencies."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorloom.llm.bpe import byte_letters
from vectorloom.session import materialize

PRECISION = 20  # frequencies are whole parts of 2 ** PRECISION
LOWEST = np.uint64(1 << 31)  # coder states stay in [2 ** 31, 2 ** 63)
LANES, BLOCK_IDS = 2048, 1 << 19
BLOCK_SCHEMA = ("file int, block int, n_ids long, doc_ids array<{0}>, lengths array<int>, states binary, words binary, checksum long")


class Frequencies:
    """Shares of 2 ** PRECISION for every id that occurs, and their running sums."""

    def __init__(self, ids: np.ndarray, share: np.ndarray) -> None:
        order = np.argsort(ids)
        self.ids, share = np.asarray(ids, np.uint32)[order], np.asarray(share, np.int64)[order]
        self.share = share.astype(np.uint64)
        self.start = np.r_[0, share.cumsum()[:-1]].astype(np.uint64) if len(share) else self.share
        self.at = np.repeat(np.arange(len(share), dtype=np.uint32), share)  # symbol of every slot

    @classmethod
    def of_counts(cls, ids: np.ndarray, counts: np.ndarray) -> Frequencies:
        if len(ids) > 1 << PRECISION:
            raise ValueError(f"more than {1 << PRECISION} different ids")
        room = (1 << PRECISION) - len(counts)
        share = 1 + np.floor(counts / max(counts.sum(), 1) * room).astype(np.int64)
        if len(share):
            share[share.argmax()] += (1 << PRECISION) - share.sum()
        return cls(ids, share)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Frequencies:
        found = spark.read.parquet(f"{path}/shares").toPandas()
        return cls(found["id"].to_numpy(), found["share"].to_numpy())

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the shares themselves: they decode alike wherever they are read."""
        rows = pa.table({"id": self.ids.astype(np.int64), "share": self.share.astype(np.int64)})
        spark.createDataFrame(rows, "id long, share long").coalesce(1).write.parquet(f"{path}/shares")


def encode_block(ids: np.ndarray, table: Frequencies) -> tuple[bytes, bytes]:
    """``states, words``: ids dealt over lanes in turn, each lane a coder of its own, their output interleaved.

    The states are the checkpoint from which the block is decoded without any other.
    """
    symbols = np.searchsorted(table.ids, ids)
    lanes = min(LANES, max(1, len(ids)))
    states, words = np.full(lanes, LOWEST), []
    for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
        own = symbols[at:at + lanes]
        share, x = table.share[own], states[:len(own)]
        full = x >= share << np.uint64(63 - PRECISION)
        words.append(x[full].astype("<u4"))
        x[full] >>= np.uint64(32)
        whole = x // share
        x[:] = (whole << np.uint64(PRECISION)) + (x - whole * share) + table.start[own]
    return states.astype("<u8").tobytes(), b"".join(w.tobytes() for w in reversed(words))


def decode_block(states: bytes, words: bytes, n: int, table: Frequencies) -> np.ndarray:
    x, stream, at = np.frombuffer(states, "<u8").copy(), np.frombuffer(words, "<u4").astype(np.uint64), 0
    out = np.empty(n, np.uint32)
    for start in range(0, n, len(x)):
        own = x[:n - start]
        slot = own & np.uint64((1 << PRECISION) - 1)
        symbol = table.at[slot]
        out[start:start + len(own)] = symbol
        own[:] = table.share[symbol] * (own >> np.uint64(PRECISION)) + slot - table.start[symbol]
        low = np.flatnonzero(own < LOWEST)
        own[low] = own[low] << np.uint64(32) | stream[at:at + len(low)]
        at += len(low)
    return table.ids[out] if n else out


class WordIds(dict):
    """The ids of a word, packed as ``kind``, asked of the tokenizer when the word is first seen.

    Words met since the last but one time that ``remembered`` words had come together are kept.
    """

    def __init__(self, tokenizer: str, kind: str, remembered: int = 250_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.remembered, self.older = Tokenizer.from_str(tokenizer), remembered, {}
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.packed = [i.to_bytes(np.dtype(kind).itemsize, "little") for i in range(1 + max(self.tokenizer.get_vocab().values()))]
        self.letters = {byte: letter for letter, byte in byte_letters().items()}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.remembered:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            ids = self.ask(word)
        self[word] = ids
        return ids

    def ask(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            # Only letters that stand for their own bytes: in lower case, nothing is left to do but merging.
            if word.islower():
                return b"".join([self.packed[token.id] for token in self.merge(word)])
            return self[word.lower()]
        # The tokenizer parts a mark from the letter before it and ignores case, so plain words serve these forms too.
        if word[-1:] in (".", ",") and word[-2:-1].isalpha() and word[-2] < "\u0130":
            return self[word[:-1]] + self[word[-1]]
        if word.isalpha() and max(word) < "\u0130":
            if not word.islower():
                return self[word.lower()]
            # Already composed, and in lower case.
            return b"".join([self.packed[token.id] for token in self.merge(word.encode().decode("latin-1").translate(self.letters))])
        return b"".join([self.packed[i] for i in self.tokenizer.encode(word, add_special_tokens=False).ids])


@lru_cache(maxsize=1)
def word_ids(tokenizer: str, kind: str) -> WordIds:
    """One per Python worker, so that later tasks find its words."""
    return WordIds(tokenizer, kind)


def packing(tokenizer: str, end_id: int) -> str:
    """The shortest unsigned integers that hold every id: half the size for most vocabularies."""
    from tokenizers import Tokenizer

    return "<u2" if max(end_id, *Tokenizer.from_str(tokenizer).get_vocab().values()) < 1 << 16 else "<u4"


def tokenized(documents: DataFrame, tokenizer: str, end_id: int, kind: str) -> DataFrame:
    """``doc_id, ids``: the ids of every whole text and ``end_id``, packed as ``kind``.

    ``tokenizer`` is the JSON text of a byte-level tokenizer that ignores white space and case and parts letters from
    marks, so that texts can be cut at blanks and line ends and each different word is encoded once.  A null text counts as an empty one.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, end = word_ids(tokenizer, kind), np.array([end_id], kind).tobytes()
        for texts in batches:
            yield pd.Series([b"".join(map(known.__getitem__, x.replace("\n", " ").split(" "))) + end
                             if isinstance(x, str) else end for x in texts])

    return documents.select("doc_id", encode.asNondeterministic()("text").alias("ids"))


def id_frequencies(tokens: DataFrame, kind: str) -> Frequencies:
    """Counts over all documents; one row per id reaches the driver, at most 2 ** PRECISION."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), kind), minlength=len(total))
            own[:len(total)] += total
            total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    found = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    found = found.limit((1 << PRECISION) + 1).toPandas()
    return Frequencies.of_counts(found["id"].to_numpy(np.int64), found["n"].to_numpy(np.int64))


def write_token_files(tokens: DataFrame, path: str, table: Frequencies, kind: str) -> None:
    """Write ``tokens`` (``doc_id, ids``) below ``path`` in ascending order of doc_id.

    Files hold ranges of doc_id in their order, and blocks of whole documents, of BLOCK_IDS ids or a little
    more.  A block has its documents' ids and lengths, its checkpoint, its words and a checksum.
    The shares of ``table``, which all blocks need, are written beside them.
    Null doc_ids come first; rows that repeat a doc_id are written one after another.
    """
    id_type, width = tokens.schema["doc_id"].dataType, np.dtype(kind).itemsize

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, block, doc_ids, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def packed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), kind).astype("<u4")
            states, words = encode_block(ids, table)
            return pa.RecordBatch.from_pylist([{
                "file": file, "block": block, "n_ids": len(ids), "doc_ids": doc_ids, "lengths": [len(x) // width for x in held],
                "states": states, "words": words, "checksum": zlib.crc32(ids.tobytes()),
            }], schema=pa.schema([
                ("file", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(id_kind)),
                ("lengths", pa.list_(pa.int32())), ("states", pa.binary()), ("words", pa.binary()), ("checksum", pa.int64())]))

        for batch in batches:
            id_kind = batch["doc_id"].type
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                doc_ids.append(doc_id)
                held.append(ids)
                size += len(ids) // width
                if size >= BLOCK_IDS:
                    yield packed()
                    block, doc_ids, held, size = block + 1, [], [], 0
        if held:
            yield packed()

    table.write(tokens.sparkSession, path)
    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(encode, BLOCK_SCHEMA.format(id_type.simpleString())).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the decoded files below ``path``.

    Nothing else is needed: ``path`` also holds the shares that the blocks were written with.
    ``start`` counts the ids of all documents before it.  Blocks are decoded on their own, in any order; one whose ids
    don't give its checksum stops the job.
    """
    table, blocks = Frequencies.read(spark, path), spark.read.parquet(f"{path}/blocks")
    in_file, files = Window.partitionBy("file").orderBy("block"), Window.orderBy("file")
    before = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = blocks.groupBy("file").agg(F.sum("n_ids").alias("n")).select("file", before("n", files).alias("file_start"))
    starts = blocks.select("file", "block", before("n_ids", in_file).alias("in_file")).join(sizes, "file").select(
        "file", "block", (F.col("file_start") + F.col("in_file")).alias("block_start"))
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i].as_py() for name in ("file", "block", "n_ids", "lengths", "states", "words", "checksum")}
                ids = decode_block(row["states"], row["words"], row["n_ids"], table).astype("<u4").tobytes()
                if zlib.crc32(ids) != row["checksum"]:
                    raise ValueError(f"block {row['block']} of file {row['file']} is damaged")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                crcs = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_ids"][i].values, pa.array(np.full(len(ends), row["file"], np.int32)),
                    pa.array(np.full(len(ends), row["block"], np.int32)), pa.array(starts, pa.int64()),
                    pa.array(ends - starts, pa.int64()), pa.array(crcs, pa.int64())],
                    ["doc_id", "file", "block", "offset", "n_tokens", "ids_crc32"])

    found = blocks.mapInArrow(decode, f"doc_id {id_type}, file int, block int, offset long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["file", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def token_table(documents: DataFrame, tokenizer: str, end_id: int, path: str) -> DataFrame:
    """Tokenise ``documents`` (``doc_id``, ``text``), write the ids to files below ``path`` and list them from there."""
    kind = packing(tokenizer, end_id)
    tokens = materialize(tokenized(documents, tokenizer, end_id, kind), "token-ids")
    write_token_files(tokens, path, id_frequencies(tokens, kind), kind)
    return read_token_files(documents.sparkSession, path)
