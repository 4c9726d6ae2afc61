"""Embedders and the Spark column operator that runs them.

An embedder is any picklable object with ``embed_documents(list[str])`` and
``embed_query(str)`` returning lists of floats.  ``embed_column`` runs it in
an iterator pandas UDF: the embedder is built once per Python worker, texts go
to ``embed_documents`` in Arrow batches, and an embedder without a batch method
falls back to ``embed_query`` one text at a time.  A batch answer with the
wrong number of vectors fails the task instead of silently dropping rows.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def tokens_of(text: str) -> list[str]:
    """Tokens of a text: NFKC-normalised, lower-cased and split on Unicode white space."""
    return unicodedata.normalize("NFKC", text).lower().split()


def opening_column(text: Column, n: int) -> Column:
    """The first ``n`` tokens of each text, joined by spaces; null where it has none."""

    @F.pandas_udf("string")
    def opening(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: " ".join(tokens_of(t)[:n]) or None, na_action="ignore")

    return opening(text)


class HashingEmbedder:
    """Deterministic feature-hashing text embedder (a stand-in for a model).

    E(t): NFKC-normalise, lower-case, split on Unicode white space.  Each token's
    MD5 digest picks a dimension (first 4 bytes, big-endian, mod ``dim``) and a
    sign (+1 when the fifth byte is below 128, else -1); the counts are summed and
    L2-normalised.  No tokens give the zero vector.  Case, amount of white space
    and token order do not change the vector.

    With ``pairs``, every two neighbouring tokens, joined by one space, count as a further token,
    so that the order of words matters.
    """

    def __init__(self, dim: int = 32, pairs: bool = False):
        self.dim = dim
        self.pairs = pairs

    def embed_query(self, text: str) -> list[float]:
        vec = np.zeros(self.dim, dtype=np.float64)
        tokens = tokens_of(text)
        if self.pairs:
            tokens += [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]
        for token in tokens:
            digest = hashlib.md5(token.encode("utf-8")).digest()
            slot = int.from_bytes(digest[:4], "big") % self.dim
            vec[slot] += 1.0 if digest[4] < 128 else -1.0
        norm = float(np.sqrt((vec * vec).sum()))
        if norm > 0.0:
            vec /= norm
        return vec.astype(np.float32).tolist()

    def embed_documents(self, texts: list[str]) -> list[list[float]]:
        return [self.embed_query(t) for t in texts]


# One embedder instance per Python worker process and factory.  Tasks receive
# a fresh unpickled copy of the factory, so it is keyed by its pickled form.
_EMBEDDERS: dict[str, object] = {}


def _instance(factory: Callable[[], object]) -> object:
    from pyspark import cloudpickle

    key = hashlib.sha1(cloudpickle.dumps(factory)).hexdigest()
    if key not in _EMBEDDERS:
        _EMBEDDERS[key] = factory()
    return _EMBEDDERS[key]


def embed_batch(embedder, texts: list[str], query_side: bool = False) -> list[list[float]]:
    """Embed a list of texts, with the batch method when there is one."""
    if query_side:
        return [embedder.embed_query(t) for t in texts]
    try:
        vectors = embedder.embed_documents(texts)
    except (NotImplementedError, AttributeError):
        vectors = [embedder.embed_query(t) for t in texts]
    vectors = list(vectors)
    if len(vectors) != len(texts):
        raise ValueError(f"embedder returned {len(vectors)} vectors for {len(texts)} texts")
    return vectors


def embed_column(text: Column, factory: Callable[[], object] = HashingEmbedder, query_side: bool = False) -> Column:
    """Column of ``array<float>`` vectors for a text column; null text gives null."""

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        embedder = _instance(factory)
        for texts in batches:
            values = texts.tolist()
            where = [i for i, t in enumerate(values) if t is not None]
            out: list = [None] * len(values)
            if where:
                vectors = embed_batch(embedder, [values[i] for i in where], query_side)
                for i, v in zip(where, vectors):
                    out[i] = np.asarray(v, dtype=np.float32)
            yield pd.Series(out, dtype=object)

    return _embed(text)
