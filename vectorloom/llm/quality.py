"""Text quality as one probability, from a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A chunk shares its last OVERLAP bytes with the next one, so that no filter misses a seam.
HOP, OVERLAP, STRIDE, WIDTH = 512, 8, 4, 12
EMBEDDING, FILTERS = 4, 24
POSITIONS = (HOP + OVERLAP - WIDTH) // STRIDE + 1


@dataclass
class ByteNet:
    """Byte embeddings, filters of WIDTH bytes, and the weights that turn pooled filters into a logit.

    Each filter's largest answer in a chunk is one feature of the chunk; a document is scored on
    the mean of its chunks' features, so every byte of a text of any length takes part.
    """

    embedding: np.ndarray  # 256 x EMBEDDING
    filters: np.ndarray  # WIDTH * EMBEDDING x FILTERS
    bias: np.ndarray  # FILTERS
    weights: np.ndarray  # FILTERS
    intercept: np.ndarray  # 1

    @classmethod
    def fresh(cls, seed: int) -> ByteNet:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls(draw(256, EMBEDDING, scale=0.5), draw(WIDTH * EMBEDDING, FILTERS, scale=0.2),
                   np.zeros(FILTERS, np.float32), draw(FILTERS, scale=0.2), np.zeros(1, np.float32))

    def params(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.bias, self.weights, self.intercept]

    def respond(self, chunks: np.ndarray) -> np.ndarray:
        """Every filter at every position: chunks x POSITIONS x FILTERS."""
        n = len(chunks)
        groups = self.embedding[chunks].reshape(n * (HOP + OVERLAP) // STRIDE, STRIDE * EMBEDDING)
        parts = WIDTH // STRIDE
        by_group = self.filters.reshape(parts, STRIDE * EMBEDDING, FILTERS).transpose(1, 0, 2).reshape(-1, parts * FILTERS)
        answers = (groups @ by_group).reshape(n, -1, parts, FILTERS)
        return sum(answers[:, i:i + POSITIONS, i] for i in range(parts))

    def pool(self, chunks: np.ndarray) -> np.ndarray:
        return np.maximum(self.respond(chunks).max(axis=1) + self.bias, 0)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """A probability per text, computed in slices of bounded memory."""
        total, count = np.zeros((len(texts), FILTERS)), np.zeros(len(texts))
        for chunks, owner in slices(texts):
            pooled = self.pool(chunks)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            total[owner[starts]] += np.add.reduceat(pooled.astype(np.float64), starts)
            count += np.bincount(owner, minlength=len(texts))
        logit = total / np.maximum(count, 1)[:, None] @ self.weights + self.intercept[0]
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def chunked(text: bytes) -> np.ndarray:
    """All overlapping chunks of a text, filled up with zero bytes; an empty text has one."""
    n = max(1, -(-len(text) // HOP))
    padded = np.zeros(n * HOP + OVERLAP, np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.as_strided(padded, (n, HOP + OVERLAP), (HOP, 1))


def slices(texts: list[bytes], most: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Chunks of one text after another with the index of their text, ``most`` chunks at a time."""
    chunks, owner, held = [], [], 0
    for i, text in enumerate(texts):
        own = chunked(text)
        for at in range(0, len(own), most):
            part = own[at:at + most]
            if held + len(part) > most:
                yield np.concatenate(chunks), np.concatenate(owner)
                chunks, owner, held = [], [], 0
            chunks.append(part)
            owner.append(np.full(len(part), i))
            held += len(part)
    if chunks:
        yield np.concatenate(chunks), np.concatenate(owner)


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 10, rate: float = 0.01, batch: int = 32,
          seed: int = 0) -> ByteNet:
    """Fit by Adam on the log loss, every row weighing the same and every chunk of it taking part."""
    net, rng = ByteNet.fresh(seed), np.random.default_rng(seed)
    labels = np.asarray(labels, np.float32)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.params()]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            own = [chunked(texts[i]) for i in rows]
            step += 1
            now = rate * (1 - epoch / epochs)
            for p, g, (m, v) in zip(net.params(), _gradients(net, own, labels[rows]), moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= (now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return net


def _gradients(net: ByteNet, own: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
    sizes = np.array([len(c) for c in own])
    owner, chunks = np.repeat(np.arange(len(own)), sizes), np.concatenate(own)
    # A long text has many chunks; what the filters answer is only held for some at a time.
    some = [slice(at, at + 256) for at in range(0, len(chunks), 256)]
    best, pooled = zip(*(_winners(net, chunks[part]) for part in some))
    mean = np.add.reduceat(np.concatenate(pooled), np.r_[0, sizes.cumsum()[:-1]]) / sizes[:, None]
    score = 1 / (1 + np.exp(-np.clip(mean @ net.weights + net.intercept[0], -50, 50)))
    error = (score - labels) / len(labels)
    filters, bias, embedding = np.zeros_like(net.filters), np.zeros_like(net.bias), np.zeros_like(net.embedding)
    for part, won, value in zip(some, best, pooled):
        # Only the position that won the pooling passes its share of the error on.
        share = (error / sizes)[owner[part]][:, None] * net.weights * (value > 0)
        where = won[:, :, None] * STRIDE + np.arange(WIDTH)
        window = chunks[part][np.arange(len(won))[:, None, None], where]  # chunks x FILTERS x WIDTH
        seen = net.embedding[window].reshape(len(won), FILTERS, -1)
        filters += np.einsum("cfk,cf->kf", seen, share)
        back, flat = (share[:, :, None] * net.filters.T).reshape(-1, EMBEDDING), window.ravel()
        embedding += np.stack([np.bincount(flat, back[:, j], 256) for j in range(EMBEDDING)], axis=1)
        bias += share.sum(axis=0)
    return [embedding, filters, bias, mean.T @ error, np.array([error.sum()])]


def _winners(net: ByteNet, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each filter answers most in each chunk, and what."""
    answers = net.respond(chunks)
    best = answers.argmax(axis=1)
    return best, np.maximum(np.take_along_axis(answers, best[:, None], axis=1)[:, 0] + net.bias, 0)


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = 4000, seed: int = 0) -> ByteNet:
    """Train on at most ``rows`` labelled documents, drawn by a seeded hash of doc_id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null rows are left out).  This bounded
    sample is all that reaches the driver.  With no labelled document the network is untrained.
    """
    drawn = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "quality")
             .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "quality").limit(rows))
    sample = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").toPandas()
    sample = sample.sort_values(["doc_id", "quality"], kind="stable")
    return train([encoded(x) for x in sample["text"]], sample["quality"].to_numpy(), seed=seed)


def encoded(text: str | None) -> bytes:
    return text.encode("utf-8", "replace") if isinstance(text, str) else b""


def quality_score(net: ByteNet, text: str | Column = "text") -> Column:
    """The probability that a whole text is of good quality; null counts as an empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(net.score([encoded(x) for x in texts]))

    # Not to be run once for a filter and once more for the column.
    return score.asNondeterministic()(text)
