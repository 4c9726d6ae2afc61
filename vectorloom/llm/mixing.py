"""Mixing documents so that the domains they probably belong to reach target shares of the tokens."""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vectorloom.llm.quality import encoded
from vectorloom.session import materialize

FEATURES = 2048


@dataclass
class DomainModel:
    """Softmax regression over hashed byte pairs of a whole text."""

    domains: list[str]
    weights: np.ndarray  # FEATURES + 1 x domains

    def posteriors(self, texts: list[bytes]) -> np.ndarray:
        return _softmax(_features(texts) @ self.weights)


def _features(texts: list[bytes]) -> np.ndarray:
    out = np.ones((len(texts), FEATURES + 1), np.float32)
    for row, text in zip(out, texts):
        counts = np.zeros(FEATURES)
        for at in range(0, len(text), 1 << 20):  # a byte more, for the pair at the seam
            octets = np.frombuffer(text[at:at + (1 << 20) + 1], np.uint8).astype(np.uint16)
            counts += np.bincount((octets[:-1] * 157 + octets[1:] * 11) % FEATURES, minlength=FEATURES)
        pairs = np.log1p(counts)
        row[:-1] = pairs / max(np.linalg.norm(pairs), 1e-9) * 8
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    if not x.shape[1]:
        return x
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train_domains(texts: list[bytes], domains: list[str], rounds: int = 150, rate: float = 0.5) -> DomainModel:
    names = sorted(set(domains))
    truth = np.array([[d == n for n in names] for d in domains], np.float32)
    x, weights = _features(texts), np.zeros((FEATURES + 1, len(names)), np.float32)
    speed = np.zeros_like(weights)
    for _ in range(rounds):
        speed = 0.9 * speed - rate / 8 * (x.T @ (_softmax(x @ weights) - truth) / len(x) + 1e-4 * weights)
        weights += speed
    return DomainModel(names, weights)


def fit_domains(labelled: DataFrame, rows: int = 2000, seed: int = 0, least: int = 50) -> DomainModel:
    """Train on ``rows`` different rows of ``labelled`` (``text``, ``domain``), drawn by a seeded hash of the text.

    Copies of a row count once.  Of every domain, ``least`` rows are drawn in any case, or all if it has fewer.
    Rows without a domain are left out; if all are, the model knows no domains.  Only this bounded sample reaches the driver.
    """
    order = F.xxhash64(F.lit(seed), "text")
    labelled = labelled.where("domain is not null").select("text", "domain", order.alias("order"))
    # The places in the sample first, so that only texts of the sample leave their tasks.
    # Written first, so that each task passes on the first rows of a domain only, however common it is.
    places = materialize(labelled.select("order", "domain").distinct(), "domain-places")
    some = places.withColumn("slice", F.pmod("order", F.lit(64)))
    for within in (["domain", "slice"], ["domain"]):  # a common domain is ranked in slices first
        own = F.row_number().over(Window.partitionBy(*within).orderBy("order"))
        some = some.withColumn("n", own).where(F.col("n") <= least).drop("n")
    some = some.drop("slice")
    places = places.orderBy("order", "domain").limit(rows).union(some).distinct()
    drawn = labelled.join(F.broadcast(places), ["order", "domain"]).groupBy("order", "domain").agg(F.first("text").alias("text"))
    drawn = drawn.toPandas().sort_values(["order", "domain"])
    if drawn.empty:
        return DomainModel([], np.zeros((FEATURES + 1, 0), np.float32))
    return train_domains([encoded(x) for x in drawn["text"]], list(drawn["domain"]))


def expected_tokens(model: DomainModel, text: str | Column = "text") -> Column:
    """For each domain of the model, the words of a text times the probability that it belongs there."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(texts), 1000):
            own = [encoded(x) for x in texts[at:at + 1000]]
            words = np.array([len(x.split()) for x in own], float)
            out += list(model.posteriors(own) * words[:, None])
        return pd.Series(out)

    return of.asNondeterministic()(text)


def document_rates(documents: DataFrame, model: DomainModel, weights: dict[str, float], total: float | None = None,
                   least: float = 0.0, tolerance: float = 1e-4) -> DataFrame:
    """How often to use each document so that expected domain tokens match target weights.

    Minimises the squared distance between the expected tokens of each domain, summed over documents
    times their rates, and ``total * weights`` by projected gradient descent over all rates at once:
    each pass sums one number per domain on the cluster, each step changes a rate by its document's
    posteriors, and rates below ``least`` (0 or more) are set to it.  Distances are measured relative to how
    the domains overlap, for which a step of one always descends.  ``total`` defaults to the least number of
    tokens at which no domain has to fall below rate ``least``, or with ``least`` 0 to all tokens.

    Returns ``doc_id, tokens, expected, rate``.  A domain without weight gets 0; weights are scaled to
    sum 1.  Steps end when they bring totals less than ``tolerance`` of all tokens closer, which is far below what using
    documents a whole number of times adds.  A document without words has no influence and keeps the starting rate, which is ``least`` if that isn't 0.
    Repeated rows are rated one by one; an empty table gives no rows.  If the model knows none of the domains
    with a weight, there is nothing to balance and every document is used once, or ``least`` times if that is more.
    """
    if least < 0 or min(weights.values()) < 0 or not any(weights.values()):
        raise ValueError("least and weights must be at least 0, and a domain needs a weight")
    if unknown := sorted(d for d, w in weights.items() if w > 0 and d not in model.domains):
        warnings.warn(f"the model has no domain {', '.join(unknown)}; the other weights are scaled to sum 1", stacklevel=2)
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), expected_tokens(model).alias("expected"))
    tokens = F.aggregate("expected", F.lit(0.0), lambda a, x: a + x)
    rows = materialize(rows.withColumn("tokens", tokens), "mixing")
    share = np.array([weights.get(d, 0.0) for d in model.domains])
    if not share.sum():
        return rows.select("doc_id", "text_key", "tokens", "expected", F.lit(float(max(least, 1))).alias("rate"))
    share = share / share.sum()

    n = range(len(model.domains))
    belongs = [F.when(F.col("tokens") > 0, F.col("expected")[d] / F.col("tokens")).otherwise(0.0) for d in n]
    sums = rows.agg(*[F.sum(F.col("expected")[d]) for d in n], *[F.sum(F.col("expected")[a] * belongs[b]) for a in n for b in n]).first()
    found = np.array([x or 0.0 for x in sums])
    have, overlap = found[:len(n)], np.linalg.pinv(found[len(n):].reshape(len(n), len(n)), rcond=1e-9)
    if total is None:
        total = max(have.sum(), least * max((h / s for h, s in zip(have, share) if s > 0), default=0))
    # From the lowest rates allowed, steps mostly lead upwards and seldom against the bound.
    goal, start = total * share, least or (total / have.sum() if have.sum() else 1.0)

    steps: list[np.ndarray] = []

    def rate() -> Column:
        if not steps:
            return F.lit(float(start))
        taken = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
        return F.aggregate(taken, F.lit(float(start)), lambda r, y: F.greatest(
            F.lit(float(least)), r - sum((belongs[d] * y[d] for d in n), F.lit(0.0))))

    off = np.inf
    while have.sum():
        reached = rows.select(rate().alias("rate"), "expected").agg(*[F.sum(F.col("rate") * F.col("expected")[d]) for d in n]).first()
        gap = np.array(list(reached)) - goal
        before, off = off, float(np.sqrt(max(0.0, gap @ overlap @ gap)) / np.sqrt(total))
        if off < tolerance or before - off < tolerance:
            break
        steps.append(overlap @ gap)
    return rows.select("doc_id", "text_key", "tokens", "expected", rate().alias("rate"))


def whole_copies(rate: str | Column, seed: int = 0) -> Column:
    """A rate as a number of uses: its whole part, and one more with the probability of the rest, by a seeded hash."""
    rate = F.col(rate) if isinstance(rate, str) else rate
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_key"), F.lit(1 << 30)) / F.lit(1 << 30)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("int")
