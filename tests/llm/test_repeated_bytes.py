"""Repeated byte strings against comparing all strings of the length, on texts made up for the test."""

import random
from collections import Counter

import pytest

from vectorloom.llm import repeated_bytes
from vectorloom.session import ship_package


def slow(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = {j for i in range(len(t) - length + 1) if seen[t[i:i + length]] > 1 for j in range(i, i + length)}
        yield bytes(b for i, b in enumerate(t) if i not in gone), sum(i - 1 not in gone for i in gone), len(gone)


@pytest.mark.parametrize("length", [16, 40, 200])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, length):
    ship_package(spark)
    rng = random.Random(length)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 9))) for _ in range(900)]
    long = " ".join(rng.choice(words) for _ in range(1500))
    texts = [None, "", "short", "x" * (length - 1), "y" * length, "y" * (length + 1), "z" * 3 * length, "ab" * length, long]
    for _ in range(70):  # passages of all lengths around the one that counts, and copies with small changes
        a = rng.randrange(len(long) - 3 * length)
        piece = list(long[a:a + rng.choice([length - 2, length - 1, length, length + 1, 2 * length, 3 * length])])
        for _ in range(rng.randrange(3)):
            piece[rng.randrange(len(piece))] = rng.choice("?!é")
        around = [" ".join(rng.choice(words) for _ in range(rng.randrange(40))) for _ in range(2)]
        texts.append("".join([around[0], *piece, around[1]]))
    texts += [texts[20], texts[30], texts[30] + "."]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, texts[9], "clash"), (12, texts[12], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(3)
    found = {(r.doc_id, bytes(r.kept), len(r.spans), sum(s.length for s in r.spans), r.n_bytes)
             for r in repeated_bytes.remove_repeated_bytes(docs, length).collect()}
    want = {(i, kept, spans, gone, len((t or "").encode())) for (i, t, _), (kept, spans, gone) in zip(rows, slow([r[1] for r in rows], length))}
    assert found == want
    assert repeated_bytes.remove_repeated_bytes(docs.limit(0), length).count() == 0


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    rng = random.Random(1)
    text = bytes(rng.choice(b"abcd") for _ in range(5000)) + b"e" * 700
    anchors = repeated_bytes.Anchors(200)
    whole = [tuple(column.tolist()) for column in next(anchors.find(text))]
    monkeypatch.setattr(repeated_bytes, "PIECE", 300)
    pieces = list(anchors.find(text))
    assert len(pieces) > 9 and [tuple(v for piece in pieces for v in piece[i].tolist()) for i in range(5)] == whole
