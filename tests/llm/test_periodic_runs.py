"""Periodic runs against comparing all words with all later ones, on texts made up for the test."""

import random
import re

from vectorloom.llm.periodic_runs import collapse_runs
from vectorloom.session import ship_package


def slow_runs(words, least):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                length = i + q - start
                if length >= max(least, 2 * q):
                    found.setdefault((start, length), q)  # a longer period of the same words is a multiple
                start = None
    return sorted((s, q, n) for (s, n), q in found.items())


def slow_collapse(words, runs):
    dropped = {i for s, q, n in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts():
    rng = random.Random(5)
    out = [None, "", " \n", "a " * 11, "a " * 12, "\tb\x0b" * 40, "a b " * 5 + "a", "é ñ " * 30, "no break " * 15, "x" * 50_000]
    for _ in range(60):  # few different words, so that runs meet and overlap
        out.append(" ".join(rng.choice("abc") for _ in range(rng.randrange(5, 90))))
    for period in (1, 2, 5, 6, 11, 12, 13, 23, 24, 25, 48, 97):
        for times in (1.9, 2, 2.1, 7.5):
            unit = [rng.choice("abcdefgh") + rng.choice("uvw") for _ in range(period)]
            around = [[f"w{rng.randrange(40)}" for _ in range(rng.randrange(60))] for _ in range(2)]
            out.append(" ".join(around[0] + [unit[i % period] for i in range(round(period * times))] + around[1]))
    a, b = "a", "a b"
    for _ in range(9):  # Fibonacci words hold very many runs
        a, b = b, f"{b} {a}"
    return [*out, b, out[5], "end " * 3000]


def test_runs_equal_brute_force(spark):
    ship_package(spark)
    rows = [(i, t, "clash") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows + [rows[5], (None, rows[5][1], "")], "doc_id long, text string, runs string").repartition(3)
    for least in (12, 5):
        found = collapse_runs(docs, least).collect()
        assert len(found) == len(rows) + 2
        for row in found:
            words = re.findall(r"[^\x20\x09-\x0D]+", rows[5 if row.doc_id is None else row.doc_id][1] or "")
            want = slow_runs(words, least) if len(words) < 3000 else [(0, 1, 3000)]
            assert [(r.start, r.period, r.length) for r in row.runs] == want, row.doc_id
            assert row.text == slow_collapse(words, want)
    assert collapse_runs(docs.limit(0)).count() == 0
