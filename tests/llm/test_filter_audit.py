"""The filter audit against applying every order of the filters to the documents one by one."""

import random
import re
from itertools import permutations

from vectorloom.llm.filter_audit import audit_filters
from vectorloom.session import ship_package


def fails(rows, i):
    doc_id, text, _ = rows[i]
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    copy = any(doc_id is not None and d is not None and d < doc_id and (t or "") == text for d, t, _ in rows)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}


def slow_audit(rows, labels):
    out = {}
    failed = [fails(rows, i) for i in range(len(rows))]
    for part in {s or "" for _, _, s in rows}:
        own = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i in left if failed[i][f]]
                left = [i for i in left if not failed[i][f]]
                total[f] += len(gone)
                quality, toxic = ([labels.get(rows[i][0], (0, 0))[k] for i in gone] for k in (0, 1))
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(failed[i][f] for i in own) - len(gone),
                    sum(failed[i][f] and sum(failed[i].values()) == 1 for i in own), quality.count(1), toxic.count(1)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def test_every_order_equals_filtering_one_by_one(spark):
    ship_package(spark)
    rng = random.Random(4)
    texts = [None, "", "   ", "É" * 30 + "A"]
    for n in (3, 199, 200, 201, 260):
        for words in (5, 90, 150, 4000):
            texts.append(" ".join(f"w{rng.randrange(words)}" for _ in range(n)) + rng.choice(["", " #", " SHOUT" * 9, "\tA|B\x0b"]))
    rows = [(i, rng.choice(texts), rng.choice(["a", "b", "", None])) for i in range(90)]
    rows += [rows[5], rows[5], (5, rows[5][1], "b"), (None, rows[5][1], "a"), (None, None, "only")]
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in range(0, 90, 2)}
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "doc_id long, text string, source string, mask int, good string")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(7, None, None)], "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: list(r)[3:] for r in audit_filters(docs.repartition(3), marks.union(marks)).collect()}
    assert found == slow_audit(rows, labels)
    assert audit_filters(docs.limit(0), marks).count() == 0
