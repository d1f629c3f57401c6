"""The filter audit against filters applied one after the other."""

import random
import re
from collections import Counter
from itertools import permutations

from document_tables import documents
from tickerlens.llm.filter_audit import audit_filters

LETTERS = "ABCDE"


def fails(docs):
    """The filters that each (doc_id, text) fails, by their plain definitions."""
    out = []
    for name, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": any(i is not None and (name is None or i < name) and (t or "") == text for i, t in docs),
        }
        out.append({f for f, bad in found.items() if bad})
    return out


def plain_audit(rows, labels):
    """(part, order, step) -> counts, removing documents step by step."""
    failed = fails([(r["doc_id"], r["text"]) for r in rows])
    out, total = {}, Counter()
    for part in {r["source"] or "" for r in rows}:
        mine = [i for i, r in enumerate(rows) if (r["source"] or "") == part]
        for order in map("".join, permutations(LETTERS)):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in failed[i]]
                lost = [sum((rows[i]["doc_id"], label) in labels for i in gone) for label in ("quality", "toxic")]
                redundant = sum(f in failed[i] for i in mine) - len(gone)
                left = [i for i in left if f not in failed[i]]
                out[part, order, step] = [len(left), len(gone), redundant, sum(failed[i] == {f} for i in mine), *lost]
                total[part, f] += len(gone)
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_equals_filters_applied_in_turn(spark, documents):
    rng = random.Random(8)
    word = lambda n: "".join(rng.choices("abcdefé", k=n))
    texts = []
    for _ in range(150):
        words = [word(rng.choice([1, 6])) for _ in range(rng.choice([5, 49, 50, 51, 90]))]
        words = [w.upper() if rng.random() < rng.choice([0.02, 0.2]) else w for w in words]
        texts.append(rng.choice([" ", "\n", "  "]).join(words) + rng.choice(["", "", " #", "|"]))
    texts += [None, "", " ", *texts[:40], *texts[:5], "a b " * 40_000]
    docs = documents(texts).selectExpr("nullif(doc_id, 3) as doc_id", "text", "source", "'x' as digest", "1 as failed")
    docs = docs.unionByName(docs.filter("doc_id in (7, 8, 170) or doc_id is null"))
    labels = [(i, rng.randrange(2), rng.randrange(2)) for i in range(0, 190, 2)] + [(4, 1, 1), (9_999, 1, 1), (12, None, None)]
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    marked = {(i, "quality") for i, q, _ in labels if q} | {(i, "toxic") for i, _, t in labels if t}
    found = audit_filters(docs, table).collect()
    expected = plain_audit([r.asDict() for r in docs.collect()], marked)
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected and len(found) == len(expected)


def test_no_documents(spark, documents):
    assert audit_filters(documents([]), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
