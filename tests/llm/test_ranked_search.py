"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from document_tables import documents
from tickerlens.llm import ranked_search

TERM = re.compile(r"[0-9a-z\u0080-\U0010FFFF]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    """(item_id, rank, doc_id, score) with every score worked out."""
    bags = [(name, Counter(terms(text))) for name, text in docs]
    bags = [(name, bag) for name, bag in bags if bag]
    documents, words = len(bags), sum(b.total() for _, b in bags)
    holding = Counter(t for _, bag in bags for t in bag)
    out = []
    for item, text in set(items):
        scores = []
        for name, bag in bags:
            m = 75 + 25 * bag.total() * documents // words
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                for t in terms(text) if bag[t]
            )
            if score > 0:
                scores.append((-score, name is None, name))
        out += [(item, rank, name, -score) for rank, (score, _, name) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


# Made-up words, common and rare ones.
WORDS = [f"w{i}" for i in range(200)] + ["É1", "Ünd"]


def made_up(rng, sizes):
    return " ".join(WORDS[min(int(rng.paretovariate(0.4)) - 1, 150) + rng.randrange(50)] for _ in range(rng.choice(sizes)))


@pytest.mark.parametrize("pass_bytes", [1 << 20, 400])
def test_equals_scoring_all_documents(spark, documents, pass_bytes):
    rng = random.Random(5)
    texts = [made_up(rng, [3, 20, 60]) for _ in range(300)]
    texts += [None, "", "?", texts[0], texts[0].upper(), "w3 " * 30_000, "w3 w3 w150"]
    items = [(i, made_up(rng, [1, 5, 30])) for i in range(20)] + [(30, None), (31, ""), (32, "absent"), (33, texts[0]), (33, texts[0]), (34, "w3")]
    docs = documents(texts).selectExpr("nullif(doc_id, 5) as doc_id", "text", "'x' as item_id", "1 as score")
    found = ranked_search.best_documents(docs.repartition(3), spark.createDataFrame(items, "item_id long, text string"), 7, pass_bytes).collect()
    assert sorted(map(tuple, found)) == plain_ranking([(r["doc_id"], r["text"]) for r in docs.collect()], items, 7)


def test_many_small_blocks_lose_nothing(monkeypatch):
    monkeypatch.setattr(ranked_search, "PART_POSTINGS", 3_000)
    monkeypatch.setattr(ranked_search, "BLOCK_ROWS", 4)
    rng = random.Random(6)
    docs = [(i, made_up(rng, [3, 20, 60])) for i in range(1_000)]
    items = [(i, made_up(rng, [1, 5, 30])) for i in range(60)]
    queries = ranked_search.Queries(pa.array([t for _, t in items]))
    bags = [set(terms(t)) for _, t in docs]
    lengths, _, word, _ = ranked_search.postings(queries.vocabulary, pa.array([t for _, t in docs]))
    weight = [math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * n + 1))) for n in np.bincount(word, minlength=len(queries.vocabulary)).tolist()]
    weights = ranked_search.Weights(len(docs), int(lengths.sum()), np.array(weight))
    batches = [pa.RecordBatch.from_pydict({"doc_id": [i], "text": [t]}) for i, t in docs]
    best = ranked_search.answers_of(iter(batches), queries, weights, 5)
    found = [(i, rank, d, s) for i, (scores, ids) in enumerate(best) for rank, (s, d) in enumerate(zip(scores.tolist(), ids.tolist(), strict=True), 1)]
    assert found == plain_ranking(docs, items, 5)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_documents(documents([]), items).count() == 0
    assert ranked_search.best_documents(documents([None, ""]), items).count() == 0
    assert ranked_search.best_documents(documents(["a"]), items.filter("false")).count() == 0
