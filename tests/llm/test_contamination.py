"""Passages of test items in documents, against a plain search for every window."""

import random
import re

import pytest

from document_tables import documents
from tickerlens.llm.contamination import cut_words, find_items, without_items

TERM = re.compile(r"[0-9a-z\u0080-\U0010FFFF]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items, window):
    """Hit words and item ids by trying each window at each place."""
    words, hit, found = terms(text), set(), set()
    for name, item in items:
        parts = terms(item)
        size = min(window, len(parts))
        windows = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if parts else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                if name is not None:
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


def item_table(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("window, pass_bytes", [(3, 1 << 20), (3, 120), (10, 1 << 20)])
def test_equals_a_search_for_every_window(spark, documents, window, pass_bytes):
    # Made-up words from a small alphabet, so that items overlap, repeat themselves and each other.
    rng = random.Random(window + pass_bytes)
    items = [(i, " ".join(rng.choices("a b c d É".split(), k=rng.choice([1, 2, 3, 4, 9, 14])))) for i in range(1, 25)]
    items += [items[3], (40, items[5][1]), (None, "x y z"), (41, None), (42, " .,"), (43, "")]
    if window == 10:
        items = [i for i in items if len(terms(i[1])) >= 4]
    texts = [" ".join(rng.choices("a b c d É e".split(), k=rng.randrange(1, 60))) for _ in range(60)]
    texts += ["X, Y; z", None, "", "?!", items[8][1].upper() + "-q", " ".join(rng.choices("abcdq", k=30_000)), texts[0]]
    found = find_items(documents(texts), item_table(spark, items), ["doc_id"], window, pass_bytes).collect()
    assert len(found) == len(texts)
    for row in found:
        hits = [(h["begin"], h["end"]) for h in row["found"]["hits"]]
        assert all(a[1] < b[0] for a, b in zip(hits, hits[1:], strict=False))
        got = row["found"]["words"], sum(b - a for a, b in hits), row["found"]["items"]
        assert got == plain_hits(texts[row["doc_id"]], items, window), texts[row["doc_id"]]


def test_empty_tables(spark, documents):
    none = item_table(spark, [])
    assert find_items(documents(["a b"]), none, ["doc_id"]).first()["found"].asDict() == {"words": 2, "items": [], "hits": []}
    assert find_items(documents([]), item_table(spark, [(1, "a b")]), ["doc_id"]).count() == 0


def test_cutting_passages(spark, documents):
    item = "one two three four five six seven eight nine ten eleven"
    clean = "nothing of it is here, and it stays as it was"
    texts = [f"{clean}. {item.title()}! {clean}", item, clean, None, ""]
    docs = documents(texts).selectExpr("*", "'kept' as found", "source as row")
    left = without_items(docs, item_table(spark, [(1, item)]))
    assert left.schema == docs.schema
    rows = {r["doc_id"]: r for r in left.collect()}
    cut = f"{clean}. ! {clean}"
    assert {i: r["text"] for i, r in rows.items()} == {0: cut, 2: clean, 3: None, 4: ""}
    assert rows[0]["n_chars"] == len(cut) and {r["found"] for r in rows.values()} == {"kept"}


def test_cut_words():
    assert cut_words("a, b c. d", [(1, 3)]) == "a, . d"
