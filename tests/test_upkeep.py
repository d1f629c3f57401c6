"""Provider lists, other taggers, refreshed symbols and article revisions on small invented pages."""

import os

import pytest

from tickerlens import schemas
from tickerlens.functions.html import ParsedPage
from tickerlens.operators import articles as A
from tickerlens.operators import entities as E
from tickerlens.plans import article_reports
from tickerlens.plans.context import Inputs
from tickerlens.sources.tables import read_provider_list


def test_providers_from_a_text_file(spark, scratch):
    path = os.path.join(scratch, "providers.txt")
    urls = ["http://m.example/news/one", "http://m.example/news/two/?x=/three", "", "http://m.example/news/one", "http://m.example/", "http://m.example/news/One"]
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(urls))
    assert sorted(r.provider for r in read_provider_list(spark, path).collect()) == ["One", "one", "two"]


def test_another_tagger_takes_the_dictionarys_place(spark):
    pages = spark.createDataFrame(
        [("a", '<div class="body">Zed Corp rose<aside>Quux Ltd</aside></div>'), ("b", '<div class="body"></div>'), ("c", "<p>Zed Corp</p>")], "url string, html string"
    )
    gazetteer = spark.createDataFrame([("rose", "FLOWER")], "entity string, entity_type string")

    def capitals(texts):
        assert all(texts)
        return [[(w, "WORD", t.split().count(w)) for w in {w for w in t.split() if w[0].isupper()}] for t in texts]

    for drop, wanted in ((False, ["Corp", "Ltd", "Zed"]), (True, ["Corp", "Zed"])):
        rows = E.extract_and_tag(pages, gazetteer, A.BODY_SELECTORS, ["url"], tagger=capitals, drop_asides=drop).collect()
        found = {r.url: [f.entity for f in r.found] for r in rows}
        assert found == {"a": wanted, "b": [], "c": []}


def securities(spark, names):
    rows = [(symbol, name, "Q", "N", "N", "100", "N", "N") for symbol, name in names]
    return spark.createDataFrame(rows, schemas.SECURITIES)


def files(path):
    return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(path) for n in names if n.startswith("part-")}


@pytest.fixture()
def landed(spark, scratch):
    def land(captures, gazetteer):
        rows = [(url, "h", n, i, 200 if html else None, html, None if html else "timed out") for i, (url, n, html) in enumerate(captures)]
        table = spark.createDataFrame(rows, "url string, host string, attempt int, s long, status int, html string, error string")
        table = table.selectExpr("url", "host", "attempt", "timestamp_seconds(s) as fetched_at", "status", "html", "error")
        table.write.parquet(f"{scratch}/captures.parquet")
        spark.createDataFrame(gazetteer, schemas.GAZETTEER).write.parquet(f"{scratch}/gazetteer.parquet")
        return scratch

    return land


def suggestions_by_loop(pages):
    """The best selector per host, one page and one candidate at a time."""
    missed, cover = {}, {}
    for host, html in pages:
        page = ParsedPage(html)
        if any(page.first_matching(s) for s in A.BODY_SELECTORS):
            continue
        missed[host] = missed.get(host, 0) + 1
        length = lambda text: sum(not c.isspace() for c in text)
        body = page.first_matching("body")
        whole = length(page.text(body)) if body else length("".join(c for c, s in zip(page.chunks, page.chunk_in_script) if not s))
        for name in {f".{c}" for el in page.elements for c in el.classes} | {f"#{el.id}" for el in page.elements if el.id}:
            n = length(page.text(page.first_matching(name)))
            if n and n >= whole / 2:
                cover.setdefault(host, {}).setdefault(name, []).append(n)
    best = {h: min((-len(ns), sum(ns), name) for name, ns in c.items()) for h, c in cover.items()}
    return {h: (best[h][2], n, -best[h][0]) if h in best else (None, n, 0) for h, n in missed.items()}


def test_suggested_selectors_cover_most_missed_pages(spark, sf01):
    story = '<body><p>menu</p><div class="wrap {0}" id="{0}"><h1>News</h1><div class="text x">{1}</div></div><script>var long = "{1}{1}"</script></body>'
    pages = [
        ("a", story.format("p1", "word " * 20)), ("a", story.format("p2", "word " * 30)), ("a", '<div class="body">known</div>'),
        ("b", "<p>no class</p>"), ("b", ""), ("c", '<div class="story">known</div>'), ("d", '<i class="z">ab</i><i class="y">cd</i>'),
        ("e", '<div class="first"> \u00a0 </div><div class="first">later text</div>'),
    ]
    expected = {"a": (".text", 2, 2), "b": (None, 2, 0), "d": (".y", 1, 1), "e": (None, 1, 0)}
    assert suggestions_by_loop(pages) == expected
    found = A.suggest_selectors(spark.createDataFrame(pages + [("f", None)], "host string, html string")).collect()
    assert {r.host: (r.selector, r.missed, r.covered) for r in found} == expected and len(found) == 4

    captures = Inputs.of(spark, sf01).attempts()
    firsts = A.first_successful_capture(captures, extra=("host",)).filter("html IS NOT NULL").select("host", "html").collect()
    found = {r.host: (r.selector, r.missed, r.covered) for r in article_reports.selector_suggestions(spark, sf01).collect()}
    assert found and found == suggestions_by_loop(firsts)
