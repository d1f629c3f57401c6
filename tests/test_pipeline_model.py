"""The Spark plans agree with a row-by-row model of the job on the landed tables."""

import os

import pytest

import model
from conftest import data_root
from tickerlens.plans import crawl_reports, match_reports, news_reports

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return os.path.join(data_root(), request.param)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_discover_links_match_model(spark, folder):
    links, rejects, _ = model.discover(folder)
    cols = ["crawl_id", "provider", "page_no", "position", "link", "title", "date"]
    got = _rows(crawl_reports.discover_links(spark, folder), cols)
    want = sorted(tuple(l[c] for c in cols) for l in links)
    assert got == want
    assert len(got) > 0


def test_enrich_news_matches_model(spark, folder):
    news, rejects = model.enrich(folder)
    df = news_reports.enrich_news(spark, folder)
    got = {
        (r.crawl_id, r.page_no, r.position): (r.link, r.content, {k: list(v) for k, v in r.nes.items()}, r.symbols)
        for r in df.collect()
    }
    want = {(n["crawl_id"], n["page_no"], n["position"]): (n["link"], n["content"], n["nes"], n["symbols"]) for n in news}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k
    assert any(v[3] is None for v in want.values()) or folder.endswith("sf0.001")


def test_every_link_has_one_outcome(spark, folder):
    links, _, _ = model.discover(folder)
    news, rejects = model.enrich(folder)
    acc = {r.outcome: r.links for r in news_reports.link_accounting(spark, folder).collect()}
    assert sum(acc.values()) == len(links)
    assert acc["news"] == len(news)
    for reason in ("fetch_failed", "no_content", "no_entities"):
        assert acc[reason] == sum(1 for r in rejects if r[3] == reason)


def test_reject_ledger_matches_model(spark, folder):
    _, disc_rejects, _ = model.discover(folder)
    _, link_rejects = model.enrich(folder)
    df = news_reports.reject_ledger(spark, folder)
    got_pages = list(
        (r.provider, r.crawl_id, r.page_no, r.position, r.link, r.stage, r.reason)
        for r in df.collect()
        if r.stage in ("listing", "item")
    )
    assert sorted(got_pages, key=str) == sorted(disc_rejects, key=str)
    got_links = sorted((r.crawl_id, r.page_no, r.position, r.reason) for r in df.collect() if r.stage not in ("listing", "item"))
    assert got_links == sorted(link_rejects)


def test_company_mentions_match_model(spark, folder):
    news, _ = model.enrich(folder)
    _, cache = model.articles(folder, {n["link"] for n in news})
    want = set()
    for n in news:
        for org in n["nes"].get("ORGANIZATION", []):
            best = cache[org.replace("Incorporated", "Inc")]
            if best is not None and best[0] >= model.THRESHOLD:
                want.add((n["crawl_id"], n["page_no"], n["position"], n["link"], org, best[1], best[0]))
    got = set(_rows(news_reports.company_mentions(spark, folder),
                    ["crawl_id", "page_no", "position", "link", "organization", "symbol", "score"]))
    assert got == want


def test_best_symbol_matches_brute_force(spark, folder):
    arts, _ = model.articles(folder)
    secs = model.securities(folder)
    orgs = {o.replace("Incorporated", "Inc") for a in arts.values() if a["status"] == "news"
            for o in a["nes"].get("ORGANIZATION", [])}
    want = {o: model.best_match(o, secs) for o in orgs}
    got = {r.org_key: (r.score, r.symbol) for r in match_reports.best_symbol(spark, folder).collect()}
    assert got == {o: b for o, b in want.items() if b is not None}
    fuzzy = {(r.org_key, r.symbol): r.score for r in match_reports.fuzzy_name_join(spark, folder).collect()}
    brute = {}
    for o in orgs:
        for sym, name in secs:
            s = model.name_score(o, name)
            if s >= model.THRESHOLD:
                brute[(o, sym)] = s
    assert fuzzy == brute
