"""Reports agree with brute-force computations from the row-by-row model."""

import datetime as dt
import os
from collections import defaultdict

import pytest

import model
from conftest import data_root
from tickerlens.functions.html import listing_page
from tickerlens.functions.names import name_score
from tickerlens.plans import crawl_reports, learned, match_reports, news_reports
from tickerlens.plans.context import Inputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def _news_orgs(folder):
    arts, _ = model.articles(folder)
    return arts, {o.replace("Incorporated", "Inc") for a in arts.values() if a["status"] == "news"
                  for o in a["nes"].get("ORGANIZATION", [])}


def test_page_flags_and_budget(spark, folder):
    pages = model.crawl_pages(model.valid_pages(model.load(folder, "listings")))
    want = {(p["crawl_id"], p["page_no"]): (p["empty"], p["last_title"], p["repeated"], p["strikes"], p["prior"], p["kept"])
            for p in pages}
    rep = {(r.crawl_id, r.page_no): r for r in crawl_reports.repeated_pages(spark, folder).collect()}
    bud = {(r.crawl_id, r.page_no): r for r in crawl_reports.pages_within_budget(spark, folder).collect()}
    got = {k: (rep[k].empty, rep[k].last_title, rep[k].repeated, bud[k].strikes, bud[k].prior_strikes, bud[k].kept)
           for k in rep}
    assert got == want


def test_crawl_counts(spark, folder):
    pages = model.crawl_pages(model.valid_pages(model.load(folder, "listings")))
    want = {}
    seen = defaultdict(set)
    for p in sorted(pages, key=lambda p: (p["crawl_id"], p["page_no"])):
        c = want.setdefault(p["crawl_id"], [p["provider"], 0, 0, 0, 0, 0])
        c[1] += 1
        if p["kept"]:
            c[2] += 1
            c[3] += len(p["items"])
            for it in p["items"]:
                if it["has_anchor"]:
                    link = model.resolve(it["href"])
                    if link in seen[p["crawl_id"]]:
                        c[5] += 1
                    else:
                        seen[p["crawl_id"]].add(link)
                        c[4] += 1
    got = {r.crawl_id: [r.provider, r.pages, r.kept_pages, r.items, r.links, r.duplicates]
           for r in crawl_reports.crawl_counts(spark, folder).collect()}
    assert got == want


def test_pagination_chain_walk(spark, folder):
    pages = model.valid_pages(model.load(folder, "listings"))
    by_crawl = defaultdict(list)
    for p in pages:
        by_crawl[p["crawl_id"]].append(p)
    want = set()
    for crawl, ps in by_crawl.items():
        cur = min(ps, key=lambda p: (p["fetched_at"], p["page_no"]))
        for n in range(100):
            want.add((crawl, n, cur["url"]))
            if cur["html"] is None:
                break
            nxt = listing_page(cur["html"])[2]
            cands = [q for q in ps if q["url"] == nxt and q["fetched_at"] > cur["fetched_at"]]
            if nxt is None or not cands:
                break
            cur = min(cands, key=lambda q: (q["fetched_at"], q["page_no"]))
    got = {(r.crawl_id, r.chain_no, r.url) for r in crawl_reports.pagination_chain(spark, folder).collect()}
    assert got == want


def _link_keys(df):
    return sorted((r.crawl_id, r.link, r.page_no, r.position) for r in df.collect())


def test_recent_memory_equals_first_seen_under_capacity(spark, folder):
    assert _link_keys(crawl_reports.links_recent_dedup(spark, folder)) == _link_keys(
        crawl_reports.links_first_seen(spark, folder)
    )


def test_provider_link_overlap(spark, folder):
    links, _, _ = model.discover(folder)
    sets = defaultdict(set)
    for l in links:
        sets[l["provider"]].add(l["link"])
    want = {}
    for a in sets:
        for b in sets:
            if a < b and sets[a] & sets[b]:
                shared = len(sets[a] & sets[b])
                total = len(sets[a] | sets[b])
                want[(a, b)] = (shared, total, shared / total)
    got = {(r.provider_a, r.provider_b): (r.shared, r.total, r.jaccard)
           for r in crawl_reports.provider_link_overlap(spark, folder).collect()}
    assert got == want


def test_symbol_cooccurrence_and_coverage(spark, folder):
    arts, _ = model.articles(folder)
    pairs = defaultdict(int)
    cover = defaultdict(lambda: [set(), 0])
    for url, a in arts.items():
        if a["status"] != "news" or not a["symbols"]:
            continue
        syms = sorted(set(a["symbols"]))
        for i, x in enumerate(syms):
            for y in syms[i + 1:]:
                pairs[(x, y)] += 1
        for s in a["symbols"]:
            cover[s][0].add(url)
            cover[s][1] += 1
    got = {(r.symbol_a, r.symbol_b): r.pages for r in news_reports.symbol_cooccurrence(spark, folder).collect()}
    assert got == dict(pairs)
    got_cover = {r.symbol: (r.pages, r.mentions) for r in news_reports.symbol_coverage(spark, folder).collect()}
    assert got_cover == {s: (len(v[0]), v[1]) for s, v in cover.items()}


def test_org_alias_groups(spark, folder):
    _, orgs = _news_orgs(folder)
    parent = {o: o for o in orgs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ordered = sorted(orgs)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1:]:
            if name_score(a, b) >= 90 or name_score(b, a) >= 90:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for o in orgs:
        groups[find(o)].append(o)
    want = {o: (min(g), len(g)) for g in groups.values() for o in g}
    got = {r.org_key: (r.group_key, r.group_size) for r in match_reports.org_alias_groups(spark, folder).collect()}
    assert got == want


def _labels(folder):
    latest = {}
    for j in model.load(folder, "match_judgments"):
        k = (j["organization"], j["symbol"])
        cand = (j["judged_at"], j["judgment_id"], j["is_match"])
        if k not in latest or cand > latest[k]:
            latest[k] = cand
    return {k: v[2] for k, v in latest.items()}


def test_match_threshold_evaluation(spark, folder):
    names = dict(model.securities(folder))
    labels = _labels(folder)
    want = {}
    for t in range(80, 101):
        c = [0, 0, 0, 0]
        for (org, sym), truth in labels.items():
            pred = sym in names and name_score(org.replace("Incorporated", "Inc"), names[sym]) >= t
            c[0 if pred and truth else 1 if pred else 2 if truth else 3] += 1
        tp, fp, fn, tn = c
        want[t] = (tp, fp, fn, tn, tp / (tp + fp) if tp + fp else None, tp / (tp + fn) if tp + fn else None)
    got = {r.threshold: (r.tp, r.fp, r.fn, r.tn, r.precision, r.recall)
           for r in match_reports.match_threshold_evaluation(spark, folder).collect()}
    assert got == want


def test_name_pair_scores(spark, folder):
    names = dict(model.securities(folder))
    want = {j["judgment_id"]: (names.get(j["symbol"]), name_score(j["organization"], names.get(j["symbol"])))
            for j in model.load(folder, "match_judgments")}
    got = {r.judgment_id: (r.match_name, r.score) for r in match_reports.name_pair_scores(spark, folder).collect()}
    assert got == want


def test_learned_matcher_beats_rule_on_held_out_pairs(spark, folder):
    inp = Inputs.of(spark, folder)
    mdl, train, held = learned.trained_matcher(inp.table("match_judgments"), inp.securities())
    scored = learned.predict(mdl, held).collect()
    assert train.count() + len(scored) == len(_labels(folder))
    learned_ok = sum((r.p_match >= 0.5) == bool(r.label) for r in scored)
    rule_ok = sum(((r.s_raw * 100) >= 90) == bool(r.label) for r in scored)
    assert learned_ok >= rule_ok
    pos = [r.p_match for r in scored if r.label]
    neg = [r.p_match for r in scored if not r.label]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc >= 0.9
    out = learned.learned_name_matcher(spark, folder).collect()
    assert out and all(0.0 <= r.p_match <= 1.0 for r in out)


def test_approx_reports_within_stated_error(spark, folder):
    links, _, _ = model.discover(folder)
    exact = defaultdict(set)
    for l in links:
        exact[l["provider"]].add(l["link"])
    got = {r.provider: r.distinct_links for r in crawl_reports.approx_distinct_links(spark, folder).collect()}
    assert set(got) == set(exact)
    for p, v in got.items():
        assert abs(v - len(exact[p])) <= 0.05 * len(exact[p])
    arts, _ = model.articles(folder)
    pages = [a for a in arts.values() if a["status"] == "news"]
    counts = defaultdict(int)
    for a in pages:
        for s in set(a["symbols"] or []):
            counts[s] += 1
    top = {r.symbol: r.pages for r in news_reports.approx_top_symbols(spark, folder).collect()}
    n = len(pages)
    assert len(top) <= 20
    for s, v in top.items():
        assert abs(v - counts[s]) <= 0.01 * n
    kth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    for s, c in counts.items():
        if c > kth + 0.01 * n:
            assert s in top


def test_duplicate_article_bodies(spark, folder):
    import hashlib

    arts, _ = model.articles(folder)
    groups = defaultdict(list)
    for url, a in arts.items():
        if a["status"] != "no_content":
            groups[hashlib.sha256(a["content"].encode("utf-8")).hexdigest()].append((url, a["cap"]["fetched_at"]))
    want = {h: (len(v), min(u for u, _ in v)) for h, v in groups.items() if len(v) >= 2}
    got = {r.body_sha256: (r.urls, r.first_url) for r in news_reports.duplicate_article_bodies(spark, folder).collect()}
    assert got == want


def test_provider_daily_links(spark, folder):
    links, _, pages = model.discover(folder)
    kept = {(p["crawl_id"], p["page_no"]): (p["provider"], p["fetched_at"].date()) for p in pages if p["kept"]}
    want = defaultdict(lambda: [0, 0])
    for key, (prov, day) in kept.items():
        want[(prov, day)][0] += 1
    for l in links:
        prov, day = kept[(l["crawl_id"], l["page_no"])]
        want[(prov, day)][1] += 1
    got = {(r.provider, r.day): [r.pages, r.links] for r in news_reports.provider_daily_links(spark, folder).collect()}
    assert got == dict(want)


def test_symbol_daily_mentions_in_utc_days(spark, folder):
    arts, _ = model.articles(folder)
    want = defaultdict(set)
    for url, a in arts.items():
        if a["status"] == "news" and a["symbols"]:
            day = a["cap"]["fetched_at"].astimezone(dt.timezone.utc).date()
            for s in set(a["symbols"]):
                want[(s, day)].add(url)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = {(r.symbol, r.day): r.pages for r in news_reports.symbol_daily_mentions(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == {k: len(v) for k, v in want.items()}


def test_a_file_that_lands_later_is_read(spark, sf001, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(folder, "listings.parquet"))
    for name in ("providers", "captures", "securities", "gazetteer"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    listings = spark.read.parquet(os.path.join(sf001, "listings.parquet"))
    half = listings.filter("crawl_id % 2 = 0")
    half.write.mode("append").parquet(os.path.join(folder, "listings.parquet"))
    before = crawl_reports.links_first_seen(spark, folder).count()
    listings.filter("crawl_id % 2 = 1").write.mode("append").parquet(os.path.join(folder, "listings.parquet"))
    assert before < crawl_reports.links_first_seen(spark, folder).count() == crawl_reports.links_first_seen(spark, sf001).count()
