"""A plain-Python, row-by-row model of the crawl-to-news job, used as a test oracle.

It follows the job's rules literally with loops over sorted rows (one crawl
at a time, one URL at a time) and scores every organisation against every
security, so it shares no planning, joins, windows or pruning with the Spark
plans it checks.  Only the small per-document helpers (HTML parsing, tagging,
the name score) are shared; they have their own unit tests.
"""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq

from tickerlens.functions.html import choose_body, listing_page
from tickerlens.functions.names import name_score
from tickerlens.functions.tagging import Dictionary
from tickerlens.operators.articles import BODY_SELECTORS

ROOT = "http://markets.example"
PREFIX = "/news"
RETRY = 5
THRESHOLD = 90
MISSING = (None, "", "NA", "N/A")
DESCRIPTIVE = ["security_name", "market_category", "test_issue", "financial_status", "round_lot_size", "etf", "next_shares"]


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def valid_pages(listings):
    seen = {}
    for r in listings:
        if None in (r["crawl_id"], r["provider"], r["page_no"], r["url"], r["fetched_at"], r["load_timeout"]):
            continue
        if r["page_no"] < 0:
            continue
        seen.setdefault((r["crawl_id"], r["page_no"]), r)
    return list(seen.values())


def cite_date(cite):
    if cite is None:
        return ""
    parts = cite.split("-")
    return parts[1] if len(parts) > 1 else ""


def resolve(href):
    if href is not None and href.startswith(PREFIX):
        return ROOT + href
    return href


def crawl_pages(pages):
    """Per crawl, pages in page order with items, flags, strikes and the budget cut."""
    by_crawl = defaultdict(list)
    for p in pages:
        by_crawl[p["crawl_id"]].append(p)
    out = []
    for crawl, ps in by_crawl.items():
        ps.sort(key=lambda p: p["page_no"])
        prev_title = None
        strikes_so_far = 0
        for p in ps:
            items, last_title, next_href = listing_page(p["html"])
            empty = p["html"] is None or not items
            repeated = False
            if not empty:
                repeated = bool(prev_title) and prev_title == last_title
                prev_title = last_title
            strikes = 1 if empty else int(repeated) + int(p["load_timeout"])
            kept = strikes_so_far <= RETRY
            out.append(dict(p, items=items, empty=empty, repeated=repeated, strikes=strikes,
                            prior=strikes_so_far, kept=kept, last_title=None if empty else last_title))
            strikes_so_far += strikes
    return out


def discover(folder):
    providers = {r["provider"] for r in load(folder, "providers") if r["provider"] is not None}
    pages = [p for p in crawl_pages(valid_pages(load(folder, "listings"))) if p["provider"] in providers]
    links = {}
    rejects = []
    for p in sorted(pages, key=lambda p: (p["crawl_id"], p["page_no"])):
        if not p["kept"]:
            continue
        if p["html"] is None:
            rejects.append((p["provider"], p["crawl_id"], p["page_no"], None, None, "listing", "no_listing"))
            continue
        if not p["items"]:
            rejects.append((p["provider"], p["crawl_id"], p["page_no"], None, None, "listing", "empty_listing"))
        for it in p["items"]:
            if not it["has_anchor"]:
                rejects.append((p["provider"], p["crawl_id"], p["page_no"], it["position"], None, "item", "no_anchor"))
                continue
            link = resolve(it["href"])
            key = (p["crawl_id"], link)
            if key not in links:
                links[key] = dict(crawl_id=p["crawl_id"], provider=p["provider"], page_no=p["page_no"],
                                  position=it["position"], link=link, title=it["title"], date=cite_date(it["cite"]))
    return list(links.values()), rejects, pages


def first_captures(folder):
    best = {}
    for r in load(folder, "captures"):
        if None in (r["url"], r["host"], r["attempt"], r["fetched_at"]) or r["attempt"] < 1:
            continue
        if r["error"] is not None or r["attempt"] > RETRY:
            continue
        cur = best.get(r["url"])
        if cur is None or r["attempt"] < cur["attempt"]:
            best[r["url"]] = r
    return best


def securities(folder):
    import re

    out = []
    for r in load(folder, "securities"):
        if r["symbol"] is None or any(r[c] in MISSING for c in DESCRIPTIVE):
            continue
        name = re.sub(r"(?s)[ \t\n\x0b\f\r]*-.*", "", r["security_name"], count=1).replace("Incorporated", "Inc")
        out.append((r["symbol"], name))
    return out


def best_match(org_key, secs):
    best = None
    for symbol, name in secs:
        cand = (name_score(org_key, name), symbol)
        if best is None or cand > best:
            best = cand
    return best


def articles(folder, urls=None):
    """Per URL of interest: status, content, nes and symbols."""
    caps = first_captures(folder)
    d = Dictionary([(r["entity"], r["entity_type"]) for r in load(folder, "gazetteer")
                    if r["entity"] and r["entity_type"] is not None])
    secs = securities(folder)
    cache = {}
    out = {}
    for url, cap in caps.items():
        if urls is not None and url not in urls:
            continue
        _, content, _ = choose_body(cap["html"], BODY_SELECTORS)
        if not content:
            out[url] = dict(status="no_content", content=content, cap=cap)
            continue
        found = d.tag(content)
        if not found:
            out[url] = dict(status="no_entities", content=content, cap=cap)
            continue
        nes = defaultdict(set)
        for e, t, _ in found:
            nes[t].add(e)
        nes = {t: sorted(v) for t, v in nes.items()}
        symbols = None
        if "ORGANIZATION" in nes:
            symbols = []
            for org in nes["ORGANIZATION"]:
                key = org.replace("Incorporated", "Inc")
                if key not in cache:
                    cache[key] = best_match(key, secs)
                b = cache[key]
                if b is not None and b[0] >= THRESHOLD:
                    symbols.append(b[1])
        out[url] = dict(status="news", content=content, nes=nes, symbols=symbols, found=found, cap=cap)
    return out, cache


def enrich(folder):
    links, _, _ = discover(folder)
    arts, _ = articles(folder, {l["link"] for l in links})
    news, rejects = [], []
    for l in links:
        a = arts.get(l["link"])
        if a is None:
            rejects.append((l["crawl_id"], l["page_no"], l["position"], "fetch_failed"))
        elif a["status"] != "news":
            rejects.append((l["crawl_id"], l["page_no"], l["position"], a["status"]))
        else:
            news.append(dict(l, content=a["content"], nes=a["nes"], symbols=a["symbols"]))
    return news, rejects
