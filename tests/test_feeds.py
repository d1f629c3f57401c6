"""Fetch planning and company feeds agree with plain loops over the rows they start from."""

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import pytest

from conftest import data_root
from tickerlens.plans import article_reports, crawl_reports, fetch_planning, news_feeds, news_reports

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def captures(spark, folder):
    by_url = defaultdict(list)
    for r in article_reports.capture_scan(spark, folder).drop("html").collect():
        by_url[r.url].append(r)
    return by_url


def _page_times(spark, folder):
    pages = crawl_reports.listing_scan(spark, folder).select("crawl_id", "page_no", "fetched_at")
    return {(r.crawl_id, r.page_no): r.fetched_at for r in pages.collect()}


def test_fetch_worklist(spark, folder, captures):
    want = {}
    for link in {r.link for r in crawl_reports.discover_links(spark, folder).collect()}:
        tries = sorted(captures.get(link, []), key=lambda r: r.attempt)
        if all(r.error is not None and r.attempt < 5 for r in tries):
            want[link] = (tries[-1].attempt + 1, tries[-1].error) if tries else (1, None)
    rows = fetch_planning.fetch_worklist(spark, folder, batch_size=7).collect()
    assert {r.link: (r.next_attempt, r.last_error) for r in rows} == want and len(rows) == len(want)
    sizes = Counter(r.batch for r in rows)
    assert sorted(sizes) == list(range(math.ceil(len(rows) / 7)))
    assert all(sizes[b] == 7 for b in range(len(sizes) - 1))


def test_stale_links(spark, folder, captures):
    as_of = max(r.fetched_at for rows in captures.values() for r in rows)
    want = {}
    for link in {r.link for r in crawl_reports.discover_links(spark, folder).collect()}:
        fetched = [r.fetched_at for r in captures.get(link, []) if r.error is None]
        if fetched and as_of - max(fetched) > 30 * DAY:
            want[link] = (max(fetched), (as_of - max(fetched)) // DAY)
    rows = fetch_planning.stale_link_report(spark, folder).collect()
    assert {r.link: (r.last_fetched, r.age_days) for r in rows} == want and len(rows) == len(want)


def _published(spark, folder):
    times = _page_times(spark, folder)
    cites = {(r.crawl_id, r.page_no, r.position): r.cite for r in crawl_reports.listing_items(spark, folder).collect()}
    found = defaultdict(list)
    for r in crawl_reports.discover_links(spark, folder).collect():
        estimates = found[r.link]
        m = re.search(r"(?:^|[\W_])([0-9]{1,4}) (minute|hour|day)s? ago\Z", cites[r.crawl_id, r.page_no, r.position] or "", re.I)
        if m:
            estimates.append(times[r.crawl_id, r.page_no] - int(m[1]) * dt.timedelta(**{m[2].lower() + "s": 1}))
    return found


def test_publication_times(spark, folder):
    want = {link: (min(e, default=None), len(e)) for link, e in _published(spark, folder).items()}
    rows = news_feeds.news_publication_times(spark, folder).collect()
    assert {r.link: (r.published_at, r.readable) for r in rows} == want and len(rows) == len(want)
    assert any(n for _, n in want.values())


def test_company_feeds(spark, folder):
    times, published = _page_times(spark, folder), _published(spark, folder)
    stories = defaultdict(list)
    for r in news_reports.enrich_news(spark, folder).collect():
        for symbol in set(r.symbols or []):
            stories[symbol, r.link].append(((times[r.crawl_id, r.page_no], r.crawl_id, r.page_no, r.position), r.title, r.provider))
    feeds = defaultdict(list)
    for (symbol, link), rows in stories.items():
        first = min(rows)
        at = min(published[link], default=first[0][0])
        feeds[symbol].append((at, link, first[1], sorted({p for _, _, p in rows})))
    want = set()
    for symbol, feed in feeds.items():
        feed.sort(key=lambda s: s[1])
        feed.sort(key=lambda s: s[0], reverse=True)
        want |= {(symbol, i, link, title, at, tuple(who)) for i, (at, link, title, who) in enumerate(feed, 1)}
    rows = news_feeds.company_news_feed(spark, folder).collect()
    assert {(*r[:5], tuple(r.providers)) for r in rows} == want and len(rows) == len(want)


def test_mentions_by_provider_and_day(spark, folder):
    firsts = article_reports.first_successful_capture(spark, folder).selectExpr("url", "unix_micros(fetched_at) AS us").collect()
    day = {r.url: dt.date(1970, 1, 1) + dt.timedelta(days=r.us // (86400 * 10**6)) for r in firsts}
    links = defaultdict(set)
    for r in news_reports.enrich_news(spark, folder).collect():
        for symbol in r.symbols or []:
            links[symbol, r.provider, day[r.link]].add(r.link)
    rows = news_feeds.symbol_mentions_by_provider_day(spark, folder).collect()
    assert sorted(map(tuple, rows)) == sorted((*k, len(v)) for k, v in links.items())


def test_news_spikes(spark):
    start = dt.date(2026, 1, 1)
    counts = {("QUIET", 0): 1, ("NEW", 28): 3, ("NEW", 27): 0, ("LOW", 40): 2, ("NEW", 29): 3}
    counts |= {("FLAT", d): 3 for d in range(60)} | {("FLAT", 60): 4, ("EARLY", 27): 50}
    counts |= {("EDGE", d): 2 * (d % 2) for d in range(28)} | {("EDGE", 28): 4, ("EDGE", 29): 6}
    rows = [(s, start + d * DAY, n) for (s, d), n in counts.items() if n]
    want = {}
    for (s, d), n in counts.items():
        past = [counts.get((s, e), 0) for e in range(d - 28, d)]
        total, squares = sum(past), sum(x * x for x in past)
        over = 28 * n - total
        if d >= 28 and n >= 3 and over > 0 and over**2 > 9 * (28 * squares - total**2):
            want[s, start + d * DAY] = (n, total / 28, math.sqrt(28 * squares - total**2) / 28)
    got = news_feeds.spikes_of(spark.createDataFrame(rows, "symbol string, day date, pages long")).collect()
    assert {(r.symbol, r.day): pytest.approx((r.pages, r.expected, r.spread)) for r in got} == want
    # Four pages after a mean of 1 with a deviation of 1 only reach the bound.
    assert ("EDGE", start + 28 * DAY) not in want and ("NEW", start + 28 * DAY) in want and ("FLAT", start + 60 * DAY) in want
