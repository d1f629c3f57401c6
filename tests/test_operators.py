"""Operators on small frames built by the tests, including odd rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tickerlens.functions import columns as C
from tickerlens.functions import names
from tickerlens.functions.names import name_score
from tickerlens.operators import articles as A
from tickerlens.operators import entities as E
from tickerlens.operators import listings as L
from tickerlens.operators import matching as M

T0 = dt.datetime(2026, 1, 1)


def test_column_functions(spark):
    rows = [("http://h/news/provider-x?a=1", "A - Mon 3", "/news/a"), ("http://h/x/", "A-B - x", "/newsletter"),
            ("http://h", "abc", "/video/a"), ("::bad url", None, None)]
    df = spark.createDataFrame(rows, "url string, cite string, href string")
    out = df.select(C.provider_slug("url").alias("slug"), C.cite_date("cite").alias("date"),
                    C.resolve_link("href", "http://r", "/news").alias("link")).collect()
    assert [r.slug for r in out] == ["provider-x", "", "", None]
    assert [r.date for r in out] == [" Mon 3", "B ", "", ""]
    assert [r.link for r in out] == ["http://r/news/a", "http://r/newsletter", "/video/a", None]


def test_name_normalisation(spark):
    df = spark.createDataFrame(
        [("Delta Labs Incorporated - Common Stock",), ("Tri-Star Mining Inc - Common Stock",), ("Plain Incorporated",),
         ("Line \n- break\nmore",), ("INCORPORATED Co",)], "n string")
    out = [r[0] for r in df.select(C.normalize_security_name("n")).collect()]
    assert out == ["Delta Labs Inc", "Tri", "Plain Inc", "Line", "INCORPORATED Co"]


def test_securities_load_drops_missing_and_footer(spark):
    cols = "symbol string, security_name string, market_category string, test_issue string, financial_status string, " \
           "round_lot_size string, etf string, next_shares string"
    rows = [
        ("AAA", "Acme Incorporated - Common Stock", "Q", "N", "N", "100", "N", "N"),
        ("BBB", "Beta Inc - Common Stock", "NA", "N", "N", "100", "N", "N"),
        ("CCC", "Gamma Inc - Common Stock", "Q", "N/A", "N", "100", "N", "N"),
        ("DDD", None, "Q", "N", "N", "100", "N", "N"),
        ("EEE", "Eps Inc", "Q", "", "N", "100", "N", "N"),
        ("FFF", "Phi Inc", " NA", "N", "N", "100", "N", "N"),
        ("File Creation Time: 0101", None, None, None, None, None, None, None),
    ]
    out = M.securities_load(spark.createDataFrame(rows, cols)).collect()
    assert sorted((r.symbol, r.match_name) for r in out) == [("AAA", "Acme Inc"), ("FFF", "Phi Inc")]


def _sightings(spark, crawls):
    rows = []
    for crawl, links in crawls.items():
        for i, link in enumerate(links):
            rows.append((crawl, "p", i // 3, i % 3, link, f"t{i}", "d"))
    return spark.createDataFrame(rows, "crawl_id long, provider string, page_no int, position int, link string, title string, date string")


def _order(df):
    rows = sorted(df.collect(), key=lambda r: (r.crawl_id, r.page_no, r.position))
    out = {}
    for r in rows:
        out.setdefault(r.crawl_id, []).append(r.link)
    return out


def test_first_seen_and_recent_memory_examples(spark):
    s = _sightings(spark, {1: list("abacab"), 2: ["a"]})
    assert _order(L.links_first_seen(s)) == {1: ["a", "b", "c"], 2: ["a"]}
    assert _order(L.links_recent_dedup(s, capacity=2)) == {1: ["a", "b", "c", "a", "b"], 2: ["a"]}


def _fifo(links, capacity):
    memory, out = [], []
    for link in links:
        if link in memory:
            continue
        out.append(link)
        memory.append(link)
        if len(memory) > capacity:
            memory.pop(0)
    return out


def test_recent_memory_equals_plain_fifo_on_random_crawls(spark):
    rnd = random.Random(3)
    crawls = {c: [rnd.choice("abcdefg") for _ in range(rnd.randint(0, 40))] for c in range(60)}
    crawls = {c: v for c, v in crawls.items() if v}
    s = _sightings(spark, crawls)
    for cap in (1, 2, 3, 50):
        got = _order(L.links_recent_dedup(s, capacity=cap))
        assert got == {c: _fifo(v, cap) for c, v in crawls.items()}
    assert _order(L.links_recent_dedup(s, capacity=50)) == _order(L.links_first_seen(s))


def _pages(spark, rows):
    schema = ("crawl_id long, provider string, page_no int, url string, fetched_at timestamp, load_timeout boolean, "
              "has_html boolean, items array<struct<position:int,has_anchor:boolean,href:string,title:string,cite:string>>, "
              "n_items int, last_title string, next_href string")
    return spark.createDataFrame(rows, schema)


def _page(page_no, last_title, timeout=False, html=True, crawl=1, url=None, next_href=None, at=None):
    n = 0 if last_title is None else 1
    items = [] if n == 0 else [(0, True, "h", last_title, None)]
    return (crawl, "p", page_no, url or f"u{page_no}", at or T0 + dt.timedelta(minutes=page_no), timeout, html,
            items, n, last_title, next_href)


def test_strike_budget_example(spark):
    pages = _pages(spark, [_page(0, "T"), _page(1, None), _page(2, "T"), _page(3, "U")])
    out = L.pages_within_budget(L.repeated_pages(pages), retry=1).orderBy("page_no").collect()
    assert [r.repeated for r in out] == [False, False, True, False]
    assert [r.strikes for r in out] == [0, 1, 1, 0]
    assert [r.prior_strikes for r in out] == [0, 0, 1, 2]
    assert [r.kept for r in out] == [True, True, True, False]


def test_empty_title_never_counts_and_timeouts_strike(spark):
    pages = _pages(spark, [_page(0, ""), _page(1, ""), _page(2, "X", timeout=True), _page(3, None, html=False),
                           _page(4, "X")])
    out = L.pages_within_budget(L.repeated_pages(pages), retry=5).orderBy("page_no").collect()
    assert [r.repeated for r in out] == [False, False, False, False, True]
    assert [r.strikes for r in out] == [0, 0, 1, 1, 1]
    assert [r.empty for r in out] == [False, False, False, True, False]


def test_pagination_chain_follows_links_forward_in_time(spark):
    rows = [
        _page(0, "a", url="p0", next_href="p1"),
        _page(1, "b", url="p1", next_href="p0"),
        _page(5, "c", crawl=2, url="q0", next_href="q1", at=T0),
        _page(3, "d", crawl=2, url="q1", next_href="q2", at=T0 + dt.timedelta(minutes=1)),
        _page(4, "e", crawl=2, url="q2", next_href="q9", at=T0 + dt.timedelta(minutes=2), html=False),
        _page(9, "f", crawl=2, url="q1", next_href=None, at=T0 + dt.timedelta(minutes=9)),
    ]
    out = L.pagination_chain(_pages(spark, rows), max_pages=100).orderBy("crawl_id", "chain_no").collect()
    assert [(r.crawl_id, r.chain_no, r.url) for r in out] == [
        (1, 0, "p0"), (1, 1, "p1"), (2, 0, "q0"), (2, 1, "q1"), (2, 2, "q2")]
    capped = L.pagination_chain(_pages(spark, rows), max_pages=2).filter("crawl_id = 2").count()
    assert capped == 2


def test_first_successful_capture_within_retry(spark):
    rows = [("u1", 3, None), ("u1", 4, None), ("u1", 1, "timeout"), ("u2", 6, None), ("u2", 1, "HTTP Error 500"),
            ("u3", 2, None), ("u3", 2, None)]
    df = spark.createDataFrame([(u, a, T0, 200, "<p>", e) for u, a, e in rows],
                               "url string, attempt int, fetched_at timestamp, status int, html string, error string")
    got = {r.url: r.attempt for r in A.first_successful_capture(df, retry=5).collect()}
    assert got == {"u1": 3, "u3": 2}


def _tagged(spark, gazetteer_rows, pages, max_entries=1_000_000):
    gaz = spark.createDataFrame(gazetteer_rows, "entity string, entity_type string")
    df = spark.createDataFrame(pages, "url string, content string")
    return E.tag_pages(df, gaz, max_broadcast_entries=max_entries)


def test_entities_by_type_sorted_by_code_point(spark):
    gaz = [("b", "ORGANIZATION"), ("B", "ORGANIZATION"), ("a", "ORGANIZATION"), ("Port Alder", "LOCATION"),
           ("Port Alder", "LOCATION"), ("Dana Reed", "PERSON")]
    tagged = _tagged(spark, gaz, [("u", "b B a b in Port Alder"), ("v", "nothing here"), ("w", None)])
    out = {r.url: r.nes for r in tagged.select("url", E.nes_map().alias("nes")).collect()}
    assert out["u"] == {"LOCATION": ["Port Alder"], "ORGANIZATION": ["B", "a", "b"]}
    assert out["v"] == {} and out["w"] == {}
    counts = tagged.filter("url = 'u'").select(*E.finding_counts()).first()
    assert (counts.entities, counts.types, counts.mentions) == (4, 2, 5)


def test_sharded_dictionary_tags_like_broadcast(spark):
    rnd = random.Random(5)
    words = ["Acme", "Acme Inc", "Acme Inc.", "Inc Acme", "Beta", "Beta Group", "Gamma", "Port Alder", "Dana Reed"]
    gaz = [(w, rnd.choice(["ORGANIZATION", "PERSON", "LOCATION"])) for w in words] + [("Acme", "PERSON")]
    pages = [(f"u{i}", " ".join(rnd.choice(words + ["and", "x", "AcmeX", ","]) for _ in range(30))) for i in range(40)]
    one = {r.url: [tuple(f) for f in r.found] for r in _tagged(spark, gaz, pages).collect()}
    many = {r.url: [tuple(f) for f in r.found] for r in _tagged(spark, gaz, pages, max_entries=3).collect()}
    assert one == many


def test_article_symbols_keep_repeats_and_null_versus_empty(spark):
    gaz = [("Delta Labs Inc", "ORGANIZATION"), ("Delta Labs Incorporated", "ORGANIZATION"),
           ("Unlisted Firm", "ORGANIZATION"), ("Dana Reed", "PERSON")]
    tagged = _tagged(spark, gaz, [("both", "Delta Labs Incorporated met Delta Labs Inc"), ("person", "Dana Reed"),
                                  ("unmatched", "Unlisted Firm")])
    secs = spark.createDataFrame([("DLAB", "Delta Labs Inc")], "symbol string, match_name string")
    orgs = E.organization_mentions(tagged).select("org_key").distinct()
    matches = M.match_threshold(orgs, secs)
    syms = M.article_symbols(tagged, matches)
    out = {r.url: r.symbols for r in tagged.join(syms, "url", "left").collect()}
    assert out == {"both": ["DLAB", "DLAB"], "person": None, "unmatched": []}


def test_best_symbol_ties_go_to_greatest_symbol(spark):
    secs = spark.createDataFrame([("TWNA", "Twin Media Corp"), ("TWNB", "Twin Media Corp"), ("ZZZ", "qqqq")],
                                 "symbol string, match_name string")
    orgs = spark.createDataFrame([("Twin Media Corp",), ("Twin Media",), ("xyz",)], "org_key string")
    got = {r.org_key: (r.symbol, r.score) for r in M.best_symbol(orgs, secs).collect()}
    assert got == {"Twin Media Corp": ("TWNB", 100), "Twin Media": ("TWNB", name_score("Twin Media", "Twin Media Corp")),
                   "xyz": ("ZZZ", 0)}
    empty = spark.createDataFrame([], "symbol string, match_name string")
    assert M.best_symbol(orgs, empty).count() == 0


def test_pruned_join_equals_all_pairs(spark):
    rnd = random.Random(11)
    base = ["Acme", "Orbit", "Nova", "Delta Labs", "Tri-Star", "Zeta"]
    suffix = ["", " Inc", " Inc.", ", Inc.", " Group", " Corp", " Holdings"]
    def name():
        n = rnd.choice(base) + rnd.choice(suffix)
        if rnd.random() < 0.3:
            n = n.upper()
        if rnd.random() < 0.3:
            n = n[: rnd.randint(0, len(n))]
        return n
    orgs = sorted({name() for _ in range(80)})
    secs = [(f"S{i}", name()) for i in range(40)]
    odf = spark.createDataFrame([(o,) for o in orgs], "org_key string")
    sdf = spark.createDataFrame(secs, "symbol string, match_name string")
    for t in (90, 70, 40, 1):
        got = {(r.org_key, r.symbol): r.score for r in M.fuzzy_name_join(odf, sdf, t).collect()}
        want = {(o, s): name_score(o, n) for o in orgs for s, n in secs if name_score(o, n) >= t}
        assert got == want, t
    best = {r.org_key: (r.score, r.symbol) for r in M.best_symbol(odf, sdf).collect()}
    expected = {o: max((name_score(o, n), s) for s, n in secs) for o in orgs}
    assert best == expected
    many_blocks = M.best_symbol(odf, sdf, orgs_per_block=9, names_per_block=7).collect()
    assert {r.org_key: (r.score, r.symbol) for r in many_blocks} == expected and len(many_blocks) == len(orgs)


def test_few_names_are_compared_in_several_tasks(spark):
    names = spark.range(200).select(F.concat(F.lit("Acme Holdings "), F.col("id").cast("string")).alias("org_key"), F.col("id").cast("string").alias("symbol"))
    pairs = M.candidate_pairs(names.select("org_key").distinct(), names.withColumnRenamed("org_key", "match_name"), 90)
    used = pairs.select(F.spark_partition_id().alias("task")).distinct().count()
    assert used == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_name_bounds_never_hide_the_best_match(monkeypatch):
    rnd = random.Random(5)
    scored = []
    monkeypatch.setattr(names, "name_score", lambda a, b: scored.append(1) or name_score(a, b))
    for letters in ("ab Inc.é", "abcdefghijklmnop ICL"):
        listed = ["".join(rnd.choices(letters, k=rnd.choice([0, 1, 5, 12, 20, 64, 65, 130]))) for _ in range(60)]
        symbols = [f"S{rnd.randrange(30)}" for _ in listed]
        block = names.NameBlock(listed, symbols)
        for _ in range(100):
            org = "".join(rnd.choices(letters + "z", k=rnd.choice([0, 1, 5, 12, 30, 70])))
            assert all(name_score(org, n) <= bound for n, bound in zip(listed, block.bounds(org)))
            assert block.best(org) == max((name_score(org, n), s) for n, s in zip(listed, symbols))
    assert len(scored) < 2 * 100 * 60 / 2


def test_plans_have_no_cartesian_product_or_row_udf(spark):
    secs = spark.createDataFrame([("A", "Acme Inc")], "symbol string, match_name string")
    orgs = spark.createDataFrame([("Acme Inc.",)], "org_key string")
    plan = M.fuzzy_name_join(orgs, secs)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan


def test_fused_parse_and_tag_equals_sharded_path(spark):
    rnd = random.Random(9)
    words = ["Acme Inc.", "Beta Group", "Port Alder", "Dana Reed", "and", "x", "AcmeX", ","]
    gaz = [("Acme Inc.", "ORGANIZATION"), ("Acme", "ORGANIZATION"), ("Beta Group", "ORGANIZATION"),
           ("Port Alder", "LOCATION"), ("Dana Reed", "PERSON"), ("Dana Reed", "ORGANIZATION")]
    pages = []
    for i in range(30):
        body = " ".join(rnd.choice(words) for _ in range(25))
        sel = rnd.choice(['class="body"', 'id="story"', 'class="none"'])
        pages.append((f"u{i}", i, f'<div {sel}>{body}<script>Acme Inc.</script></div>'))
    df = spark.createDataFrame(pages, "url string, attempt int, html string")
    g = spark.createDataFrame(gaz, "entity string, entity_type string")

    def rows(max_entries):
        out = E.extract_and_tag(df, g, A.BODY_SELECTORS, ["url", "attempt"], max_entries).collect()
        return sorted((r.url, r.selector, r.content, tuple(map(tuple, r.found))) for r in out)

    assert rows(1_000_000) == rows(2)


def test_scans_quarantine_invalid_rows_and_keep_one_copy(spark):
    from tickerlens.sources import tables as S

    listing_rows = [
        (1, "p", 0, "u", T0, False, "<p>"),
        (1, "p", 0, "u", T0, False, "<p>"),
        (None, "p", 1, "u", T0, False, None),
        (2, "p", -1, "u", T0, False, None),
        (3, None, 0, "u", T0, None, None),
    ]
    pages, quarantine = S.scan_listings(spark.createDataFrame(listing_rows, S.schemas.LISTINGS))
    assert pages.count() == 1
    assert sorted(r.reason for r in quarantine.collect()) == ["negative_page_no", "null_crawl_id", "null_provider"]
    capture_rows = [("u", "h", 1, T0, 200, "<p>", None), ("u", "h", 1, T0, 200, "<p>", None),
                    ("u", "h", 0, T0, None, None, "x"), ("v", None, 1, T0, None, None, "x")]
    attempts, quarantine = S.scan_captures(spark.createDataFrame(capture_rows, S.schemas.CAPTURES))
    assert attempts.count() == 1
    assert sorted(r.reason for r in quarantine.collect()) == ["attempt_below_one", "null_host"]


def test_raw_securities_file_reads_as_strings(spark, scratch):
    import os

    from tickerlens.sources import tables as S

    # Made-up listing file for the test, in the exchange's pipe-delimited layout.
    text = (
        "Symbol|Security Name|Market Category|Test Issue|Financial Status|Round Lot Size|ETF|NextShares\n"
        "AAA|Acme Incorporated - Common Stock|Q|N|N|100|N|N\n"
        "BBB|Beta Inc - Common Stock|NA|N|N|100|N|N\n"
        "CCC|Tri-Star Mining Inc - Common Stock|Q|N|N|100|N|N\n"
        "File Creation Time: 0108202700:00||||||\n"
    )
    path = os.path.join(scratch, "listed.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    raw = S.read_securities_file(spark, path)
    assert raw.columns[:3] == ["symbol", "security_name", "market_category"]
    assert all(t == "string" for _, t in raw.dtypes)
    out = sorted((r.symbol, r.match_name) for r in M.securities_load(raw).collect())
    assert out == [("AAA", "Acme Inc"), ("CCC", "Tri")]
