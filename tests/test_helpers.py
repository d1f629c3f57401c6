"""Per-document helpers: HTML body and item extraction, dictionary tagging, name score."""

import random
import tracemalloc

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tickerlens.functions import arrow
from tickerlens.functions.html import choose_body, collapse_ws, listing_page
from tickerlens.functions.names import edit_bound, length_feasible, matched_chars, name_score
from tickerlens.functions.tagging import Dictionary
from tickerlens.operators.articles import BODY_SELECTORS


def test_list_order_beats_document_order():
    assert choose_body('<div id="content">a</div><div class="x body">b</div>', BODY_SELECTORS)[:2] == (".body", "b")


def test_empty_body_stops_the_search():
    assert choose_body('<div class="body"></div><div id="story">a</div>', BODY_SELECTORS)[:2] == (".body", "")


def test_white_space_body_is_kept():
    assert choose_body('<div class="body"> </div>', BODY_SELECTORS)[1] == " "


def test_class_tokens_match_whole_words():
    assert choose_body('<div class="body-copy">a</div>', BODY_SELECTORS) == (None, None, None)
    assert choose_body('<div class="Body">a</div>', BODY_SELECTORS) == (None, None, None)


def test_scripts_dropped_asides_optional():
    html = '<div class="body">a<script>x</script><div>b</div><aside>c</aside></div>'
    sel, text, clean = choose_body(html, BODY_SELECTORS, with_clean=True)
    assert (sel, text, clean) == (".body", "abc", "ab")


def test_markup_in_scripts_and_comments_is_not_an_element():
    html = (
        '<script>var s = "<div class=\\"body\\">no</div>";</script>'
        '<!-- <div class="body">no</div> --><div id="story">x &amp; y&nbsp;z &#36;5<p>unclosed<p>next</div>tail'
    )
    assert choose_body(html, BODY_SELECTORS)[:2] == ("#story", "x & y z $5unclosednext")


def test_style_text_stays_and_comments_go():
    assert choose_body('<div class="body"><style>p{}</style>a<!--c-->b</div>', BODY_SELECTORS)[1] == "p{}ab"


def test_listing_items():
    html = (
        '<ul><li><div class="txt"><a href="/news/a&amp;b">  A \n  b </a><cite>Pub - 3 hours</cite></div></li>'
        '<li><div class="txt">no anchor</div></li>'
        '<li><div class="txt"><a href="http://x/y">T</a></div></li></ul>'
        '<a class="more-inline" href="http://h/next?b=2">more</a>'
    )
    items, last_title, next_href = listing_page(html)
    assert [i["position"] for i in items] == [0, 1, 2]
    assert items[0] == {"position": 0, "has_anchor": True, "href": "/news/a&b", "title": "A b", "cite": "Pub - 3 hours"}
    assert items[1]["has_anchor"] is False
    assert items[2]["cite"] is None
    assert last_title == "T"
    assert next_href == "http://h/next?b=2"


def test_last_item_without_anchor_gives_empty_title():
    items, last_title, _ = listing_page('<div class="txt"><a href="a">A</a></div><div class="txt">x</div>')
    assert last_title == ""
    assert listing_page('<p>nothing</p>') == ([], None, None)
    assert listing_page(None) == ([], None, None)


def test_collapse_keeps_non_ascii_space():
    assert collapse_ws(" a \t\n b  ") == "a b "


def test_tagging_leftmost_longest_on_boundaries():
    d = Dictionary([("Acme Inc", "ORGANIZATION"), ("Acme Inc.", "ORGANIZATION"), ("Acme", "ORGANIZATION"),
                    ("Dana Reed", "PERSON"), ("Acme", "PERSON")])
    found = sorted(d.tag("Acme Inc. and AcmeX, Acme Inc; Dana Reed said. XAcme Acme"))
    assert found == [
        ("Acme", "ORGANIZATION", 1),
        ("Acme", "PERSON", 1),
        ("Acme Inc", "ORGANIZATION", 1),
        ("Acme Inc.", "ORGANIZATION", 1),
        ("Dana Reed", "PERSON", 1),
    ]


def test_tagging_unicode_letters_are_word_characters():
    d = Dictionary([("Café Co", "ORGANIZATION")])
    assert d.tag("xCafé Co") == []
    assert d.tag("é Café Co.") == [("Café Co", "ORGANIZATION", 1)]
    assert d.tag("") == [] and d.tag(None) == []


def test_tagging_fallback_without_automaton_agrees():
    import tickerlens.functions.tagging as tagging

    entries = [("Acme Inc", "ORGANIZATION"), ("Acme", "ORGANIZATION"), ("Inc Acme", "PERSON"), ("Port Alder", "LOCATION")]
    text = "Acme Inc Acme Port Alder, Acme Inc Acme Inc. Port Aldergate Acme"
    fast = sorted(tagging.Dictionary(entries).tag(text))
    saved = tagging.ahocorasick
    tagging.ahocorasick = None
    try:
        slow = sorted(tagging.Dictionary(entries).tag(text))
    finally:
        tagging.ahocorasick = saved
    assert fast == slow


def test_name_score_examples():
    assert name_score("tide", "diet") == 25
    assert name_score("diet", "tide") == 50
    assert name_score("Acme Inc", "Acme Inc.") == 94
    assert name_score("Orbit Inc", "Orbit, Inc.") == 90
    assert name_score("Nova Inc", "Nova, Inc.") == 89
    assert name_score("Acme", "Acme Inc.") == 62
    assert name_score("ACME INC.", "Acme Inc.") == 44
    assert name_score("", "x") == 0
    assert name_score(None, "x") is None


def _longest_block(a: str, alo: int, ahi: int, b: str, blo: int, bhi: int):
    best_i, best_j, best_k = alo, blo, 0
    prev: dict[int, int] = {}
    for i in range(alo, ahi):
        cur: dict[int, int] = {}
        ch = a[i]
        for j in range(blo, bhi):
            if b[j] == ch:
                k = prev.get(j - 1, 0) + 1
                cur[j] = k
                if k > best_k:
                    best_i, best_j, best_k = i - k + 1, j - k + 1, k
        prev = cur
    return best_i, best_j, best_k


def _matched_chars_exact(a: str, b: str) -> int:
    total = 0
    stack = [(0, len(a), 0, len(b))]
    while stack:
        alo, ahi, blo, bhi = stack.pop()
        if alo >= ahi or blo >= bhi:
            continue
        i, j, k = _longest_block(a, alo, ahi, b, blo, bhi)
        if k:
            total += k
            stack.append((alo, i, blo, j))
            stack.append((i + k, ahi, j + k, bhi))
    return total


names = st.text(alphabet="abcAB .,-é", max_size=24)


@settings(max_examples=300, deadline=None)
@given(names, names)
def test_matched_blocks_equal_exact_search(a, b):
    assert matched_chars(a, b) == _matched_chars_exact(a, b)


@settings(max_examples=300, deadline=None)
@given(names, names, st.integers(min_value=1, max_value=100))
def test_pruning_bounds_never_drop_a_passing_pair(a, b, t):
    s = name_score(a, b)
    if s is not None and s >= t and (a or b):
        assert length_feasible(t, min(len(a), len(b)), max(len(a), len(b)))
        assert _levenshtein(a, b) <= edit_bound(t, len(a) + len(b))


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_long_names_use_exact_search():
    random.seed(7)
    a = "".join(random.choice("ab") for _ in range(230))
    b = "".join(random.choice("ab") for _ in range(210))
    assert matched_chars(a, b) == _matched_chars_exact(a, b)


def test_long_rows_reach_a_function_few_at_a_time(spark):
    from pyspark.sql import types as T

    from tickerlens.functions import arrow

    def run(values):
        return {"held": [sum(len(t or "") for t in values["text"])] * len(values["text"])}

    held = T.StructType([T.StructField("held", T.LongType())])
    rows = spark.range(40).selectExpr("id", "if(id % 5 = 0, null, repeat('x', 1000000)) as text").coalesce(1)
    got = arrow.arrow_map(rows, ["id"], ["text"], run, held).collect()
    assert sorted(r.id for r in got) == list(range(40))
    assert max(r.held for r in got) <= arrow.SLICE_BYTES


def test_a_large_dictionary_shares_what_its_entries_repeat():
    kinds = ("ORGANIZATION", "PERSON")
    tracemalloc.start()
    try:
        d = Dictionary((f"Name {n}", kinds[n % 2]) for n in range(50_000))
        held, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert d.tag("Name 49999") == [("Name 49999", "PERSON", 1)]
    assert held < 50 * 50_000 and most < 250 * 50_000


def test_a_batch_is_let_go_before_the_next_is_read(spark, monkeypatch):
    pages = spark.createDataFrame([], "url long, html string")
    monkeypatch.setattr(type(pages), "mapInArrow", lambda self, run, schema: run)
    size = T.StructType([T.StructField("size", T.LongType())])
    run = arrow.arrow_map(pages, ["url"], ["html"], lambda values: {"size": [len(h) for h in values["html"]]}, size)
    before, held = pa.total_allocated_bytes(), []

    def batches():
        for _ in range(3):
            yield pa.record_batch({"url": pa.array(range(100)), "html": pa.array(["x" * 50_000] * 100)})
            held.append(pa.total_allocated_bytes() - before)

    assert sum(sum(part.column("size").to_pylist()) for part in run(batches())) == 15_000_000
    assert max(held) < 1_000_000
