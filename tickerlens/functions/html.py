"""Small per-document HTML helpers used inside Arrow-batched map stages.

A stored page is parsed once with the standard-library tokenizer into a flat
list of elements (in document order) and a list of text chunks.  Each element
remembers which chunks and which later elements fall inside it, so selecting
an element and taking the text of its subtree are plain slices.

Rules that matter for results:

* ``script`` and ``style`` content is raw text, never markup, so markup
  inside a script string is not an element.  Comments are dropped.
* Character references are decoded in text and attribute values
  (``&nbsp;`` becomes U+00A0).
* Unclosed elements end where an enclosing element ends (or at the end of
  the document); an opening block element closes an open ``<p>`` and a new
  ``<li>`` closes the previous one, as browsers do.
* ``.name`` matches a whole, case-sensitive token of the class attribute and
  ``#name`` an id equal to ``name``.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Opening one of these closes an open <p> element.
CLOSES_P = frozenset(
    (
        "address article aside blockquote details dialog div dl fieldset figcaption "
        "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre "
        "section table ul li dd dt"
    ).split()
)
# Elements that stop the search for an open <p> to close.
P_SCOPE_STOP = frozenset("html table td th caption button template object marquee applet".split())

_ASCII_WS = re.compile(r"[ \t\n\r\f]+")


class _Element:
    __slots__ = ("tag", "classes", "id", "href", "start", "end", "first_child", "last_desc")

    def __init__(self, tag, attrs, start, index):
        self.tag = tag
        cls = None
        ident = None
        href = None
        for name, value in attrs:
            if name == "class" and cls is None:
                cls = value or ""
            elif name == "id" and ident is None:
                ident = value
            elif name == "href" and href is None:
                href = value
        self.classes = frozenset(_ASCII_WS.split(cls.strip(" \t\n\r\f"))) if cls else frozenset()
        self.id = ident
        self.href = href
        self.start = start  # first text chunk inside the element
        self.end = None  # one past the last text chunk inside
        self.first_child = index + 1  # descendants are elements [first_child, last_desc)
        self.last_desc = None


class ParsedPage(HTMLParser):
    """Flat element list and text chunks of one HTML document."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements: list[_Element] = []
        self.chunks: list[str] = []
        self.chunk_in_script: list[bool] = []
        self.chunk_in_aside: list[bool] = []
        self._stack: list[int] = []
        self._script_depth = 0
        self._aside_depth = 0
        self.feed(html)
        self.close()
        while self._stack:
            self._pop()

    # -- tree building -------------------------------------------------
    def _pop(self):
        idx = self._stack.pop()
        el = self.elements[idx]
        el.end = len(self.chunks)
        el.last_desc = len(self.elements)
        if el.tag == "script":
            self._script_depth -= 1
        elif el.tag == "aside":
            self._aside_depth -= 1

    def _close_open(self, tag, stop):
        for pos in range(len(self._stack) - 1, -1, -1):
            t = self.elements[self._stack[pos]].tag
            if t == tag:
                while len(self._stack) > pos:
                    self._pop()
                return
            if t in stop:
                return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close_open("p", P_SCOPE_STOP)
        if tag == "li":
            self._close_open("li", frozenset(("ul", "ol")) | P_SCOPE_STOP)
        elif tag in ("dd", "dt"):
            self._close_open("dd", frozenset(("dl",)) | P_SCOPE_STOP)
            self._close_open("dt", frozenset(("dl",)) | P_SCOPE_STOP)
        idx = len(self.elements)
        el = _Element(tag, attrs, len(self.chunks), idx)
        self.elements.append(el)
        if tag in VOID_TAGS:
            el.end = el.start
            el.last_desc = idx + 1
            return
        self._stack.append(idx)
        if tag == "script":
            self._script_depth += 1
        elif tag == "aside":
            self._aside_depth += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self._stack and self.elements[self._stack[-1]].tag == tag:
            self._pop()

    def handle_endtag(self, tag):
        for pos in range(len(self._stack) - 1, -1, -1):
            if self.elements[self._stack[pos]].tag == tag:
                while len(self._stack) > pos:
                    self._pop()
                return

    def handle_data(self, data):
        if data:
            self.chunks.append(data)
            self.chunk_in_script.append(self._script_depth > 0)
            self.chunk_in_aside.append(self._aside_depth > 0)

    # -- queries -------------------------------------------------------
    def text(self, el: _Element, drop_aside: bool = False) -> str:
        """Text nodes of the element's subtree, scripts (and optionally asides) left out."""
        parts = []
        scripts = self.chunk_in_script
        asides = self.chunk_in_aside
        for i in range(el.start, el.end):
            if scripts[i] or (drop_aside and asides[i]):
                continue
            parts.append(self.chunks[i])
        return "".join(parts)

    def descendants(self, el: _Element):
        return self.elements[el.first_child : el.last_desc]

    def first_matching(self, selector: str):
        """First element in document order matching a ``.class`` or ``#id`` selector."""
        kind, name = selector[0], selector[1:]
        if kind == ".":
            for el in self.elements:
                if name in el.classes:
                    return el
        elif kind == "#":
            for el in self.elements:
                if el.id == name:
                    return el
        else:
            for el in self.elements:
                if el.tag == selector:
                    return el
        return None


def collapse_ws(text: str) -> str:
    """Collapse runs of ASCII white space to one space and trim them at both ends."""
    return _ASCII_WS.sub(" ", text).strip(" ")


def choose_body(html: str | None, selectors, with_clean: bool = False):
    """Return (selector, content, clean_content) for an article page.

    The first selector in priority order that matches any element wins; its
    first matching element in document order is the body.  Without a match all
    three values are None.
    """
    if html is None:
        return None, None, None
    page = ParsedPage(html)
    for sel in selectors:
        el = page.first_matching(sel)
        if el is not None:
            content = page.text(el)
            clean = page.text(el, drop_aside=True) if with_clean else None
            return sel, content, clean
    return None, None, None


def covering_selectors(html: str, known) -> list[tuple[str, int]] | None:
    """(selector, length) of every class and id whose first element holds at least half of the page's text.

    None for a page that one of the ``known`` selectors matches.  Lengths leave
    out white space; an element without text covers nothing.
    """
    page = ParsedPage(html)
    if any(page.first_matching(selector) for selector in known):
        return None
    before = [0]  # characters ahead of each text chunk
    for chunk, in_script in zip(page.chunks, page.chunk_in_script):
        before.append(before[-1] + (0 if in_script else sum(map(len, chunk.split()))))
    body = page.first_matching("body")
    whole = before[body.end] - before[body.start] if body else before[-1]
    lengths: dict[str, int] = {}
    for el in page.elements:
        names = [f".{name}" for name in el.classes if name] + ([f"#{el.id}"] if el.id else [])
        for name in names:
            lengths.setdefault(name, before[el.end] - before[el.start])
    return [(name, n) for name, n in lengths.items() if n > 0 and 2 * n >= whole]


def listing_page(html: str | None, item_class: str = "txt", next_class: str = "more-inline"):
    """Extract the items of a listing page.

    Returns (items, last_title, next_href) where items is a list of dicts with
    position, has_anchor, href, title and cite.  last_title is the collapsed
    title of the last item's first anchor ('' when it has none, None when the
    page has no items).  next_href is the href of the first anchor carrying
    the next-page class.
    """
    if html is None:
        return [], None, None
    page = ParsedPage(html)
    items = []
    next_link = None
    for el in page.elements:
        if next_link is None and el.tag == "a" and next_class in el.classes:
            next_link = el
        if item_class not in el.classes:
            continue
        anchor = None
        cite = None
        for d in page.descendants(el):
            if anchor is None and d.tag == "a":
                anchor = d
            elif cite is None and d.tag == "cite":
                cite = d
            if anchor is not None and cite is not None:
                break
        items.append(
            {
                "position": len(items),
                "has_anchor": anchor is not None,
                "href": anchor.href if anchor is not None else None,
                "title": collapse_ws(page.text(anchor)) if anchor is not None else None,
                "cite": collapse_ws(page.text(cite)) if cite is not None else None,
            }
        )
    if not items:
        last_title = None
    else:
        last = items[-1]
        last_title = last["title"] if last["has_anchor"] else ""
    return items, last_title, next_link.href if next_link is not None else None
