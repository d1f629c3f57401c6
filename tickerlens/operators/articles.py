"""Article operators: first successful fetch, body selection and body text.

Fetch attempts are reduced to one row per URL with a grouped minimum (partial
aggregation map-side, so a URL fetched very many times never lands in one
task).  Pages are parsed once, in an Arrow map stage after that reduction, and
only the text is carried on; raw HTML is dropped right there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.functions.arrow import arrow_map
from tickerlens.functions.html import choose_body, covering_selectors

# Body selectors in priority order: the first that matches any element wins.
BODY_SELECTORS = (
    ".body",
    ".article-body__content",
    ".article-text",
    "#storyContent",
    ".article-body",
    ".post-content",
    ".kip-content",
    "#story",
    "#mdcMainContent",
    "#mstarContent",
    "#content",
    ".article-entry",
    ".story",
    ".storyBody",
    ".content",
    ".entry-content",
    "#storycontent",
    "#article_body",
    "#article-body",
)

DEFAULT_RETRY = 5


def successful_attempts(attempts: DataFrame, retry: int | None = None) -> DataFrame:
    """Attempts that succeeded (no error), optionally only those within ``retry`` tries."""
    ok = attempts.filter(F.col("error").isNull())
    if retry is not None:
        ok = ok.filter(F.col("attempt") <= retry)
    return ok


def first_successful_capture(
    attempts: DataFrame, retry: int = DEFAULT_RETRY, extra: tuple = (), with_html: bool = True
) -> DataFrame:
    """One row per URL: its successful attempt with the smallest number, among the first ``retry``.

    Without HTML only a few narrow columns are read and shuffled.
    """
    fields = ["attempt", "fetched_at", "status", *(["html"] if with_html else []), *extra]
    best = (
        successful_attempts(attempts, retry)
        .groupBy("url")
        .agg(F.min(F.struct(*fields)).alias("b"))
    )
    return best.select("url", *[F.col(f"b.{f}").alias(f) for f in fields])


def first_success_attempt(attempts: DataFrame, retry: int = DEFAULT_RETRY) -> DataFrame:
    """Smallest successful attempt per URL without carrying the page; NULL when none within ``retry``."""
    return attempts.groupBy("url").agg(
        F.min(F.when(F.col("error").isNull() & (F.col("attempt") <= retry), F.col("attempt"))).alias("first_success")
    )


BODY_OUTPUT = T.StructType(
    [
        T.StructField("selector", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("clean_content", T.StringType()),
    ]
)


def extract_bodies(pages: DataFrame, keep: list[str], selectors=BODY_SELECTORS, with_clean: bool = False) -> DataFrame:
    """Parse each page once: chosen selector, body text, and optionally text without asides.

    Text is every text node of the body's subtree in document order, joined
    with no separator and not trimmed; script contents are left out, and with
    ``with_clean`` also aside blocks.  Pages with no matching selector get
    NULL; a body with no text gets ''.
    """
    sels = tuple(selectors)

    def run(values):
        out = {"selector": [], "content": [], "clean_content": []}
        for html in values["html"]:
            sel, content, clean = choose_body(html, sels, with_clean)
            out["selector"].append(sel)
            out["content"].append(content)
            out["clean_content"].append(clean)
        return out

    return arrow_map(pages, keep, ["html"], run, BODY_OUTPUT)


COVERING_OUTPUT = T.StructType(
    [
        T.StructField("missed", T.BooleanType()),
        T.StructField(
            "covering", T.ArrayType(T.StructType([T.StructField("selector", T.StringType()), T.StructField("length", T.LongType())]))
        ),
    ]
)


def suggest_selectors(pages: DataFrame, selectors=BODY_SELECTORS) -> DataFrame:
    """Per host with pages that no selector matches, the class or id that covers the text of most of them.

    ``pages`` has (host, html), one row per page.  Of equally good ones the one
    that covers them with less text wins, then the smaller name.  A host whose
    missed pages have no such element gets a NULL selector.
    """
    sels = tuple(selectors)

    def run(values):
        found = [covering_selectors(html, sels) for html in values["html"]]
        names = ("selector", "length")
        return {"missed": [f is not None for f in found], "covering": [[dict(zip(names, c)) for c in f or []] for f in found]}

    missed = arrow_map(pages.filter(F.col("html").isNotNull()), ["host"], ["html"], run, COVERING_OUTPUT).filter("missed")
    # One entry without a selector counts the page itself.
    page = F.array(F.struct(F.lit(None).cast("string").alias("selector"), F.lit(0).cast("long").alias("length")))
    counted = (
        missed.select("host", F.inline(F.concat(page, "covering")))
        .groupBy("host", "selector")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("length").alias("length"))
    )
    rank = F.struct((-F.col("pages")).alias("order"), "length", "selector")
    return (
        counted.groupBy("host")
        .agg(F.min(F.when(F.col("selector").isNotNull(), rank)).alias("best"), F.max(F.when(F.col("selector").isNull(), F.col("pages"))).alias("missed"))
        .select("host", F.col("best.selector").alias("selector"), "missed", F.coalesce(-F.col("best.order"), F.lit(0)).cast("long").alias("covered"))
    )


def articles_with_content(bodies: DataFrame) -> DataFrame:
    """Pages whose body text is not NULL and not empty; white space counts as content."""
    return bodies.filter(F.col("content").isNotNull() & (F.length("content") > 0))
