"""Listing-page operators: item extraction, strike budget and link deduplication.

Listing HTML is parsed exactly once, in an Arrow map stage over the input
splits, into an array of items per page; everything after that is native
column work and window functions over narrow rows.  Per-crawl state (strikes,
the last non-empty title) is expressed with window frames partitioned by
``crawl_id``; the bounded recent-link memory, whose acceptances depend on
earlier acceptances, is a sorted streaming pass that holds at most
``capacity`` links per crawl.
"""

from __future__ import annotations

from bisect import bisect
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.functions import columns as C
from tickerlens.functions.arrow import arrow_map
from tickerlens.functions.html import listing_page

ITEM = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("has_anchor", T.BooleanType()),
        T.StructField("href", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("cite", T.StringType()),
    ]
)

PARSED_PAGE = T.StructType(
    [
        T.StructField("has_html", T.BooleanType()),
        T.StructField("items", T.ArrayType(ITEM)),
        T.StructField("n_items", T.IntegerType()),
        T.StructField("last_title", T.StringType()),
        T.StructField("next_href", T.StringType()),
    ]
)

PAGE_KEEP = ["crawl_id", "provider", "page_no", "url", "fetched_at", "load_timeout"]


def _parse_batch(values):
    out = {f.name: [] for f in PARSED_PAGE.fields}
    for html in values["html"]:
        items, last_title, next_href = listing_page(html)
        out["has_html"].append(html is not None)
        out["items"].append(items)
        out["n_items"].append(len(items))
        out["last_title"].append(last_title)
        out["next_href"].append(next_href)
    return out


def parse_listing_pages(pages: DataFrame) -> DataFrame:
    """One row per listing page with its items parsed; the HTML is not carried on."""
    keep = [c for c in PAGE_KEEP if c in pages.columns]
    return arrow_map(pages, keep, ["html"], _parse_batch, PARSED_PAGE)


def listing_items(parsed: DataFrame) -> DataFrame:
    """Every anchored item of every parsed page, with its position on the page."""
    return (
        parsed.select("crawl_id", "provider", "page_no", F.explode("items").alias("it"))
        .filter(F.col("it.has_anchor"))
        .select(
            "crawl_id",
            "provider",
            "page_no",
            F.col("it.position").alias("position"),
            F.col("it.href").alias("href"),
            F.col("it.title").alias("title"),
            F.col("it.cite").alias("cite"),
        )
    )


def anchorless_items(parsed: DataFrame) -> DataFrame:
    """Items with no anchor: they cannot give a link."""
    return (
        parsed.select("crawl_id", "provider", "page_no", F.explode("items").alias("it"))
        .filter(~F.col("it.has_anchor"))
        .select("crawl_id", "provider", "page_no", F.col("it.position").alias("position"))
    )


def _crawl_window():
    return Window.partitionBy("crawl_id").orderBy("page_no")


def repeated_pages(parsed: DataFrame) -> DataFrame:
    """Flag pages whose last title equals that of the nearest earlier non-empty page.

    Empty pages (no HTML or no item) are never repeated and do not reset the
    comparison; an empty earlier title never counts.
    """
    empty = (~F.col("has_html")) | (F.col("n_items") == 0)
    flagged = parsed.withColumn("empty", empty).withColumn(
        "last_title", F.when(F.col("empty"), F.lit(None).cast("string")).otherwise(F.col("last_title"))
    )
    prev = F.last("last_title", ignorenulls=True).over(_crawl_window().rowsBetween(Window.unboundedPreceding, -1))
    return flagged.withColumn(
        "repeated",
        (~F.col("empty")) & F.coalesce((prev != "") & (prev == F.col("last_title")), F.lit(False)),
    )


def pages_within_budget(flagged: DataFrame, retry: int = 5) -> DataFrame:
    """Strikes per page and whether the page is reached before the budget runs out.

    An empty page earns one strike; a non-empty page one if repeated plus one
    if its script load timed out.  A page is kept while the strikes of earlier
    pages of its crawl are at most ``retry``; strikes never reset.
    """
    strikes = F.when(F.col("empty"), 1).otherwise(
        F.col("repeated").cast("int") + F.col("load_timeout").cast("int")
    )
    prior = F.coalesce(
        F.sum("strikes").over(_crawl_window().rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).cast("int")
    return (
        flagged.withColumn("strikes", strikes.cast("int"))
        .withColumn("prior_strikes", prior)
        .withColumn("kept", F.col("prior_strikes") <= F.lit(retry))
    )


def budgeted_pages(parsed: DataFrame, retry: int = 5) -> DataFrame:
    """``parsed`` pages with repeat flags, strikes and the budget cut.

    A crawl's windows run over a few narrow columns; the pages' items are joined
    back by page.  ``parsed`` is read twice and should be persisted or stored.
    """
    flags = pages_within_budget(repeated_pages(parsed.drop("items")), retry)
    return flags.join(parsed.select("crawl_id", "page_no", "items"), ["crawl_id", "page_no"])


def sightings(items: DataFrame, root: str = C.DEFAULT_ROOT, prefix: str = C.DEFAULT_PREFIX) -> DataFrame:
    """Items turned into link sightings: resolved link and byline date."""
    return items.withColumn("link", C.resolve_link("href", root, prefix)).withColumn("date", C.cite_date("cite"))


LINK_COLUMNS = ["crawl_id", "provider", "page_no", "position", "link", "title", "date"]


def links_first_seen(sighted: DataFrame) -> DataFrame:
    """First sighting of each link within a crawl, by (page_no, position).

    A grouped minimum, so Spark combines map-side before the shuffle and no
    crawl has to fit in one task.
    """
    first = sighted.groupBy("crawl_id", "link").agg(
        F.min(F.struct("page_no", "position", "title", "date", "provider")).alias("f")
    )
    return first.select(
        "crawl_id",
        F.col("f.provider").alias("provider"),
        F.col("f.page_no").alias("page_no"),
        F.col("f.position").alias("position"),
        "link",
        F.col("f.title").alias("title"),
        F.col("f.date").alias("date"),
    )


class RecentLinks:
    """Memory of the last ``capacity`` accepted links of a crawl, of which only repeated links are held.

    Links seen once are always accepted; they count, but need no place.
    """

    __slots__ = ("capacity", "accepted", "order", "latest")

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.accepted = 0  # repeated links accepted so far
        self.order = deque()
        self.latest: dict[str, int] = {}

    def offer(self, link, once: int) -> bool:
        """Accept ``link``, before which the crawl had ``once`` links seen once, unless it is in memory.

        A repeat does not refresh its place.
        """
        total = once + self.accepted
        while self.order and self.order[0][0] < total - self.capacity:
            place, old = self.order.popleft()
            if self.latest[old] == place:
                del self.latest[old]
        if link in self.latest:
            return False
        self.latest[link] = total
        self.order.append((total, link))
        self.accepted += 1
        return True


def links_recent_dedup(sighted: DataFrame, capacity: int = 1000) -> DataFrame:
    """Accept a sighting unless its link is among the last ``capacity`` accepted in its crawl.

    Links that a crawl has once are accepted without further ado.  The others go
    through one pass in page order, which holds at most ``capacity`` of them and
    reads only their places and how many links seen once came before; titles and
    dates stay out of it and are joined back by place.
    """
    from tickerlens.session import ship_package

    ship_package(sighted.sparkSession)
    place = ["crawl_id", "page_no", "position"]
    rows = sighted.select(*LINK_COLUMNS)
    times = rows.groupBy("crawl_id", "link").agg(F.count(F.lit(1)).alias("times"))
    once = rows.join(times.filter("times = 1").select("crawl_id", "link"), ["crawl_id", "link"], "left_semi")
    repeated = rows.join(times.filter("times > 1").select("crawl_id", "link"), ["crawl_id", "link"], "left_semi")

    # Links seen once before each repeated one: those of earlier pages, and those before it on its page.
    pages = once.groupBy("crawl_id", "page_no").agg(F.array_sort(F.collect_list("position")).alias("singles"))
    marked = repeated.select(*place, "link").unionByName(
        pages.select("crawl_id", "page_no", F.lit(-1).alias("position"), "singles"), allowMissingColumns=True
    )
    ordered = marked.repartition("crawl_id").sortWithinPartitions(*place)

    def run(batches):
        current = memory = page = None
        before, singles = 0, []
        for batch in batches:
            keep = []
            for crawl, page_no, position, link, found in zip(*(batch.column(c).to_pylist() for c in (*place, "link", "singles"))):
                if crawl != current:
                    current, page, memory, before, singles = crawl, None, RecentLinks(capacity), 0, []
                if page_no != page:
                    before, singles, page = before + len(singles), [], page_no
                if position < 0:
                    singles = found
                keep.append(position >= 0 and memory.offer(link, before + bisect(singles, position)))
            yield batch.select(place).filter(pa.array(keep, pa.bool_()))

    accepted = ordered.mapInArrow(run, sighted.select(*place).schema)
    return once.unionByName(repeated.join(accepted, place, "left_semi")).select(*LINK_COLUMNS)


def next_page_pointers(parsed: DataFrame) -> DataFrame:
    """For each page, the earliest later-fetched page of its crawl at its next-page href.

    Pages and the hrefs that ask for them are read from the latest to the
    earliest, address by address; the last page met before an href is the one it
    leads to.  However often an address was visited, each visit is read once.
    """
    here = ["crawl_id", F.col("fetched_at").alias("at"), F.col("page_no").alias("page")]
    asks = parsed.filter(F.col("has_html") & F.col("next_href").isNotNull()).select(*here, F.col("next_href").alias("address"), F.lit(0).alias("offers"))
    offers = parsed.select(*here, F.col("url").alias("address"), F.lit(1).alias("offers"))
    latest_first = Window.partitionBy("crawl_id", "address").orderBy(F.desc("at"), "offers", F.desc("page"))
    met = F.last(F.when(F.col("offers") == 1, F.col("page")), ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
    return (
        asks.unionByName(offers).withColumn("nxt_page", met).filter((F.col("offers") == 0) & F.col("nxt_page").isNotNull())
        .select("crawl_id", F.col("page").alias("cur_page"), "nxt_page")
    )


def pagination_chain(parsed: DataFrame, max_pages: int = 100) -> DataFrame:
    """Order each crawl's pages by following next-page links from its earliest fetched page.

    Recorded page numbers are not trusted.  Each page's successor is found once
    (``next_page_pointers``); a page with no HTML has no
    successor, so the chain stops there, and it also stops after ``max_pages``
    pages.  The chain is then walked by pointer doubling: after round k every
    page 2^k steps down the chain is known, and the positions reached so far
    double, so ceil(log2(max_pages)) rounds of two joins cover the chain for
    all crawls at once.  Each round is checkpointed to the session's checkpoint
    folder, keeping plans short whatever the chain length.
    """
    from tickerlens.session import checkpoint_dir

    checkpoint_dir(parsed.sparkSession)
    start = parsed.groupBy("crawl_id").agg(F.min(F.struct("fetched_at", "page_no")).alias("s")).select(
        "crawl_id", F.col("s.page_no").alias("page_no"), F.lit(0).alias("chain_no")
    )
    jump = next_page_pointers(parsed).select("crawl_id", F.col("cur_page").alias("page_no"), F.col("nxt_page").alias("to_page"))
    reached = start.checkpoint()
    jump = jump.checkpoint()
    step = 1
    while step < max_pages:
        moved = (
            reached.join(jump, ["crawl_id", "page_no"])
            .select("crawl_id", F.col("to_page").alias("page_no"), (F.col("chain_no") + step).alias("chain_no"))
            .filter(F.col("chain_no") < max_pages)
        )
        reached = reached.unionByName(moved).checkpoint()
        step *= 2
        if step < max_pages:
            a, b = jump.alias("a"), jump.alias("b")
            jump = a.join(
                b, (F.col("a.crawl_id") == F.col("b.crawl_id")) & (F.col("a.to_page") == F.col("b.page_no"))
            ).select(F.col("a.crawl_id").alias("crawl_id"), F.col("a.page_no").alias("page_no"), F.col("b.to_page").alias("to_page")).checkpoint()
    pages = parsed.select("crawl_id", "page_no", "url", "fetched_at")
    return reached.join(pages, ["crawl_id", "page_no"]).select(
        "crawl_id", F.col("chain_no").cast("int").alias("chain_no"), "url", "fetched_at"
    )
