"""Queries over the crawl side: providers, listing pages, items and links.

Every function takes (spark, folder) and returns a DataFrame over the tables
in ``folder``; the heavy lifting lives in ``tickerlens.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.functions import columns as C
from tickerlens.operators import listings as L
from tickerlens.plans.context import Inputs
from tickerlens.plans.crawl_to_news import listed_providers


# Reference SQL (DuckDB, tables as views): distinct providers with their URL slug.
PROVIDER_CATALOG_SQL = """
SELECT DISTINCT provider, provider_url,
       regexp_extract(regexp_extract(provider_url, '^[^:/?#]+://[^/?#]*([^?#]*)', 1), '[^/]*$') AS slug
FROM providers
"""

# Reference SQL: slug of each distinct provider URL.
PROVIDER_SLUG_SQL = """
SELECT DISTINCT provider_url,
       regexp_extract(regexp_extract(provider_url, '^[^:/?#]+://[^/?#]*([^?#]*)', 1), '[^/]*$') AS slug
FROM providers
"""

# Reference SQL: valid listing pages, one per (crawl_id, page_no).
LISTING_SCAN_SQL = """
SELECT DISTINCT ON (crawl_id, page_no) crawl_id, provider, page_no, url, fetched_at, load_timeout, html
FROM listings
WHERE crawl_id IS NOT NULL AND provider IS NOT NULL AND page_no >= 0 AND url IS NOT NULL
  AND fetched_at IS NOT NULL AND load_timeout IS NOT NULL
"""


def provider_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Providers a run covers, once each, with the slug their link manifest is named by."""
    p = Inputs.of(spark, folder).table("providers")
    return p.select("provider", "provider_url").distinct().withColumn("slug", C.provider_slug("provider_url"))


def provider_slug(spark: SparkSession, folder: str) -> DataFrame:
    """Slug (last path segment) of each distinct provider URL."""
    p = Inputs.of(spark, folder).table("providers")
    return p.select("provider_url").distinct().withColumn("slug", C.provider_slug("provider_url"))


def listing_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Valid landed listing pages, one per (crawl_id, page_no)."""
    return Inputs.of(spark, folder).listing_pages()


def listing_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every anchored item of every listing page, with position, href, title and byline."""
    return L.listing_items(Inputs.of(spark, folder).budgeted_pages())


def cite_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date part of each item's byline."""
    items = L.listing_items(Inputs.of(spark, folder).budgeted_pages())
    return items.select("crawl_id", "page_no", "position", "cite", C.cite_date("cite").alias("date"))


def resolve_link(spark: SparkSession, folder: str) -> DataFrame:
    """Link to fetch for each item's href."""
    inp = Inputs.of(spark, folder)
    items = L.listing_items(inp.budgeted_pages())
    return items.select(
        "crawl_id", "page_no", "position", "href", C.resolve_link("href", inp.params.root, inp.params.prefix).alias("link")
    )


def repeated_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that did not advance: same last title as the previous non-empty page."""
    return Inputs.of(spark, folder).budgeted_pages().select("crawl_id", "page_no", "empty", "last_title", "repeated")


def pages_within_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Strikes per page and whether the crawl's strike budget still allowed it."""
    return Inputs.of(spark, folder).budgeted_pages().select("crawl_id", "page_no", "strikes", "prior_strikes", "kept")


def links_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First sighting of each link per crawl over all pages."""
    return L.links_first_seen(Inputs.of(spark, folder).all_sightings())


def links_recent_dedup(spark: SparkSession, folder: str, capacity: int = 1000) -> DataFrame:
    """Sightings accepted by the crawler's bounded first-in-first-out recent-link memory."""
    return L.links_recent_dedup(Inputs.of(spark, folder).all_sightings(), capacity)


def pagination_chain(spark: SparkSession, folder: str, max_pages: int = 100) -> DataFrame:
    """Each crawl's pages in next-link order from its earliest fetched page."""
    return L.pagination_chain(Inputs.of(spark, folder).budgeted_pages(), max_pages)


def crawl_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawl: pages, kept pages, items, accepted links and skipped duplicate sightings."""
    inp = Inputs.of(spark, folder)
    pages = inp.budgeted_pages()
    per_crawl = pages.groupBy("crawl_id").agg(
        F.first("provider").alias("provider"),
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("kept")).alias("kept_pages"),
        F.sum(F.when(F.col("kept"), F.col("n_items")).otherwise(0)).cast("long").alias("items"),
        F.sum(
            F.when(F.col("kept"), F.size(F.filter("items", lambda x: x["has_anchor"]))).otherwise(0)
        ).cast("long").alias("anchored"),
    )
    kept_sightings = L.sightings(L.listing_items(pages.filter(F.col("kept"))), inp.params.root, inp.params.prefix)
    links = L.links_first_seen(kept_sightings).groupBy("crawl_id").agg(F.count(F.lit(1)).alias("links"))
    out = per_crawl.join(links, "crawl_id", "left").withColumn("links", F.coalesce("links", F.lit(0)).cast("long"))
    return out.select(
        "crawl_id",
        "provider",
        "pages",
        "kept_pages",
        "items",
        "links",
        (F.col("anchored") - F.col("links")).cast("long").alias("duplicates"),
    )


def crawl_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawl: empty, repeated and timed-out pages, strikes, and where the budget cut it."""
    pages = Inputs.of(spark, folder).budgeted_pages()
    return pages.groupBy("crawl_id").agg(
        F.first("provider").alias("provider"),
        F.count(F.lit(1)).alias("pages"),
        F.count_if(~F.col("has_html")).alias("unloaded"),
        F.count_if(F.col("empty")).alias("empty"),
        F.count_if(F.col("repeated")).alias("repeated"),
        F.count_if(F.col("load_timeout")).alias("timeouts"),
        F.sum("strikes").cast("long").alias("strikes"),
        F.min(F.when(~F.col("kept"), F.col("page_no"))).alias("cut_at"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )


def discover_links(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted article links of listed providers, one per (crawl, link)."""
    return Inputs.of(spark, folder).run().links


def providers_without_links(providers: DataFrame, links: DataFrame, pages: DataFrame) -> DataFrame:
    """Listed providers with no row in ``links``, with their number of crawls in ``pages``."""
    crawls = pages.groupBy("provider").agg(F.countDistinct("crawl_id").alias("crawls"))
    return (
        listed_providers(providers)
        .join(links.select("provider").distinct(), "provider", "left_anti")
        .join(crawls, "provider", "left")
        .select("provider", F.coalesce("crawls", F.lit(0)).cast("long").alias("crawls"))
    )


def empty_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Listed providers that yielded no link in any crawl, with their number of crawls."""
    inp = Inputs.of(spark, folder)
    res = inp.run()
    return providers_without_links(inp.table("providers"), res.links, res.pages)


def cross_provider_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links listed by more than one provider (syndicated stories)."""
    inp = Inputs.of(spark, folder)
    links = inp.run().links
    page_time = inp.listing_pages().select("crawl_id", "page_no", "fetched_at")
    sighted = links.join(page_time, ["crawl_id", "page_no"], "left")
    return (
        sighted.groupBy("link")
        .agg(
            F.countDistinct("provider").alias("providers"),
            F.countDistinct("crawl_id").alias("crawls"),
            F.min("fetched_at").alias("first_seen"),
        )
        .filter(F.col("providers") >= 2)
    )


def provider_link_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Shared links, union size and Jaccard index of each pair of providers' link sets.

    Pairs are formed per shared link, so the work is bounded by the number of
    providers sharing a link (the provider catalogue), not by the data.
    """
    links = Inputs.of(spark, folder).run().links.select("provider", "link").distinct()
    sizes = links.groupBy("provider").agg(F.count(F.lit(1)).alias("n"))
    a = links.alias("a")
    b = links.alias("b")
    shared = (
        a.join(b, (F.col("a.link") == F.col("b.link")) & (F.col("a.provider") < F.col("b.provider")))
        .groupBy(F.col("a.provider").alias("provider_a"), F.col("b.provider").alias("provider_b"))
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    sa = sizes.select(F.col("provider").alias("provider_a"), F.col("n").alias("na"))
    sb = sizes.select(F.col("provider").alias("provider_b"), F.col("n").alias("nb"))
    out = shared.join(sa, "provider_a").join(sb, "provider_b")
    total = (F.col("na") + F.col("nb") - F.col("shared")).cast("long")
    return out.select(
        "provider_a", "provider_b", "shared", total.alias("total"), (F.col("shared") / total).alias("jaccard")
    )


def approx_distinct_links(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct links per provider (HyperLogLog++, relative standard deviation ``rsd``)."""
    links = Inputs.of(spark, folder).run().links
    return links.groupBy("provider").agg(F.approx_count_distinct("link", rsd).cast("double").alias("distinct_links"))


def manifest_files(providers: DataFrame, pages: DataFrame) -> DataFrame:
    """(file, provider, crawl_id): each link manifest and the one crawl it holds.

    A file is named by a provider URL's slug plus '.txt'.  It holds the crawl
    whose first page was fetched last (ties to the greater crawl_id), among all
    crawls of the providers whose URLs give that name.
    """
    slug = F.coalesce(C.provider_slug("provider_url"), F.lit(""))
    files = providers.select("provider", F.concat(slug, F.lit(".txt")).alias("file")).distinct()
    crawls = pages.groupBy("provider", "crawl_id").agg(F.min("fetched_at").alias("started"))
    latest = crawls.join(files, "provider").groupBy("file").agg(F.max(F.struct("started", "crawl_id", "provider")).alias("m"))
    return latest.select("file", "m.provider", "m.crawl_id")


def manifest_lines(files: DataFrame, links: DataFrame) -> DataFrame:
    """Lines of the link manifests in ``files``: ``link| title|date `` and a newline, with no escaping."""
    line = F.concat(
        F.coalesce("link", F.lit("")),
        F.lit("| "),
        F.coalesce("title", F.lit("")),
        F.lit("|"),
        F.coalesce("date", F.lit("")),
        F.lit(" \n"),
    )
    w = Window.partitionBy("file").orderBy("page_no", "position")
    return links.join(files, ["provider", "crawl_id"]).select(
        "file", F.row_number().over(w).cast("int").alias("line_no"), line.alias("line")
    )
