"""The crawl-to-news pipeline as DataFrame plans.

``discover_links``: listed providers' landed listing pages -> one row per
accepted link per crawl session, plus rejects for unusable pages and items.

``enrich_news``: links -> news records (body text, entities by type, matched
symbols), plus a reject for every link that does not become news, so each link
ends in exactly one of the two outputs.

Each stage is a plain DataFrame -> DataFrame function; intermediate frames
that several outputs read (the parsed listing pages, the per-URL article
frame) are persisted once so the Python stages run once per run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tickerlens import schemas
from tickerlens.functions import columns as C
from tickerlens.operators import articles as A
from tickerlens.operators import entities as E
from tickerlens.operators import listings as L
from tickerlens.operators import matching as M
from tickerlens.sources.tables import scan_listings, valid_captures

DEFAULT_RETRY = 5


@dataclass
class Params:
    """Run parameters; the defaults are the crawler's own settings."""

    root: str = C.DEFAULT_ROOT
    prefix: str = C.DEFAULT_PREFIX
    retry: int = DEFAULT_RETRY
    threshold: int = M.DEFAULT_THRESHOLD
    selectors: tuple = A.BODY_SELECTORS
    max_broadcast_entries: int = E.DEFAULT_MAX_BROADCAST_ENTRIES
    # Takes the entity dictionary's place if given.
    tagger: E.Tagger | None = None
    # Leave aside blocks out of article text.
    drop_asides: bool = False


def listed_providers(providers: DataFrame) -> DataFrame:
    """Distinct provider values of the providers table."""
    return providers.select("provider").filter(F.col("provider").isNotNull()).distinct()


def budgeted_pages(listings: DataFrame, providers: DataFrame | None = None, retry: int = DEFAULT_RETRY) -> DataFrame:
    """Valid distinct listing pages, parsed, with repeat flags, strikes and the budget cut.

    With ``providers`` only crawls of listed providers (exact, case-sensitive) count.
    """
    pages, _ = scan_listings(listings)
    if providers is not None:
        pages = pages.join(listed_providers(providers), "provider", "left_semi")
    return L.budgeted_pages(L.parse_listing_pages(pages).persist(StorageLevel.MEMORY_AND_DISK), retry)


def kept_sightings(pages: DataFrame, params: Params) -> DataFrame:
    """Anchored items on kept pages as link sightings."""
    return L.sightings(L.listing_items(pages.filter(F.col("kept"))), params.root, params.prefix)


def discovery_rejects(pages: DataFrame) -> DataFrame:
    """Unloaded and empty kept pages, and anchorless items on kept pages."""
    kept = pages.filter(F.col("kept"))
    page_rejects = kept.filter(~F.col("has_html") | (F.col("n_items") == 0)).select(
        "provider",
        "crawl_id",
        "page_no",
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("link"),
        F.lit("listing").alias("stage"),
        F.when(~F.col("has_html"), F.lit("no_listing")).otherwise(F.lit("empty_listing")).alias("reason"),
    )
    item_rejects = L.anchorless_items(kept).select(
        "provider",
        "crawl_id",
        "page_no",
        "position",
        F.lit(None).cast("string").alias("link"),
        F.lit("item").alias("stage"),
        F.lit("no_anchor").alias("reason"),
    )
    return page_rejects.unionByName(item_rejects)


def discover_links(providers: DataFrame, listings: DataFrame, params: Params = Params(), pages: DataFrame | None = None):
    """Providers' listing pages -> (links, rejects, pages)."""
    if pages is None:
        pages = budgeted_pages(listings, providers, params.retry).persist(StorageLevel.MEMORY_AND_DISK)
    links = L.links_first_seen(kept_sightings(pages, params))
    return links, discovery_rejects(pages), pages


def first_captures_for(attempts: DataFrame, urls: DataFrame | None, retry: int) -> DataFrame:
    """First successful capture per URL, restricted to the URLs of interest.

    ``attempts`` need not be deduplicated: a repeated attempt cannot change a
    minimum, so the reduction to one row per URL is the only shuffle of pages.
    """
    if urls is not None:
        attempts = attempts.join(urls, "url", "left_semi")
    return A.first_successful_capture(attempts, retry)


def article_frame(
    first: DataFrame,
    gazetteer: DataFrame,
    secs: DataFrame,
    params: Params = Params(),
) -> DataFrame:
    """Per-URL article: body text, entities and symbols, with its status.

    status is 'no_content' (no body or empty text), 'no_entities' (tagging
    found nothing) or 'news'.  Persisted: news, rejects and the symbol branch
    all read it.
    """
    tagged = E.extract_and_tag(
        first, gazetteer, params.selectors, ["url", "attempt", "fetched_at"], params.max_broadcast_entries, params.tagger, params.drop_asides
    )
    has_content = F.col("content").isNotNull() & (F.length("content") > 0)
    status = (
        F.when(~has_content, F.lit("no_content"))
        .when(F.size("found") == 0, F.lit("no_entities"))
        .otherwise(F.lit("news"))
    )
    tagged = tagged.withColumn("status", status).persist(StorageLevel.MEMORY_AND_DISK)
    news_pages = tagged.filter(F.col("status") == "news")
    orgs = E.organization_mentions(news_pages).select("org_key").distinct()
    matches = M.match_threshold(orgs, secs, params.threshold)
    symbols = M.article_symbols(news_pages, matches)
    return tagged.withColumn("nes", F.when(F.col("status") == "news", E.nes_map())).join(symbols, "url", "left")


REJECT_STAGE = {"fetch_failed": "fetch", "no_content": "body", "no_entities": "tagging"}


def enrich_news(links: DataFrame, articles: DataFrame):
    """Links -> (news, rejects): every link ends in exactly one of them."""
    art = articles.select(
        F.col("url").alias("link"), "status", "content", "nes", "symbols", F.col("fetched_at").alias("fetched_at")
    )
    joined = links.join(art, "link", "left").withColumn("status", F.coalesce("status", F.lit("fetch_failed")))
    news = joined.filter(F.col("status") == "news").select(*schemas.NEWS_COLUMNS)
    stage = F.lit(None).cast("string")
    for reason, st in REJECT_STAGE.items():
        stage = F.when(F.col("status") == reason, F.lit(st)).otherwise(stage)
    rejects = joined.filter(F.col("status") != "news").select(
        "provider", "crawl_id", "page_no", "position", "link", stage.alias("stage"), F.col("status").alias("reason")
    )
    return news, rejects


@dataclass
class RunResult:
    """Frames produced by one run: links, news, rejects, parsed pages and the per-URL articles."""

    links: DataFrame
    news: DataFrame
    rejects: DataFrame
    pages: DataFrame
    articles: DataFrame


def run_crawl_to_news(
    providers: DataFrame,
    listings: DataFrame,
    captures: DataFrame,
    securities: DataFrame,
    gazetteer: DataFrame,
    params: Params = Params(),
) -> RunResult:
    """Discover and enrich for every listed provider at once."""
    links, discovery_rej, pages = discover_links(providers, listings, params)
    links = links.persist(StorageLevel.MEMORY_AND_DISK)
    attempts = valid_captures(captures)
    urls = links.select(F.col("link").alias("url")).distinct()
    first = first_captures_for(attempts, urls, params.retry)
    secs = M.securities_load(securities)
    articles = article_frame(first, gazetteer, secs, params).persist(StorageLevel.MEMORY_AND_DISK)
    news, link_rej = enrich_news(links, articles)
    rejects = discovery_rej.unionByName(link_rej)
    return RunResult(links=links, news=news, rejects=rejects, pages=pages, articles=articles)
