"""Queries over enriched news: symbols, coverage, funnels and accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens import schemas
from tickerlens.functions import columns as C
from tickerlens.operators import entities as E
from tickerlens.plans.context import Inputs

LINK_OUTCOMES = ("news", "fetch_failed", "no_content", "no_entities")


def enrich_news(spark: SparkSession, folder: str) -> DataFrame:
    """News records of every discovered link that was fetched, had a body and named an entity."""
    return Inputs.of(spark, folder).run().news


def reject_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every dropped page, item and link with its stage and reason."""
    return Inputs.of(spark, folder).run().rejects.select(*schemas.REJECT_COLUMNS)


def link_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Discovered links paired with their first successful capture."""
    inp = Inputs.of(spark, folder)
    links = inp.run().links
    firsts = inp.first_fetches().select(F.col("url").alias("link"), "attempt", "fetched_at")
    return links.join(firsts, "link").select("crawl_id", "page_no", "position", "link", "attempt", "fetched_at")


def article_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Matched symbols of each tagged page in organisation-name order (NULL: no organisation)."""
    return Inputs.of(spark, folder).tagged_pages().select("url", "symbols")


def enriched_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged pages with content, entities by type and symbols."""
    return Inputs.of(spark, folder).tagged_pages().select("url", "content", "nes", "symbols")


def company_mentions_of(news: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per news article and organisation whose best match reaches the threshold."""
    orgs = news.select(
        "crawl_id",
        "page_no",
        "position",
        "link",
        F.explode(F.coalesce(F.col("nes")[E.ORGANIZATION], F.array().cast("array<string>"))).alias("organization"),
    ).withColumn("org_key", C.normalize_org_name("organization"))
    return orgs.join(matches, "org_key").select(
        "crawl_id", "page_no", "position", "link", "organization", "symbol", "score"
    )


def company_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Which listed companies each stored article mentions, with the organisation string and score."""
    inp = Inputs.of(spark, folder)
    return company_mentions_of(inp.run().news, inp.matches())


def link_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Number of discovered links per outcome; every link has exactly one."""
    res = Inputs.of(spark, folder).run()
    news = res.news.select(F.lit("news").alias("outcome"))
    rej = res.rejects.filter(F.col("stage").isin("fetch", "body", "tagging")).select(F.col("reason").alias("outcome"))
    counts = news.unionByName(rej).groupBy("outcome").agg(F.count(F.lit(1)).alias("links"))
    outcomes = spark.createDataFrame([(o,) for o in LINK_OUTCOMES], "outcome string")
    return outcomes.join(counts, "outcome", "left").select("outcome", F.coalesce("links", F.lit(0)).cast("long").alias("links"))


def _page_symbols(inp: Inputs) -> DataFrame:
    """(url, symbol, fetched_at) for every symbol occurrence of every tagged page."""
    return inp.tagged_pages().select("url", "fetched_at", F.explode("symbols").alias("symbol"))


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed company: pages and mentions, with first and last page time."""
    inp = Inputs.of(spark, folder)
    occ = _page_symbols(inp)
    agg = occ.groupBy("symbol").agg(
        F.countDistinct("url").alias("pages"),
        F.count(F.lit(1)).alias("mentions"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    names = inp.securities().select("symbol", "security_name")
    return agg.join(names, "symbol", "left").select(
        "symbol", "security_name", "pages", "mentions", "first_seen", "last_seen"
    )


def daily_mentions_of(pages: DataFrame) -> DataFrame:
    """(symbol, day, pages) from pages with (url, fetched_at, symbols)."""
    occ = pages.select("url", C.utc_day("fetched_at").alias("day"), F.explode(F.array_distinct("symbols")).alias("symbol"))
    return occ.groupBy("symbol", "day").agg(F.countDistinct("url").alias("pages"))


def symbol_daily_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily number of pages mentioning each listed company."""
    return daily_mentions_of(Inputs.of(spark, folder).tagged_pages())


def symbol_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Pages mentioning both companies of each pair.

    Pairs are formed within one page's distinct symbols, so the work per page
    is bounded by that page's own mentions.
    """
    pages = Inputs.of(spark, folder).tagged_pages().select(F.array_distinct("symbols").alias("s"))
    first = pages.select("s", F.explode("s").alias("symbol_a"))
    pairs = first.select("symbol_a", F.explode(F.filter("s", lambda other: other > F.col("symbol_a"))).alias("symbol_b"))
    return pairs.groupBy("symbol_a", "symbol_b").agg(F.count(F.lit(1)).alias("pages"))


def symbol_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Provider, link and listing time of the earliest listed story on each company."""
    inp = Inputs.of(spark, folder)
    news = inp.run().news
    times = inp.listing_pages().select("crawl_id", "page_no", F.col("fetched_at").alias("listed_at"))
    occ = news.join(times, ["crawl_id", "page_no"]).select(
        "provider", "link", "listed_at", F.explode(F.array_distinct("symbols")).alias("symbol")
    )
    first = occ.groupBy("symbol").agg(F.min(F.struct("listed_at", "provider", "link")).alias("f"))
    return first.select(
        "symbol",
        F.col("f.provider").alias("provider"),
        F.col("f.link").alias("link"),
        F.col("f.listed_at").alias("first_listed"),
    )


def provider_symbol_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider and company: stored articles and distinct links mentioning it."""
    news = Inputs.of(spark, folder).run().news
    occ = news.select("provider", "crawl_id", "page_no", "position", "link", F.explode(F.array_distinct("symbols")).alias("symbol"))
    return occ.groupBy("provider", "symbol").agg(
        F.count(F.lit(1)).alias("articles"),
        F.countDistinct("link").alias("links"),
    )


def news_by_symbol_of(news: DataFrame, firsts: DataFrame, symbol: DataFrame) -> DataFrame:
    """Stored articles whose symbols contain the one symbol in ``symbol`` (a one-row frame)."""
    hits = news.select(
        "crawl_id", "page_no", "position", "link", "title", F.explode(F.array_distinct("symbols")).alias("symbol")
    ).join(symbol.select("symbol"), "symbol")
    return hits.join(firsts.select(F.col("url").alias("link"), "fetched_at"), "link", "left").select(
        "crawl_id", "page_no", "position", "link", "title", "fetched_at"
    )


def news_by_symbol(spark: SparkSession, folder: str, symbol: str | None = None) -> DataFrame:
    """Stored articles mentioning ``symbol``; by default the most-covered company (ties: smallest symbol)."""
    inp = Inputs.of(spark, folder)
    if symbol is None:
        top = symbol_coverage(spark, folder).orderBy(F.col("pages").desc(), F.col("symbol").asc()).limit(1)
    else:
        top = spark.createDataFrame([(symbol,)], "symbol string")
    return news_by_symbol_of(inp.run().news, inp.first_fetches(), top)


def approx_top_symbols(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most-covered companies by page count.

    Counts are grouped partial-then-final, so memory per task is bounded by
    the number of distinct symbols (the listing dictionary), not by pages.
    """
    occ = Inputs.of(spark, folder).tagged_pages().select("url", F.explode(F.array_distinct("symbols")).alias("symbol"))
    counts = occ.groupBy("symbol").agg(F.count(F.lit(1)).cast("double").alias("pages"))
    return counts.orderBy(F.col("pages").desc(), F.col("symbol").asc()).limit(k)


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def provider_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider: crawls, pages, items, links, fetched, with content, news and news with symbols."""
    inp = Inputs.of(spark, folder)
    pages = inp.budgeted_pages()
    res = inp.run()
    crawl = pages.groupBy("provider").agg(
        F.countDistinct("crawl_id").alias("crawls"),
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("kept")).alias("kept_pages"),
        F.sum(F.when(F.col("kept"), F.col("n_items")).otherwise(0)).cast("long").alias("items"),
    )
    arts = res.articles.select(F.col("url").alias("link"), "status")
    linked = res.links.join(arts, "link", "left")
    link_counts = linked.groupBy("provider").agg(
        F.count(F.lit(1)).alias("links"),
        F.count("status").alias("fetched"),
        F.count_if(F.col("status").isin("news", "no_entities")).alias("with_content"),
    )
    news_counts = res.news.groupBy("provider").agg(
        F.count(F.lit(1)).alias("news"),
        F.count_if(F.size(F.coalesce("symbols", F.array())) > 0).alias("with_symbols"),
    )
    out = crawl.join(link_counts, "provider", "left").join(news_counts, "provider", "left")
    return out.select(
        "provider",
        *[_zero(c) for c in ("crawls", "pages", "kept_pages", "items", "links", "fetched", "with_content", "news", "with_symbols")],
    )


def duplicate_article_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Article bodies published under more than one URL (syndicated copies).

    Pages are each URL's first successful capture with non-empty body text.
    Bodies are grouped by the SHA-256 of their text, so only a fixed-size key
    is shuffled, and a group's URLs are counted, never collected.
    """
    arts = Inputs.of(spark, folder).articles().filter(F.col("status") != "no_content")
    keyed = arts.select(
        "url",
        "fetched_at",
        F.sha2("content", 256).alias("body_sha256"),
        F.length("content").alias("chars"),
        F.try_parse_url("url", F.lit("HOST")).alias("host"),
    )
    groups = keyed.groupBy("body_sha256").agg(
        F.first("chars").alias("chars"),
        F.count(F.lit(1)).alias("urls"),
        F.countDistinct("host").alias("hosts"),
        F.min("url").alias("first_url"),
        F.min("fetched_at").alias("first_fetched"),
    )
    return groups.filter(F.col("urls") >= 2)


def provider_daily_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider and UTC day: kept listing pages fetched that day and the links first sighted on them."""
    inp = Inputs.of(spark, folder)
    res = inp.run()
    kept = res.pages.filter(F.col("kept")).select("provider", "crawl_id", "page_no", C.utc_day("fetched_at").alias("day"))
    pages = kept.groupBy("provider", "day").agg(F.count(F.lit(1)).alias("pages"))
    links = res.links.join(kept, ["provider", "crawl_id", "page_no"]).groupBy("provider", "day").agg(
        F.count(F.lit(1)).alias("links"), F.countDistinct("link").alias("distinct_links")
    )
    return pages.join(links, ["provider", "day"], "left").select(
        "provider",
        "day",
        "pages",
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        F.coalesce("distinct_links", F.lit(0)).cast("long").alias("distinct_links"),
    )
