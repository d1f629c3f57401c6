"""Queries over fetch attempts, article bodies and tagged entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.operators import articles as A
from tickerlens.operators import entities as E
from tickerlens.plans.context import Inputs


_VALID_CAPTURES = "url IS NOT NULL AND host IS NOT NULL AND attempt >= 1 AND fetched_at IS NOT NULL"

# Reference SQL (DuckDB, tables as views): valid fetch attempts, one per (url, attempt).
CAPTURE_SCAN_SQL = f"""
SELECT DISTINCT ON (url, attempt) url, host, attempt, fetched_at, status, html, error
FROM captures WHERE {_VALID_CAPTURES}
"""

# Reference SQL: each URL's first successful attempt within five tries.
FIRST_SUCCESSFUL_CAPTURE_SQL = f"""
SELECT DISTINCT ON (url) url, attempt, fetched_at, status, html
FROM captures WHERE {_VALID_CAPTURES} AND error IS NULL AND attempt <= 5
ORDER BY url, attempt
"""

# Reference SQL: URLs by the attempt of their first success within five tries.
CAPTURE_ATTEMPT_HISTOGRAM_SQL = f"""
WITH a AS (SELECT DISTINCT ON (url, attempt) url, attempt, error FROM captures WHERE {_VALID_CAPTURES}),
f AS (SELECT url, min(attempt) FILTER (WHERE error IS NULL AND attempt <= 5) AS first_success FROM a GROUP BY url)
SELECT first_success, count(*)::BIGINT AS urls FROM f GROUP BY first_success
"""

# Reference SQL: fetch reliability per host.
HOST_FETCH_RELIABILITY_SQL = f"""
WITH a AS (SELECT DISTINCT ON (url, attempt) * FROM captures WHERE {_VALID_CAPTURES}),
u AS (
  SELECT host, url, count(*) AS attempts,
         min(attempt) FILTER (WHERE error IS NULL AND attempt <= 5) AS fs,
         count(*) FILTER (WHERE error IS NOT NULL) AS errors
  FROM a GROUP BY host, url)
SELECT host, count(*)::BIGINT AS urls, sum(attempts)::BIGINT AS attempts, count(fs)::BIGINT AS fetched,
       (count(*) - count(fs))::BIGINT AS failed, avg(fs)::DOUBLE AS mean_attempt, sum(errors)::BIGINT AS errors
FROM u GROUP BY host
"""


def capture_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Valid landed fetch attempts, one per (url, attempt)."""
    return Inputs.of(spark, folder).attempts()


def first_successful_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Each URL's first successful attempt among the first five tries."""
    return Inputs.of(spark, folder).first_captures()


def capture_attempt_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of URLs by the attempt of their first success (NULL: none within the limit)."""
    inp = Inputs.of(spark, folder)
    firsts = A.first_success_attempt(inp.attempts(), inp.params.retry)
    return firsts.groupBy("first_success").agg(F.count(F.lit(1)).alias("urls"))


def host_fetch_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Per news host: URLs, attempts, fetched and failed URLs, mean attempts to success, errors."""
    inp = Inputs.of(spark, folder)
    retry = inp.params.retry
    per_url = inp.attempts().groupBy("host", "url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.when(F.col("error").isNull() & (F.col("attempt") <= retry), F.col("attempt"))).alias("first_success"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
    )
    return per_url.groupBy("host").agg(
        F.count(F.lit(1)).alias("urls"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.count("first_success").alias("fetched"),
        (F.count(F.lit(1)) - F.count("first_success")).alias("failed"),
        F.avg("first_success").alias("mean_attempt"),
        F.sum("errors").cast("long").alias("errors"),
    )


def retry_budget_curve(spark: SparkSession, folder: str, max_retry: int = 8) -> DataFrame:
    """Discovered links that would be fetched for each retry limit from 1 to ``max_retry``.

    One grouped pass gives each link's first successful attempt; one global
    aggregate with a conditional count per limit gives the curve.
    """
    inp = Inputs.of(spark, folder)
    links = inp.run().links.select(F.col("link").alias("url")).distinct()
    firsts = (
        inp.attempts()
        .join(links, "url", "left_semi")
        .filter(F.col("error").isNull())
        .groupBy("url")
        .agg(F.min("attempt").alias("first_success"))
    )
    per_link = links.join(firsts, "url", "left")
    limits = list(range(1, max_retry + 1))
    totals = per_link.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("first_success") <= r).alias(f"r{r}") for r in limits],
    )
    pairs = ", ".join(f"{r}, r{r}" for r in limits)
    curve = totals.selectExpr("total", f"stack({len(limits)}, {pairs}) as (retry, fetched)")
    return curve.select(
        F.col("retry").cast("int").alias("retry"),
        F.col("fetched").cast("long").alias("fetched"),
        (F.col("total") - F.col("fetched")).cast("long").alias("failed"),
    )


def _all_bodies(inp: Inputs) -> DataFrame:
    pages = inp.attempts().filter(F.col("error").isNull() & F.col("html").isNotNull())
    return inp.cached(
        "all_bodies",
        lambda: A.extract_bodies(pages, ["url", "attempt", "host"], inp.params.selectors, with_clean=True),
        persist=True,
    )


def article_body(spark: SparkSession, folder: str) -> DataFrame:
    """Body selector chosen for every successful fetch."""
    return _all_bodies(Inputs.of(spark, folder)).select("url", "attempt", "selector")


def article_text(spark: SparkSession, folder: str) -> DataFrame:
    """Body text of every successful fetch, scripts left out."""
    return _all_bodies(Inputs.of(spark, folder)).select("url", "attempt", "content")


def article_text_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Body text of every successful fetch, scripts and asides left out."""
    return _all_bodies(Inputs.of(spark, folder)).select("url", "attempt", F.col("clean_content").alias("content"))


def articles_with_content(spark: SparkSession, folder: str) -> DataFrame:
    """First captures whose body text is not empty."""
    arts = Inputs.of(spark, folder).articles()
    return arts.filter(F.col("status") != "no_content").select("url", "attempt", "content")


def entity_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary entities found per page, with their number of matches."""
    return E.entity_mentions(Inputs.of(spark, folder).tagged_pages())


def articles_with_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Pages where tagging found something, with distinct entities, types and total matches."""
    return Inputs.of(spark, folder).tagged_pages().select("url", *E.finding_counts())


def entities_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Map of entity type to sorted distinct names per page."""
    return Inputs.of(spark, folder).tagged_pages().select("url", "nes")


def organization_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Organisation names per page with their matching key."""
    return E.organization_mentions(Inputs.of(spark, folder).tagged_pages())


def entity_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity type: pages touched, distinct names and total matches."""
    m = E.entity_mentions(Inputs.of(spark, folder).tagged_pages())
    return m.groupBy("entity_type").agg(
        F.countDistinct("url").alias("pages"),
        F.countDistinct("entity").alias("entities"),
        F.sum("mentions").cast("long").alias("mentions"),
    )


def top_entities_by_type(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` entities of each type found on the most pages (ties by name)."""
    m = E.entity_mentions(Inputs.of(spark, folder).tagged_pages())
    pages = m.groupBy("entity_type", "entity").agg(F.count(F.lit(1)).alias("pages"))
    w = Window.partitionBy("entity_type").orderBy(F.col("pages").desc(), F.col("entity").asc())
    ranked = pages.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("entity_type", "rank", "entity", "pages")


def selector_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per news host and body selector: pages, and how many came out empty."""
    inp = Inputs.of(spark, folder)
    fetched = inp.attempts().select("url", "attempt", "host", "error")
    firsts = A.first_success_attempt(fetched, inp.params.retry).select("url", F.col("first_success").alias("attempt"))
    # A fetched page without source has no body and still counts.
    pages = fetched.drop("error").join(firsts, ["url", "attempt"], "left_semi")
    bodies = pages.join(_all_bodies(inp).drop("host"), ["url", "attempt"], "left")
    return bodies.groupBy("host", "selector").agg(
        F.countDistinct("url").alias("pages"),
        F.count_if(F.col("content").isNull() | (F.length("content") == 0)).alias("empty"),
    )


def selector_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """A new body selector for each news host with pages that no known selector matches."""
    inp = Inputs.of(spark, folder)
    pages = A.first_successful_capture(inp.attempts(), inp.params.retry, extra=("host",))
    return A.suggest_selectors(pages, inp.params.selectors)
