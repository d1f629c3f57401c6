"""Streaming jobs run to completion over a folder's tables, returning what they stored.

Each call streams the landed table from ``folder`` with a fresh checkpoint and
output under the session's checkpoint folder, processes everything available
(``availableNow``), and reads the resulting store back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickerlens.session import checkpoint_dir
from tickerlens.streaming import jobs


def _locations(spark: SparkSession, name: str):
    base = f"{checkpoint_dir(spark)}/tickerlens-stream/{name}-{uuid.uuid4().hex}"
    return f"{base}/out", f"{base}/checkpoint"


def stream_crawl_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly listing-page, empty-page and item counts per provider, kept by a stream."""
    out, ck = _locations(spark, "crawl-counts")
    jobs.crawl_counts_stream(spark, folder, out, ck)
    return jobs.read_crawl_counts(spark, out)


def stream_first_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Each URL's first successful capture, kept by a stream of fetch attempts."""
    out, ck = _locations(spark, "first-capture")
    jobs.first_capture_stream(spark, folder, out, ck)
    return jobs.read_first_captures(spark, out)


def stream_link_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Links accepted by each crawl's recent-link memory, carried across micro-batches."""
    out, ck = _locations(spark, "link-dedup")
    jobs.link_dedup_stream(spark, folder, out, ck)
    return jobs.read_links(spark, out)


def stream_enrich_news(spark: SparkSession, folder: str) -> DataFrame:
    """News kept equal to a batch run while listing pages arrive as a stream."""
    out, ck = _locations(spark, "enrich-news")
    jobs.enrich_news_stream(spark, folder, folder, out, ck)
    return jobs.read_stream_news(spark, out)


def stream_symbol_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily pages per listed company, kept current as fetch attempts arrive."""
    out, ck = _locations(spark, "symbol-mentions")
    jobs.symbol_mentions_stream(spark, folder, folder, out, ck)
    return jobs.read_symbol_daily(spark, out)
