"""Readers for the landed inputs, each with a fixed schema, plus validation.

Every reader takes a folder or file path; nothing here names a data location.
Validation splits a landed table into usable rows and a quarantine that keeps
the rejected row together with the reason it was set aside.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens import schemas


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``<folder>/<name>.<fmt>`` with the table's fixed schema.

    ``fmt`` is any file source Spark reads with a schema: parquet (the
    default), orc or json (one JSON object per line).
    """
    return spark.read.schema(schemas.TABLES[name]).format(fmt).load(os.path.join(folder, f"{name}.{fmt}"))


def read_providers(spark, folder):
    """Providers to crawl."""
    return read_table(spark, folder, "providers")


def read_listings(spark, folder):
    """Landed listing-page visits."""
    return read_table(spark, folder, "listings")


def read_captures(spark, folder):
    """Landed article fetch attempts."""
    return read_table(spark, folder, "captures")


def read_securities(spark, folder):
    """The listed-securities file, as raw strings."""
    return read_table(spark, folder, "securities")


def read_gazetteer(spark, folder):
    """The entity dictionary."""
    return read_table(spark, folder, "gazetteer")


def read_match_judgments(spark, folder):
    """Reviewers' labels of organisation-symbol pairs."""
    return read_table(spark, folder, "match_judgments")


def snake_case(name: str) -> str:
    """``Security Name`` -> ``security_name``; ``NextShares`` -> ``next_shares``; ``ETF`` -> ``etf``."""
    spaced = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", " ", name.strip())
    return re.sub(r"[^0-9a-zA-Z]+", "_", spaced).strip("_").lower()


def read_securities_file(spark: SparkSession, path: str) -> DataFrame:
    """Read an exchange listing file: pipe-delimited text with a header, symbol first.

    Every column is read as a string; header names are turned into
    snake_case (``Security Name`` becomes ``security_name``, ``NextShares``
    becomes ``next_shares``).
    """
    raw = spark.read.options(sep="|", header=True, inferSchema=False, quote="", escape="").csv(path)
    cols = raw.columns
    renamed = [F.col(f"`{c}`").cast("string").alias(snake_case(c)) for c in cols]
    out = raw.select(*renamed)
    first = out.columns[0]
    if first != "symbol":
        out = out.withColumnRenamed(first, "symbol")
    return out


def read_provider_list(spark: SparkSession, path: str) -> DataFrame:
    """Providers from a text file of listing URLs, one a line; repeated lines count once.

    A provider is named by the last non-empty segment of its URL's path.  Blank
    lines and URLs that name none are left out.
    """
    url = F.trim("value")
    path_only = F.rtrim(F.try_parse_url(url, F.lit("PATH")), F.lit("/"))
    named = spark.read.text(path).select(F.substring_index(path_only, "/", -1).alias("provider"), url.alias("provider_url"))
    return named.filter(F.length("provider") > 0).distinct()


def _reason(checks):
    """First failing check's reason, NULL when all pass."""
    expr = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        expr = F.when(~F.coalesce(cond, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def scan_listings(listings: DataFrame):
    """Validate landed listing pages.

    Returns (pages, quarantine).  pages holds one row per valid
    (crawl_id, page_no); repeated copies count once.  quarantine holds the
    invalid rows with a ``reason`` column.
    """
    checks = [
        (F.col("crawl_id").isNotNull(), "null_crawl_id"),
        (F.col("provider").isNotNull(), "null_provider"),
        (F.col("page_no").isNotNull(), "null_page_no"),
        (F.col("page_no") >= 0, "negative_page_no"),
        (F.col("url").isNotNull(), "null_url"),
        (F.col("fetched_at").isNotNull(), "null_fetched_at"),
        (F.col("load_timeout").isNotNull(), "null_load_timeout"),
    ]
    tagged = listings.withColumn("reason", _reason(checks))
    pages = tagged.filter(F.col("reason").isNull()).drop("reason").dropDuplicates(["crawl_id", "page_no"])
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return pages, quarantine


def _capture_checks():
    return [
        (F.col("url").isNotNull(), "null_url"),
        (F.col("host").isNotNull(), "null_host"),
        (F.col("attempt").isNotNull(), "null_attempt"),
        (F.col("attempt") >= 1, "attempt_below_one"),
        (F.col("fetched_at").isNotNull(), "null_fetched_at"),
    ]


def valid_captures(captures: DataFrame) -> DataFrame:
    """Valid fetch attempts, copies kept: for reductions where a copy cannot change the result."""
    cond = F.lit(True)
    for check, _ in _capture_checks():
        cond = cond & F.coalesce(check, F.lit(False))
    return captures.filter(cond)


def scan_captures(captures: DataFrame):
    """Validate landed fetch attempts.

    Returns (attempts, quarantine).  attempts holds one row per valid
    (url, attempt); repeated copies count once.
    """
    tagged = captures.withColumn("reason", _reason(_capture_checks()))
    attempts = tagged.filter(F.col("reason").isNull()).drop("reason").dropDuplicates(["url", "attempt"])
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return attempts, quarantine
