"""Queries that plan the next fetches: links still to be read, and links read too long ago."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.plans.context import Inputs
from tickerlens.sources.tables import valid_captures

DAY_MICROS = 24 * 3600 * 10**6
NUMBERING_SLICES = 1024


def number_rows(rows: DataFrame, key: str, slices: int = NUMBERING_SLICES) -> DataFrame:
    """Number rows with distinct values of ``key`` from 0 without gaps, as column ``n``.

    Rows are numbered within hash slices, each offset by the sizes of the
    slices before it, so no task has to see all rows.
    """
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64(key), F.lit(slices)))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy("slice").agg(F.count(F.lit(1)).alias("size")).select(
        "slice", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset")
    )
    place = F.row_number().over(Window.partitionBy("slice").orderBy(key)) - 1
    return sliced.withColumn("place", place).join(offsets, "slice").withColumn("n", F.col("offset") + F.col("place")).drop(
        "slice", "place", "offset"
    )


def fetch_worklist(spark: SparkSession, folder: str, batch_size: int = 100) -> DataFrame:
    """Links without a successful fetch that have attempts left, in worker batches of ``batch_size``."""
    inp = Inputs.of(spark, folder)

    def open_links():
        links = inp.run().links.select("link").distinct()
        tried = valid_captures(inp.table("captures")).groupBy(F.col("url").alias("link")).agg(
            F.max(F.struct("attempt", "error")).alias("last"), F.count_if(F.col("error").isNull()).alias("fetched")
        )
        attempts = F.coalesce("last.attempt", F.lit(0))
        return (
            links.join(tried, "link", "left")
            .filter((F.coalesce("fetched", F.lit(0)) == 0) & (attempts < inp.params.retry))
            .select("link", (attempts + 1).cast("int").alias("next_attempt"), F.col("last.error").alias("last_error"))
        )

    numbered = number_rows(inp.cached("open_links", open_links, persist=True), "link")
    return numbered.select("link", "next_attempt", "last_error", F.floor(F.col("n") / batch_size).cast("long").alias("batch"))


def stale_link_report(spark: SparkSession, folder: str, max_age_days: int = 30, as_of=None) -> DataFrame:
    """Discovered links whose last successful fetch is more than ``max_age_days`` before ``as_of``.

    ``as_of`` is a time, by default that of the last fetch attempt of all.
    """
    inp = Inputs.of(spark, folder)
    attempts = valid_captures(inp.table("captures"))
    now = F.lit(as_of) if as_of is not None else attempts.agg(F.max("fetched_at")).scalar()
    last = (
        attempts.filter(F.col("error").isNull())
        .groupBy(F.col("url").alias("link"))
        .agg(F.max("fetched_at").alias("last_fetched"))
        .withColumn("age", F.unix_micros(now) - F.unix_micros("last_fetched"))
        .filter(F.col("age") > max_age_days * DAY_MICROS)
    )
    return last.join(inp.run().links.select("link"), "link", "left_semi").select(
        "link", "last_fetched", F.floor(F.col("age") / DAY_MICROS).cast("int").alias("age_days")
    )
