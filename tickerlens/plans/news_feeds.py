"""Queries that follow listed companies through the news: publication times, feeds, coverage and spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.functions import columns as C
from tickerlens.plans.context import Inputs
from tickerlens.plans.news_reports import symbol_daily_mentions
from tickerlens.plans.run import output_folder

# A byline's age: one to four digits, a unit and 'ago' at its very end.
AGE = r"(?i)(?<![\p{L}\p{Nd}])([0-9]{1,4}) (minute|hour|day)s? ago\z"
UNIT_MICROS = {"minute": 60 * 10**6, "hour": 3600 * 10**6, "day": 24 * 3600 * 10**6}
BASELINE_DAYS = 28


def news_publication_times(spark: SparkSession, folder: str) -> DataFrame:
    """When each discovered link was published, estimated from bylines such as '5 hours ago'.

    A byline rounds the age down, so no estimate is too early and the least of
    a link's estimates is the nearest.
    """
    inp = Inputs.of(spark, folder)
    cites = inp.budgeted_pages().select("crawl_id", "page_no", "fetched_at", F.explode("items").alias("it")).select(
        "crawl_id", "page_no", "it.position", "fetched_at", "it.cite"
    )
    unit = F.lower(F.regexp_extract("cite", AGE, 2))
    micros = F.when(unit == "minute", UNIT_MICROS["minute"]).when(unit == "hour", UNIT_MICROS["hour"]).when(
        unit == "day", UNIT_MICROS["day"]
    )
    age = F.regexp_extract("cite", AGE, 1).try_cast("long") * micros
    estimate = F.timestamp_micros(F.unix_micros("fetched_at") - age)
    sighted = inp.run().links.select("crawl_id", "page_no", "position", "link").join(
        cites.withColumn("estimate", estimate), ["crawl_id", "page_no", "position"]
    )
    return sighted.groupBy("link").agg(F.min("estimate").alias("published_at"), F.count("estimate").alias("readable"))


def company_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed company's stories, newest first, every story once.

    Places are counted per company and day and offset by the stories of later
    days, so a company with very many stories is spread over tasks.
    """
    inp = Inputs.of(spark, folder)
    times = inp.budgeted_pages().select("crawl_id", "page_no", F.col("fetched_at").alias("sighted_at"))
    stories = (
        inp.run().news.join(times, ["crawl_id", "page_no"])
        .groupBy("link")
        .agg(
            F.min(F.struct("sighted_at", "crawl_id", "page_no", "position", "title", "symbols")).alias("first"),
            F.sort_array(F.collect_set("provider")).alias("providers"),
        )
        .join(news_publication_times(spark, folder), "link", "left")
        .select(
            F.explode(F.array_distinct("first.symbols")).alias("symbol"),
            "link",
            "first.title",
            F.coalesce("published_at", "first.sighted_at").alias("published_at"),
            "providers",
        )
        .withColumn("day", C.utc_day("published_at"))
    )
    later = Window.partitionBy("symbol").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stories.groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("size")).select(
        "symbol", "day", F.coalesce(F.sum("size").over(later), F.lit(0)).alias("offset")
    )
    within = F.row_number().over(Window.partitionBy("symbol", "day").orderBy(F.desc("published_at"), "link"))
    return stories.withColumn("within", within).join(offsets, ["symbol", "day"]).select(
        "symbol", (F.col("offset") + F.col("within")).cast("int").alias("place"), "link", "title", "published_at", "providers"
    )


def company_news_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write every listed company's news feed as a table and read it back."""
    path = f"{output_folder(spark, 'company-feeds')}/feeds"
    company_stories(spark, folder).write.parquet(path)
    return spark.read.parquet(path)


def symbol_mentions_by_provider_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily number of stories each provider listed on each company, by the day the story was fetched."""
    inp = Inputs.of(spark, folder)
    fetched = inp.articles().select(F.col("url").alias("link"), C.utc_day("fetched_at").alias("day"))
    listed = inp.run().news.select("provider", "link", "symbols").dropDuplicates(["provider", "link"])
    return (
        listed.join(fetched, "link")
        .select("provider", "day", F.explode(F.array_distinct("symbols")).alias("symbol"))
        .groupBy("symbol", "provider", "day")
        .agg(F.count(F.lit(1)).alias("pages"))
    )


def spikes_of(daily: DataFrame, least: int = 3, deviations: int = 3) -> DataFrame:
    """Days of (symbol, day, pages) far above the 28 days before them.

    A spike has at least ``least`` pages and more than the mean plus
    ``deviations`` population standard deviations.  The comparison is made on
    whole numbers, so equality is never taken for a spike.  Days without a full
    baseline are left out.
    """
    before = Window.partitionBy("symbol").orderBy(F.unix_date("day")).rangeBetween(-BASELINE_DAYS, -1)
    first_day = daily.agg(F.min("day")).scalar()
    total, squares = F.coalesce(F.sum("pages").over(before), F.lit(0)), F.coalesce(F.sum(F.col("pages") * F.col("pages")).over(before), F.lit(0))
    counted = daily.withColumn("total", total).withColumn("variance", BASELINE_DAYS * squares - total * total)
    excess = BASELINE_DAYS * F.col("pages") - F.col("total")
    return counted.filter(
        (F.date_diff("day", first_day) >= BASELINE_DAYS)
        & (F.col("pages") >= least)
        & (excess > 0)
        & (excess * excess > deviations * deviations * F.col("variance"))
    ).select(
        "symbol",
        "day",
        "pages",
        (F.col("total") / BASELINE_DAYS).alias("expected"),
        (F.sqrt("variance") / BASELINE_DAYS).alias("spread"),
    )


def symbol_news_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a listed company is in the news far more than in the four weeks before."""
    return spikes_of(symbol_daily_mentions(spark, folder))
