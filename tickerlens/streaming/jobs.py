"""Structured Streaming versions of the crawl jobs.

Landed listing pages and fetch attempts are read as file streams (Parquet,
fixed schema; a micro-batch takes files by size or by number).  Every job keeps
its progress in a checkpoint folder, so stopping it and starting it again
from the same checkpoint continues where it stopped; every sink is either
Spark's exactly-once file sink or an idempotent merge keyed on the output's
key, so a micro-batch that is replayed after a failure replaces rather than
duplicates its rows.

* ``crawl_counts_stream``: running hourly page, empty-page and item counts per
  provider; copies of a page are dropped however far apart they arrive.
* ``first_capture_stream``: each URL's first successful attempt within the
  retry limit; a late earlier attempt replaces a later one.
* ``link_dedup_stream``: the sightings accepted by each crawl's bounded
  recent-link memory, corrected when a page arrives late.
* ``enrich_news_stream``: each micro-batch of listing pages is landed, and the
  crawls it touches are re-derived from everything landed so far, so late or
  repeated pages give the same news as one batch run.
* ``symbol_mentions_stream``: the per-URL (day, symbols) table kept current
  as fetch attempts arrive; daily counts per company are read from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens import schemas
from tickerlens.functions import columns as C
from tickerlens.operators import articles as A
from tickerlens.operators import listings as L
from tickerlens.operators import matching as M
from tickerlens.plans import crawl_to_news as P
from tickerlens.session import ship_package
from tickerlens.sinks import store
from tickerlens.sources import tables as S


# A micro-batch reads files of about so many bytes, however many they are: each one has a fixed cost and
# goes through what is stored for the rows it touches, so their number must not follow that of small files.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``.

    Accepts either a folder of Parquet parts named ``<name>`` or the single
    file ``<name>.parquet``.  A micro-batch takes files of about BATCH_BYTES
    in all, or ``max_files_per_trigger`` files if that is given.
    """
    ship_package(spark)
    path = f"{folder}/{name}"
    if not store.path_exists(spark, path):
        path = f"{folder}/{name}[.]parquet"
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return spark.readStream.schema(schemas.TABLES[name]).option(*limit).parquet(path)


def _run(query_writer, checkpoint: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _valid_listings(stream: DataFrame) -> DataFrame:
    return stream.filter(
        F.col("crawl_id").isNotNull()
        & F.col("provider").isNotNull()
        & (F.col("page_no") >= 0)
        & F.col("url").isNotNull()
        & F.col("fetched_at").isNotNull()
        & F.col("load_timeout").isNotNull()
    )


def _valid_attempts(stream: DataFrame) -> DataFrame:
    return stream.filter(
        F.col("url").isNotNull()
        & F.col("host").isNotNull()
        & (F.col("attempt") >= 1)
        & F.col("fetched_at").isNotNull()
    )


# -- hourly crawl counts ---------------------------------------------------------
CRAWL_COUNTS = T.StructType(
    [
        T.StructField("provider", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("pages", T.LongType()),
        T.StructField("empty", T.LongType()),
        T.StructField("items", T.LongType()),
    ]
)


def crawl_counts_stream(spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int | None = None):
    """Keep hourly page, empty-page and item counts per provider in a keyed store at ``output``."""
    pages = _valid_listings(table_stream(spark, source, "listings", max_files)).dropDuplicates(["crawl_id", "page_no"])
    parsed = L.parse_listing_pages(pages)
    empty = (~F.col("has_html")) | (F.col("n_items") == 0)
    counts = parsed.groupBy("provider", C.utc_hour("fetched_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(empty).alias("empty"),
        F.sum("n_items").cast("long").alias("items"),
    )

    def upsert(batch: DataFrame, batch_id: int):
        store.merge_into(batch.sparkSession, output, batch, ["provider", "hour"])

    return _run(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def read_crawl_counts(spark: SparkSession, output: str) -> DataFrame:
    """Hourly counts kept by ``crawl_counts_stream``."""
    return store.read_store(spark, output, CRAWL_COUNTS)


# -- first successful capture -----------------------------------------------------
FIRST_CAPTURE = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)


def _candidates(batch: DataFrame, retry: int, stored: DataFrame | None) -> DataFrame:
    """First successful attempt of each URL in a micro-batch, unless ``stored`` (url, attempt) has an earlier one."""
    first = A.first_successful_capture(_valid_attempts(batch), retry)
    if stored is None:
        return first
    known = stored.filter(F.col("url").isNotNull()).groupBy("url").agg(F.min("attempt").alias("known"))
    return first.join(known, "url", "left").filter(F.col("known").isNull() | (F.col("attempt") <= F.col("known"))).drop("known")


def first_capture_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, retry: int = A.DEFAULT_RETRY, max_files: int | None = None
):
    """Upsert each URL's first successful capture into the table at ``output``.

    A micro-batch adds the captures that may replace what is stored for their
    URL, in a partition of its own, which a replay overwrites; readers take the
    first capture of each URL (``read_first_captures``).  A page is thus written
    once, and neither held as streaming state nor rewritten by later batches.
    """

    def upsert(batch: DataFrame, batch_id: int):
        sp = batch.sparkSession
        stored = sp.read.schema(FIRST_CAPTURE).parquet(output) if store.path_exists(sp, output) else None
        rows = _candidates(batch, retry, stored).withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output)

    stream = table_stream(spark, source, "captures", max_files)
    return _run(stream.writeStream.foreachBatch(upsert), checkpoint)


def read_first_captures(spark: SparkSession, output: str) -> DataFrame:
    """First captures kept by ``first_capture_stream``."""
    fields = FIRST_CAPTURE.fieldNames()
    versions = spark.read.schema(FIRST_CAPTURE).parquet(output).groupBy("url").agg(F.min(F.struct(*fields[1:])).alias("b"))
    return versions.select("url", *[f"b.{f}" for f in fields[1:]])


# -- landed pages -----------------------------------------------------------------
def _land_pages(parsed: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Land a micro-batch's parsed pages under ``path`` and return every landed page of the crawls it touches.

    The batch overwrites its own partition, so a replay lands it once.  Pages
    lie in hash buckets of their crawl: only touched buckets are read back.
    """
    stored = parsed.withColumn(store.BUCKET, store.bucket_of(["crawl_id"])).withColumn(
        "batch_id", F.lit(batch_id).cast("long")
    )
    # One file per bucket: later micro-batches read them all again.
    (
        stored.repartition(store.BUCKET).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(store.BUCKET, "batch_id")
        .parquet(path)
    )
    touched = stored.select(store.BUCKET, "crawl_id").distinct()
    return (
        parsed.sparkSession.read.schema(stored.schema)
        .parquet(path)
        .join(touched, [store.BUCKET, "crawl_id"], "left_semi")
        .drop(store.BUCKET, "batch_id")
        .dropDuplicates(["crawl_id", "page_no"])
    )


# -- recent-link memory across micro-batches ------------------------------------------
LINK_ROW = T.StructType(
    [
        T.StructField("crawl_id", T.LongType()),
        T.StructField("provider", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("link", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)


def link_dedup_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    capacity: int = 1000,
    root: str = C.DEFAULT_ROOT,
    prefix: str = C.DEFAULT_PREFIX,
    max_files: int | None = None,
):
    """Keep the sightings accepted by each crawl's recent-link memory in ``output``/links.

    What the memory accepts depends on all earlier pages of the crawl, and a
    page may arrive after later ones.  Each micro-batch therefore lands its
    pages, parsed, under ``output``/landed, takes the crawls it touches once
    more in page order, holding ``capacity`` links per crawl, and replaces
    their stored rows.  A missing page holds nothing back; when it arrives, the
    crawl's rows are corrected.
    """

    def process(batch: DataFrame, batch_id: int):
        pages, _ = S.scan_listings(batch)
        parsed = L.parse_listing_pages(pages).persist()
        landed = _land_pages(parsed, f"{output}/landed", batch_id).persist()
        accepted = L.links_recent_dedup(L.sightings(L.listing_items(landed), root, prefix), capacity)
        store.merge_into(
            batch.sparkSession,
            f"{output}/links",
            accepted,
            ["crawl_id", "page_no", "position"],
            bucket_keys=["crawl_id"],
            replace=parsed.select("crawl_id"),
            replace_on=["crawl_id"],
        )
        landed.unpersist()
        parsed.unpersist()

    stream = table_stream(spark, source, "listings", max_files)
    return _run(stream.writeStream.foreachBatch(process), checkpoint)


def read_links(spark: SparkSession, output: str) -> DataFrame:
    """Sightings kept by ``link_dedup_stream``."""
    return store.read_store(spark, f"{output}/links", LINK_ROW)


# -- news enrichment as listings arrive -----------------------------------------------
ARTICLE_COLUMNS = ["url", "attempt", "fetched_at", "status", "content", "nes", "symbols"]


def _static_articles(spark: SparkSession, inputs: str, path: str, params: P.Params) -> DataFrame:
    """Per-URL article frame of the static fetch attempts, built once and stored at ``path``.

    Every micro-batch joins its links with this table instead of re-reading
    and re-parsing the fetch attempts.  A complete earlier build (Spark's
    success marker present) is reused after a restart.
    """
    if not store.path_exists(spark, f"{path}/_SUCCESS"):
        first = A.first_successful_capture(S.valid_captures(S.read_captures(spark, inputs)), params.retry)
        securities = M.securities_load(S.read_securities(spark, inputs))
        built = P.article_frame(first, S.read_gazetteer(spark, inputs), securities, params)
        built.select(*ARTICLE_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*ARTICLE_COLUMNS)


def enrich_news_stream(
    spark: SparkSession,
    source: str,
    inputs: str,
    output: str,
    checkpoint: str,
    params: P.Params | None = None,
    max_files: int | None = None,
):
    """Keep ``output``/news and ``output``/rejects equal to a batch run over all pages landed so far.

    The fetch attempts, securities and dictionary are static: their per-URL
    article frame is built once under ``output``/articles.  Each micro-batch's
    valid pages are parsed once and landed, parsed, under ``output``/landed
    (overwriting the batch's own partition, so a replay lands it once).  The
    crawls a batch touches are then rebuilt from every landed page of those
    crawls (narrow parsed rows: strikes, repeats and the first sighting of each
    link), joined with the article frame, and replace their previous rows in
    the news and reject stores.
    """
    params = params or P.Params()
    providers = S.read_providers(spark, inputs)
    listed = P.listed_providers(providers)
    articles = _static_articles(spark, inputs, f"{output}/articles", params)
    landed_path = f"{output}/landed"

    def process(batch: DataFrame, batch_id: int):
        sp = batch.sparkSession
        pages, _ = S.scan_listings(batch)
        parsed = L.parse_listing_pages(pages).persist()
        touched = parsed.select("crawl_id").distinct()
        landed = _land_pages(parsed, landed_path, batch_id).join(listed, "provider", "left_semi").persist()
        budgeted = L.budgeted_pages(landed, params.retry)
        links, discovery_rej, _ = P.discover_links(providers, None, params, pages=budgeted)
        news, link_rej = P.enrich_news(links, articles)
        rejects = discovery_rej.unionByName(link_rej).select(*schemas.REJECT_COLUMNS)
        store.merge_into(sp, f"{output}/news", news, schemas.NEWS_KEY, bucket_keys=["crawl_id"], replace=touched, replace_on=["crawl_id"])
        store.merge_into(
            sp, f"{output}/rejects", rejects, schemas.REJECT_COLUMNS, bucket_keys=["crawl_id"], replace=touched, replace_on=["crawl_id"]
        )
        landed.unpersist()
        parsed.unpersist()

    stream = table_stream(spark, source, "listings", max_files)
    return _run(stream.writeStream.foreachBatch(process), checkpoint)


def read_stream_news(spark: SparkSession, output: str) -> DataFrame:
    """News kept by ``enrich_news_stream``."""
    return store.read_store(spark, f"{output}/news", schemas.NEWS)


def read_stream_rejects(spark: SparkSession, output: str) -> DataFrame:
    """Rejects kept by ``enrich_news_stream``."""
    return store.read_store(spark, f"{output}/rejects", schemas.REJECTS)


# -- daily symbol mentions as captures arrive -------------------------------------------
PAGE_SYMBOLS = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("day", T.DateType()),
        T.StructField("symbols", T.ArrayType(T.StringType())),
    ]
)


def symbol_mentions_stream(
    spark: SparkSession,
    source: str,
    inputs: str,
    output: str,
    checkpoint: str,
    params: P.Params | None = None,
    max_files: int | None = None,
):
    """Keep a per-URL (day, symbols) store at ``output`` current as fetch attempts arrive.

    The store also has the attempt that each row was read from.  When an earlier
    one arrives late, that page is read, tagged and matched and the row
    replaced, so its mentions move to its own day; pages themselves are not kept.
    """
    params = params or P.Params()
    securities = M.securities_load(S.read_securities(spark, inputs))
    gazetteer = S.read_gazetteer(spark, inputs)

    def process(batch: DataFrame, batch_id: int):
        sp = batch.sparkSession
        stored = store.read_store(sp, output, PAGE_SYMBOLS) if store.path_exists(sp, output) else None
        articles = P.article_frame(_candidates(batch, params.retry, stored), gazetteer, securities, params)
        rows = articles.select(
            "url",
            "attempt",
            C.utc_day("fetched_at").alias("day"),
            F.when(F.col("status") == "news", F.col("symbols")).alias("symbols"),
        )
        store.merge_into(sp, output, rows, ["url"])

    stream = table_stream(spark, source, "captures", max_files)
    return _run(stream.writeStream.foreachBatch(process), checkpoint)


def read_symbol_daily(spark: SparkSession, output: str) -> DataFrame:
    """Daily pages per company from the per-URL store."""
    pages = store.read_store(spark, output, PAGE_SYMBOLS).filter(F.col("symbols").isNotNull())
    occ = pages.select("url", "day", F.explode(F.array_distinct("symbols")).alias("symbol"))
    return occ.groupBy("symbol", "day").agg(F.countDistinct("url").alias("pages"))
