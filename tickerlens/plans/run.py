"""The whole crawl-to-store job, and the store queries built on it.

``full_news_run(spark, inputs, output)`` reads the five landed tables with
fixed schemas, runs discovery and enrichment for every listed provider at
once, and writes under ``output``:

* ``news/``: the enriched news table (Parquet), replaced on every run;
* ``rejects/``: the reject ledger, replaced on every run;
* ``manifests/<slug>.txt``: one link manifest per provider (latest crawl; empty
  if that crawl gave no link);
* ``empty_providers/``: listed providers that gave no link, with their crawls;
* ``quarantine/listings`` and ``quarantine/captures``: landed rows that failed
  validation, with the reason.

Every output is a function of the inputs, so running the job again on the
same inputs leaves every output unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens import schemas
from tickerlens.plans import crawl_to_news as P
from tickerlens.plans import news_reports
from tickerlens.plans.context import Inputs
from tickerlens.plans.crawl_reports import manifest_files, manifest_lines, providers_without_links
from tickerlens.session import checkpoint_dir, ship_package
from tickerlens.sinks import store
from tickerlens.sources import tables as S


def full_news_run(spark: SparkSession, inputs: str, output: str, params: P.Params | None = None) -> DataFrame:
    """Run discovery and enrichment over ``inputs`` and store news, rejects and manifests in ``output``."""
    return store_run(spark, S.read_providers(spark, inputs), S.read_securities(spark, inputs), inputs, output, params or P.Params())


def news_run_from_files(
    spark: SparkSession, provider_list: str, securities_file: str, inputs: str, output: str, params: P.Params | None = None
) -> DataFrame:
    """The full run for the providers of a text file and the securities of an exchange's pipe-delimited file.

    The pages and the entity dictionary come from ``inputs``.  Unless ``params``
    says otherwise, article text leaves out asides.
    """
    providers, securities = S.read_provider_list(spark, provider_list), S.read_securities_file(spark, securities_file)
    return store_run(spark, providers, securities, inputs, output, params or P.Params(drop_asides=True))


def store_run(spark: SparkSession, providers: DataFrame, securities: DataFrame, inputs: str, output: str, params: P.Params) -> DataFrame:
    """Run over the pages in ``inputs`` for ``providers`` and ``securities``, and store all outputs in ``output``."""
    ship_package(spark)
    listings = S.read_listings(spark, inputs)
    captures = S.read_captures(spark, inputs)
    res = P.run_crawl_to_news(providers, listings, captures, securities, S.read_gazetteer(spark, inputs), params)
    files = manifest_files(providers, res.pages)
    store.write_manifests(files, manifest_lines(files, res.links), f"{output}/manifests")
    for name, rows in (
        ("news", res.news),
        ("rejects", res.rejects.select(*schemas.REJECT_COLUMNS)),
        ("empty_providers", providers_without_links(providers, res.links, res.pages)),
        ("quarantine/listings", S.scan_listings(listings)[1]),
        ("quarantine/captures", S.scan_captures(captures)[1]),
    ):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{output}/{name}")
    return store.read_table_at(spark, f"{output}/news", schemas.NEWS)


def output_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's outputs under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/tickerlens-out/{name}-{uuid.uuid4().hex}"


def full_news_run_query(spark: SparkSession, folder: str) -> DataFrame:
    """The stored news after a full run over ``folder``."""
    return full_news_run(spark, folder, output_folder(spark, "full-run"))


def news_store_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the enriched news to an empty append-only store and read it back."""
    news = Inputs.of(spark, folder).run().news
    path = f"{output_folder(spark, 'news-append')}/news"
    store.append_table(news, path)
    return store.read_table_at(spark, path, schemas.NEWS)


def news_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the enriched news twice into an empty keyed store and read it back."""
    news = Inputs.of(spark, folder).run().news.persist()
    path = f"{output_folder(spark, 'news-upsert')}/news"
    store.merge_into(spark, path, news, schemas.NEWS_KEY)
    store.merge_into(spark, path, news, schemas.NEWS_KEY)
    return store.read_store(spark, path, schemas.NEWS)


def link_manifest_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write one link manifest per provider and return the lines written."""
    inp = Inputs.of(spark, folder)
    res = inp.run()
    files = manifest_files(inp.table("providers"), res.pages)
    lines = manifest_lines(files, res.links)
    store.write_manifests(files, lines, f"{output_folder(spark, 'manifests')}/manifests")
    return lines


def reject_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Store every dropped page, item and link with its stage and reason, and read the ledger back."""
    output = output_folder(spark, "rejects")
    store.append_table(news_reports.reject_ledger(spark, folder), f"{output}/rejects")
    return stored_rejects(spark, output)


def stored_rejects(spark: SparkSession, output: str) -> DataFrame:
    """The reject ledger a full run stored under ``output``."""
    return store.read_table_at(spark, f"{output}/rejects", schemas.REJECTS)
