"""Shared, lazily built frames for the queries run over one input folder.

Many reports read the same intermediate results (parsed listing pages, the
per-URL article frame, the pipeline outputs).  ``Inputs`` builds each of them
once per session and folder and persists the ones several plans read, so the
Python parsing and tagging stages run once however many reports are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tickerlens.operators import articles as A
from tickerlens.operators import entities as E
from tickerlens.operators import listings as L
from tickerlens.operators import matching as M
from tickerlens.plans import crawl_to_news as P
from tickerlens.session import ship_package
from tickerlens.sinks.store import folder_state
from tickerlens.sources import tables as S

_CACHE: dict = {}


class Inputs:
    """Lazily built frames over the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str, params: P.Params | None = None):
        self.spark = spark
        self.folder = folder
        self.params = params or P.Params()
        self._frames: dict[str, DataFrame] = {}
        self.state: tuple = ()

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "Inputs":
        ship_package(spark)
        key, state = (spark.sparkContext.applicationId, id(spark), folder), folder_state(spark, folder)
        inst = _CACHE.get(key)
        if inst is None or inst.state != state:
            if inst is not None:  # files came or went: what was built from the old ones is stale
                inst.release()
            inst = cls(spark, folder)
            inst.state = state
            _CACHE[key] = inst
        return inst

    def cached(self, name, build, persist=False):
        """The frame built by ``build`` under ``name``, built once per folder and session."""
        df = self._frames.get(name)
        if df is None:
            df = build()
            if persist:
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._frames[name] = df
        return df

    def release(self) -> None:
        """Unpersist every frame this context cached and forget it."""
        for value in self._frames.values():
            if isinstance(value, P.RunResult):
                frames = value.__dict__.values()
            elif isinstance(value, dict):
                frames = value.values()
            else:
                frames = [value]
            for df in frames:
                if isinstance(df, DataFrame):
                    df.unpersist()
        self._frames.clear()
        for key, inst in list(_CACHE.items()):
            if inst is self:
                del _CACHE[key]

    # -- raw tables ------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return self.cached(f"raw:{name}", lambda: S.read_table(self.spark, self.folder, name))

    # -- listings ----------------------------------------------------------
    def listing_pages(self) -> DataFrame:
        """Valid distinct listing pages (HTML included)."""
        return self.cached("listing_pages", lambda: S.scan_listings(self.table("listings"))[0])

    def budgeted_pages(self) -> DataFrame:
        """All valid pages parsed, flagged and budgeted; no provider filter."""
        return self.cached(
            "budgeted_pages",
            lambda: L.budgeted_pages(
                self.cached("parsed_pages", lambda: L.parse_listing_pages(self.listing_pages()), persist=True), self.params.retry
            ),
            persist=True,
        )

    def all_sightings(self) -> DataFrame:
        """Anchored items on every page (no budget), as link sightings."""
        return self.cached(
            "all_sightings",
            lambda: L.sightings(L.listing_items(self.budgeted_pages()), self.params.root, self.params.prefix),
        )

    # -- pipeline ----------------------------------------------------------
    def run(self) -> P.RunResult:
        res = self._frames.get("run")
        if res is None:
            pages = self.budgeted_pages().join(
                P.listed_providers(self.table("providers")), "provider", "left_semi"
            )
            links, discovery_rej, pages = P.discover_links(
                self.table("providers"), self.table("listings"), self.params, pages=pages
            )
            links = links.persist(StorageLevel.MEMORY_AND_DISK)
            # One per-URL article frame serves the pipeline and every report;
            # URLs no link points at simply find no partner in the join.
            articles = self.articles()
            news, link_rej = P.enrich_news(links, articles)
            res = P.RunResult(
                links=links,
                news=news.persist(StorageLevel.MEMORY_AND_DISK),
                rejects=discovery_rej.unionByName(link_rej),
                pages=pages,
                articles=articles,
            )
            self._frames["run"] = res
        return res

    # -- captures and articles -----------------------------------------------
    def attempts(self) -> DataFrame:
        """Valid distinct fetch attempts."""
        return self.cached("attempts", lambda: S.scan_captures(self.table("captures"))[0])

    def first_captures(self) -> DataFrame:
        return self.cached(
            "first_captures",
            lambda: A.first_successful_capture(S.valid_captures(self.table("captures")), self.params.retry),
        )

    def first_fetches(self) -> DataFrame:
        """Attempt and time of each URL's first successful capture, without its page."""
        return self.cached(
            "first_fetches",
            lambda: A.first_successful_capture(S.valid_captures(self.table("captures")), self.params.retry, with_html=False),
        )

    def securities(self) -> DataFrame:
        return self.cached("securities", lambda: M.securities_load(self.table("securities")), persist=True)

    def articles(self) -> DataFrame:
        """Per-URL article frame over every URL's first successful capture."""
        return self.cached(
            "articles",
            lambda: P.article_frame(self.first_captures(), self.table("gazetteer"), self.securities(), self.params),
            persist=True,
        )

    def tagged_pages(self) -> DataFrame:
        """Pages with content and at least one entity (the tagged pages)."""
        return self.articles().filter(F.col("status") == "news")

    def org_keys(self) -> DataFrame:
        return self.cached(
            "org_keys",
            lambda: E.organization_mentions(self.tagged_pages()).select("org_key").distinct(),
            persist=True,
        )

    def matches(self) -> DataFrame:
        return self.cached(
            "matches", lambda: M.match_threshold(self.org_keys(), self.securities(), self.params.threshold), persist=True
        )

    def best_symbols(self) -> DataFrame:
        return self.cached("best_symbols", lambda: M.best_symbol(self.org_keys(), self.securities()), persist=True)
