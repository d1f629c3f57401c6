"""Plan shape and invariance: no Cartesian product, no row-at-a-time UDF, HTML parsed once,
results independent of partition count and Arrow batch size."""

import os
import re

from conftest import data_root
from tickerlens.plans import crawl_to_news as P
from tickerlens.sources import tables as S


def _run(spark, folder):
    return P.run_crawl_to_news(
        S.read_providers(spark, folder), S.read_listings(spark, folder), S.read_captures(spark, folder),
        S.read_securities(spark, folder), S.read_gazetteer(spark, folder),
    )


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_news_plan_shape(spark):
    res = _run(spark, os.path.join(data_root(), "sf0.001"))
    for df in (res.articles, res.news, res.rejects):
        plan = _plan(df)
        assert "CartesianProduct" not in plan
        assert "BatchEvalPython" not in plan
    pages_plan = _plan(res.pages)
    assert len(set(re.findall(r"MapInArrow \w+\([^)]*\)#(\d+)", pages_plan))) == 1
    articles_plan = _plan(res.articles)
    # One parse of the pages and one tagging pass, both Arrow-batched.
    assert "ArrowEvalPython" in articles_plan or "MapInArrow" in articles_plan
    scan = [line for line in articles_plan.splitlines() if "captures.parquet" in line]
    assert scan and all("PushedFilters" in line or "FileScan" in line for line in scan)


def test_results_do_not_depend_on_partitions_or_batches(spark):
    folder = os.path.join(data_root(), "sf0.001")
    base = sorted(map(str, _run(spark, folder).news.collect()))
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
        other = sorted(map(str, _run(spark, folder).news.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old_batch)
    assert base == other


def test_matching_plans_use_hash_joins_only(spark):
    from tickerlens.operators import matching as M

    secs = spark.createDataFrame([("A", "Acme Inc"), ("B", "Beta Group"), ("C", "Gamma Holdings")],
                                 "symbol string, match_name string")
    orgs = spark.createDataFrame([("Acme Inc.",), ("Beta",), ("Zeta Corp",)], "org_key string")
    for df in (M.fuzzy_name_join(orgs, secs), M.best_symbol(orgs, secs)):
        plan = _plan(df)
        assert "BroadcastNestedLoopJoin" not in plan
        assert "CartesianProduct" not in plan


def test_report_context_releases_its_frames(spark):
    from tickerlens.plans import news_reports
    from tickerlens.plans.context import Inputs

    folder = os.path.join(data_root(), "sf0.001")
    first = news_reports.enrich_news(spark, folder).count()
    inp = Inputs.of(spark, folder)
    inp.release()
    assert Inputs.of(spark, folder) is not inp
    assert news_reports.enrich_news(spark, folder).count() == first
