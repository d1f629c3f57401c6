"""Stores and the whole run: round trips, idempotent reruns, resume after a stop."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from tickerlens import schemas
from tickerlens.plans import crawl_reports, news_reports, run
from tickerlens.sinks import store


def _news_rows(spark):
    rows = [
        (1, "p", 0, 0, "l0", "t", " d", "x é", {"PERSON": ["Dana"]}, None),
        (1, "p", 0, 1, "l1", "t", "", " ", {"ORGANIZATION": ["A", "B"]}, []),
        (2, "q", 3, 2, "l1", "", "", "c", {"ORGANIZATION": ["A"]}, ["AAA", "AAA"]),
    ]
    return spark.createDataFrame(rows, schemas.NEWS)


def _as_set(df):
    return sorted(
        (r.crawl_id, r.page_no, r.position, r.link, r.content, tuple(sorted((k, tuple(v)) for k, v in r.nes.items())),
         None if r.symbols is None else tuple(r.symbols))
        for r in df.collect()
    )


def test_append_round_trip_keeps_null_versus_empty(spark, scratch):
    news = _news_rows(spark)
    path = os.path.join(scratch, "news")
    store.append_table(news, path)
    back = store.read_table_at(spark, path, schemas.NEWS)
    assert back.schema == schemas.NEWS
    assert _as_set(back) == _as_set(news)
    store.append_table(news, path)
    assert store.read_table_at(spark, path, schemas.NEWS).count() == 2 * news.count()


def test_upsert_is_idempotent_and_resumes(spark, scratch):
    news = _news_rows(spark)
    path = os.path.join(scratch, "upsert")
    first_half = news.filter("crawl_id = 1")
    store.merge_into(spark, path, first_half, schemas.NEWS_KEY)
    store.merge_into(spark, path, news, schemas.NEWS_KEY)
    store.merge_into(spark, path, news, schemas.NEWS_KEY)
    assert _as_set(store.read_store(spark, path, schemas.NEWS)) == _as_set(news)
    changed = news.filter("crawl_id = 2").withColumn("title", F.lit("new"))
    store.merge_into(spark, path, changed, schemas.NEWS_KEY)
    back = store.read_store(spark, path, schemas.NEWS)
    assert back.count() == 3
    assert back.filter("crawl_id = 2").first().title == "new"
    assert back.filter("crawl_id = 1").count() == 2


def test_group_replace_removes_rows_missing_from_new_input(spark, scratch):
    news = _news_rows(spark)
    path = os.path.join(scratch, "groups")
    store.merge_into(spark, path, news, schemas.NEWS_KEY, bucket_keys=["crawl_id"])
    touched = spark.createDataFrame([(1,)], "crawl_id long")
    fewer = news.filter("crawl_id = 1 AND position = 0")
    store.merge_into(spark, path, fewer, schemas.NEWS_KEY, bucket_keys=["crawl_id"], replace=touched, replace_on=["crawl_id"])
    back = store.read_store(spark, path, schemas.NEWS)
    assert sorted((r.crawl_id, r.position) for r in back.collect()) == [(1, 0), (2, 2)]


def test_news_store_queries_equal_enrich_news(spark):
    folder = os.path.join(data_root(), "sf0.001")
    news = news_reports.enrich_news(spark, folder)
    assert _as_set(run.news_store_append(spark, folder)) == _as_set(news)
    upserted = run.news_store_upsert(spark, folder)
    assert _as_set(upserted) == _as_set(news)
    assert upserted.count() == upserted.select(*schemas.NEWS_KEY).distinct().count()


def test_full_run_writes_everything_and_reruns_identically(spark, scratch):
    folder = os.path.join(data_root(), "sf0.01")
    out = os.path.join(scratch, "run")
    first = _as_set(run.full_news_run(spark, folder, out))
    rejects = sorted(map(tuple, run.stored_rejects(spark, out).collect()), key=str)
    manifests = _visible(os.path.join(out, "manifests"))
    texts = {m: open(os.path.join(out, "manifests", m), encoding="utf-8").read() for m in manifests}
    second = _as_set(run.full_news_run(spark, folder, out))
    assert first == second
    assert first == _as_set(news_reports.enrich_news(spark, folder))
    assert sorted(map(tuple, run.stored_rejects(spark, out).collect()), key=str) == rejects
    assert _visible(os.path.join(out, "manifests")) == manifests
    odd_out = os.path.join(scratch, "odd-run")
    run.full_news_run(spark, os.path.join(data_root(), "odd"), odd_out)
    for name in ("listings", "captures"):
        quarantined = spark.read.parquet(os.path.join(odd_out, "quarantine", name))
        assert "reason" in quarantined.columns and quarantined.filter("reason IS NULL").count() == 0
    assert {m: open(os.path.join(out, "manifests", m), encoding="utf-8").read() for m in manifests} == texts
    lines = {}
    for r in run.link_manifest_export(spark, folder).collect():
        lines.setdefault(r.file, []).append((r.line_no, r.line))
    for name, rows in lines.items():
        assert texts[name] == "".join(line for _, line in sorted(rows))
    assert all(texts[name] == "" for name in set(texts) - set(lines))
    empty = {r.provider: r.crawls for r in spark.read.parquet(os.path.join(out, "empty_providers")).collect()}
    assert empty == {r.provider: r.crawls for r in crawl_reports.empty_providers(spark, folder).collect()}
    for text in texts.values():
        for line in text.splitlines(keepends=True):
            assert line.endswith(" \n") and "| " in line


def _visible(path):
    return sorted(n for n in os.listdir(path) if not n.startswith((".", "_")))


def test_json_append_round_trip_keeps_null_versus_empty(spark, scratch):
    news = _news_rows(spark)
    path = os.path.join(scratch, "news-json")
    store.append_table(news, path, fmt="json")
    back = store.read_table_at(spark, path, schemas.NEWS, fmt="json")
    assert _as_set(back) == _as_set(news)


def test_a_group_replaced_by_nothing_leaves_the_store(spark, scratch):
    path = os.path.join(scratch, "groups")
    rows = spark.createDataFrame([(g, i) for g in range(20) for i in range(3)], "g int, i int")
    store.merge_into(spark, path, rows, ["g", "i"], bucket_keys=["g"])
    gone = spark.createDataFrame([(3,), (4,)], "g int")
    store.merge_into(spark, path, rows.limit(0), ["g", "i"], bucket_keys=["g"], replace=gone, replace_on=["g"])
    left = store.read_store(spark, path, rows.schema)
    assert left.count() == 54 and left.filter("g in (3, 4)").count() == 0


def test_manifests_hold_the_latest_crawl_of_all_providers_that_share_a_file(spark, scratch):
    providers = spark.createDataFrame(
        [("a", "http://x.example/n/a"), ("a", "http://x.example/m/a"), ("b", "http://x.example/b"), ("c", "http://y.example/b"), ("d", "http://y.example/d")],
        "provider string, provider_url string",
    )
    pages = spark.sql(
        "SELECT * FROM VALUES ('a', 1L, timestamp'2026-01-01'), ('a', 2L, timestamp'2026-01-02'), ('b', 3L, timestamp'2026-01-03'),"
        " ('c', 4L, timestamp'2026-01-03') AS t(provider, crawl_id, fetched_at)"
    )
    links = spark.createDataFrame(
        [("a", 1, 0, 0, "old", "t", None), ("b", 3, 0, 0, "lost", "t", None), ("c", 4, 0, 1, "k2", "", " d"), ("c", 4, 0, 0, "k1", "t", None)],
        "provider string, crawl_id long, page_no int, position int, link string, title string, date string",
    )
    files = crawl_reports.manifest_files(providers, pages)
    os.makedirs(scratch, exist_ok=True)
    with open(os.path.join(scratch, "a.txt"), "w") as earlier:
        earlier.write("old| t| \n")
    store.write_manifests(files, crawl_reports.manifest_lines(files, links), scratch)
    texts = {n: open(os.path.join(scratch, n), encoding="utf-8").read() for n in _visible(scratch)}
    assert texts == {"a.txt": "", "b.txt": "k1| t| \nk2| | d \n"}


def test_a_merge_stopped_in_its_last_step_is_finished_by_the_next(spark, scratch, monkeypatch):
    path, schema = os.path.join(scratch, "store"), "i int, v string"
    rows = lambda ids, v: spark.createDataFrame([(i, v) for i in ids], schema)
    store.merge_into(spark, path, rows(range(20), "old"), ["i"], buckets=4)
    swap = store._swap_in

    def stopped(spark, path, staging, schema):
        """Loses the old rows of the buckets that it should replace."""
        emptied = spark.read.schema(schema).parquet(staging).select(F.lit(None).cast("int").alias("i"), F.lit(None).cast("string").alias("v"), store.BUCKET)
        emptied.distinct().write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(store.BUCKET).parquet(path)
        raise OSError("stopped")

    monkeypatch.setattr(store, "_swap_in", stopped)
    with pytest.raises(RuntimeError):
        store.merge_into(spark, path, rows(range(15, 25), "new"), ["i"], buckets=4)
    monkeypatch.setattr(store, "_swap_in", swap)
    content = lambda: {r.i: r.v for r in store.read_store(spark, path, rows([], "").schema).collect()}
    assert len(content()) < 20
    store.merge_into(spark, path, rows([3], "newest"), ["i"], buckets=4)
    expected = {**dict.fromkeys(range(15), "old"), **dict.fromkeys(range(15, 25), "new"), 3: "newest"}
    assert content() == expected
    assert not store.finish_merge(spark, path) and content() == expected


def test_merge_reads_only_the_buckets_it_touches(spark, scratch):
    path = os.path.join(scratch, "store")
    rows = spark.range(20).selectExpr("id", "'old' as value")
    store.merge_into(spark, path, rows, ["id"])
    touched = spark.range(1, 2).select(store.bucket_of(["id"])).first()[0]
    other = next(d for d in sorted(os.listdir(path)) if d.startswith("bucket=") and d != f"bucket={touched}")
    with open(os.path.join(path, other, "part-unreadable.parquet"), "w") as f:
        f.write("made up for the test: not a Parquet file")
    store.merge_into(spark, path, spark.range(1, 2).selectExpr("id", "'new' as value"), ["id"])
    kept = spark.read.parquet(os.path.join(path, f"bucket={touched}")).na.drop("all").collect()
    assert [r.value for r in kept if r.id == 1] == ["new"]
