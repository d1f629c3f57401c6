"""Streaming jobs equal their batch counterparts, across late rows, repeats and restarts."""

import datetime as dt
import os
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from tickerlens.functions import columns as C
from tickerlens.operators import listings as L
from tickerlens.plans import article_reports, crawl_reports, news_reports
from tickerlens.plans.context import Inputs
from tickerlens.streaming import jobs


def _split(table_path, out_dir, parts, seed):
    """Write a table as several files in a shuffled order, with some rows repeated later."""
    table = pq.read_table(table_path)
    rows = table.to_pylist()
    rnd = random.Random(seed)
    rnd.shuffle(rows)
    rows += rnd.sample(rows, max(1, len(rows) // 20))
    os.makedirs(out_dir, exist_ok=True)
    size = -(-len(rows) // parts)
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(chunk, schema=table.schema), path)
        paths.append(path)
    return paths


def _stage(paths, src_dir, upto, start):
    """Expose the first ``upto`` files to the stream, with increasing modification times."""
    os.makedirs(src_dir, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        target = os.path.join(src_dir, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)
            os.utime(target, (start + i, start + i))


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def _run_in_two_parts(spark, scratch, folder, table, job):
    paths = _split(os.path.join(folder, f"{table}.parquet"), os.path.join(scratch, "all"), 4, seed=7)
    src = os.path.join(scratch, "src")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    now = time.time() - 1000
    _stage(paths, os.path.join(src, table), 2, now)
    job(src, out, ck)
    _stage(paths, os.path.join(src, table), 4, now)
    job(src, out, ck)
    job(src, out, ck)
    return out


def test_link_dedup_stream_equals_batch(spark, scratch, folder):
    out = _run_in_two_parts(
        spark, scratch, folder, "listings",
        lambda src, out, ck: jobs.link_dedup_stream(spark, src, out, ck, max_files=1),
    )
    got = jobs.read_links(spark, out)
    want = crawl_reports.links_recent_dedup(spark, folder)
    cols = ["crawl_id", "provider", "page_no", "position", "link", "title", "date"]
    got_rows = sorted(tuple(r[c] for c in cols) for r in got.collect())
    assert got_rows == sorted(tuple(r[c] for c in cols) for r in want.collect())
    assert len(got_rows) == len(set(got_rows))


def test_link_dedup_stream_small_capacity(spark, scratch, folder):
    out = _run_in_two_parts(
        spark, scratch, folder, "listings",
        lambda src, out, ck: jobs.link_dedup_stream(spark, src, out, ck, capacity=3, max_files=1),
    )
    want = L.links_recent_dedup(Inputs.of(spark, folder).all_sightings(), 3)
    key = ["crawl_id", "page_no", "position", "link"]
    got = sorted(tuple(r[c] for c in key) for r in jobs.read_links(spark, out).collect())
    assert got == sorted(tuple(r[c] for c in key) for r in want.collect())


def test_first_capture_stream_equals_batch(spark, scratch, folder):
    out = _run_in_two_parts(
        spark, scratch, folder, "captures",
        lambda src, out, ck: jobs.first_capture_stream(spark, src, out, ck, max_files=1),
    )
    cols = ["url", "attempt", "fetched_at", "status", "html"]
    got = sorted(tuple(r[c] for c in cols) for r in jobs.read_first_captures(spark, out).collect())
    want = sorted(tuple(r[c] for c in cols) for r in article_reports.first_successful_capture(spark, folder).collect())
    assert got == want


def test_crawl_counts_stream_equals_batch(spark, scratch, folder):
    out = _run_in_two_parts(
        spark, scratch, folder, "listings",
        lambda src, out, ck: jobs.crawl_counts_stream(spark, src, out, ck, max_files=1),
    )
    pages = Inputs.of(spark, folder).budgeted_pages()
    want = pages.groupBy("provider", C.utc_hour("fetched_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("empty").alias("empty"), F.sum("n_items").cast("long").alias("items")
    )
    cols = ["provider", "hour", "pages", "empty", "items"]
    got = sorted(tuple(r[c] for c in cols) for r in jobs.read_crawl_counts(spark, out).collect())
    assert got == sorted(tuple(r[c] for c in cols) for r in want.collect())


def test_enrich_news_stream_equals_batch(spark, scratch, folder):
    out = _run_in_two_parts(
        spark, scratch, folder, "listings",
        lambda src, out, ck: jobs.enrich_news_stream(spark, src, folder, out, ck, max_files=1),
    )
    key = ["crawl_id", "page_no", "position", "link", "title", "date", "content"]
    got = jobs.read_stream_news(spark, out)
    got_rows = sorted(tuple(r[c] for c in key) + (r.symbols and tuple(r.symbols),) for r in got.collect())
    want = news_reports.enrich_news(spark, folder)
    assert got_rows == sorted(tuple(r[c] for c in key) + (r.symbols and tuple(r.symbols),) for r in want.collect())
    rejects = sorted(map(tuple, jobs.read_stream_rejects(spark, out).collect()), key=str)
    assert rejects == sorted(map(tuple, news_reports.reject_ledger(spark, folder).collect()), key=str)


def test_symbol_mentions_stream_equals_batch(spark, scratch, folder):
    out = _run_in_two_parts(
        spark, scratch, folder, "captures",
        lambda src, out, ck: jobs.symbol_mentions_stream(spark, src, folder, out, ck, max_files=1),
    )
    cols = ["symbol", "day", "pages"]
    got = sorted(tuple(r[c] for c in cols) for r in jobs.read_symbol_daily(spark, out).collect())
    want = sorted(tuple(r[c] for c in cols) for r in news_reports.symbol_daily_mentions(spark, folder).collect())
    assert got == want


def test_link_dedup_stream_is_corrected_when_a_missing_page_arrives(spark, scratch):
    from tickerlens import schemas

    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

    def page(crawl, page_no, links):
        # Made-up listing page for the test.
        items = "".join(f'<div class="txt"><a href="/news/{x}">{x}</a></div>' for x in links)
        return (crawl, "p", page_no, f"u{page_no}", t0, False, f"<ul>{items}</ul>")

    src = os.path.join(scratch, "src")
    os.makedirs(os.path.join(src, "listings"))
    schema = pq.read_schema(os.path.join(data_root(), "sf0.001", "listings.parquet"))
    names = [f.name for f in schemas.LISTINGS.fields]
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def land(number, rows):
        path = os.path.join(src, "listings", f"part-{number}.parquet")
        pq.write_table(pa.Table.from_pylist([dict(zip(names, r)) for r in rows], schema=schema), path)
        jobs.link_dedup_stream(spark, src, out, ck, capacity=2)
        got = jobs.read_links(spark, out).collect()
        return sorted((r.crawl_id, r.page_no, r.link.rsplit("/", 1)[1]) for r in got)

    assert land(0, [page(1, 0, "a"), page(1, 2, "b"), page(1, 3, "ac")]) == [(1, 0, "a"), (1, 2, "b"), (1, 3, "c")]
    assert land(1, [page(2, 5, "z")]) == [(1, 0, "a"), (1, 2, "b"), (1, 3, "c"), (2, 5, "z")]
    # Page 1 pushes 'a' out of the memory: 'b' is no longer new on page 2, and 'a' is on page 3.
    assert land(2, [page(1, 1, "bd")]) == [(1, 0, "a"), (1, 1, "b"), (1, 1, "d"), (1, 3, "a"), (1, 3, "c"), (2, 5, "z")]


def _listings(page):
    return [dict(crawl_id=1, provider="p", page_no=page, url=f"u{page}", fetched_at=dt.datetime(2026, 1, 1), load_timeout=False, html=None)]


def _captures(number):
    return [dict(url=f"u{number}", host="h", attempt=1, fetched_at=dt.datetime(2026, 1, 1), status=200, html="<p>x</p>", error=None)]


def _symbols_stream(spark, source, output, checkpoint):
    return jobs.symbol_mentions_stream(spark, source, os.path.join(data_root(), "sf0.001"), output, checkpoint)


def _news_stream(spark, source, output, checkpoint):
    return jobs.enrich_news_stream(spark, source, os.path.join(data_root(), "sf0.001"), output, checkpoint)


@pytest.mark.parametrize("table, rows, job", [
    ("listings", _listings, jobs.crawl_counts_stream),
    ("captures", _captures, jobs.first_capture_stream),
    ("listings", _listings, jobs.link_dedup_stream),
    ("captures", _captures, _symbols_stream),
    ("listings", _listings, _news_stream),
])
def test_small_files_share_a_micro_batch(spark, scratch, sf001, table, rows, job):
    # Made-up rows for the test, one file each.
    schema = pq.read_schema(os.path.join(sf001, f"{table}.parquet"))
    os.makedirs(os.path.join(scratch, "src", table))
    for number in range(5):
        pq.write_table(pa.Table.from_pylist(rows(number), schema=schema), os.path.join(scratch, "src", table, f"part-{number}.parquet"))
    query = job(spark, os.path.join(scratch, "src"), os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 1
    assert sum(p["numInputRows"] for p in query.recentProgress) == 5
