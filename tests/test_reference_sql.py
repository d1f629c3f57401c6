"""Queries agree with their reference SQL run by DuckDB over the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from conftest import data_root
from tickerlens.plans import article_reports, crawl_reports, match_reports

TABLES = ["providers", "listings", "captures", "securities", "gazetteer", "match_judgments"]

CASES = [
    ("provider_catalog", crawl_reports.provider_catalog, crawl_reports.PROVIDER_CATALOG_SQL),
    ("provider_slug", crawl_reports.provider_slug, crawl_reports.PROVIDER_SLUG_SQL),
    ("listing_scan", crawl_reports.listing_scan, crawl_reports.LISTING_SCAN_SQL),
    ("capture_scan", article_reports.capture_scan, article_reports.CAPTURE_SCAN_SQL),
    ("first_successful_capture", article_reports.first_successful_capture, article_reports.FIRST_SUCCESSFUL_CAPTURE_SQL),
    ("capture_attempt_histogram", article_reports.capture_attempt_histogram, article_reports.CAPTURE_ATTEMPT_HISTOGRAM_SQL),
    ("host_fetch_reliability", article_reports.host_fetch_reliability, article_reports.HOST_FETCH_RELIABILITY_SQL),
    ("securities_complete", match_reports.securities_complete, match_reports.SECURITIES_COMPLETE_SQL),
    ("securities_load", match_reports.securities_load, match_reports.SECURITIES_LOAD_SQL),
    ("normalize_security_name", match_reports.normalize_security_name, match_reports.NORMALIZE_SECURITY_NAME_SQL),
    ("normalize_org_name", match_reports.normalize_org_name, match_reports.NORMALIZE_ORG_NAME_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _duck(folder, sql, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    assert names == columns
    return sorted((tuple(_norm(v) for v in row) for row in rel.fetchall()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, scale, name, fn, sql):
    folder = os.path.join(data_root(), scale)
    df = fn(spark, folder)
    got = sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)
    want = _duck(folder, sql, df.columns)
    assert got == want
    assert got, "reference query returned no rows"
