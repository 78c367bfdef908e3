"""Trending pages and watchlist digests against plain SQL joins of all changes of a page."""

from __future__ import annotations

import random

import duckdb
import pytest

from changelake.plans import page_attention as attention
from tests.compare import assert_same, duck

COLUMNS = "title_url string, user string, timestamp long, bot boolean, meta struct<id: string>"
CASES = [
    (attention.run_trending_pages, attention.trending_pages, attention.TRENDING_PAGES_SQL),
    (attention.run_watchlist_digest, attention.watchlist_digest, attention.WATCHLIST_DIGEST_SQL),
]


@pytest.mark.parametrize("run, build, sql", CASES)
def test_lake(spark, tables_dir, odd_tables_dir, run, build, sql):
    for folder in (tables_dir, odd_tables_dir):
        assert_same(run(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("run, build, sql", CASES)
def test_busy_page_ties_and_gaps(spark, run, build, sql):
    # Made-up changes: one page with most of them, equal seconds, repeated rows, editors who are bots at times.
    random.seed(2)
    rows = []
    for _ in range(1500):
        page = random.choice(["busy"] * 6 + [f"page {k}" for k in range(25)] + [None])
        second = random.choice([-5, 0, 3, 40000, 86399]) + 86400 * random.choice([0, 1, 2, 5, 8, 9, 10, 15])
        user = random.choice([f"user {k}" for k in range(12)] + [None])
        row = (page, user, random.choice([second] * 20 + [None]), random.choice([None, False, False, True]), (random.choice(["a", "b", None]),))
        rows += [row] * random.choice([1, 1, 2])
    lake = spark.createDataFrame(rows, COLUMNS)
    con = duckdb.connect()
    con.register("lake_changes", lake.toArrow())
    assert build(lake).count() > 20
    assert_same(build(lake), con, sql)


@pytest.mark.parametrize("run, build, sql", CASES)
def test_empty_lake(spark, run, build, sql):
    assert build(spark.createDataFrame([], COLUMNS)).count() == 0
