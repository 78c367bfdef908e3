"""Related pages against a join of all pages of every editor."""

from __future__ import annotations

import random

import duckdb
import pytest

from changelake.plans import related_pages as plan
from changelake.plans.related_pages import RELATED_PAGES_SQL, related_pages, run_related_pages
from tests.compare import assert_same, duck


def test_lake(spark, tables_dir):
    assert_same(run_related_pages(spark, tables_dir), duck(tables_dir), RELATED_PAGES_SQL)


@pytest.mark.parametrize("block_pages", [7, 1000])
def test_busy_editors_and_ties(spark, block_pages):
    # Made-up changes: two editors who are nearly everywhere, some regulars, bots and missing names.
    random.seed(1)
    rows = []
    for page in range(90):
        users = ["busy", "busier"][: random.choice([1, 2, 2])] + random.sample([f"user {k}" for k in range(40)], random.choice([0, 1, 3]))
        rows += [(f"page {page}", user, random.choice([None, False])) for user in users for _ in range(random.choice([1, 2]))]
        rows += [(f"page {page}", "sorting bot", True), (f"page {page}", None, None), (None, "busy", None)]
    lake = spark.createDataFrame(rows, "title_url string, user string, bot boolean")
    con = duckdb.connect()
    con.register("lake_changes", lake.toArrow())
    assert_same(related_pages(lake, block_pages=block_pages), con, RELATED_PAGES_SQL)


def test_ties_follow_the_url_text(spark):
    # Made-up changes: every page has the same editors, and each row comes twice.
    urls = ["", " ", "B", "a", "a b", "é", "ｚ", "一", "😀", "10", "9", "a\u0000"]
    rows = [(url, user, None) for url in urls for user in ["", "ann", "Ben"]] * 2
    lake = spark.createDataFrame(rows, "title_url string, user string, bot boolean").repartition(5)
    found = {(r.title_url, r.rank): r.related_url for r in related_pages(lake).collect()}
    in_order = sorted(urls)
    assert found == {(url, k): other for url in urls for k, other in enumerate([u for u in in_order if u != url][:10], 1)}


def test_pairs_of_pages_hold_numbers_only(spark, monkeypatch):
    met, meeting_pages = [], plan.meeting_pages
    monkeypatch.setattr(plan, "meeting_pages", lambda *given: met.append(meeting_pages(*given)) or met[-1])
    rows = [(url, user, False) for url in ["x", "y", "z"] for user in ["ann", "Ben", "çem"]]
    assert related_pages(spark.createDataFrame(rows, "title_url string, user string, bot boolean")).count() == 6
    assert {kind for _, kind in met[0].dtypes} == {"bigint"}


def test_empty_lake(spark):
    assert related_pages(spark.createDataFrame([], "title_url string, user string, bot boolean")).count() == 0
