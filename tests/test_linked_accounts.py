"""Linked accounts against a join of all changes of every page."""

from __future__ import annotations

import random

import duckdb

from changelake.plans.linked_accounts import LINKED_ACCOUNTS_SQL, linked_accounts, run_linked_accounts
from tests.compare import assert_same, duck

COLUMNS = "title_url string, user string, timestamp long, bot boolean"


def test_lake(spark, tables_dir, odd_tables_dir):
    for folder in (tables_dir, odd_tables_dir):
        assert_same(run_linked_accounts(spark, folder), duck(folder), LINKED_ACCOUNTS_SQL)


def test_busy_pages_and_edges_of_a_day(spark):
    # Made-up changes: two pages that nearly everybody edits, quiet ones, and distances of exactly a day or a second more.
    random.seed(6)
    rows = []
    for _ in range(1800):
        page = random.choice(["busy", "busier", "busier", *[f"page {k}" for k in range(40)]])
        second = random.choice([-1, 0, 1, 50000]) + 86400 * random.randrange(-2, 30)
        rows.append((page, f"user {random.randrange(60)}", second, random.choice([None, False, False, True])))
    rows += rows[:50] + [(None, "user 1", 0, None), ("busy", None, 0, None), ("busy", "user 1", None, None)]
    lake = spark.createDataFrame(rows, COLUMNS)
    con = duckdb.connect()
    con.register("lake_changes", lake.toArrow())
    assert linked_accounts(lake).count() > 50
    assert_same(linked_accounts(lake), con, LINKED_ACCOUNTS_SQL)


def test_empty_lake(spark):
    assert linked_accounts(spark.createDataFrame([], COLUMNS)).count() == 0
