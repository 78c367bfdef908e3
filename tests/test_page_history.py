"""Reverts, edit wars and revert risk, on given revisions and on made-up page histories."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from changelake.operators.ordered import with_previous
from changelake.plans import page_history
from changelake.schema import PAGE_REVISION_SCHEMA
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def made_up(spark):
    """Histories with few texts and editors, so that reverts are many, overlap and reach far back; times repeat."""
    random.seed(4)
    start, rows = dt.datetime(2026, 1, 1), []
    for page, (n, texts, gap) in enumerate([(700, 9, 900), (300, 150, 60), (40, 2, 0), (60, 3, 90000), (1, 1, 1), (2, 1, 1)]):
        at = start
        for _ in range(n):
            at += dt.timedelta(seconds=random.choice([0, gap]))
            text = random.choice([None, *range(texts)])
            user = random.choice([None, "ann", "Ben", "çem", "192.0.2.7", "😀", "一"])
            length = random.choice([None, 0]) if text == 0 else 100
            sha1 = None if text is None else f"{text:x}"
            rows.append((random.getrandbits(60), None, "enpedia", page, "T", at, user, length, sha1))
    random.shuffle(rows)
    return spark.createDataFrame(rows, PAGE_REVISION_SCHEMA).repartition(5)


@pytest.fixture()
def made_up_sql(made_up):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("revisions", made_up.toArrow())
    con.execute("CREATE VIEW page_revisions AS SELECT * FROM revisions")
    return con


@pytest.mark.parametrize("bucket_bits", [2, 12])
def test_reverts_of_made_up_pages(made_up, made_up_sql, monkeypatch, bucket_bits):
    monkeypatch.setattr(page_history, "BUCKET_BITS", bucket_bits)
    found = page_history.find_reverts(made_up)
    assert found.count() > 500 and found.agg(F.max("undone")).first()[0] > 100
    assert_same(found, made_up_sql, page_history.REVERT_DETECTION_SQL)


def test_revisions_know_the_length_of_their_page(made_up):
    placed = page_history.in_page_order(made_up)
    found = placed.groupBy("page_id").agg(F.count(F.lit(1)), F.min("page_revisions"), F.max("page_revisions"), F.max("position"))
    assert sorted(map(tuple, found.collect())) == [(page, *[n] * 4) for page, n in enumerate([700, 300, 40, 60, 1, 2])]


def test_only_long_pages_need_summaries(spark):
    rows = [("short", k, k) for k in range(3)] + [("long", k, k) for k in range(12)]
    df = spark.createDataFrame(rows, "page string, position long, rev_id long")

    def previous(several):
        found = with_previous(df, ["page"], ["position"], F.shiftright("position", 2), several=several)
        return {(r.page, r.position): r.prev and r.prev.position for r in found.collect()}

    all_rows = {(page, k): k - 1 if k else None for page, k, _ in rows}
    assert previous(None) == previous(F.col("page") == "long") == all_rows
    assert previous(F.lit(False)) == all_rows | {("long", 4): None, ("long", 8): None}


def test_reverts_that_undid_one_revision_or_hidden_users(spark):
    # Made-up revisions: a null user, text or length must neither hide a revert nor make one.
    at = dt.datetime(2026, 1, 1)
    texts = [("a", "ann"), ("b", None), ("a", "Ben"), (None, "ann"), (None, None), ("a", None), ("a", "ann"), ("", "Ben"), ("b", "Ben")]
    rows = [(k, None, "enpedia", 1, None, at + dt.timedelta(minutes=k), user, None, text) for k, (text, user) in enumerate(texts)]
    found = page_history.find_reverts(spark.createDataFrame(rows, PAGE_REVISION_SCHEMA)).orderBy("rev_id").collect()
    assert [(r.rev_id, r.user, r.restored_rev_id, r.undone, r.undone_users, r.reverted_user) for r in found] == [
        (2, "Ben", 0, 1, 0, None), (5, None, 2, 2, 1, None), (8, "Ben", 1, 6, 2, "Ben")
    ]
    assert [r.first_undone_at for r in found] == [rows[k][5] for k in (1, 3, 2)]


def test_wars_of_made_up_pages(made_up, made_up_sql):
    assert_same(page_history.find_edit_wars(made_up), made_up_sql, page_history.EDIT_WARS_SQL)


def test_reverts_and_wars_of_the_tables(spark, tables_dir):
    con = duck(tables_dir)
    assert_same(page_history.run_revert_detection(spark, tables_dir), con, page_history.REVERT_DETECTION_SQL)
    assert_same(page_history.run_edit_wars(spark, tables_dir), con, page_history.EDIT_WARS_SQL)


@pytest.mark.parametrize("last", [0, 1, 2, 5, 63, 64, 1000])
def test_covering_blocks_make_up_the_interval(spark, last):
    rows = spark.range(last + 1).select(F.col("id").alias("first"), F.lit(last).cast("long").alias("last"))
    for r in rows.select("first", page_history.covering_blocks("first", "last").alias("blocks")).collect():
        covered = sorted(p for level, block in r["blocks"] for p in range(block << level, (block + 1) << level))
        assert covered == list(range(r["first"], last + 1))
        assert len(r["blocks"]) <= 2 * (last + 1).bit_length()


def test_no_revisions(spark):
    none = spark.createDataFrame([], PAGE_REVISION_SCHEMA)
    assert page_history.find_reverts(none).count() == 0
    assert page_history.find_edit_wars(none).count() == 0
    assert page_history.revert_risk(none).count() == 0


def test_undone_revisions(made_up, made_up_sql):
    sql = page_history.REVERT_DETECTION_SQL.split("SELECT r.rev_id")[0]
    undone = f"""{sql} SELECT p.rev_id, EXISTS (
        SELECT 1 FROM same_text r WHERE r.wiki = p.wiki AND r.page_id = p.page_id AND r.length IS DISTINCT FROM 0
        AND r.restored < p.position AND p.position < r.position) FROM placed p"""
    assert_same(page_history.with_undone(made_up).select("rev_id", "undone"), made_up_sql, undone)


def area_under_curve(scored):
    """Share of (undone, other) pairs in which the undone one has the higher score; ties count half."""
    ranked = scored.groupby("revert_risk")["undone"].agg(["sum", "size"])
    bad, good = ranked["sum"], ranked["size"] - ranked["sum"]
    return ((good.cumsum() - good / 2) * bad).sum() / (bad.sum() * good.sum())


def test_risk_finds_undone_revisions(spark, tables_dir):
    revisions = page_history.read_table(spark, tables_dir, page_history.PAGE_REVISIONS)
    scores = page_history.run_revert_risk_model(spark, tables_dir)
    scored = scores.join(page_history.with_undone(revisions), "rev_id").toPandas()
    assert len(scored) == revisions.where(F.col("timestamp") >= F.lit(page_history.SPLIT_TIME)).count()
    assert scored["revert_risk"].between(0, 1).all()
    assert area_under_curve(scored) > 0.7


def test_risk_never_looks_ahead(spark, tables_dir):
    revisions = page_history.read_table(spark, tables_dir, page_history.PAGE_REVISIONS)
    until = F.lit(page_history.SPLIT_TIME + dt.timedelta(days=2))
    whole = {r[0]: r[1] for r in page_history.revert_risk(revisions).collect()}
    early = {r[0]: r[1] for r in page_history.revert_risk(revisions.where(F.col("timestamp") < until)).collect()}
    assert early and all(whole[k] == pytest.approx(v, abs=1e-9) for k, v in early.items())
