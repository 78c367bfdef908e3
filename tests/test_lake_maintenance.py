"""Lake rewrites keep rows whole; merges and dedup follow their rules; the classifier meets its bar."""

import datetime as dt
import glob
import math
import os
from collections import Counter, defaultdict

from changelake.operators.records import typed_events
from changelake.plans import lake_maintenance as lm
from changelake.plans.models import run_bot_account_classifier
from changelake.schema import LAKE_COLUMNS
from changelake.tables import read_table
from tests.compare import norm


def rows_of(df):
    return Counter(norm(r) for r in df.select(*LAKE_COLUMNS).collect())


def write_lake(spark, tables_dir, path):
    read_table(spark, tables_dir, "lake_changes").write.partitionBy("processing_date").parquet(path)


def test_dedup_keeps_earliest_copy_per_event(spark, odd_tables_dir):
    lake = read_table(spark, odd_tables_dir, "lake_changes")
    out = lm.dedup_lake(lake).collect()
    ids = [r.meta.id for r in out if r.meta is not None and r.meta.id is not None]
    assert len(ids) == len(set(ids))
    src = lake.collect()
    assert set(ids) == {r.meta.id for r in src if r.meta is not None and r.meta.id is not None}
    first = {}
    for r in src:
        if r.meta is not None and r.meta.id is not None:
            key = norm((r.processing_date,) + tuple(r[c] for c in LAKE_COLUMNS[:-1]))
            first[r.meta.id] = min(first.get(r.meta.id, key), key, key=lambda k: tuple((x is not None, x) for x in k))
    assert all(first[r.meta.id][0] == r.processing_date for r in out if r.meta is not None and r.meta.id)


def test_bot_classifier_quality(spark, tables_dir):
    scores = {r.user: r for r in run_bot_account_classifier(spark, tables_dir).collect()}
    flags = defaultdict(set)
    for e in typed_events(read_table(spark, tables_dir, "topic_records")).where("user IS NOT NULL").collect():
        if e.bot is not None:
            flags[e.user].add(e.bot)
    labelled = [(scores[u].bot_score, next(iter(f)), scores[u].predicted_bot) for u, f in flags.items() if len(f) == 1]
    pos = [s for s, y, _ in labelled if y]
    neg = [s for s, y, _ in labelled if not y]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    agree = sum(p == y for _, y, p in labelled) / len(labelled)
    assert auc >= 0.9 and agree >= 0.9, (auc, agree)


def test_merge_empties_a_date_whose_rows_all_move(spark, small_tables_dir, scratch):
    topic = read_table(spark, small_tables_dir, "topic_records")
    path = f"{scratch}/lake"
    first = lm.records_to_lake_rows_from_events(lm.latest_per_event(topic), "2026-03-19")
    first.write.partitionBy("processing_date").parquet(path)
    merged = lm.upsert_merge(spark, path, topic, "2026-03-20")
    assert {r[0]: r[1] for r in merged.groupBy("processing_date").count().collect()} == {dt.date(2026, 3, 20): first.count()}
