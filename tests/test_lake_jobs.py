"""Replay, quarantine and date ranges, each run end to end."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from changelake.plans.graphs import connected_roots
from changelake.plans.lake_maintenance import latest_per_event, upsert_merge
from changelake.streaming.ingest import run_ingest_with_quarantine, run_replay_from_offsets
from changelake.tables import read_table


def test_replay_keeps_the_lake_and_adds_every_record(spark, small_tables_dir):
    day = dt.date(2026, 4, 1)
    lake = read_table(spark, small_tables_dir, "lake_changes")
    out = run_replay_from_offsets(spark, small_tables_dir, run_date=day)
    old = out.where(F.col("processing_date") != F.lit(day))
    assert Counter(map(str, old.select(*lake.columns).collect())) == Counter(map(str, lake.collect()))
    assert out.where(F.col("processing_date") == F.lit(day)).count() == read_table(spark, small_tables_dir, "topic_records").count()


def test_quarantine_without_bad_records_is_empty(spark, small_tables_dir, scratch):
    records = read_table(spark, small_tables_dir, "topic_records")
    good = records.where(F.col("value").isNotNull()).limit(1).withColumn("value", F.lit('{"id": 1}').cast("binary"))
    good.write.parquet(f"{scratch}/topic_records.parquet")
    assert run_ingest_with_quarantine(spark, scratch).collect() == []


def test_unfinished_components_are_an_error(spark):
    chain = spark.range(64).selectExpr("id as a", "id + 1 as b")
    with pytest.raises(RuntimeError, match="unfinished"):
        connected_roots(chain, max_rounds=1)
