"""Page states and the update log: right in any order of arrival, after restarts and after a failed batch."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from changelake.operators.records import wide_events
from changelake.sinks import updates
from changelake.sinks.lake import AVAILABLE_NOW
from changelake.streaming import page_state
from changelake.streaming.ingest import run_to_end
from changelake.tables import read_table


def plain_states(rows):
    """Page states from rows (partition, offset, wiki, title, timestamp, id, revision, length, log_type, log_action, user)."""
    pages = defaultdict(list)
    for partition, offset, wiki, title, at, event, revision, length, log_type, log_action, user in rows:
        edited, deleted = revision is not None, (log_type, log_action) == ("delete", "delete")
        if None not in (wiki, title, at) and (edited or deleted):
            order = at, event is not None, event or "", partition, offset
            pages[wiki, title].append((order, not edited, revision, length, user, at))
    found = set()
    for page, records in pages.items():
        records.sort(key=lambda r: r[0])
        edits = [r[2:] for r in records if not r[1]]
        found.add((*page, records[-1][1], *(edits[-1] if edits else [None] * 4)))
    return found


def made_records(n):
    """Made-up events of a few pages, with equal times, missing ids, deletions and fields of the wrong type."""
    random.seed(2)
    for offset in range(n):
        row = [random.choice(v) for v in (["x", "y", None], ["A", "B", "Ä", None], [1, 2, 3, 3, None], ["e1", "e2", None])]
        kind = random.choice(["edit", "edit", "delete", "restore", "other"])
        revision = offset if kind == "edit" else None
        log = {"delete": ("delete", "delete"), "restore": ("delete", "restore")}.get(kind, (None, None))
        user, length = random.choice(["ann", None]), random.choice([5, None])
        event = {"wiki": row[0], "title": row[1], "timestamp": row[2], "meta": {"id": row[3]}, "user": user}
        event |= {"revision": {"new": revision}, "length": {"new": length or "many"}, "log_type": log[0], "log_action": log[1]}
        yield (offset % 3, offset, *row, revision, length, *log, user), json.dumps(event)


def test_whole_topic(spark, tables_dir):
    events = wide_events(read_table(spark, tables_dir, "topic_records").select("partition", "offset", "value"), ["partition", "offset"])
    columns = ["partition", "offset", "wiki", "title", "timestamp", "meta.id", "revision_new", "length_new", "log_type", "log_action", "user"]
    expected = plain_states(tuple(r) for r in events.select(*columns).collect())
    found = [tuple(r) for r in page_state.run_page_current_state(spark, tables_dir).collect()]
    assert len(found) == len(expected) > 100 and set(found) == expected


def test_a_failed_batch_loses_nothing(spark, scratch, monkeypatch):
    def arrive(rows):
        spark.createDataFrame(rows, "k string, v int").write.mode("append").parquet(f"{scratch}/landing")
        landed = spark.readStream.schema("k string, v int").parquet(f"{scratch}/landing")
        return updates.start_update_log(landed.groupBy("k").agg(F.sum("v").alias("v")), f"{scratch}/log", f"{scratch}/ck", AVAILABLE_NOW)

    latest = lambda: {r["k"]: r["v"] for r in updates.read_latest(spark, f"{scratch}/log", ["k"]).collect()}
    run_to_end(arrive([("a", 1), ("b", 1)]))
    writer = type(spark.range(1).write)
    write = writer.parquet

    def write_then_fail(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        if "/log/" in path:
            raise OSError("lost while writing")

    monkeypatch.setattr(writer, "parquet", write_then_fail)
    with pytest.raises(Exception, match="lost while writing"):
        run_to_end(arrive([("a", 10)]))
    monkeypatch.undo()
    assert latest() == {"a": 11, "b": 1}
    run_to_end(arrive([("b", 100)]))
    assert latest() == {"a": 11, "b": 101}
