"""Streaming jobs: restarts, quarantine, routing, and stream results equal to batch or brute force."""

import datetime as dt
import io
import random
from collections import defaultdict

import pandas as pd

from changelake.operators.records import typed_events
from changelake.sinks.updates import read_latest, start_update_log
from changelake.streaming import analytics
from changelake.streaming.ingest import split_valid_and_quarantined
from changelake.tables import read_table
from tests.test_records import records


def test_quarantine_reasons_and_totals(spark):
    # Made-up damaged record values.
    values = ['{"id":1}', None, "", "[1]", '"s"', '{"id":1', "{'id':2}", '{"id":3} tail', '{"n":NaN}', "  "]
    df = records(spark, values)
    valid, quarantined = split_valid_and_quarantined(df, "2026-03-20")
    reasons = {r.offset: r.reason for r in quarantined.collect()}
    assert reasons == {1: "null_value", 2: "empty_value", 3: "not_object", 4: "not_object", 5: "invalid_json",
                       9: "invalid_json"}
    assert valid.count() + len(reasons) == len(values)


def _brute_sessions(rows):
    per_user = defaultdict(list)
    for r in rows:
        per_user[r.user].append((r.timestamp, r.wiki, r.bot))
    out = set()
    for user, items in per_user.items():
        items.sort(key=lambda x: x[0])
        start = prev = None
        group = []
        for item in items + [None]:
            if item is None or (prev is not None and item[0] - prev > 1800):
                wikis = {w for _, w, _ in group if w is not None}
                out.add((user, start, prev + 1800, len(group), len(wikis), any(b is True for _, _, b in group)))
                group, start = [], None
                if item is None:
                    break
            if start is None:
                start = item[0]
            group.append(item)
            prev = item[0]
    return out


class HeldState:
    """State of one group, as a stream hands it to a function."""

    exists = hasTimedOut = False

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, at):
        self.until = at


def test_event_id_dedup_decides_many_ids_at_once():
    rng, state, got, want, last = random.Random(3), HeldState(), [], [], {}
    for batch in range(4):
        arrived = batch * 1_000_000
        rows = [(f"id{rng.randrange(40)}", (batch * 9000 + rng.randrange(9000)) * 1_000_000, rng.randrange(3), batch * 300 + k) for k in range(300)]
        for event_id, us, partition, offset in sorted(rows, key=lambda r: r[1:]):
            if us - last.get(event_id, -(10**12)) > 3_600_000_000:
                want.append((partition, offset, event_id))
            last[event_id] = us
        frame = pd.DataFrame(rows, columns=["event_id", "record_us", "partition", "offset"]).assign(arrived_ms=arrived)
        for out in analytics._decide_copies((7,), iter([frame[:100], frame[100:]]), state):
            got += out[["partition", "offset", "event_id"]].itertuples(index=False, name=None)
    assert sorted(got) == sorted(want)
    # Ids without a copy for an hour are forgotten.
    late = pd.DataFrame({"event_id": ["new"], "record_us": [0], "partition": [0], "offset": [0], "arrived_ms": [state.until + 1]})
    assert sum(map(len, analytics._decide_copies((7,), iter([late]), state))) == 1
    assert pd.read_feather(io.BytesIO(state.get[0])).event_id.tolist() == ["new"]


def test_bot_human_split_routes_every_record(spark, tables_dir):
    routes = analytics.run_bot_human_split(spark, tables_dir)
    topic = read_table(spark, tables_dir, "topic_records")
    assert routes.count() == topic.count()
    bots = typed_events(topic).groupBy("bot").count().collect()
    want = {{True: "bot", False: "human", None: "unknown"}[r.bot]: r["count"] for r in bots}
    assert {r.route: r["count"] for r in routes.groupBy("route").count().collect()} == want


def test_session_merging_rules():
    from changelake.streaming.analytics import merge_sessions

    # Singletons as [start, last, changes, wikis, bot]; a 30-minute gap joins, 30 minutes and a second splits.
    one = [[0, 0, 1, ["a"], False], [1800, 1800, 1, ["b"], True], [3601, 3601, 1, ["a"], False]]
    assert merge_sessions(one) == [[0, 1800, 2, ["a", "b"], True], [3601, 3601, 1, ["a"], False]]
    # A late change at 2700 bridges the two sessions above.
    bridged = merge_sessions(merge_sessions(one) + [[2700, 2700, 1, [], False]])
    assert bridged == [[0, 3601, 4, ["a", "b"], True]]
