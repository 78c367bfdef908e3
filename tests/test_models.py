"""Spike flags, forecasts and feed resume positions on small made-up inputs plus the test tables."""

import datetime as dt

from pyspark.sql import functions as F
from changelake.plans.models import activity_spikes, edit_volume_forecast
from changelake.tables import read_table


def test_flood_minute_is_flagged(spark, tables_dir):
    lake = read_table(spark, tables_dir, "lake_changes")
    minute = 1772400000 - 1772400000 % 60
    # A made-up bot flood: 40 changes on one site within one minute, plus one quiet minute.
    rows = [("enpedia", minute + i % 60, True) for i in range(40)] + [("enpedia", minute + 3600, False)]
    events = spark.createDataFrame(rows, "wiki string, timestamp long, bot boolean")
    out = {r.minute: r for r in activity_spikes(lake, events).collect()}
    flood = out[dt.datetime.fromtimestamp(minute, dt.timezone.utc).replace(tzinfo=None)]
    assert flood.spike and flood.changes == 40 and flood.bot_changes == 40
    assert sum(r.spike for r in out.values()) == 1


def test_forecast_covers_next_week(spark, tables_dir):
    lake = read_table(spark, tables_dir, "lake_changes")
    fc = edit_volume_forecast(lake)
    per_wiki = {r.wiki: r["count"] for r in fc.groupBy("wiki").count().collect()}
    wikis = {r.wiki for r in lake.where("wiki IS NOT NULL AND timestamp IS NOT NULL").select("wiki").distinct().collect()}
    assert set(per_wiki) == wikis and set(per_wiki.values()) == {168}
    last = lake.agg(F.max("timestamp")).first()[0]
    first_hour = fc.agg(F.min("hour")).first()[0].replace(tzinfo=dt.timezone.utc).timestamp()
    assert first_hour == (last // 3600 + 1) * 3600
    assert fc.where(F.col("forecast") < 0).count() == 0


def test_page_size_changes_match_brute_force(spark, tables_dir):
    import json
    from collections import defaultdict

    from changelake.plans.topic_reports import page_size_changes

    records = read_table(spark, tables_dir, "topic_records")
    seen, acc = set(), defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in records.where("value IS NOT NULL").select("value").collect():
        try:
            doc = json.loads(bytes(r.value).decode("utf-8"))
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        wiki, ts = doc.get("wiki"), doc.get("timestamp")
        length = doc.get("length") if isinstance(doc.get("length"), dict) else {}
        new, old = length.get("new"), length.get("old")
        meta = doc.get("meta") if isinstance(doc.get("meta"), dict) else {}
        eid = meta.get("id") if isinstance(meta.get("id"), str) else None
        if not isinstance(wiki, str) or type(ts) is not int or type(new) is not int:
            continue
        if eid is not None:
            if eid in seen:
                continue
            seen.add(eid)
        old = old if type(old) is int else None
        d = new - (old or 0)
        a = acc[(wiki, ts // 86400)]
        a[0] += 1
        a[1] += old is None
        a[2] += max(d, 0)
        a[3] += max(-d, 0)
        a[4] += d
    got = {(r.wiki, r.event_date.toordinal() - 719163): [r.edits, r.creations, r.bytes_added, r.bytes_removed,
                                                         r.net_bytes] for r in page_size_changes(records).collect()}
    assert got == dict(acc)


def test_forecast_beats_zero_on_held_out_week(spark, tables_dir):
    from collections import Counter

    lake = read_table(spark, tables_dir, "lake_changes").where("wiki IS NOT NULL AND timestamp IS NOT NULL")
    last_hour = lake.agg(F.max(F.floor(F.col("timestamp") / 3600))).first()[0]
    cutoff = (last_hour - 167) * 3600
    history = lake.where(F.col("timestamp") < cutoff)
    actual = Counter((r.wiki, r.timestamp // 3600) for r in lake.where(F.col("timestamp") >= cutoff).collect())
    fc = {(r.wiki, int(r.hour.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600): r.forecast
          for r in edit_volume_forecast(history).collect()}
    keys = set(fc) | set(actual)
    # The forecast estimates expected counts, so it is judged by squared error.
    err = sum((fc.get(k, 0.0) - actual.get(k, 0)) ** 2 for k in keys)
    zero_err = sum(v * v for v in actual.values())
    assert err < zero_err
    assert abs(sum(fc.values()) - sum(actual.values())) <= 0.35 * sum(actual.values())
