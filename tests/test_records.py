"""Typed parsing, byte decoding and stamping of topic records, on small made-up records."""

import datetime as dt

from pyspark.sql import functions as F

from changelake.operators.records import expand_meta, records_to_lake_rows, typed_events
from changelake.schema import LAKE_COLUMNS, TOPIC_RECORD_SCHEMA

TS = dt.datetime(2026, 3, 1, 12, 0, 0)


def records(spark, values):
    rows = [
        (None if v is None else v.encode("utf-8") if isinstance(v, str) else v,
         None if v is None else (v.encode("utf-8") if isinstance(v, str) else v),
         "changes", 0, i, TS, 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def typed(spark, values):
    out = typed_events(records(spark, values), keep=["offset"]).orderBy("offset").collect()
    return [r.asDict(recursive=True) for r in out]


def test_every_record_gives_one_row_and_bad_input_nulls_fields(spark):
    values = [
        '{"meta":{"uri":"u"},"z":1}',
        '{"id":1,"meta":{}}',
        '{"id":1,"meta":"x"}',
        '{"meta":{"uri":"u"},"id":"1","bot":1}',
        '{"meta":{"uri":"u"},"id":1.5,"namespace":99999999999999999999}',
        '{"meta":{"uri":"u"},"title":{"q":1}}',
        '{"meta":{"uri":"u"},"ID":1}',
        '{"id":1,"title":"k',
        '[{"id":1}]',
        "{'id':1}",
        '{"meta":{"uri":"p","uri":"q"}}',
        '{"meta":{"uri":"u"},"z":NaN}',
        '{"meta":{"uri":"u"}} junk',
        "",
        None,
        '{"$schema":"/s/1","timestamp":1772366400,"bot":true,"title":"\\u00e9t\\u00e9"}',
    ]
    got = typed(spark, values)
    assert len(got) == len(values)
    assert got[0]["meta"]["uri"] == "u"
    assert got[1]["id"] == 1 and got[1]["meta"]["uri"] is None
    assert got[2]["meta"] is None and got[2]["id"] == 1
    assert got[3]["id"] is None and got[3]["bot"] is None and got[3]["meta"]["uri"] == "u"
    assert got[4]["id"] is None and got[4]["namespace"] is None
    assert got[5]["title"] == '{"q":1}'
    assert got[6]["id"] is None
    assert all(got[7][c] is None or c == "offset" for c in got[7])
    assert all(got[8][c] is None or c == "offset" for c in got[8])
    assert got[9]["id"] == 1
    assert got[10]["meta"]["uri"] == "q"
    assert got[11]["meta"]["uri"] == "u"
    assert got[12]["meta"]["uri"] == "u"
    for i in (13, 14):
        assert all(v is None for k, v in got[i].items() if k != "offset")
    assert got[15]["schema_uri"] == "/s/1" and got[15]["bot"] is True and got[15]["title"] == "été"


def test_lake_rows_stamp_run_date_not_event_date(spark):
    rows = records_to_lake_rows(records(spark, ['{"timestamp": 1}', "x"]), "2026-03-20").collect()
    assert [r.processing_date for r in rows] == [dt.date(2026, 3, 20)] * 2
    assert list(rows[0].asDict()) == LAKE_COLUMNS


def test_struct_expand_flattens_meta(spark, small_tables_dir):
    from changelake.tables import read_table

    lake = read_table(spark, small_tables_dir, "lake_changes")
    flat = expand_meta(lake)
    assert len(flat.columns) == 26 and flat.columns[0] == "schema_id" and flat.columns[-1] == "processing_date"
    nulls = flat.where(F.col("meta_id").isNull()).count()
    assert nulls == lake.where(F.col("meta").isNull() | F.col("meta.id").isNull()).count()


def test_out_of_range_timestamps_give_nulls_not_failures(spark):
    from changelake.functions.records import instant_of_epoch, utc_date_of_epoch, utc_hour_of_epoch
    from changelake.plans.lake_reports import hourly_changes_per_wiki
    from changelake.plans.models import activity_spikes

    df = spark.createDataFrame([(2**63 - 1,), (-(2**63),), (1772366400,)], "s long")
    got = [tuple(r) for r in df.select(instant_of_epoch("s"), utc_hour_of_epoch("s"), utc_date_of_epoch("s")).collect()]
    assert got[:2] == [(None, None, None), (None, None, None)] and got[2][2] == dt.date(2026, 3, 1)
    # A made-up damaged event whose timestamp is the largest 64-bit integer.
    events = spark.createDataFrame([("xwiki", 2**63 - 1, True, "u", "p"), ("xwiki", 1772366400, False, "u", "p")],
                                   "wiki string, timestamp long, bot boolean, user string, title_url string")
    assert hourly_changes_per_wiki(events).count() == 2
    assert activity_spikes(events, events).count() == 2


def test_payload_error_reasons(spark):
    from changelake.plans.topic_reports import payload_error_breakdown

    # Made-up damaged values, one per reason (two for 'ok').
    values = [
        None, "", '{"id":1', "[1]", '{"id":1}', '{"meta":null}', '{"meta":{"offset":"x"}}',
        '{"meta":{},"bot":"yes"}', '{"meta":{},"ID":"x"}', "{'meta':{}}",
    ]
    got = {r.reason: r.records for r in payload_error_breakdown(records(spark, values)).collect()}
    assert got == {"null_value": 1, "empty_value": 1, "invalid_json": 1, "not_object": 1, "bad_meta": 2,
                   "type_mismatch": 2, "ok": 2}


def test_undeclared_field_census(spark):
    from changelake.plans.topic_reports import undeclared_field_census

    # Made-up values: a repeated undeclared name counts once per record; declared names never appear.
    values = ['{"wiki":"a","x":1,"x":2,"$schema":"s"}', "{'wiki':'b','x':null,'y':[1]}", '{"y":NaN}', "[1]", None]
    got = {r.field: (r.records, r.wikis) for r in undeclared_field_census(records(spark, values)).collect()}
    assert got == {"x": (2, 2), "y": (2, 1)}


def test_topic_lake_reconciliation(spark):
    from changelake.plans.topic_reports import topic_lake_reconciliation
    from changelake.schema import LAKE_SCHEMA

    # Made-up topic values and lake rows: id a on both sides, b only on the topic (twice), c only in the lake.
    topic = records(spark, ['{"meta":{"id":"a"}}', '{"meta":{"id":"b"}}', '{"meta":{"id":"b"}}', '{"id":1}', "x"])

    def meta(i):
        return (None, None, i, None, None, None, None, None, None)

    lake_rows = [(None, meta(i), None, None, None, None, None, None, None, None, None, None, None, None, None, None, None,
                  dt.date(2026, 3, 1)) for i in ("a", "c", "c", None)]
    lake = spark.createDataFrame(lake_rows, LAKE_SCHEMA)
    got = {r.event_id: (r.topic_records, r.lake_rows, r.status) for r in topic_lake_reconciliation(topic, lake).collect()}
    assert got == {"a": (1, 1, "both"), "b": (2, 0, "topic_only"), "c": (0, 2, "lake_only")}
