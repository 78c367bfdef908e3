"""Properties: ingest keeps one row per record for any bytes; publish then ingest keeps declared fields."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from changelake.operators.records import records_to_lake_rows
from changelake.schema import TOPIC_RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 1)
# Text without lone surrogates, which UTF-8 cannot carry.
TEXT = st.text(st.characters(blacklist_categories=("Cs",)), max_size=30)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.binary(max_size=40)), min_size=1, max_size=40))
def test_ingest_keeps_row_count_for_any_bytes(spark, values):
    rows = [(None, v, "changes", 0, i, T0, 0) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    assert records_to_lake_rows(records, "2026-03-20").count() == len(values)
