"""Schemas of the change-event data model.

A change event travels through four shapes:

* a captured event-stream frame (``CAPTURE_FRAME_SCHEMA``),
* a topic record whose value is the event as UTF-8 JSON (``TOPIC_RECORD_SCHEMA``),
* the typed event parsed from that JSON (``EVENT_SCHEMA``),
* a lake row: the typed event plus the day it was ingested (``LAKE_SCHEMA``).

Every event field is nullable; the typed parse never rejects a record.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Fields of the upstream envelope ``meta``, in declared order.
META_SCHEMA = StructType(
    [
        StructField("domain", StringType()),
        StructField("dt", StringType()),
        StructField("id", StringType()),
        StructField("offset", LongType()),
        StructField("partition", LongType()),
        StructField("request_id", StringType()),
        StructField("stream", StringType()),
        StructField("topic", StringType()),
        StructField("uri", StringType()),
    ]
)

# The 17 top-level fields of a change event as they are named in its JSON.
EVENT_SCHEMA = StructType(
    [
        StructField("$schema", StringType()),
        StructField("meta", META_SCHEMA),
        StructField("bot", BooleanType()),
        StructField("comment", StringType()),
        StructField("id", LongType()),
        StructField("namespace", LongType()),
        StructField("notify_url", StringType()),
        StructField("parsedcomment", StringType()),
        StructField("server_name", StringType()),
        StructField("server_script_path", StringType()),
        StructField("server_url", StringType()),
        StructField("timestamp", LongType()),
        StructField("title", StringType()),
        StructField("title_url", StringType()),
        StructField("type", StringType()),
        StructField("user", StringType()),
        StructField("wiki", StringType()),
    ]
)

# JSON field name -> lake column name; only ``$schema`` is renamed.
JSON_TO_COLUMN = {f.name: ("schema_uri" if f.name == "$schema" else f.name) for f in EVENT_SCHEMA.fields}
EVENT_FIELD_NAMES = [f.name for f in EVENT_SCHEMA.fields]
EVENT_COLUMNS = [JSON_TO_COLUMN[n] for n in EVENT_FIELD_NAMES]
META_FIELDS = [f.name for f in META_SCHEMA.fields]

PROCESSING_DATE = "processing_date"

LAKE_SCHEMA = StructType(
    [StructField(JSON_TO_COLUMN[f.name], f.dataType) for f in EVENT_SCHEMA.fields]
    + [StructField(PROCESSING_DATE, DateType())]
)
LAKE_COLUMNS = [f.name for f in LAKE_SCHEMA.fields]

# Event fields that the declared schema drops: JSON field, its type, and the lake columns that hold it.
EXTRA_FIELDS = [
    ("minor", BooleanType(), {"minor": None}),
    ("patrolled", BooleanType(), {"patrolled": None}),
    ("length", LongType(), {"length_old": "old", "length_new": "new"}),
    ("revision", LongType(), {"revision_old": "old", "revision_new": "new"}),
    ("log_type", StringType(), {"log_type": None}),
    ("log_action", StringType(), {"log_action": None}),
]
WIDE_EVENT_SCHEMA = StructType(
    EVENT_SCHEMA.fields
    + [
        StructField(name, StructType([StructField(part, kind) for part in columns.values()]) if None not in columns.values() else kind)
        for name, kind, columns in EXTRA_FIELDS
    ]
)
EXTRA_COLUMNS = {column: kind for _, kind, columns in EXTRA_FIELDS for column in columns}
WIDE_LAKE_SCHEMA = StructType(
    LAKE_SCHEMA.fields[:-1] + [StructField(column, kind) for column, kind in EXTRA_COLUMNS.items()] + LAKE_SCHEMA.fields[-1:]
)

# The record envelope of Spark's Kafka source.
TOPIC_RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# One frame of a captured server-sent event stream.
CAPTURE_FRAME_SCHEMA = StructType(
    [
        StructField("capture_file", StringType()),
        StructField("frame_no", LongType()),
        StructField("received_at", TimestampType()),
        StructField("frame", StringType()),
    ]
)

SITES_SCHEMA = StructType(
    [
        StructField("wiki", StringType()),
        StructField("domain", StringType()),
        StructField("lang", StringType()),
        StructField("family", StringType()),
        StructField("server_url", StringType()),
        StructField("script_path", StringType()),
        StructField("opened", DateType()),
        StructField("closed", BooleanType()),
    ]
)

# One row per revision of a page's text.
PAGE_REVISION_SCHEMA = StructType(
    [
        StructField("rev_id", LongType()),
        StructField("parent_id", LongType()),
        StructField("wiki", StringType()),
        StructField("page_id", LongType()),
        StructField("title", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("user", StringType()),
        StructField("length", LongType()),
        StructField("sha1", StringType()),
    ]
)

# Every declared field read as raw JSON text: used to tell a wrongly typed
# value (text present, typed value null) from an absent or null one.
EVENT_TEXT_SCHEMA = StructType(
    [
        StructField(
            f.name,
            StructType([StructField(m, StringType()) for m in META_FIELDS]) if f.name == "meta" else StringType(),
        )
        for f in EVENT_SCHEMA.fields
    ]
)
