"""DataFrame transforms from topic records to lake rows.

Each is a narrow projection (no shuffle) that works on batch and streaming
DataFrames; chain them with ``DataFrame.transform``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.records import (
    bytes_as_text,
    event_columns,
    extra_columns,
    parse_event,
    parse_wide_event,
    run_date_column,
    utc_date_of_epoch,
)
from changelake.schema import LAKE_COLUMNS, META_FIELDS, PROCESSING_DATE, WIDE_LAKE_SCHEMA

RunDate = _dt.date | str | Column | None


def decode_key_value(records: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text; the other envelope columns are dropped."""
    return records.select(bytes_as_text("key").alias("key"), bytes_as_text("value").alias("value"))


def typed_events(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 17 typed event columns of each record's value, after ``keep`` envelope columns."""
    keep = keep or []
    parsed = records.select(*keep, parse_event(bytes_as_text("value")).alias("__event"))
    return parsed.select(*keep, *event_columns("__event"))


def wide_events(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``typed_events`` with the fields that the declared schema drops as further columns."""
    keep = keep or []
    parsed = records.select(*keep, parse_wide_event(bytes_as_text("value")).alias("__event"))
    return parsed.select(*keep, *event_columns("__event"), *extra_columns("__event"))


def stamp_processing_date(events: DataFrame, run_date: RunDate = None) -> DataFrame:
    """Add ``processing_date``: the run date, never the event's own date."""
    return events.withColumn(PROCESSING_DATE, run_date_column(run_date))


def records_to_lake_rows(records: DataFrame, run_date: RunDate = None) -> DataFrame:
    """Topic records to lake rows: decode, parse, expand, stamp. One row per record."""
    return typed_events(records).transform(lambda df: stamp_processing_date(df, run_date)).select(*LAKE_COLUMNS)


def records_to_wide_lake_rows(records: DataFrame, run_date: RunDate = None) -> DataFrame:
    """Topic records to rows of the widened lake. One row per record."""
    return stamp_processing_date(wide_events(records), run_date).select(*WIDE_LAKE_SCHEMA.names)


def expand_meta(lake: DataFrame) -> DataFrame:
    """Flatten the lake's nested ``meta`` so all 25 leaves are columns."""
    meta_cols = [F.col("meta").getField(m).alias(f"meta_{m}") for m in META_FIELDS]
    rest = [c for c in lake.columns if c not in ("schema_uri", "meta")]
    return lake.select(F.col("schema_uri").alias("schema_id"), *meta_cols, *rest)


def with_event_date(df: DataFrame, name: str = "event_date") -> DataFrame:
    """Add the UTC date of the event's epoch-second ``timestamp``."""
    return df.withColumn(name, utc_date_of_epoch("timestamp"))
