"""Column expressions that turn topic records into typed change events.

All of them are built-in Spark expressions, so they run inside the JVM,
work on batch and streaming DataFrames alike, and never drop a row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from changelake.schema import EVENT_SCHEMA, EVENT_TEXT_SCHEMA, EXTRA_FIELDS, JSON_TO_COLUMN, WIDE_EVENT_SCHEMA

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bytes_as_text(c: ColumnOrName) -> Column:
    """Bytes read as UTF-8 text, unchanged; invalid UTF-8 never fails the row."""
    return _col(c).cast("string")


def parse_event(text: ColumnOrName) -> Column:
    """Lenient typed parse of event JSON text into the 17-field struct.

    Wrongly typed fields become null on their own; malformed, empty or null
    text gives a struct whose fields are all null. Single quotes, ``NaN`` and
    text after the object are accepted, and a repeated name takes its last
    value.
    """
    return F.from_json(_col(text), EVENT_SCHEMA)


def parse_wide_event(text: ColumnOrName) -> Column:
    """The lenient parse with the fields that the declared schema drops as well."""
    return F.from_json(_col(text), WIDE_EVENT_SCHEMA)


def extra_columns(parsed: ColumnOrName) -> list[Column]:
    """The columns of a wide event that the declared schema drops."""
    return [
        (_col(parsed).getField(name) if part is None else _col(parsed).getField(name).getField(part)).alias(column)
        for name, _, columns in EXTRA_FIELDS
        for column, part in columns.items()
    ]


def parse_event_text(text: ColumnOrName) -> Column:
    """Every declared field of event JSON as raw JSON text (null when absent or JSON null)."""
    return F.from_json(_col(text), EVENT_TEXT_SCHEMA)


def event_columns(parsed: ColumnOrName) -> list[Column]:
    """The 17 lake columns of a parsed event struct, in declared order."""
    p = _col(parsed)
    return [p.getField(name).alias(column) for name, column in JSON_TO_COLUMN.items()]


def run_date_column(run_date: _dt.date | str | Column | None = None) -> Column:
    """The processing date: the supplied run date, else today's date in the session time zone."""
    if run_date is None:
        return F.current_date()
    if isinstance(run_date, Column):
        return run_date.cast("date")
    return F.lit(str(run_date)).cast("date")


def utc_date_of_epoch(seconds: ColumnOrName) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    s = _col(seconds)
    return F.date_from_unix_date(F.floor(s / F.lit(86400)).try_cast("int"))


# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z, the range a timestamp holds.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def instant_of_epoch(seconds: ColumnOrName) -> Column:
    """Epoch seconds as a timestamp (an instant); null outside years 1 to 9999 instead of failing."""
    s = _col(seconds)
    return F.when(s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(s))


def utc_hour_of_epoch(seconds: ColumnOrName) -> Column:
    """Epoch seconds truncated to the UTC hour, as a timestamp."""
    s = _col(seconds)
    return instant_of_epoch(F.try_subtract(s, F.pmod(s, F.lit(3600))))


def epoch_seconds_of(ts: ColumnOrName) -> Column:
    """A timestamp as fractional epoch seconds."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)
