"""Stateful and routing jobs on the topic stream.

Aggregations run in Structured Streaming's state store, keyed by their
grouping columns, and survive restarts through the checkpoint. Results that
must never lose a late record run without a watermark in update mode; each
micro-batch appends its changed rows to an update log, whose readers see the
latest row of each key (``changelake.sinks.updates``). Editor sessions are kept
per editor in ``applyInPandasWithState``, since a late change can bridge two
stored sessions.
"""

from __future__ import annotations

import io
import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from changelake.functions.records import bytes_as_text, instant_of_epoch, run_date_column, utc_date_of_epoch
from changelake.functions.shipping import ship_by_value
from changelake.operators.records import RunDate, typed_events
from changelake.sinks.lake import AVAILABLE_NOW, start_parquet_append, with_trigger
from changelake.sinks.topic import start_topic_file_sink
from changelake.sinks.updates import read_latest, start_update_log
from changelake.streaming.ingest import RUN_DATE, dated_lake_rows, run_to_end, write_batch_idempotent
from changelake.tables import TOPIC_RECORDS, stream_table
from changelake.workspace import run_folder

ship_by_value(__name__)


def _events(records: DataFrame) -> DataFrame:
    """partition, offset, record_time and the typed event columns (event ``timestamp`` in seconds)."""
    envelope = records.select(
        "partition", "offset", F.col("timestamp").alias("record_time"), "value"
    )
    return typed_events(envelope, keep=["partition", "offset", "record_time"])


def _event_time(events: DataFrame) -> DataFrame:
    """Events with a site and a timestamp, with that timestamp as ``event_time`` (outside years 1-9999 dropped)."""
    return (
        events.where(F.col("wiki").isNotNull() & F.col("timestamp").isNotNull())
        .withColumn("event_time", instant_of_epoch("timestamp"))
        .where(F.col("event_time").isNotNull())
    )


# ---------------------------------------------------------------------------


def minute_counts(events: DataFrame) -> DataFrame:
    """Changes and bot changes per (wiki, one-minute event-time window)."""
    w = F.window("event_time", "1 minute")
    return (
        _event_time(events)
        .groupBy("wiki", w.alias("w"))
        .agg(F.count(F.lit(1)).alias("changes"), F.count_if(F.col("bot")).alias("bot_changes"))
        .select(
            "wiki",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "changes",
            "bot_changes",
        )
    )


WINDOW_COUNT_COLUMNS = ["wiki", "window_start", "window_end", "changes", "bot_changes"]


def run_windowed_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute event-time counts per site from the topic stream, kept current in a result table."""
    run = run_folder(spark, "minute_counts")
    counts = minute_counts(_events(stream_table(spark, tables_dir, TOPIC_RECORDS)))
    run_to_end(start_update_log(counts, f"{run}/data/minute_counts", f"{run}/checkpoints/minute_counts", AVAILABLE_NOW))
    return read_latest(spark, f"{run}/data/minute_counts", ["wiki", "window_start"]).select(*WINDOW_COUNT_COLUMNS)


def sliding_rates(events: DataFrame) -> DataFrame:
    """Changes per (wiki, ten-minute window sliding every minute) and the per-minute rate."""
    w = F.window("event_time", "10 minutes", "1 minute")
    return (
        _event_time(events)
        .groupBy("wiki", w.alias("w"))
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(
            "wiki",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "changes",
            (F.col("changes") / F.lit(10.0)).alias("per_minute"),
        )
    )


def run_sliding_rate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute windows sliding every minute per site from the topic stream, kept in a result table."""
    run = run_folder(spark, "sliding_rates")
    rates = sliding_rates(_events(stream_table(spark, tables_dir, TOPIC_RECORDS)))
    run_to_end(start_update_log(rates, f"{run}/data/rates", f"{run}/checkpoints/rates", AVAILABLE_NOW))
    return read_latest(spark, f"{run}/data/rates", ["wiki", "window_start"])


def daily_summary(events: DataFrame) -> DataFrame:
    """Per (wiki, UTC event day): changes, bot changes, page creations and the latest event time."""
    return (
        events.where(F.col("wiki").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("wiki", utc_date_of_epoch("timestamp").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_if(F.col("bot")).alias("bot_changes"),
            F.count_if(F.col("type") == F.lit("new")).alias("new_pages"),
            F.max("timestamp").alias("__last"),
        )
        .select("wiki", "event_date", "changes", "bot_changes", "new_pages",
                instant_of_epoch("__last").alias("last_event"))
    )


def run_daily_wiki_summary_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-site summary from the topic stream, brought up to date batch by batch."""
    run = run_folder(spark, "daily_summary")
    summary = daily_summary(_events(stream_table(spark, tables_dir, TOPIC_RECORDS)))
    run_to_end(start_update_log(summary, f"{run}/data/summary", f"{run}/checkpoints/summary", AVAILABLE_NOW))
    return read_latest(spark, f"{run}/data/summary", ["wiki", "event_date"])


# ---------------------------------------------------------------------------



SESSION_GAP_SECONDS = 1800
_SESSION_STATE = StructType([StructField("sessions", StringType())])
_SESSION_OUT = StructType(
    [
        StructField("user", StringType()),
        StructField("start", LongType()),
        StructField("last", LongType()),
        StructField("changes", LongType()),
        StructField("wikis", LongType()),
        StructField("bot", BooleanType()),
    ]
)


def merge_sessions(sessions: list[list], gap: int = SESSION_GAP_SECONDS) -> list[list]:
    """Merge [start, last, changes, wikis, bot] sessions whose gap is at most ``gap`` seconds."""
    merged: list[list] = []
    for s in sorted(sessions, key=lambda s: (s[0], s[1])):
        if merged and s[0] - merged[-1][1] <= gap:
            m = merged[-1]
            m[1] = max(m[1], s[1])
            m[2] += s[2]
            m[3] = sorted(set(m[3]) | set(s[3]))
            m[4] = m[4] or s[4]
        else:
            merged.append([s[0], s[1], s[2], sorted(set(s[3])), s[4]])
    return merged


def _update_sessions(key, batches, state: GroupState):
    """Fold a batch of an editor's changes into their stored sessions; emit the editor's full session list."""
    sessions = json.loads(state.get[0]) if state.exists else []
    for batch in batches:
        for ts, wiki, bot in zip(batch["timestamp"], batch["wiki"], batch["bot"]):
            wikis = [] if wiki is None or pd.isna(wiki) else [str(wiki)]
            is_bot = False if bot is None or pd.isna(bot) else bool(bot)
            sessions.append([int(ts), int(ts), 1, wikis, is_bot])
    sessions = merge_sessions(sessions)
    state.update((json.dumps(sessions),))
    yield pd.DataFrame(
        {
            "user": [key[0]] * len(sessions),
            "start": [s[0] for s in sessions],
            "last": [s[1] for s in sessions],
            "changes": [s[2] for s in sessions],
            "wikis": [len(s[3]) for s in sessions],
            "bot": [s[4] for s in sessions],
        }
    )


def incremental_sessions(events: DataFrame) -> DataFrame:
    """Per batch: the full session list of every editor with new changes, from sessions kept in state.

    A change may extend a session, start one, or bridge two, however late it
    arrives; only editors touched by the batch are recomputed and emitted.
    """
    changes = events.where(F.col("user").isNotNull() & F.col("timestamp").isNotNull()).select(
        "user", "timestamp", "wiki", "bot"
    )
    return changes.groupBy("user").applyInPandasWithState(
        _update_sessions, _SESSION_OUT, _SESSION_STATE, "update", GroupStateTimeout.NoTimeout
    )


def _session_rows(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "user",
        instant_of_epoch("start").alias("session_start"),
        instant_of_epoch(F.try_add(F.col("last"), F.lit(SESSION_GAP_SECONDS))).alias("session_end"),
        "changes",
        "wikis",
        "bot",
    )


def start_user_sessions(events: DataFrame, path: str, checkpoint_path: str, trigger: dict | None = None):
    """Keep a session table current: each batch replaces the sessions of the editors it touched."""
    return start_update_log(_session_rows(incremental_sessions(events)), path, checkpoint_path, trigger)


def run_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per editor from the topic stream, kept in a table updated editor by editor."""
    run = run_folder(spark, "sessions")
    events = _events(stream_table(spark, tables_dir, TOPIC_RECORDS))
    run_to_end(start_user_sessions(events, f"{run}/data/sessions", f"{run}/checkpoints/sessions", AVAILABLE_NOW))
    return read_latest(spark, f"{run}/data/sessions", ["user"])


# ---------------------------------------------------------------------------

DEDUP_HORIZON_SECONDS = 3600
_DEDUP_OUT = StructType(
    [StructField("partition", IntegerType()), StructField("offset", LongType()), StructField("event_id", StringType())]
)
_DEDUP_STATE = StructType([StructField("seen", BinaryType())])
#: Event ids share state and are decided together in this many groups; fixed for the life of a checkpoint.
DEDUP_GROUPS = 512


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the row before it in any column; true for the first row."""
    return np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))


def _decide_copies(key, batches, state: GroupState):
    """Keep a record unless an earlier record (by time, partition, offset) of its id is at most an hour older."""
    if state.hasTimedOut:
        state.remove()
        return
    frames = [f for f in batches if len(f)]
    if not frames:
        return
    columns = ["event_id", "record_us", "partition", "offset", "arrived_ms"]
    rows = pd.concat(frames)[columns].assign(new=True)
    now = int(rows["arrived_ms"].max())
    if state.exists:
        rows = pd.concat([rows, pd.read_feather(io.BytesIO(state.get[0])).assign(new=False)])
    ids = pd.factorize(rows["event_id"])[0]
    order = np.lexsort((rows["offset"], rows["partition"], rows["record_us"], ids))
    rows, ids = rows.iloc[order], ids[order]
    us, partition, offset = (rows[c].to_numpy() for c in ("record_us", "partition", "offset"))
    horizon = DEDUP_HORIZON_SECONDS * 1_000_000
    # Only the closest earlier copy matters: if it is more than an hour older, all earlier ones are.
    alone = _changes(ids) | (np.diff(us, prepend=us[0]) > horizon)
    # Rows at the same position are the same record, so they share the decision of the first.
    position = _changes(ids, us, partition, offset)
    keep = alone[position][np.cumsum(position) - 1]
    # An hour's first and last copy answer for all between them, so an often re-sent id needs little state.
    first = _changes(ids, us // horizon)
    last = np.append(first[1:], True)
    arrived = rows["arrived_ms"].groupby(ids).transform("max")
    recent = arrived.to_numpy() >= now - DEDUP_HORIZON_SECONDS * 1000
    seen = io.BytesIO()
    rows.loc[(first | last) & recent, columns].reset_index(drop=True).to_feather(seen)
    state.update((seen.getvalue(),))
    state.setTimeoutTimestamp(now + DEDUP_HORIZON_SECONDS * 1000)
    yield rows.loc[keep & rows["new"].to_numpy(), ["partition", "offset", "event_id"]]


def dedup_by_event_id(records: DataFrame) -> DataFrame:
    """Drop re-sent copies of an event id within one hour of an earlier copy; null ids always pass.

    Event ids are spread over ``DEDUP_GROUPS`` groups, each decided as one table.
    State holds the positions of each id's copies; they are dropped once no copy
    has arrived for an hour. The watermark is on arrival, not on create time, so
    a partition that lags behind the others loses no record; at worst, a copy
    that arrives more than an hour after the last one is kept.
    """
    ids = records.select(
        "partition", "offset",
        F.unix_micros("timestamp").alias("record_us"),
        F.from_json(bytes_as_text("value"), "meta STRUCT<id: STRING>").getField("meta").getField("id").alias("event_id"),
    )
    with_id = (
        ids.where(F.col("event_id").isNotNull())
        .withColumn("arrived", F.current_timestamp())
        .withColumn("arrived_ms", F.unix_millis("arrived"))
        .withColumn("id_group", F.pmod(F.xxhash64("event_id"), F.lit(DEDUP_GROUPS)))
        .withWatermark("arrived", "0 seconds")
        .groupBy("id_group")
        .applyInPandasWithState(
            _decide_copies, _DEDUP_OUT, _DEDUP_STATE, "append", GroupStateTimeout.EventTimeTimeout
        )
    )
    without_id = ids.where(F.col("event_id").isNull()).select("partition", "offset", "event_id")
    return with_id.unionByName(without_id)


def run_stream_dedup_by_event_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic stream without copies re-sent within an hour; returns the kept records."""
    run = run_folder(spark, "dedup_stream")
    kept = dedup_by_event_id(stream_table(spark, tables_dir, TOPIC_RECORDS))
    run_to_end(start_parquet_append(kept, f"{run}/data/kept", f"{run}/checkpoints/kept", partition_by=None,
                                    trigger=AVAILABLE_NOW))
    return spark.read.parquet(f"{run}/data/kept").select("partition", "offset", "event_id")


# ---------------------------------------------------------------------------

ALLOWED_DELAY = "10 minutes"


def late_dropping_counts(events: DataFrame, allowed_delay: str = ALLOWED_DELAY) -> DataFrame:
    """Changes per (wiki, minute) with a watermark: records later than ``allowed_delay`` are dropped.

    Windows are emitted once, when the watermark passes their end, so the
    state holds only the windows still open.
    """
    w = F.window("event_time", "1 minute")
    return (
        _event_time(events)
        .withWatermark("event_time", allowed_delay)
        .groupBy("wiki", w.alias("w"))
        .agg(F.count(F.lit(1)).alias("changes"), F.count_if(F.col("bot")).alias("bot_changes"))
        .select("wiki", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "changes", "bot_changes")
    )


def run_late_dropping_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-site minute counts with a watermark; records later than the allowed delay are dropped."""
    run = run_folder(spark, "late_dropping")
    counts = late_dropping_counts(_events(stream_table(spark, tables_dir, TOPIC_RECORDS)))
    run_to_end(start_parquet_append(counts, f"{run}/data/counts", f"{run}/checkpoints/counts", partition_by=None,
                                    trigger=AVAILABLE_NOW))
    return spark.read.parquet(f"{run}/data/counts")


# ---------------------------------------------------------------------------

NEW_PAGE_COLUMNS = ["partition", "offset", "wiki", "title", "title_url", "user", "bot", "timestamp"]


def new_pages(events: DataFrame) -> DataFrame:
    """Page creations (type exactly 'new') with where they sit on the topic."""
    return events.where(F.col("type") == F.lit("new")).select(*NEW_PAGE_COLUMNS)


def run_new_page_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page creations split off the topic stream into their own table."""
    run = run_folder(spark, "new_pages")
    feed = new_pages(_events(stream_table(spark, tables_dir, TOPIC_RECORDS)))
    run_to_end(start_parquet_append(feed, f"{run}/data/new_pages", f"{run}/checkpoints/new_pages",
                                    partition_by=None, trigger=AVAILABLE_NOW))
    return spark.read.parquet(f"{run}/data/new_pages").select(*NEW_PAGE_COLUMNS)


# ---------------------------------------------------------------------------

ROUTES = ("bot", "human", "unknown")


def route_of(bot: Column) -> Column:
    return F.when(bot, F.lit("bot")).when(~bot, F.lit("human")).otherwise(F.lit("unknown"))


def start_bot_human_split(
    records: DataFrame, root: str, checkpoint_path: str, run_date: RunDate = None, trigger: dict | None = None
) -> StreamingQuery:
    """One query, one checkpoint: lake rows into a table per route, plus a log of each record's route."""

    def write_routes(batch: DataFrame, batch_id: int) -> None:
        routed = batch.withColumn(
            "route", route_of(F.from_json(bytes_as_text("value"), "bot BOOLEAN").getField("bot"))
        ).persist()
        for route in ROUTES:
            rows = dated_lake_rows(routed.where(F.col("route") == route))
            write_batch_idempotent(rows, f"{root}/{route}", batch_id)
        write_batch_idempotent(routed.select("partition", "offset", "route"), f"{root}/_routes", batch_id, None)
        routed.unpersist()

    # The stream's own date is kept with the batch, so a retry after midnight replaces the same folders.
    dated = records.withColumn(RUN_DATE, run_date_column(run_date))
    writer = dated.writeStream.foreachBatch(write_routes).option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, trigger).start()


def run_bot_human_split(spark: SparkSession, tables_dir: str, run_date: RunDate = None) -> DataFrame:
    """Route the topic stream into bot, human and unknown lake tables; returns each record's route."""
    run = run_folder(spark, "routes")
    records = stream_table(spark, tables_dir, TOPIC_RECORDS)
    run_to_end(start_bot_human_split(records, f"{run}/data", f"{run}/checkpoints/routes", run_date, AVAILABLE_NOW))
    return (
        spark.read.option("recursiveFileLookup", "true")
        .parquet(f"{run}/data/_routes")
        .select("partition", "offset", "route")
    )


# ---------------------------------------------------------------------------


TOPIC_SINK_SQL = """
SELECT key, value, 'changes_mirror' AS topic FROM topic_records
"""


def run_topic_sink(spark: SparkSession, tables_dir: str, target: str = "changes_mirror") -> DataFrame:
    """Mirror every record of the change topic into ``target``; read the target topic back."""
    run = run_folder(spark, "topic_sink")
    records = stream_table(spark, tables_dir, TOPIC_RECORDS)
    run_to_end(start_topic_file_sink(records, f"{run}/topics/{target}", f"{run}/checkpoints/{target}", target,
                                     trigger=AVAILABLE_NOW))
    return spark.read.parquet(f"{run}/topics/{target}").select("key", "value", "topic")
