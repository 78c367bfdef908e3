"""The current state of every page, kept up to date from the topic stream.

A page's state is a maximum over its records: the last record says whether the page
is deleted, and the last edit names its revision. A maximum does not depend on the
order in which records arrive, nor on how often one arrives. So late and repeated
records need no special care, and the stream's state holds one row per page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changelake.operators.records import wide_events
from changelake.sinks.lake import AVAILABLE_NOW
from changelake.sinks.updates import read_latest, start_update_log
from changelake.streaming.ingest import run_to_end
from changelake.tables import TOPIC_RECORDS, stream_table
from changelake.workspace import run_folder

PAGE = ["wiki", "title"]


def page_states(records: DataFrame) -> DataFrame:
    """One row per page that was edited or deleted, from topic records in any order.

    Records of a page are ordered by event time, event id (null first), partition and offset.
    """
    events = wide_events(records.select("partition", "offset", "value"), keep=["partition", "offset"])
    edited = F.col("revision_new").isNotNull()
    deleted = (F.col("log_type") == "delete") & (F.col("log_action") == "delete")
    order = [F.col("timestamp").alias("edited_at"), F.col("meta.id").alias("event_id"), F.col("partition"), F.col("offset")]
    relevant = events.where("wiki IS NOT NULL AND title IS NOT NULL AND timestamp IS NOT NULL").where(edited | deleted).select(
        *PAGE,
        F.struct(*order, (~edited).alias("deleted")).alias("record"),
        F.when(
            edited, F.struct(*order, F.col("revision_new").alias("revision"), F.col("length_new").alias("length"), F.col("user"))
        ).alias("edit"),
    )
    latest = relevant.groupBy(*PAGE).agg(F.max("record").alias("record"), F.max("edit").alias("edit"))
    return latest.select(*PAGE, "record.deleted", "edit.revision", "edit.length", "edit.user", "edit.edited_at")


def start_page_states(records: DataFrame, path: str, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a table of page states at ``path`` current; read it with ``current_pages``."""
    return start_update_log(page_states(records), path, checkpoint_path, trigger)


def current_pages(spark: SparkSession, path: str) -> DataFrame:
    return read_latest(spark, path, PAGE)


def run_page_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's current revision, size, last editor and deletion state from the topic stream."""
    run = run_folder(spark, "page_states")
    records = stream_table(spark, tables_dir, TOPIC_RECORDS)
    run_to_end(start_page_states(records, f"{run}/data/pages", f"{run}/checkpoints/pages", AVAILABLE_NOW))
    return current_pages(spark, f"{run}/data/pages")
