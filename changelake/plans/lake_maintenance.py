"""Maintenance jobs on the date-partitioned lake: layout, dedup, merge, compaction, refiling.

Rewrites use dynamic partition overwrite, so only the date folders a job
produces are replaced and every other folder keeps its files. Each folder is
swapped as a whole at job commit. Spark's plain Parquet writer has no commit
across folders; a table format (Delta Lake, Iceberg) adds that where
several folders must change at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.records import run_date_column, utc_date_of_epoch
from changelake.functions.text import iso_date_prefix
from changelake.operators.records import RunDate, typed_events
from changelake.schema import EVENT_COLUMNS, LAKE_COLUMNS, PROCESSING_DATE
from changelake.sinks.lake import AVAILABLE_NOW, overwrite_partitions, start_parquet_append, write_partitioned
from changelake.sources.lake import lake_stream, read_lake
from changelake.streaming.ingest import materialize_lake, run_to_end
from changelake.tables import LAKE_CHANGES, TOPIC_RECORDS, read_table
from changelake.workspace import run_folder

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def folder_row_counts(spark: SparkSession, path: str, column: str = PROCESSING_DATE) -> DataFrame:
    """Rows stored in the files under each ``<column>=<value>`` folder of ``path``."""
    files = spark.read.parquet(path).select(F.col("_metadata.file_path").alias("file"), F.col(column))
    folder = F.regexp_extract("file", rf"/({column}=[^/]+)/[^/]*$", 1)
    return files.groupBy(folder.alias("dir"), F.col(column)).agg(F.count(F.lit(1)).alias("rows"))


DATE_PARTITIONED_LAYOUT_SQL = """
SELECT 'processing_date=' || strftime(processing_date, '%Y-%m-%d') AS dir, processing_date, count(*) AS rows
FROM lake_changes GROUP BY processing_date
"""


def run_date_partitioned_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lake into an empty folder by processing date; rows per date folder."""
    path = f"{run_folder(spark, 'layout')}/changes"
    write_partitioned(read_table(spark, tables_dir, LAKE_CHANGES), path)
    return folder_row_counts(spark, path).select("dir", PROCESSING_DATE, "rows")


# ---------------------------------------------------------------------------


def dedup_lake(lake: DataFrame) -> DataFrame:
    """One row per event id: the earliest-filed copy, ties broken by the other columns in order.

    Copies of an id are reduced with ``min`` over a struct, which Spark
    aggregates partially in each task before the shuffle, so an id with many
    copies costs no more than one with few. Rows without an id are kept once
    per distinct whole row.
    """
    order = [PROCESSING_DATE] + [c for c in LAKE_COLUMNS if c != PROCESSING_DATE]
    has_id = F.col("meta").getField("id").isNotNull()
    keyed = (
        lake.where(has_id)
        .groupBy(F.col("meta").getField("id").alias("__id"))
        .agg(F.min(F.struct(*order)).alias("__row"))
        .select("__row.*")
        .select(*LAKE_COLUMNS)
    )
    unkeyed = lake.where(~has_id | F.col("meta").isNull()).distinct()
    return keyed.unionByName(unkeyed)


LAKE_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY meta.id
    ORDER BY processing_date, schema_uri NULLS FIRST, meta NULLS FIRST, bot NULLS FIRST, comment NULLS FIRST,
             id NULLS FIRST, namespace NULLS FIRST, notify_url NULLS FIRST, parsedcomment NULLS FIRST,
             server_name NULLS FIRST, server_script_path NULLS FIRST, server_url NULLS FIRST,
             "timestamp" NULLS FIRST, title NULLS FIRST, title_url NULLS FIRST, type NULLS FIRST,
             "user" NULLS FIRST, wiki NULLS FIRST) AS rn
  FROM lake_changes WHERE meta.id IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT DISTINCT * FROM lake_changes WHERE meta IS NULL OR meta.id IS NULL
"""


def run_lake_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the deduplicated lake, partitioned by processing date, and read it back."""
    path = f"{run_folder(spark, 'dedup')}/changes"
    write_partitioned(dedup_lake(read_table(spark, tables_dir, LAKE_CHANGES)), path)
    return read_lake(spark, path)


# ---------------------------------------------------------------------------


def latest_per_event(records: DataFrame) -> DataFrame:
    """Typed events of topic records, one per event id: the one with the largest (timestamp, partition, offset)."""
    events = typed_events(records, keep=["partition", "offset"]).where(F.col("meta").getField("id").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    return (
        events.groupBy(F.col("meta").getField("id").alias("__id"))
        .agg(F.max_by(F.struct(*EVENT_COLUMNS), order).alias("__row"))
        .select("__id", "__row.*")
    )


def upsert_merge(spark: SparkSession, lake_path: str, records: DataFrame, run_date: RunDate = None) -> DataFrame:
    """Merge topic records into the lake by event id: replace events already there, insert new ones.

    Only the date folders that hold a replaced event, and the run date's
    folder, are rewritten.
    """
    source = latest_per_event(records)
    new_rows = records_to_lake_rows_from_events(source, run_date)
    target = read_lake(spark, lake_path)
    ids = source.select("__id")
    hit_dates = (
        target.join(ids, target["meta"].getField("id") == ids["__id"], "left_semi")
        .select(PROCESSING_DATE)
        .union(new_rows.select(PROCESSING_DATE))
        .distinct()
    )
    touched = target.join(hit_dates, on=PROCESSING_DATE, how="left_semi")
    survivors = touched.join(ids, touched["meta"].getField("id") == ids["__id"], "left_anti")
    merged = survivors.unionByName(new_rows).checkpoint()
    emptied = hit_dates.where(F.col(PROCESSING_DATE).isNotNull()).exceptAll(merged.select(PROCESSING_DATE).distinct()).collect()
    overwrite_partitions(merged, lake_path)
    # Overwriting by partition leaves the folders alone that get no row.
    for (day,) in emptied:
        merged.drop(PROCESSING_DATE).limit(0).write.mode("overwrite").parquet(f"{lake_path}/{PROCESSING_DATE}={day}")
    return read_lake(spark, lake_path)


def records_to_lake_rows_from_events(events: DataFrame, run_date: RunDate = None) -> DataFrame:
    """The 17 event columns of typed events, stamped with the run's processing date."""
    return events.select(*EVENT_COLUMNS, run_date_column(run_date).alias(PROCESSING_DATE))


def run_lake_upsert_merge(spark: SparkSession, tables_dir: str, run_date: RunDate = None) -> DataFrame:
    """Merge the topic's latest event per id into a copy of the lake; read the merged lake back."""
    lake_path = materialize_lake(spark, tables_dir)
    return upsert_merge(spark, lake_path, read_table(spark, tables_dir, TOPIC_RECORDS), run_date)


# ---------------------------------------------------------------------------


def folder_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Bytes of data files per processing-date folder, from the files' own metadata."""
    files = (
        spark.read.parquet(path)
        .select(PROCESSING_DATE, F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
        .distinct()
    )
    return files.groupBy(PROCESSING_DATE).agg(F.sum("s").alias("bytes"), F.count(F.lit(1)).alias("files"))


def compact_lake(spark: SparkSession, path: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> None:
    """Rewrite each date folder into about ``ceil(bytes / target_bytes)`` files, rows unchanged.

    Rows are spread over a folder's target files by a hash of the whole row,
    so a retried task rebuilds exactly the same files.
    """
    sizes = folder_sizes(spark, path).select(
        PROCESSING_DATE,
        F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(float(target_bytes)))).cast("int").alias("__n"),
    )
    lake = read_lake(spark, path)
    bucketed = lake.join(sizes, on=PROCESSING_DATE, how="inner").withColumn(
        "__b", F.pmod(F.xxhash64(*LAKE_COLUMNS), F.col("__n"))
    )
    rewritten = bucketed.repartition(PROCESSING_DATE, "__b").drop("__n", "__b").checkpoint()
    overwrite_partitions(rewritten, path)


# Compaction and streaming the lake change file layout only: the rows read back are the lake's own.
LAKE_ROWS_UNCHANGED_SQL = """
SELECT * FROM lake_changes
"""


def run_lake_compaction(spark: SparkSession, tables_dir: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Compact each date folder of a copy of the lake; read the compacted lake back."""
    path = materialize_lake(spark, tables_dir)
    compact_lake(spark, path, target_bytes)
    return read_lake(spark, path)


# ---------------------------------------------------------------------------


def with_event_date(lake: DataFrame) -> DataFrame:
    """Add event_date: UTC date of timestamp, else the date prefix of meta.dt, else null."""
    return lake.withColumn(
        "event_date",
        F.coalesce(utc_date_of_epoch("timestamp"), iso_date_prefix(F.col("meta").getField("dt"))),
    )


REFILE_BY_EVENT_DATE_SQL = r"""
SELECT *, coalesce(DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER),
                   CASE WHEN regexp_full_match(substr(meta.dt, 1, 10), '\d{4}-\d{2}-\d{2}')
                        THEN CAST(try_strptime(substr(meta.dt, 1, 10), '%Y-%m-%d') AS DATE) END) AS event_date
FROM lake_changes
"""


def run_refile_by_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the lake into a new table partitioned by event date; read it back."""
    path = f"{run_folder(spark, 'refile')}/changes_by_event_date"
    write_partitioned(with_event_date(read_table(spark, tables_dir, LAKE_CHANGES)), path, partition_by="event_date")
    back = spark.read.parquet(path)
    return back.select(*LAKE_COLUMNS, F.col("event_date").cast("date").alias("event_date"))


# ---------------------------------------------------------------------------


def run_lake_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read a date-partitioned lake as a stream of committed files; returns every row read."""
    lake_path = materialize_lake(spark, tables_dir)
    run = run_folder(spark, "lake_stream")
    query = start_parquet_append(
        lake_stream(spark, lake_path), f"{run}/data/copy", f"{run}/checkpoints/copy", trigger=AVAILABLE_NOW
    )
    run_to_end(query)
    return read_lake(spark, f"{run}/data/copy")
