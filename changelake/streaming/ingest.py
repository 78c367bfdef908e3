"""Ingest: stream the change topic into the date-partitioned Parquet lake.

The plan is one stateless projection per record (decode, parse, expand,
stamp) with no shuffle: each micro-batch's tasks read topic partitions (or
files) and write Parquet straight into the processing-date folders, and the
checkpoint makes a restart resume where the last committed batch ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changelake.functions.jsontext import with_lenient_problem
from changelake.functions.records import bytes_as_text, run_date_column
from changelake.operators.records import RunDate, records_to_lake_rows, stamp_processing_date, typed_events
from changelake.schema import LAKE_COLUMNS, PROCESSING_DATE
from changelake.sinks.lake import AVAILABLE_NOW, StoreLayout, overwrite_partitions, start_lake_append, start_parquet_append, with_trigger
from changelake.sources.lake import read_lake
from changelake.sources.topic import from_offsets, kafka_topic_stream, starting_offsets_json, topic_file_stream
from changelake.tables import TOPIC_RECORDS, read_table, stream_table, table_path
from changelake.workspace import run_folder

DATASET = "changes"
BATCH_COLUMN = "ingest_batch"
RUN_DATE = "__run_date"


def start_ingest(
    records: DataFrame,
    layout: StoreLayout,
    run_date: dt.date | str | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start streaming topic records into ``layout``'s lake; returns without blocking."""
    return start_lake_append(
        records_to_lake_rows(records, run_date),
        layout.data_path,
        layout.checkpoint_path,
        trigger=trigger,
        query_name=query_name,
    )


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    return query


def _scratch_layout(spark: SparkSession, name: str) -> StoreLayout:
    run = run_folder(spark, name)
    return StoreLayout(f"{run}/data", f"{run}/checkpoints", DATASET)


def run_ingest_job(spark: SparkSession, tables_dir: str, run_date: RunDate = None) -> DataFrame:
    """Stream the whole topic from its earliest record into a fresh lake; read the lake back."""
    layout = _scratch_layout(spark, "ingest")
    records = stream_table(spark, tables_dir, TOPIC_RECORDS)
    run_to_end(start_ingest(records, layout, run_date, trigger=AVAILABLE_NOW))
    return read_lake(spark, layout.data_path)


def date_folder_counts(spark: SparkSession, data_path: str) -> DataFrame:
    """Rows stored under each ``processing_date=`` folder of a lake, from the files' own paths."""
    lake = spark.read.parquet(data_path)
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/(processing_date=[^/]+)/", 1)
    return lake.select(folder.alias("path")).groupBy("path").agg(F.count(F.lit(1)).alias("rows"))


def run_store_destination(
    spark: SparkSession,
    tables_dir: str,
    data_root: str | None = None,
    checkpoint_root: str | None = None,
    dataset: str = DATASET,
    run_date: RunDate = None,
) -> DataFrame:
    """Ingest with data and checkpoint under separate ``<root>/<dataset>`` folders.

    Returns one row per date folder below the data path with the rows stored there.
    """
    if data_root is None or checkpoint_root is None:
        run = run_folder(spark, "store")
        data_root = data_root or f"{run}/warehouse"
        checkpoint_root = checkpoint_root or f"{run}/checkpoints"
    layout = StoreLayout(data_root, checkpoint_root, dataset)
    records = stream_table(spark, tables_dir, TOPIC_RECORDS)
    run_to_end(start_ingest(records, layout, run_date, trigger=AVAILABLE_NOW))
    return date_folder_counts(spark, layout.data_path)


def run_replay_from_offsets(
    spark: SparkSession,
    tables_dir: str,
    start_offsets: dict[int, int] | None = None,
    run_date: RunDate = None,
    lake_path: str | None = None,
) -> DataFrame:
    """Replay the topic from per-partition start offsets into an existing lake.

    A fresh checkpoint starts at the given offsets (unnamed partitions at the
    earliest) and appends to the lake; rows already there stay, so replayed
    events appear again under the replay's processing date.
    """
    if lake_path is None:
        lake_path = materialize_lake(spark, tables_dir)
    records = from_offsets(stream_table(spark, tables_dir, TOPIC_RECORDS), start_offsets)
    checkpoint = f"{run_folder(spark, 'replay')}/checkpoints/{DATASET}"
    run_to_end(start_lake_append(records_to_lake_rows(records, run_date), lake_path, checkpoint, AVAILABLE_NOW))
    return read_lake(spark, lake_path)


def start_kafka_replay(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    start_offsets: dict[int, int],
    partitions: int,
    lake_path: str,
    checkpoint_path: str,
    run_date: RunDate = None,
    trigger: dict | None = AVAILABLE_NOW,
) -> StreamingQuery:
    """Replay a Kafka topic of ``partitions`` partitions from chosen offsets into an existing lake.

    Partitions without an offset start at their earliest record. The checkpoint
    must be new: a known one resumes where its stream ended.
    """
    records = kafka_topic_stream(spark, bootstrap_servers, topic, starting_offsets_json(topic, start_offsets, partitions))
    return start_lake_append(records_to_lake_rows(records, run_date), lake_path, checkpoint_path, trigger)


def materialize_lake(spark: SparkSession, tables_dir: str) -> str:
    """Write the lake table as a date-partitioned folder in scratch space; returns its path."""
    path = f"{run_folder(spark, 'lake')}/{DATASET}"
    read_table(spark, tables_dir, "lake_changes").write.partitionBy(PROCESSING_DATE).parquet(path)
    return path


def dated_lake_rows(records: DataFrame) -> DataFrame:
    """Lake rows of records that carry their processing date in ``RUN_DATE``."""
    events = typed_events(records, keep=[RUN_DATE])
    return stamp_processing_date(events, F.col(RUN_DATE)).select(*LAKE_COLUMNS)


def split_valid_and_quarantined(records: DataFrame, run_date: RunDate = None) -> tuple[DataFrame, DataFrame]:
    """(lake rows of records whose value is a JSON object, quarantine rows of the others with a reason).

    A date that the records carry in ``RUN_DATE`` is their processing date.
    """
    if RUN_DATE not in records.columns:
        records = records.withColumn(RUN_DATE, run_date_column(run_date))
    flagged = with_lenient_problem(records.withColumn("__text", bytes_as_text("value")), "__text", "reason")
    valid = dated_lake_rows(flagged.where(F.col("reason").isNull()))
    quarantined = flagged.where(F.col("reason").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        bytes_as_text("key").alias("key"),
        F.col("__text").alias("value"),
        "reason",
        F.col(RUN_DATE).alias(PROCESSING_DATE),
    )
    return valid, quarantined


def write_batch_idempotent(
    rows: DataFrame, path: str, batch_id: int, partition_by: str | None = PROCESSING_DATE
) -> None:
    """Write one micro-batch under ``[<partition>/]ingest_batch=<id>`` folders, replacing a failed attempt.

    Re-running a batch after a failure replaces exactly that batch's folders,
    so several outputs of one ``foreachBatch`` query stay exactly-once under
    its single checkpoint.
    """
    if not partition_by:
        rows.write.mode("overwrite").parquet(f"{path}/batch-{int(batch_id):012d}")
        return
    (
        rows.withColumn(BATCH_COLUMN, F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by, BATCH_COLUMN)
        .parquet(path)
    )


def start_ingest_with_quarantine(
    records: DataFrame,
    lake_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    run_date: RunDate = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """One query, one checkpoint: valid records to the lake, the rest to quarantine."""

    def write_both(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        valid, quarantined = split_valid_and_quarantined(batch)
        write_batch_idempotent(valid, lake_path, batch_id)
        write_batch_idempotent(quarantined, quarantine_path, batch_id)
        batch.unpersist()

    # The stream's own date is kept with the batch, so a retry after midnight replaces the same folders.
    dated = records.withColumn(RUN_DATE, run_date_column(run_date))
    writer = dated.writeStream.foreachBatch(write_both).option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, trigger).start()


QUARANTINE_COLUMNS = ["topic", "partition", "offset", "key", "value", "reason", PROCESSING_DATE]


def run_ingest_with_quarantine(spark: SparkSession, tables_dir: str, run_date: RunDate = None) -> DataFrame:
    """Ingest valid records into the lake and set the rest aside; returns the quarantine table."""
    run = run_folder(spark, "quarantine")
    records = stream_table(spark, tables_dir, TOPIC_RECORDS)
    query = start_ingest_with_quarantine(
        records, f"{run}/data/{DATASET}", f"{run}/data/quarantine", f"{run}/checkpoints/{DATASET}", run_date,
        trigger=AVAILABLE_NOW,
    )
    run_to_end(query)
    types = dict(records.dtypes) | {"key": "string", "value": "string", "reason": "string", PROCESSING_DATE: "date"}
    schema = ", ".join(f"`{c}` {types[c]}" for c in QUARANTINE_COLUMNS)
    return spark.read.schema(schema).parquet(f"{run}/data/quarantine").select(*QUARANTINE_COLUMNS)


TOPIC_SOURCE_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM topic_records WHERE topic = 'changes'
"""


def run_topic_source(spark: SparkSession, tables_dir: str, topic: str = "changes") -> DataFrame:
    """Read the subscribed topic as a stream from its earliest record; return the envelopes."""
    run = run_folder(spark, "topic_source")
    records = topic_file_stream(spark, table_path(tables_dir, TOPIC_RECORDS), topic=topic)
    query = start_parquet_append(records, f"{run}/data/records", f"{run}/checkpoints/records",
                                 partition_by=None, trigger=AVAILABLE_NOW)
    run_to_end(query)
    return spark.read.parquet(f"{run}/data/records").select(*records.columns)


def run_lake_date_overwrite(spark: SparkSession, tables_dir: str, run_date: RunDate = None) -> DataFrame:
    """Re-ingest the topic as of ``run_date``, replacing only that date's folder of the lake.

    Without an explicit date the lake's latest processing date is rebuilt.
    """
    lake_path = materialize_lake(spark, tables_dir)
    if run_date is None:
        run_date = read_lake(spark, lake_path).agg(F.max(PROCESSING_DATE)).first()[0]
    rows = records_to_lake_rows(read_table(spark, tables_dir, TOPIC_RECORDS), run_date)
    overwrite_partitions(rows, lake_path)
    return read_lake(spark, lake_path)
