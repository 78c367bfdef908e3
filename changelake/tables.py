"""Access to a folder of named Parquet tables (``<folder>/<name>.parquet``).

Batch reads use Spark's Parquet scan, so column pruning and filter pushdown
reach the files. Stream reads use the file stream source over exactly the
table's files; a brace glob keeps a single-file table readable as a stream
(Spark rejects a plain file path as a stream's base path).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changelake.schema import CAPTURE_FRAME_SCHEMA, LAKE_SCHEMA, PAGE_REVISION_SCHEMA, SITES_SCHEMA, TOPIC_RECORD_SCHEMA

TOPIC_RECORDS = "topic_records"
CAPTURE_FRAMES = "capture_frames"
LAKE_CHANGES = "lake_changes"
SITES = "sites"
PAGE_REVISIONS = "page_revisions"

TABLE_SCHEMAS = {
    TOPIC_RECORDS: TOPIC_RECORD_SCHEMA,
    CAPTURE_FRAMES: CAPTURE_FRAME_SCHEMA,
    LAKE_CHANGES: LAKE_SCHEMA,
    SITES: SITES_SCHEMA,
    PAGE_REVISIONS: PAGE_REVISION_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table, with its declared column order."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


def stream_glob(path: str) -> str:
    """A glob naming exactly ``path`` (file or folder) for the file stream source."""
    parent, _, leaf = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{leaf}}}"


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files landing at ``path`` (a single file, or a folder read recursively)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream one table of the folder with its declared schema."""
    return stream_files(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])
