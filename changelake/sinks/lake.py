"""Writers of the date-partitioned lake.

The lake is Parquet under ``<data root>/<dataset>/processing_date=YYYY-MM-DD/``
with its streaming checkpoint under a separate ``<checkpoint root>/<dataset>``.
Roots are Hadoop URIs of any scheme (``file:``, ``s3a:``, ``abfss:``, ...);
object-store credentials come from the session configuration
(``spark.hadoop.fs.*``), never from code or data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changelake.schema import PROCESSING_DATE

AVAILABLE_NOW = {"availableNow": True}


@dataclass(frozen=True)
class StoreLayout:
    """Where one dataset keeps its data and its checkpoint."""

    data_root: str
    checkpoint_root: str
    dataset: str

    @property
    def data_path(self) -> str:
        return f"{self.data_root.rstrip('/')}/{self.dataset}"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.checkpoint_root.rstrip('/')}/{self.dataset}"


def with_trigger(writer, trigger: dict | None):
    """Apply a trigger given as keyword arguments of ``DataStreamWriter.trigger``."""
    return writer.trigger(**trigger) if trigger else writer


def start_parquet_append(
    rows: DataFrame,
    path: str,
    checkpoint_path: str,
    partition_by: str | list[str] | None = PROCESSING_DATE,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch as new Parquet files, committed in the folder's metadata log.

    The checkpoint and the output folder form one unit: restarting on the
    same pair neither loses nor repeats a batch.
    """
    writer = rows.writeStream.format("parquet").outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer = writer.option("path", path).option("checkpointLocation", checkpoint_path)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()


def start_lake_append(
    rows: DataFrame, path: str, checkpoint_path: str, trigger: dict | None = None, query_name: str | None = None
) -> StreamingQuery:
    """Append each micro-batch to the lake as one folder below its processing date.

    All rows of a batch carry one date. The folder is named after the stream
    and the batch, so a retry replaces what a failed attempt left, and a stream
    with a new checkpoint adds rows. Unlike the Parquet sink's, such a lake has no
    file log, so other jobs may add, rewrite and remove date folders between runs.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        day = batch.select(PROCESSING_DATE).first()
        if day is None:
            return
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        folder = f"{path}/{PROCESSING_DATE}={day[0]}/batch-{stream}-{batch_id}"
        batch.drop(PROCESSING_DATE).write.mode("overwrite").parquet(folder)

    writer = rows.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_path)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()


def write_partitioned(rows: DataFrame, path: str, partition_by: str = PROCESSING_DATE, mode: str = "overwrite") -> None:
    """Batch write one folder per value of ``partition_by``; the value lives only in the folder name."""
    rows.write.mode(mode).partitionBy(partition_by).parquet(path)


def overwrite_partitions(rows: DataFrame, path: str, partition_by: str = PROCESSING_DATE) -> None:
    """Replace only the date folders that ``rows`` holds; other folders keep their files."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )
