"""A table kept current by a stream: an update log whose readers see the latest rows of each key.

Each micro-batch writes its changed rows into a folder of its own and touches no
other, so a stop at any moment loses nothing, and a batch that is tried again
replaces only what the failed attempt left. Until a batch is complete, readers see
the former rows of some of its keys; they never see a key without a row.

The log grows by what changes, not by the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changelake.sinks.lake import with_trigger

BATCH = "update_batch"


def start_update_log(updates: DataFrame, path: str, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the rows that each batch of an update-mode stream changes; all rows of a changed key must be among them."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    writer = updates.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, trigger).start()


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The rows that the last batch with a key wrote for it; ``keys`` must be non-null."""
    log = spark.read.parquet(path)
    latest = log.groupBy(*keys).agg(F.max(BATCH).alias(BATCH))
    return log.join(latest, [*keys, BATCH], "left_semi").drop(BATCH)
