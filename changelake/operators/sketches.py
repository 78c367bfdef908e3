"""Bounded-memory heavy hitters with the mergeable frequent-items summary of Misra and Gries.

Each task counts its Arrow batches exactly, merges them into a running
summary and cuts the summary back to ``k`` counters by subtracting the
(k+1)-th largest count, so a task never holds more than ``k`` counters plus
one batch. Task summaries (at most ``k`` rows each) are summed per item by
one small aggregation. For every item the summed estimate lies between its
true count minus ``N / (k + 1)`` and its true count, where ``N`` is the number
of items counted.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from changelake.functions.shipping import ship_by_value
from changelake.workspace import checkpoint_root

ship_by_value(__name__)

SUMMARY_SCHEMA = StructType([StructField("item", StringType()), StructField("count", LongType())])


def _cut(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    kth = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - kth
    return reduced[reduced > 0]


def _summarise(k: int):
    """Per task: Misra-Gries counters of the ``item`` column, plus one row (null item) with the task's total."""

    def run(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            total += len(batch)
            counts = batch["item"].value_counts()
            summary = _cut(summary.add(counts, fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"item": summary.index.astype(object), "count": summary.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"item": [None], "count": [total]})], ignore_index=True)

    return run


def frequent_item_counts(df: DataFrame, item: Column, k: int) -> DataFrame:
    """Summed task summaries of non-null ``item``: (item, count) rows, plus a null-item row holding N."""
    items = df.select(item.cast("string").alias("item")).where(F.col("item").isNotNull())
    partial = items.mapInPandas(_summarise(k), SUMMARY_SCHEMA)
    return partial.groupBy("item").agg(F.sum("count").alias("count"))


def heavy_hitters(df: DataFrame, item: Column, min_share: float = 0.01, k: int = 1000) -> DataFrame:
    """Items holding at least ``min_share`` of all non-null values, with estimated counts.

    Reported: every item with at least ``min_share * N``; none below
    ``(min_share - 1 / (k + 1)) * N``; each estimate within ``N / (k + 1)``.
    """
    checkpoint_root(df.sparkSession)
    counts = frequent_item_counts(df, item, k).checkpoint()
    total = counts.where(F.col("item").isNull()).first()
    n = int(total["count"]) if total is not None and total["count"] is not None else 0
    threshold = (min_share - 1.0 / (k + 1)) * n
    return counts.where(F.col("item").isNotNull() & (F.col("count") >= F.lit(threshold)))
