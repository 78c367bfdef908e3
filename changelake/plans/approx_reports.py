"""Approximate reports: cheap distinct counts and heavy-hitter pages in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.records import utc_date_of_epoch
from changelake.operators.sketches import heavy_hitters
from changelake.tables import LAKE_CHANGES, read_table

# Relative standard deviation of the HyperLogLog++ estimate: a 5% error is five deviations.
DISTINCT_RSD = 0.01


def approx_distinct_editors(lake: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per (wiki, event day): exact changes and a HyperLogLog++ estimate of distinct editors.

    The sketch is merged across tasks, so no task holds the set of editors.
    """
    return (
        lake.where(F.col("wiki").isNotNull() & F.col("timestamp").isNotNull() & F.col("user").isNotNull())
        .groupBy("wiki", utc_date_of_epoch("timestamp").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("changes"), F.approx_count_distinct("user", rsd).alias("est_editors"))
    )


def run_approx_distinct_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_editors(read_table(spark, tables_dir, LAKE_CHANGES))


def heavy_hitter_pages(lake: DataFrame, min_share: float = 0.01, counters: int = 1000) -> DataFrame:
    """Pages with at least ``min_share`` of all changes, with estimated change counts."""
    return heavy_hitters(lake, F.col("title_url"), min_share, counters).select(
        F.col("item").alias("title_url"), F.col("count").alias("est_changes")
    )


def run_heavy_hitter_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_pages(read_table(spark, tables_dir, LAKE_CHANGES))
