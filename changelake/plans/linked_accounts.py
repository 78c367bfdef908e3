"""Pairs of accounts that keep turning up on the same pages soon after each other, as sock puppets do.

A linked pair meets on two pages, at least. If every editor leaves out the busiest of
their pages, such a pair still meets on another one, since all agree which page is
busier. So the page that everybody edits brings together nobody who has not met
elsewhere. The pages left out are looked up afterwards for the pairs that met, so the
numbers are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.tables import LAKE_CHANGES, read_table
from changelake.workspace import checkpoint_root

LEAST_MET = 2
#: Two editors meet on a page when changes by both lie this close together.
NEAR_SECONDS = 86_400


def _slots(near_seconds: int) -> Column:
    """A change meets others of its own time slot and of the two next to it."""
    slot = F.floor(F.col("timestamp") / near_seconds)
    return F.sequence(slot - 1, slot + 1)


def _meetings(ones: DataFrame, others: DataFrame, keys: list[str], near_seconds: int) -> DataFrame:
    """(user_a, user_b, page, gap): least distance of a change in ``ones`` by a and one in ``others`` by b, if near."""
    one = ones.withColumn("slot", F.explode(_slots(near_seconds))).withColumnRenamed("timestamp", "at")
    other = others.withColumn("slot", F.floor(F.col("timestamp") / near_seconds))
    gap = F.abs(F.col("at") - F.col("timestamp"))
    near = one.join(other, [*keys, "slot"]).where((F.col("user_a") < F.col("user_b")) & (gap <= near_seconds))
    return near.groupBy("user_a", "user_b", "page").agg(F.min(gap).alias("gap"))


def linked_accounts(lake: DataFrame, near_seconds: int = NEAR_SECONDS) -> DataFrame:
    """Pairs of human editors who meet on two pages or more, with the closest meeting and the share of pages it concerns."""
    checkpoint_root(lake.sparkSession)
    human = lake.dropna(subset=["title_url", "user", "timestamp"]).where(~F.coalesce("bot", F.lit(False)))
    changes = human.select(F.col("title_url").alias("page"), "user", "timestamp").distinct().checkpoint()
    visits = changes.select("page", "user").distinct()
    crowds = visits.groupBy("page").agg(F.count(F.lit(1)).alias("editors"))
    editors = (
        visits.join(crowds, "page").groupBy("user").agg(F.count(F.lit(1)).alias("pages"), F.max(F.struct("editors", "page")).alias("busiest"))
        .where(F.col("pages") >= LEAST_MET).select("user", "pages", F.col("busiest.page").alias("busiest")).checkpoint()
    )
    quiet = changes.join(editors, "user").where("page != busiest").select("page", "user", "timestamp")
    by_a, by_b = (lambda df: df.withColumnRenamed("user", "user_a")), (lambda df: df.withColumnRenamed("user", "user_b"))
    met = _meetings(by_a(quiet), by_b(quiet), ["page"], near_seconds).checkpoint()

    pairs = met.select("user_a", "user_b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(editors.select(*[F.col(c).alias(f"{c}_{side}") for c in editors.columns]), f"user_{side}")
    left_out = pairs.select("user_a", "user_b", F.explode(F.array_distinct(F.array("busiest_a", "busiest_b"))).alias("page"))
    there = left_out.join(by_a(changes), ["page", "user_a"])
    also_met = _meetings(there, by_b(changes), ["page", "user_b"], near_seconds)
    return (
        met.unionByName(also_met).groupBy("user_a", "user_b")
        .agg(F.count(F.lit(1)).alias("pages_met"), F.min("gap").alias("min_gap_seconds"))
        .where(F.col("pages_met") >= LEAST_MET)
        .join(pairs.select("user_a", "user_b", F.least("pages_a", "pages_b").alias("pages")), ["user_a", "user_b"])
        .select("user_a", "user_b", "pages_met", "min_gap_seconds", (F.col("pages_met") / F.col("pages")).alias("overlap"))
    )


LINKED_ACCOUNTS_SQL = """
WITH changes AS (
  SELECT DISTINCT title_url, "user", "timestamp" FROM lake_changes
  WHERE title_url IS NOT NULL AND "user" IS NOT NULL AND "timestamp" IS NOT NULL AND bot IS DISTINCT FROM true),
editors AS (SELECT "user", count(DISTINCT title_url) AS pages FROM changes GROUP BY ALL),
met AS (
  SELECT a."user" AS user_a, b."user" AS user_b, a.title_url, min(abs(a."timestamp" - b."timestamp")) AS gap
  FROM changes a JOIN changes b
    ON a.title_url = b.title_url AND a."user" < b."user" AND abs(a."timestamp" - b."timestamp") <= 86400
  GROUP BY ALL)
SELECT user_a, user_b, count(*) AS pages_met, min(gap) AS min_gap_seconds, count(*) / least(x.pages, y.pages) AS overlap
FROM met JOIN editors x ON x."user" = user_a JOIN editors y ON y."user" = user_b
GROUP BY user_a, user_b, x.pages, y.pages HAVING count(*) >= 2
"""


def run_linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of accounts that meet on several pages within a day."""
    return linked_accounts(read_table(spark, tables_dir, LAKE_CHANGES))
