"""Who pays attention to which page: trending pages, and what happened on the pages that editors watch.

Everything is computed from one row per page, day and editor, or per page and day.
So a page that everybody edits costs as much as its rows, never the product of its
editors and its changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.operators.ordered import with_running_sum
from changelake.tables import LAKE_CHANGES, read_table
from changelake.workspace import checkpoint_root

#: Days before a date with which its number of editors is compared.
DAYS_BEFORE = 7
TRENDING = 10


def _day(seconds: str) -> Column:
    """Days since 1970-01-01 in UTC."""
    return F.floor(F.col(seconds) / 86400)


def _date(day: str) -> Column:
    return F.date_from_unix_date(F.col(day).cast("int"))


def _attributed(lake: DataFrame) -> DataFrame:
    """Changes whose page, editor and time are known; an unknown bot flag counts as human."""
    return lake.dropna(subset=["title_url", "user", "timestamp"]).withColumn("bot", F.coalesce("bot", F.lit(False)))


def trending_pages(lake: DataFrame, pages: int = TRENDING, days_before: int = DAYS_BEFORE) -> DataFrame:
    """Each day's ``pages`` pages with the sharpest rise in human editors over their daily average of the days before.

    The average gets one editor added, so that a page without any history needs several editors to trend. The
    first ``days_before`` days have too little history and give no rows.
    """
    daily = _attributed(lake).where("NOT bot").groupBy("title_url", _day("timestamp").alias("day")).agg(F.countDistinct("user").alias("editors"))
    recent = Window.partitionBy("title_url").orderBy("day").rangeBetween(-days_before, -1)
    compared = daily.withColumn("editors_before", F.coalesce(F.sum("editors").over(recent), F.lit(0)))
    first_day = daily.select(F.min("day")).scalar()
    scored = compared.where(F.col("day") >= first_day + days_before).withColumn(
        "score", days_before * F.col("editors") / (days_before + F.col("editors_before"))
    )
    best = Window.partitionBy("day").orderBy(F.desc("score"), "title_url")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= pages)
    return ranked.select(_date("day").alias("event_date"), "rank", "title_url", "editors", "editors_before", "score")


TRENDING_PAGES_SQL = """
WITH daily AS (
  SELECT title_url, DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INT) AS event_date, count(DISTINCT "user") AS editors
  FROM lake_changes
  WHERE title_url IS NOT NULL AND "user" IS NOT NULL AND "timestamp" IS NOT NULL AND bot IS DISTINCT FROM true
  GROUP BY ALL),
compared AS (
  SELECT d.event_date, d.title_url, d.editors, CAST(coalesce(sum(p.editors), 0) AS BIGINT) AS editors_before
  FROM daily d LEFT JOIN daily p
    ON p.title_url = d.title_url AND p.event_date >= d.event_date - 7 AND p.event_date < d.event_date
  GROUP BY ALL),
scored AS (
  SELECT *, 7 * editors / (7 + editors_before) AS score FROM compared
  WHERE event_date >= (SELECT min(event_date) FROM daily) + 7)
SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY score DESC, title_url) AS rank,
       title_url, editors, editors_before, score
FROM scored QUALIFY rank <= 10
"""


def run_trending_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's ten pages that suddenly draw many more human editors than in the week before."""
    return trending_pages(read_table(spark, tables_dir, LAKE_CHANGES))


# ---------------------------------------------------------------------------


def _counted_until(points: DataFrame, asked: DataFrame, name: str) -> DataFrame:
    """For each ``asked`` row, the number of ``points`` of its page and day up to its timestamp, that second included."""
    both = points.select("title_url", "day", "timestamp", F.lit(None).cast("string").alias("user"), F.lit(0).alias("asked")).unionByName(
        asked.select("title_url", "day", "timestamp", "user", F.lit(1).alias("asked"))
    )
    hour = F.floor(F.col("timestamp") / 3600)
    counted = with_running_sum(both, ["title_url", "day"], ["timestamp", "asked"], hour, 1 - F.col("asked"), name)
    return counted.where("asked = 1").select("title_url", "day", "user", name)


def watchlist_digest(lake: DataFrame) -> DataFrame:
    """Per editor and day, what others changed on the pages that the editor had worked on before.

    An editor watches a page from their first change there; bots watch nothing. The numbers are those of the
    page's whole day, less the editor's own part and, on the first day, less what came before the watching.
    """
    checkpoint_root(lake.sparkSession)
    changes = (
        _attributed(lake).groupBy("title_url", "user", "timestamp", F.col("meta.id").alias("event_id"))
        .agg(F.min("bot").alias("bot")).withColumn("day", _day("timestamp")).checkpoint()
    )
    watches = changes.where("NOT bot").groupBy("title_url", "user").agg(F.min("timestamp").alias("since"))
    editor_days = changes.groupBy("title_url", "day", "user").agg(F.max("timestamp").alias("latest"), F.count(F.lit(1)).alias("n"))
    totals = editor_days.groupBy("title_url", "day").agg(F.sum("n").alias("changes"), F.count(F.lit(1)).alias("editors"))
    # The watcher may be the last editor of the day; then the one before them counts.
    latest_first = Window.partitionBy("title_url", "day").orderBy(F.desc("latest"), "user")
    last_two = editor_days.withColumn("rank", F.row_number().over(latest_first)).where("rank <= 2").groupBy("title_url", "day").agg(
        F.min_by("user", "rank").alias("last_user"), F.max("latest").alias("last"), F.max(F.when(F.col("rank") == 2, F.col("latest"))).alias("last_other")
    )
    own = changes.join(watches, ["title_url", "user"]).where("timestamp > since").groupBy("title_url", "user", "day").agg(
        F.count(F.lit(1)).alias("own_changes")
    )
    began = watches.select("title_url", "user", F.col("since").alias("timestamp"), _day("since").alias("day"))
    earlier = _counted_until(changes, began, "changes_before").join(
        _counted_until(editor_days.withColumnRenamed("latest", "timestamp"), began, "editors_before"), ["title_url", "day", "user"]
    )
    digest = (
        watches.join(totals.join(last_two, ["title_url", "day"]), "title_url").where(F.col("day") >= _day("since"))
        .join(own, ["title_url", "user", "day"], "left").join(earlier, ["title_url", "user", "day"], "left")
        .na.fill(0, ["own_changes", "changes_before", "editors_before"])
    )
    return digest.select(
        F.col("user").alias("watcher"), _date("day").alias("event_date"), "title_url",
        (F.col("changes") - F.col("changes_before") - F.col("own_changes")).alias("changes"),
        (F.col("editors") - F.col("editors_before") - (F.col("own_changes") > 0).cast("int")).alias("editors"),
        F.when(F.col("last_user") == F.col("user"), F.col("last_other")).otherwise(F.col("last")).alias("last_timestamp"),
    ).where("changes > 0")


WATCHLIST_DIGEST_SQL = """
WITH known AS (
  SELECT * FROM lake_changes WHERE title_url IS NOT NULL AND "user" IS NOT NULL AND "timestamp" IS NOT NULL),
changes AS (SELECT DISTINCT title_url, "user", "timestamp", meta.id AS event_id FROM known),
watches AS (
  SELECT title_url, "user" AS watcher, min("timestamp") AS since FROM known WHERE bot IS DISTINCT FROM true GROUP BY ALL)
SELECT w.watcher, DATE '1970-01-01' + CAST(floor(c."timestamp" / 86400) AS INT) AS event_date, w.title_url,
       count(*) AS changes, count(DISTINCT c."user") AS editors, max(c."timestamp") AS last_timestamp
FROM watches w JOIN changes c ON c.title_url = w.title_url AND c."user" <> w.watcher AND c."timestamp" > w.since
GROUP BY ALL
"""


def run_watchlist_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What others changed, per day, on the pages that each editor had worked on before."""
    return watchlist_digest(read_table(spark, tables_dir, LAKE_CHANGES))
