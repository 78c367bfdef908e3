"""Row-level checks and text extraction over the lake, plus edit-interval and link reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions.records import instant_of_epoch
from changelake.functions.text import html_to_text, is_nfc, iso_instant, link_targets, percent_decode
from changelake.operators.ordered import with_previous
from changelake.tables import LAKE_CHANGES, read_table

# A page's changes are ordered within one-hour buckets, so even a page holding a large share of
# all changes on one day is spread over many tasks; bucket boundaries are repaired from a
# per-(page, hour) summary.
BUCKET_SECONDS = 3600


def page_edit_intervals(lake: DataFrame) -> DataFrame:
    """For each distinct (page, event id, time): the previous change's time on that page and the gap.

    A page's changes are cut into hours, so a page holding a large share of
    all changes is still spread over many tasks.
    """
    changes = (
        lake.where(F.col("title_url").isNotNull() & F.col("timestamp").isNotNull())
        .select("title_url", F.col("meta").getField("id").alias("meta_id"), "timestamp")
        .distinct()
    )
    with_prev = with_previous(
        changes,
        keys=["title_url"],
        order=["timestamp", "meta_id"],
        bucket=F.floor(F.col("timestamp") / F.lit(BUCKET_SECONDS)),
    )
    prev_ts = F.col("prev.timestamp")
    return with_prev.select(
        "title_url",
        "meta_id",
        "timestamp",
        prev_ts.alias("prev_timestamp"),
        (F.col("timestamp") - prev_ts).alias("gap_seconds"),
    )


PAGE_EDIT_INTERVALS_SQL = """
SELECT title_url, meta_id, "timestamp", prev AS prev_timestamp, "timestamp" - prev AS gap_seconds
FROM (SELECT *, lag("timestamp") OVER (PARTITION BY title_url ORDER BY "timestamp", meta_id NULLS FIRST) AS prev
      FROM (SELECT DISTINCT title_url, meta.id AS meta_id, "timestamp" FROM lake_changes
            WHERE title_url IS NOT NULL AND "timestamp" IS NOT NULL))
"""


def run_page_edit_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_edit_intervals(read_table(spark, tables_dir, LAKE_CHANGES))


# ---------------------------------------------------------------------------


def comment_link_targets(lake: DataFrame) -> DataFrame:
    """Per (wiki, link target): link occurrences in edit summaries and the rows containing them.

    Each row's links are counted per distinct target inside the row, so the
    shuffle carries one entry per (row, target) with its count.
    """
    rows = lake.where(F.col("wiki").isNotNull() & F.col("comment").isNotNull()).select(
        "wiki", link_targets("comment").alias("targets")
    )
    per_row = rows.select(
        "wiki",
        "targets",
        F.explode(F.array_distinct("targets")).alias("target"),
    ).select("wiki", "target", F.size(F.filter("targets", lambda t: t == F.col("target"))).alias("n"))
    return per_row.groupBy("wiki", "target").agg(
        F.sum("n").cast("bigint").alias("links"), F.count(F.lit(1)).alias("rows")
    )


COMMENT_LINK_TARGETS_SQL = r"""
WITH raw AS (
  SELECT wiki, rid, trim(unnest(regexp_extract_all(comment, '\[\[([^\[\]|]+)(?:\|[^\]]*)?\]\]', 1)), ' ') AS t
  FROM (SELECT wiki, comment, row_number() OVER () AS rid FROM lake_changes
        WHERE wiki IS NOT NULL AND comment IS NOT NULL)),
cleaned AS (
  SELECT wiki, rid, replace(CASE WHEN starts_with(t, ':') THEN substr(t, 2) ELSE t END, '_', ' ') AS target FROM raw)
SELECT wiki, target, count(*) AS links, count(DISTINCT rid) AS rows FROM cleaned WHERE target <> '' GROUP BY 1, 2
"""


def run_comment_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comment_link_targets(read_table(spark, tables_dir, LAKE_CHANGES))


# ---------------------------------------------------------------------------


def parsedcomment_plain_text(lake: DataFrame) -> DataFrame:
    """Each row's HTML edit summary as plain text: tags removed, character references decoded."""
    return lake.select(F.col("meta").getField("id").alias("meta_id"), html_to_text("parsedcomment").alias("plain"))


def run_parsedcomment_plain_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsedcomment_plain_text(read_table(spark, tables_dir, LAKE_CHANGES))


# ---------------------------------------------------------------------------


def uri_title_consistency(lake: DataFrame) -> DataFrame:
    """Whether meta.uri equals title_url, title_url decodes to the title, and the title is NFC."""
    prefix = F.concat(F.col("server_url"), F.lit("/wiki/"))
    rest = F.substring(F.col("title_url"), F.length(prefix) + 1, 1 << 30)
    decoded = percent_decode(F.replace(rest, F.lit("_"), F.lit(" ")))
    inputs_present = F.col("title_url").isNotNull() & F.col("server_url").isNotNull() & F.col("title").isNotNull()
    decodes = F.when(
        inputs_present,
        F.col("title_url").startswith(prefix) & F.coalesce(decoded == F.col("title"), F.lit(False)),
    )
    return lake.select(
        F.col("meta").getField("id").alias("meta_id"),
        (F.col("meta").getField("uri") == F.col("title_url")).alias("uri_matches"),
        decodes.alias("decodes"),
        is_nfc("title").alias("nfc"),
    )


def run_uri_title_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uri_title_consistency(read_table(spark, tables_dir, LAKE_CHANGES))


# ---------------------------------------------------------------------------


def time_field_consistency(lake: DataFrame) -> DataFrame:
    """Whether meta.dt and the epoch-second timestamp name the same whole second."""
    dt_time = iso_instant(F.col("meta").getField("dt"))
    dt_seconds = F.floor(F.unix_micros(dt_time) / F.lit(1_000_000))
    both = dt_time.isNotNull() & F.col("timestamp").isNotNull()
    diff = F.col("timestamp") - dt_seconds
    return lake.select(
        F.col("meta").getField("id").alias("meta_id"),
        dt_time.alias("dt_time"),
        instant_of_epoch("timestamp").alias("ts_time"),
        F.when(~both, F.lit("missing")).when(diff == 0, F.lit("match")).otherwise(F.lit("mismatch")).alias("status"),
        F.when(both, diff).cast("bigint").alias("diff_seconds"),
    )


def run_time_field_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_field_consistency(read_table(spark, tables_dir, LAKE_CHANGES))


# ---------------------------------------------------------------------------

# Summary text the wiki writes for a rollback: "Reverted edits by [[Special:Contributions/NAME|NAME]] ...".
REVERT_PATTERN = r"^Reverted edits by \[\[Special:Contributions/([^|\]]+)"


def revert_report(lake: DataFrame) -> DataFrame:
    """Rollbacks found in edit summaries, each with the reverted editor's last earlier change to the page.

    One row per lake row whose comment starts with a rollback summary and
    whose wiki, title_url and timestamp are set: wiki, title_url, reverting
    user, reverted_user, revert_time, reverted_time = the latest change by
    reverted_user to the same page before the revert (null if none),
    delay_seconds between them. The latest earlier change is a running maximum
    within each (page, editor, day), carried over from earlier days through a
    per-day summary, so one busy page and editor never sit in a single task.
    """
    base = lake.where(F.col("wiki").isNotNull() & F.col("title_url").isNotNull() & F.col("timestamp").isNotNull())
    reverts = base.select(
        "wiki", "title_url", "user", F.regexp_extract("comment", REVERT_PATTERN, 1).alias("reverted_user"),
        "timestamp",
    ).where(F.col("reverted_user") != "")
    edits = base.where(F.col("user").isNotNull()).select("wiki", "title_url", "user", "timestamp")
    keys = ["wiki", "title_url", "editor"]
    timeline = edits.select(
        "wiki", "title_url", F.col("user").alias("editor"), "timestamp", F.lit(None).cast("string").alias("reverter"),
        F.lit(False).alias("is_revert"),
    ).unionByName(
        reverts.select(
            "wiki", "title_url", F.col("reverted_user").alias("editor"), "timestamp",
            F.col("user").alias("reverter"), F.lit(True).alias("is_revert"),
        )
    ).withColumn("day", F.floor(F.col("timestamp") / F.lit(86400)))
    edit_ts = F.when(~F.col("is_revert"), F.col("timestamp"))
    in_day = Window.partitionBy(*keys, "day").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    per_day = timeline.groupBy(*keys, "day").agg(F.max(edit_ts).alias("day_last"))
    earlier_days = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select(*keys, "day", F.max("day_last").over(earlier_days).alias("carried"))
    found = (
        timeline.withColumn("same_day", F.max(edit_ts).over(in_day))
        .where("is_revert")
        .join(carry, [*keys, "day"], "left")
        .withColumn("reverted_ts", F.coalesce("same_day", "carried"))
    )
    return found.select(
        "wiki",
        "title_url",
        F.col("reverter").alias("user"),
        F.col("editor").alias("reverted_user"),
        instant_of_epoch("timestamp").alias("revert_time"),
        instant_of_epoch("reverted_ts").alias("reverted_time"),
        (F.col("timestamp") - F.col("reverted_ts")).alias("delay_seconds"),
    )


REVERT_REPORT_SQL = r"""
WITH base AS (SELECT * FROM lake_changes WHERE wiki IS NOT NULL AND title_url IS NOT NULL AND "timestamp" IS NOT NULL),
reverts AS (
  SELECT wiki, title_url, "user", regexp_extract(comment, '^Reverted edits by \[\[Special:Contributions/([^|\]]+)', 1)
         AS reverted_user, "timestamp" FROM base),
hits AS (SELECT * FROM reverts WHERE reverted_user <> ''),
matched AS (
  SELECT h.wiki, h.title_url, h."user", h.reverted_user, h."timestamp",
         (SELECT max(e."timestamp") FROM base e
          WHERE e.wiki = h.wiki AND e.title_url = h.title_url AND e."user" = h.reverted_user
            AND e."timestamp" < h."timestamp") AS reverted_ts
  FROM hits h)
SELECT wiki, title_url, "user", reverted_user, to_timestamp("timestamp") AS revert_time,
       to_timestamp(reverted_ts) AS reverted_time, "timestamp" - reverted_ts AS delay_seconds
FROM matched
"""


def run_revert_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollbacks in edit summaries with the reverted editor's last earlier change to the page."""
    return revert_report(read_table(spark, tables_dir, LAKE_CHANGES))
