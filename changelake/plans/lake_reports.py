"""Analytical reports over the lake table.

Every report is a declarative aggregation: Spark plans a partial (map-side)
aggregate, one shuffle on the grouping keys and a final aggregate, so a hot
page or site is pre-reduced in each task before it is shuffled. Top-k reports
rank with ``row_number`` over the aggregated rows and filter ``rank <= k``,
which Spark turns into a group limit applied before the window's shuffle.

Each ``*_SQL`` constant states the same report in DuckDB SQL over the tables
registered as views; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions.records import instant_of_epoch, utc_date_of_epoch, utc_hour_of_epoch
from changelake.functions.text import IPV4_PATTERN, IPV6_PATTERN, is_ip_address
from changelake.tables import LAKE_CHANGES, SITES, read_table

# DuckDB: UTC date and hour of epoch seconds.
_D_DATE = "(DATE '1970-01-01' + CAST(floor({0} / 86400) AS INTEGER))"
_D_HOUR = "to_timestamp(floor({0} / 3600) * 3600)"


def _bot_count(name: str = "bot_changes") -> F.Column:
    return F.count_if(F.col("bot")).alias(name)


# ---------------------------------------------------------------------------


def changes_by_wiki_type(lake: DataFrame) -> DataFrame:
    """Changes and bot changes per (wiki, type) as stored; nulls are their own groups."""
    return lake.groupBy("wiki", "type").agg(F.count(F.lit(1)).alias("changes"), _bot_count())


CHANGES_BY_WIKI_TYPE_SQL = """
SELECT wiki, type, count(*) AS changes, count(*) FILTER (WHERE bot) AS bot_changes
FROM lake_changes GROUP BY wiki, type
"""


def run_changes_by_wiki_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes_by_wiki_type(read_table(spark, tables_dir, LAKE_CHANGES))


# ---------------------------------------------------------------------------


def hourly_changes_per_wiki(lake: DataFrame) -> DataFrame:
    """Per (wiki, UTC hour of event time): changes, bot changes, distinct pages and editors."""
    return (
        lake.where(F.col("wiki").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("wiki", utc_hour_of_epoch("timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("changes"),
            _bot_count(),
            F.countDistinct("title_url").alias("pages"),
            F.countDistinct("user").alias("editors"),
        )
    )


HOURLY_CHANGES_PER_WIKI_SQL = f"""
SELECT wiki, {_D_HOUR.format('"timestamp"')} AS hour, count(*) AS changes,
       count(*) FILTER (WHERE bot) AS bot_changes,
       count(DISTINCT title_url) AS pages, count(DISTINCT "user") AS editors
FROM lake_changes WHERE wiki IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2
"""


def run_hourly_changes_per_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_changes_per_wiki(read_table(spark, tables_dir, LAKE_CHANGES))


# ---------------------------------------------------------------------------


def bot_share_by_wiki_day(lake: DataFrame) -> DataFrame:
    """Per (wiki, event day): bot, human and unknown changes and the bot share of known ones."""
    counts = (
        lake.where(F.col("wiki").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("wiki", utc_date_of_epoch("timestamp").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_if(F.col("bot")).alias("bot_changes"),
            F.count_if(~F.col("bot")).alias("human_changes"),
            F.count_if(F.col("bot").isNull()).alias("unknown_changes"),
        )
    )
    known = F.col("bot_changes") + F.col("human_changes")
    return counts.withColumn("bot_share", F.when(known > 0, F.col("bot_changes") / known))


BOT_SHARE_BY_WIKI_DAY_SQL = f"""
SELECT *, CASE WHEN bot_changes + human_changes > 0
          THEN bot_changes / (bot_changes + human_changes) END AS bot_share
FROM (
  SELECT wiki, {_D_DATE.format('"timestamp"')} AS event_date, count(*) AS changes,
         count(*) FILTER (WHERE bot) AS bot_changes,
         count(*) FILTER (WHERE NOT bot) AS human_changes,
         count(*) FILTER (WHERE bot IS NULL) AS unknown_changes
  FROM lake_changes WHERE wiki IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2)
"""


def run_bot_share_by_wiki_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bot_share_by_wiki_day(read_table(spark, tables_dir, LAKE_CHANGES))


# ---------------------------------------------------------------------------


def namespace_breakdown(lake: DataFrame) -> DataFrame:
    """Per (wiki, namespace, type): changes, distinct pages, distinct editors."""
    return lake.groupBy("wiki", "namespace", "type").agg(
        F.count(F.lit(1)).alias("changes"),
        F.countDistinct("title_url").alias("pages"),
        F.countDistinct("user").alias("editors"),
    )


NAMESPACE_BREAKDOWN_SQL = """
SELECT wiki, namespace, type, count(*) AS changes, count(DISTINCT title_url) AS pages,
       count(DISTINCT "user") AS editors
FROM lake_changes GROUP BY wiki, namespace, type
"""


def run_namespace_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return namespace_breakdown(read_table(spark, tables_dir, LAKE_CHANGES))


# ---------------------------------------------------------------------------


def top_pages_per_wiki_day(lake: DataFrame, k: int = 10) -> DataFrame:
    """For each (wiki, event day), the k most-changed pages; ties by title_url."""
    counts = (
        lake.where(F.col("wiki").isNotNull() & F.col("timestamp").isNotNull() & F.col("title_url").isNotNull())
        .groupBy("wiki", utc_date_of_epoch("timestamp").alias("event_date"), "title_url")
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    w = Window.partitionBy("wiki", "event_date").orderBy(F.col("changes").desc(), F.col("title_url").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("wiki", "event_date", "rank", "title_url", "changes")
    )


TOP_PAGES_PER_WIKI_DAY_SQL = f"""
SELECT wiki, event_date, rank, title_url, changes FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY wiki, event_date
                 ORDER BY changes DESC, title_url) AS INTEGER) AS rank
  FROM (SELECT wiki, {_D_DATE.format('"timestamp"')} AS event_date, title_url, count(*) AS changes
        FROM lake_changes
        WHERE wiki IS NOT NULL AND "timestamp" IS NOT NULL AND title_url IS NOT NULL
        GROUP BY 1, 2, 3))
WHERE rank <= 10
"""


def run_top_pages_per_wiki_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_pages_per_wiki_day(read_table(spark, tables_dir, LAKE_CHANGES))


# ---------------------------------------------------------------------------


def top_editors_per_wiki(lake: DataFrame, k: int = 10) -> DataFrame:
    """For each wiki, the k editors with the most changes; ties by user."""
    per_user = (
        lake.where(F.col("wiki").isNotNull() & F.col("user").isNotNull())
        .groupBy("wiki", "user")
        .agg(F.count(F.lit(1)).alias("changes"), _bot_count(), F.countDistinct("title_url").alias("pages"))
    )
    w = Window.partitionBy("wiki").orderBy(F.col("changes").desc(), F.col("user").asc())
    return (
        per_user.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("wiki", "rank", "user", "changes", "bot_changes", "pages")
    )


TOP_EDITORS_PER_WIKI_SQL = """
SELECT wiki, rank, "user", changes, bot_changes, pages FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY wiki ORDER BY changes DESC, "user") AS INTEGER) AS rank
  FROM (SELECT wiki, "user", count(*) AS changes, count(*) FILTER (WHERE bot) AS bot_changes,
               count(DISTINCT title_url) AS pages
        FROM lake_changes WHERE wiki IS NOT NULL AND "user" IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""


def run_top_editors_per_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_editors_per_wiki(read_table(spark, tables_dir, LAKE_CHANGES))


# ---------------------------------------------------------------------------


def distinct_editors_per_wiki_day(lake: DataFrame) -> DataFrame:
    """Exact distinct editors per (wiki, event day), with bot accounts and IP editors apart.

    The table is first reduced to one row per (wiki, day, user), so each
    distinct count is a plain count after a single shuffle.
    """
    per_user = (
        lake.where(F.col("wiki").isNotNull() & F.col("timestamp").isNotNull() & F.col("user").isNotNull())
        .groupBy("wiki", utc_date_of_epoch("timestamp").alias("event_date"), "user")
        .agg(F.bool_or(F.coalesce(F.col("bot"), F.lit(False))).alias("any_bot"))
    )
    return per_user.groupBy("wiki", "event_date").agg(
        F.count(F.lit(1)).alias("editors"),
        F.count_if("any_bot").alias("bot_editors"),
        F.count_if(is_ip_address("user")).alias("anonymous"),
    )


DISTINCT_EDITORS_PER_WIKI_DAY_SQL = f"""
SELECT wiki, event_date, count(*) AS editors, count(*) FILTER (WHERE any_bot) AS bot_editors,
       count(*) FILTER (WHERE regexp_full_match("user", '{IPV4_PATTERN}')
                           OR regexp_full_match("user", '{IPV6_PATTERN}')) AS anonymous
FROM (SELECT wiki, {_D_DATE.format('"timestamp"')} AS event_date, "user", coalesce(bool_or(bot), false) AS any_bot
      FROM lake_changes WHERE wiki IS NOT NULL AND "timestamp" IS NOT NULL AND "user" IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""


def run_distinct_editors_per_wiki_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_editors_per_wiki_day(read_table(spark, tables_dir, LAKE_CHANGES))


# ---------------------------------------------------------------------------


def new_editors_per_wiki_day(lake: DataFrame) -> DataFrame:
    """Editors whose first change on a site falls on each UTC day, and the bots among them."""
    first = (
        lake.where(F.col("wiki").isNotNull() & F.col("timestamp").isNotNull() & F.col("user").isNotNull())
        .groupBy("wiki", "user")
        .agg(F.min("timestamp").alias("first_ts"), F.bool_or(F.coalesce(F.col("bot"), F.lit(False))).alias("any_bot"))
    )
    return first.groupBy("wiki", utc_date_of_epoch("first_ts").alias("first_date")).agg(
        F.count(F.lit(1)).alias("new_editors"), F.count_if("any_bot").alias("new_bot_editors")
    )


NEW_EDITORS_PER_WIKI_DAY_SQL = f"""
SELECT wiki, {_D_DATE.format('first_ts')} AS first_date, count(*) AS new_editors,
       count(*) FILTER (WHERE any_bot) AS new_bot_editors
FROM (SELECT wiki, "user", min("timestamp") AS first_ts, coalesce(bool_or(bot), false) AS any_bot
      FROM lake_changes
      WHERE wiki IS NOT NULL AND "timestamp" IS NOT NULL AND "user" IS NOT NULL GROUP BY 1, 2)
GROUP BY 1, 2
"""


def run_new_editors_per_wiki_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_editors_per_wiki_day(read_table(spark, tables_dir, LAKE_CHANGES))


# ---------------------------------------------------------------------------


def changes_by_site_family(lake: DataFrame, sites: DataFrame) -> DataFrame:
    """Changes per (family, lang) of the matched site; unmatched rows form the null group.

    The lake is first reduced per wiki, so the join with the site list sees
    one row per wiki value.
    """
    per_wiki = lake.groupBy("wiki").agg(F.count(F.lit(1)).alias("changes"), _bot_count())
    joined = per_wiki.join(sites.select("wiki", "family", "lang"), on="wiki", how="left")
    return joined.groupBy("family", "lang").agg(
        F.sum("changes").alias("changes"),
        F.sum("bot_changes").alias("bot_changes"),
        F.countDistinct("wiki").alias("wikis"),
    )


CHANGES_BY_SITE_FAMILY_SQL = """
SELECT s.family, s.lang, count(*) AS changes, count(*) FILTER (WHERE l.bot) AS bot_changes,
       count(DISTINCT l.wiki) AS wikis
FROM lake_changes l LEFT JOIN sites s ON l.wiki = s.wiki
GROUP BY s.family, s.lang
"""


def run_changes_by_site_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes_by_site_family(read_table(spark, tables_dir, LAKE_CHANGES), read_table(spark, tables_dir, SITES))


# ---------------------------------------------------------------------------


def unknown_site_changes(lake: DataFrame, sites: DataFrame) -> DataFrame:
    """Wiki values that are null, missing from the site list, or of a closed site."""
    per_wiki = lake.groupBy("wiki").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    joined = per_wiki.join(sites.select("wiki", "closed"), on="wiki", how="left")
    reason = (
        F.when(F.col("wiki").isNull(), F.lit("null"))
        .when(F.col("closed").isNull(), F.lit("unknown"))
        .when(F.col("closed"), F.lit("closed"))
    )
    return joined.select(
        "wiki",
        reason.alias("reason"),
        "rows",
        instant_of_epoch("first_ts").alias("first_time"),
        instant_of_epoch("last_ts").alias("last_time"),
    ).where(F.col("reason").isNotNull())


UNKNOWN_SITE_CHANGES_SQL = """
SELECT l.wiki, CASE WHEN l.wiki IS NULL THEN 'null' WHEN s.wiki IS NULL THEN 'unknown' ELSE 'closed' END AS reason,
       count(*) AS rows, to_timestamp(min(l."timestamp")) AS first_time, to_timestamp(max(l."timestamp")) AS last_time
FROM lake_changes l LEFT JOIN sites s ON l.wiki = s.wiki
WHERE l.wiki IS NULL OR s.wiki IS NULL OR s.closed
GROUP BY 1, 2
"""


def run_unknown_site_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_site_changes(read_table(spark, tables_dir, LAKE_CHANGES), read_table(spark, tables_dir, SITES))


# ---------------------------------------------------------------------------


def late_arrival_report(lake: DataFrame) -> DataFrame:
    """Rows per (event date, processing date) with the lag in days."""
    return (
        lake.groupBy(utc_date_of_epoch("timestamp").alias("event_date"), "processing_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "event_date",
            "processing_date",
            F.datediff("processing_date", "event_date").alias("lag_days"),
            "rows",
        )
    )


LATE_ARRIVAL_REPORT_SQL = f"""
SELECT event_date, processing_date, CAST(processing_date - event_date AS INTEGER) AS lag_days, count(*) AS rows
FROM (SELECT {_D_DATE.format('"timestamp"')} AS event_date, processing_date FROM lake_changes)
GROUP BY 1, 2
"""


def run_late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrival_report(read_table(spark, tables_dir, LAKE_CHANGES))


# ---------------------------------------------------------------------------


def schema_version_counts(lake: DataFrame) -> DataFrame:
    """Rows per (schema id, event day), with the first and last meta.dt text seen."""
    dt = F.col("meta").getField("dt")
    return lake.groupBy(
        F.col("schema_uri").alias("schema_id"), utc_date_of_epoch("timestamp").alias("event_date")
    ).agg(F.count(F.lit(1)).alias("rows"), F.min(dt).alias("first_dt"), F.max(dt).alias("last_dt"))


SCHEMA_VERSION_COUNTS_SQL = f"""
SELECT schema_uri AS schema_id, {_D_DATE.format('"timestamp"')} AS event_date, count(*) AS rows,
       min(meta.dt) AS first_dt, max(meta.dt) AS last_dt
FROM lake_changes GROUP BY 1, 2
"""


def run_schema_version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_version_counts(read_table(spark, tables_dir, LAKE_CHANGES))


# ---------------------------------------------------------------------------


def multi_dim_rollup(lake: DataFrame) -> DataFrame:
    """Changes over all 8 groupings of (wiki, type, bot), with an 'all' flag per dimension."""
    return lake.cube("wiki", "type", "bot").agg(
        F.grouping("wiki").cast("boolean").alias("wiki_all"),
        F.grouping("type").cast("boolean").alias("type_all"),
        F.grouping("bot").cast("boolean").alias("bot_all"),
        F.count(F.lit(1)).alias("changes"),
    ).select("wiki", "type", "bot", "wiki_all", "type_all", "bot_all", "changes")


MULTI_DIM_ROLLUP_SQL = """
SELECT wiki, type, bot, grouping(wiki) = 1 AS wiki_all, grouping(type) = 1 AS type_all,
       grouping(bot) = 1 AS bot_all, count(*) AS changes
FROM lake_changes GROUP BY CUBE (wiki, type, bot)
"""


def run_multi_dim_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multi_dim_rollup(read_table(spark, tables_dir, LAKE_CHANGES))


# ---------------------------------------------------------------------------


def site_field_consistency(lake: DataFrame, sites: DataFrame) -> DataFrame:
    """Each distinct (wiki, server_name, server_url, meta.domain) checked against the site list."""
    combos = lake.groupBy(
        "wiki", "server_name", "server_url", F.col("meta").getField("domain").alias("meta_domain")
    ).agg(F.count(F.lit(1)).alias("rows"))
    site = sites.select(
        "wiki",
        F.col("domain").alias("site_domain"),
        F.col("server_url").alias("site_server_url"),
        F.col("closed").alias("site_closed"),
        F.lit(True).alias("site_known"),
    )
    joined = combos.join(site, on="wiki", how="left")
    known = F.coalesce(F.col("site_known"), F.lit(False))
    agrees = (
        F.col("server_name").eqNullSafe(F.col("meta_domain"))
        & F.col("server_name").eqNullSafe(F.col("site_domain"))
        & F.col("server_url").eqNullSafe(F.col("site_server_url"))
    )
    return joined.select(
        "wiki",
        "server_name",
        "server_url",
        "meta_domain",
        "rows",
        known.alias("known"),
        F.when(known, agrees).alias("agrees"),
        F.when(known, F.col("site_closed")).alias("closed"),
    )


SITE_FIELD_CONSISTENCY_SQL = """
SELECT c.wiki, c.server_name, c.server_url, c.meta_domain, c.rows, s.wiki IS NOT NULL AS known,
       CASE WHEN s.wiki IS NOT NULL THEN
         (c.server_name IS NOT DISTINCT FROM c.meta_domain) AND (c.server_name IS NOT DISTINCT FROM s.domain)
         AND (c.server_url IS NOT DISTINCT FROM s.server_url) END AS agrees,
       s.closed AS closed
FROM (SELECT wiki, server_name, server_url, meta.domain AS meta_domain, count(*) AS rows
      FROM lake_changes GROUP BY 1, 2, 3, 4) c
LEFT JOIN sites s ON c.wiki = s.wiki
"""


def run_site_field_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site_field_consistency(read_table(spark, tables_dir, LAKE_CHANGES), read_table(spark, tables_dir, SITES))


# ---------------------------------------------------------------------------

WEEK_DAYS = 7


def editor_retention(lake: DataFrame) -> DataFrame:
    """Weekly cohorts of new editors per site and how many are active again N weeks later.

    Weeks are 7-day blocks of UTC days counted from 1970-01-01 (a Thursday).
    One row per (wiki, cohort week, weeks since) where some cohort member was
    active: cohort_editors = editors whose first change on the site falls in
    the cohort week; active_editors = those of them with a change in the week
    ``weeks_since`` later (0 = the cohort week itself, so it equals the cohort).
    """
    week = F.floor(F.col("timestamp") / F.lit(86400 * WEEK_DAYS)).cast("bigint")
    active = (
        lake.where(F.col("wiki").isNotNull() & F.col("timestamp").isNotNull() & F.col("user").isNotNull())
        .select("wiki", "user", week.alias("week"))
        .distinct()
    )
    first = active.groupBy("wiki", "user").agg(F.min("week").alias("cohort"))
    sizes = first.groupBy("wiki", "cohort").agg(F.count(F.lit(1)).alias("cohort_editors"))
    returns = (
        active.join(first, ["wiki", "user"])
        .groupBy("wiki", "cohort", (F.col("week") - F.col("cohort")).alias("weeks_since"))
        .agg(F.count(F.lit(1)).alias("active_editors"))
    )
    return returns.join(sizes, ["wiki", "cohort"]).select(
        "wiki",
        F.date_from_unix_date((F.col("cohort") * WEEK_DAYS).cast("int")).alias("cohort_start"),
        F.col("weeks_since").cast("int").alias("weeks_since"),
        "cohort_editors",
        "active_editors",
        (F.col("active_editors") / F.col("cohort_editors")).alias("retention"),
    )


EDITOR_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT wiki, "user", CAST(floor("timestamp" / (86400 * 7)) AS BIGINT) AS week
  FROM lake_changes WHERE wiki IS NOT NULL AND "timestamp" IS NOT NULL AND "user" IS NOT NULL),
first AS (SELECT wiki, "user", min(week) AS cohort FROM active GROUP BY 1, 2),
sizes AS (SELECT wiki, cohort, count(*) AS cohort_editors FROM first GROUP BY 1, 2)
SELECT a.wiki, DATE '1970-01-01' + CAST(f.cohort * 7 AS INTEGER) AS cohort_start,
       CAST(a.week - f.cohort AS INTEGER) AS weeks_since, s.cohort_editors, count(*) AS active_editors,
       count(*) / s.cohort_editors AS retention
FROM active a JOIN first f USING (wiki, "user") JOIN sizes s ON s.wiki = a.wiki AND s.cohort = f.cohort
GROUP BY a.wiki, f.cohort, a.week - f.cohort, s.cohort_editors
"""


def run_editor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly new-editor cohorts per site and their activity in later weeks."""
    return editor_retention(read_table(spark, tables_dir, LAKE_CHANGES))
