"""Pages that share most of their human editors.

Two related pages have two editors in common, at least. If every page leaves out its
busiest editor, such pages still meet at another one. That drops most of the
postings of the busiest editors, and pages with a single editor altogether. The
editors left out are looked up afterwards for the pairs that met, so the numbers of
shared editors are exact.

An editor with very many pages is compared in blocks of pages, each pair of blocks
in a task of its own.

Pairs far outnumber pages, so they hold numbers in place of URLs and names. Pages
are numbered in the order of their URLs, and get them back once they are ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.tables import LAKE_CHANGES, read_table
from changelake.workspace import checkpoint_root

LEAST_SHARED = 2
SUGGESTIONS = 10
#: Pages of one editor that are compared in one piece.
BLOCK_PAGES = 1_000
#: Pairs of pages that one task compares, on average. Postings are so small that tasks of a given size would make too many.
TASK_PAIRS = 200_000


def page_editors(lake: DataFrame) -> DataFrame:
    """(page, editor) pairs: distinct human editors of each page URL."""
    human = lake.where(F.col("title_url").isNotNull() & F.col("user").isNotNull() & ~F.coalesce("bot", F.lit(False)))
    return human.select(F.col("title_url").alias("page"), F.col("user").alias("editor")).distinct()


def meeting_pages(postings: DataFrame, block_pages: int) -> DataFrame:
    """(a, b, busiest_a, busiest_b, met): pages a < b with the number of editors under which both are posted."""
    posted = postings.groupBy("editor").agg(F.count(F.lit(1)).alias("pages")).checkpoint()
    tasks = math.ceil((posted.agg(F.sum(F.col("pages").cast("double") ** 2)).first()[0] or 1) / 2 / TASK_PAIRS)
    blocks = posted.select("editor", F.ceil(F.col("pages") / block_pages).cast("int").alias("blocks"))
    placed = postings.join(blocks, "editor").withColumn("block", F.pmod(F.xxhash64("page"), "blocks").cast("int"))
    cell = ["editor", "row", "column"]
    cells = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "editor", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"), "block", "page", "busiest"
    ).repartition(tasks, *cell)
    one, two = (
        cells.select(*cell, F.col("page").alias(p), F.col("busiest").alias(f"busiest_{p}"), F.col("block").alias(f"block_{p}"))
        for p in ("a", "b")
    )
    # A cell off the diagonal compares pages of its two blocks, not pages within one.
    pairs = one.join(two, cell).where("a < b AND (row = column OR block_a != block_b)")
    return pairs.groupBy("a", "b", "busiest_a", "busiest_b").agg(F.count(F.lit(1)).alias("met"))


def related_pages(lake: DataFrame, suggestions: int = SUGGESTIONS, block_pages: int = BLOCK_PAGES) -> DataFrame:
    """For each page the ``suggestions`` most similar ones: shared editors over all editors of the two."""
    checkpoint_root(lake.sparkSession)
    # Numbers depend on how rows are spread over tasks; checkpoints keep them as they are.
    named = page_editors(lake).checkpoint()
    activity = (
        named.groupBy("editor").agg(F.count(F.lit(1)).alias("pages"))
        .withColumn("number", F.monotonically_increasing_id())
        .checkpoint()
    )
    edited = named.join(activity, "editor").select(F.col("page").alias("url"), "pages", F.col("number").alias("editor")).checkpoint()
    pages = (
        edited.groupBy("url").agg(F.count(F.lit(1)).alias("editors"), F.max(F.struct("pages", "editor")).alias("busiest"))
        .where(F.col("editors") >= LEAST_SHARED)
        .select("url", "editors", F.col("busiest.editor").alias("busiest"))
        .orderBy("url")
        .withColumn("page", F.monotonically_increasing_id())
        .checkpoint()
    )
    editors = edited.join(pages, "url").select("page", "editor", "busiest").checkpoint()
    pairs = meeting_pages(editors.where("editor != busiest"), block_pages)
    # An editor left out at one page, or at both, may still be shared.
    for side, other in (("a", "b"), ("b", "a")):
        shared = editors.select(F.col("page").alias(other), F.col("editor").alias(f"busiest_{side}"), F.lit(1).alias(f"also_{side}"))
        pairs = pairs.join(shared, [other, f"busiest_{side}"], "left")
    also_b = F.when(F.col("busiest_a") != F.col("busiest_b"), F.col("also_b"))
    pairs = pairs.withColumn("shared", F.col("met") + F.coalesce("also_a", F.lit(0)) + F.coalesce(also_b, F.lit(0))).where(
        F.col("shared") >= LEAST_SHARED
    )
    for side in ("a", "b"):
        pairs = pairs.join(pages.select(F.col("page").alias(side), F.col("editors").alias(f"editors_{side}")), side)
    both_ways = pairs.withColumn("similarity", F.col("shared") / (F.col("editors_a") + F.col("editors_b") - F.col("shared"))).select(
        F.explode(F.array(F.struct(F.col("a").alias("page"), F.col("b").alias("related")),
                          F.struct(F.col("b").alias("page"), F.col("a").alias("related")))).alias("pair"), "shared", "similarity",
    ).select("pair.*", "shared", "similarity")
    best = Window.partitionBy("page").orderBy(F.desc("similarity"), "related")
    ranked = both_ways.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= suggestions)
    for number, url in (("page", "title_url"), ("related", "related_url")):
        ranked = ranked.join(pages.select(F.col("page").alias(number), F.col("url").alias(url)), number)
    return ranked.select("title_url", "rank", "related_url", "shared", "similarity")


RELATED_PAGES_SQL = """
WITH editors AS (
  SELECT DISTINCT title_url, "user" FROM lake_changes
  WHERE title_url IS NOT NULL AND "user" IS NOT NULL AND bot IS DISTINCT FROM true),
sizes AS (SELECT title_url, count(*) AS n FROM editors GROUP BY title_url),
pairs AS (
  SELECT a.title_url, b.title_url AS related_url, count(*) AS shared
  FROM editors a JOIN editors b ON a."user" = b."user" AND a.title_url <> b.title_url
  GROUP BY ALL HAVING shared >= 2),
rated AS (
  SELECT p.*, shared / (x.n + y.n - shared) AS similarity
  FROM pairs p JOIN sizes x ON x.title_url = p.title_url JOIN sizes y ON y.title_url = p.related_url)
SELECT title_url, row_number() OVER (PARTITION BY title_url ORDER BY similarity DESC, related_url) AS rank,
       related_url, shared, similarity
FROM rated QUALIFY rank <= 10
"""


def run_related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten pages that share most of each page's human editors."""
    return related_pages(read_table(spark, tables_dir, LAKE_CHANGES))
