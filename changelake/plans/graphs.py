"""Graph jobs over the lake: editor-page communities and link ranks of pages.

Both are iterative DataFrame jobs: each round is a join of the edge table
with the current labels or ranks and a grouped aggregation, so every round is
distributed and a hot node is pre-aggregated in each task. The state of each
round is checkpointed to the session's checkpoint folder, which keeps the
lineage short and lets a lost executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.text import link_targets
from changelake.tables import LAKE_CHANGES, read_table
from changelake.workspace import checkpoint_root

MAX_ROUNDS = 200


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(smallest, "a").where(F.col("b") > F.col("a")).select(
        F.col("b").alias("a"), F.col("m").alias("b")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (edges point larger -> smaller)."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    joined = edges.join(smallest, "a")
    return (
        joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
        .unionByName(smallest.select("a", F.col("m").alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def connected_roots(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """For an undirected edge list (a, b), each non-root node ``a`` with its component's smallest node ``b``.

    Alternates large-star and small-star steps until the edge set stops
    changing, or fails after ``max_rounds``; every step is a grouped minimum and a join, so a hub node is
    reduced per task, and each round is checkpointed.
    """
    checkpoint_root(edges.sparkSession)  # a local session may still need a folder
    current = (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
        .checkpoint()
    )
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        unchanged = nxt.exceptAll(current).limit(1).count() == 0 and current.exceptAll(nxt).limit(1).count() == 0
        current = nxt
        if unchanged:
            return current
    raise RuntimeError(f"components are unfinished after {max_rounds} rounds")


def editor_page_components(lake: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Connected components of the bipartite editor-page graph, named by their smallest page URL.

    Pages are ordered before editors, so each component's smallest node, its
    root, is its smallest page URL.
    """
    links = (
        lake.where(F.col("user").isNotNull() & F.col("title_url").isNotNull())
        .select(F.concat(F.lit("1"), "user").alias("a"), F.concat(F.lit("0"), "title_url").alias("b"))
        .distinct()
    )
    roots = connected_roots(links, max_rounds)
    nodes = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).distinct()
    labelled = nodes.join(roots.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("root")
    )
    sizes = labelled.groupBy("root").agg(
        F.count_if(F.col("node").startswith("1")).alias("component_users"),
        F.count_if(F.col("node").startswith("0")).alias("component_pages"),
    )
    return (
        labelled.where(F.col("node").startswith("1"))
        .join(sizes, "root")
        .select(
            F.substring("node", 2, 1 << 30).alias("user"),
            F.substring("root", 2, 1 << 30).alias("component"),
            "component_users",
            "component_pages",
        )
    )


def run_editor_page_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return editor_page_components(read_table(spark, tables_dir, LAKE_CHANGES))


# ---------------------------------------------------------------------------

DAMPING = 0.85
# Stop when the ranks move by less than this in total (L1); each round shrinks the error by about DAMPING.
TOLERANCE = 1e-9


def link_graph(lake: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the page link graph from edit-summary links, self-links dropped."""
    rows = lake.where(F.col("wiki").isNotNull())
    sources = rows.where(F.col("title").isNotNull()).select("wiki", "title")
    links = (
        rows.where(F.col("title").isNotNull() & F.col("comment").isNotNull())
        .select("wiki", F.col("title").alias("src"), F.explode(link_targets("comment")).alias("dst"))
    )
    targets = rows.where(F.col("comment").isNotNull()).select(
        "wiki", F.explode(link_targets("comment")).alias("title")
    )
    nodes = sources.unionByName(targets).distinct()
    edges = links.where(F.col("src") != F.col("dst")).distinct()
    return nodes, edges


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Stationary distribution of the damped random walk (dangling nodes jump uniformly)."""
    checkpoint_root(nodes.sparkSession)
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_degree = edges.groupBy("wiki", "src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = edges.join(out_degree, ["wiki", "src"]).select(
        "wiki", "src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")
    ).checkpoint()
    has_out = out_degree.select("wiki", F.col("src").alias("title"), F.lit(True).alias("has_out"))
    ranks = (
        nodes.join(has_out, ["wiki", "title"], "left")
        .select("wiki", "title", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank"))
        .checkpoint()
    )
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        flow = (
            weighted.join(ranks.select("wiki", F.col("title").alias("src"), "rank"), ["wiki", "src"])
            .groupBy("wiki", F.col("dst").alias("title"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = (
            ranks.join(flow, ["wiki", "title"], "left")
            .select(
                "wiki", "title", "has_out",
                (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                F.col("rank").alias("old"),
            )
        )
        # Each round's ranks feed both sides of the next join, so the plan would double
        # every round; checkpointing cuts it back to a scan of the saved ranks.
        new = new.checkpoint()
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        ranks = new.drop("old")
        dangling = stats["dangling"] or 0.0
        if (stats["delta"] or 0.0) < tolerance:
            return ranks.select("wiki", "title", "rank")
    raise RuntimeError(f"ranks are unfinished after {max_rounds} rounds")


def comment_link_rank(lake: DataFrame) -> DataFrame:
    nodes, edges = link_graph(lake)
    return page_rank(nodes, edges)


def run_comment_link_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of pages in the graph of links that edit summaries make from the changed page."""
    return comment_link_rank(read_table(spark, tables_dir, LAKE_CHANGES))
