"""Reverts in the revision history of pages: what they undid, edit wars, and which revisions are likely to be undone.

A revert restores an earlier text of its page, so it has the hash of an earlier
revision with others between the two. Revisions are numbered within their page
first; each revert then is an interval of positions.

Questions about intervals ("how many editors", "which editors") never pair a
revert with every revision it undid. An interval of any length is covered by a
few aligned blocks, about two for each doubling of its length, and revisions are
looked up per block. So one long revert, or thousands of them on one busy page,
cost little more than short ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.text import is_ip_address
from changelake.operators.ordered import with_previous, with_running_sum
from changelake.tables import PAGE_REVISIONS, read_table
from changelake.workspace import checkpoint_root

PAGE = ["wiki", "page_id"]
#: Positions or counts of one bucket of the ordered lookups: 4,096.
BUCKET_BITS = 12


def _bucket(column: str) -> Column:
    return F.shiftright(column, BUCKET_BITS)


def _on_long_page() -> Column:
    """Whether the positions of the revision's page fill more than one bucket."""
    return _bucket("page_revisions") > 0


def in_page_order(revisions: DataFrame) -> DataFrame:
    """Add ``position``, a revision's number within its page by time, from 1, and ``page_revisions``, the last such number."""
    checkpoint_root(revisions.sparkSession)
    hour = F.date_trunc("hour", "timestamp")
    return with_running_sum(
        revisions, PAGE, ["timestamp", "rev_id"], hour, F.lit(1), "position", total="page_revisions"
    ).checkpoint()


def revert_intervals(placed: DataFrame) -> DataFrame:
    """The reverts among ``placed`` revisions, with ``first`` and ``last``: the positions of what they undid.

    The restored revision is the latest earlier one with the same text. Emptying a
    page is no revert, nor is repeating the text just before.
    """
    same_text = with_previous(
        placed.where("sha1 IS NOT NULL"), [*PAGE, "sha1"], ["position", "rev_id"], _bucket("position"), "restored", _on_long_page()
    )
    return (
        same_text.where((F.coalesce("length", F.lit(1)) != 0) & (F.col("position") - F.col("restored.position") > 1))
        .withColumn("restored_rev_id", F.col("restored.rev_id"))
        .withColumn("first", F.col("restored.position") + 1)
        .withColumn("last", F.col("position") - 1)
        .drop("restored")
    )


def covering_blocks(first: str, last: str) -> Column:
    """Aligned blocks (level, block) that make up the positions first..last; a block has 2 ** level positions."""
    return F.expr(f"""
        flatten(transform(sequence(0, cast(log2({last} - {first} + 1) as int) + 1), level ->
            transform(filter(array(
                struct(shiftright({first} + shiftleft(1L, level) - 1, level) AS start, 1 AS side),
                struct(shiftright({last} + 1, level) AS start, 0 AS side)),
              edge -> edge.start % 2 = 1
                AND shiftright({first} + shiftleft(1L, level) - 1, level) < shiftright({last} + 1, level)),
            edge -> struct(level AS level, edge.start - 1 + edge.side AS block))))
    """)


def _by_block(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn("__at", F.explode(covering_blocks("first", "last"))).select("*", "__at.level", "__at.block").drop("__at")


def _in_wanted_blocks(placed: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each revision once for every one of ``blocks`` that holds it."""
    wanted = blocks.select(*PAGE, "level", "block").distinct()
    highest = wanted.groupBy(*PAGE).agg(F.max("level").alias("__highest"))
    levels = placed.join(highest, PAGE).withColumn("level", F.explode(F.sequence(F.lit(0), F.col("__highest")))).drop("__highest")
    return levels.withColumn("block", F.expr("shiftright(position, level)")).join(wanted, [*PAGE, "level", "block"], "left_semi")


def distinct_users_undone(placed: DataFrame, reverts: DataFrame) -> DataFrame:
    """(rev_id, undone_users): how many different users made the revisions that each revert undid.

    A user counts where they first appear in the interval: at the revision whose
    previous one by that user lies before it. So it is enough to count, per
    block, revisions whose user's previous one is early enough.
    """
    named = placed.where("user IS NOT NULL").select(*PAGE, "user", "position", "page_revisions")
    seen = with_previous(named, [*PAGE, "user"], ["position"], _bucket("position"), "seen", _on_long_page()).withColumn(
        "since", F.coalesce("seen.position", F.lit(0))
    )
    asked = _by_block(reverts.select("rev_id", *PAGE, "first", "last"))
    points = _in_wanted_blocks(seen, asked).select(*PAGE, "level", "block", "since", F.lit(None).cast("long").alias("rev_id"))
    questions = asked.select(*PAGE, "level", "block", (F.col("first") - 1).alias("since"), "rev_id")
    counted = with_running_sum(
        points.unionByName(questions), [*PAGE, "level", "block"], ["since", "rev_id"], _bucket("since"), F.col("rev_id").isNull(), "users"
    )
    return counted.where("rev_id IS NOT NULL").groupBy("rev_id").agg(F.sum("users").alias("undone_users"))


def find_reverts(revisions: DataFrame) -> DataFrame:
    """One row per revert: what it restored, how much it undid and whose work that was."""
    placed = in_page_order(revisions.select("rev_id", *PAGE, "timestamp", "user", "length", "sha1"))
    reverts = revert_intervals(placed).select(
        "rev_id", *PAGE, "user", "timestamp", "restored_rev_id", "first", "last"
    ).checkpoint()
    # The first and the last undone revision of each revert, looked up together.
    ends = reverts.select("rev_id", *PAGE, F.explode(F.array("first", "last")).alias("position"))
    undone = (
        placed.select(*PAGE, "position", "user", "timestamp")
        .join(ends, [*PAGE, "position"])
        .groupBy("rev_id")
        .agg(F.max_by("user", "position").alias("reverted_user"), F.min("timestamp").alias("first_undone_at"))
    )
    return (
        reverts.join(distinct_users_undone(placed, reverts), "rev_id", "left")
        .join(undone, "rev_id")
        .select(
            "rev_id", *PAGE, "user", F.col("timestamp").alias("reverted_at"), "restored_rev_id",
            (F.col("last") - F.col("first") + 1).alias("undone"),
            F.coalesce("undone_users", F.lit(0)).alias("undone_users"),
            "reverted_user", "first_undone_at",
        )
    )


REVERT_DETECTION_SQL = """
WITH placed AS (
  SELECT *, row_number() OVER (PARTITION BY wiki, page_id ORDER BY "timestamp", rev_id) AS position FROM page_revisions),
same_text AS (
  SELECT *, lag(position) OVER w AS restored, lag(rev_id) OVER w AS restored_rev_id FROM placed WHERE sha1 IS NOT NULL
  WINDOW w AS (PARTITION BY wiki, page_id, sha1 ORDER BY position))
SELECT r.rev_id, r.wiki, r.page_id, r."user", r."timestamp" AS reverted_at, r.restored_rev_id, count(*) AS undone,
       count(DISTINCT u."user") AS undone_users, max(u."user") FILTER (u.position = r.position - 1) AS reverted_user,
       min(u."timestamp") AS first_undone_at
FROM same_text r JOIN placed u
  ON u.wiki = r.wiki AND u.page_id = r.page_id AND u.position > r.restored AND u.position < r.position
WHERE r.length IS DISTINCT FROM 0
GROUP BY ALL
"""


def run_revert_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reverts in the pages' revision history."""
    return find_reverts(read_table(spark, tables_dir, PAGE_REVISIONS))


# ---------------------------------------------------------------------------


def find_edit_wars(revisions: DataFrame) -> DataFrame:
    """Pairs of editors who have each undone the other's work on a page, with the number of reverts each way.

    Both sides of such a pair have made reverts on the page, so only the
    revisions of those editors are looked up.
    """
    placed = in_page_order(revisions)
    reverts = revert_intervals(placed).where("user IS NOT NULL").select("rev_id", *PAGE, "user", "timestamp", "first", "last").checkpoint()
    fighters = placed.join(reverts.select(*PAGE, "user").distinct(), [*PAGE, "user"], "left_semi")
    asked = _by_block(reverts)
    undone = _in_wanted_blocks(fighters.select(*PAGE, "user", "position"), asked).select(
        *PAGE, "level", "block", F.col("user").alias("undone_user")
    ).distinct()
    struck = (
        asked.join(undone, [*PAGE, "level", "block"])
        .where("user != undone_user")
        .groupBy("rev_id", *PAGE, "user", "undone_user")
        .agg(F.first("timestamp").alias("at"))
    )
    a_first = F.col("user") < F.col("undone_user")
    return (
        struck.groupBy(*PAGE, F.least("user", "undone_user").alias("user_a"), F.greatest("user", "undone_user").alias("user_b"))
        .agg(
            F.count_if(a_first).alias("a_undid_b"),
            F.count_if(~a_first).alias("b_undid_a"),
            F.min("at").alias("first_revert"),
            F.max("at").alias("last_revert"),
        )
        .where("a_undid_b > 0 AND b_undid_a > 0")
    )


EDIT_WARS_SQL = """
WITH placed AS (
  SELECT *, row_number() OVER (PARTITION BY wiki, page_id ORDER BY "timestamp", rev_id) AS position FROM page_revisions),
same_text AS (
  SELECT *, lag(position) OVER (PARTITION BY wiki, page_id, sha1 ORDER BY position) AS restored
  FROM placed WHERE sha1 IS NOT NULL),
struck AS (
  SELECT DISTINCT r.rev_id, r.wiki, r.page_id, r."user" AS x, u."user" AS y, r."timestamp" AS reverted_at
  FROM same_text r JOIN placed u
    ON u.wiki = r.wiki AND u.page_id = r.page_id AND u.position > r.restored AND u.position < r.position
  WHERE r.length IS DISTINCT FROM 0 AND r."user" <> u."user")
SELECT wiki, page_id, least(x, y) AS user_a, greatest(x, y) AS user_b, count(*) FILTER (x < y) AS a_undid_b,
       count(*) FILTER (x > y) AS b_undid_a, min(reverted_at) AS first_revert,
       max(reverted_at) AS last_revert
FROM struck GROUP BY ALL HAVING a_undid_b > 0 AND b_undid_a > 0
"""


def run_edit_wars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of editors who have undone each other's work on the same page."""
    return find_edit_wars(read_table(spark, tables_dir, PAGE_REVISIONS))


# ---------------------------------------------------------------------------


def with_undone(revisions: DataFrame) -> DataFrame:
    """Add ``undone``: whether some revert among ``revisions`` undid the revision."""
    placed = in_page_order(revisions)
    reverts = revert_intervals(placed)
    starts = reverts.select(*PAGE, F.col("first").alias("position"), F.lit(1).alias("step"))
    ends = reverts.select(*PAGE, (F.col("last") + 1).alias("position"), F.lit(-1).alias("step"))
    steps = starts.unionByName(ends).groupBy(*PAGE, "position").agg(F.sum("step").alias("step"))
    stepped = placed.join(steps, [*PAGE, "position"], "left")
    step = F.coalesce("step", F.lit(0))
    covered = with_running_sum(stepped, PAGE, ["position"], _bucket("position"), step, "__reverts")
    return covered.withColumn("undone", F.col("__reverts") > 0).select(*revisions.columns, "undone")


SPLIT_TIME = dt.datetime(2026, 1, 22, tzinfo=dt.timezone.utc)
#: Upper ends of the classes of a revision's size relative to the page's earlier size.
SIZE_RATIOS = [0.1, 0.5, 0.9, 0.99, 1.0, 1.003, 1.01, 1.1, 2.0]
ABRUPT_SECONDS = 3600.0


def risk_features(revisions: DataFrame) -> DataFrame:
    """Revisions with numbers that were known when each was saved: ``features`` and the columns of ``revisions``.

    The page's earlier state is that of the latest second before the revision's
    own, so neither later revisions nor others of the same second count.
    """
    seconds = revisions.groupBy(*PAGE, "timestamp").agg(F.max_by("length", "rev_id").alias("size"))
    known = with_previous(seconds, PAGE, ["timestamp", "size"], F.date_trunc("hour", "timestamp"), "before")
    joined = revisions.join(known.select(*PAGE, "timestamp", "before"), [*PAGE, "timestamp"])
    ratio = F.col("length") / F.greatest(F.col("before.size"), F.lit(1))
    bounds = [None, *SIZE_RATIOS, None]
    classes = [
        (F.lit(True) if low is None else ratio > low) & (F.lit(True) if high is None else ratio <= high)
        for low, high in zip(bounds, bounds[1:])
    ]
    waited = F.unix_micros("timestamp") / 1e6 - F.unix_micros("before.timestamp") / 1e6
    anonymous = is_ip_address("user")
    flags = {
        "anonymous": anonymous,
        "hidden": F.col("user").isNull(),
        "emptied": F.col("length") == 0,
        "first": F.col("before").isNull(),
        "soon": waited < ABRUPT_SECONDS,
        **{f"size_{k}": c for k, c in enumerate(classes)},
        **{f"anonymous_size_{k}": anonymous & c for k, c in enumerate(classes)},
    }
    columns = {f"__{name}": F.coalesce(flag.cast("double"), F.lit(0.0)) for name, flag in flags.items()}
    assembled = VectorAssembler(inputCols=list(columns), outputCol="features").transform(joined.withColumns(columns))
    return assembled.select(*revisions.columns, "features")


def revert_risk(revisions: DataFrame, split_time: dt.datetime = SPLIT_TIME) -> DataFrame:
    """Score each revision from ``split_time`` on by how likely it is to be undone, having learnt from those before.

    Training sees earlier revisions and the reverts made among them, nothing else.
    Without an earlier revision of each kind there is nothing to learn, and every score is 0.5.
    """
    split = F.lit(split_time)
    past = with_undone(revisions.where(F.col("timestamp") < split))
    label = F.col("undone").cast("double")
    training = risk_features(past).select("features", label.alias("label"))
    new = risk_features(revisions).where(F.col("timestamp") >= split)
    if training.select("label").distinct().count() < 2:
        return new.select("rev_id", F.lit(0.5).alias("revert_risk"))
    model = Pipeline(stages=[LogisticRegression(maxIter=50, regParam=0.001)]).fit(training)
    return model.transform(new).select("rev_id", vector_to_array("probability")[1].alias("revert_risk"))


def run_revert_risk_model(spark: SparkSession, tables_dir: str, split_time: dt.datetime = SPLIT_TIME) -> DataFrame:
    """Risk of being undone for every revision since ``split_time``."""
    return revert_risk(read_table(spark, tables_dir, PAGE_REVISIONS), split_time)
