"""Boilerplate lines, found as recurring templates of a fixed-depth parse tree.

As in log parsing, a line's leaf is given by its number of words and its first
``DEPTH`` words, with words that hold a digit read as variable. Within a leaf,
a word stays part of the template if enough lines have it at its place; other
words are variable fields. Lines of the same leaf and the same template belong
together. A template must keep most of its words, or it says nothing.

A template is dropped when it recurs across documents that have little else in
common. So a text speaks for a template only if most of its other lines are its
own, that is, found in fewer than ``min_documents`` different texts. Its family
mark is the least leaf hash of these other lines, taken from rare leaves if it
has any, so that neither the judged line nor other boilerplate makes unrelated
texts look related; small groups of near copies share a mark. A template recurs
if it occurs in at least ``min_documents`` families, however many copies hold it
too. Lines of a few words recur by chance, the more so the larger the corpus is, so
they need a share of all families as well, which falls with each further word. Copies of a document keep the lines that only they share; removing them is
the near-duplicate stage's work.

Everything is built from DataFrame functions. Lines are reduced to hashes and
equal lines are counted before anything is shuffled by template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.tables import read, stored

DEPTH = 3
VARIABLE = "<*>"
#: Share of a template's words that must be fixed.
FIXED_SHARE = 0.6
#: Share of all families that a template of one word needs, and how it changes with each further word.
ONE_WORD_SHARE = 0.02
WORD_FACTOR = 0.2


def line_words(text: Column) -> Column:
    """The words of every line of a text; words with a digit are variable."""
    # A match starts at a word's start only, and keeps what it has read, so long words cost one pass.
    masked = F.regexp_replace(text, r"(?<![^ \t\n\x0B\f\r])[^ \t\n\x0B\f\r0-9]*+[0-9][^ \t\n\x0B\f\r]*+", VARIABLE)
    return F.transform(F.split(masked, "\n"), lambda line: F.filter(F.split(line, r"[ \t\x0B\f\r]+"), lambda w: w != ""))


def _leaf(words: Column) -> Column:
    return F.xxhash64(F.size(words), F.slice(words, 1, DEPTH))


def line_hashes(docs: DataFrame, text: str) -> DataFrame:
    """(doc_id, text_hash, lines) of each text: leaf and hash of its lines in order, null for blank ones."""
    hashed = F.transform("words", lambda w: F.when(F.size(w) > 0, F.struct(_leaf(w).alias("leaf"), F.xxhash64(w).alias("line_hash"))))
    return (
        docs.where(F.col(text).isNotNull())
        .select("doc_id", F.xxhash64(text).alias("text_hash"), line_words(F.col(text)).alias("words"))
        .select("doc_id", "text_hash", hashed.alias("lines"))
    )


def line_families(hashes: DataFrame, min_documents: int) -> DataFrame:
    """Distinct (leaf, line_hash, family) of lines in frequent leaves, from texts whose other lines are mostly their own."""
    lines = hashes.select("text_hash", F.explode("lines").alias("at")).where("at is not null").select("text_hash", "at.*")
    lines = stored(lines.distinct(), "text-lines")
    counted = lines.groupBy("leaf", "line_hash").agg(F.count(F.lit(1)).alias("texts"))
    shared = counted.where(F.col("texts") >= min_documents).select("leaf", "line_hash", F.lit(True).alias("shared"))
    frequent = counted.groupBy("leaf").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= min_documents)
    marked = lines.join(frequent.select("leaf", F.lit(True).alias("frequent")), "leaf", "left").join(shared, ["leaf", "line_hash"], "left")
    texts = marked.fillna(False, ["frequent", "shared"]).groupBy("text_hash").agg(
        F.count_if("shared").alias("n_shared"), F.count_if(~F.col("shared")).alias("n_own"),
        F.array_sort(F.collect_set(F.when(~F.col("shared"), F.struct("frequent", "leaf")))).alias("marks"),
        F.collect_list(F.when(F.col("frequent"), F.struct("leaf", "line_hash", "shared"))).alias("lines"),
    ).select("n_shared", "n_own", F.slice("marks", 1, 2)["leaf"].alias("marks"), F.explode("lines").alias("at"))
    own_others = F.col("n_own") - (~F.col("at.shared")).cast("int")
    shared_others = F.col("n_shared") - F.col("at.shared").cast("int")
    family = F.get(F.array_remove("marks", F.col("at.leaf")), F.lit(0))
    found = texts.where(own_others > shared_others).select("at.leaf", "at.line_hash", family.alias("family"))
    return stored(found.where("family is not null").distinct(), "line-families")


def recurring_lines(docs: DataFrame, hashes: DataFrame, min_documents: int, text: str = "text") -> DataFrame:
    """(leaf, line_hash) of all lines, as masked words, whose template recurs across documents."""
    seen = line_families(hashes, min_documents)
    # Only leaves in enough families can hold a recurring template; this step moves hashes alone.
    leaves = seen.select("leaf", "family").distinct().groupBy("leaf").agg(F.count(F.lit(1)).alias("families"))
    leaves = stored(leaves.where(F.col("families") >= min_documents).select("leaf"), "leaves")
    lines = docs.where(F.col(text).isNotNull()).select(F.explode(F.array_distinct(line_words(F.col(text)))).alias("words"))
    lines = lines.where(F.size("words") > 0).select(_leaf(F.col("words")).alias("leaf"), "words")
    equal = stored(lines.join(leaves, "leaf", "left_semi").distinct(), "equal-lines").withColumn("line_hash", F.xxhash64("words"))
    families = seen.groupBy("leaf", "line_hash").agg(F.count(F.lit(1)).alias("families"))
    distinct = equal.join(families, ["leaf", "line_hash"], "left").fillna(0, ["families"])
    fields = distinct.select("leaf", "line_hash", "families", F.posexplode("words").alias("place", "word"))
    fixed = fields.groupBy("leaf", "place", "word").agg(F.sum("families").alias("n")).where(F.col("n") >= min_documents)
    # Most lines of a large leaf have few variable fields, so these are listed and not the fixed ones.
    variable = fields.join(fixed, ["leaf", "place", "word"], "left_anti").groupBy("leaf", "line_hash").agg(
        F.collect_set("place").alias("variable")
    )
    template = F.when(F.col("variable").isNull(), F.col("words")).otherwise(
        F.transform("words", lambda w, i: F.when(F.array_contains("variable", i), VARIABLE).otherwise(w))
    )
    templates = distinct.join(variable, ["leaf", "line_hash"], "left").select("leaf", "line_hash", template.alias("words")).where(
        F.size(F.filter("words", lambda w: w != VARIABLE)) >= FIXED_SHARE * F.size("words")
    ).select("leaf", "line_hash", F.xxhash64("words").alias("template"), F.size("words").alias("n_words"))
    by_chance = seen.select("family").distinct().count() * ONE_WORD_SHARE * F.pow(F.lit(WORD_FACTOR), F.col("n_words") - 1)
    spread = (
        seen.join(templates, ["leaf", "line_hash"]).select("leaf", "template", "n_words", "family").distinct()
        .groupBy("leaf", "template", "n_words").agg(F.count(F.lit(1)).alias("families"))
        .where(F.col("families") >= F.greatest(F.lit(min_documents), by_chance))
    )
    return templates.join(spread, ["leaf", "template"], "left_semi").select("leaf", "line_hash")


def drop_recurring_lines(docs: DataFrame, min_documents: int = 20, text: str = "text") -> DataFrame:
    """``docs`` without boilerplate lines, plus ``__dropped``: how many lines each text lost.

    Rows are matched by ``doc_id`` and text, so repeated and null ids do no
    harm. Null texts stay null, blank lines stay where they are.
    """
    hashes = stored(line_hashes(docs, text), "line-hashes")
    drop = stored(recurring_lines(docs, hashes, min_documents, text), "recurring-lines")
    seen = hashes.select("doc_id", "text_hash", F.posexplode("lines").alias("place", "at"))
    found = (
        seen.select("doc_id", "text_hash", "place", "at.leaf", "at.line_hash").join(drop, ["leaf", "line_hash"], "left_semi")
        .groupBy(F.col("doc_id").alias("__doc_id"), F.col("text_hash").alias("__text_hash")).agg(F.collect_set("place").alias("__found"))
    )
    joined = docs.join(found, docs["doc_id"].eqNullSafe(F.col("__doc_id")) & (F.xxhash64(docs[text]) == F.col("__text_hash")), "left")
    kept = F.filter(F.split(docs[text], "\n"), lambda line, i: ~F.array_contains("__found", i))
    changed = F.when(F.col("__found").isNotNull(), F.array_join(kept, "\n")).otherwise(docs[text])
    lost = F.when(F.col("__found").isNotNull(), F.size("__found")).otherwise(0)
    return joined.select(*[changed.alias(c) if c == text else docs[c] for c in docs.columns], lost.alias("__dropped"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    cleaned = drop_recurring_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "text", F.col("__dropped").alias("n_dropped_lines"))
