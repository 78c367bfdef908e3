"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

Whether a shingle is kept depends on its own hash alone. So the fingerprint of
two texts together is the union of theirs, and the share of one fingerprint found
in another estimates how much of the one text the other contains, however unequal
their lengths are. Shingles are five lower-cased words; shorter texts are one
shingle.

A text none of whose hashes is low enough keeps its least one, so that only texts
without words have an empty fingerprint. A null text counts as empty.

All steps are built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.llm.tables import read

SHINGLE_WORDS = 5
#: One in so many hashes is kept.
KEPT_ONE_IN = 4
#: Documents that are put in order by one task, about.
RUN_ROWS = 500
MOST_RUNS = 100_000
#: Id ranges with equal numbers of documents; each is cut into runs of equal width.
ID_RANGES = 64


def with_sketch(docs: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the sorted distinct hashes of the text's shingles that are low enough."""
    limit = F.lit(-(2**63) + 2**64 // KEPT_ONE_IN)
    trimmed = F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r"))
    words = F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))

    def hash_at(i: Column) -> Column:
        # Words past the end are null, which the hash skips.
        return F.xxhash64(*[F.get("__words", i + k) for k in range(SHINGLE_WORDS)])

    starts = F.sequence(F.lit(0), F.greatest(F.size("__words") - SHINGLE_WORDS, F.lit(0)))
    hashes = F.when(F.size("__words") > 0, F.transform(starts, hash_at)).otherwise(F.array().cast("array<bigint>"))
    low = F.filter("__hashes", lambda h: h < limit)
    kept = F.when((F.size("__low") > 0) | (F.size("__hashes") == 0), F.sort_array(F.array_distinct("__low"))).otherwise(
        F.array(F.array_min("__hashes"))
    )
    return (
        docs.withColumn("__words", words)
        .withColumn("__hashes", hashes)
        .withColumn("__low", low)
        .withColumn(out, kept)
        .drop("__words", "__hashes", "__low")
    )


def as_text(sketch: str) -> Column:
    """A sketch as text: 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def containment(a: str, b: str) -> Column:
    """The share of the smaller sketch that the other one holds: 1 for equal sketches, 0 if only one is empty."""
    shared = F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b))
    return F.when(F.col(a) == F.col(b), 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0).otherwise(shared)


def _run_of(docs: DataFrame, doc_id: str) -> Column:
    """A run number that never falls as ids rise, with about ``RUN_ROWS`` documents a run however ids are spread."""
    bounds = docs.select(doc_id).approxQuantile(doc_id, [k / ID_RANGES for k in range(ID_RANGES + 1)], 0.001)
    if not bounds:
        return F.lit(0)
    runs = max(1, min(MOST_RUNS, docs.count() // RUN_ROWS) // ID_RANGES)
    id_range = sum(((F.col(doc_id) >= b).cast("int") for b in bounds[1:-1]), F.lit(0))
    low, high = (F.get(F.lit(side), id_range) for side in (bounds[:-1], bounds[1:]))
    within = F.when(high > low, F.floor((F.col(doc_id) - low) / (high - low) * runs)).otherwise(0)
    return F.coalesce(id_range * runs + F.greatest(F.lit(0), F.least(within, F.lit(runs - 1))), F.lit(0)).cast("long")


def with_next(docs: DataFrame, columns: list[str], doc_id: str = "doc_id", tie: str = "text") -> DataFrame:
    """Add ``next``: a struct of ``columns`` of the document with the next larger id; after the last comes the first.

    Rows with one id follow each other by the hash of ``tie``; null ids come first.
    Documents are ordered in runs, and the first one of each run is also sent to
    the run before it, so every document moves once and none passes through one task.
    """
    placed = docs.withColumn("__run", _run_of(docs, doc_id))
    firsts = placed.groupBy("__run").agg(F.min(F.struct(doc_id)).alias("first"))
    # At most MOST_RUNS rows.
    in_order = Window.partitionBy(F.lit(0)).orderBy("__run")
    before = F.coalesce(F.lag("__run").over(in_order), F.max("__run").over(Window.partitionBy(F.lit(0))))
    heads = F.broadcast(firsts.select(F.col(f"first.{doc_id}").alias("__first"), before.alias("__before")))
    own = F.struct(F.col("__run").alias("run"), F.lit(False).alias("lent"))
    lent = F.struct(F.col("__before").alias("run"), F.lit(True).alias("lent"))
    sent = placed.join(heads, F.col(doc_id).eqNullSafe(F.col("__first")), "left").withColumn(
        "__at", F.explode(F.when(F.col("__before").isNull(), F.array(own)).otherwise(F.array(own, lent)))
    )
    following = Window.partitionBy("__at.run").orderBy("__at.lent", F.col(doc_id).asc_nulls_first(), F.xxhash64(tie))
    return sent.withColumn("next", F.lead(F.struct(*columns)).over(following)).where(~F.col("__at.lent")).select(*docs.columns, "next")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, and a copy whose second half gives way to the start of the next document.

    ``near_edited`` and ``near_next`` compare the document's fingerprint with that
    of its edited copy and with that of the next document.
    """
    docs = read(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(with_sketch(docs, "text", "sketch"), ["text", "sketch"])
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next.text", F.lit(1), half))
    compared = with_sketch(
        pairs.select("doc_id", n_chars.cast("long").alias("n_chars"), "sketch", F.col("next.sketch").alias("next_sketch"), edited.alias("edited")),
        "edited",
        "edited_sketch",
    )
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text("sketch").alias("fingerprint"),
        as_text("edited_sketch").alias("edited_fingerprint"),
        containment("sketch", "edited_sketch").alias("near_edited"),
        containment("sketch", "next_sketch").alias("near_next"),
    )
