"""Quality rules whose cutoffs carry a proven limit on wrongly rejected good documents.

Every document gets a few plain measures (words, symbols, repeated lines and
word sequences). A rule rejects a document when a measured share exceeds a
cutoff. Cutoffs are not hand-picked: for each stratum (by default the
language) labelled documents decide how far a rule may go.

For one stratum and rule, cutoffs are tested from the loosest to the
strictest. Each test asks whether the rate of rejected good documents is below
the allowed rate, by the exact binomial tail; the first failing test ends the
sequence, which needs no correction along it. Across strata and rules the
confidence is split evenly (Bonferroni), and the allowed rate is split over the
rules, so with probability ``confidence`` every stratum loses at most
``max_false_rejection`` of its good documents to all rules together. Among the
proven cutoffs, the one that best separates good from bad is used; a rule that
does not separate them, or a stratum with too few labels, gets no cutoff.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm import textblocks as tb
from changelake.llm.tables import read, stored

SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Share that each rule looks at: (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_words"),
    "long_words": ("word_chars", "n_words"),
}
#: Cutoffs tried for each rule, loosest first.
CUTOFFS = {
    "symbols": [1.0, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03],
    "repeated_words": [0.9, 0.7, 0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2],
    "repeated_lines": [0.5, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05],
    "long_words": [40.0, 30.0, 25.0, 20.0, 17.0, 15.0, 13.0, 12.0],
}
#: A wrongly rejected good document weighs as much as so many missed bad ones when cutoffs are compared.
FALSE_REJECTION_WEIGHT = 20.0


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    values = tb.byte_values(tb.WHITE_SPACE)
    symbol = np.zeros(256, bool)
    symbol[np.frombuffer(SYMBOLS, np.uint8)] = True
    first_byte = (values != 0) & ((np.arange(256) & 0xC0) != 0x80)
    for batch in batches:
        found = [np.zeros((0, len(MEASURES)), np.int64)]
        for block in tb.blocks(batch.column("__text")):
            n = block.last - block.first
            words = tb.words(block, values)
            first, hashed = tb.windows(words, 3)
            twice, _ = tb.repeated(words.text[first], hashed)
            covered = np.zeros(len(words.start), bool)
            for k in range(3):
                covered[first[twice] + k] = True
            lines = tb.lines(block)
            full = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
            _, later = tb.repeated(lines.text[full], lines.hash[full])
            found.append(np.stack([
                words.counts(n),
                block.per_text(first_byte[block.data]),
                block.per_text(symbol[block.data]),
                np.bincount(lines.text[full][later], minlength=n),
                np.bincount(words.text[covered], minlength=n),
            ], axis=1))
        table = np.concatenate(found)
        rest = batch.drop_columns(["__text"])
        yield pa.RecordBatch.from_arrays(
            [*rest.columns, *(pa.array(np.ascontiguousarray(table[:, k]), pa.int64()) for k in range(len(MEASURES)))],
            names=[*rest.schema.names, *MEASURES],
        )


def measure(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id", "lang")) -> DataFrame:
    """The ``keep`` columns of every row, with the measures of its whole text. A null text has no words."""
    schema = docs.select(*keep).schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    return docs.select(*keep, F.col(text).cast("binary").alias("__text")).mapInArrow(_measure_batches, schema)


def binomial_tail(k: int, n: int, rate: float) -> float:
    """P(X <= k) for X ~ Binomial(n, rate), summed exactly from its largest term down."""
    if k >= n:
        return 1.0
    if k > n * rate:  # beyond the mean the tail is no evidence of a lower rate
        return 1.0
    term = np.exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(rate) + (n - k) * log1p(-rate))
    total, odds = term, (1 - rate) / rate
    while k > 0 and term > total * 1e-17:
        term *= k / (n - k + 1) * odds
        total += term
        k -= 1
    return float(min(1.0, total))


def certified_cutoff(good: np.ndarray, bad: np.ndarray, rate: float, error: float) -> int | None:
    """Index (0: the loosest) of the cutoff to use, or None.

    ``good[i]`` and ``bad[i]`` count labelled documents whose value exceeds
    exactly ``i`` of the cutoffs.
    """
    n_good, n_bad = int(good.sum()), int(bad.sum())
    if not n_good or not n_bad:
        return None
    best, chosen = 0.0, None
    for i in range(len(good) - 1):
        # Who exceeds the i-th loosest cutoff exceeds all stricter ones too.
        lost, caught = int(good[len(good) - 1 - i :].sum()), int(bad[len(bad) - 1 - i :].sum())
        if binomial_tail(lost, n_good, rate) > error:
            break
        gain = caught / n_bad - FALSE_REJECTION_WEIGHT * lost / n_good
        if gain > best:
            best, chosen = gain, i
    return chosen


def select_cutoffs(
    labelled: DataFrame,
    stratum: str = "lang",
    good: str = "quality",
    max_false_rejection: float = 0.02,
    confidence: float = 0.95,
) -> DataFrame:
    """One row (stratum, cutoffs map) for each stratum with at least one proven cutoff.

    ``labelled`` holds measured documents with a 0/1 label; rows without a label are left out.
    """
    levels = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.size(F.filter(F.array(*map(F.lit, CUTOFFS[rule])), lambda c, s=share(rule): s > c)).alias("level"))
        for rule in RULES
    ])
    counted = (
        labelled.where(F.col(good).isNotNull())
        .select(F.col(stratum).cast("string").alias("stratum"), (F.col(good) == 1).alias("good"), F.explode(levels).alias("at"))
        .groupBy("stratum", "at.rule", "at.level")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    strata = max(1, counted.select("stratum").distinct().count())
    rate, error = max_false_rejection / len(RULES), (1 - confidence) / (strata * len(RULES))

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        rule = group["rule"].iloc[0]
        sizes = np.zeros((2, len(CUTOFFS[rule]) + 1), np.int64)
        np.add.at(sizes[0], group["level"].to_numpy(), group["good"].to_numpy())
        np.add.at(sizes[1], group["level"].to_numpy(), group["bad"].to_numpy())
        chosen = certified_cutoff(sizes[0], sizes[1], rate, error)
        rows = [] if chosen is None else [(group["stratum"].iloc[0], rule, CUTOFFS[rule][chosen])]
        return pd.DataFrame(rows, columns=["stratum", "rule", "cutoff"])

    chosen = counted.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, cutoff double")
    return chosen.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def share(rule: str):
    """The value that a rule compares with its cutoff; 0 for a document without words."""
    top, base = RULES[rule]
    return F.when(F.col(base) > 0, F.col(top) / F.col(base)).otherwise(F.lit(0.0))


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``measured`` with ``broken_rules``: the rules whose cutoff the document exceeds."""
    known = cutoffs.select(F.col("stratum").alias("__stratum"), F.col("cutoffs").alias("__cutoffs"))
    joined = measured.join(known, F.col(stratum).cast("string").eqNullSafe(F.col("__stratum")), "left")
    broken = [F.when(share(rule) > F.col("__cutoffs")[rule], F.lit(rule)) for rule in RULES]
    return joined.withColumn("broken_rules", F.array_compact(F.array(*broken))).drop("__stratum", "__cutoffs")


def certified_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document, and keep it unless a base rule or a certified rule rejects it.

    The base rule fails documents of under 50 words, and those with more than
    half of their words in repeated three-word sequences; cutoffs are certified
    on labelled documents that pass it. Null or empty texts have no words and fail.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(measure(read(spark, tables_dir, "documents")).withColumn("base_failed", failed), "measures")
    labels = read(spark, tables_dir, "labels").select("doc_id", "quality")
    cutoffs = stored(select_cutoffs(measured.where(~F.col("base_failed")).join(labels, "doc_id")), "cutoffs")
    judged = apply_cutoffs(measured, cutoffs)
    return judged.select(
        "doc_id", *MEASURES, "base_failed",
        (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules",
    )
