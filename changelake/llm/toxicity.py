"""Toxicity by two Kneser-Ney word models, one of toxic and one of ordinary text.

Both models interpolate three levels with absolute discounting: after how
many different words a word pair occurs in the class, after how many different
words a single word does, and how many documents of the whole corpus hold it.
Counting contexts instead of occurrences keeps passages that many documents
copy from looking like typical expressions of their class.
What a discount takes away goes to the next level. The last level is shared: it
has the word's frequency in the corpus, and it tops up a rare word's contexts to
``LEAST_SEEN`` in both classes alike. So a word seen twice, both times in toxic
text, speaks against a document a little, and one seen in many contexts a lot. A passage's evidence is the difference of its
two log-likelihoods per word. Insults are local, so a document is as suspect as
its worst passage of ``PASSAGE`` words stands out from its average, which takes
away what its language or subject alone would add; a logistic curve fitted on labelled
documents that the models have not seen turns that into a probability.

Class counts come from equally many labelled documents of each class, at most
``SAMPLE``, which bounds the tables that tasks receive; document frequencies
cover every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm import textblocks as tb
from changelake.llm.calibration import fit_logistic, labelled_sample, probability
from changelake.llm.tables import bucket_of, read, stored

SAMPLE = 4_000
PASSAGE = 8
DISCOUNT = 0.75
#: Word pairs below this count in both classes are left to the level of single words; words below it are topped up.
LEAST_SEEN = 10
#: Bytes between words: all of ASCII but letters and digits.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def _pairs(words: tb.Pieces) -> tuple[np.ndarray, np.ndarray]:
    """(word before, or 0 at a text's start; combined hash) of every word."""
    before = np.zeros(len(words.hash), np.uint64)
    before[1:] = np.where(words.text[1:] == words.text[:-1], words.hash[:-1], np.uint64(0))
    return before, tb.mixed(before * np.uint64(0x9E3779B97F4A7C15) + words.hash)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    values = tb.byte_values(SEPARATORS, lower=True)
    for batch in batches:
        label = batch.column("label").to_numpy(zero_copy_only=False)
        for block in tb.blocks(batch.column("text")):
            words = tb.words(block, values)
            before, pair = _pairs(words)
            toxic = label[block.first : block.last][words.text]
            earlier = np.concatenate([[np.uint64(0)], before[:-1]])
            triple = tb.mixed(np.where(before == 0, np.uint64(0), earlier) * np.uint64(0xD6E8FEB86659FD93) + pair + toxic.astype(np.uint64))
            _, at = np.unique(triple, return_index=True)
            keys = (pa.array(x[at].view(np.int64)) for x in (before, words.hash, pair, triple))
            yield pa.RecordBatch.from_arrays([pa.array(toxic[at]), *keys], names=["label", "before", "word", "pair", "triple"])


@dataclass
class ClassModels:
    """Discounted counts of both classes; columns are class 0 and 1. Keys are sorted hashes."""

    word: np.ndarray
    after: np.ndarray  # different words before it, as a share of the class
    total: np.ndarray  # contexts of the pairs that it begins
    left: np.ndarray  # what discounts took from its pairs, as a share of that
    pair: np.ndarray
    times: np.ndarray
    rest: np.ndarray  # the share that each class leaves to the shared level
    added: np.ndarray  # contexts that the shared level adds to each word, as a share of the class

    def evidence(self, words: tb.Pieces, shared: np.ndarray) -> np.ndarray:
        """log P(word | toxic) - log P(word | ordinary) of every word, given each known word's shared probability."""
        at = _rows(self.word, words.hash)
        out = np.zeros(len(at))  # unknown words differ only by the classes' rest
        known = np.flatnonzero(at >= 0)
        row = at[known]
        chance = self.after[row] + self.rest * shared[row, None] + self.added[row]
        before, pair = _pairs(words)
        context, pair_row = _rows(self.word, before[known]), _rows(self.pair, pair[known])
        told = (context >= 0) & (self.total[context] > 0).all(axis=1)
        times = np.where(pair_row[told, None] >= 0, self.times[pair_row[told]], 0) if len(self.pair) else 0.0
        chance[told] = times / self.total[context[told]] + self.left[context[told]] * chance[told]
        out[known] = np.log(chance[:, 1] / chance[:, 0])
        return out


def _rows(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _discounted(count: np.ndarray) -> np.ndarray:
    return np.maximum(count - DISCOUNT, 0)


def fit_class_models(sample: DataFrame) -> ClassModels:
    """Count contexts of words and word pairs in labelled texts (text, label), which must be a bounded sample."""
    schema = "label int, before long, word long, pair long, triple long"
    counted = (
        sample.select(F.col("text").cast("binary"), "label").mapInArrow(_count_batches, schema)
        .dropDuplicates(["triple"]).groupBy("before", "word", "pair")
        .agg(*[F.count_if(F.col("label") == c).alias(f"n{c}") for c in (0, 1)])
    )
    counted = stored(counted, "pair-counts")
    known = (F.col("n0") >= LEAST_SEEN) | (F.col("n1") >= LEAST_SEEN)
    words = counted.groupBy("word").agg(*[F.count_if(F.col(f"n{c}") > 0).alias(f"n{c}") for c in (0, 1)])
    totals = counted.groupBy(F.col("before").alias("word")).agg(
        *[F.sum(f"n{c}").alias(f"t{c}") for c in (0, 1)],
        *[F.sum(F.when(known, F.greatest(F.col(f"n{c}") - DISCOUNT, F.lit(0)))).alias(f"k{c}") for c in (0, 1)],
    )
    size = np.array([x or 0 for x in words.agg(F.sum("n0"), F.sum("n1")).first()], float)
    table = words.join(totals, "word", "left").fillna(0).toPandas()
    pairs = counted.where(known).select("pair", "n0", "n1").toPandas()

    def columns(frame, name: str) -> np.ndarray:
        return frame[[f"{name}0", f"{name}1"]].to_numpy(float)

    def sorted_keys(frame, name: str) -> tuple[np.ndarray, np.ndarray]:
        key = frame[name].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(key)
        return key[order], order

    (key, order), (pair, pair_order) = sorted_keys(table, "word"), sorted_keys(pairs, "pair")
    after = _discounted(columns(table, "n"))[order] / np.maximum(size, 1)
    added = np.maximum(LEAST_SEEN - columns(table, "n").max(axis=1, initial=0), 0)[order, None] / np.maximum(size, 1)
    total = columns(table, "t")[order]
    return ClassModels(
        key, after, total, 1 - columns(table, "k")[order] / np.maximum(total, 1),
        pair, _discounted(columns(pairs, "n"))[pair_order], 1 - after.sum(axis=0), added,
    )


def shared_probability(docs: DataFrame, models: ClassModels, text: str = "text") -> np.ndarray:
    """The share of each known word in the different words of all documents."""
    known = docs.sparkSession.sparkContext.broadcast(models.word)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, total = tb.byte_values(SEPARATORS, lower=True), np.zeros(len(known.value) + 1, np.int64)
        for batch in batches:
            for block in tb.blocks(batch.column(0)):
                words = tb.words(block, values)
                new = ~tb.repeated(words.text, words.hash)[1]
                total += np.bincount(_rows(known.value, words.hash[new]) + 1, minlength=len(total))  # at 0 unknown words
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["row", "n"])

    summed = docs.select(F.col(text).cast("binary")).mapInArrow(count, "row long, n long").groupBy("row").agg(F.sum("n").alias("n")).toPandas()
    count = np.full(len(models.word) + 1, 0.5)
    count[summed["row"].to_numpy(np.int64)] += summed["n"]
    return count[1:] / count.sum()


def worst_passage(evidence: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """How far the best evidence of ``PASSAGE`` consecutive words lies above the mean of each text.

    A passage cut short by the text's end is filled up with average words.
    """
    counts = np.bincount(text, minlength=texts)
    evidence = evidence - (np.bincount(text, evidence, texts) / np.maximum(counts, 1))[text]
    total = np.concatenate([[0.0], np.cumsum(evidence)])
    ends = np.cumsum(counts)
    at = np.arange(len(evidence))
    passage = (total[np.minimum(at + PASSAGE, ends[text])] - total[at]) / PASSAGE
    worst = np.zeros(texts)
    full = counts > 0
    if full.any():
        worst[full] = np.maximum.reduceat(passage, (ends - counts)[full])
    return worst


def passage_evidence(docs: DataFrame, models: ClassModels, shared: np.ndarray, text: str = "text") -> DataFrame:
    """(doc_id, evidence, n_words): the evidence of each document's worst passage, 0 without words."""
    given = docs.sparkSession.sparkContext.broadcast((models, shared))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = tb.byte_values(SEPARATORS, lower=True)
        for batch in batches:
            out, counts = [np.zeros(0)], [np.zeros(0, np.int64)]
            for block in tb.blocks(batch.column("text")):
                words, n = tb.words(block, values), block.last - block.first
                counts.append(words.counts(n))
                out.append(worst_passage(given.value[0].evidence(words, given.value[1]), words.text, n))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(out)), pa.array(np.concatenate(counts))], names=["doc_id", "evidence", "n_words"]
            )

    return docs.select("doc_id", F.col(text).cast("binary").alias("text")).mapInArrow(score, "doc_id long, evidence double, n_words long")


def toxicity_scores(spark: SparkSession, tables_dir: str, sample: int = SAMPLE) -> DataFrame:
    """The probability that each document is toxic.

    Documents whose id falls in bucket 0 of 5 are held out: their labels are
    not used. Buckets 1 to 3 give the class models, bucket 4 the curve. Null and
    empty texts get the probability of a text without evidence.
    """
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    last = bucket_of("doc_id", 5, 4)
    learned = labelled_sample(labels.where(~bucket_of("doc_id", 5, 0) & ~last), "toxic", sample, balanced=True)
    models = fit_class_models(docs.select("doc_id", "text").join(F.broadcast(learned), "doc_id"))
    scored = stored(passage_evidence(docs, models, shared_probability(docs, models)), "evidence")
    curve = labelled_sample(labels.where(last), "toxic", 10 * sample)
    known = scored.join(curve, "doc_id").select("evidence", "n_words", "label", "weight").toPandas()
    weights = fit_logistic(_shape(known["evidence"], np.log1p(known["n_words"])), known["label"].to_numpy(), known["weight"].to_numpy())
    size = F.log1p("n_words")
    score = probability(weights, F.col("evidence"), size, F.col("evidence") * size)
    return scored.select(
        "doc_id", bucket_of("doc_id", 5, 0).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"),
        "evidence", "n_words",
    )


def _shape(evidence, size) -> np.ndarray:
    return np.column_stack([evidence, size, evidence * size])
