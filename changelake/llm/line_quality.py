"""Document quality from a linear-chain conditional random field over lines.

Every line with a word is good or bad. The field sees plain features of the
line and of the lines before and after it, and how likely neighbours are to
share a label. Forward and backward passes give each line's probability of
being good; their mean, weighted by line length, is the document's quality. A
logistic curve fitted on labelled documents turns it into a probability.

Training lines take the label of their document. So that the field learns to judge
lines, and not that all lines of a text agree, it is fitted on chains of short
stretches from good and bad documents in turn. They come from at most ``SAMPLE``
labelled documents of each class and ``SAMPLE_LINES`` lines of each document, spread
over its length; every document is scored whole.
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
from changelake.llm.tables import bucket_of, read

SAMPLE = 2_500
#: Documents of at least this probability are good.
GOOD = 0.7
SAMPLE_LINES = 512
#: Chains for fitting have so many lines, from stretches of so many on average.
TRAINING_LINES = 64
STRETCH_LINES = 1.2
#: Bytes of text that a task scores at once; the arrays for it take many times as much, and workers keep that memory for later steps.
TEXT_BYTES = 1 << 19
BYTE_KINDS = {
    "upper": bytes(range(65, 91)),
    "digit": b"0123456789",
    "mark": b"#*$%&|<>=~^_{}[]\\@",
    "shout": b"!?",
    "stop": b".,;:",
}
FEATURES = ["one", "length", *BYTE_KINDS, "word_length", "stutter", "repeated_words", "repeated_line"]


def line_features(block: tb.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bytes, features with those of both neighbours) of every line with a word."""
    words, lines = tb.words(block, tb.byte_values(tb.WHITE_SPACE)), tb.lines(block)
    low, high = np.searchsorted(words.start, lines.start), np.searchsorted(words.start, lines.end)
    full = high > low
    low, high = low[full], high[full]
    text, start, end = lines.text[full], lines.start[full], lines.end[full]
    n_bytes, n_words = end - start, high - low

    def between(flags: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[last] - total[first]

    stutter = np.zeros(len(words.hash), bool)
    stutter[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    first, hashed = tb.windows(words, 3)
    again = np.zeros(len(words.hash), bool)
    again[first] = tb.repeated(words.text[first], hashed)[0]
    own = [np.ones(len(text)), np.log1p(n_bytes) / 5]
    for kind in BYTE_KINDS.values():
        table = np.zeros(256, bool)
        table[np.frombuffer(kind, np.uint8)] = True
        own.append(np.sqrt(between(table[block.data], start, end) / n_bytes))
    own.append(np.minimum(n_bytes / n_words / 10, 5))
    own += [between(stutter, low, high) / n_words, between(again, low, high) / n_words]
    own.append(tb.repeated(text, lines.hash[full])[0])
    return text, n_bytes, with_neighbours(np.column_stack(own).astype(np.float32), text)


def with_neighbours(own: np.ndarray, chain: np.ndarray) -> np.ndarray:
    """Each line's features, then those of the line before and after it in its chain, zero where there is none."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = (chain[1:] == chain[:-1])[:, None]
    before[1:], after[:-1] = own[:-1] * same, own[1:] * same
    return np.hstack([own, before, after])


def mixed_chains(doc: np.ndarray, label: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(chosen lines, chain, features) of chains made of stretches from many documents, with as many good as bad lines.

    Lines come sorted by document. If one class has no lines, all of the other are taken.
    """
    draw = np.random.default_rng(0)
    stretch = np.cumsum((np.diff(doc, prepend=-1) != 0) | (draw.random(len(doc)) < 1 / STRETCH_LINES))
    order = np.argsort(draw.random(len(doc) + 1)[stretch], kind="stable")
    if most := min((label == 0).sum(), (label == 1).sum()):
        nth = np.where(label[order] == 1, np.cumsum(label[order] == 1), np.cumsum(label[order] == 0))
        order = order[nth <= most]
    chain = np.arange(len(order)) // TRAINING_LINES
    return order, chain, with_neighbours(features[order, : len(FEATURES)], chain)


def marginals(odds: np.ndarray, chain: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """(P(line is good), P(line and the one before share a label)), by forward and backward passes.

    ``odds`` are each line's own log odds of being good, ``chain`` the sorted
    ids of the chains, ``stay`` the log weight of two neighbours sharing a
    label. All chains advance together, one line at a time.
    """
    if not len(odds):
        return np.zeros(0), np.zeros(0)
    starts = np.flatnonzero(np.append(True, chain[1:] != chain[:-1]))
    length = np.diff(np.append(starts, len(odds)))
    order = np.argsort(-length, kind="stable")
    starts, length = starts[order], length[order]
    active = np.searchsorted(-length, -np.arange(length[0]), side="left")  # chains longer than t
    own = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    own = np.column_stack([1 - own, own])
    same, other = 1 / (1 + np.exp(-stay)), 1 / (1 + np.exp(stay))
    forward, backward = own.copy(), np.full_like(own, 0.5)
    for t in range(1, length[0]):
        at = starts[: active[t]] + t
        past = forward[at - 1]
        now = (same * past + other * past[:, ::-1]) * own[at]
        forward[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(length[0] - 1, 0, -1):
        at = starts[: active[t]] + t
        coming = backward[at] * own[at]
        now = same * coming + other * coming[:, ::-1]
        backward[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    good = both[:, 1] / both.sum(axis=1)
    coming, past = backward[1:] * own[1:], forward[:-1]
    equal, unequal = same * (past * coming).sum(axis=1), other * (past * coming[:, ::-1]).sum(axis=1)
    shared = np.zeros(len(odds))
    shared[1:] = equal / (equal + unequal)
    return good, shared


def fit_field(features: np.ndarray, chain: np.ndarray, good: np.ndarray, steps: int = 150, ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Feature weights and neighbour weight that maximise the likelihood of the line labels (Adam, all lines at once)."""
    weights = np.zeros(features.shape[1] + 1)
    inner = np.append(False, chain[1:] == chain[:-1])[: len(good)]
    agree = np.append(False, good[1:] == good[:-1])[: len(good)]
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        found, shared = marginals(features @ weights[:-1], chain, weights[-1])
        slope = np.append((good - found) @ features, (agree[inner] - shared[inner]).sum()) / max(len(good), 1) - ridge * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    return weights[:-1], float(weights[-1])


def _training_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label, ids = batch.column("label").to_numpy(), batch.column("doc_id").to_numpy()
        for block in tb.blocks(batch.column("text")):
            text, _, features = line_features(block)
            lines = np.bincount(text, minlength=1)
            at, of = np.arange(len(text)) - (np.cumsum(lines) - lines)[text], np.maximum(lines[text], SAMPLE_LINES)
            chosen = np.flatnonzero(at * SAMPLE_LINES // of != (at - 1) * SAMPLE_LINES // of)
            row = text[chosen] + block.first
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row]), pa.array(chosen), pa.array(label[row]), pa.array(list(features[chosen]), pa.list_(pa.float32()))],
                names=["doc_id", "line", "label", "features"],
            )


def _good_shares(weights: np.ndarray, stay: float, text: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in tb.blocks(batch.column(batch.schema.names.index(text)), TEXT_BYTES):
            line_text, size, features = line_features(block)
            good, _ = marginals(features @ weights, line_text, stay)
            n = block.last - block.first
            share = np.bincount(line_text, good * size, n) / np.maximum(np.bincount(line_text, size, n), 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.slice(block.first, n).columns, pa.array(share)], names=[*batch.schema.names, "__good_share"]
            )


def with_good_share(docs: DataFrame, weights: np.ndarray, stay: float, text: str = "text") -> DataFrame:
    """``docs`` with ``__good_share``: the length-weighted probability of a text's lines being good; 0 without words."""
    return docs.mapInArrow(lambda b: _good_shares(weights, stay, text, b), docs.select("*").schema.add("__good_share", "double"))


@dataclass
class QualityModel:
    """A fitted field and the curve that turns its result into a probability."""

    weights: np.ndarray
    stay: float
    curve: np.ndarray

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with ``__quality``, the probability of good quality."""
        scored = with_good_share(docs, self.weights, self.stay, text)
        return scored.withColumn("__quality", probability(self.curve, F.col("__good_share"))).drop("__good_share")


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` labelled documents (doc_id, quality) of each class, the curve on eight times as many."""
    texts, learned = docs.select("doc_id", "text"), labelled_sample(labels, "quality", sample)
    lines = (
        texts.join(F.broadcast(learned), "doc_id").select("doc_id", "text", "label")
        .mapInArrow(_training_lines, "doc_id long, line long, label int, features array<float>")
        .toPandas().sort_values(["doc_id", "line"])
    )
    features = np.stack(lines["features"]) if len(lines) else np.zeros((0, 3 * len(FEATURES)), np.float32)
    label = lines["label"].to_numpy(float)
    chosen, chain, features = mixed_chains(lines["doc_id"].to_numpy(np.int64), label, features)
    weights, stay = fit_field(features, chain, label[chosen])
    known = texts.join(F.broadcast(labelled_sample(labels, "quality", 8 * sample)), "doc_id")
    known = with_good_share(known, weights, stay).select("__good_share", "label", "weight").toPandas()
    curve = fit_logistic(known[["__good_share"]].to_numpy(), known["label"].to_numpy(), known["weight"].to_numpy())
    return QualityModel(weights, stay, curve)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality.

    Labels of documents whose id falls in bucket 2 of 4 are held out. Null and
    empty texts have no good line and get the lowest score.
    """
    held_out, docs = bucket_of("doc_id", 4, 2), read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read(spark, tables_dir, "labels").where(~held_out))
    score = F.col("__quality")
    return model.score(docs).select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= GOOD).cast("int").alias("predicted"))
