"""Benchmark passages in a training corpus, found through an FM-index of every shard.

A test item is sought by all its windows of ten words (a shorter item by all
its words). Tasks index shards of whole documents, a bounded number of words at
a time: the suffixes of the shard's word sequence are sorted, the words before
them are stored in a wavelet matrix, and each window is looked up by backward
search, all windows at once. Positions come from regularly sampled suffix
positions. Overlapping occurrences merge into the spans to remove.

Words that no test item contains cannot be part of an occurrence. They end a
run of words, and runs shorter than the shortest window are left out, so the
index covers just the text that could match. Documents never cross a shuffle.
Test items go to tasks in blocks of bounded size, one pass for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm import textblocks as tb
from changelake.llm.tables import read

WINDOW = 10
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
BENCHMARK_BLOCK_BYTES = 16 << 20
SAMPLE_EVERY = 8


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Suffix array of non-negative integers, by sorting prefixes of doubling length."""
    n, length = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[: max(n - length, 0)] = rank[length:] + 1
        key = rank * (n + 1) + ahead
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.append(0, key[order][1:] != key[order][:-1]))
        if n == 0 or rank[order[-1]] == n - 1:
            return order
        length *= 2


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, one bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray, top: int):
        self.levels, self.bits = [], max(1, int(top).bit_length())
        for bit in range(self.bits - 1, -1, -1):
            ones = (symbols >> bit) & 1
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append(before)
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        low, high = np.zeros_like(position), position
        for level, before in enumerate(self.levels):
            one = ((symbol >> (self.bits - 1 - level)) & 1) == 1
            zeros = len(before) - 1 - before[-1]
            low = np.where(one, zeros + before[low], low - before[low])
            high = np.where(one, zeros + before[high], high - before[high])
        return high - low


class FmIndex:
    """Backward search over a sequence of symbols from 1; 0 is kept for its end."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0)
        suffixes = sorted_suffixes(text)
        self.last = text[suffixes - 1]
        top = int(text.max(initial=0))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 1))])
        self.ranks = WaveletMatrix(self.last, top)
        sampled = suffixes % SAMPLE_EVERY == 0
        self.sampled, self.position = sampled, np.where(sampled, suffixes, -1)

    def count(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix range [low, high) of each row of ``phrases``; rows are filled up with 0 in front."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for column in range(phrases.shape[1] - 1, -1, -1):
            active = np.flatnonzero((phrases[:, column] > 0) & (high > low))
            symbol = np.minimum(phrases[active, column], len(self.smaller) - 2)
            known = phrases[active, column] < len(self.smaller) - 1
            first = self.smaller[symbol]
            new_low = first + self.ranks.rank(symbol, low[active])
            new_high = first + self.ranks.rank(symbol, high[active])
            low[active], high[active] = new_low, np.where(known, new_high, new_low)
        return low, high

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text position of suffix rows: step to the suffix before until one is sampled."""
        row, steps = row.copy(), np.zeros(len(row), np.int64)
        while len(walking := np.flatnonzero(~self.sampled[row])):
            symbol = self.last[row[walking]]
            row[walking] = self.smaller[symbol] + self.ranks.rank(symbol, row[walking])
            steps[walking] += 1
        return self.position[row] + steps


class Phrases:
    """The distinct windows of a block of test items, and the items that hold each."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        values, sequences = tb.byte_values(SEPARATORS, lower=True), []
        for block in tb.blocks(pa.array([text for _, text in items], pa.binary())):
            words = tb.words(block, values)
            sequences += np.split(words.hash, np.cumsum(words.counts(block.last - block.first))[:-1])
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *sequences]))
        rows, owner = [np.zeros((0, window), np.int64)], [np.zeros(0, np.int64)]
        for k, sequence in enumerate(sequences):
            if len(sequence):
                ids = np.searchsorted(self.vocabulary, sequence) + 1
                ids = np.concatenate([np.zeros(max(0, window - len(ids)), np.int64), ids])
                rows.append(np.lib.stride_tricks.sliding_window_view(ids, window))
                owner.append(np.full(len(rows[-1]), k))
        self.phrase, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        self.length = (self.phrase > 0).sum(axis=1)
        pairs = np.unique(np.column_stack([which.ravel(), np.concatenate(owner)]), axis=0)
        self.owner, self.first_owner = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(self.phrase) + 1))
        self.names = [name for name, _ in items]

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """1 and up for words of the test items, 0 for all others."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def occurrences(self, symbol: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, first word) of every occurrence in a shard's words, which are grouped by text."""
        none = np.zeros(0, np.int64)
        if not len(self.phrase) or not len(symbol):
            return none, none
        new_run = np.append(True, (symbol[1:] == 0) | (symbol[:-1] == 0) | (text[1:] != text[:-1]))
        run = np.cumsum(new_run) - 1
        kept = np.flatnonzero((symbol > 0) & (np.bincount(run)[run] >= self.length.min()))
        if not len(kept):
            return none, none
        # A separator, larger than any word, goes before each run.
        starts = np.flatnonzero(np.append(True, run[kept][1:] != run[kept][:-1]))
        sequence = np.insert(symbol[kept], starts, len(self.vocabulary) + 1)
        source = np.insert(kept, starts, -1)
        index = FmIndex(sequence)
        low, high = index.count(self.phrase)
        found = np.repeat(np.arange(len(low)), high - low)
        offset = np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        return found, source[index.locate(low[found] + offset)]


def _search(phrases, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    values = tb.byte_values(SEPARATORS, lower=True)
    for batch in batches:
        n_words, spans, items = [], [], []
        earlier = batch.column("__spans").to_pylist() if "__spans" in batch.schema.names else None
        for block in tb.blocks(batch.column("__text")):
            words, n = tb.words(block, values), block.last - block.first
            counts = words.counts(n)
            n_words.append(counts)
            found, at = phrases.occurrences(phrases.symbols(words.hash), words.text)
            change = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + phrases.length[found], -1)
            hit = np.cumsum(change)[:-1] > 0
            own_spans, own_items = [[] for _ in range(n)], [set() for _ in range(n)]
            first_word = np.cumsum(counts) - counts
            if earlier:
                for k in range(n):
                    for span in earlier[block.first + k]:
                        hit[first_word[k] + span["word"] : first_word[k] + span["word"] + span["words"]] = True
            inner = words.text[1:] == words.text[:-1]
            starts = np.flatnonzero(hit & ~np.append(False, hit[:-1] & inner)) if len(hit) else []
            ends = np.flatnonzero(hit & ~np.append(hit[1:] & inner, False)) if len(hit) else []
            for a, b in zip(starts, ends):
                k = words.text[a]
                base = block.offsets[k]
                own_spans[k].append({
                    "word": int(a - first_word[k]), "words": int(b - a + 1),
                    "start": int(words.start[a] - base), "end": int(words.end[b] - base),
                })
            for k, phrase in np.unique(np.column_stack([words.text[at], found]), axis=0):
                own_items[k].update(phrases.owner[phrases.first_owner[phrase] : phrases.first_owner[phrase + 1]].tolist())
            spans += own_spans
            items += [sorted({phrases.names[i] for i in own if phrases.names[i] is not None}) for own in own_items]
        if earlier is not None:
            items = [sorted({*old, *new}) for old, new in zip(batch.column("__items").to_pylist(), items)]
        rest = batch.drop_columns([c for c in ("__n_words", "__spans", "__items") if c in batch.schema.names])
        yield pa.RecordBatch.from_arrays(
            [*rest.columns, pa.array(np.concatenate([np.zeros(0, np.int64), *n_words])), pa.array(spans, _SPANS), pa.array(items, pa.list_(pa.string()))],
            names=[*rest.schema.names, "__n_words", "__spans", "__items"],
        )


_SPANS = pa.list_(pa.struct([(name, pa.int64()) for name in ("word", "words", "start", "end")]))
_FOUND = "__n_words long, __spans array<struct<word:long,words:long,start:long,end:long>>, __items array<string>"


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``__n_words``, ``__spans`` (merged occurrences: word and byte ranges) and ``__items`` (ids as text).

    Words are runs of letters, digits and non-ASCII characters, A-Z lowered.
    Null texts have no words; items without words match nothing; an item
    without id is removed but not named.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("binary").alias("text"))
    passes = 1 + (items.agg(F.sum(size)).first()[0] or 0) // BENCHMARK_BLOCK_BYTES
    given = list(docs.columns)
    out = docs.withColumn("__text", F.col(text).cast("binary"))
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()  # about BENCHMARK_BLOCK_BYTES
        phrases = spark.sparkContext.broadcast(Phrases([(r["id"], bytes(r["text"] or b"")) for r in block], window))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema if f.name not in ("__n_words", "__spans", "__items"))
        out = out.mapInArrow(lambda batches, p=phrases: _search(p.value, batches), f"{schema}, {_FOUND}")
    return out.select(*given, "__n_words", "__spans", "__items")


def remove_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Cut the found spans out of the text of the documents that have any, and drop the found columns."""
    body = F.col(text).cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform("__spans", lambda s: s["end"]))
    ends = F.concat(F.transform("__spans", lambda s: s["start"]), F.array(F.octet_length(text).cast("long")))
    kept = F.transform(
        F.arrays_zip(starts.alias("a"), ends.alias("b")),
        lambda r: F.substring(body, (r["a"] + 1).cast("int"), (r["b"] - r["a"]).cast("int")).cast("string"),
    )
    cleaned = F.when(F.size("__spans") > 0, F.array_join(kept, "")).otherwise(F.col(text))
    return docs.withColumn(text, cleaned).drop("__n_words", "__spans", "__items")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages, and of which items."""
    found = find_contamination(read(spark, tables_dir, "documents").select("doc_id", "text"), read(spark, tables_dir, "benchmark"))
    hit = F.coalesce(F.aggregate("__spans", F.lit(0).cast("long"), lambda total, s: total + s["words"]), F.lit(0))
    return found.select(
        "doc_id", F.col("__n_words").alias("n_words"), hit.alias("n_hit"), F.size("__items").cast("long").alias("n_items"),
        F.sha2(F.array_join("__items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
        F.col("__spans").alias("spans"),
    )
