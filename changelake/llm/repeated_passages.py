"""Removal of byte passages that an earlier document already has, by suffix sorting.

A byte goes if some ``LENGTH``-byte string covers it that also starts in a
document with a smaller id. Every such string has a key, the least hash of its
``GRAM``-byte pieces, so equal strings have equal keys wherever they stand, and
neighbouring strings mostly share theirs.

First, only keys move, packed into a few arrays for each task, to find those
that occur in several documents. Only the stretches of text under such keys are
then brought together. Equal stretches are merged. Where different ones remain
under a key, their suffixes are sorted, which puts equal strings side by side.

Only stretches of one key are compared, so each key's text is sorted for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm import textblocks as tb
from changelake.llm.suffix_groups import sorted_suffixes_of_each
from changelake.llm.tables import read, stored

LENGTH = 50
GRAM = 24
#: Bytes of text whose suffixes are sorted at once, unless stretches of one key alone are longer.
SORT_BYTES = 1 << 20
#: Rows are compared once so many bytes of them have come, as sorting many texts side by side is cheaper.
COMPARE_BYTES = 16 << 20


def string_keys(block: tb.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring ``LENGTH``-byte strings with one key: (text, first start, end of starts, key)."""
    n = len(block.data)
    none = np.zeros(0, np.int64)
    if n < LENGTH:
        return none, none, none, none.view(np.uint64)
    prefix = tb._prefix_hash(block.data.astype(np.uint64) + np.uint64(1))
    at = np.arange(n - GRAM + 1)
    least = tb._range_hash(prefix, at, at + GRAM)
    width, wanted = 1, LENGTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    text = np.searchsorted(block.offsets, np.arange(len(least)), side="right") - 1
    inside = np.arange(len(least)) + LENGTH <= block.offsets[text + 1]
    first = np.flatnonzero(inside & np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]))
    last = np.flatnonzero(inside & np.append((least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~inside[1:], True))
    return text[first], first, last + 1, least[first]


def _packed_keys(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block and bucket of keys: the keys of every document, once each."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for block in tb.blocks(batch.column("text")):
            text, _, _, key = string_keys(block)
            new = ~tb.repeated(text, key)[1]
            key, doc = key[new], ids[block.first : block.last][text[new]]
            bucket = (key % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((doc, bucket))
            key, doc, bucket = key[order], doc[order], bucket[order]
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else []
            ends = np.append(starts[1:], len(bucket)) if len(bucket) else []
            rows = [(int(bucket[a]), (key[a:b] >> np.uint64(32)).astype(np.uint32).tobytes(), _planes(doc[a:b])) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([], [], []), (pa.int64(), pa.binary(), pa.binary()))],
                names=["bucket", "keys", "docs"],
            )


def _planes(ascending: np.ndarray) -> bytes:
    """Steps between ascending ids, lowest bytes first, so that Spark's compression shrinks them."""
    return np.diff(ascending, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<i8").ravel())


def _shared_keys(group: pa.Table) -> pa.Table:
    """(doc_id, key) of the keys that several documents of a bucket have."""
    keys = np.concatenate([np.frombuffer(k.as_py(), np.uint32) for k in group.column("keys")])
    docs = np.concatenate([_from_planes(d.as_py()) for d in group.column("docs")])
    order = np.argsort(keys, kind="stable")
    keys, docs = keys[order], docs[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    several = np.minimum.reduceat(docs, starts) != np.maximum.reduceat(docs, starts)
    kept = np.repeat(several, np.diff(np.append(starts, len(keys))))
    return pa.table({"doc_id": docs[kept], "key": keys[kept].astype(np.int64)})


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text under every shared key, with the document and the place it comes from."""
    for batch in batches:
        ids, wanted = batch.column("doc_id").to_numpy(), batch.column("keys")
        for block in tb.blocks(batch.column("text")):
            text, first, last, key = string_keys(block)
            short = (key >> np.uint64(32)).astype(np.int64)
            lists = wanted.slice(block.first, block.last - block.first)
            shared = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()) * (1 << 32) + lists.flatten().to_numpy()
            kept = np.flatnonzero(np.isin(text * (1 << 32) + short, shared))
            data = block.data.tobytes()
            pieces = [data[a:b] for a, b in zip(first[kept], last[kept] + LENGTH - 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[kept].view(np.int64)), pa.array(ids[block.first + text[kept]]),
                 pa.array(first[kept] - block.offsets[text[kept]]), pa.array(pieces, pa.binary())],
                names=["key", "doc_id", "start", "piece"],
            )


def earlier_strings(pieces: list[bytes], owner: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The smallest owner of the ``LENGTH``-byte string at each start of the joined pieces (-1: no string starts there).

    Pieces come sorted by key and are joined with one separator after each.
    Equal strings have equal keys, so the pieces of each key are one text to sort.
    """
    body = np.frombuffer(b"\0".join(pieces) + b"\0" * 8, np.uint8)
    length = np.array([len(p) + 1 for p in pieces])
    ends = np.cumsum(length)
    symbols = body[: ends[-1]].astype(np.int16) + 1
    symbols[ends - 1] = 0
    order = sorted_suffixes_of_each(symbols, np.append(0, ends[np.append(key[1:] != key[:-1], True)]))
    piece = np.repeat(np.arange(len(pieces)), length)
    room = np.repeat(ends, length) - 1 - np.arange(len(symbols)) >= LENGTH
    order = order[room[order]]
    same = np.ones(len(order) - 1, bool)
    eight = np.ascontiguousarray(np.ndarray(len(symbols), np.uint64, body, strides=(1,)))
    for k in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        part = eight[order + k]
        same &= part[1:] == part[:-1]
    starts = np.flatnonzero(np.append(True, ~same))
    least = np.minimum.reduceat(owner[piece[order]], starts)
    out = np.full(len(symbols), -1, np.int64)
    out[order] = np.repeat(least, np.diff(np.append(starts, len(order))))
    return out


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, start, end) of passages that an earlier document has; rows come sorted by key and piece."""
    held, size = [], 0
    for batch in _with_end(batches):
        if batch is not None:
            held.append(batch)
            size += batch.nbytes
            if size < COMPARE_BYTES:
                continue
        if not sum(b.num_rows for b in held):
            continue
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        key = rows.column("key").to_numpy()
        # A key's last rows may still come with the next batch.
        full = len(key) if batch is None else int(np.searchsorted(key, key[-1]))
        if full:
            yield from _compare(rows.slice(0, full))
        held, size = [rows.slice(full)], 0


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _compare(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    key, doc, start = (rows.column(c).to_numpy() for c in ("key", "doc_id", "start"))
    text = rows.column("piece").to_pylist()
    new = np.array([True] + [key[i] != key[i - 1] or text[i] != text[i - 1] for i in range(1, len(text))])
    number = np.cumsum(new) - 1
    firsts = np.flatnonzero(new)
    least = np.minimum.reduceat(doc, firsts)
    size = np.array([len(text[i]) for i in firsts])
    own_key = key[firsts]
    # The strings of a key's only stretch occur nowhere else: its first document is their first.
    single = np.searchsorted(own_key, own_key, side="right") - np.searchsorted(own_key, own_key) == 1
    later = single[number] & (doc > least[number])
    size_of_row = size[number]
    yield _ranges(doc[later], start[later], start[later] + size_of_row[later])
    several = np.flatnonzero(~single)
    low = 0
    while low < len(several):
        reach = int(np.searchsorted(np.cumsum(size[several[low:]]), SORT_BYTES)) + low
        high = int(np.searchsorted(own_key[several], own_key[several[min(reach, len(several) - 1)]], side="right"))
        chosen = several[low:high]
        owner = earlier_strings([text[i] for i in firsts[chosen]], least[chosen], own_key[chosen])
        offset = np.concatenate([[0], np.cumsum(size[chosen] + 1)])
        rows_here = np.flatnonzero(np.isin(number, chosen))
        for part in np.array_split(rows_here, 1 + size_of_row[rows_here].sum() // (4 * SORT_BYTES)):
            strings = size_of_row[part] - LENGTH + 1
            row = np.repeat(part, strings)
            place = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
            hit = np.flatnonzero(owner[offset[np.searchsorted(chosen, number[row])] + place] < doc[row])
            row, place = row[hit], place[hit]
            apart = (row[1:] != row[:-1]) | (np.diff(place) > LENGTH)
            opens, closes = np.flatnonzero(np.append(True, apart)[: len(row)]), np.flatnonzero(np.append(apart, True)[: len(row)])
            yield _ranges(doc[row[opens]], start[row[opens]] + place[opens], start[row[opens]] + place[closes] + LENGTH)
        low = high


def _ranges(*columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["doc_id", "start", "end"])


def repeated_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, start, end): byte ranges, which may overlap, of strings that start in a document with a smaller id."""
    texts = docs.where(F.octet_length(text) >= LENGTH).select("doc_id", F.col(text).cast("binary").alias("text"))
    buckets = 4 * max(64, docs.rdd.getNumPartitions())
    # A copy of a whole text is covered from end to end; only its first document takes part in the search.
    digests = stored(texts.select("doc_id", F.md5("text").alias("digest"), F.octet_length("text").cast("long").alias("end")), "digests")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = stored(digests.join(firsts, "digest").where("doc_id > first").select("doc_id", F.lit(0).cast("long").alias("start"), "end"), "copies")
    packed = texts.mapInArrow(lambda b: _packed_keys(buckets, b), "bucket long, keys binary, docs binary")
    shared = packed.groupBy("bucket").applyInArrow(_shared_keys, "doc_id long, key long")
    wanted = stored(shared.join(copies, "doc_id", "left_anti").groupBy("doc_id").agg(F.collect_list("key").alias("keys")), "shared-keys")
    stretches = texts.join(wanted, "doc_id").select("doc_id", "text", "keys").mapInArrow(_stretches, "key long, doc_id long, start long, piece binary")
    found = stretches.repartition("key").sortWithinPartitions("key", "piece").mapInArrow(_covered, "doc_id long, start long, end long")
    return found.unionByName(copies)


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, spans, kept): merged removed byte ranges of every text, and the bytes that stay; null is empty."""
    spans = stored(
        repeated_spans(docs, text).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")), "spans"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, merged, kept = [], [], []
            for body, found in zip(batch.column("text"), batch.column("spans")):
                body, own = body.as_py() or b"", []
                for span in found.as_py() or []:
                    if own and span["start"] <= own[-1]["end"]:
                        own[-1]["end"] = max(own[-1]["end"], span["end"])
                    else:
                        own.append(span)
                edges = [0, *(x for s in own for x in (s["start"], s["end"])), len(body)]
                kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])))
                sizes.append(len(body))
                merged.append(own)
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(merged, spans_type), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )

    texts = docs.select("doc_id", F.col(text).cast("binary").alias("text"))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing passages that earlier documents have leaves of every document."""
    cut = remove_repeats(read(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
