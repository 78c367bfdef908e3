"""Groups of near-duplicate documents, from an inverted join on MinHash signature coordinates.

A document is the set of its word shingles. Each of ``COORDINATES`` hash
functions gives the least hash of the set; two documents agree in a coordinate
with a probability equal to their Jaccard similarity. Documents are posted
under every (coordinate, value) pair that more than one of them has.

Only pairs that agree in at least ``MATCHES`` coordinates are wanted, so two
such documents share one of the first ``COORDINATES - MATCHES + 1`` values when
every document lists its values from the rarest to the most common. The rest of
the postings are skipped: common values, which many unrelated documents share,
seldom count. A pair of similarity 0.8 falls below the threshold about once in
two million times.

Equal sets are one document here. Every document is first compared with the
first documents of its postings, those it meets most often, which links most
groups with a few comparisons each. Only pairs of documents that are not yet in
one group are left. They are compared in blocks, so a posting of any length is
complete and spread over tasks, and each pair is compared in one posting only.
All links are confirmed on the full sets. These are only built for documents whose
size and signature agree with those of another one, and are sent to the blocks that
hold such a pair, not to every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm import textblocks as tb
from changelake.llm.tables import read, stored
from changelake.plans.graphs import connected_roots

COORDINATES = 48
MATCHES = 24
PREFIX = COORDINATES - MATCHES + 1
#: First comparisons of each document.
HEADS = 2
#: Documents of one posting that are compared in one piece.
BLOCK_ROWS = 1_000
#: Shingles of the documents of one posting that are compared in one piece.
BLOCK_SHINGLES = 4_000_000
#: Pairs whose signatures are compared at once; they take some 500 bytes each.
PAIRS_AT_ONCE = 20_000
#: Most bits of the filter that tells which texts are needed again: 16 MB, good for some ten million ids.
FILTER_BITS = 2**27
#: It has so many bits for each id, and at least 2 MB, so that few other texts pass.
BITS_PER_ID = 64
LEAST_BITS = 2**24
#: Bytes of text that a task turns into shingles at once; the arrays for it take some 35 times as much.
TEXT_BYTES = 1 << 19
_FACTORS = tb.mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(block: tb.Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct shingles of every text, in text order; fewer words than ``size`` are one shingle."""
    words = tb.words(block, tb.byte_values(tb.WHITE_SPACE, lower=True))
    first, hashed = tb.windows(words, size)
    text, counts = words.text[first], words.counts(block.last - block.first)
    for n in range(1, size):
        if len(short := np.flatnonzero(counts == n)):
            starts = (np.cumsum(counts) - counts)[short]
            whole = words.hash[starts]
            for k in range(1, n):
                whole = tb.mixed(whole * np.uint64(31) + words.hash[starts + k])
            text, hashed = np.append(text, short), np.append(hashed, whole + np.uint64(n))
    new = ~tb.repeated(text, hashed)[1]
    text, hashed = text[new], hashed[new]
    order = np.argsort(text, kind="stable")
    return text[order], hashed[order]


def _signatures(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in tb.blocks(batch.column("text"), TEXT_BYTES):
            text, hashed = shingles(block, size)
            n = block.last - block.first
            counts = np.bincount(text, minlength=n)
            full = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[full]
            signature = np.zeros((n, COORDINATES), np.int32)
            sums = np.zeros((n, 2), np.uint64)
            if len(full):
                for k, factor in enumerate(_FACTORS):
                    signature[full, k] = np.minimum.reduceat((hashed * factor) >> np.uint64(33), starts)
                sums[full, 0] = np.add.reduceat(tb.mixed(hashed + np.uint64(7)), starts)
                sums[full, 1] = np.bitwise_xor.reduceat(tb.mixed(hashed + np.uint64(11)), starts)
            lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * COORDINATES, pa.array(signature.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(block.first, n), pa.array(counts), *(pa.array(sums[:, k].view(np.int64)) for k in (0, 1)), lists],
                names=["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )


def _shingle_sets(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in tb.blocks(batch.column("text"), TEXT_BYTES):
            text, hashed = shingles(block, size)
            hashed = hashed[np.lexsort((hashed, text))]
            n = block.last - block.first
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))]).astype(np.int32) * 8
            sets = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(hashed)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(block.first, n), sets], names=["id", "shingles"])


def postings(distinct: DataFrame) -> DataFrame:
    """(token, id, size, prefix) under which candidate partners meet: each document's rarest values, of those that recur.

    Bit k of ``prefix`` says whether the document is posted under its value of coordinate k.
    """
    values = distinct.select("id", "n_shingles", F.posexplode("signature").alias("k", "value")).select(
        "id", F.col("n_shingles").alias("size"), (F.shiftleft(F.col("k").cast("long"), 32) + F.col("value")).alias("token")
    )
    recurring = values.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    listed = values.join(recurring, "token").groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("known"))
    # Values that no other document has come first and take their places of the prefix.
    in_prefix = F.slice("known", 1, F.greatest(F.size("known") - (COORDINATES - PREFIX), F.lit(0)))
    bits = F.expr("aggregate(at, 0L, (bits, t) -> bits | shiftleft(1L, cast(shiftright(t.token, 32) as int)))")
    listed = listed.select("id", "size", in_prefix.alias("at")).withColumn("prefix", bits)
    return listed.select("id", "size", "prefix", F.explode("at.token").alias("token"))


def promising(pairs: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose set sizes and signatures allow a similarity of ``percent``."""
    for side in ("a", "b"):
        known = distinct.select(F.col("id").alias(side), F.col("n_shingles").alias(f"size_{side}"), F.col("signature").alias(f"signature_{side}"))
        pairs = pairs.join(known, side)
    same = F.aggregate(F.zip_with("signature_a", "signature_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, one: n + one)
    near = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    return pairs.where(near & (same >= MATCHES)).select("a", "b")


def texts_among(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``doc_id`` is among ``ids``, and maybe a few others.

    A bitmap of hashed ids, sized by their number, goes to all tasks, so texts are left out where they are read and
    not shuffled. With so many ids that a tenth of the largest bitmap would be set, texts and ids are joined instead.
    """
    wanted = stored(ids.select(F.col("id").alias("doc_id")).distinct(), "wanted-texts")
    n = wanted.count()
    if 10 * n > FILTER_BITS:
        return texts.join(wanted, "doc_id", "left_semi")
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(min(FILTER_BITS, max(LEAST_BITS, BITS_PER_ID * n)))) + 1
    bitmaps = wanted.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = texts.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bitmaps), "bucket")
    return placed.where(F.getbit(byte, (position % 8).cast("int")) == 1).select(*texts.columns)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, other in zip(batch.column("one"), batch.column("other")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                small, large = (x, y) if len(x) <= len(y) else (y, x)
                common = 0
                if 100 * len(small) >= percent * len(large):
                    common = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
                kept.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(compare, "a long, b long")


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows and their cell numbers, with no cell cut in two; rows come sorted by cell and known group."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks().to_batches()[0]
        cell = _cell_numbers(table)
        cut = int(np.searchsorted(cell, cell[-1]))
        if cut:
            yield table.slice(0, cut), cell[:cut]
        rest = table.slice(cut)
    if rest is not None:
        yield rest, _cell_numbers(rest)


def _with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose signature agrees with that of another row of their cell."""
    for table, cell in _whole_cells(batches):
        wanted = np.zeros(len(cell), bool)
        for a, b in _alike(table, cell):
            wanted[a] = wanted[b] = True
        yield table.filter(pa.array(wanted))


def _links(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of one cell with similar full sets; of a row's links into one known group, the first."""
    for table, cell in _whole_cells(batches):
        ids, known = table.column("id").to_numpy(), table.column("known").to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")]
        size = np.array([len(x) for x in sets])
        for a, b in _alike(table, cell):
            near = 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
            a, b = a[near], b[near]
            found = []
            for part in np.split(np.arange(len(a)), np.flatnonzero(np.diff(a)) + 1) if len(a) else []:
                own, others = sets[a[part[0]]], b[part]
                theirs = np.concatenate([sets[k] for k in others])
                shared = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
                common = np.add.reduceat(shared.astype(np.int64), np.cumsum(size[others]) - size[others])
                linked = part[100 * common >= percent * (len(own) + size[others] - common)]
                found.append(linked[np.unique(known[b[linked]], return_index=True)[1]])
            chosen = np.concatenate(found) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids[a[chosen]]), pa.array(ids[b[chosen]])], names=["a", "b"])


def _cell_numbers(table: pa.RecordBatch) -> np.ndarray:
    keys = np.column_stack([table.column(c).to_numpy() for c in ("token", "row", "column")])
    return np.cumsum(np.append(False, (keys[1:] != keys[:-1]).any(axis=1))) if len(keys) else np.zeros(0, np.int64)


def _alike(table: pa.RecordBatch, cell: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (a, b), by a, of the pairs of one cell that agree in enough coordinates and are in no common group."""
    ids, group, block, prefix = (table.column(c).to_numpy() for c in ("id", "known", "block", "prefix"))
    coordinate = table.column("token").to_numpy() >> 32
    posted = (prefix[:, None] >> np.arange(COORDINATES)) & 1 == 1
    crossing = table.column("row").to_numpy() != table.column("column").to_numpy()
    signature = table.column("signature").flatten().to_numpy().reshape(len(ids), COORDINATES)
    changed = np.append(True, (cell[1:] != cell[:-1]) | (group[1:] != group[:-1]))
    # Partners of a row: those after its known group, up to the end of its cell.
    group_end = np.append(np.flatnonzero(changed)[1:], len(ids))[np.cumsum(changed) - 1]
    partners = np.searchsorted(cell, cell, side="right") - group_end
    total = np.cumsum(partners)
    first = 0
    while first < len(ids):
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + PAIRS_AT_ONCE, side="right")))
        n = partners[first:last]
        a = np.repeat(np.arange(first, last), n)
        b = np.repeat(group_end[first:last] - (np.cumsum(n) - n), n) + np.arange(len(a))
        wanted = ~crossing[a] | (block[a] != block[b])
        a, b = a[wanted], b[wanted]
        same = signature[a] == signature[b]
        alike = same.sum(axis=1) >= MATCHES
        a, b, same = a[alike], b[alike], same[alike]
        # A pair meets in several postings; the one of the first coordinate compares it.
        here = (same & posted[a] & posted[b]).argmax(axis=1) == coordinate[a]
        yield a[here], b[here]
        first = last


def remaining_cells(posted: DataFrame, roots: DataFrame, distinct: DataFrame) -> DataFrame:
    """Documents of one posting that are not yet in one group (id, known) but have alike signatures, by the cell that compares them."""
    labelled = posted.join(roots, "id", "left").withColumn("known", F.coalesce("known", "id"))
    open_postings = labelled.groupBy("token").agg(
        F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("size") / BLOCK_SHINGLES).alias("n"),
        F.min("known").alias("low"), F.max("known").alias("high"),
    ).where("low < high").select("token", F.ceil("n").cast("int").alias("blocks"))
    rows = labelled.join(open_postings, "token").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # A cell (row, column) compares two blocks of a posting; each document goes to all cells of its block.
    cells = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "token", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"), "block", "known", "id", "prefix"
    )
    signed = cells.join(distinct.select("id", "signature"), "id")
    return _by_cell(signed).mapInArrow(_with_partner, signed.schema)


def _by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition("token", "row", "column").sortWithinPartitions("token", "row", "column", "known", "id")


def near_duplicate_groups(docs: DataFrame, text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest id that links of ``percent`` similarity lead to.

    ``docs`` needs an integer ``doc_id``. Texts without words link with nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col(text).cast("binary").alias("text"))
    signed = stored(
        texts.mapInArrow(lambda b: _signatures(shingle_words, b), "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>"),
        "signatures",
    )
    same = ["n_shingles", "set_a", "set_b"]
    distinct = stored(
        signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "distinct-sets"
    )
    posted = stored(postings(distinct), "postings")
    heads = posted.groupBy("token").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    suspects = posted.join(heads, "token").select("a", F.col("id").alias("b"))
    met = suspects.where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    most = met.groupBy("b").agg(F.slice(F.sort_array(F.collect_list(F.struct(-F.col("n"), "a"))), 1, HEADS).alias("heads"))
    pairs = stored(promising(most.select(F.explode("heads.a").alias("a"), "b"), distinct, percent), "first-pairs")

    def full_sets(ids: DataFrame) -> DataFrame:
        return stored(texts_among(texts, ids).mapInArrow(lambda b: _shingle_sets(shingle_words, b), "id long, shingles binary"), "sets")

    sets = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")))
    links = stored(confirmed(pairs, sets.dropDuplicates(["id"]), percent), "first-links")
    first = connected_roots(links)
    known = first.select(F.col("a").alias("id"), F.col("b").alias("known"))
    alike = stored(remaining_cells(posted, known, distinct), "alike")
    sets = sets.unionByName(full_sets(alike.select("id").join(sets, "id", "left_anti"))).dropDuplicates(["id"])
    more = stored(_by_cell(alike.join(sets, "id")).mapInArrow(lambda b: _links(percent, b), "a long, b long"), "more-links")
    roots = connected_roots(first.unionByName(more)).select(F.col("a").alias("id"), F.col("b").alias("root"))
    groups = distinct.drop("signature").join(roots, "id", "left").select(*same, F.coalesce("root", "id").alias("root"))
    return signed.drop("signature").join(groups, same, "left").select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document by two-word shingles, and whether it is the one to keep."""
    groups = near_duplicate_groups(read(spark, tables_dir, "documents"), shingle_words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
