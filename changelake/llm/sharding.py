"""Contiguous shards whose largest size is as small as possible, never splitting equal texts.

Groups of equal texts are ordered by a hash of the text. A shard takes a
contiguous run of groups. The capacity of the largest shard is minimised: a
binary search finds the smallest capacity for which filling shards greedily,
one after the other, needs no more than the wanted number; the shards are then
cut where that greedy pass cut. A group larger than an even share of the bytes would
raise that capacity for all shards and leave some empty. So such groups get a shard
each first, and the rest is divided over the others.

A greedy pass needs exact group sizes only around its cuts. So the driver holds
sums over at most some tens of thousands of hash ranges. Ranges in which a cut
may fall are split and summed again, until each holds a single group. The
result equals a search over all groups.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.llm.tables import read, stored

KEY_BITS = 63
FIRST_BITS = 14
SPLIT_BITS = 5
ROWS_PER_RUN = 50_000


@dataclass
class Ranges:
    """Consecutive ranges of the group key with their total sizes; ``single`` ranges hold one group."""

    first_key: np.ndarray
    bits: np.ndarray
    size: np.ndarray
    single: np.ndarray

    def bounds(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.size)])


def greedy_cuts(ranges: Ranges, capacity: int, shards: int, divisible: bool) -> tuple[bool, list[int], list[int]]:
    """Fill shards up to ``capacity``: (all sizes placed, where each shard ends, ranges that block a shard).

    A range of several groups is kept whole, or cut anywhere if ``divisible``.
    """
    bounds, at, ends, blocked = ranges.bounds(), 0, [], []
    for _ in range(shards):
        if at + capacity >= bounds[-1]:
            return True, [*ends, int(bounds[-1])], blocked
        k = int(np.searchsorted(bounds, at + capacity, side="right")) - 1
        if divisible and not ranges.single[k]:
            end = at + capacity
        elif bounds[k] > at:
            end = int(bounds[k])
        else:
            blocked.append(k)
            end = int(bounds[k + 1])
        ends.append(end)
        at = end
    return False, ends, blocked


def smallest_capacity(ranges: Ranges, shards: int, divisible: bool) -> int:
    """Binary search of the smallest capacity for which a greedy pass places everything."""
    low, high = 0, int(ranges.size.sum())
    while low < high:
        middle = (low + high) // 2
        placed, _, blocked = greedy_cuts(ranges, middle, shards, divisible)
        if placed and not blocked:
            high = middle
        else:
            low = middle + 1
    return low


def undecided(ranges: Ranges, shards: int) -> np.ndarray:
    """Ranges of several groups in which the best partition may cut."""
    least, most = smallest_capacity(ranges, shards, True), smallest_capacity(ranges, shards, False)
    _, early, blocked = greedy_cuts(ranges, least, shards, False)
    _, late, _ = greedy_cuts(ranges, most, shards, True)
    bounds, chosen = ranges.bounds(), np.zeros(len(ranges.size), bool)
    chosen[blocked] = True
    for a, b in zip(early, late):
        first = int(np.searchsorted(bounds, min(a, b), side="right")) - 1
        last = int(np.searchsorted(bounds, max(a, b), side="left"))
        chosen[max(first, 0) : last + 1] = True
    return np.flatnonzero(chosen & ~ranges.single)


def _summed(groups: DataFrame, first_key, bits) -> Ranges:
    found = (
        groups.groupBy(first_key.alias("first_key"), bits.alias("bits"))
        .agg(F.sum("size").alias("size"), (F.min("key") == F.max("key")).alias("single"))
        .toPandas()
        .sort_values("first_key")
    )
    return Ranges(*(found[c].to_numpy() for c in ("first_key", "bits", "size", "single")))


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """The least key of every shard but the first, for groups (key below 2**63, size)."""
    spark = groups.sparkSession
    shift = KEY_BITS - FIRST_BITS
    ranges = _summed(groups, F.shiftleft(F.shiftright("key", shift), shift), F.lit(shift))
    while len(split := undecided(ranges, shards)) if len(ranges.size) else False:
        # A few ranges for each possible cut: the table stays small whatever the number of groups.
        known = pd.DataFrame({"from_key": ranges.first_key[split], "old_bits": ranges.bits[split]})
        # Ranges of one width are found by the leading bits of the key.
        inside = reduce(DataFrame.unionByName, (
            groups.withColumn("from_key", F.shiftleft(F.shiftright("key", int(bits)), int(bits))).join(
                F.broadcast(spark.createDataFrame(same_width)), "from_key"
            )
            for bits, same_width in known.groupby("old_bits")
        ))
        bits = F.greatest(F.col("old_bits") - SPLIT_BITS, F.lit(0)).cast("int")
        finer = _summed(inside.withColumn("new_bits", bits), F.expr("shiftleft(shiftright(key, new_bits), new_bits)"), F.col("new_bits"))
        kept = np.setdiff1d(np.arange(len(ranges.size)), split)
        parts = [np.concatenate([getattr(ranges, c)[kept], getattr(finer, c)]) for c in ("first_key", "bits", "size", "single")]
        order = np.argsort(parts[0], kind="stable")
        ranges = Ranges(*(p[order] for p in parts))
    if not len(ranges.size):
        return []
    _, ends, _ = greedy_cuts(ranges, smallest_capacity(ranges, shards, False), shards, False)
    starts = np.searchsorted(ranges.bounds(), ends[:-1])
    return [int(ranges.first_key[k]) for k in starts if k < len(ranges.size)]


def oversized_groups(groups: DataFrame, shards: int) -> list[int]:
    """Keys of the groups larger than an even share of what is left once larger ones have a shard of their own."""
    left = groups.agg(F.sum("size")).first()[0] or 0
    keys = []
    for key, size in groups.orderBy(F.desc("size"), "key").select("key", "size").limit(shards - 1).collect():
        if size * (shards - len(keys)) <= left:
            break
        keys.append(key)
        left -= size
    return keys


def assign_shards(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` (with ``key`` and ``size``) plus ``shard`` and a gapless ``slot`` within it.

    A shard's rows are numbered in many small runs, dealt by row id, whose
    offsets come from their counts, so even a shard with most rows is
    numbered in parallel.
    """
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("size")), "group-sizes")
    alone = oversized_groups(groups, shards)
    starts = shard_starts(groups.where(~F.col("key").isin(alone)), shards - len(alone))
    shard = sum((F.when(F.col("key") >= s, 1).otherwise(0) for s in starts), F.lit(len(alone)))
    for number, key in enumerate(alone):
        shard = F.when(F.col("key") == key, number).otherwise(shard)
    runs = 64 + rows.count() // ROWS_PER_RUN
    placed = rows.withColumn("shard", shard.cast("int")).withColumn("__run", F.pmod(F.xxhash64("doc_id", "key"), F.lit(runs)))
    counts = placed.groupBy("shard", "__run").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("shard").orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "__run", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    in_run = Window.partitionBy("shard", "__run").orderBy("doc_id")
    numbered = placed.withColumn("__at", F.row_number().over(in_run) - 1)
    return numbered.join(offsets, ["shard", "__run"]).withColumn("slot", F.col("__before") + F.col("__at")).drop("__run", "__at", "__before")


def balanced_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes, equal texts together.

    A row's size is the UTF-8 length of its text plus 16; a null text counts as
    empty and shares a shard with empty ones. A group of copies larger than an
    even share has a larger shard to itself, as it is not split.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        read(spark, tables_dir, "documents").select(
            "doc_id",
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 1).alias("key"),
        ),
        "sizes",
    )
    return assign_shards(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
