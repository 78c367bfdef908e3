"""Near-duplicate edit summaries by MinHash locality-sensitive hashing.

Each distinct summary of a site becomes a set of word 3-grams (shingles). A
MinHash signature of ``bands * rows`` hash minima is cut into bands; two
summaries become a candidate pair when some band hashes alike, which happens
with probability ``1 - (1 - s**rows) ** bands`` for Jaccard similarity ``s``
(above 0.999 at s = 0.8 with the defaults). Candidates are verified with the
exact Jaccard similarity of their shingle sets, so no reported pair is below
the threshold. Only summaries that share a bucket are paired, never all
summaries of a site.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from changelake.functions.shipping import ship_by_value
from changelake.tables import LAKE_CHANGES, read_table

ship_by_value(__name__)

BANDS = 20
ROWS_PER_BAND = 5
# Pairs at or above this verified similarity are reported. Candidates are found with
# near certainty from 0.8 up (see above); between 0.6 and 0.8 most, not all, are found.
MIN_SIMILARITY = 0.6
SEED = 20240301


def minhash_signature(size: int):
    """Pandas UDF: the ``size`` minima of multiply-shift hashes over each array of shingle hashes.

    Spark hashes every shingle once; the ``size`` hash functions are applied
    to a row's whole array at once with numpy.
    """
    rng = np.random.default_rng(SEED)
    a = rng.integers(1, 2**63, size=size, dtype=np.uint64) | np.uint64(1)
    b = rng.integers(0, 2**63, size=size, dtype=np.uint64)

    @F.pandas_udf(ArrayType(LongType()))
    def signature(hashes: pd.Series) -> pd.Series:
        out = []
        for h in hashes:
            x = np.asarray(h, dtype=np.int64).view(np.uint64)[:, None]
            mixed = (x * a[None, :] + b[None, :]) >> np.uint64(1)
            out.append(mixed.min(axis=0).astype(np.int64))
        return pd.Series(out)

    return signature


def shingles(comment: F.Column) -> F.Column:
    """Distinct word 3-grams of a text split on white space (case kept)."""
    words = F.filter(F.split(comment, r"\s+"), lambda w: w != F.lit(""))
    return F.array_distinct(
        F.transform(
            F.sequence(F.lit(1), F.size(words) - 2),
            lambda i: F.array_join(F.slice(words, i, 3), " "),
        )
    )


def near_duplicate_comments(
    lake: DataFrame, min_similarity: float = MIN_SIMILARITY, bands: int = BANDS, rows: int = ROWS_PER_BAND
) -> DataFrame:
    """Pairs of distinct summaries on the same site with shingle Jaccard similarity >= ``min_similarity``."""
    words = F.size(F.filter(F.split(F.col("comment"), r"\s+"), lambda w: w != F.lit("")))
    docs = (
        lake.where(F.col("wiki").isNotNull() & F.col("comment").isNotNull())
        .select("wiki", "comment")
        .distinct()
        .where(words >= 3)
        .withColumn("sh", shingles(F.col("comment")))
    )
    signature = minhash_signature(bands * rows)(F.transform(F.col("sh"), lambda s: F.xxhash64(s)))
    band_keys = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.struct(b.alias("band"), F.xxhash64(F.slice(F.col("sig"), b * rows + 1, rows)).alias("bucket")),
    )
    buckets = docs.withColumn("sig", signature).select("wiki", "comment", F.inline(band_keys)).distinct()
    a, b = buckets.alias("a"), buckets.alias("b")
    candidates = (
        a.join(b, (F.col("a.wiki") == F.col("b.wiki")) & (F.col("a.band") == F.col("b.band"))
               & (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.comment") < F.col("b.comment")))
        .select(F.col("a.wiki").alias("wiki"), F.col("a.comment").alias("comment_a"),
                F.col("b.comment").alias("comment_b"))
        .distinct()
    )
    sh = docs.select("wiki", "comment", "sh")
    with_sets = (
        candidates.join(sh.withColumnsRenamed({"comment": "comment_a", "sh": "sh_a"}), ["wiki", "comment_a"])
        .join(sh.withColumnsRenamed({"comment": "comment_b", "sh": "sh_b"}), ["wiki", "comment_b"])
    )
    inter = F.size(F.array_intersect("sh_a", "sh_b"))
    union = F.size(F.array_union("sh_a", "sh_b"))
    return (
        with_sets.select("wiki", "comment_a", "comment_b", (inter / union).alias("similarity"))
        .where(F.col("similarity") >= F.lit(min_similarity))
    )


def run_near_duplicate_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicate_comments(read_table(spark, tables_dir, LAKE_CHANGES))
