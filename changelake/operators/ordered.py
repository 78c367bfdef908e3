"""Previous-row lookups and running sums within an ordered group, split so that one hot group cannot swamp a task.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task. Here each key is cut into buckets of its ordering value (a day of
timestamps, a block of offsets): ``lag`` runs per (key, bucket), and the first
row of each bucket takes the last row of the key's previous non-empty bucket,
found from a per-bucket summary that is tiny next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    prev_name: str = "prev",
    several: Column | None = None,
) -> DataFrame:
    """Add ``prev_name``: the struct of ``order`` columns of the row just before, within ``keys``.

    ``bucket`` must be non-decreasing in the ``order`` columns; ``keys`` must be non-null.
    Rows are ordered ascending with nulls first. ``several`` may be false for rows whose key
    surely has a single bucket: they need no summary, which else is large if keys are many.
    """
    order_struct = F.struct(*[F.col(c) for c in order])
    b = df.withColumn("__bucket", bucket).withColumn("__pos", order_struct)
    in_bucket = Window.partitionBy(*keys, "__bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    b = b.withColumn("__prev_in_bucket", F.lag("__pos").over(in_bucket))
    last_per_bucket = (b if several is None else b.where(several)).groupBy(*keys, "__bucket").agg(F.max("__pos").alias("__last"))
    by_bucket = Window.partitionBy(*keys).orderBy("__bucket")
    boundary = last_per_bucket.select(
        *keys, "__bucket", F.lag("__last").over(by_bucket).alias("__prev_bucket_last")
    )
    joined = b.join(boundary, [*keys, "__bucket"], "left")
    return joined.withColumn(prev_name, F.coalesce("__prev_in_bucket", "__prev_bucket_last")).drop(
        "__bucket", "__pos", "__prev_in_bucket", "__prev_bucket_last"
    )


def with_running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    value: Column,
    name: str,
    total: str | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the row and all rows before it, within ``keys``.

    A value of one numbers the rows from 1. The same rules hold for ``bucket`` and ``keys`` as above.
    ``total`` names a further column for the sum over all rows of the key.
    """
    b = df.withColumn("__bucket", bucket).withColumn("__value", value.cast("bigint"))
    ascending = [F.col(c).asc_nulls_first() for c in order]
    so_far = Window.partitionBy(*keys, "__bucket").orderBy(*ascending).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = b.groupBy(*keys, "__bucket").agg(F.sum("__value").alias("__total"))
    sums = [F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__before")]
    if total:
        sums.append(F.sum("__total").over(earlier.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(total))
    before = totals.select(*keys, "__bucket", *sums)
    summed = b.withColumn("__so_far", F.sum("__value").over(so_far)).join(before, [*keys, "__bucket"])
    return summed.withColumn(name, F.col("__before") + F.col("__so_far")).drop("__bucket", "__value", "__so_far", "__before")
