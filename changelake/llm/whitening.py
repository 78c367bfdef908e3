"""Whitened embedding vectors, with every covariance recovered from variances alone.

For two dimensions a and b, Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b). So it is
enough to sum squares: of each dimension, and of the sum of each pair of
dimensions. Entries are rounded to integers first and centred by the integer
part of their mean, so the sums of squares are exact; the rest of the mean is
taken off in exact arithmetic as well. The covariance matrix then goes to a
symmetric eigensolver, and each vector is projected on its main axes, scaled to
unit variance.

Tasks return sums per dimension or pair of dimensions, never vectors, so what
reaches the driver depends on the length of the vectors and not on their number.

Left out are null vectors, vectors with a null or non-finite entry or with one of
``LARGEST`` or more in magnitude, and vectors of another length than most (of
equally frequent lengths, the longest counts). Axes along which nothing varies,
up to rounding, have no whitened value and are not returned; so one vector alone,
or only equal ones, give no rows. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.tables import read

COMPONENTS = 32
#: An entry c becomes the integer floor(STEPS * c) + OFFSET.
STEPS = 64
OFFSET = 1_000_000
LARGEST = 2.0**22
#: Axes with less than this share of the largest variance are rounding noise.
LEAST_VARIANCE = 1e-10
_EXACT = pa.decimal128(38, 0)


def integer_vectors(column: pa.ListArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(row numbers, integer matrix) of the usable vectors of one batch."""
    sizes = pc.fill_null(pc.list_value_length(column), -1).to_numpy()
    entries = pc.fill_null(column.flatten().cast(pa.float64()), np.nan).to_numpy()
    rows = np.flatnonzero(sizes == length)
    matrix = entries[np.repeat(sizes == length, np.maximum(sizes, 0))].reshape(len(rows), length)
    usable = (np.abs(matrix) < LARGEST).all(axis=1)
    return rows[usable], np.floor(STEPS * matrix[usable]).astype(np.int64) + OFFSET


def _sums(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(dimension, vectors, sum of entries) of one task."""
    n, totals = 0, np.zeros(length, object)
    for batch in batches:
        _, x = integer_vectors(batch.column(0), length)
        n, totals = n + len(x), totals + x.sum(axis=0).astype(object)
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(length), pa.int32()), pa.array([n] * length, pa.int64()), pa.array([Decimal(t) for t in totals], _EXACT)],
        names=["a", "n", "total"],
    )


def _squares(centre: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of squared centred values of one task: (a, a) for dimension a, (a, b) for the sum of dimensions a and b."""
    length = len(centre)
    totals = [np.zeros(length - a, object) for a in range(length)]
    for batch in batches:
        y = integer_vectors(batch.column(0), length)[1] - centre
        # So many rows at a time that their squares fit into 64 bits.
        at_once = 2**62 // (2 * int(np.abs(y).max(initial=1))) ** 2
        for first in range(0, len(y), at_once):
            part = np.ascontiguousarray(y[first : first + at_once].T)
            for a in range(length):
                pairs = part[a:] + part[a]
                pairs[0] = part[a]
                totals[a] += np.einsum("ij,ij->i", pairs, pairs).astype(object)
    a, b = np.triu_indices(length)
    yield pa.RecordBatch.from_arrays(
        [pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array([Decimal(t) for row in totals for t in row], _EXACT)],
        names=["a", "b", "total"],
    )


def covariance(n: int, rests: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix from exact sums over ``n`` vectors.

    ``rests`` are the sums of the centred values (below n, as the centre is the
    mean rounded down); ``squares`` the sums of squares of each dimension (a, a)
    and of each sum of two dimensions (a, b).
    """
    length = len(rests)
    spread = {(a, b): n * s - (rests[a] + (rests[b] if a != b else 0)) ** 2 for (a, b), s in squares.items()}
    matrix = np.empty((length, length))
    for (a, b), s in spread.items():
        twice = 2 * s if a == b else s - spread[a, a] - spread[b, b]
        matrix[a, b] = matrix[b, a] = twice / (2 * n * n)
    return matrix


@dataclass
class Whitening:
    """A fitted transform: vectors are centred, then projected on the columns of ``axes``."""

    n: int
    centre: np.ndarray
    rests: np.ndarray
    axes: np.ndarray
    explained: list[float]

    def project(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(n times the centred entries, whitened values)."""
        scaled = self.n * (x - self.centre) - self.rests
        return scaled, scaled / self.n @ self.axes

    def apply(self, vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
        """(id, deviation, whitened) of every usable vector.

        ``deviation`` sums the squares of n times the centred entries; it is null where that does not fit into a long.
        """

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, x = integer_vectors(batch.column(1), len(self.centre))
                scaled, whitened = self.project(x)
                too_large = (scaled.astype(float) ** 2).sum(axis=1) >= 2.0**63
                ends = np.arange(len(rows) + 1, dtype=np.int32) * whitened.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array((scaled * scaled).sum(axis=1), mask=too_large),
                     pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))],
                    names=["id", "deviation", "whitened"],
                )

        kind = vectors.schema[vector_id].dataType.simpleString()
        return (
            vectors.select(vector_id, vector)
            .mapInArrow(whiten, f"id {kind}, deviation long, whitened array<double>")
            .withColumnRenamed("id", vector_id)
        )

    def identity_error(self, vectors: DataFrame, vector: str = "embedding") -> float:
        """The largest absolute entry of the whitened values' covariance minus the identity, measured on ``vectors``."""
        k = self.axes.shape[1]

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((k + 1, k))
            for batch in batches:
                whitened = self.project(integer_vectors(batch.column(0), len(self.centre))[1])[1]
                total += np.vstack([whitened.T @ whitened, whitened.sum(axis=0)])
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["cell", "total"])

        sums = vectors.select(vector).mapInArrow(products, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
        moments = sums.sort_values("cell")["total"].to_numpy().reshape(k + 1, k) / self.n
        return float(np.abs(moments[:k] - np.outer(moments[k], moments[k]) - np.eye(k)).max())


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit on all usable vectors; None if nothing varies."""
    column = vectors.select(vector)
    sizes = column.where(F.size(vector) > 0).groupBy(F.size(vector).alias("length")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("length")).first()
    if most is None:
        return None
    length = most["length"]
    sums = column.mapInArrow(lambda b: _sums(length, b), "a int, n long, total decimal(38,0)")
    found = sums.groupBy("a").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("a").collect()
    n = found[0]["n"]
    if not n:
        return None
    centre = [int(r["total"]) // n for r in found]
    rests = [int(r["total"]) % n for r in found]
    squared = column.mapInArrow(lambda b: _squares(np.array(centre), b), "a int, b int, total decimal(38,0)")
    squares = {(r["a"], r["b"]): int(r["total"]) for r in squared.groupBy("a", "b").agg(F.sum("total").alias("total")).collect()}
    matrix = covariance(n, rests, squares)
    variance, axes = np.linalg.eigh(matrix)
    chosen = np.flatnonzero(variance > LEAST_VARIANCE * max(variance[-1], 0.0))[::-1][:components]
    if variance[-1] <= 0:
        return None
    return Whitening(
        n, np.array(centre), np.array(rests), axes[:, chosen] / np.sqrt(variance[chosen]), [float(e) for e in variance[chosen] / np.trace(matrix)]
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per usable vector of ``embeddings`` and component: its whitened value and the share of variance explained."""
    vectors = read(spark, tables_dir, "embeddings")
    fitted = fit_whitening(vectors)
    if fitted is None:
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    error = fitted.identity_error(vectors)
    return (
        fitted.apply(vectors)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(fitted.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(F.lit(fitted.explained), F.col("at")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
