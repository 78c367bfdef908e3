"""Labelled samples of bounded size, and turning a raw score into a probability."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.tables import stored


def labelled_sample(labels: DataFrame, label: str, rows: int, balanced: bool = False) -> DataFrame:
    """(doc_id, label, weight) of at most ``rows`` documents of each class 0 and 1, chosen by a hash of the id.

    ``weight`` is how many labelled documents of its class each one stands for.
    ``balanced`` takes as many of each class as the smaller one has.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("doc_id").isNotNull())
    size = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if balanced:
        rows = min(rows, *(size.get(c, 0) for c in (0, 1)))
    classes = [
        known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        .withColumn("weight", F.lit(max(1.0, size.get(c, 0) / max(rows, 1))))
        for c in (0, 1)
    ]
    return stored(classes[0].unionByName(classes[1]).dropDuplicates(["doc_id"]), "sample")


def fit_logistic(features: np.ndarray, label: np.ndarray, weight: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights (intercept first) of a logistic regression, by Newton's method; one class alone gives its log odds.

    Each row counts ``weight`` times, so a sample cut by class keeps the class shares of what it was taken from.
    """
    x = np.column_stack([np.ones(len(label)), features])
    scale = np.maximum(np.abs(x).max(axis=0, initial=0.0), 1e-12)
    x = x / scale
    w = np.zeros(x.shape[1])
    w[0] = np.log(((weight * label).sum() + 0.5) / ((weight * (1 - label)).sum() + 0.5))
    if len(set(label.tolist())) < 2:
        return w
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (weight * (label - p)) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w / scale


def probability(weights: np.ndarray, *features: Column) -> Column:
    """The fitted probability as a column."""
    z = F.lit(float(weights[0]))
    for w, feature in zip(weights[1:], features, strict=False):
        z = z + F.lit(float(w)) * feature
    return 1 / (1 + F.exp(-z))
