"""Whitening against covariances computed directly, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np

from changelake.llm.whitening import fit_whitening, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, n long, a int"


def made_vectors():
    random.seed(5)
    rows = [[random.gauss(0, 1 + k) + 3 * k for k in range(6)] for _ in range(300)]
    for row in rows:
        row[4] = row[0] * 2 + random.gauss(0, 0.1)
    rows += [rows[0]] * 150
    odd = [None, [], [1.0] * 5, [1.0] * 7, [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [1e30] * 6]
    return rows, [(k, v, 1, 2) for k, v in enumerate(rows + odd)]


def test_values_match_a_direct_computation(spark):
    good, rows = made_vectors()
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    fitted = fit_whitening(vectors, components=4)
    x = np.floor(64 * np.array(good, np.float32).astype(float)) + 1_000_000
    variance, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    centred = x - x.mean(axis=0)
    assert fitted.n == len(good)
    np.testing.assert_allclose(fitted.explained, (variance / variance.sum())[::-1][:4], rtol=1e-9)
    found = {r["vec_id"]: r for r in fitted.apply(vectors).collect()}
    assert sorted(found) == list(range(len(good)))
    whitened = np.array([found[k]["whitened"] for k in range(len(good))])
    expected = (centred @ axes / np.sqrt(variance))[:, ::-1][:, :4]
    np.testing.assert_allclose(np.abs(whitened), np.abs(expected), atol=1e-7)
    whole = x.astype(int)
    deviation = ((len(good) * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert [found[k]["deviation"] for k in range(len(good))] == deviation.tolist()
    assert fitted.identity_error(vectors) < 1e-9


def test_axes_without_variance_are_left_out(spark):
    rows = [(k, [float(k % 3), 5.0, float(k % 2)], 0, 0) for k in range(30)]
    assert len(fit_whitening(spark.createDataFrame(rows, SCHEMA)).explained) == 2


def test_nothing_varies(spark):
    for rows in ([], [(1, [1.0, 2.0], 0, 0)], [(k, [1.0, 2.0], 0, 0) for k in range(9)], [(1, None, 0, 0)], [(1, [math.nan], 0, 0)]):
        assert fit_whitening(spark.createDataFrame(rows, SCHEMA)) is None


def test_whole_table(spark, small_tables_dir):
    rows = whitened_embeddings(spark, small_tables_dir).toPandas()
    vectors = spark.read.parquet(f"{small_tables_dir}/embeddings.parquet").count()
    assert len(rows) == 32 * vectors and rows["n"].eq(vectors).all()
    wide = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    np.testing.assert_allclose(np.cov(wide.T, bias=True), np.eye(32), atol=1e-9)
    assert rows["identity_error"].nunique() == 1 and rows["identity_error"][0] < 1e-9


def test_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    assert whitened_embeddings(spark, scratch).count() == 0
