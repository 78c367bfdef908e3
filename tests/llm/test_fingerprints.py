"""Fingerprints against plain sets of shingles, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from changelake.llm import fingerprints

SCHEMA = "doc_id long, text string, next string, __run int"


def plain_shingles(text):
    words = text.lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def made_texts():
    random.seed(8)
    word = lambda: random.choice(["stone", "River", "wind", "été", "河"]) + str(random.randrange(300))
    base = [word() for _ in range(4000)]
    texts = [" ".join(base), " ".join(base[:1500]), "", None, "one", "One", " \n", "a b c d e", "a b c d f", "x " * 900, "\U0001f600" * 9]
    return texts + [" ".join(word() for _ in range(random.choice([3, 40, 400]))) for _ in range(60)]


def sketches(spark, texts):
    docs = spark.createDataFrame([(k, t, "clash", 0) for k, t in enumerate(texts)], SCHEMA)
    return {r["doc_id"]: r["s"] for r in fingerprints.with_sketch(docs.fillna("", "text"), "text", "s").collect()}


def test_sketch_keeps_a_fixed_share_of_the_shingles(spark):
    texts = made_texts()
    found = sketches(spark, texts)
    shingles = [plain_shingles(t or "") for t in texts]
    assert sum(map(len, found.values())) == pytest.approx(sum(map(len, shingles)) / fingerprints.KEPT_ONE_IN, rel=0.1)
    assert all(bool(found[k]) == bool(s) and found[k] == sorted(set(found[k])) for k, s in enumerate(shingles))
    assert found[4] == found[5] and found[7] != found[8]


def test_sketches_of_parts_merge_to_that_of_the_whole(spark):
    words = [f"w{k}" for k in range(3000)]
    whole, one, other = (sketches(spark, [" ".join(part)])[0] for part in (words, words[:1800], words[1796:]))
    assert sorted(set(one) | set(other)) == whole


def test_containment_of_a_short_text_in_a_long_one(spark):
    words = [f"w{k}" for k in range(8000)]
    mixed = words[:400] + [f"v{k}" for k in range(400)]
    docs = spark.createDataFrame([(1, " ".join(words), " ".join(mixed))], "id int, a string, b string")
    both = fingerprints.with_sketch(fingerprints.with_sketch(docs, "a", "x"), "b", "y")
    assert both.select(fingerprints.containment("x", "y")).first()[0] == pytest.approx(0.5, abs=0.12)


@pytest.mark.parametrize("ids", [range(150), [k**7 for k in range(150)], [5], [None, None, 3, 3, 3, 9], []])
def test_next_document(spark, monkeypatch, ids):
    monkeypatch.setattr(fingerprints, "RUN_ROWS", 1)
    rows = [(i, f"text {k}", "clash", 0) for k, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4).drop("next", "__run")
    order = docs.orderBy(F.col("doc_id").asc_nulls_first(), F.xxhash64("text")).collect()
    expected = {r["text"]: order[(k + 1) % len(order)]["text"] for k, r in enumerate(order)}
    found = fingerprints.with_next(docs, ["text"]).collect()
    assert len(found) == len(rows) and {r["text"]: r["next"]["text"] for r in found} == expected


def test_edited_copies(spark, scratch):
    texts = made_texts()
    spark.createDataFrame([(7 * k, t, "clash", 0) for k, t in enumerate(texts)], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"] // 7: r for r in fingerprints.edited_fingerprints(spark, scratch).collect()}
    texts = [t or "" for t in texts]
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        following, half, row = texts[(k + 1) % len(texts)], len(text) // 2, found[k]
        edited = text[: len(text) - half] + following[:half]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
        a, b = plain_shingles(text), plain_shingles(edited)
        if min(len(a), len(b)) > 300:
            assert row["near_edited"] == pytest.approx(len(a & b) / min(len(a), len(b)), abs=0.15)
        if text == edited:
            assert row["near_edited"] == 1 and row["fingerprint"] == row["edited_fingerprint"]
    assert found[0]["near_next"] == 1


def test_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert fingerprints.edited_fingerprints(spark, scratch).count() == 0


def test_no_python_in_the_plan(spark, small_tables_dir):
    plan = fingerprints.edited_fingerprints(spark, small_tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Arrow" not in plan and "Python" not in plan
