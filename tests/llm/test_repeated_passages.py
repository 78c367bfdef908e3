"""Removed passages against a dictionary of all strings."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from changelake.llm.repeated_passages import documents_without_repeats, remove_repeats
from changelake.llm.suffix_groups import sorted_suffixes, sorted_suffixes_of_each


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffixes_are_sorted(text):
    assert sorted_suffixes(text) == sorted(range(len(text)), key=lambda i: text[i:])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=40), min_size=1, max_size=8))
def test_suffixes_of_many_texts_are_sorted_within_each(texts):
    edges = np.cumsum([0] + [len(t) for t in texts])
    want = [low + k for low, t in zip(edges, texts) for k in sorted(range(len(t)), key=lambda i: t[i:])]
    assert sorted_suffixes_of_each(np.concatenate(texts), edges).tolist() == want


def test_long_and_short_texts_are_sorted_together():
    draw = random.Random(1)
    texts = [[draw.randrange(3) for _ in range(n)] for n in (5, 2500, 1, 1999, 2000, 7)]
    edges = np.cumsum([0] + [len(t) for t in texts])
    want = [low + k for low, t in zip(edges, texts) for k in sorted(range(len(t)), key=lambda i: t[i:])]
    assert sorted_suffixes_of_each(np.concatenate(texts), edges).tolist() == want


def brute_force(rows, length=50):
    first = {}
    for i, text in rows:
        body = (text or "").encode()
        for k in range(len(body) - length + 1):
            first[body[k : k + length]] = min(i, first.get(body[k : k + length], i))
    out = {}
    for i, text in rows:
        body = (text or "").encode()
        gone = bytearray(len(body))
        for k in range(len(body) - length + 1):
            if first[body[k : k + length]] < i:
                gone[k : k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(body, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(body), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def found(df):
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in df.collect()}


def test_odd_rows_match_brute_force(spark, scratch):
    random.seed(4)
    words = lambda n: " ".join(random.choice(["ä", "bc", "def", "\x00", "the"]) + str(random.randrange(99)) for _ in range(n))
    passages = [words(n) for n in (9, 12, 20, 40, 200)] + ["ab" * 80, "x" * 300]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 51, "x" * 5000, passages[4], passages[4]]
    for _ in range(60):
        texts.append(" ".join(random.choice([words(7), random.choice(passages), random.choice(passages)[3:70]]) for _ in range(5)))
    random.shuffle(texts)
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert found(documents_without_repeats(spark, scratch)) == brute_force(rows)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string, start int")).count() == 0


def test_whole_table_matches_brute_force(spark, small_tables_dir):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small_tables_dir}/documents.parquet").collect()]
    assert found(documents_without_repeats(spark, small_tables_dir)) == brute_force(rows)
