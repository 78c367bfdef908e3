"""Benchmark passages against a brute-force search over plain word lists."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from changelake.llm.contamination import FmIndex, contaminated_documents, find_contamination, remove_spans


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, items, window):
    words = plain_words(text)
    hit, found = set(), set()
    for name, item in items:
        other = plain_words(item)
        size = min(window, len(other))
        for k in range(len(other) - size + 1) if size else []:
            for at in range(len(words) - size + 1):
                if words[at : at + size] == other[k : k + size]:
                    hit.update(range(at, at + size))
                    found.add(name)
    return len(words), len(hit), sorted(str(name) for name in found if name is not None)


def test_index_finds_every_phrase():
    rng = np.random.default_rng(1)
    text = rng.integers(1, 4, 300)
    phrases = np.array([[0, a, b] for a in range(1, 5) for b in range(1, 4)])
    index = FmIndex(text)
    low, high = index.count(phrases)
    for phrase, a, b in zip(phrases, low, high):
        expected = [i for i in range(299) if text[i] == phrase[1] and text[i + 1] == phrase[2]]
        assert sorted(index.locate(np.arange(a, b))) == expected


def test_matches_brute_force_on_odd_rows(spark):
    random.seed(5)
    make = lambda n: "".join(random.choice(["a", "B", "c", "é", "don't", "x1"]) + random.choice([" ", ", ", "\n", " - "]) for _ in range(n))
    items = [(1, "a b c a"), (1, "c c b"), (22, make(9)), (3, None), (4, " .. "), (None, "é é"), (5, "B")]
    texts = [make(random.randrange(40)) for _ in range(60)] + [None, "", "...", "a b c A", "word " * 3000 + "a b c a"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items[:-1], "item_id long, text string")
    rows = find_contamination(docs, benchmark, window=3).collect()
    for r in rows:
        n, hit, found = brute_force(texts[r["doc_id"]], items[:-1], 3)
        assert (r["__n_words"], sum(s["words"] for s in r["__spans"]), r["__items"]) == (n, hit, found), texts[r["doc_id"]]
        for s in r["__spans"]:
            part = texts[r["doc_id"]].encode()[s["start"] : s["end"]].decode()
            assert len(plain_words(part)) == s["words"]
    cleaned = {r["doc_id"]: r["text"] for r in remove_spans(find_contamination(docs, benchmark, window=3)).collect()}
    for r in rows:
        assert len(plain_words(cleaned[r["doc_id"]])) <= r["__n_words"]
        if not r["__spans"]:
            assert cleaned[r["doc_id"]] == texts[r["doc_id"]]
    assert cleaned[63].strip() == ""


def test_several_blocks_of_items_give_the_same_rows(spark, monkeypatch, small_tables_dir):
    once = {r["doc_id"]: r for r in contaminated_documents(spark, small_tables_dir).collect()}
    monkeypatch.setattr("changelake.llm.contamination.BENCHMARK_BLOCK_BYTES", 3000)
    assert {r["doc_id"]: r for r in contaminated_documents(spark, small_tables_dir).collect()} == once


def test_whole_table_matches_brute_force(spark, small_tables_dir):
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{small_tables_dir}/benchmark.parquet").collect()]
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_tables_dir}/documents.parquet").collect()}
    grams = {}
    for name, item in items:
        words = plain_words(item)
        for k in range(max(1, len(words) - 9)):
            grams.setdefault(tuple(words[k : k + 10]), set()).add(str(name))
    rows = contaminated_documents(spark, small_tables_dir).collect()
    assert len(rows) == len(texts) and any(r["contaminated"] for r in rows)
    for r in rows:
        words, hit, found = plain_words(texts[r["doc_id"]]), set(), set()
        for k in range(len(words)):
            if names := grams.get(tuple(words[k : k + 10])):
                hit.update(range(k, min(k + 10, len(words))))
                found |= names
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) == (len(words), len(hit), len(found), digest)
