"""Rules, shards, token ids and learned scores against plain Python and held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import timeit
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import regex
from tokenizers import Tokenizer

from changelake.llm import bpe, line_quality, rules, sharding, toxicity

ODD_TEXTS = [None, "", " \n\t", "a", "\x00 a\x0b\x0cb \x85é", "a b c a b c d", "x\nx\n\nx y\nx y\n #$%", "<|endoftext|> the  end's\n", "w " * 20_000, "é" * 3000]


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    again = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_measures_match_plain_counts(spark, small_tables_dir):
    texts = ODD_TEXTS + [r[0] for r in spark.read.parquet(f"{small_tables_dir}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_words int")
    got = {r["doc_id"]: tuple(r[m] for m in rules.MEASURES) for r in rules.measure(docs).collect()}
    assert got == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_cutoffs_limit_false_rejections():
    assert rules.binomial_tail(2, 10, 0.3) == pytest.approx(0.3827827864)
    few, many = np.array([50, 0, 0]), np.array([5000, 0, 0])
    assert rules.certified_cutoff(few, np.array([0, 0, 40]), 0.01, 0.01) is None
    assert rules.certified_cutoff(many, np.array([0, 0, 40]), 0.01, 0.01) == 0
    assert rules.certified_cutoff(np.array([5000, 900, 0]), np.array([0, 40, 10]), 0.01, 0.01) == 0


def test_rules_keep_good_documents(spark, tables_dir):
    rows = rules.certified_quality_rules(spark, tables_dir).toPandas()
    labels = pd.read_parquet(f"{tables_dir}/labels.parquet")
    good = rows.merge(labels[labels.quality == 1], on="doc_id")
    assert len(rows) == 1000 and good[~good.base_failed].kept.mean() > 0.97


def smallest_by_trial(sizes, shards):
    for capacity in range(max(sizes), sum(sizes) + 1):
        used, room = 1, capacity
        for s in sizes:
            if s > room:
                used, room = used + 1, capacity
            room -= s
        if used <= shards:
            return capacity


def test_shards_are_as_even_as_possible(spark):
    random.seed(7)
    texts = [None, ""] + [random.choice("abcdef") * random.randrange(1, 200) for _ in range(300)] + ["copy" * 20] * 80
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").selectExpr(
        "doc_id", "octet_length(coalesce(text, '')) + 16L as size", "shiftrightunsigned(xxhash64(coalesce(text, '')), 1) as key"
    )
    rows = sharding.assign_shards(docs, 7).toPandas()
    groups = rows.groupby("key")["size"].sum().sort_index()
    assert rows.groupby("shard")["size"].sum().max() == smallest_by_trial(groups.tolist(), 7)
    assert rows.groupby("key")["shard"].nunique().max() == 1 and len(rows) == len(texts)
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.assign_shards(docs.limit(0), 7).count() == 0


def test_ids_equal_the_tokenizer(spark, small_tables_dir, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ODD_TEXTS + [r[0] for r in spark.read.parquet(f"{small_tables_dir}/documents.parquet").select("text").collect()]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    known = Tokenizer.from_file(path)
    for r in bpe.encoded_documents(spark, scratch, path).collect():
        ids = known.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids) and r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(known.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_words_follow_the_split_pattern_and_come_faster():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        codec = bpe.ByteBpe(file.read())
    pattern = regex.compile(bpe.SPLIT_PATTERN).findall
    every = [chr(c) for c in range(0x11000) if not 0xD800 <= c < 0xE000]
    for text in [f"a{c}{c} {c}1{c}'s{c}  {c}" for c in every] + ["".join(every[:0x8000]), " \n'll 'LL it's  ", ""]:
        assert codec.split(text) == pattern(text)

    def seconds(split, text="The editors' 120 changes weren't undone, he said.  " * 2000):
        return min(timeit.repeat(lambda: split(text), number=1, repeat=9, timer=time.process_time))

    assert seconds(codec.split) < 0.8 * seconds(pattern)


def ranked(rows, labels, name):
    held = rows[rows.held_out].merge(labels, on="doc_id")
    place, good = held.score.rank(), held[name] == 1
    return (place[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())


def test_scores_order_held_out_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = pd.read_parquet(f"{folder}/labels.parquet")
    assert ranked(line_quality.quality_scores(spark, folder).toPandas(), labels, "quality") > 0.98
    assert ranked(toxicity.toxicity_scores(spark, folder).toPandas(), labels, "toxic") > 0.88


def test_probabilities_keep_the_class_shares_of_all_labels(spark, scratch):
    rows = [(i, "the same plain words in every text", int(i % 10 > 0), int(i % 10 == 0)) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    table.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    table.select("doc_id", "quality", "toxic").write.parquet(f"{scratch}/labels.parquet")
    good = line_quality.fit_quality(table, table, sample=10).score(table).toPandas()["__quality"]
    assert good.mean() == pytest.approx(0.9, abs=0.01)
    assert toxicity.toxicity_scores(spark, scratch, sample=5).toPandas().score.mean() == pytest.approx(0.1, abs=0.05)


@pytest.mark.parametrize("copied", [0.1, 0.4])
def test_shards_stay_even_beside_many_copies(spark, copied):
    random.seed(9)
    n = 4000
    texts = ["copy" * 30 if k < copied * n else "x" * random.randrange(1, 200) + str(k) for k in range(n)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr(
        "doc_id", "octet_length(text) + 16L as size", "shiftrightunsigned(xxhash64(text), 1) as key"
    )
    sizes = sharding.assign_shards(docs, 40).toPandas().groupby("shard")["size"].sum().sort_values()
    rest = sizes[:-1]
    assert len(sizes) == 40 and sizes.iloc[-1] == sum(len(t) + 16 for t in texts if t.startswith("copy"))
    assert rest.min() > 0.9 * rest.mean() and rest.max() < 1.1 * rest.mean()


def test_a_rare_word_of_toxic_texts_raises_the_score(spark):
    # Made-up texts; "krumbel" stands for an insult seen only twice.
    random.seed(6)
    words = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)]
    prose = lambda n: [random.choice(words) for _ in range(n)]
    texts = [(" ".join(prose(40) + ["krumbel"] * (k in (1, 3)) + prose(5)), k % 2) for k in range(400)]
    models = toxicity.fit_class_models(spark.createDataFrame(texts, "text string, label int"))
    sentence = prose(20)
    docs = spark.createDataFrame([(1, " ".join(sentence)), (2, " ".join([*sentence, "krumbel"])), (3, " ".join([*sentence, "unseen"]))], "doc_id long, text string")
    found = {r["doc_id"]: r["evidence"] for r in toxicity.passage_evidence(docs, models, toxicity.shared_probability(docs, models)).collect()}
    assert found[2] > found[1] and found[2] > found[3]


def test_class_models_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "LEAST_SEEN", 2)
    texts = [("a b a b c", 1), ("b c d", 1), ("a c", 0), ("a c b d d", 0), ("", 1), ("c", 0)]
    models = toxicity.fit_class_models(spark.createDataFrame(texts, "text string, label int"))
    contexts = {}
    for text, label in texts:
        w = ["", "", *text.split()]
        for k in range(2, len(w)):
            contexts.setdefault((label, w[k - 1], w[k]), set()).add(w[k - 2] if w[k - 1] else "")
    before = {(c, w): {x for label, x, y in contexts if (label, y) == (c, w)} for c in (0, 1) for w in "abcd"}
    n = {key: len(x) for key, x in before.items()}
    size = [sum(label == c for label, _, _ in contexts) for c in (0, 1)]
    expected = sorted(tuple(max(n[c, w] - toxicity.DISCOUNT, 0) / size[c] for c in (0, 1)) for w in "abcd")
    np.testing.assert_allclose(sorted(map(tuple, models.after)), expected)
    pairs = {(x, y) for _, x, y in contexts if max(len(contexts.get((c, x, y), ())) for c in (0, 1)) >= 2}
    expected = sorted(tuple(max(len(contexts.get((c, *p), ())) - toxicity.DISCOUNT, 0) for c in (0, 1)) for p in pairs)
    np.testing.assert_allclose(sorted(map(tuple, models.times)), expected)


def test_marginals_match_all_labellings():
    random.seed(1)
    odds, chain, stay = np.array([random.gauss(0, 2) for _ in range(9)]), np.array([0] * 5 + [1] + [2] * 3), 0.7
    weight, good, shared = 0.0, np.zeros(9), np.zeros(9)
    for labels in np.ndindex(*[2] * 9):
        same = np.array([k > 0 and chain[k] == chain[k - 1] and labels[k] == labels[k - 1] for k in range(9)])
        p = np.exp(np.dot(labels, odds) + stay * same.sum())
        weight, good, shared = weight + p, good + p * np.array(labels), shared + p * same
    inner = np.append(False, chain[1:] == chain[:-1])
    found = line_quality.marginals(odds, chain, stay)
    np.testing.assert_allclose(found[0], good / weight, atol=1e-9)
    np.testing.assert_allclose(found[1][inner], (shared / weight)[inner], atol=1e-9)


def test_scoring_a_large_batch_takes_little_memory():
    text = "\n".join(f"Line {k} has a few plain words." for k in range(800)).encode()
    batch = pa.record_batch([pa.array(range(200)), pa.array([text] * 200, pa.binary())], names=["doc_id", "text"])
    weights = np.linspace(-1, 1, 3 * len(line_quality.FEATURES))
    tracemalloc.start()
    try:
        ids, shares = [], []
        for part in line_quality._good_shares(weights, 1.0, "text", iter([batch])):
            ids += part.column("doc_id").to_pylist()
            shares += part.column("__good_share").to_pylist()
        assert tracemalloc.get_traced_memory()[1] < 50_000_000
    finally:
        tracemalloc.stop()
    assert ids == list(range(200)) and np.ptp(shares) < 1e-9
